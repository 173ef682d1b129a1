"""Allow or block urls: by rules, else by the words in them.

Host names often join words. A unigram model of the words on the pages splits them again
(the most likely split, found by dynamic programming), and a naive Bayes model judges the
words of host and path.
"""

from __future__ import annotations

import math
import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovalrank.llm.tables import read_table, stored

#: Most frequent words that the unigram model knows.
VOCABULARY = 50_000

#: Hashed counts of the naive Bayes model.
BUCKETS = 1 << 16

#: Added to each of these counts. Far more buckets than words are empty, so a larger number would drown the words.
SMOOTHING = 0.01

#: Words that mark a url without a rule as one to block when the model is trained.
BLOCKED_WORDS = ("ads", "bets", "casino", "pills", "porn", "viagra")

#: Rules of the ``pages`` table: verdict, and host with the start of a path.
PAGE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, or null. A rule fits its host and all subdomains."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def word_scores(texts: DataFrame, size: int = VOCABULARY) -> dict[str, float]:
    """Log probability of the ``size`` most frequent words (2 to 20 letters) of a column, tags left out."""
    plain = F.lower(F.regexp_replace(F.col(texts.columns[0]), r"(?s)<[^>]*>", " "))
    words = texts.select(F.explode_outer(F.regexp_extract_all(plain, F.lit(r"\b[a-z]{2,20}\b"), F.lit(0))).alias("word"))
    top = words.where("word is not null").groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()
    total = sum(r["count"] for r in top)
    return {r["word"]: math.log(r["count"] / total) for r in top}


def split_name(name: str, scores: dict[str, float]) -> list[str]:
    """The most likely words of a name. Letters of no word stand alone, at a price."""
    least = min(scores.values(), default=0.0) - 5
    best, cut = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1] + least, end - 1)]
        options += [(best[at] + scores[name[at:end]], at) for at in range(max(0, end - 20), end - 1) if name[at:end] in scores]
        value, at = max(options)
        best.append(value)
        cut.append(at)
    words, end = [], len(name)
    while end:
        words.append(name[cut[end]:end])
        end = cut[end]
    return words[::-1]


def with_words(scores: dict[str, float], words: tuple[str, ...]) -> dict[str, float]:
    """``scores`` in which each of ``words`` is known and likelier than any split of it.

    A word of no page counts as one of the rarest.
    """
    least = min(scores.values(), default=0.0)
    out = dict(scores)
    for word in sorted(words, key=len):
        out.pop(word, None)
        parts = split_name(word, out)
        split = sum(out[p] if p in out and len(p) > 1 else least - 5 for p in parts)
        out[word] = max(scores.get(word, least), split + 1e-6)
    return out


def _url_words(scores: dict[str, float]):
    split = lru_cache(100_000)(lambda name: tuple(split_name(name, scores)))

    def words(host: str, path: str) -> list[str]:
        labels = [w for label in re.findall("[a-z]+", host) for w in split(label)]
        return labels + ["/" + w for w in re.findall("[a-z]+", path.lower())]
    return words


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url", text_col: str = "html",
               blocked_words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """``pages`` without its text, with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest rule that fits decides. Urls without one are judged by a multinomial naive
    Bayes model of their words. It learns from all urls: by rule where there is one, else by
    ``blocked_words`` (lower-case letters) in host or path. Null urls and those without ``://``
    have no words and get the more frequent verdict. Columns with the names of new ones are replaced.
    """
    spark, added = pages.sparkSession, ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c not in [*added, text_col]]
    scores = spark.sparkContext.broadcast(with_words(word_scores(pages.select(text_col)), blocked_words))
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(*[F.col(f"`{c}`") for c in kept], host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [r for _, r in rules]))
    verdicts = F.lit(None).cast("string")
    for verdict, rule in rules:
        verdicts = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(verdicts)

    @F.pandas_udf("array<string>")
    def words(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        of = _url_words(scores.value)
        return pd.Series([of(h, p) for h, p in zip(hosts, paths)], dtype=object)

    rows = stored(rows.select("*", verdicts.alias("by_rule"), words("host", "path").alias("words")), "url_words")
    blocked = F.array(*[F.lit(start + w) for w in blocked_words for start in ("", "/")])
    label = F.coalesce(F.col("by_rule") == "block", F.arrays_overlap("words", blocked), F.lit(False))
    bucket = F.pmod(F.crc32(F.col("word").cast("binary")), F.lit(BUCKETS))
    counts = (rows.select(label.alias("block"), F.explode_outer("words").alias("word"))
              .groupBy("block", bucket.alias("bucket")).count().collect())  # at most two rows per bucket
    seen = np.full((2, BUCKETS), SMOOTHING)
    for row in counts:
        if row["bucket"] is not None:
            seen[int(row["block"]), row["bucket"]] += row["count"]
    labels = {r["block"]: r["count"] for r in rows.groupBy(label.alias("block")).count().collect()}
    prior = math.log((labels.get(True, 0) + 1) / (labels.get(False, 0) + 1))
    shares = np.log(seen / seen.sum(axis=1, keepdims=True))
    model = spark.sparkContext.broadcast(shares[1] - shares[0])

    @F.pandas_udf("string")
    def judged(lists: pd.Series) -> pd.Series:
        odds = [prior + sum(model.value[zlib.crc32(w.encode()) % BUCKETS] for w in row) for row in lists]
        return pd.Series(np.where(np.array(odds) > 0, "block", "allow"))

    return rows.select(*[F.col(f"`{c}`") for c in kept], "host", "path", "rule", F.coalesce("by_rule", judged("words")).alias("verdict"))


def judged_pages(spark, folder: str) -> DataFrame:
    """Verdict on the url of each row of ``pages``."""
    return judge_urls(read_table(spark, folder, "pages"), PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
