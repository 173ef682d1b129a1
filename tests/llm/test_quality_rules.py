"""Text measures against plain counting, and the cascade against all rules at once."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from ovalrank.llm.quality_rules import passes_rules, text_measures
from tests.llm.odd_rows import documents, made_up_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {k for i, r in enumerate(runs) if often[r] > 1 for k in range(i, i + 3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_counts(spark):
    texts = [*made_up_texts(vocabulary=40), "a\nb\na\n \n\n a\nb", "x# <b> $$ 日本 | |", "\n", "a b c a b c", "﻿a b c"]
    got = text_measures(documents(spark, texts).withColumn("n_lines", F.lit("taken"))).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) for r in got} == {
        i * 3: brute(t) for i, t in enumerate(texts)}


def test_cascade_equals_all_rules(spark):
    rows = spark.range(500).select("id", F.when(F.col("id") % 9 > 0, F.col("id") % 7).alias("x"))
    rules = {"a": F.col("x") == 3, "b": F.col("id") > 400, "c": F.col("x").isNull() & (F.col("id") < 100)}
    got = {r.id for r in rows.where(passes_rules(rows, rules, 50)).collect()}
    assert got == {i for i in range(401) if not (i % 9 and i % 7 == 3) and not (i % 9 == 0 and i < 100)}
    assert rows.limit(0).where(passes_rules(rows.limit(0), rules)).count() == 0


def test_columns_named_like_steps_and_measures(spark):
    rows = [(1, "a b c a b c", 7, 8, 9, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, _words int, N_WORDS int, `dotted.name` string")
    got = text_measures(docs)
    assert got.columns[:5] == ["doc_id", "text", "runs", "_words", "dotted.name"]
    row = got.first()
    assert (row["runs"], row["_words"], row["dotted.name"], row["n_words"], row["n_repeat_words"]) == (7, 8, "x", 6, 6)
