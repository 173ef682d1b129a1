"""Quality rules as a short-circuit cascade, in Spark functions only.

Every rule rejects some rows at some cost. Both are measured on a sample; the rules then
run in order of rejected rows per second, and a rejected row skips all later rules.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovalrank.llm.tables import read_table, stored

#: Rows of the sample on which costs and selectivities are measured.
SAMPLE_ROWS = 2000

_BLANK = r"[\x20\x09-\x0D]+"


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules, those with the most rejected rows per second first.

    A rule is a condition that is true for rows to reject. The time of a pass that
    evaluates no rule is taken off.
    """
    def seconds(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    seconds(F.lit(False))  # starts what the first pass needs
    base, _ = seconds(F.lit(False))
    gain = {}
    for name, condition in rules.items():
        took, rejected = seconds(condition)
        gain[name] = rejected / max(took - base, 1e-3)
    return sorted(rules, key=lambda name: -gain[name])


def passes_rules(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> Column:
    """True for rows that no rule rejects. A rule that gives null doesn't reject.

    Only the order of the rules depends on the sample, never the outcome.
    """
    total = docs.count()
    sample = stored(docs.sample(min(1.0, sample_rows / max(total, 1)), seed=1), "rule_sample")
    verdict = None
    for name in order_rules(sample, rules):
        verdict = F.when(rules[name], F.lit(False)) if verdict is None else verdict.when(rules[name], F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def _repeated_words() -> Column:
    """Number of words in runs of three (``runs``: their hashes) that occur twice or more."""
    ordered = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct("runs")) == F.size("runs"), F.array().cast("array<struct<h:bigint,i:int>>")).otherwise(ordered)


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of a text column.

    Words are runs of anything but white space. Lines without a word don't count. A null
    text measures as an empty one: all are 0. A text column of the given name must exist;
    columns that have the name of a measure are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, _BLANK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    given = {f"given_{i}": c for i, c in enumerate(docs.columns) if c.lower() not in measured}  # no clash with the columns made below
    out = docs.select(*[F.col(f"`{c}`").alias(name) for name, c in given.items()], words.alias("_words"), lines.alias("_lines"),
                      F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    measures = ["n_symbols", F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                F.size("_lines").cast("long").alias("n_lines"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines")]
    kept = list(given)
    out = out.select(*kept, *measures, F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    runs = F.transform(F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))),
                       lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)))
    out = out.select(*kept, *names, runs.alias("runs"))
    out = out.select(*kept, *names, _repeated_words().alias("_ordered"))
    twice = F.filter("_ordered", lambda x, i: (F.get("_ordered", i - 1)["h"] == x["h"]) | (F.get("_ordered", i + 1)["h"] == x["h"]))
    out = out.select(*kept, *names, F.sort_array(F.transform(twice, lambda x: x["i"])).alias("_places"))
    gaps = F.transform("_places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - p, F.lit(3))))
    return out.select(*[F.col(name).alias(c) for name, c in given.items()], *names, F.aggregate(gaps, F.lit(0), lambda a, b: a + b).cast("long").alias("n_repeat_words"))


#: What is judged besides length and repetition, as SQL conditions that reject.
RULES = {
    "symbols": "n_symbols * 5 > n_words",
    "repeated lines": "n_dup_lines * 10 > n_lines * 3",
    "word length": "word_chars < n_words * 2 or word_chars > n_words * 20",
}


def judged_documents(spark, folder: str) -> DataFrame:
    """Measures of each text of ``documents`` and whether it is fit for training.

    Texts under 50 words, or with over half of their words in repeated runs, fail at once.
    """
    docs = read_table(spark, folder, "documents")
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = stored(text_measures(docs.select("doc_id", "text")).select(*names, "n_lines"), "measures")
    rules = {name: F.expr(condition) for name, condition in RULES.items()}
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(*names, base.alias("base_failed"), (~base & passes_rules(measured, rules)).alias("kept"))
