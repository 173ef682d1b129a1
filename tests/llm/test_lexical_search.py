"""Ranked search against scores worked out for every document, over several shards."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ovalrank.llm import lexical_search
from tests.llm.odd_rows import documents, made_up_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, queries, k):
    """Every query against every document, straight from the formula."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n, words = len(counted), sum(sum(c.values()) for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * f + 1))) for t, f in having.items()}
    for item, text in queries:
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * sum(c.values()) * n // words
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        yield from ((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("all_terms", [True, False])
def test_equals_brute_force(spark, monkeypatch, all_terms):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 150)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 12)
    texts = made_up_texts(seed=3, n=1200, vocabulary=900) + ["w1 " * 700 + "w2", "w1 w2", "W1 w2"]
    docs = documents(spark, texts)
    queries = [(f"q{i}", t) for i, t in enumerate(made_up_texts(seed=3, n=1200, vocabulary=900)[5:300:15])]
    queries += [("rare", "w1 w2 unseen"), ("all", "a"), ("none", "?!"), ("empty", None)]
    wanted = None
    if not all_terms:
        import numpy as np
        import pyarrow as pa

        wanted = np.unique(lexical_search._terms(pa.array([t for _, t in queries]))[0])
    index = lexical_search.build_index(docs.repartition(9), wanted)
    assert index.count() > 3
    items = spark.createDataFrame(queries, "item_id string, text string").withColumn("doc", F.lit(1))
    found = sorted(tuple(r) for r in lexical_search.search(index, items, 7).collect())
    assert found == sorted(ranked([(3 * i, t) for i, t in enumerate(texts)], queries, 7))


def test_odd_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fox"), (4, "red fox"), (4, "red fox"), (9, None), (7, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "fox"), (1, "red"), (1, "fox")], "item_id int, text string")
    index = lexical_search.build_index(docs)
    found = lexical_search.search(index, items).collect()
    assert sorted((r.item_id or 0, r["rank"], r.doc_id or 0) for r in found) == [(q, k, d) for q in (0, 1) for k, d in ((1, 4), (2, 4), (3, 0))]
    assert lexical_search.search(index, items.limit(0)).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs.limit(0)), items).count() == 0
