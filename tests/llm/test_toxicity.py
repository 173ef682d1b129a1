"""The toxicity model on held-out texts with made-up marks, and on rows without text or label."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ovalrank.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.odd_rows import documents, made_up_texts


def _marked_texts(n: int, seed: int = 3):
    """Texts of random syllables; every fourth one has a few words that begin with a made-up stem."""
    rng = random.Random(seed)
    syllables = ["ter", "an", "ou", "esh", "ing", "ble", "tor", "end", "ly", "re", "wha", "sti"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    for i in range(n):
        words = [word() for _ in range(rng.randint(20, 400))]
        if i % 4 == 0:
            for _ in range(3 + len(words) // 60):
                words.insert(rng.randrange(len(words)), rng.choice(["gruk", "zolpf"]) + rng.choice(["", "ter", "ou"]))
        yield i, " ".join(words).capitalize(), int(i % 4 == 0)


def test_held_out_texts(spark):
    rows = spark.createDataFrame(list(_marked_texts(1000)), "doc_id long, text string, toxic int")
    model = train_toxicity(rows, rows.where("doc_id % 5 > 0"))
    found = score_toxicity(rows.where("doc_id % 5 = 0"), model).select("toxic", "toxicity").collect()
    right = sum((r.toxicity >= 0.5) == bool(r.toxic) for r in found)
    assert len(found) == 200 and right >= 0.97 * len(found)
    again = score_toxicity(rows.where("doc_id % 5 = 0").repartition(7), train_toxicity(rows.repartition(5), rows.where("doc_id % 5 > 0")))
    assert sorted(r.toxicity for r in again.collect()) == pytest.approx(sorted(r.toxicity for r in found))


def test_odd_rows(spark):
    texts = made_up_texts()
    docs = documents(spark, texts).withColumn("toxicity", F.lit("taken"))
    labels = spark.createDataFrame([(0, 1), (3, 0), (6, None), (9, 7), (0, 0), (None, 1), (12, 0), (15, 1)], "doc_id long, toxic int")
    for rated in (labels, labels.where("toxic = 0"), labels.limit(0)):
        model = train_toxicity(docs, rated)
        rows = score_toxicity(docs, model).collect()
        assert len(rows) == len(texts) and all(0 <= r.toxicity <= 1 for r in rows)
        empty = {r.toxicity for r in rows if not (r.text or "").strip()}
        assert len(empty) == 1
    assert score_toxicity(docs.limit(0), model).count() == 0
