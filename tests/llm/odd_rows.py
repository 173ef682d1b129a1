"""Rows that every text operator must take: nulls, empty, blank, long, repeated and non-ASCII texts."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession


def made_up_texts(seed: int = 7, n: int = 60, vocabulary: int = 300) -> list[str | None]:
    """Random word sequences with exact copies, edited copies and shared passages, made for the tests."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)] + ["Été", "straße", "日本語", "it's", "A", "a", "x,", "x"]
    texts: list[str | None] = []
    passage = " ".join(rng.choice(words) for _ in range(40))
    for i in range(n):
        if texts and i % 4 == 1 and texts[-1]:
            parts = texts[-1].split(" ")
            for _ in range(rng.randint(0, 4)):
                parts[rng.randrange(len(parts))] = rng.choice(words)
            texts.append(" ".join(parts))
        elif i % 7 == 3:
            texts.append(" ".join(rng.choice(words) for _ in range(15)) + "\n" + passage + "\t  " + rng.choice(words))
        else:
            texts.append(" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))))
    texts += [None, "", " \n\t", "one", "one", "One two three", "a b c d", "A  b\nc d", "ab " * 400, "ab " * 401,
              "x" * 5000, " ".join(rng.choice(words) for _ in range(9000)), texts[0], texts[0]]
    return texts


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """One row per text, ids ascending, with columns whose names the operators use themselves."""
    rows = [(i * 3, t, "n", i, -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, token string, n long, id long").repartition(3)
