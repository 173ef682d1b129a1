"""Stages of the corpus pipeline on documents with null and repeated ids."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline as pipeline


def text(name: str, n: int = 30) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture
def docs(spark):
    shared = text("s", 20)
    rows = [(5, text("a")), (5, text("a")), (5, text("a")), (None, text("b")), (None, text("c")), (7, text("d")), (7, text("e")),
            (8, None), (8, None), (9, text("f") + " " + shared), (None, text("g") + " " + shared), (3, text("a"))]
    return spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int").repartition(4)


def counted(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_near_duplicates_keep_one_row_of_each_text(spark, docs):
    shared = text("s", 20)
    kept = [(3, text("a")), (None, text("b")), (None, text("c")), (7, text("d")), (7, text("e")), (8, None),
            (9, text("f") + " " + shared), (None, text("g") + " " + shared)]
    assert counted(pipeline.near_duplicates(spark, docs, "")) == Counter(kept)


def test_repeated_passages_neither_lose_nor_multiply_rows(spark, docs):
    left = counted(pipeline.repeated_passages(spark, docs, ""))
    assert left == Counter([(3, text("a")), (None, text("b")), (None, text("c")), (7, text("d")), (7, text("e")), (8, None), (8, None),
                            (9, text("f") + " " + text("s", 20)), (None, text("g"))])


def test_benchmark_texts_go_from_rows_without_id(spark, docs, tmp_path):
    spark.createDataFrame([(1, text("b"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = counted(pipeline.benchmark_texts(spark, docs, str(tmp_path)))
    assert left == counted(docs) - Counter([(None, text("b"))])


def test_all_stages_take_such_rows(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, 1, 0), (9, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, text("b"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert Counter(r.doc_id for r in pipeline.run(spark, str(tmp_path)).collect()) == Counter([3, None, None, 7, 7, 8, 9])
