"""A table kept by batches: newest row per key, replays without effect, untouched slots left alone."""

from __future__ import annotations

from pathlib import Path

from ovalrank.streaming.kept_table import merge_batch, read_kept_table

COLUMNS = "league string, game long, loaded long, score string"


def merge(spark, path, batch_id, rows):
    merge_batch(spark.createDataFrame(rows, COLUMNS), batch_id, path, ["league", "game"], ["loaded"], ["league"])


def kept(spark, path):
    rows = read_kept_table(spark, path, spark.createDataFrame([], COLUMNS).schema).collect()
    return sorted((tuple(r) for r in rows), key=str)


def test_batches_merge_late_repeated_and_null_rows(spark, tmp_path):
    path = str(tmp_path)
    merge(spark, path, 0, [("a", 1, 5, "1-0"), ("a", 1, 3, "0-0"), ("b", 1, 1, None), (None, 7, 1, "2-2")])
    merge(spark, path, 1, [("a", 1, 4, "late"), ("a", 2, 1, "3-3"), ("a", 2, 1, "3-3"), (None, 7, 2, "4-4")])
    want = sorted([("a", 1, 5, "1-0"), ("a", 2, 1, "3-3"), ("b", 1, 1, None), (None, 7, 2, "4-4")], key=str)
    assert kept(spark, path) == want
    written = {p.parent.name for p in Path(path, "rows", "batch=1").rglob("*.parquet")}
    assert len(written) == 2  # the slot of league b is not written again

    merge(spark, path, 1, [("a", 9, 9, "a finished batch is not merged twice")])
    assert kept(spark, path) == want


def test_batch_that_stopped_before_its_list_runs_again(spark, tmp_path):
    path = str(tmp_path)
    merge(spark, path, 0, [("a", 1, 1, "1-0")])
    # Rows of a batch without a list, as a failure leaves them.
    spark.createDataFrame([("a", 1, 9, "half")], COLUMNS).write.parquet(f"{path}/rows/batch=1/slot=5")
    assert kept(spark, path) == [("a", 1, 1, "1-0")]
    merge(spark, path, 1, [("a", 1, 2, "2-0")])
    assert kept(spark, path) == [("a", 1, 2, "2-0")]


def test_empty_batches_leave_an_empty_table(spark, tmp_path):
    merge(spark, str(tmp_path), 0, [])
    assert kept(spark, str(tmp_path)) == []
    merge(spark, str(tmp_path), 1, [("a", 1, 1, "1-0")])
    assert kept(spark, str(tmp_path)) == [("a", 1, 1, "1-0")]
