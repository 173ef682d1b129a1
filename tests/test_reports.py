"""Report files: order across part files, and rounding."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from ovalrank.plans.reports import rounded, write_merged_games, write_report_csv


def test_a_large_competition_is_written_as_ordered_files(spark, tmp_path):
    rows = spark.range(20_000).select(F.lit("a").alias("competition"), (F.col("id") * 7 % 20_000).alias("rk"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_report_csv(rows, f"{tmp_path}/out", ["rk"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "out" / "competition=a").glob("part-*.csv"))
    lines = [file.read_text().split() for file in files]
    assert len(files) > 1 and all(part[0] == "rk" for part in lines)
    assert [int(x) for part in lines for x in part[1:]] == list(range(20_000))


def test_values_with_more_decimals_than_six_stay(spark):
    df = spark.createDataFrame([(1.23456789, 2), (1.23456789, 6), (1.23456789, 8)], "v double, s int")
    assert [r[0] for r in df.select(rounded(F.col("v"), F.col("s"))).collect()] == [1.23, 1.234568, 1.23456789]


def test_merged_games_are_written_in_order_of_kickoff(spark, data_root, tmp_path):
    pages = spark.read.parquet(str(data_root / "odd" / "result_pages.parquet"))
    games = write_merged_games(pages, f"{tmp_path}/out")
    want = {}
    for r in games.orderBy("competition", "seq").collect():
        want.setdefault(r["competition"], []).append((str(r["seq"]), str(r["page_id"]), str(r["pos"])))
    assert want
    for competition, rows in want.items():
        assert [seq for seq, _, _ in rows] == [str(i + 1) for i in range(len(rows))]
        files = sorted((tmp_path / "out" / f"competition={competition}").glob("part-*.csv"))
        lines = [line for file in files for line in csv.DictReader(file.open())]
        assert [(x["seq"], x["page_id"], x["pos"]) for x in lines] == rows
