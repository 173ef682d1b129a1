"""Ranking by strength with the right names. All ratings are made up."""

from __future__ import annotations

import math

from ovalrank.operators.ratings import named_ranking


def test_rank_ties_nulls_and_names(spark):
    rows = [("league", "12", 2.0, 1.5, 0.5, 1.0), ("league", "Zebras", 4.0, 2.0, 1.0, 1.0), ("league", "Aces", 4.0, 1.0, 1.0, None),
            ("league", "New", None, None, None, None), ("cup", "12", 1.0, 1.0, 1.0, 2.0), ("cup", "13", 3.0, 1.0, 1.0, 1.0)]
    schedule = spark.createDataFrame(rows, "competition string, team string, strength double, offensive double, defensive double,"
                                           " schedule_strength double")
    names = spark.createDataFrame([(12, "Northland")], "team_id int, name string")
    comps = spark.createDataFrame([("league", "league"), ("cup", "international")], "competition string, kind string")
    got = {(r["competition"], r["rk"]): r for r in named_ranking(schedule, names, comps).collect()}
    assert {key: r["team"] for key, r in got.items()} == {
        ("league", 1): "Aces", ("league", 2): "Zebras", ("league", 3): "12", ("league", 4): "New", ("cup", 1): "13", ("cup", 2): "Northland"}
    third = got["league", 3]
    assert [third[c] for c in ("str", "ofs", "dfs", "sos")] == [math.log(2.0), math.log(1.5), math.log(0.5), 0.0]
    assert got["league", 1]["sos"] is None and got["league", 4]["str"] is None
