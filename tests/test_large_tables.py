"""Steps that keep large tables within a task's memory and time."""

from __future__ import annotations

import datetime as dt
import json
import re

import numpy as np
from pyspark.sql import functions as F

from ovalrank.models import engine
from ovalrank.sources.international import flatten_match_pages
from ovalrank.sources.league_feed import latest_snapshots, validate_league_feed


# Pages and feed rows are made up for these tests.
MATCH = {"matchId": 3, "description": "Men Cup", "venue": {"id": "1", "country": "Aland"}, "time": {"millis": 1750000000000, "gmtOffset": 0.0},
         "teams": [{"id": 1, "name": "Aland"}, {"id": 2, "name": "Bland"}], "scores": [32, 12], "status": "C", "outcome": "A", "events": []}
COUNTRIES = [{"id": i, "name": name, "teams": [{"id": i, "sport": 1, "type": 6, "naming": [{"name": name}]}]} for i, name in ((1, "Aland"), (2, "Bland"))]
FEED = ("competition string, season int, source_file string, line_no int, loaded_at timestamp_ntz, match_number string, round_number string,"
        " kickoff string, location string, home_team string, away_team string, result string")


def _pages(spark, content):
    return spark.createDataFrame([(1, json.dumps({"content": content}))], "page_id long, body string").withColumn(
        "fetched_at", F.lit("2026-01-01").cast("timestamp_ntz"))


def _feed(spark):
    row = ("a", 2025, "a-2025.csv", 1, dt.datetime(2025, 3, 1), "1", "1", "01/03/2025 15:00", None, "X", "Y", "27 - 20")
    return spark.createDataFrame([row, row], FEED)


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_feed_rows_are_dealt_out_before_equal_ones_are_counted(spark):
    assert "REPARTITION_BY_COL" in validate_league_feed(_feed(spark))._jdf.queryExecution().executedPlan().toString()


def test_match_elements_are_parsed_once_for_all_their_fields(spark):
    plan = _plan(flatten_match_pages(_pages(spark, [MATCH])))
    # Pages and elements, and the filters that are pushed below them.
    assert 0 < plan.count("from_json(") <= 6


def test_snapshots_are_sorted_by_a_number_first(spark):
    # Spark marks a long column with an L.
    assert re.search(r"SortAggregate\(key=\[\w+#\d+L", _plan(latest_snapshots(_feed(spark))))


def test_a_team_step_adds_each_pair_of_terms_once(monkeypatch):
    """Few passes over the sums of a design, however many terms it has, and the gradient's root is the step."""
    from types import SimpleNamespace

    designs = np.array([[[0, 1, 1], [1, 0, -1]], [[1, 0, 1], [0, 1, -1]]], np.int32)
    sums = np.array([[[1.0, 2.0], [3.0, 4.0], [5.0, 6.0], [-1.0, -0.5], [7.0, 8.0]]])
    row = SimpleNamespace(width=2, designs=designs.tobytes(), sums=sums.tobytes(), scalars=np.zeros((1, 3)).tobytes())
    state = {"p": 2, "n_o": 2, "n": 6, "competition": "c", "use_game": True, "joint": True, "beta": np.zeros((1, 2)),
             "sd": np.ones((1, 3)), "uo": np.zeros((1, 2)), "ud": np.zeros((1, 2))}
    gradient, hessian = np.zeros(6), np.diag([0.0, 0.0, 1.0, 1.0, 1.0, 1.0])
    for u, design in enumerate(designs):
        x = np.array([[1.0, fx == 1, o == 0, o == 1, d == 0, d == 1] for o, d, fx in design], float)
        weights = np.array([[sums[0, 2, u], sums[0, 3, u]], [sums[0, 3, u], sums[0, 4, u]]])
        gradient, hessian = gradient + x.T @ sums[0, :2, u], hessian + x.T @ weights @ x
    calls, count = [], np.bincount
    monkeypatch.setattr(engine.np, "bincount", lambda *args: calls.append(1) or count(*args))
    step = engine.team_steps(state, slice(0, 1), [row])[0][2]
    assert np.allclose(step, np.linalg.solve(hessian, gradient)) and len(calls) <= 3


def test_ranked_cohorts_read_stored_tables(spark, tmp_path, monkeypatch):
    """The ranking that was written is returned; match pages aren't parsed again for it."""
    from ovalrank.plans import jobs
    from ovalrank.plans.reports import rate_international_cohorts

    cohort = spark.createDataFrame([("men", "international", 1, 6, 2003, 2026, True, 2, 2)],
                                   "competition string, kind string, sport_id int, type_id int, first_year int, last_year int,"
                                   " drop_nil_nil boolean, score_scale int, margin_scale int")
    tables = {"competitions": cohort, "match_pages": _pages(spark, [MATCH]), "country_pages": _pages(spark, {"countries": COUNTRIES})}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    model = {
        "ratings": spark.createDataFrame([("men", "1", 1.2, 0.8, 1.5), ("men", "2", 0.9, 1.0, 0.9)],
                                         "competition string, team string, offensive double, defensive double, strength double"),
        "factors": spark.createDataFrame([("men", "field", "offense_home", 1.0)],
                                         "competition string, parameter string, level string, exp_factor double"),
        "constants": spark.createDataFrame([("men", 20.0, 1.0, 1.0, 1.0)], "competition string, scale double, f_offense_home double,"
                                                                          " f_defense_home double, f_neutral double")}
    monkeypatch.setattr(jobs, "poisson_model", lambda *_: model)
    ranking = rate_international_cohorts(spark, str(tmp_path))
    assert "from_json(" not in _plan(ranking)
    assert [(r.rk, r.team, round(r.sos, 6)) for r in ranking.orderBy("rk").collect()] == [(1, "Aland", -0.105361), (2, "Bland", 0.405465)]
