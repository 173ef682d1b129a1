"""Small hand-built cases for single operators, with expected values from the formulas."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovalrank.functions.parsing import parse_score_pair
from ovalrank.functions.probability import margin_probabilities, outcomes, skellam_outcomes
from ovalrank.operators import ratings
from ovalrank.operators.results import standardize_league_results
from ovalrank.sources.international import build_team_history


def test_result_text_parses_or_gives_nulls(spark):
    df = spark.createDataFrame([("27 - 20",), (None,), (" 17 - 30 ",), ("P - P",), ("27 - ",),
                                ("W/O",)], "r string")
    h, a = parse_score_pair(F.col("r"))
    got = [tuple(x) for x in df.select(h, a).collect()]
    assert got == [(27, 20), (None, None), (17, 30), (None, None), (None, None), (None, None)]


def test_mirror_of_a_played_game(spark):
    games = spark.createDataFrame(
        [("g1", "c", 2024, dt.datetime(2024, 3, 14, 19, 5), "Otters", "Herons", 27, 20),
         ("g2", "c", 2024, None, "Otters", "To be announced", 1, 1),
         ("g3", "c", 2024, dt.datetime(2024, 3, 20), "Otters", "Herons", 0, 0)],
        "game_id string, competition string, season int, kickoff timestamp_ntz, home_team string,"
        " away_team string, home_score int, away_score int")
    comps = spark.createDataFrame([("c", 2003, 2026, False)],
                                  "competition string, first_year int, last_year int, drop_nil_nil boolean")
    rows = {(r.game_id, r.team, r.field, r.team_score)
            for r in standardize_league_results(games, comps).collect()}
    assert rows == {("g1", "Otters", "offense_home", 27), ("g1", "Herons", "defense_home", 20),
                    ("g3", "Otters", "offense_home", 0), ("g3", "Herons", "defense_home", 0)}


@pytest.mark.parametrize("mu1,mu2,up,expected", [
    (30.0, 24.0, 0, (0.773172, 0.187755, 0.039072)),
    (7.5, 6.0, -3, (0.289687, 0.610421, 0.099892)),
])
def test_skellam_examples(spark, mu1, mu2, up, expected):
    df = spark.createDataFrame([(mu1, mu2, up)], "a double, b double, up int")
    o = df.select(skellam_outcomes(F.col("a"), F.col("b"), F.col("up")).alias("o")).first().o
    assert (round(o.win, 6), round(o.lose, 6), round(o.tie, 6)) == expected
    assert abs(o.win + o.lose + o.tie - 1.0) < 1e-12


def test_skellam_swap_and_finished_game(spark):
    df = spark.createDataFrame([(30.0, 24.0), (24.0, 30.0)], "a double, b double")
    a, b = [r.o for r in df.select(skellam_outcomes(F.col("a"), F.col("b")).alias("o")).collect()]
    assert abs(a.win - b.lose) < 1e-12 and abs(a.tie - b.tie) < 1e-12
    done = spark.createDataFrame([(0.0, 0.0, 2), (0.0, 0.0, 0), (0.0, 0.0, -1)],
                                 "a double, b double, up int")
    got = [tuple(r.o) for r in done.select(
        skellam_outcomes(F.col("a"), F.col("b"), F.col("up")).alias("o")).collect()]
    assert got == [(1.0, 0.0, 0.0), (0.0, 0.0, 1.0), (0.0, 1.0, 0.0)]


def test_negative_binomial_margins(spark):
    udf = margin_probabilities(6.0, 4.0, 2)
    ma, mb = 6 * 0.3 / 0.7, 4 * 0.47 / 0.53
    p = spark.createDataFrame([(ma, mb)], "a double, b double").select(udf("a", "b")).first()[0]
    assert [round(x, 6) for x in p[2:]] == [0.136321, 0.116228, 0.085091]


def test_schedule_geometric_mean_skips_nulls(spark):
    results = spark.createDataFrame(
        [("c", "A", "B", "neutral", 2020), ("c", "A", "C", "neutral", 2020),
         ("c", "A", "D", "neutral", 2020)],
        "competition string, team string, opponent string, field string, year int")
    rated = spark.createDataFrame(
        [("c", "A", 1.0, 1.0, 1.0), ("c", "B", 2.0, 1.0, 2.0), ("c", "C", 8.0, 1.0, 8.0),
         ("c", "D", None, None, None)],
        "competition string, team string, offensive double, defensive double, strength double")
    factors = spark.createDataFrame([("c", "field", "neutral", "fixed", 0.0, 1.0)],
                                    "competition string, parameter string, level string, type string,"
                                    " raw_factor double, exp_factor double")
    comps = spark.createDataFrame([("c", 2026)], "competition string, last_year int")
    s = ratings.schedule_strength(results, rated, factors, comps)
    row = s.where("team = 'A'").first()
    assert abs(row.schedule_strength - 4.0) < 1e-12


def test_team_history_guards(spark):
    # Made-up country records for the test.
    teams_ok = json.dumps([{"id": 5.0, "sport": 1, "type": 6,
                            "naming": [{"name": None, "abbr": "X",
                                        "until": {"millis": 1_000_000_000_000}}]}])
    rows = [(1, "Aland", None), (2, "Bland", json.dumps({"id": 7, "sport": 1, "type": 6,
                                                          "naming": [{"name": "B"}]})),
            (3, "Cland", json.dumps([{"id": 8, "sport": 1, "type": 6, "naming": []}])),
            (4, "Dland", teams_ok)]
    countries = spark.createDataFrame(rows, "country_id int, country_name string, teams_json string")
    got = [tuple(r) for r in build_team_history(countries).select(
        "team_id", "name", "valid_from", "valid_until").collect()]
    assert got == [(5, "Dland", None, dt.date(2001, 9, 9))]


def test_missing_fixed_level_is_baseline_and_missing_random_is_null(spark):
    levels = spark.createDataFrame(
        [("c", "field", "fixed", "defense_home"), ("c", "field", "fixed", "offense_home"),
         ("c", "offense", "random", "T1"), ("c", "offense", "random", "T2")],
        "competition string, parameter string, type string, level string")
    coefs = spark.createDataFrame(
        [("c", "fieldoffense_home", "fixed", "fieldoffense_home", 0.1),
         ("c", "offense", "random", "T1", 0.2)],
        "competition string, factor string, type string, level string, estimate double")
    comps = spark.createDataFrame([("c", "league")], "competition string, kind string")
    got = {(r.level, r.exp_factor) for r in ratings.normalize_factors(levels, coefs, comps).collect()}
    assert ("defense_home", 1.0) in got and ("T2", None) in got


def test_numbering_matches_a_window_on_a_hot_group(spark):
    from pyspark.sql import Window

    from ovalrank.operators.numbering import number_within

    # One group holds most rows, with ties in the order key and null order values.
    rows = [("hot", i % 37 if i % 11 else None, i) for i in range(3000)]
    rows += [("cold", i % 5, i) for i in range(40)] + [("lone", None, 0)]
    df = spark.createDataFrame(rows, "g string, k int, tie int").repartition(7)
    order = [F.asc_nulls_first("k"), F.col("tie")]
    got = number_within(df, "g", order)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.columns == ["g", "k", "tie", "seq"]
    key = lambda r: (r[0], r[3])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_unknown_minute_has_no_probabilities(spark):
    from ovalrank.operators.live import in_game_probabilities

    states = spark.createDataFrame([(1, "m", None, 10, 3, 20.0, 18.0), (2, "m", 80, 10, 3, 20.0, 18.0)],
                                   "state_id long, match_id string, minute int, points_a int, points_b int, expected_a double, expected_b double")
    unknown, over = sorted(in_game_probabilities(states).collect())
    assert (unknown.ft, unknown.win, unknown.lose, unknown.tie) == (None, None, None, None)
    assert (over.ft, over.win, over.lose, over.tie) == (0.0, 1.0, 0.0, 0.0)


def test_outcomes_of_many_matches_at_once():
    """Small and large means and leads in one call agree with the double sum over both scores."""
    cases = [(0.0, 0.0, 0), (0.0, 3.0, 2), (24.5, 19.0, -7), (3.0, 0.0, -40), (900.0, 870.0, 5), (1.5, 60.0, 70)]
    mu1, mu2, lead = (np.array(x) for x in zip(*cases))
    found = outcomes(mu1, mu2, lead)

    def pmf(mu):
        return [math.exp(k * math.log(mu) - mu - math.lgamma(k + 1)) if mu else float(k == 0) for k in range(1400)]

    for row, (a, b, up) in zip(found, cases):
        joint = np.outer(pmf(a), pmf(b))
        d = np.arange(1400)[:, None] - np.arange(1400)[None, :] + up
        assert row == pytest.approx([joint[d > 0].sum(), joint[d < 0].sum(), joint[d == 0].sum()], abs=1e-11)
    many = outcomes(np.full(100_000, 25.0), np.full(100_000, 21.0), np.arange(100_000) % 40)
    assert many.sum(axis=1) == pytest.approx(1.0)
