"""Season records, forecast errors and report names against cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ovalrank.plans.forecasts import expected_points, forecast_errors, forecast_games, international_reports, season_records

DAY = dt.date


def poisson(mu, k):
    return math.exp(-mu) * mu**k / math.factorial(k)


def outcomes(a, b):
    """Win, lose and tie of two Poisson scores by summing over all of them."""
    table = [(i, j, poisson(a, i) * poisson(b, j)) for i in range(60) for j in range(60)]
    return [sum(p for i, j, p in table if test(i, j)) for test in (lambda i, j: i > j, lambda i, j: i < j, lambda i, j: i == j)]


def test_season_records(spark):
    results = spark.createDataFrame([("c", "A", 20, 10), ("c", "B", 10, 20), ("c", "A", 7, 7), ("c", "C", 7, 7)],
                                    "competition string, team string, team_score int, opponent_score int")
    ahead = spark.createDataFrame([("c", "B", "A", 3.0, 2.0), ("c", "D", "A", 1.0, 4.0)], "competition string, home string, away string, e_home double, e_away double")
    got = {r.team: r for r in season_records(results, ahead).collect()}
    (win, lose, tie), (win2, lose2, tie2) = outcomes(3, 2), outcomes(1, 4)
    assert got["A"][2:9] == (2, 1, 0, 1, 27, 17, 2) and got["D"][2:9] == (0, 0, 0, 0, 0, 0, 1) and got["C"].remaining == 0
    assert [got["A"].expected_won, got["A"].expected_lost, got["A"].expected_tied] == pytest.approx([1 + lose + lose2, win + win2, 1 + tie + tie2])
    assert [got["B"].expected_won, got["D"].expected_won] == pytest.approx([win, win2])
    assert sum(r.expected_won for r in got.values()) == pytest.approx(sum(r.expected_lost for r in got.values()))


def test_errors_of_unseen_games(spark):
    co = [("c", "(Intercept)", "fixed", "(Intercept)", 1.0), ("c", "fieldoffense_home", "fixed", "fieldoffense_home", 0.2)]
    co += [("c", k, "random", t, v) for k, t, v in (("offense", "A", 0.1), ("offense", "B", -0.1), ("defense", "A", 0.3), ("defense", "B", 0.0))]
    co = spark.createDataFrame(co, "competition string, factor string, type string, level string, estimate double")
    sides = [("c", "g1", "offense_home", "A", "B", 5.0), ("c", "g1", "defense_home", "B", "A", 2.0),
             ("c", "g2", "neutral", "B", "A", 3.0), ("c", "g2", "neutral", "A", "B", 3.0),
             ("c", "g3", "offense_home", "A", "New", 9.0), ("c", "g3", "defense_home", "New", "A", 0.0)]
    sides = spark.createDataFrame(sides, "competition string, game_id string, field string, team string, opponent string, gs double")
    row, = forecast_errors(forecast_games(expected_points(sides, co))).collect()
    a1, b1, a2, b2 = math.exp(1.3), math.exp(1.2), math.exp(1.1), math.exp(1.2)
    assert row.games == 2
    assert row.points_error == pytest.approx((abs(a1 - 5) + abs(b1 - 2) + abs(a2 - 3) + abs(b2 - 3)) / 4)
    assert row.margin_error == pytest.approx((abs(a1 - b1 - 3) + abs(a2 - b2)) / 2)
    assert row.log_loss == pytest.approx(-(math.log(outcomes(a1, b1)[0]) + math.log(outcomes(a2, b2)[2])) / 2)


def test_reports_name_each_match_once(spark):
    rows = [("men", "m1", DAY(2026, 5, 3), 1, 2), ("men", "m2", DAY(2026, 6, 20), 2, 1), ("men", "m3", DAY(2026, 5, 4), 1, 3)]
    rows = spark.createDataFrame(rows, "competition string, match_id string, game_date date, team_id int, opponent_id int")
    names = [(1, "Old", "Oneland", None, None), (1, "New B", "Oneland", DAY(2026, 5, 1), None), (1, "New A", "Oneland", DAY(2026, 5, 1), None),
             (2, "Two", "Twoland", None, DAY(2026, 5, 31)), (3, "Three", "Threeland", DAY(2027, 1, 1), None)]
    names = spark.createDataFrame(names, "team_id int, name string, country_name string, valid_from date, valid_until date")
    matches = spark.createDataFrame([("m1", 0, 0), ("m1", 0, 0), ("m2", 0, 0), ("m3", None, None)], "match_id string, team_score int, opponent_score int")
    got = sorted((r.days, r.match_id, r.team, r.opponent) for r in international_reports(rows, matches, names, DAY(2026, 5, 1), 30, False).collect())
    assert got == [(30, "m1", "Oneland", "Twoland"), (90, "m1", "New A", "Two"), (90, "m2", None, "New A"), (90, "m3", "New A", None)]
    got = {r.team for r in international_reports(rows, matches, names, DAY(2026, 5, 1), 30, True).collect()}
    assert got == {"Oneland", "Twoland"}
