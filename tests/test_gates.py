"""Which competitions can be rated, and replacing one competition's rows by none. All results are made up."""

from __future__ import annotations

import datetime as dt

from ovalrank.operators.results import RESULT_COLUMNS, usable_frame
from ovalrank.plans.reports import competition_gates


def test_first_reason_counts(spark):
    comps = [(c, 2000, 2020, 2019, 2020, 2018, "linear", "defense_home") for c in ("ready", "none", "old", "home only", "scoreless", "early")]
    comps = spark.createDataFrame(comps, "competition string, first_year int, last_year int, fit_first_year int, fit_last_year int, base_year int,"
                                  " weighting string, baseline_field string")
    games = [("ready", 2020, 5, 3), ("ready", 2019, 0, 1), ("ready", 2010, 4, 4), ("old", 2010, 1, 2), ("scoreless", 2020, 3, 0), ("early", 1999, 3, 1)]
    rows = []
    for i, (c, year, home, away) in enumerate(games):
        day = dt.date(year, 5, 1)
        rows += [(c, f"g{i}", "offense_home", year, day, "A", "B", home, away), (c, f"g{i}", "defense_home", year, day, "B", "A", away, home)]
    rows.append(("home only", "h", "offense_home", 2020, dt.date(2020, 5, 1), "A", "B", 1, 2))
    kinds = "string string string int date string string int int".split()
    results = spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip(RESULT_COLUMNS, kinds)))
    got = {r.competition: tuple(r)[1:] for r in competition_gates(results, comps).collect()}
    assert got == {"ready": (6, 4, "ready"), "none": (0, 0, "no results"), "early": (0, 0, "no results"), "old": (2, 0, "outside window"),
                   "home only": (1, 1, "no baseline"), "scoreless": (2, 2, "no points")}


def test_a_failed_competition_is_named_and_stops_no_other(spark, caplog):
    frame = spark.createDataFrame([("good", 3.0, 1.0), ("good", 0.0, 4.0), ("endless", float("inf"), 1.0), ("endless", 2.0, 1.0),
                                   ("unweighted", 1.0, None)], "competition string, gs double, weight double")
    comps = spark.createDataFrame([("good",), ("endless",), ("unweighted",), ("without games",), (None,)], "competition string")
    usable, failed = usable_frame(frame, comps)
    assert failed == {"endless": "non_finite_gs", "unweighted": "non_finite_weight", "without games": "empty_frame"}
    assert [tuple(r) for r in usable.orderBy("gs").collect()] == [("good", 0.0, 4.0), ("good", 3.0, 1.0)]
    assert all(name in caplog.text for name in failed)
