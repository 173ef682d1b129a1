"""Published forecasts, projected season records, and tests of the model on games it hasn't seen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovalrank.functions.probability import skellam_outcomes
from ovalrank.models.poisson_mixed import fit_poisson_mixed
from ovalrank.operators import fixtures
from ovalrank.operators import results as res_ops
from ovalrank.plans import inputs, jobs
from ovalrank.plans.reports import rounded, write_report_csv
from ovalrank.plans.staging import run_folder, stage
from ovalrank.sources.tables import Tables

SEASON = 2026
REPORT_ORDER = ["game_date", "event", "team"]


# ---------------------------------------------------------------- international reports

def names_on_dates(rows: DataFrame, history: DataFrame) -> DataFrame:
    """(team_id, game_date, name): one name per team and date of ``rows``, null if none is valid.

    Of several valid names the one that started last counts, then the first by alphabet.
    """
    sides = rows.select("game_date", F.explode(F.array("team_id", "opponent_id")).alias("team_id")).distinct()
    periods = history.select(F.col("team_id").alias("_id"), "name", "valid_from", "valid_until")
    valid = ((F.col("team_id") == F.col("_id")) & (F.col("valid_from").isNull() | (F.col("game_date") >= F.col("valid_from")))
             & (F.col("valid_until").isNull() | (F.col("game_date") <= F.col("valid_until"))))
    start = -F.coalesce(F.unix_date("valid_from"), F.lit(-10 ** 8))
    return (sides.join(periods, valid, "left").groupBy("team_id", "game_date")
            .agg(F.min(F.struct(start.alias("start"), "name"))["name"].alias("name")))


def _with_names(rows: DataFrame, names: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``team`` and ``opponent`` from a table with one ``name`` per team id (and date)."""
    for side in ("team", "opponent"):
        own = names.withColumnRenamed("team_id", f"{side}_id").withColumnRenamed("name", side)
        rows = rows.join(own, [f"{side}_id", *keys], "left")
    return rows


def international_reports(forecasts: DataFrame, matches: DataFrame, history: DataFrame, as_of: dt.date, month: int,
                          country_names: bool) -> DataFrame:
    """Forecast rows of both reports: all matches (``days`` 90), and those without points up to a month on (``days`` 30).

    The long report names teams as on the match date, or by country if ``country_names``; the
    short one always names countries. A match keeps one row per report.
    """
    countries = history.groupBy("team_id").agg(F.min("country_name").alias("name"))
    dated = _with_names(forecasts, countries, []) if country_names else _with_names(forecasts, names_on_dates(forecasts, history), ["game_date"])
    open_matches = matches.where("team_score = 0 and opponent_score = 0").select("match_id").distinct()
    soon = forecasts.where(F.col("game_date") <= F.date_add(F.lit(as_of), month)).join(open_matches, "match_id", "left_semi")
    return dated.withColumn("days", F.lit(jobs.FORECAST_DAYS)).unionByName(_with_names(soon, countries, []).withColumn("days", F.lit(month)))


def _write_reports(rows: DataFrame, path: str, values: list[str], scales: DataFrame | None) -> None:
    """A CSV folder per cohort and report, in order of date, event and team.

    Values have one decimal, or those of the competition in the long report if ``scales`` are given.
    """
    for days in (jobs.FORECAST_DAYS, jobs.MONTH_DAYS):
        part = rows.where(F.col("days") == days)
        if scales is not None and days == jobs.FORECAST_DAYS:
            part = part.join(scales, "competition")
            decimals = {c: F.col("margin_scale" if c == "e_d" else "score_scale") for c in values}
        else:
            decimals = {c: F.lit(1) for c in values if c != "e_d"}
        side = lambda c: [F.col(c), rounded(F.col(f"e_{c}"), decimals[f"e_{c}"]).alias(f"e_{c}")]
        more = [rounded(F.col("e_d"), decimals["e_d"]).alias("e_d")] if "e_d" in decimals else []
        write_report_csv(part.select("competition", "game_date", "event", "city", "site", *side("team"), *side("opponent"), *more),
                         f"{path}/forecast_{days}", REPORT_ORDER)


def publish_international_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """The 90-day and 30-day reports of every cohort, with names; also written as CSV."""
    rows = international_reports(stage(spark, jobs.predict_international(spark, base), "international_forecasts"),
                                 inputs.international_matches(spark, base), inputs.team_history(spark, base), jobs.AS_OF, jobs.MONTH_DAYS, False)
    margin = F.when(F.col("days") == jobs.FORECAST_DAYS, F.col("e_d"))
    rows = stage(spark, rows.select("competition", "days", "match_id", "game_date", "event", "city", "site", "team", "e_team",
                                    "opponent", "e_opponent", margin.alias("e_d")), "international_reports")
    scales = Tables(spark, base).competitions.select("competition", "score_scale", "margin_scale")
    _write_reports(rows, run_folder(spark, "publish_international_forecasts"), ["e_team", "e_opponent", "e_d"], scales)
    return rows


def publish_zero_inflated_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """The same reports from the zero-inflated fit, with country names and each cohort's zero probability.

    ``fits`` beside the reports tells which fits converged; cohorts whose fit didn't have no forecasts.
    """
    model = jobs.zinb_model(spark, base)
    out = run_folder(spark, "publish_zero_inflated_forecasts")
    fits = model["fit"].diagnostics()
    fits.coalesce(1).write.option("header", True).csv(f"{out}/fits")
    forecasts = jobs.predict_zero_inflated(spark, base).join(fits.where("converged"), "competition", "left_semi")
    rows = international_reports(stage(spark, forecasts, "zero_inflated_forecasts"), inputs.international_matches(spark, base),
                                 inputs.team_history(spark, base), jobs.AS_OF, jobs.MONTH_DAYS, True)
    rows = stage(spark, rows.join(model["constants"].select("competition", "pz"), "competition").select(
        "competition", "days", "match_id", "game_date", "event", "city", "site", "team", "e_team", "opponent", "e_opponent", "pz"),
        "zero_inflated_reports")
    _write_reports(rows, out, ["e_team", "e_opponent"], None)
    return rows


# ---------------------------------------------------------------- season records

def season_records(results: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each team's record so far, and what it is expected to be after its remaining games.

    ``results`` has two scoring rows per played game, ``forecasts`` one row per remaining game.
    Every remaining game adds its probabilities to the expected wins, losses and ties of both sides.
    """
    ours, theirs = F.col("team_score"), F.col("opponent_score")
    flag = lambda c: c.cast("long")
    none = F.lit(0).cast("long")
    played = results.select("competition", "team", F.lit(1).cast("long").alias("played"), flag(ours > theirs).alias("won"), flag(ours < theirs).alias("lost"),
                            flag(ours == theirs).alias("tied"), ours.cast("long").alias("points_for"), theirs.cast("long").alias("points_against"),
                            none.alias("remaining"), *[F.lit(0.0).alias(c) for c in ("w", "l", "t")])
    odds = forecasts.withColumn("o", skellam_outcomes(F.col("e_home"), F.col("e_away")))
    side = lambda team, win, lose: F.struct(F.col(team).alias("team"), F.col("o")[win].alias("w"), F.col("o")[lose].alias("l"), F.col("o")["tie"].alias("t"))
    ahead = odds.select("competition", F.inline(F.array(side("home", "win", "lose"), side("away", "lose", "win"))))
    sums = ("played", "won", "lost", "tied", "points_for", "points_against")
    ahead = ahead.select("competition", "team", *[none.alias(c) for c in sums], F.lit(1).cast("long").alias("remaining"), "w", "l", "t")
    total = played.unionByName(ahead).groupBy("competition", "team").agg(*[F.sum(c).alias(c) for c in (*sums, "remaining", "w", "l", "t")])
    return total.select("competition", "team", *sums, "remaining", (F.col("won") + F.col("w")).alias("expected_won"),
                        (F.col("lost") + F.col("l")).alias("expected_lost"), (F.col("tied") + F.col("t")).alias("expected_tied"))


def project_season(spark: SparkSession, base: str) -> DataFrame:
    """Final records of all league teams in the running season, as far as results and forecasts tell."""
    model = jobs.poisson_model(spark, base)
    games = inputs.league_games(spark, base).where(F.col("season") == SEASON)
    results = res_ops.standardize_league_results(games, Tables(spark, base).competitions)
    forecasts = fixtures.predict_fixtures(fixtures.upcoming_league_fixtures(games, jobs.AS_OF), model["ratings"], model["constants"])
    return season_records(results, forecasts)


# ---------------------------------------------------------------- forecasts of unseen games

def expected_points(sides: DataFrame, coefficients: DataFrame) -> DataFrame:
    """``sides`` whose two teams the model knows, with ``mu``, the points to expect of the scoring side.

    A field that the model doesn't know has no effect, and games have none either.
    """
    random = coefficients.where("type = 'random'")
    effect = lambda factor, on, name: random.where(F.col("factor") == factor).select("competition", F.col("level").alias(on), F.col("estimate").alias(name))
    fixed = coefficients.where("type = 'fixed'")
    fields = fixed.where("factor like 'field%'").select("competition", F.expr("substring(level, 6)").alias("field"), F.col("estimate").alias("f"))
    start = fixed.where("factor = '(Intercept)'").select("competition", F.col("estimate").alias("b"))
    joined = (sides.join(start, "competition").join(effect("offense", "team", "o"), ["competition", "team"])
              .join(effect("defense", "opponent", "d"), ["competition", "opponent"]).join(fields, ["competition", "field"], "left"))
    return joined.select(*[sides[c] for c in sides.columns], F.exp(F.col("b") + F.col("o") + F.col("d") + F.coalesce("f", F.lit(0.0))).alias("mu"))


def forecast_games(sides: DataFrame) -> DataFrame:
    """One row per game from its two scoring rows: (competition, game_id, mu_a, mu_b, points_a, points_b, p).

    ``p`` is the probability that the forecast gave to the actual outcome.
    """
    pair = F.struct("team", "field", "mu", "gs")
    games = (sides.groupBy("competition", "game_id", F.least("team", "opponent").alias("x"), F.greatest("team", "opponent").alias("y"))
             .agg(F.min(pair).alias("a"), F.max(pair).alias("b"), F.count(F.lit(1)).alias("sides")).where("sides = 2"))
    odds = games.withColumn("o", skellam_outcomes(F.col("a.mu"), F.col("b.mu")))
    p = F.when(F.col("a.gs") > F.col("b.gs"), F.col("o.win")).when(F.col("a.gs") < F.col("b.gs"), F.col("o.lose")).otherwise(F.col("o.tie"))
    return odds.select("competition", "game_id", F.col("a.mu").alias("mu_a"), F.col("b.mu").alias("mu_b"),
                       F.col("a.gs").alias("points_a"), F.col("b.gs").alias("points_b"), p.alias("p"))


def forecast_errors(games: DataFrame) -> DataFrame:
    """Mean errors of points and margin per competition, and the log loss of the outcomes."""
    a, b = F.col("mu_a") - F.col("points_a"), F.col("mu_b") - F.col("points_b")
    return games.groupBy("competition").agg(
        F.count(F.lit(1)).alias("games"), F.avg((F.abs(a) + F.abs(b)) / 2).alias("points_error"),
        F.avg(F.abs(a - b)).alias("margin_error"), F.avg(-F.log("p")).alias("log_loss"))


def unseen_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Forecasts of the games of each competition's last year, from a fit on the two years before it."""
    comps = Tables(spark, base).competitions
    last = F.col("fit_last_year")
    earlier = comps.withColumns({"fit_first_year": last - 2, "fit_last_year": last - 1, "base_year": last - 3})
    own = comps.withColumns({"fit_first_year": last, "base_year": last - 1})
    results = stage(spark, inputs.all_results(spark, base), "backtest_results")
    frame = stage(spark, res_ops.training_frame(results, earlier), "backtest_frame")
    if frame.isEmpty():
        sides = res_ops.training_frame(results, own).withColumn("mu", F.lit(0.0)).limit(0)
    else:
        coefficients = fit_poisson_mixed(spark, frame, comps).coefficients(with_games=False)
        sides = expected_points(res_ops.training_frame(results, own), coefficients)
    return forecast_games(sides)


def backtest_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """How far the model is off on games it hasn't seen, per competition."""
    return forecast_errors(unseen_forecasts(spark, base))
