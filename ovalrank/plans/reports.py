"""End-to-end runs and report files.

``rate_league_competitions`` loads every league source (fixture feeds, season result
files, scraped result pages), fits all leagues together, and writes ranking and
forecast CSV files. ``rate_international_cohorts`` does the same for the five
international cohorts with venue-aware 90-day and 30-day forecasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovalrank.models.poisson_mixed import fit_poisson_mixed
from ovalrank.operators import fixtures, ratings
from ovalrank.operators import results as res_ops
from ovalrank.plans import inputs
from ovalrank.plans.staging import run_folder, stage
from ovalrank.sources.league_feed import PLACEHOLDER_TEAM, canonicalize, load_league_games
from ovalrank.sources.result_pages import merge_results_and_fixtures, scraped_kickoffs
from ovalrank.sources.season_files import read_season_files
from ovalrank.sources.tables import Tables

AS_OF = dt.date(2026, 5, 1)
GAME_SHAPE = ["game_id", "competition", "season", "kickoff", "home_team", "away_team",
              "home_score", "away_score", "round_number"]
MAX_SCALE = 6


def rounded(value: Column, scale: Column) -> Column:
    """Round to a per-row number of decimals (0 to 6), half away from zero; beyond 6 it stays as it is."""
    out = None
    for k in range(MAX_SCALE + 1):
        expr = F.round(value, k)
        out = F.when(scale == k, expr) if out is None else out.when(scale == k, expr)
    return out.when(scale > MAX_SCALE, value)


def write_report_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """A folder of header CSVs per competition, rows sorted by ``order`` within and across its files."""
    (df.repartitionByRange("competition", *order).sortWithinPartitions("competition", *order)
     .write.mode("overwrite").partitionBy("competition").option("header", True).csv(path))


def write_merged_games(result_pages: DataFrame, path: str) -> DataFrame:
    """Games of scraped result and fixture pages in order of kick-off, written as header CSVs per competition."""
    games = stage(result_pages.sparkSession, merge_results_and_fixtures(scraped_kickoffs(result_pages)), "merged_games")
    write_report_csv(games, path, ["seq"])
    return games


def _report_rows(spark: SparkSession, path: str, name: str) -> DataFrame:
    back = spark.read.option("header", True).csv(path)
    return back.groupBy("competition").agg(F.count(F.lit(1)).alias("rows")) \
        .select("competition", F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")


def all_league_games(spark: SparkSession, base: str) -> DataFrame:
    """Games of every league source in one shape: feeds, season files, scraped pages.

    Each competition has one kind of source. Repeated season lines and scraped games stay games of
    their own. Team names are canonical; games without both teams are left out.
    """
    t = Tables(spark, base)
    feed = load_league_games(t.league_feed, t.team_aliases).select(*GAME_SHAPE)
    files = read_season_files(t.season_files, t.team_aliases, t.competitions).select(
        F.concat_ws("/", "source_file", F.col("line_no").cast("string")).alias("game_id"),
        "competition", "season", "kickoff", "home_team", "away_team", "home_score", "away_score",
        F.lit(None).cast("string").alias("round_number"))
    scraped = canonicalize(scraped_kickoffs(t.result_pages).select(
        F.concat_ws("/", "competition", F.col("page_id").cast("string"),
                    F.col("pos").cast("string")).alias("game_id"),
        "competition", "season", "kickoff", F.col("home").alias("home_team"),
        F.col("away").alias("away_team"), "home_score", "away_score",
        F.col("round").alias("round_number")), t.team_aliases, "home_team", "away_team")
    of = lambda games, kind: games.join(t.competitions.where(F.col("kind") == kind).select("competition"), "competition", "left_semi")
    games = of(feed, "league").unionByName(of(files, "results")).unionByName(of(scraped, "scraped"))
    named = lambda team: F.coalesce(~F.trim(team).isin("", PLACEHOLDER_TEAM), F.lit(False))
    return games.where(named("home_team") & named("away_team"))


def _ranking_and_factors(spark, results, comps, name):
    frame = stage(spark, res_ops.training_frame(results, comps), f"{name}_frame")
    bad = [r["competition"] for r in res_ops.frame_problems(frame, comps).collect()]
    present = [r["competition"] for r in frame.select("competition").distinct().collect()]
    usable = frame.where(~F.col("competition").isin(bad)) if bad else frame
    fit = fit_poisson_mixed(spark, usable, comps)
    coefs = stage(spark, fit.coefficients(), f"{name}_coefficients")
    factors = stage(spark, ratings.normalize_factors(res_ops.parameter_levels(usable), coefs, comps),
                    f"{name}_factors")
    rated = ratings.team_ratings(factors)
    sched = ratings.schedule_strength(results, rated, factors, comps)
    return fit, coefs, factors, rated, sched, [c for c in present if c not in bad]


def rate_leagues(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """League job end to end: ranking and forecasts of every league, also written as CSV."""
    comps = Tables(spark, base).competitions
    games = stage(spark, all_league_games(spark, base), "all_league_games")
    results = res_ops.standardize_league_results(games, comps)
    fit, coefs, factors, rated, sched, _ = _ranking_and_factors(spark, results, comps, "league")
    ranking = ratings.current_ranking(sched)
    forecasts = fixtures.predict_fixtures(fixtures.upcoming_league_fixtures(games, AS_OF), rated,
                                          ratings.model_constants(factors, coefs))
    out = run_folder(spark, "rate_league_competitions")
    scale = comps.select("competition", "score_scale", "margin_scale")
    rk = ranking.join(scale, "competition").select(
        "competition", "rk", "team", *[rounded(F.col(c), F.lit(2)).alias(c)
                                        for c in ("str", "ofs", "dfs", "sos")])
    write_report_csv(rk, f"{out}/ranking", ["rk"])
    fc = forecasts.join(scale, "competition").select(
        "competition", F.col("game_date").alias("date"), "home", "away",
        rounded(F.col("e_home"), F.col("score_scale")).alias("e_home"),
        rounded(F.col("e_away"), F.col("score_scale")).alias("e_away"),
        rounded(F.col("e_d"), F.col("margin_scale")).alias("e_d"))
    write_report_csv(fc, f"{out}/forecasts", ["date", "home"])
    return ranking, forecasts


def rate_league_competitions(spark: SparkSession, base: str) -> DataFrame:
    """Ranking of every league after a whole run over all league sources."""
    return rate_leagues(spark, base)[0]


def rate_league_competitions_summary(spark: SparkSession, base: str) -> DataFrame:
    """How many teams a whole run ranks and how many games it forecasts, for every league competition."""
    ranking, forecasts = rate_leagues(spark, base)
    comps = Tables(spark, base).competitions.where(F.col("kind") != "international").select("competition")
    rows = lambda df, name: df.groupBy("competition").agg(F.count(F.lit(1)).alias(name))
    counted = comps.join(rows(ranking, "ranking_rows"), "competition", "left").join(rows(forecasts, "forecast_rows"), "competition", "left")
    return counted.select("competition", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("ranking_rows", "forecast_rows")])


def competition_gates(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """(competition, result_rows, frame_rows, status): whether each competition can be rated, else the first reason why not."""
    years = competitions.select("competition", "first_year", "last_year")
    found = results.join(years, "competition").where("year between first_year and last_year").groupBy("competition").agg(F.count(F.lit(1)).alias("result_rows"))
    fields = res_ops.training_frame(results, competitions).groupBy("competition", "field").agg(F.count(F.lit(1)).alias("n"), F.max("gs").alias("most"))
    frames = (fields.join(competitions.select("competition", "baseline_field"), "competition").groupBy("competition")
              .agg(F.sum("n").alias("frame_rows"), F.max(F.col("field") == F.col("baseline_field")).alias("baseline"), F.min("most").alias("most")))
    rows = competitions.select("competition").join(found, "competition", "left").join(frames, "competition", "left").fillna(0, ["result_rows", "frame_rows"])
    status = (F.when(F.col("result_rows") == 0, "no results").when(F.col("frame_rows") == 0, "outside window")
              .when(~F.col("baseline"), "no baseline").when(F.col("most") == 0, "no points").otherwise("ready"))
    return rows.select("competition", "result_rows", "frame_rows", status.alias("status"))


def gate_competitions(spark: SparkSession, base: str) -> DataFrame:
    """Every competition with its rows to fit and whether it is ready; the list is also written as CSV."""
    comps = Tables(spark, base).competitions
    results = res_ops.standardize_league_results(all_league_games(spark, base), comps).unionByName(
        res_ops.international_as_results(inputs.international_results(spark, base)))
    gates = stage(spark, competition_gates(results, comps), "competition_gates")
    gates.coalesce(1).orderBy("competition").write.option("header", True).csv(run_folder(spark, "gate_competitions"))
    return gates


def rate_international_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """International job end to end: ranking by latest names, 90 and 30 day forecasts."""
    from ovalrank.plans import jobs

    t = Tables(spark, base)
    comps = t.competitions
    m = jobs.poisson_model(spark, base)
    intl_comps = comps.where(F.col("kind") == "international").select("competition")
    rated = m["ratings"].join(intl_comps, "competition", "left_semi")
    history = inputs.team_history(spark, base)
    # Results and both forecasts read the matches, so their pages are parsed once.
    matches = stage(spark, inputs.international_matches(spark, base), "international_matches")
    results = res_ops.international_as_results(res_ops.standardize_international_results(matches, history, comps))
    sched = ratings.schedule_strength(results, rated, m["factors"], comps)
    ranking = stage(spark, ratings.current_ranking(sched, ratings.latest_names(history)), "international_ranking")
    f90 = fixtures.predict_international(
        fixtures.upcoming_international_fixtures(matches, history, comps, AS_OF, 90),
        rated, m["constants"])
    unplayed = matches.where(F.coalesce(F.col("team_score"), F.lit(0)) + F.coalesce(
        F.col("opponent_score"), F.lit(0)) == 0)
    f30 = fixtures.predict_international(
        fixtures.upcoming_international_fixtures(unplayed, history, comps, AS_OF, 30),
        rated, m["constants"])
    names = history.select(F.col("team_id").alias("_id"), F.col("country_name").alias("_cn")) \
        .dropDuplicates(["_id"])
    f30 = (f30.join(names.withColumnRenamed("_cn", "team"), F.col("team_id") == F.col("_id"), "left")
           .drop("_id")
           .join(names.withColumnRenamed("_cn", "opponent"), F.col("opponent_id") == F.col("_id"), "left")
           .drop("_id"))
    out = run_folder(spark, "rate_international_cohorts")
    scale = comps.select("competition", "score_scale", "margin_scale")
    write_report_csv(ranking.select("competition", "rk", "team",
                                    *[rounded(F.col(c), F.lit(2)).alias(c)
                                      for c in ("str", "ofs", "dfs", "sos")]),
                     f"{out}/ranking", ["rk"])
    write_report_csv(f90.join(scale, "competition").select(
        "competition", F.col("game_date").alias("date"), "event", "city", "site",
        F.col("team_id").alias("team"), rounded(F.col("e_team"), F.col("score_scale")).alias("e_team"),
        F.col("opponent_id").alias("opponent"),
        rounded(F.col("e_opponent"), F.col("score_scale")).alias("e_opponent"),
        rounded(F.col("e_d"), F.col("margin_scale")).alias("e_d")),
        f"{out}/forecast_90", ["date", "event", "team"])
    write_report_csv(f30.join(scale, "competition").select(
        "competition", F.col("game_date").alias("date"), "event", "city", "site", "team",
        rounded(F.col("e_team"), F.col("score_scale")).alias("e_team"), "opponent",
        rounded(F.col("e_opponent"), F.col("score_scale")).alias("e_opponent")),
        f"{out}/forecast_30", ["date", "event", "team"])
    return ranking


def write_reports(spark: SparkSession, base: str) -> DataFrame:
    """Ranking and league forecast CSVs at each competition's decimals; lists the files."""
    from ovalrank.plans import jobs

    comps = Tables(spark, base).competitions
    scale = comps.select("competition", "score_scale", "margin_scale")
    out = run_folder(spark, "reports")
    rk = jobs.current_ranking(spark, base).select(
        "competition", "rk", "team", *[rounded(F.col(c), F.lit(2)).alias(c)
                                        for c in ("str", "ofs", "dfs", "sos")])
    write_report_csv(rk, f"{out}/ranking", ["rk"])
    fc = jobs.predict_fixtures(spark, base).join(scale, "competition").select(
        "competition", F.col("game_date").alias("date"), "home", "away",
        rounded(F.col("e_home"), F.col("score_scale")).alias("e_home"),
        rounded(F.col("e_away"), F.col("score_scale")).alias("e_away"),
        rounded(F.col("e_d"), F.col("margin_scale")).alias("e_d"))
    write_report_csv(fc, f"{out}/forecasts", ["date", "home"])
    return _report_rows(spark, f"{out}/ranking", "ranking").unionByName(
        _report_rows(spark, f"{out}/forecasts", "forecasts"))


def load_international_tables(spark: SparkSession, base: str) -> DataFrame:
    """Write flat games, countries, lookups and team history; list the written tables."""
    from ovalrank.sources import international as intl

    t = Tables(spark, base)
    out = run_folder(spark, "international_tables")
    countries = intl.flatten_country_pages(t.country_pages)
    tables = {
        "games": intl.flatten_match_pages(t.match_pages, keep_json=True),
        "countries": countries,
        "lookups": intl.extract_lookups(t.country_pages),
        "teams": intl.build_team_history(countries),
    }
    rows = []
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        rows.append((name, f"{out}/{name}", spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(rows, "table string, path string, rows long")
