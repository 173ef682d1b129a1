"""The jobs: each takes a session and the folder of input tables and returns a table.

Jobs that need a fitted model share one fit per session and folder: the frame, the
coefficients, factors and ratings are staged once (see :mod:`ovalrank.plans.staging`)
and every later job reads the staged tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovalrank.functions.probability import margin_probabilities, skellam_outcomes
from ovalrank.models.poisson_mixed import fit_poisson_mixed as fit_mixed
from ovalrank.operators import checks, fixtures, ratings, rest
from ovalrank.operators import results as res_ops
from ovalrank.plans import inputs
from ovalrank.plans.staging import run_folder, stage
from ovalrank.sources import international as intl
from ovalrank.sources import league_feed as feed_src
from ovalrank.sources.tables import Tables

AS_OF = dt.date(2026, 5, 1)
FORECAST_DAYS = 90
MONTH_DAYS = 30
MEN = "men"
PAIRS_COMPETITION = "harbour_junior_league"
HOST_OFFENSE, HOST_DEFENSE = 0.1015, -0.1339
AUDIT_YEAR = 2015
REST_YEARS = (2003, 2015)
MIN_GAMES, MIN_GAMES_YEARS = 10, (2021, 2026)
NB_SIZES = (6.0, 4.0)
MAX_MARGIN = 60

_MODELS: dict = {}


#: Tables from which the models are fitted.
MODEL_TABLES = ("competitions", "team_aliases", "league_feed", "match_pages", "country_pages", "tiers")


def _key(spark: SparkSession, base: str, kind: str):
    """Session, folder and state of its files: a model is fitted anew once a table has changed."""
    folder = base.rstrip("/")
    files = spark.read.format("binaryFile").load([f"{folder}/{name}.parquet" for name in MODEL_TABLES])
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return (spark.sparkContext.applicationId, folder, tuple(state), kind)


def poisson_model(spark: SparkSession, base: str) -> dict:
    """Fit the Poisson mixed model for every competition once per session and state of the tables."""
    key = _key(spark, base, "poisson")
    if key in _MODELS:
        return _MODELS[key]
    t = Tables(spark, base)
    comps = t.competitions
    frame = stage(spark, inputs.frame(spark, base), "frame")
    usable, failed = res_ops.usable_frame(frame, comps)
    fit = fit_mixed(spark, usable, comps)
    coefs = stage(spark, fit.coefficients(), "coefficients")
    levels = res_ops.parameter_levels(frame)
    factors = stage(spark, ratings.normalize_factors(levels, coefs, comps), "factors")
    rated = ratings.team_ratings(factors)
    constants = ratings.model_constants(factors, coefs)
    model = {"frame": frame, "fit": fit, "coefs": coefs, "levels": levels,
             "factors": factors, "ratings": rated, "constants": constants,
             "excluded": list(failed)}
    _MODELS[key] = model
    return model


# ---------------------------------------------------------------- sources

def load_league_games(spark: SparkSession, base: str) -> DataFrame:
    return inputs.league_games(spark, base)


def canonicalize_team_names(spark: SparkSession, base: str) -> DataFrame:
    from ovalrank.sources.season_files import parse_season_lines

    t = Tables(spark, base)
    lines = parse_season_lines(t.season_files, t.competitions)
    return feed_src.canonical_team_names(t.league_feed, lines, t.team_aliases)


def validate_league_feed(spark: SparkSession, base: str) -> DataFrame:
    return feed_src.validate_league_feed(Tables(spark, base).league_feed)


def read_season_files(spark: SparkSession, base: str) -> DataFrame:
    from ovalrank.sources.season_files import read_season_files as read

    t = Tables(spark, base)
    return read(t.season_files, t.team_aliases, t.competitions)


def flatten_match_pages(spark: SparkSession, base: str) -> DataFrame:
    return inputs.international_matches(spark, base)


def flatten_country_pages(spark: SparkSession, base: str) -> DataFrame:
    return intl.flatten_country_pages(Tables(spark, base).country_pages)


def extract_lookups(spark: SparkSession, base: str) -> DataFrame:
    return intl.extract_lookups(Tables(spark, base).country_pages)


def build_team_history(spark: SparkSession, base: str) -> DataFrame:
    return inputs.team_history(spark, base)


def resolve_teams_as_of(spark: SparkSession, base: str) -> DataFrame:
    return res_ops.resolve_teams_as_of(inputs.international_matches(spark, base),
                                       inputs.team_history(spark, base))


# ---------------------------------------------------------------- results and frame

def standardize_league_results(spark: SparkSession, base: str) -> DataFrame:
    return inputs.league_results(spark, base)


def standardize_international_results(spark: SparkSession, base: str) -> DataFrame:
    return inputs.international_results(spark, base)


def training_frame(spark: SparkSession, base: str) -> DataFrame:
    """The frame of every competition that can be fitted; the others fail by name in the log."""
    frame = stage(spark, inputs.frame(spark, base), "frame")
    return res_ops.usable_frame(frame, Tables(spark, base).competitions)[0]


def parameter_levels(spark: SparkSession, base: str) -> DataFrame:
    return res_ops.parameter_levels(inputs.frame(spark, base))


def validate_results(spark: SparkSession, base: str) -> DataFrame:
    return checks.validate_results(inputs.all_results(spark, base), Tables(spark, base).competitions)


# ---------------------------------------------------------------- model and ratings

def fit_poisson_mixed(spark: SparkSession, base: str) -> DataFrame:
    return poisson_model(spark, base)["coefs"]


def fit_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    return poisson_model(spark, base)["fit"].diagnostics()


def normalize_factors(spark: SparkSession, base: str) -> DataFrame:
    return poisson_model(spark, base)["factors"]


def coefficient_coverage(spark: SparkSession, base: str) -> DataFrame:
    m = poisson_model(spark, base)
    return ratings.coefficient_coverage(m["levels"], m["coefs"])


def team_ratings(spark: SparkSession, base: str) -> DataFrame:
    return poisson_model(spark, base)["ratings"]


def schedule_strength(spark: SparkSession, base: str) -> DataFrame:
    """Schedule factors of every rated team, also stored with a folder per competition."""
    m = poisson_model(spark, base)
    return stage(spark, ratings.schedule_strength(inputs.all_results(spark, base), m["ratings"], m["factors"],
                                                  Tables(spark, base).competitions), "schedule_factors")


def current_ranking(spark: SparkSession, base: str) -> DataFrame:
    names = ratings.latest_names(inputs.team_history(spark, base))
    return ratings.named_ranking(schedule_strength(spark, base), names, Tables(spark, base).competitions)


def label_teams(spark: SparkSession, base: str) -> DataFrame:
    m = poisson_model(spark, base)
    kinds = Tables(spark, base).competitions.where(F.col("kind") == "international") \
        .select("competition")
    rated = m["ratings"].join(kinds, "competition", "left_semi")
    return ratings.label_teams(rated, inputs.team_history(spark, base), AS_OF)


# ---------------------------------------------------------------- fixtures and forecasts

def upcoming_league_fixtures(spark: SparkSession, base: str) -> DataFrame:
    return fixtures.upcoming_league_fixtures(inputs.league_games(spark, base), AS_OF)


def predict_fixtures(spark: SparkSession, base: str) -> DataFrame:
    m = poisson_model(spark, base)
    return fixtures.predict_fixtures(upcoming_league_fixtures(spark, base), m["ratings"],
                                     m["constants"])


def predict_pairs(spark: SparkSession, base: str) -> DataFrame:
    m = poisson_model(spark, base)
    pairs = fixtures.same_letter_pairs(m["ratings"], PAIRS_COMPETITION)
    return fixtures.predict_pairs(pairs, m["ratings"], m["constants"])


def upcoming_international_fixtures(spark: SparkSession, base: str) -> DataFrame:
    return fixtures.upcoming_international_fixtures(
        inputs.international_matches(spark, base), inputs.team_history(spark, base),
        Tables(spark, base).competitions, AS_OF, FORECAST_DAYS)


def predict_international(spark: SparkSession, base: str) -> DataFrame:
    m = poisson_model(spark, base)
    return fixtures.predict_international(upcoming_international_fixtures(spark, base),
                                          m["ratings"], m["constants"])


def matchup_matrix(spark: SparkSession, base: str) -> DataFrame:
    m = poisson_model(spark, base)
    return fixtures.matchup_matrix(m["ratings"], m["constants"], MEN, HOST_OFFENSE, HOST_DEFENSE)


def tier_profiles(spark: SparkSession, base: str) -> DataFrame:
    m = poisson_model(spark, base)
    return checks.tier_profiles(m["ratings"], Tables(spark, base).tiers, m["constants"], MEN) \
        .drop("competition")


def tier_matchup(spark: SparkSession, base: str) -> DataFrame:
    m = poisson_model(spark, base)
    prof = checks.tier_profiles(m["ratings"], Tables(spark, base).tiers, m["constants"], MEN)
    return checks.tier_matchup(prof)


def missing_venue_audit(spark: SparkSession, base: str) -> DataFrame:
    return fixtures.missing_venue_audit(inputs.international_matches(spark, base),
                                        inputs.team_history(spark, base), AUDIT_YEAR)


# ---------------------------------------------------------------- probabilities

def _match_expectations(spark: SparkSession, base: str) -> DataFrame:
    live = Tables(spark, base).live_states
    return live.groupBy("match_id").agg(F.max("expected_a").alias("mu1"),
                                        F.max("expected_b").alias("mu2"))


def outcome_probabilities(spark: SparkSession, base: str) -> DataFrame:
    m = _match_expectations(spark, base)
    o = skellam_outcomes(F.col("mu1"), F.col("mu2"))
    return m.select("match_id", "mu1", "mu2", o["win"].alias("win"), o["lose"].alias("lose"),
                    o["tie"].alias("tie"))


def in_game_probabilities(spark: SparkSession, base: str) -> DataFrame:
    from ovalrank.operators.live import in_game_probabilities as live_probs

    states = Tables(spark, base).live_states.dropDuplicates(["state_id"])
    return live_probs(states)


def margin_distribution(spark: SparkSession, base: str) -> DataFrame:
    m = _match_expectations(spark, base)
    udf = margin_probabilities(NB_SIZES[0], NB_SIZES[1], MAX_MARGIN)
    arr = m.select("match_id", udf(F.col("mu1"), F.col("mu2")).alias("p"))
    return arr.select("match_id", F.posexplode("p").alias("i", "p")).select(
        "match_id", (F.col("i") - MAX_MARGIN).cast("int").alias("margin"), "p")


# ---------------------------------------------------------------- rest study

def _men_results(spark: SparkSession, base: str, years: tuple[int, int]) -> DataFrame:
    r = inputs.international_results(spark, base)
    return r.where((F.col("competition") == MEN) & F.col("year").between(*years))


def rest_days(spark: SparkSession, base: str) -> DataFrame:
    out = rest.rest_days(_men_results(spark, base, REST_YEARS))
    return out.select("match_id", "team_id", "opponent_id", "game_date", "team_rest",
                      "opponent_rest")


def bucket_rest(spark: SparkSession, base: str) -> DataFrame:
    return rest.bucket_rest(rest_days(spark, base)).select(
        "match_id", "team_id", "opponent_id", "team_bucket", "opponent_bucket")


def restrict_to_tiers(spark: SparkSession, base: str) -> DataFrame:
    r = inputs.international_results(spark, base).where(F.col("competition") == MEN)
    return rest.restrict_to_tiers(r, Tables(spark, base).tiers).select(
        "match_id", "team_id", "opponent_id", "field", "team_score", "opponent_score")


def require_min_games(spark: SparkSession, base: str) -> DataFrame:
    r = inputs.international_results(spark, base).where(
        F.col("year").between(*MIN_GAMES_YEARS))
    return rest.require_min_games(r, MIN_GAMES).select(
        "competition", "match_id", "team_id", "opponent_id", "field", "team_score")


def short_turnarounds(spark: SparkSession, base: str) -> DataFrame:
    m = inputs.international_matches(spark, base).where(
        (F.year("kickoff") == AUDIT_YEAR) & (F.col("status") == "C")
        & F.col("team_score").isNotNull() & F.col("opponent_score").isNotNull()
        & ~((F.col("team_score") == 0) & (F.col("opponent_score") == 0)))
    return rest.short_turnarounds(m)


# ---------------------------------------------------------------- scraped pages

def extract_scraped_matches(spark: SparkSession, base: str) -> DataFrame:
    from ovalrank.sources.result_pages import extract_scraped_matches as extract

    return extract(Tables(spark, base).result_pages)


def parse_scraped_kickoffs(spark: SparkSession, base: str) -> DataFrame:
    from ovalrank.sources.result_pages import scraped_kickoffs

    return scraped_kickoffs(Tables(spark, base).result_pages).select(
        "page_id", "pos", "time_label", "kickoff")


def merge_results_and_fixtures(spark: SparkSession, base: str) -> DataFrame:
    """Scraped results and fixtures by kick-off, also written as a CSV per competition."""
    from ovalrank.plans.reports import write_merged_games

    return write_merged_games(Tables(spark, base).result_pages, run_folder(spark, "merged_games"))


def fit_poisson_fixed(spark: SparkSession, base: str) -> DataFrame:
    """Teams as fixed effects in a weighted Poisson regression per competition."""
    from ovalrank.models.poisson_mixed import fit_poisson_fixed as fit_fixed

    t = Tables(spark, base)
    table, _ = fit_fixed(spark, inputs.frame(spark, base), t.competitions)
    return table


# ---------------------------------------------------------------- model summary and rest study

def model_summary(spark: SparkSession, base: str) -> DataFrame:
    """Counts, likelihood, information criteria, residuals, sds and fixed-effect tests."""
    from ovalrank.models.summary import model_summary as summarize

    m = poisson_model(spark, base)
    return summarize(spark, m["fit"], m["frame"], m["coefs"])


def rest_frame(spark: SparkSession, base: str) -> DataFrame:
    """Men's results with rest buckets, both sides tiered, unweighted, as a model frame."""
    rows = rest.bucket_rest(rest.rest_days(_men_results(spark, base, REST_YEARS)))
    rows = rest.restrict_to_tiers(rows, Tables(spark, base).tiers)
    return rows.select(
        "competition", F.col("match_id").alias("game_id"), "year", "field",
        F.col("team_id").cast("string").alias("team"),
        F.col("opponent_id").cast("string").alias("opponent"),
        F.col("team_score").cast("double").alias("gs"), F.lit(1.0).alias("weight"),
        "team_bucket", "opponent_bucket").dropDuplicates(
        ["competition", "game_id", "field", "team", "opponent", "gs"])


def rest_models(spark: SparkSession, base: str) -> dict:
    """The plain and the rest-effect Poisson mixed fits on the same men's frame."""
    key = _key(spark, base, "rest")
    if key in _MODELS:
        return _MODELS[key]
    comps = Tables(spark, base).competitions
    frame = stage(spark, rest_frame(spark, base), "rest_frame")
    plain = fit_mixed(spark, frame, comps)
    rested = fit_mixed(spark, frame, comps, extra_fixed=["team_bucket", "opponent_bucket"])
    model = {"frame": frame, "plain": plain, "rest": rested,
             "coefs": stage(spark, rested.coefficients(), "rest_coefficients")}
    _MODELS[key] = model
    return model


def fit_rest_effects(spark: SparkSession, base: str) -> DataFrame:
    return rest_models(spark, base)["coefs"]


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    from ovalrank.models.summary import compare_models as compare

    m = rest_models(spark, base)
    return compare(spark, {"plain": m["plain"], "rest": m["rest"]})


def rate_rest_model(spark: SparkSession, base: str) -> DataFrame:
    """The rest study end to end: the comparison plus each rest bucket's effect."""
    m = rest_models(spark, base)
    cmp = compare_models(spark, base)
    effects = m["coefs"].where((F.col("type") == "fixed") & F.col("factor").rlike("bucket"))
    return cmp.select("competition", F.lit("comparison").alias("part"), "model",
                      F.lit(None).cast("string").alias("factor"),
                      F.col("loglik").alias("value"), "chisq", "df", "p_value").unionByName(
        effects.select("competition", F.lit("rest_effect").alias("part"),
                       F.lit("rest").alias("model"), "factor", F.col("estimate").alias("value"),
                       F.lit(None).cast("double").alias("chisq"), F.lit(None).cast("int").alias("df"),
                       F.lit(None).cast("double").alias("p_value")))


# ---------------------------------------------------------------- zero-inflated model

def zinb_model(spark: SparkSession, base: str) -> dict:
    """Zero-inflated negative binomial mixed fit per competition, once per session.

    Rows are weighted by w (one copy per recency unit), not w squared. Factors,
    ratings and constants come from this model's own coefficients.
    """
    key = _key(spark, base, "zinb")
    if key in _MODELS:
        return _MODELS[key]
    comps = Tables(spark, base).competitions
    pm = poisson_model(spark, base)
    frame = pm["frame"].withColumn("weight", F.col("w").cast("double"))
    bad = pm["excluded"]
    usable = frame.where(~F.col("competition").isin(bad)) if bad else frame
    fit = fit_mixed(spark, usable, comps, family="zinb")
    coefs = stage(spark, fit.coefficients(), "zinb_coefficients")
    levels = res_ops.parameter_levels(frame)
    factors = stage(spark, ratings.normalize_factors(levels, coefs, comps), "zinb_factors")
    structural = coefs.where(F.col("type") == "structural").groupBy("competition").agg(
        F.max(F.when(F.col("factor") == "pz", F.col("estimate"))).alias("pz"),
        F.max(F.when(F.col("factor") == "alpha", F.col("estimate"))).alias("alpha"))
    constants = ratings.model_constants(factors, coefs).join(structural, "competition", "left") \
        .withColumn("nonzero", F.lit(1.0) - F.coalesce(F.col("pz"), F.lit(0.0)))
    model = {"fit": fit, "coefs": coefs, "factors": factors,
             "ratings": ratings.team_ratings(factors), "constants": constants}
    _MODELS[key] = model
    return model


def fit_zinb_mixed(spark: SparkSession, base: str) -> DataFrame:
    return zinb_model(spark, base)["coefs"]


def predict_zero_inflated(spark: SparkSession, base: str) -> DataFrame:
    """International forecasts from the zero-inflated ratings, times 1 - pz."""
    m = zinb_model(spark, base)
    fx = upcoming_international_fixtures(spark, base)
    return fixtures.predict_international(fx, m["ratings"], m["constants"], scale_col="nonzero")


def rate_zero_inflated(spark: SparkSession, base: str) -> DataFrame:
    """Zero-inflated variant end to end: ranking with schedule, pz and alpha per competition."""
    m = zinb_model(spark, base)
    comps = Tables(spark, base).competitions
    sched = ratings.schedule_strength(inputs.all_results(spark, base), m["ratings"], m["factors"], comps)
    ranking = ratings.named_ranking(sched, ratings.latest_names(inputs.team_history(spark, base)),
                                    Tables(spark, base).competitions)
    return ranking.join(m["constants"].select("competition", "pz", "alpha"), "competition", "left")


# ---------------------------------------------------------------- odds sheets and rejected rows

def read_odds_sheet(spark: SparkSession, base: str) -> DataFrame:
    """Scores, play-off flag, odds, lines and totals of the stored odds sheets."""
    from ovalrank.sources.odds_sheet import read_odds_lines

    t = Tables(spark, base)
    return read_odds_lines(t.odds_sheets, t.team_aliases)


def extract_html_table(spark: SparkSession, base: str) -> DataFrame:
    """Games of the first table of each stored schedule page."""
    from ovalrank.sources.html_tables import schedule_games

    return schedule_games(Tables(spark, base).table_pages)


def quarantine_source_rows(spark: SparkSession, base: str) -> DataFrame:
    """Write every source row that a load can't read to a quarantine table, and return it."""
    from ovalrank.sources.quarantine import quarantine_rows

    t = Tables(spark, base)
    path = run_folder(spark, "quarantine")
    quarantine_rows(t.league_feed, t.season_files, t.odds_sheets).write.partitionBy("source").parquet(path)
    rows = spark.read.parquet(path)
    return rows.select("source", "source_file", "line_no", "reason", "text", "n")
