"""Scoring rows: each played game mirrored into one row per scoring side.

``field`` is seen from the scoring side: ``offense_home`` when the scorer is at home,
``defense_home`` when the scorer is away and ``neutral`` on neutral ground. The
mirror is one ``inline`` of a two-element array, so each game is scanned once.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovalrank.sources.league_feed import PLACEHOLDER_TEAM

logger = logging.getLogger(__name__)

RESULT_COLUMNS = [
    "competition", "game_id", "field", "year", "game_date", "team", "opponent",
    "team_score", "opponent_score",
]

INTERNATIONAL_COLUMNS = [
    "competition", "match_id", "year", "game_date", "team_id", "team", "team_country",
    "opponent_id", "opponent", "opponent_country", "field", "team_score", "opponent_score",
]

FRAME_COLUMNS = ["competition", "game_id", "year", "field", "team", "opponent", "gs", "w", "weight"]

SWAP_FIELD = {"offense_home": "defense_home", "defense_home": "offense_home", "neutral": "neutral"}


def swapped_field(field: Column) -> Column:
    """The field seen from the other side."""
    return (F.when(field == "offense_home", F.lit("defense_home"))
            .when(field == "defense_home", F.lit("offense_home"))
            .otherwise(field))


def mirror(df: DataFrame, keep: list[str], side_a: dict[str, Column],
           side_b: dict[str, Column]) -> DataFrame:
    """Two rows per input row, from two dicts of output column -> expression."""
    a = F.struct(*[v.alias(k) for k, v in side_a.items()])
    b = F.struct(*[v.alias(k) for k, v in side_b.items()])
    return df.select(*keep, F.inline(F.array(a, b)))


def standardize_league_results(games: DataFrame, competitions: DataFrame) -> DataFrame:
    """Played league games inside each competition's result years, two rows each.

    A game is played when both scores are present (0-0 counts unless the competition
    marks it as unplayed). Its year is the kick-off year, else the season.
    Placeholder fixtures are dropped.
    """
    cfg = competitions.select("competition", "first_year", "last_year", "drop_nil_nil")
    played = (
        games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
        .where((F.col("home_team") != PLACEHOLDER_TEAM) & (F.col("away_team") != PLACEHOLDER_TEAM))
        .withColumn("year", F.coalesce(F.year("kickoff"), F.col("season")).cast("int"))
        .withColumn("game_date", F.to_date("kickoff"))
        .join(cfg, "competition")
        .where(F.col("year").between(F.col("first_year"), F.col("last_year")))
        .where(~(F.col("drop_nil_nil") & (F.col("home_score") == 0) & (F.col("away_score") == 0)))
    )
    out = mirror(
        played, ["competition", "game_id", "year", "game_date"],
        {"field": F.lit("offense_home"), "team": F.col("home_team"),
         "opponent": F.col("away_team"), "team_score": F.col("home_score"),
         "opponent_score": F.col("away_score")},
        {"field": F.lit("defense_home"), "team": F.col("away_team"),
         "opponent": F.col("home_team"), "team_score": F.col("away_score"),
         "opponent_score": F.col("home_score")},
    )
    return out.select(*RESULT_COLUMNS)


def match_sides(matches: DataFrame) -> DataFrame:
    """Side A (team) and side B (opponent) of each match as separate rows."""
    return matches.select(
        "match_id", F.to_date("kickoff").alias("game_date"),
        F.inline(F.array(
            F.struct(F.lit("A").alias("side"), F.col("team_id").alias("side_team_id")),
            F.struct(F.lit("B").alias("side"), F.col("opponent_id").alias("side_team_id")),
        )),
    ).withColumn("side_team_id", F.col("side_team_id").try_cast("int"))


def _in_period(day: Column, frm: Column, until: Column) -> Column:
    """Inclusive validity test with open (null) bounds."""
    return (frm.isNull() | (day >= frm)) & (until.isNull() | (day <= until))


def resolve_teams_as_of(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Name and country of each match side valid on the match date.

    An interval join: equal team id, and the date inside the naming period. The
    equality lets Spark hash-join (the history is small and broadcast by size) with
    the period test as a residual filter, never a Cartesian product. Overlapping
    periods give several rows; a side with no period gives none.
    """
    sides = match_sides(matches)
    h = history.select(
        F.col("team_id").alias("h_team_id"), "name", "country_name", "sport_id", "type_id",
        "valid_from", "valid_until")
    joined = sides.join(
        h, (F.col("side_team_id") == F.col("h_team_id"))
        & _in_period(F.col("game_date"), F.col("valid_from"), F.col("valid_until")))
    return joined.select(
        "match_id", "side", F.col("side_team_id").alias("team_id"), "name", "country_name",
        "sport_id", "type_id", "valid_from")


def _side_history(history: DataFrame, prefix: str) -> DataFrame:
    return history.select(
        F.col("team_id").alias(f"{prefix}_hid"),
        F.col("name").alias(f"{prefix}_name"),
        F.col("country_name").alias(f"{prefix}_country"),
        F.col("sport_id").alias(f"{prefix}_sport"),
        F.col("type_id").alias(f"{prefix}_type"),
        F.col("valid_from").alias(f"{prefix}_from"),
        F.col("valid_until").alias(f"{prefix}_until"),
    )


def resolved_matches(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Matches with both sides resolved as of the match date (one row per period pair).

    Two lookups against the small history table instead of a self-join of sides, so
    the match table is never shuffled for them.
    """
    m = matches.withColumn("game_date", F.to_date("kickoff")) \
        .withColumn("a_id", F.col("team_id").try_cast("int")) \
        .withColumn("b_id", F.col("opponent_id").try_cast("int"))
    a = _side_history(history, "a")
    b = _side_history(history, "b")
    m = m.join(a, (F.col("a_id") == F.col("a_hid"))
               & _in_period(F.col("game_date"), F.col("a_from"), F.col("a_until")))
    m = m.join(b, (F.col("b_id") == F.col("b_hid"))
               & _in_period(F.col("game_date"), F.col("b_from"), F.col("b_until")))
    return m


def cohort_matches(matches: DataFrame, history: DataFrame, competitions: DataFrame) -> DataFrame:
    """Resolved matches tagged with every international cohort both sides belong to."""
    cfg = competitions.where(F.col("kind") == "international").select(
        "competition", F.col("sport_id").alias("c_sport"), F.col("type_id").alias("c_type"),
        "first_year", "last_year", "drop_nil_nil")
    res = resolved_matches(matches, history)
    return res.join(
        cfg, (F.col("a_sport") == F.col("c_sport")) & (F.col("a_type") == F.col("c_type"))
        & (F.col("b_sport") == F.col("c_sport")) & (F.col("b_type") == F.col("c_type")))


def site_field(venue_country: Column, team_country: Column, opponent_country: Column) -> Column:
    """Field of the side whose country is ``team_country``; unknown venue is neutral."""
    return (F.when(venue_country == team_country, F.lit("offense_home"))
            .when(venue_country == opponent_country, F.lit("defense_home"))
            .otherwise(F.lit("neutral")))


def standardize_international_results(matches: DataFrame, history: DataFrame,
                                      competitions: DataFrame) -> DataFrame:
    """Played international matches of each cohort, two rows each, with names as of date.

    Played means status C with both scores present and, where the cohort marks 0-0
    as unplayed, not 0-0.
    """
    played = matches.where(
        (F.col("status") == "C") & F.col("team_score").isNotNull()
        & F.col("opponent_score").isNotNull())
    c = cohort_matches(played, history, competitions)
    c = c.withColumn("year", F.year("kickoff").cast("int")).where(
        F.col("year").between(F.col("first_year"), F.col("last_year"))
        & ~(F.col("drop_nil_nil") & (F.col("team_score") == 0) & (F.col("opponent_score") == 0)))
    field_a = site_field(F.col("venue_country"), F.col("a_country"), F.col("b_country"))
    out = mirror(
        c, ["competition", "match_id", "year", "game_date"],
        {"team_id": F.col("a_id"), "team": F.col("a_name"), "team_country": F.col("a_country"),
         "opponent_id": F.col("b_id"), "opponent": F.col("b_name"),
         "opponent_country": F.col("b_country"), "field": field_a,
         "team_score": F.col("team_score"), "opponent_score": F.col("opponent_score")},
        {"team_id": F.col("b_id"), "team": F.col("b_name"), "team_country": F.col("b_country"),
         "opponent_id": F.col("a_id"), "opponent": F.col("a_name"),
         "opponent_country": F.col("a_country"), "field": swapped_field(field_a),
         "team_score": F.col("opponent_score"), "opponent_score": F.col("team_score")},
    )
    return out.select(*INTERNATIONAL_COLUMNS)


def international_as_results(intl: DataFrame) -> DataFrame:
    """International rows in the league result shape, ids as the team keys."""
    return intl.select(
        "competition", F.col("match_id").alias("game_id"), "field", "year", "game_date",
        F.col("team_id").cast("string").alias("team"),
        F.col("opponent_id").cast("string").alias("opponent"),
        "team_score", "opponent_score")


def weight_of(w: Column, weighting: Column) -> Column:
    """Effective recency weight: w squared, w, or 1."""
    return (F.when(weighting == "squared", (w * w).cast("double"))
            .when(weighting == "linear", w.cast("double"))
            .otherwise(F.lit(1.0)))


def training_frame(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Distinct scoring rows of each competition's fit window with recency weights.

    ``w = year - base_year`` and rows with ``w <= 0`` are left out. A weight column
    replaces copying rows ``w`` times.
    """
    cfg = competitions.select("competition", "fit_first_year", "fit_last_year", "base_year",
                              "weighting")
    f = (
        results.join(cfg, "competition")
        .where(F.col("year").between(F.col("fit_first_year"), F.col("fit_last_year")))
        .select("competition", "game_id", "year", "field", "team", "opponent",
                F.col("team_score").cast("double").alias("gs"),
                (F.col("year") - F.col("base_year")).cast("int").alias("w"), "weighting")
        .where(F.col("w") > 0)
        .dropDuplicates(["competition", "game_id", "year", "field", "team", "opponent", "gs"])
    )
    return f.withColumn("weight", weight_of(F.col("w"), F.col("weighting"))).select(*FRAME_COLUMNS)


def frame_problems(frame: DataFrame, competitions: DataFrame) -> DataFrame:
    """Competitions whose frame cannot be fitted: empty, or non-finite gs or weight."""
    bad = frame.groupBy("competition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.isnan("gs") | F.col("gs").isNull()
                   | (F.abs("gs") == float("inf"))).alias("bad_gs"),
        F.count_if(F.isnan("weight") | F.col("weight").isNull() | (F.col("weight") <= 0)
                   | (F.abs("weight") == float("inf"))).alias("bad_weight"),
    )
    allc = competitions.select("competition").join(bad, "competition", "left")
    return allc.select(
        "competition",
        F.when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit("empty_frame"))
        .when(F.col("bad_gs") > 0, F.lit("non_finite_gs"))
        .when(F.col("bad_weight") > 0, F.lit("non_finite_weight")).alias("problem"),
    ).where(F.col("problem").isNotNull())


def usable_frame(frame: DataFrame, competitions: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rows of the competitions that can be fitted, and the problem of each one that fails.

    A failed competition is logged by name and stops none of the others.
    """
    failed = {r["competition"]: r["problem"] for r in frame_problems(frame, competitions).dropna(subset="competition").collect()}
    for name, problem in sorted(failed.items()):
        logger.warning("competition %s can't be fitted: %s", name, problem)
    return (frame.where(~F.col("competition").isin(*failed)) if failed else frame), failed


def parameter_levels(frame: DataFrame) -> DataFrame:
    """Distinct levels of each model term per competition.

    ``field`` levels are fixed; ``offense`` (scoring team), ``defense`` (conceding
    team) and ``game_id`` levels are random.
    """
    lv = frame.select(
        "competition",
        F.inline(F.array(
            F.struct(F.lit("field").alias("parameter"), F.lit("fixed").alias("type"),
                     F.col("field").alias("level")),
            F.struct(F.lit("offense").alias("parameter"), F.lit("random").alias("type"),
                     F.col("team").alias("level")),
            F.struct(F.lit("defense").alias("parameter"), F.lit("random").alias("type"),
                     F.col("opponent").alias("level")),
            F.struct(F.lit("game_id").alias("parameter"), F.lit("random").alias("type"),
                     F.col("game_id").alias("level")),
        )),
    )
    return lv.distinct().select("competition", "parameter", "type", "level")
