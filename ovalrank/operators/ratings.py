"""From fitted coefficients to factors, team ratings, schedule strength and ranking.

``offensive`` multiplies the points a team scores and ``defensive`` the points it
concedes, so a lower defensive factor is better; ``strength = offensive /
defensive``. All tables here are team-sized, so their joins are broadcast by size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCHEDULE_FIRST_YEAR = 2012

RATING_COLUMNS = ["competition", "team", "offensive", "defensive", "strength"]
SCHEDULE_COLUMNS = RATING_COLUMNS + [
    "schedule_offensive", "schedule_defensive", "schedule_strength",
    "schedule_offensive_all", "schedule_defensive_all"]


def _coef_key(parameter, level, ctype):
    """Join key of a level against the coefficient table: fixed levels use term+level."""
    factor = F.when(ctype == "fixed", F.concat(parameter, level)).otherwise(parameter)
    lv = F.when(ctype == "fixed", F.concat(parameter, level)).otherwise(level)
    return factor, lv


def coefficient_coverage(levels: DataFrame, coefs: DataFrame) -> DataFrame:
    """Each model level with its estimate (null when the fit has none), sorted."""
    factor, lv = _coef_key(F.col("parameter"), F.col("level"), F.col("type"))
    keyed = levels.select("competition", "parameter", "type", "level",
                          factor.alias("_f"), lv.alias("_l"))
    c = coefs.select(F.col("competition").alias("_c"), F.col("factor").alias("_cf"),
                     F.col("type").alias("_ct"), F.col("level").alias("_cl"), "estimate")
    out = keyed.join(c, (F.col("competition") == F.col("_c")) & (F.col("_f") == F.col("_cf"))
                     & (F.col("type") == F.col("_ct")) & (F.col("_l") == F.col("_cl")), "left")
    return (out.select("competition", "parameter", "type", "level", "estimate")
            .orderBy("competition", "parameter", "level"))


def normalize_factors(levels: DataFrame, coefs: DataFrame, competitions: DataFrame) -> DataFrame:
    """Levels of field, offense and defense with raw and multiplicative factors.

    A fixed level without an estimate is the baseline (raw 0); a random level without
    one stays null. International competitions always get a neutral field row. No
    centring is applied.
    """
    lv = levels.where(F.col("parameter").isin("field", "offense", "defense"))
    cov = coefficient_coverage(lv, coefs)
    intl = competitions.where(F.col("kind") == "international").select("competition")
    neutral = intl.select("competition", F.lit("field").alias("parameter"),
                          F.lit("fixed").alias("type"), F.lit("neutral").alias("level"),
                          F.lit(None).cast("double").alias("estimate"))
    have = cov.where((F.col("parameter") == "field") & (F.col("level") == "neutral")) \
        .select("competition")
    present = cov.select("competition").distinct()
    neutral = neutral.join(present, "competition", "left_semi").join(have, "competition", "left_anti")
    allv = cov.unionByName(neutral)
    raw = F.when(F.col("type") == "fixed", F.coalesce(F.col("estimate"), F.lit(0.0))) \
        .otherwise(F.col("estimate"))
    return allv.select("competition", "parameter", "level", "type", raw.alias("raw_factor"),
                       F.exp(raw).alias("exp_factor"))


def team_ratings(factors: DataFrame) -> DataFrame:
    """One row per offense level: offensive, defensive (same-named defense level), strength."""
    off = factors.where(F.col("parameter") == "offense").select(
        "competition", F.col("level").alias("team"), F.col("exp_factor").alias("offensive"))
    dfn = factors.where(F.col("parameter") == "defense").select(
        "competition", F.col("level").alias("team"), F.col("exp_factor").alias("defensive"))
    r = off.join(dfn, ["competition", "team"], "left")
    return r.select(*RATING_COLUMNS[:4],
                    (F.col("offensive") / F.col("defensive")).alias("strength"))


def model_constants(factors: DataFrame, coefs: DataFrame) -> DataFrame:
    """One row per competition: exp(intercept) and the three field factors (1 if absent)."""
    icpt = coefs.where(F.col("factor") == "(Intercept)").select(
        "competition", F.exp("estimate").alias("scale"))
    ff = factors.where(F.col("parameter") == "field").groupBy("competition").agg(
        *[F.max(F.when(F.col("level") == lv, F.col("exp_factor"))).alias(f"f_{lv}")
          for lv in ("offense_home", "defense_home", "neutral")])
    out = icpt.join(ff, "competition", "left")
    return out.select("competition", "scale",
                      *[F.coalesce(F.col(f"f_{lv}"), F.lit(1.0)).alias(f"f_{lv}")
                        for lv in ("offense_home", "defense_home", "neutral")])


def _geo(col):
    return F.exp(F.avg(F.log(col)))


def schedule_strength(results: DataFrame, ratings: DataFrame, factors: DataFrame,
                      competitions: DataFrame, first_year: int = SCHEDULE_FIRST_YEAR) -> DataFrame:
    """Geometric means of each rated team's opponents' ratings since ``first_year``.

    Uses every result row up to the competition's last result year, unweighted and
    with today's ratings. Opponent values that are null are skipped; a team with none
    gets null. Means are partial aggregates, so a team with many games never sits in
    one task whole.
    """
    cfg = competitions.select("competition", "last_year")
    rows = results.join(cfg, "competition").where(
        F.col("year").between(F.lit(first_year), F.col("last_year")))
    opp = ratings.select("competition", F.col("team").alias("opponent"),
                         F.col("offensive").alias("o_off"), F.col("defensive").alias("o_def"),
                         F.col("strength").alias("o_str"))
    ff = factors.where(F.col("parameter") == "field").select(
        "competition", F.col("level").alias("field"), F.col("exp_factor").alias("ffac"))
    j = rows.join(opp, ["competition", "opponent"], "left").join(ff, ["competition", "field"], "left")
    agg = j.groupBy("competition", "team").agg(
        _geo(F.col("o_off")).alias("schedule_offensive"),
        _geo(F.col("o_def")).alias("schedule_defensive"),
        _geo(F.col("o_str")).alias("schedule_strength"),
        _geo(F.col("o_off") / F.col("ffac")).alias("schedule_offensive_all"),
        _geo(F.col("o_def") * F.col("ffac")).alias("schedule_defensive_all"),
    )
    return ratings.join(agg, ["competition", "team"], "left").select(*SCHEDULE_COLUMNS)


def latest_names(history: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One display name per team id: valid on ``as_of``, else the latest period.

    Ties go to the alphabetically first name. With ``as_of`` None the latest period
    is used.
    """
    contains = F.lit(False)
    if as_of is not None:
        d = F.lit(as_of)
        contains = (F.col("valid_from").isNull() | (F.col("valid_from") <= d)) & \
                   (F.col("valid_until").isNull() | (F.col("valid_until") >= d))
    start = F.coalesce(F.unix_date("valid_from"), F.lit(-10 ** 8))
    key = F.struct(F.when(contains, 0).otherwise(1).alias("a"), (-start).alias("b"),
                   F.col("name").alias("name"))
    return history.groupBy("team_id").agg(F.min(key)["name"].alias("name"))


def label_teams(ratings: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """International ratings with one display name per team id."""
    names = latest_names(history, as_of)
    r = ratings.withColumn("team_id", F.col("team").try_cast("int"))
    return r.join(names, "team_id", "left").select("competition", "team_id", "name", "strength")


def current_ranking(schedule: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Rank per competition by log strength (unrounded), nulls last, ties by team.

    ``names`` (team_id, name) relabels international teams, whose keys are ids.
    The window is partitioned by competition over a team-sized table.
    """
    s = schedule
    if names is not None:
        s = s.join(names.select(F.col("team_id").cast("string").alias("_tid"), "name"),
                   F.col("team") == F.col("_tid"), "left") \
            .withColumn("team", F.coalesce(F.col("name"), F.col("team"))).drop("_tid", "name")
    w = Window.partitionBy("competition").orderBy(F.desc_nulls_last("str"), F.asc("team"))
    out = s.select("competition", "team", F.log("strength").alias("str"),
                   F.log("offensive").alias("ofs"), F.log("defensive").alias("dfs"),
                   F.log("schedule_strength").alias("sos"))
    return out.withColumn("rk", F.row_number().over(w).cast("int")).select(
        "competition", "rk", "team", "str", "ofs", "dfs", "sos")


def named_ranking(schedule: DataFrame, names: DataFrame, competitions: DataFrame) -> DataFrame:
    """``current_ranking`` of all competitions; only international teams, whose keys are ids, take their names from ``names``."""
    abroad = competitions.where(F.col("kind") == "international").select("competition")
    return (current_ranking(schedule.join(abroad, "competition", "left_semi"), names)
            .unionByName(current_ranking(schedule.join(abroad, "competition", "left_anti"))))
