"""League fixture feeds: typed current games, canonical team names and feed checks.

A feed line is a snapshot of one fixture (competition, season, match_number). A match
is listed before kick-off, again with its result, and sometimes once more with a
corrected result; the newest ``loaded_at`` is the truth, ties going to the later line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovalrank.functions.parsing import (
    FEED_KICKOFF_PATTERNS,
    STRICT_RESULT_PATTERN,
    name_key,
    parse_score_pair,
    to_wall_clock,
)

PLACEHOLDER_TEAM = "To be announced"

GAME_COLUMNS = [
    "game_id", "competition", "season", "match_number", "round_number", "kickoff",
    "location", "home_team", "away_team", "home_score", "away_score", "loaded_at",
]

_SNAPSHOT_FIELDS = ["round_number", "kickoff", "location", "home_team", "away_team", "result"]


def alias_map(team_aliases: DataFrame) -> DataFrame:
    """One canonical name per (competition, spelling key).

    The key is the alias trimmed and lower-cased. Repeated alias rows collapse; if a
    spelling were mapped to two names the smaller one is taken, so runs agree.
    """
    return (
        team_aliases.select("competition", name_key(F.col("alias")).alias("alias_key"),
                            F.col("team").alias("canonical"))
        .groupBy("competition", "alias_key")
        .agg(F.min("canonical").alias("canonical"))
    )


def canonicalize(df: DataFrame, aliases: DataFrame, *name_cols: str) -> DataFrame:
    """Replace each team column by its canonical name, else its trimmed spelling.

    The alias map is one row per competition and spelling, so each lookup is a left
    equi-join that Catalyst broadcasts from its measured size.
    """
    amap = alias_map(aliases)
    for col in name_cols:
        look = amap.select(
            F.col("competition").alias("_ac"),
            F.col("alias_key").alias("_ak"),
            F.col("canonical").alias("_canon"),
        )
        df = (
            df.join(look, (F.col("competition") == F.col("_ac"))
                    & (name_key(F.col(col)) == F.col("_ak")), "left")
            .withColumn(col, F.coalesce(F.col("_canon"), F.trim(F.col(col))))
            .drop("_ac", "_ak", "_canon")
        )
    return df


def latest_snapshots(feed: DataFrame) -> DataFrame:
    """The newest feed row of each (competition, season, match_number).

    ``max`` over a struct led by (loaded_at, line_no) is an aggregate with a
    map-side partial step, so repeated snapshots are reduced before the shuffle and
    a hot competition is spread over its many match keys. The text in the struct makes
    Spark sort by the keys; a leading number decides nearly all of its comparisons, where
    the texts of a competition begin alike.
    """
    order = ["loaded_at", "line_no"] + _SNAPSHOT_FIELDS
    keys = ["competition", "season", "match_number"]
    return (
        feed.groupBy(F.xxhash64(*keys).alias("_key"), *keys)
        .agg(F.max(F.struct(*order)).alias("_s"))
        .select("competition", "season", "match_number", "_s.*")
    )


def games_from_snapshots(snap: DataFrame, team_aliases: DataFrame,
                         keep_line_no: bool = False) -> DataFrame:
    """Type snapshot rows (one per match) into games.

    Kick-off is read day-first, else ISO, as a zone-less timestamp; the result text
    "H - A" gives the two scores, anything else two nulls. ``game_id`` is
    competition/season/match_number.
    """
    home, away = parse_score_pair(F.col("result"))
    games = snap.select(
        F.concat_ws("/", "competition", F.col("season").cast("string"), "match_number")
        .alias("game_id"),
        "competition",
        F.col("season").cast("int").alias("season"),
        "match_number",
        "round_number",
        to_wall_clock(F.col("kickoff"), *FEED_KICKOFF_PATTERNS).alias("kickoff"),
        "location",
        "home_team",
        "away_team",
        home.alias("home_score"),
        away.alias("away_score"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        "line_no",
    )
    cols = GAME_COLUMNS + (["line_no"] if keep_line_no else [])
    return canonicalize(games, team_aliases, "home_team", "away_team").select(*cols)


def load_league_games(feed: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """One typed current game per match of the feed (the newest snapshot wins)."""
    return games_from_snapshots(latest_snapshots(feed), team_aliases)


def unparseable_results(feed: DataFrame) -> DataFrame:
    """Result texts of current snapshots that do not parse, with their counts."""
    snap = latest_snapshots(feed)
    home, _ = parse_score_pair(F.col("result"))
    return (
        snap.where(F.col("result").isNotNull() & home.isNull())
        .groupBy("competition", "result")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def canonical_team_names(feed: DataFrame, season_lines: DataFrame | None,
                         team_aliases: DataFrame) -> DataFrame:
    """Every raw team spelling of feeds and season files with its canonical name."""
    raw = feed.select("competition", F.col("home_team").alias("raw")).unionByName(
        feed.select("competition", F.col("away_team").alias("raw")))
    if season_lines is not None:
        raw = raw.unionByName(season_lines.select("competition", F.col("home_team").alias("raw")))
        raw = raw.unionByName(season_lines.select("competition", F.col("away_team").alias("raw")))
    raw = raw.where(F.col("raw").isNotNull()).distinct()
    mapped = canonicalize(raw.withColumn("canonical", F.col("raw")), team_aliases, "canonical")
    return mapped.select("competition", "raw", "canonical")


def _rule_rows(feed: DataFrame) -> DataFrame:
    """Each feed row tagged with the rules it breaks (an array of rule names)."""
    trimmed = F.trim(F.col("result"))
    kick_ok = to_wall_clock(F.col("kickoff"), FEED_KICKOFF_PATTERNS[0]).isNotNull()
    same = name_key(F.col("home_team")) == name_key(F.col("away_team"))
    rules: list[tuple[str, Column]] = [
        ("bad_result", F.col("result").isNotNull() & ~trimmed.rlike(STRICT_RESULT_PATTERN)),
        ("bad_kickoff", F.col("kickoff").isNotNull() & ~kick_ok),
        ("null_kickoff", F.col("kickoff").isNull()),
        ("placeholder_team", (F.col("home_team") == PLACEHOLDER_TEAM)
         | (F.col("away_team") == PLACEHOLDER_TEAM)),
        ("same_team", F.coalesce(same, F.lit(False))),
    ]
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return feed.withColumn("_rules", tags).withColumn(
        "_where", F.concat(F.col("source_file"), F.lit(":"), F.col("line_no").cast("string")))


def validate_league_feed(feed: DataFrame) -> DataFrame:
    """Rule breaks per (competition, rule): count and the smallest file:line example.

    ``repeated_row`` counts rows beyond the first of each group of identical rows. Most
    rows are unique, so they are dealt out before they are counted: a table of the rows
    seen so far then holds one shuffle partition, not a whole input split.
    """
    tagged = _rule_rows(feed)
    per_rule = (
        tagged.select("competition", "_where", F.explode("_rules").alias("rule"))
        .groupBy("competition", "rule")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_where").alias("example"))
    )
    cols = [c for c in feed.columns]
    repeated = (
        feed.repartition(*cols).groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_k"))
        .where(F.col("_k") > 1)
        .groupBy("competition")
        .agg(F.sum(F.col("_k") - 1).alias("n"),
             F.min(F.concat(F.col("source_file"), F.lit(":"),
                            F.col("line_no").cast("string"))).alias("example"))
        .withColumn("rule", F.lit("repeated_row"))
    )
    return per_rule.unionByName(repeated.select("competition", "rule", "n", "example"))


def quarantine_league_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into rows breaking no rule and quarantined rows with their rules."""
    tagged = _rule_rows(feed)
    clean = tagged.where(F.size("_rules") == 0).drop("_rules", "_where")
    held = tagged.where(F.size("_rules") > 0).drop("_where").withColumnRenamed("_rules", "rules")
    return clean, held
