"""Stored international pages: flat matches, countries, lookups and team history.

Match pages hold a JSON ``content`` array of matches; country pages hold id-to-name
lookups and countries with their teams and naming periods. Both are parsed with
``from_json`` against explicit schemas, so missing paths become null, and every page
is unnested with generators instead of a per-row parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovalrank.functions.parsing import id_text, try_int

# Each element is kept as raw JSON text first, so its exact content can be stored.
_PAGE_ELEMENTS = "struct<content: array<string>>"

_MATCH = (
    "struct<matchId: string, description: string,"
    " venue: struct<id: string, name: string, city: string, country: string>,"
    " time: struct<millis: bigint, gmtOffset: double, label: string>,"
    " attendance: int,"
    " teams: array<struct<id: string, name: string, abbreviation: string>>,"
    " scores: array<int>, status: string, outcome: string,"
    " events: array<struct<id: string, label: string, sport: string,"
    " start: struct<millis: bigint, label: string>, end: struct<millis: bigint, label: string>>>>"
)

_COUNTRY_PAGE = (
    "struct<content: struct<sportLookup: map<string, string>, typeLookup: map<string, string>,"
    " countries: array<string>>>"
)
_COUNTRY = "struct<id: string, name: string, teams: string>"
_TEAM = (
    "struct<id: string, sport: string, type: string,"
    " naming: array<struct<name: string, abbr: string,"
    " from: struct<millis: bigint, label: string>, until: struct<millis: bigint, label: string>>>>"
)

MATCH_COLUMNS = [
    "match_id", "description", "venue_id", "venue_name", "venue_city", "venue_country",
    "time_millis", "gmt_offset", "kickoff", "attendance", "team_id", "team_name", "team_abbr",
    "opponent_id", "opponent_name", "opponent_abbr", "team_score", "opponent_score", "status",
    "outcome", "event_id", "event_label",
]

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(millis: Column, offset_hours: Column | None = None) -> Column:
    """Zone-less timestamp of epoch milliseconds, shifted by an offset in hours."""
    micros = millis * F.lit(1000)
    if offset_hours is not None:
        micros = micros + F.round(F.coalesce(offset_hours, F.lit(0.0)) * 3600 * 1_000_000).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def utc_date(millis: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(millis / F.lit(86_400_000)).cast("int"))


def match_candidates(match_pages: DataFrame) -> DataFrame:
    """Every match element of every page, typed, with its page and position."""
    elems = match_pages.select(
        "page_id", "fetched_at",
        F.posexplode(F.from_json("body", _PAGE_ELEMENTS)["content"]).alias("pos", "match_json"),
    )
    # As a column of its own, each element is parsed once, not once for each of its fields.
    elems = elems.withColumn("m", F.from_json("match_json", _MATCH))
    m = F.col("m")
    team = F.get(m["teams"], 0)
    opp = F.get(m["teams"], 1)
    event = F.get(m["events"], 0)
    return elems.select(
        "page_id", "fetched_at", "pos",
        id_text(m["matchId"]).alias("match_id"),
        m["description"].alias("description"),
        id_text(m["venue"]["id"]).alias("venue_id"),
        m["venue"]["name"].alias("venue_name"),
        m["venue"]["city"].alias("venue_city"),
        m["venue"]["country"].alias("venue_country"),
        m["time"]["millis"].alias("time_millis"),
        m["time"]["gmtOffset"].alias("gmt_offset"),
        utc_wall_clock(m["time"]["millis"], m["time"]["gmtOffset"]).alias("kickoff"),
        m["attendance"].alias("attendance"),
        id_text(team["id"]).alias("team_id"),
        team["name"].alias("team_name"),
        team["abbreviation"].alias("team_abbr"),
        id_text(opp["id"]).alias("opponent_id"),
        opp["name"].alias("opponent_name"),
        opp["abbreviation"].alias("opponent_abbr"),
        F.get(m["scores"], 0).alias("team_score"),
        F.get(m["scores"], 1).alias("opponent_score"),
        m["status"].alias("status"),
        m["outcome"].alias("outcome"),
        id_text(event["id"]).alias("event_id"),
        event["label"].alias("event_label"),
        "match_json",
    )


def flatten_match_pages(match_pages: DataFrame, keep_json: bool = False) -> DataFrame:
    """One flat row per match id, from the latest fetched page (ties: greater page id).

    A refetched page or a match listed on two pages yields several candidates; a
    partial-aggregating ``max_by`` keeps one per match without a sort.
    """
    cand = match_candidates(match_pages).where(F.col("match_id").isNotNull())
    # The element's JSON text is by far the widest field; it travels through the
    # shuffle only when the caller keeps it.
    cols = MATCH_COLUMNS[1:] + (["match_json"] if keep_json else [])
    best = (
        cand.groupBy("match_id")
        .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id", "pos")).alias("_m"))
        .select("match_id", "_m.*")
    )
    return best.select(*(MATCH_COLUMNS + (["match_json"] if keep_json else [])))


def flatten_country_pages(country_pages: DataFrame) -> DataFrame:
    """One row per country id: name and the teams value as JSON text, latest fetch wins."""
    rows = country_pages.select(
        "page_id", "fetched_at",
        F.explode(F.from_json("body", _COUNTRY_PAGE)["content"]["countries"]).alias("c"),
    ).select("page_id", "fetched_at", F.from_json("c", _COUNTRY).alias("c"))
    rows = rows.select(
        "page_id", "fetched_at",
        try_int(F.col("c.id")).alias("country_id"),
        F.col("c.name").alias("country_name"),
        F.col("c.teams").alias("teams_json"),
    ).where(F.col("country_id").isNotNull())
    return (
        rows.groupBy("country_id")
        .agg(F.max_by(F.struct("country_name", "teams_json"),
                      F.struct("fetched_at", "page_id")).alias("_c"))
        .select("country_id", "_c.country_name", "_c.teams_json")
    )


def extract_lookups(country_pages: DataFrame) -> DataFrame:
    """Sport and type id-to-name rows; an id named twice keeps its latest page's name."""
    content = F.from_json("body", _COUNTRY_PAGE)["content"]
    pages = country_pages.select("page_id", "fetched_at", content.alias("c"))
    sport = pages.select("page_id", "fetched_at", F.lit("sport").alias("lookup"),
                         F.explode("c.sportLookup").alias("k", "name"))
    kind = pages.select("page_id", "fetched_at", F.lit("type").alias("lookup"),
                        F.explode("c.typeLookup").alias("k", "name"))
    both = sport.unionByName(kind).withColumn("id", try_int(F.col("k")))
    return (
        both.where(F.col("id").isNotNull())
        .groupBy("lookup", "id")
        .agg(F.max_by("name", F.struct("fetched_at", "page_id")).alias("name"))
    )


def build_team_history(countries: DataFrame) -> DataFrame:
    """Team naming periods: one row per team and naming entry.

    Only a teams value that is a JSON array is unnested (``from_json`` would wrap a
    lone object into an array, so the array length guards it). ``explode`` drops a
    team with an empty naming list. Names default to the country's; open bounds stay
    null.
    """
    arr = countries.where(F.json_array_length("teams_json").isNotNull())
    teams = arr.select(
        "country_id", "country_name",
        F.explode(F.from_json("teams_json", "array<string>")).alias("t"),
    ).select("country_id", "country_name", F.from_json("t", _TEAM).alias("t"))
    named = teams.select(
        "country_id", "country_name",
        try_int(F.col("t.id")).alias("team_id"),
        try_int(F.col("t.sport")).alias("sport_id"),
        try_int(F.col("t.type")).alias("type_id"),
        F.explode("t.naming").alias("n"),
    )
    return named.select(
        "team_id", "country_id", "country_name", "sport_id", "type_id",
        F.coalesce(F.col("n.name"), F.col("country_name")).alias("name"),
        F.col("n.abbr").alias("abbr"),
        utc_date(F.col("n.from.millis")).alias("valid_from"),
        utc_date(F.col("n.until.millis")).alias("valid_until"),
    )


def team_history_from_pages(country_pages: DataFrame) -> DataFrame:
    """Team history straight from stored country pages."""
    return build_team_history(flatten_country_pages(country_pages))
