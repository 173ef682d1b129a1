"""Stored result and fixture pages: one row per game element, and kick-off times.

A page lists ``div.event__match`` elements, each preceded somewhere by its round
header ``div.event__round``. The page is cut into elements with a regular-expression
``split`` at each header or match opening, numbered with ``posexplode``; fields are
read with ``regexp_extract`` and the nearest preceding round header is carried
forward with a window over the page's elements. All of it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovalrank.functions.parsing import to_wall_clock

_CUT = r'(?=<div class="event__round)|(?=<div[^>]*class="event__match)'


def _text(chunk: Column, cls: str) -> Column:
    """Text of the first element with class ``cls`` in the chunk, tags removed, trimmed."""
    raw = F.regexp_extract(chunk, rf'class="{cls}"[^>]*>(.*?)</div>', 1)
    return F.trim(F.regexp_replace(raw, r"<[^>]+>", ""))


def _score(chunk: Column, side: str) -> Column:
    txt = F.regexp_extract(chunk, rf'class="event__score event__score--{side}"[^>]*>([^<]*)<', 1)
    return F.trim(txt).try_cast("int")


def _part(chunk: Column, side: str, part: str) -> Column:
    pat = rf'class="event__part event__part--{side} event__part--{part}"[^>]*>\s*\(?\s*(\d+)\s*\)?\s*<'
    return F.when(chunk.rlike(pat), F.regexp_extract(chunk, pat, 1).try_cast("int"))


def page_elements(pages: DataFrame) -> DataFrame:
    """Round headers and game elements of each page in document order."""
    parts = pages.select("page_id", "competition", "season", "page_kind", "fetched_at",
                         F.posexplode(F.split("html", _CUT)).alias("idx", "chunk"))
    is_round = F.col("chunk").startswith('<div class="event__round')
    is_match = F.col("chunk").rlike(r'^<div[^>]*class="event__match')
    return parts.where(is_round | is_match).select(
        "page_id", "competition", "season", "page_kind", "fetched_at", "idx", "chunk",
        F.when(is_round, _text(F.col("chunk"), r"event__round[^\"]*")).alias("round_text"),
        is_match.alias("is_match"))


def extract_scraped_matches(pages: DataFrame) -> DataFrame:
    """One row per game element: round, time label, stage, teams, scores and periods.

    ``pos`` numbers the game elements of a page from 1. Games with an empty time
    label or an empty team are dropped. Overtime defaults to 0 when a stage is shown
    and no overtime part exists.
    """
    el = page_elements(pages)
    w = Window.partitionBy("page_id").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    el = el.withColumn("round", F.last("round_text", ignorenulls=True).over(w)).where("is_match")
    wpos = Window.partitionBy("page_id").orderBy("idx")
    el = el.withColumn("pos", F.row_number().over(wpos).cast("int"))
    c = F.col("chunk")
    time_label = F.trim(F.regexp_extract(c, r'class="event__time"[^>]*>([^<]*)', 1))
    stage_raw = F.regexp_extract(c, r'class="event__stage"[^>]*>([^<]*)<', 1)
    stage = F.when(F.trim(stage_raw) != "", F.trim(stage_raw))
    home = _text(c, r"event__participant event__participant--home")
    away = _text(c, r"event__participant event__participant--away")
    ot_home = F.coalesce(_part(c, "home", "OT"), F.when(stage.isNotNull(), F.lit(0)))
    ot_away = F.coalesce(_part(c, "away", "OT"), F.when(stage.isNotNull(), F.lit(0)))
    out = el.select(
        "page_id", "pos", "competition", "season", "round",
        time_label.alias("time_label"), stage.alias("stage"),
        home.alias("home"), away.alias("away"),
        _score(c, "home").alias("home_score"), _score(c, "away").alias("away_score"),
        _part(c, "home", "1").alias("half_home"), _part(c, "away", "1").alias("half_away"),
        ot_home.alias("ot_home"), ot_away.alias("ot_away"))
    return out.where((F.col("time_label") != "") & (F.col("home") != "") & (F.col("away") != ""))


_WEEKDAY = r"(?i)^(mon|tue|wed|thu|fri|sat|sun)[a-z]*\.?,?\s+"
_RELATIVE = r"(?i)^(today|tomorrow|yesterday)\b\s*(\d{1,2}:\d{2})?\s*$"
_DAY_MONTH = r"^(\d{1,2})\.(\d{1,2})\.?\s*(\d{1,2}:\d{2})?\s*$"
_DAY_NAME = r"^(\d{1,2})\s+([A-Za-z]{3,})\.?\s*(\d{1,2}:\d{2})?\s*$"


def parse_kickoff_labels(rows: DataFrame) -> DataFrame:
    """Kick-off timestamps from scraped time labels, the page's season and fetch date.

    Today, Tomorrow and Yesterday count from the fetch date; a leading weekday is
    dropped; "dd.MM.", "dd.MM" and "d MMM" take the season as year; a following
    HH:mm gives the time, else 00:00. Labels without a valid day and month give null.
    """
    lab = F.regexp_replace(F.trim(F.col("time_label")), _WEEKDAY, "")
    base = F.to_date("fetched_at")
    rel = F.lower(F.regexp_extract(lab, _RELATIVE, 1))
    rel_time = F.regexp_extract(lab, _RELATIVE, 2)
    shift = F.when(rel == "today", 0).when(rel == "tomorrow", 1).when(rel == "yesterday", -1)
    rel_day = F.date_add(base, shift)
    rel_ts = to_wall_clock(F.concat(F.date_format(rel_day, "yyyy-MM-dd"), F.lit(" "),
                                    F.when(rel_time != "", rel_time).otherwise(F.lit("00:00"))),
                           "yyyy-MM-dd H:mm")
    season = F.col("season").cast("string")
    dm_time = F.regexp_extract(lab, _DAY_MONTH, 3)
    dm = to_wall_clock(F.concat_ws(" ", F.concat_ws(
        "-", season, F.regexp_extract(lab, _DAY_MONTH, 2), F.regexp_extract(lab, _DAY_MONTH, 1)),
        F.when(dm_time != "", dm_time).otherwise(F.lit("00:00"))), "yyyy-M-d H:mm")
    dn_time = F.regexp_extract(lab, _DAY_NAME, 3)
    dn = to_wall_clock(F.concat_ws(" ", F.regexp_extract(lab, _DAY_NAME, 1),
                                   F.initcap(F.substring(F.regexp_extract(lab, _DAY_NAME, 2), 1, 3)),
                                   season,
                                   F.when(dn_time != "", dn_time).otherwise(F.lit("00:00"))),
                       "d MMM yyyy H:mm")
    kickoff = (F.when(lab.rlike(_RELATIVE), rel_ts)
               .when(lab.rlike(_DAY_MONTH), dm)
               .when(lab.rlike(_DAY_NAME), dn))
    return rows.withColumn("kickoff", kickoff)


def scraped_kickoffs(pages: DataFrame) -> DataFrame:
    """Game rows with their kick-off, the page's fetch date as the base."""
    games = extract_scraped_matches(pages)
    meta = pages.select("page_id", "fetched_at", "page_kind")
    return parse_kickoff_labels(games.join(meta, "page_id"))


def merge_results_and_fixtures(rows: DataFrame) -> DataFrame:
    """Union of result and fixture rows, numbered per competition by kick-off.

    Nulls (unparsed times) come first; ties go by page id then position. Repeated
    games stay. The numbering is spread over many tasks (``number_within``), so a
    competition with a large share of the games is not sorted by one core.
    """
    from ovalrank.operators.numbering import number_within

    order = [F.asc_nulls_first("kickoff"), F.col("page_id"), F.col("pos")]
    return number_within(rows, "competition", order).select(
        "competition", "seq", "page_id", "pos", "kickoff", "home", "away", "home_score",
        "away_score")
