"""Source rows that a load can't read, set aside with the reason instead of dropped or read as nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovalrank.functions.parsing import FEED_KICKOFF_PATTERNS, parse_score_pair, to_wall_clock
from ovalrank.sources.odds_sheet import SHEET_FIELDS, SHEET_SCHEMA, SHEET_TEXTS, sheet_texts, sheet_value
from ovalrank.sources.season_files import LAYOUT_DATES, LAYOUT_FIELDS, field_count, split_fields

#: Season fields that hold text; the date is checked by its pattern, and all others are whole numbers.
TEXT_FIELDS = ("home", "away", "venue", "aet")

REJECT_COLUMNS = ["source", "source_file", "line_no", "reason", "text"]


def without_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def unreadable(text: Column, value: Column) -> Column:
    """True where there is text beside blanks but no value."""
    return F.coalesce((F.trim(text) != "") & value.isNull(), F.lit(False))


def unreadable_feed_rows(feed: DataFrame) -> DataFrame:
    """Results and kick-offs of the fixture feed that are there but can't be read, one row each."""
    home, away = parse_score_pair(F.col("result"))
    kickoff = to_wall_clock(F.col("kickoff"), *FEED_KICKOFF_PATTERNS)
    bad = F.array(
        F.when(F.col("result").isNotNull() & (home.isNull() | away.isNull()), F.struct(F.lit("result").alias("reason"), F.col("result").alias("text"))),
        F.when(F.col("kickoff").isNotNull() & kickoff.isNull(), F.struct(F.lit("kickoff").alias("reason"), F.col("kickoff").alias("text"))))
    return feed.select(F.lit("league_feed").alias("source"), "source_file", "line_no", F.inline(F.array_compact(bad)))


def unreadable_season_lines(season_files: DataFrame) -> DataFrame:
    """Season lines with another number of fields than their layout has, or with a value of another type."""
    lines = season_files.select("source_file", "line_no", "layout", without_return(F.col("line")).alias("text"))
    lines = lines.withColumn("f", split_fields(F.col("text")))
    reason = F.lit("fields")  # also for an unknown layout
    for layout, fields in LAYOUT_FIELDS.items():
        bad = F.lit(False)
        for at, name in enumerate(fields):
            text = F.col("f")[f"c{at}"]
            if name == "date":
                bad = bad | unreadable(text, to_wall_clock(F.trim(text), LAYOUT_DATES[layout]))
            elif name not in TEXT_FIELDS:
                bad = bad | unreadable(text, F.trim(text).try_cast("int"))
        own = F.when(field_count(F.col("text")) != len(fields), "fields").when(bad, "value")
        reason = F.when(F.col("layout") == layout, own).otherwise(reason)
    return lines.select(F.lit("season_files").alias("source"), "source_file", "line_no", reason.alias("reason"), "text").where("reason is not null")


def unreadable_odds_lines(odds_sheets: DataFrame) -> DataFrame:
    """Lines of odds sheets, headings aside, that are cut short or hold a value of another type."""
    lines = odds_sheets.where("line_no > 1").select("source_file", "line_no", without_return(F.col("line")).alias("text"))
    lines = lines.withColumn("t", sheet_texts(F.col("text")))
    bad = F.lit(False)
    for kind in {f.dataType for f in SHEET_SCHEMA if f.name not in SHEET_TEXTS}:
        texts = F.array(*[F.col("t")[f.name] for f in SHEET_SCHEMA if f.dataType == kind and f.name not in SHEET_TEXTS])
        bad = bad | F.exists(texts, lambda text: unreadable(text, sheet_value(text, kind)))
    reason = F.when(field_count(F.col("text")) != len(SHEET_FIELDS), "fields").when(bad, "value")
    return lines.select(F.lit("odds_sheets").alias("source"), "source_file", "line_no", reason.alias("reason"), "text").where("reason is not null")


def quarantine_rows(feed: DataFrame, season_files: DataFrame, odds_sheets: DataFrame) -> DataFrame:
    """One row per rejected value or line; ``n`` counts the source rows with it, repeats included."""
    rejected = unreadable_feed_rows(feed).unionByName(unreadable_season_lines(season_files)).unionByName(unreadable_odds_lines(odds_sheets))
    return rejected.groupBy(*REJECT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
