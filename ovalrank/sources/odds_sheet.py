"""The 47-column results sheet: scores, play-off flag, odds, lines and totals.

Each file has a header line; fields bind by position. The scan is Spark's CSV
reader with a fixed schema (money columns as ``decimal(10,2)``), run in FAILFAST
mode so a malformed line fails the load instead of turning into nulls. The play-off
flag is read as text and cast afterwards, because sheets write it as TRUE/FALSE,
Y/N or 1/0; any other non-empty flag fails the load as well. Every loaded row gets
its own ``game_id``, exact repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, DecimalType, IntegerType, StringType, StructField,
                               StructType)

from ovalrank.sources.league_feed import canonicalize
from ovalrank.sources.season_files import field_count

MONEY = DecimalType(10, 2)
# The nine quoted series, each with opening, lowest, highest and closing values.
SERIES = ["home_odds", "away_odds", "home_line", "away_line", "home_line_odds", "away_line_odds",
          "total_score", "total_score_over", "total_score_under"]
MOMENTS = ["open", "min", "max", "close"]

SHEET_SCHEMA = StructType(
    [StructField("date", DateType()), StructField("home_team", StringType()),
     StructField("away_team", StringType()), StructField("home_score", IntegerType()),
     StructField("away_score", IntegerType()), StructField("play_off_game", StringType()),
     StructField("op_home_odds", MONEY), StructField("op_draw_odds", MONEY),
     StructField("op_away_odds", MONEY), StructField("op_bookmakers_surveyed", IntegerType())]
    + [StructField(f"{s}_{m}", MONEY) for s in SERIES for m in MOMENTS]
    + [StructField("notes", StringType())])

# Spellings of the play-off flag, lower-cased, and the truth value each stands for.
FLAG_TRUE = ["true", "t", "yes", "y", "1"]
FLAG_FALSE = ["false", "f", "no", "n", "0"]


def parse_flag(text: Column) -> Column:
    """TRUE/FALSE, Y/N, 1/0 (any case) to a boolean; empty is null, anything else fails."""
    t = F.lower(F.trim(text))
    return (F.when(t.isNull() | (t == ""), F.lit(None).cast("boolean"))
            .when(t.isin(FLAG_TRUE), F.lit(True))
            .when(t.isin(FLAG_FALSE), F.lit(False))
            .otherwise(F.raise_error(F.concat(F.lit("bad play-off flag: "), text)).cast("boolean")))


SHEET_FIELDS = SHEET_SCHEMA.fieldNames()


#: Fields that may hold any text.
SHEET_TEXTS = ("home_team", "away_team", "notes")


def sheet_texts(line: Column) -> Column:
    """Struct of a sheet line's fields by name, as text; missing and empty ones are null."""
    return F.from_csv(line, ", ".join(f"{name} string" for name in SHEET_FIELDS), {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})


def sheet_value(text: Column, kind: DataType) -> Column:
    """A field's value, null if its text is no such value. The play-off flag, the only checked text, is Y or N in any case."""
    text = F.trim(text)
    if isinstance(kind, StringType):
        return F.when(F.upper(text) == "Y", True).when(F.upper(text) == "N", False)
    if isinstance(kind, DateType):
        return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    return text.try_cast(kind)


def read_odds_lines(lines: DataFrame, team_aliases: DataFrame) -> DataFrame:
    """Typed games of stored sheet lines (source_file, line_no, line), one row per distinct line number.

    ``competition`` is the file name without ``-odds.csv``, and team names are canonical. A line
    with another number of fields, such as one cut short, is left out; an unreadable value is null
    (``ovalrank.sources.quarantine`` lists both).
    """
    lines = lines.where("line_no > 1").dropDuplicates(["source_file", "line_no"])
    text = F.regexp_replace("line", r"\r$", "")
    lines = lines.where(field_count(text) == len(SHEET_FIELDS)).select(
        F.regexp_replace("source_file", r"-odds\.csv$", "").alias("competition"), "source_file", "line_no", sheet_texts(text).alias("t"))
    typed = [(F.trim(F.col("t")[f.name]) if f.name in SHEET_TEXTS else sheet_value(F.col("t")[f.name], f.dataType)).alias(f.name) for f in SHEET_SCHEMA]
    games = lines.select("competition", "source_file", "line_no", *typed)
    return canonicalize(games, team_aliases, "home_team", "away_team")


def read_odds_sheet(spark: SparkSession, paths: str | list[str], date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Load result sheets (files or folders) into typed games with odds and totals.

    Columns follow ``SHEET_SCHEMA`` with ``play_off_game`` as a boolean, then
    ``source_file`` and ``game_id``. Partition folders (``competition=...``) add
    their column. Quoted fields may hold commas; empty fields are null.
    """
    raw = (spark.read.schema(SHEET_SCHEMA)
           .option("header", True).option("quote", '"').option("escape", '"')
           .option("mode", "FAILFAST").option("dateFormat", date_format)
           .option("recursiveFileLookup", False)
           .csv(paths))
    extra = [c for c in raw.columns if c not in SHEET_SCHEMA.fieldNames()]
    typed = raw.select(*extra, *[parse_flag(F.col(c)).alias(c) if c == "play_off_game" else F.col(c)
                                 for c in SHEET_SCHEMA.fieldNames()],
                       F.col("_metadata.file_path").alias("source_file"))
    return assign_game_ids(typed)


def assign_game_ids(games: DataFrame) -> DataFrame:
    """A distinct ``game_id`` per loaded row, exact repeats included.

    The id is made inside each scan task (partition number and position), so it needs
    no shuffle or sort, and a hot fixture repeated many times costs nothing extra. A
    re-run task over the same file split gives the same ids.
    """
    return games.withColumn("game_id", F.monotonically_increasing_id())
