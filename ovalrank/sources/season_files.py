"""Headerless season result files, stored one line per row, parsed by layout.

Each layout binds its comma-separated fields by position (C to G). Lines are parsed
with Spark's own CSV reader (``from_csv``: commas inside double quotes survive and
doubled quotes are undone), so no parser runs outside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovalrank.functions.parsing import to_wall_clock
from ovalrank.sources.league_feed import canonicalize

# Field names of each layout, in file order.
LAYOUT_FIELDS = {
    "C": ["season", "date", "home", "away", "home_score", "away_score", "home_1h", "away_1h",
          "home_2h", "away_2h"],
    "D": ["season", "date", "home", "away", "home_score", "away_score", "home_1h", "away_1h",
          "home_2h", "away_2h", "home_aet", "away_aet", "aet"],
    "E": ["date", "home", "away", "home_score", "away_score", "home_1h", "away_1h", "home_2h",
          "away_2h"],
    "F": ["date", "season", "home", "home_score", "away_score", "away", "venue"],
    "G": ["season", "home", "home_score", "away_score", "away", "date", "venue"],
}
# Date patterns of each layout; dates without a time mean 00:00.
LAYOUT_DATES = {"C": "dd.MM.yyyy HH:mm", "D": "dd.MM.yyyy HH:mm", "E": "MMM d yyyy hh:mm a",
                "F": "d MMMM yyyy", "G": "dd.MM.yyyy"}

_WIDTH = max(len(v) for v in LAYOUT_FIELDS.values()) + 1
_CSV_SCHEMA = ", ".join(f"c{i} string" for i in range(_WIDTH))
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

OUTPUT_COLUMNS = [
    "source_file", "line_no", "competition", "season", "kickoff", "home_team", "away_team",
    "home_score", "away_score", "home_1h", "away_1h", "home_2h", "away_2h", "home_aet",
    "away_aet", "aet", "venue",
]


def _field(name: str) -> Column:
    """The raw text of a named field under each row's layout (null if absent)."""
    expr = None
    for layout, fields in LAYOUT_FIELDS.items():
        if name in fields:
            col = F.col("_f")[f"c{fields.index(name)}"]
            cond = F.col("layout") == layout
            expr = F.when(cond, col) if expr is None else expr.when(cond, col)
    return expr if expr is not None else F.lit(None).cast("string")


def _int(name: str) -> Column:
    return F.trim(_field(name)).try_cast("int")


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside quoted fields not counted."""
    unquoted = F.regexp_replace(line, r'"(?:[^"]|"")*"', "")
    return F.size(F.split(unquoted, ",", -1))


def _expected_width() -> Column:
    expr = None
    for layout, fields in LAYOUT_FIELDS.items():
        cond = F.col("layout") == layout
        expr = F.when(cond, F.lit(len(fields))) if expr is None else expr.when(cond, len(fields))
    return expr


def _kickoff() -> Column:
    expr = None
    for layout, pattern in LAYOUT_DATES.items():
        cond = F.col("layout") == layout
        val = to_wall_clock(F.trim(_field("date")), pattern)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def split_fields(line: Column) -> Column:
    """Struct of the line's fields c0, c1, ... as text, split at commas outside quotes; an empty field is null."""
    return F.from_csv(line, _CSV_SCHEMA, _CSV_OPTIONS)


def _split_lines(season_files: DataFrame) -> DataFrame:
    """One row per (source_file, line_no), trailing carriage return removed."""
    lines = season_files.dropDuplicates(["source_file", "line_no"])
    clean = F.regexp_replace(F.col("line"), r"\r$", "")
    return lines.select(
        "source_file", "line_no", "layout", clean.alias("line"),
        F.regexp_extract("source_file", r"^(.*)-(\d+)\.csv$", 1).alias("competition"),
        F.regexp_extract("source_file", r"^(.*)-(\d+)\.csv$", 2).try_cast("int").alias("file_season"),
    ).withColumn("_f", split_fields(F.col("line"))) \
        .withColumn("_ok", field_count(F.col("line")) == _expected_width())


def parse_season_lines(season_files: DataFrame, competitions: DataFrame | None = None) -> DataFrame:
    """Typed games of well-formed lines, team names as written (trimmed)."""
    s = _split_lines(season_files).where(F.col("_ok"))
    return s.select(
        "source_file", "line_no", "competition",
        F.coalesce(_int("season"), F.col("file_season")).alias("season"),
        _kickoff().alias("kickoff"),
        F.trim(_field("home")).alias("home_team"),
        F.trim(_field("away")).alias("away_team"),
        _int("home_score").alias("home_score"), _int("away_score").alias("away_score"),
        _int("home_1h").alias("home_1h"), _int("away_1h").alias("away_1h"),
        _int("home_2h").alias("home_2h"), _int("away_2h").alias("away_2h"),
        _int("home_aet").alias("home_aet"), _int("away_aet").alias("away_aet"),
        F.when(F.col("layout") == "D",
               F.coalesce(F.trim(_field("aet")) == "AET", F.lit(False))).alias("aet"),
        _field("venue").alias("venue"),
    )


def read_season_files(season_files: DataFrame, team_aliases: DataFrame,
                      competitions: DataFrame | None = None) -> DataFrame:
    """Typed games with canonical team names, one row per well-formed line."""
    parsed = parse_season_lines(season_files, competitions)
    return canonicalize(parsed, team_aliases, "home_team", "away_team").select(*OUTPUT_COLUMNS)
