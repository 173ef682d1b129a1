"""Column expressions for parsing scores, dates and names.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
Parsers return null where the text does not fit instead of failing the job, because
ANSI mode would otherwise raise on the first malformed row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A final score as written in fixture feeds: "27 - 20", optionally padded.
RESULT_PATTERN = r"^\s*(\d+)\s+-\s+(\d+)\s*$"
# The strict form checked before loading: integer, " - ", integer after trimming.
STRICT_RESULT_PATTERN = r"^(\d+) - (\d+)$"

# Kick-off patterns of the feeds: day-first with time, then ISO.
FEED_KICKOFF_PATTERNS = ("dd/MM/yyyy HH:mm", "yyyy-MM-dd HH:mm")


def parse_score_pair(text: Column, pattern: str = RESULT_PATTERN) -> tuple[Column, Column]:
    """Split "H - A" into two integers; anything else gives two nulls."""
    ok = text.rlike(pattern)
    home = F.when(ok, F.regexp_extract(text, pattern, 1).try_cast("int"))
    away = F.when(ok, F.regexp_extract(text, pattern, 2).try_cast("int"))
    return home, away


def to_wall_clock(text: Column, *patterns: str) -> Column:
    """Parse text to a zone-less timestamp with the first pattern that fits.

    ``try_to_timestamp`` screens the text (it returns null on failure), then
    ``to_timestamp_ntz`` reads the exact wall-clock value without any session
    time-zone shift.
    """
    parsed = [
        F.when(F.try_to_timestamp(text, F.lit(p)).isNotNull(),
               F.to_timestamp_ntz(text, F.lit(p)))
        for p in patterns
    ]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def name_key(name: Column) -> Column:
    """Key for matching team spellings: trimmed and lower-cased."""
    return F.lower(F.trim(name))


def try_int(text: Column) -> Column:
    """Integer from text such as "1234" or "1234.0"; null when not numeric."""
    return F.when(
        F.trim(text).rlike(r"^-?\d+(\.0+)?$"),
        F.regexp_extract(F.trim(text), r"^(-?\d+)", 1).try_cast("int"),
    )


def id_text(text: Column) -> Column:
    """Canonical text of an identifier: numbers lose a trailing ".0"."""
    t = F.trim(text)
    return F.when(t.rlike(r"^-?\d+\.0+$"), F.regexp_extract(t, r"^(-?\d+)", 1)).otherwise(t)
