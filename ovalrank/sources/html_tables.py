"""The first HTML table of each stored page, as untyped rows of named cells.

A results page often carries its schedule as a ``<table>``: one header row of
``<th>`` cells, then one ``<tr>`` per game, with spacer rows and repeated header
rows between rounds. The page's first table is cut into rows and cells with
regular expressions (``regexp_extract_all``) and numbered with ``posexplode``, all
inside the JVM and one page per row, so no page ever leaves its task.

Header names repeat on such pages (two ``HT`` columns, home and away); as in
common table readers, the second copy becomes ``HT.1``, the third ``HT.2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovalrank.functions.parsing import to_wall_clock

_TABLE = r"(?is)(<table\b.*?</table>)"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_CELL = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>"

# Character references resolved in cell text, with the character each stands for.
_ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
             ("&amp;", "&")]


def cell_text(raw: Column) -> Column:
    """Visible text of a cell: tags removed, common references resolved, blanks squeezed.

    A cell with no visible text is null, as a missing value.
    """
    txt = F.regexp_replace(raw, r"(?s)<[^>]*>", "")
    for ref, char in _ENTITIES:
        txt = F.replace(txt, F.lit(ref), F.lit(char))
    return F.nullif(F.trim(F.regexp_replace(txt, r"\s+", " ")), F.lit(""))


def _cells(row_html: Column) -> Column:
    return F.transform(F.regexp_extract_all(row_html, F.lit(_CELL), 1), cell_text)


def _is_header(row_html: Column) -> Column:
    return row_html.rlike(r"(?i)<th\b") & ~row_html.rlike(r"(?i)<td\b")


def unique_names(names: Column) -> Column:
    """Repeated names get a suffix: the second ``HT`` is ``HT.1``, the third ``HT.2``."""
    def one(name: Column, i: Column) -> Column:
        before = F.size(F.filter(F.slice(names, 1, i), lambda other: other == name))
        return F.when(before > 0, F.concat(name, F.lit("."), before.cast("string"))).otherwise(name)
    return F.transform(names, one)


def first_table_rows(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per body row of each page's first table, its cells keyed by header name.

    The header is the table's first row made only of ``<th>`` cells. Every later row,
    repeated header rows and empty spacer rows included, comes out with ``row_no``
    (from 1, in page order) and ``cells``, a map from header name to cell text.
    Pages without a table, or whose table has no header row, give no rows. Columns
    named in ``keep`` are carried from the page row.
    """
    table = F.regexp_extract("html", _TABLE, 1)
    rows = F.regexp_extract_all(table, F.lit(_ROW), 0)
    staged = pages.select(*keep, rows.alias("_rows"))
    header_pos = F.array_position(F.transform("_rows", _is_header), True)
    staged = staged.select(*keep, "_rows", header_pos.alias("_hpos")).where(F.col("_hpos") > 0)
    header = unique_names(_cells(F.element_at("_rows", F.col("_hpos").cast("int"))))
    body = F.slice("_rows", (F.col("_hpos") + 1).cast("int"),
                   F.greatest(F.size("_rows") - F.col("_hpos"), F.lit(0)).cast("int"))
    staged = staged.select(*keep, header.alias("_header"), body.alias("_body"))
    out = staged.select(*keep, "_header", F.posexplode("_body").alias("_pos", "_row"))
    cells = _cells(F.col("_row"))
    width = F.least(F.size("_header"), F.size(cells))
    named = F.map_from_arrays(F.slice("_header", 1, width), F.slice(cells, 1, width))
    return out.select(*keep, (F.col("_pos") + 1).cast("int").alias("row_no"),
                      named.alias("cells"))


def table_columns(rows: DataFrame, page_order: str = "page_id") -> list[str]:
    """Header names over all pages, in header order; earlier pages (by ``page_order``) first.

    Only the distinct names travel to the Spark driver: as many as the tables have
    columns, whatever the number of rows.
    """
    named = rows.select(page_order, F.posexplode(F.map_keys("cells")).alias("pos", "name"))
    first = named.groupBy("name").agg(F.min(F.struct(page_order, "pos")).alias("at")).orderBy("at")
    return [r["name"] for r in first.collect()]


def clean_table(rows: DataFrame, required: str, header_probe: str) -> DataFrame:
    """Drop rows with no ``required`` cell (spacers) and repeated header rows.

    A repeated header row is one whose ``header_probe`` cell holds that column's own
    name (the ``Day`` cell reads ``Day``).
    """
    need = F.col("cells")[required]
    probe = F.col("cells")[header_probe]
    return rows.where(need.isNotNull() & (probe.isNull() | (probe != F.lit(header_probe))))


def extract_html_table(pages: DataFrame, columns: list[str], rename: dict[str, str],
                       constants: dict[str, Column], required: str = "Home",
                       header_probe: str = "Day", keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Each page's first table as a wide table of text columns.

    Rows are cleaned by ``clean_table``; ``columns`` (header names, see
    ``table_columns``) become text columns, renamed by ``rename``; ``constants``
    (name to column expression over the page row, such as its season) come first.
    A cell missing from a row's table is null.
    """
    rows = first_table_rows(pages, list(keep) + [c for c in pages.columns
                                                 if c not in keep and c != "html"])
    rows = clean_table(rows, required, header_probe)
    consts = [expr.alias(name) for name, expr in constants.items()]
    cells = [F.col("cells")[c].alias(rename.get(c, c)) for c in columns]
    return rows.select(*keep, "row_no", *consts, *cells)


# Headings of the schedule pages and the columns they become. Expected points stand beside their side.
SCHEDULE_COLUMNS = {"Day": "day", "Date": "date", "Time": "time", "Home": "home", "xG": "expected_home", "Score": "score",
                    "xG.1": "expected_away", "Away": "away", "Attendance": "attendance", "Venue": "venue"}


def schedule_games(pages: DataFrame) -> DataFrame:
    """One row per game of each schedule page's first table: its cells as text, and typed date, time of day and scores.

    Rows without a home team and repeated headings are dropped, as are pages without a table.
    """
    rows = extract_html_table(pages.select("page_id", "competition", "season", "html"), list(SCHEDULE_COLUMNS), SCHEDULE_COLUMNS,
                              {"competition": F.col("competition"), "season": F.col("season")})
    pair = r"^(\d+)\s*[-–]\s*(\d+)$"
    score = lambda side: F.regexp_extract("score", pair, side).try_cast("int")
    kickoff = F.concat_ws(" ", "date", F.coalesce("time", F.lit("00:00")))
    return rows.select("*", to_wall_clock(kickoff, "yyyy-MM-dd HH:mm").alias("kickoff"), score(1).alias("home_score"), score(2).alias("away_score"))
