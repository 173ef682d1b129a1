"""The HTML table reader against a plain-Python parser, and exact round trips of the odds sheet."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from html.parser import HTMLParser
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ovalrank.sources.html_tables import extract_html_table, first_table_rows, table_columns
from ovalrank.sources.odds_sheet import MOMENTS, SERIES, SHEET_SCHEMA, read_odds_sheet

# Made-up schedule pages for the test: a header, spacer rows, repeated header rows,
# links and character references inside cells, a short row and a second table that
# must be ignored.
HEAD = "<tr><th>Day</th><th>Home</th><th>Score</th><th>Away</th><th>HT</th><th>HT</th></tr>"
PAGES = [
    (1, 2024, "<html><table id='a'><thead>" + HEAD + "</thead><tbody>"
     "<tr><td>Sat</td><td><a href='/x'>Otters</a></td><td>27-20</td><td>Herons</td>"
     "<td>10</td><td>13</td></tr>"
     "<tr class='spacer'><td></td><td></td><td></td><td></td><td></td><td></td></tr>"
     + HEAD +
     "<tr><td>Sun</td><td>Cats &amp; Dogs</td><td></td><td><span><b>Rams</b></span></td>"
     "<td></td><td></td></tr>"
     "<tr><td>Mon</td><td>Owls</td><td>3-0</td></tr>"
     "</tbody></table><table><tr><th>Day</th><th>Home</th></tr><tr><td>Tue</td><td>Nope</td></tr>"
     "</table></html>"),
    (2, 2025, "<html><p>no table here</p></html>"),
    (3, 2025, "<TABLE><TR><TH>Day</TH><TH>Home</TH><TH>Away</TH></TR>\n"
     "<TR><TD>Fri</TD><TD>  Bulls\n </TD><TD>Lions</TD></TR></TABLE>"),
]


class _FirstTable(HTMLParser):
    """Brute-force reader: rows of cell texts of the first table, header row first."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.depth, self.done, self.cell, self.kinds = [], 0, False, None, []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif tag == "tr" and self.depth:
            self.rows.append([])
            self.kinds.append(set())
        elif tag in ("td", "th") and self.depth:
            self.cell = []
            self.kinds[-1].add(tag)

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self.cell is not None:
            self.rows[-1].append(" ".join("".join(self.cell).split()) or None)
            self.cell = None
        elif tag == "table" and self.depth:
            self.done = True

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def brute_force(html: str, required: str, probe: str):
    p = _FirstTable()
    p.feed(html)
    heads = [i for i, k in enumerate(p.kinds) if k == {"th"}]
    if not heads:
        return []
    names, seen = [], {}
    for n in p.rows[heads[0]]:
        names.append(n if n not in seen else f"{n}.{seen[n]}")
        seen[n] = seen.get(n, 0) + 1
    out = []
    for no, cells in enumerate(p.rows[heads[0] + 1:], start=1):
        row = dict(zip(names, cells))
        if row.get(required) and row.get(probe) != probe:
            out.append((no, row))
    return out


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, season int, html string")


def test_table_rows_match_a_plain_parser(spark, pages):
    cols = ["Day", "Home", "Score", "Away", "HT", "HT.1"]
    got = extract_html_table(pages, cols, {"HT": "Home_HT", "HT.1": "Away_HT"},
                             {"Season": F.col("season"), "Wk": F.lit("")})
    assert got.columns == ["page_id", "row_no", "Season", "Wk", "Day", "Home", "Score", "Away",
                           "Home_HT", "Away_HT"]
    renamed = {"HT": "Home_HT", "HT.1": "Away_HT"}
    want = []
    for pid, season, html in PAGES:
        for no, row in brute_force(html, "Home", "Day"):
            want.append((pid, no, season, "") + tuple(row.get(c) for c in cols))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert len(want) == 4 and renamed
    assert got.where(F.col("Score").isNull()).count() == 2


def test_header_names_in_order(spark, pages):
    assert table_columns(first_table_rows(pages, ["page_id"])) == [
        "Day", "Home", "Score", "Away", "HT", "HT.1"]


def _sheet_line(values):
    return ",".join(values)


def test_odds_sheet_round_trip(spark):
    folder = Path(tempfile.mkdtemp(prefix="sheet-"))
    n_money = 3 + len(SERIES) * len(MOMENTS)
    assert len(SHEET_SCHEMA) == 47
    header = _sheet_line(SHEET_SCHEMA.fieldNames())
    money = [f"{1 + i / 100:.2f}" for i in range(len(SERIES) * len(MOMENTS))]
    rows = [
        _sheet_line(["2024-03-14", "Otters", "Herons", "27", "20", "TRUE", "1.50", "21.00", "2.60",
                     "12"] + money + ['"Played at North Park, Eastby"']),
        _sheet_line(["2024-03-15", "Rams", "Owls", "", "", "n", "", "", "", ""]
                    + [""] * (n_money - 3) + [""]),
        _sheet_line(["2024-03-15", "Rams", "Owls", "", "", "n", "", "", "", ""]
                    + [""] * (n_money - 3) + [""]),
        _sheet_line(["2024-06-22", "Cats", "Dogs", "10", "10", "Y", "3.10", "9.50", "3.20", "7"]
                    + money + ['"He said ""draw"""']),
    ]
    (folder / "a.csv").write_text(header + "\n" + "\n".join(rows[:2]) + "\n")
    (folder / "b.csv").write_text(header + "\n" + "\n".join(rows[2:]) + "\n")
    got = read_odds_sheet(spark, str(folder))
    assert got.columns == SHEET_SCHEMA.fieldNames() + ["source_file", "game_id"]
    assert dict(got.dtypes)["play_off_game"] == "boolean"
    assert dict(got.dtypes)["home_odds_open"] == "decimal(10,2)"
    out = {(r.date, r.home_team, r.play_off_game, r.home_score, r.op_home_odds, r.notes,
            r.total_score_under_close) for r in got.collect()}
    assert out == {
        (dt.date(2024, 3, 14), "Otters", True, 27, Decimal("1.50"), "Played at North Park, Eastby",
         Decimal(money[-1])),
        (dt.date(2024, 3, 15), "Rams", False, None, None, None, None),
        (dt.date(2024, 6, 22), "Cats", True, 10, Decimal("3.10"), 'He said "draw"', Decimal(money[-1])),
    }
    assert got.count() == 4
    assert got.select("game_id").distinct().count() == 4


def test_odds_sheet_bad_flag_fails(spark):
    folder = Path(tempfile.mkdtemp(prefix="sheet-"))
    n_money = 3 + len(SERIES) * len(MOMENTS)
    line = _sheet_line(["2024-03-14", "Otters", "Herons", "27", "20", "maybe", "", "", "", ""]
                       + [""] * (n_money - 3) + [""])
    (folder / "a.csv").write_text(_sheet_line(SHEET_SCHEMA.fieldNames()) + "\n" + line + "\n")
    with pytest.raises(Exception, match="play-off flag"):
        read_odds_sheet(spark, str(folder)).collect()


def test_odds_sheet_malformed_line_fails(spark):
    folder = Path(tempfile.mkdtemp(prefix="sheet-"))
    (folder / "a.csv").write_text(_sheet_line(SHEET_SCHEMA.fieldNames()) + "\n"
                                  "not-a-date,Otters,Herons,27,20,TRUE\n")
    with pytest.raises(Exception):
        read_odds_sheet(spark, str(folder)).collect()
