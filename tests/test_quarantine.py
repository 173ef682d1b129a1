"""Rows that a load can't read: one bad line per layout and reason, beside readable ones. All lines are made up."""

from __future__ import annotations

from ovalrank.sources.odds_sheet import SHEET_FIELDS, read_odds_lines
from ovalrank.sources.quarantine import quarantine_rows

GOOD = {"C": "2020,01.02.2020 15:00,A,B,1,2,0,0,1,2", "D": "2020,01.02.2020 15:00,A,B,1,2,0,0,1,2,3,2,AET", "E": "Feb 1 2020 03:00 PM,A,B,1,2,0,0,1,2",
        "F": '1 February 2020,2020,A,1,2,B,"Park, Town"', "G": "2020,A,,,B,01.02.2020,Park"}
BAD_VALUE = {"C": "2020,2020-02-01,A,B,1,2,0,0,1,2", "D": "2020,01.02.2020 15:00,A,B,one,2,0,0,1,2,,,", "E": "Feb 1 2020 03:00 PM,A,B,1,2,0,0,1,x",
             "F": "1 February 2020,20x0,A,1,2,B,Park", "G": "2020,A,1,2,B,31.31.2020,Park"}


def odds(**values) -> str:
    fields = {name: "1.5" for name in SHEET_FIELDS} | {"date": "2025-03-01", "home_team": "a ", "away_team": '"B, c"', "home_score": "7",
                                                      "away_score": "", "play_off_game": "y", "op_bookmakers_surveyed": " 3 ", "notes": ""}
    return ",".join((fields | values).values())


def test_every_rejected_row_has_its_reason(spark):
    feed = spark.createDataFrame(
        [("f", 1, "27 - 20", "01/02/2020 15:00"), ("f", 2, None, None), ("f", 3, " P - P", "2020-02-01 15:00"), ("f", 3, " P - P", "2020-02-01 15:00"),
         ("f", 4, "27-20", "soon"), ("f", 5, "", "")], "source_file string, line_no int, result string, kickoff string")
    lines = [(f"{k}.csv", k, 1, GOOD[k] + "\r") for k in GOOD] + [(f"{k}.csv", k, 2, BAD_VALUE[k] + "\r") for k in GOOD]
    lines += [(f"{k}.csv", k, 3, GOOD[k] + ",more") for k in GOOD] + [("C.csv", "C", 4, GOOD["C"].replace(",1,2,", ", 1 ,2,", 1))]
    season = spark.createDataFrame(lines, "source_file string, layout string, line_no int, line string")
    sheets = [(1, "Date,Home"), (2, odds()), (3, odds() + "\r"), (4, odds(home_score="n/a")), (5, odds(play_off_game="maybe")), (6, "2025-03-01,A,B"), (7, odds(total_score_open="x"))]
    sheet = spark.createDataFrame([("x-odds.csv", n, line) for n, line in sheets], "source_file string, line_no int, line string")
    got = {(r.source, r.source_file, r.line_no, r.reason): (r.text, r.n) for r in quarantine_rows(feed, season, sheet).collect()}
    want = {("league_feed", "f", 3, "result"): (" P - P", 2), ("league_feed", "f", 4, "result"): ("27-20", 1), ("league_feed", "f", 4, "kickoff"): ("soon", 1),
            ("league_feed", "f", 5, "result"): ("", 1), ("league_feed", "f", 5, "kickoff"): ("", 1)}
    want |= {("season_files", f"{k}.csv", 2, "value"): (BAD_VALUE[k], 1) for k in GOOD}
    want |= {("season_files", f"{k}.csv", 3, "fields"): (GOOD[k] + ",more", 1) for k in GOOD}
    want |= {("odds_sheets", "x-odds.csv", n, "fields" if n == 6 else "value"): (dict(sheets)[n], 1) for n in (4, 5, 6, 7)}
    assert got == want
    aliases = spark.createDataFrame([("x", "A", "Anton")], "competition string, alias string, team string")
    games = {r.line_no: r for r in read_odds_lines(sheet, aliases).collect()}
    assert sorted(games) == [2, 3, 4, 5, 7]
    assert (games[2].home_team, games[2].away_team, games[2].home_score, games[2].play_off_game, games[2].op_bookmakers_surveyed) == ("Anton", "B, c", 7, True, 3)
    assert games[4].home_score is None and games[7].total_score_open is None


def test_stored_sources(spark, data_root):
    """On the odd tables every odds line is either read in full or rejected."""
    from ovalrank.plans import jobs

    base = str(data_root / "odd")
    rejected = jobs.quarantine_source_rows(spark, base).where("source = 'odds_sheets'")
    lines = spark.read.parquet(f"{base}/odds_sheets.parquet").where("line_no > 1").select("source_file", "line_no").distinct()
    cut = rejected.where("reason = 'fields'").select("source_file", "line_no").distinct()
    assert jobs.read_odds_sheet(spark, base).count() == lines.count() - cut.count()
