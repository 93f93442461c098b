"""Time-series files, report files and the match of place spellings."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from casepanel.operators import spellings
from casepanel.plans import publishing, reports
from casepanel.plans.context import ReportContext
from casepanel.sources.reports import parse_report_files
from casepanel.sources.time_series import parse_time_series_files


def whole(text):
    try:
        return int(text)
    except ValueError:
        return None


@pytest.mark.parametrize("sink", ["csv", "es"])
def test_time_series_give_the_panel_of_daily_lines(spark, small_tables, sink):
    """The same counts as lines of daily files, read by the CSV module, make the same panel."""
    lines = []
    for row in spark.read.parquet(f"{small_tables}/time_series_files.parquet").collect():
        kind = row["source_file"].rsplit("_", 1)[1].removesuffix(".csv")
        header, *rest = csv.reader(io.StringIO(row["content"], newline=""))
        if kind in ("confirmed", "deaths", "recovered"):
            days = [dt.date(int(d.split("/")[2][-2:]) + 2000, *map(int, d.split("/")[:2])) for d in header[4:]]
            for province, country, _, _, *counts in filter(None, rest):
                for day, count in zip(days, counts):
                    values = {k: whole(count) if k == kind else None for k in ("confirmed", "deaths", "recovered")}
                    lines.append((f"x/{day:%m-%d-%Y}.csv", province or None, country or None, None, *values.values()))
    daily = spark.createDataFrame(lines, "source_file string, province_state string, country_region string, last_update string, confirmed int, deaths int, recovered int")
    expected = ReportContext(spark, "", given=daily).deltas
    found = publishing.publish_time_series_files(spark, small_tables, sink)
    assert found.columns == expected.columns
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_unknown_sink_is_refused(spark, small_tables):
    with pytest.raises(ValueError):
        publishing.publish_time_series_files(spark, small_tables, "ftp")


def test_line_breaks_and_quotes_inside_fields(spark):
    report = 'a,b\r\n"North\nEast, ""N""",Land,,7\r\nB "x",Land,,8\n\nC,Land,,9'
    files = spark.createDataFrame([("x/03-01-2020.csv", dt.datetime(2020, 3, 1), report)], "source_file string, file_modified timestamp_ntz, content string")
    found = [(r["province_state"], r["confirmed"]) for r in parse_report_files(files).collect()]
    assert found == [('North\nEast, "N"', 7), ('B "x"', 8), ("C", 9)]

    series = 'Province/State,Country/Region,Lat,Long,1/2/20,12/31/2020\n"A, ""TX""","Korea, South",1,2,5,"1,204"\n,Land,,,,n/a\n'
    files = spark.createDataFrame([("s/a_deaths.csv", series), ("s/a_other.csv", series), ("s/b_deaths.csv", "Province/State"), ("s/c_deaths.csv", "")], "source_file string, content string")
    found = [(r["province_state"], r["country_region"], str(r["recordDate"]), r["confirmed"], r["deaths"]) for r in parse_time_series_files(files).collect()]
    assert found == [
        ('A, "TX"', "Korea, South", "2020-01-02", None, 5), ('A, "TX"', "Korea, South", "2020-12-31", None, None),
        (None, "Land", "2020-01-02", None, None), (None, "Land", "2020-12-31", None, None),
    ]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def plain_match(unknown, known):
    def apart(a, b):
        a, b = (" ".join(x.lower().split()) for x in (a, b))
        n = edits(a, b)
        return n if n == 0 or (n == 1 and min(len(a), len(b)) >= 5) else None

    out = {}
    for place in unknown - known:
        fits = [(s + c, k[1], k[0]) for k in known if (s := apart(place[0], k[0])) is not None and (c := apart(place[1], k[1])) is not None]
        best = min(fits, default=None)
        out[place] = (best[2], best[1], best[0], sum(f[0] == best[0] for f in fits)) if best else (None, None, None, 0)
    return out


def test_spellings_of_made_up_names(spark):
    rng = random.Random(9)
    names = ["Abcde", "abcd", "Abce", "Bcdefg", "Straße", "東京都庁前", "New  Land", "New Land", " new land", "Abcdeabcde", "aaaaa", "aaaaaa", ""]
    names += ["".join(rng.choice("ab") for _ in range(rng.randrange(4, 8))) for _ in range(25)]
    known = {(rng.choice(names), rng.choice(names)) for _ in range(150)}
    unknown = {(rng.choice(names), rng.choice(names)) for _ in range(150)}
    frames = [spark.createDataFrame(sorted(x), "state string, country string") for x in (unknown, known)]
    rows = spellings.match_spellings(*frames).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == plain_match(unknown, known) and len(rows) == len(unknown - known)


def test_spellings_in_the_tables(spark, data_dir):
    root = str(data_dir / "sf0.01")
    places = lambda df: {tuple(r) for r in df.select("state", "country").distinct().collect()}
    lines = parse_time_series_files(spark.read.parquet(f"{root}/time_series_files.parquet")).where(F.col("reason").isNull())
    rows = reports.match_place_spellings(spark, root).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == plain_match(places(lines), places(reports.sum_by_location_day(spark, root)))
