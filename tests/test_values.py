"""Timestamp, file-name date and feed value typing rules on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casepanel.functions.dates import file_stem, report_date_from_path, week_start
from casepanel.functions.timestamps import parse_last_update
from casepanel.functions.values import feed_date, feed_integer, leading_decimal

AS_OF = dt.datetime(2022, 1, 1)

# Last-update texts made up for the test, valid and broken.
TIMESTAMPS = [
    ("1/23/20 17:00", dt.datetime(2020, 1, 23, 17, 0), True),
    ("1/1/99 0:0", dt.datetime(2099, 1, 1, 0, 0), True),
    ("2/1/2020 1:5", dt.datetime(2020, 2, 1, 1, 5), True),
    ("2020-03-01T10:00", dt.datetime(2020, 3, 1, 10, 0), True),
    ("2020-03-01T10:00:00+02:00", dt.datetime(2020, 3, 1, 10, 0), True),
    ("2020-03-01T10:00:00Z", dt.datetime(2020, 3, 1, 10, 0), True),
    ("2020-03-01T10:00:00.5", dt.datetime(2020, 3, 1, 10, 0, 0, 500000), True),
    ("2020-03-23 23:19:34", None, False),
    ("2/30/20 23:59", None, False),
    ("13/1/2020 1:00", None, False),
    ("1/1/2020 24:00", None, False),
    ("2020-13-01T10:00", None, False),
    ("Unknown", None, False),
    ("", None, False),
    ("1/23/20 17:00\n", None, False),
    (None, AS_OF, True),
]


def test_timestamps(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TIMESTAMPS], "last_update string")
    parsed = df.select("last_update", parse_last_update(F.col("last_update"), AS_OF).alias("p"))
    got = {r.last_update: (r.p.ts, r.p.ok) for r in parsed.collect()}
    for text, ts, ok in TIMESTAMPS:
        assert got[text] == (ts, ok), text


FILES = [
    ("reports/f000/03-14-2020.csv", dt.date(2020, 3, 14), "03-14-2020"),
    ("reports/f000/03-14-2020 (1).csv", None, "03-14-2020 (1)"),
    ("reports/f000/2020-03-14.csv", None, "2020-03-14"),
    ("reports/f000/13-45-2020.csv", None, "13-45-2020"),
    ("reports/f000/02-29-2021.csv", None, "02-29-2021"),
    ("reports/f000/02-29-2020.csv", dt.date(2020, 2, 29), "02-29-2020"),
    ("03-14-2020.csv", dt.date(2020, 3, 14), "03-14-2020"),
    ("a/b/README", None, "README"),
    ("a/b/x.tar.gz", None, "x.tar"),
    ("a/01-01-0000.csv", None, "01-01-0000"),
]


def test_file_names(spark):
    df = spark.createDataFrame([(f,) for f, *_ in FILES], "f string")
    got = {
        r.f: (r.d, r.s)
        for r in df.select(
            "f", report_date_from_path(F.col("f")).alias("d"), file_stem(F.col("f")).alias("s")
        ).collect()
    }
    for f, d, s in FILES:
        assert got[f] == (d, s), f


def test_week_starts_on_sunday(spark):
    days = [dt.date(2020, 2, 29), dt.date(2020, 3, 1), dt.date(2020, 3, 7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(week_start(F.col("d")).alias("w")).collect()]
    assert got == [dt.date(2020, 2, 23), dt.date(2020, 3, 1), dt.date(2020, 3, 1)]


@pytest.mark.parametrize(
    "text,value",
    [("", 0), ("  ", 0), ("12", 12), (" -3 ", -3), ("+7", 7), ("007", 7), ("n/a", None),
     ("-", None), ("1,2", None), ("NaN", None), ("1e3", None), ("1.0", None)],
)
def test_feed_integer(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(feed_integer(F.col("t")).alias("v")).first()
    assert row.v == value


@pytest.mark.parametrize(
    "text,value",
    [("47.5", 47.5), ("47.5N", 47.5), ("  -3.25abc", -3.25), ("abc", 0.0), ("", 0.0),
     (".5", 0.5), ("5.", 5.0), ("1e2x", 100.0), ("1e", 1.0), ("+2", 2.0), ("1.2.3", 1.2)],
)
def test_leading_decimal(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(leading_decimal(F.col("t")).alias("v")).first()
    assert row.v == value


@pytest.mark.parametrize(
    "text,value",
    [("2020-02-29", dt.date(2020, 2, 29)), ("2020-02-30", None), ("14/03/2020", None),
     ("yesterday", None), ("", None), ("2020-3-1", None), ("0000-01-01", None)],
)
def test_feed_date(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(feed_date(F.col("t")).alias("v")).first()
    assert row.v == value
