"""The panel end to end on three small report files, and its properties on real tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from casepanel.operators import cleanse, panel
from casepanel.plans.context import ReportContext
from casepanel.sources.reports import read_report_csv

# Three report files in both layouts, made up for the test; the 24th has no file.
FILES = {
    "01-22-2020.csv": (
        "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\n"
        "Hubei,Mainland China,1/22/2020 17:00,100,5,\n"
        "Washington,US,1/22/2020 17:00,1,,\n"
        ",UK,1/22/2020 17:00,2,,\n"
    ),
    "01-23-2020.csv": (
        "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\n"
        "Hubei,Mainland China,1/23/20 17:00,150,8,10\n"
        ',"Korea, South",1/23/20 17:00,3,,\n'
        ",Republic of Korea,1/23/20 17:00,4,1,\n"
    ),
    "01-25-2020.csv": (
        "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude\n"
        "Hubei,China,2020-01-25T10:00:00,140,9,20,30.9,112.2\n"
        '"King County, WA",US,2020-01-25T10:00:00,4,1,0,47.5,-121.8\n'
        '"Snohomish County, WA",US,2020-01-25T10:00:00,2,0,1,48.0,-121.7\n'
        ",United Kingdom,2020-01-25T10:00:00,5,0,0,55.0,-3.0\n"
    ),
}

EXPECTED = """Hubei,China,2020-01-22,100,5,0,100,5,0
Hubei,China,2020-01-23,150,8,10,50,3,10
Hubei,China,2020-01-25,140,9,20,-10,1,10
South Korea,South Korea,2020-01-22,0,0,0,0,0,0
South Korea,South Korea,2020-01-23,7,1,0,7,1,0
South Korea,South Korea,2020-01-25,0,0,0,-7,-1,0
UK,United Kingdom,2020-01-22,2,0,0,2,0,0
UK,United Kingdom,2020-01-23,0,0,0,-2,0,0
UK,United Kingdom,2020-01-25,0,0,0,0,0,0
United Kingdom,United Kingdom,2020-01-22,0,0,0,0,0,0
United Kingdom,United Kingdom,2020-01-23,0,0,0,0,0,0
United Kingdom,United Kingdom,2020-01-25,5,0,0,5,0,0
Washington,United States,2020-01-22,1,0,0,1,0,0
Washington,United States,2020-01-23,0,0,0,-1,0,0
Washington,United States,2020-01-25,6,1,1,6,1,1"""


def write_files(folder: str) -> str:
    for name, text in FILES.items():
        Path(folder, name).write_text(text)
    return folder


def deltas_of(lines):
    clean = cleanse.clean_reports(cleanse.classify_lines(lines))
    sums = panel.sum_by_location_day(clean)
    return panel.daily_deltas(panel.panel_rows(sums, panel.report_dates(sums)))


def test_golden_files(spark, scratch):
    lines = read_report_csv(spark, write_files(scratch))
    got = sorted(
        tuple(r)
        for r in deltas_of(lines)
        .select(
            "state", "country", F.date_format("recordDate", "yyyy-MM-dd"),
            "confirmed", "deaths", "recovered", "newConfirmed", "newDeaths", "newRecovered",
        )
        .collect()
    )
    want = sorted(
        tuple(int(v) if v.lstrip("-").isdigit() else v for v in line.split(","))
        for line in EXPECTED.splitlines()
    )
    assert got == want


def test_six_column_files_read_with_null_coordinates(spark, scratch):
    lines = read_report_csv(spark, write_files(scratch))
    early = lines.where(F.col("source_file").endswith("01-22-2020.csv"))
    assert early.where(F.col("latitude").isNotNull()).count() == 0
    assert lines.where(F.col("recordDate") == dt.date(2020, 1, 25)).count() == 4


def test_ids_are_row_hashes(spark):
    df = spark.createDataFrame(
        [("Washington", "United States", dt.date(2020, 3, 1))], "state string, country string, recordDate date"
    )
    assert df.select(F.hash("state", "country", "recordDate")).first()[0] == -534316106


def test_panel_properties(spark, small_tables):
    ctx = ReportContext(spark, small_tables)
    deltas = ctx.deltas.cache()
    n_loc = ctx.sums.select("state", "country").distinct().count()
    assert deltas.count() == n_loc * len(ctx.dates)
    assert deltas.select("state", "country", "recordDate").distinct().count() == deltas.count()
    # Changes of a location add up to its last total.
    last = max(ctx.dates)
    check = deltas.groupBy("state", "country").agg(
        F.sum("newConfirmed").alias("s"),
        F.max_by("confirmed", "recordDate").alias("t"),
        F.max("recordDate").alias("d"),
    )
    assert check.where((F.col("s") != F.col("t")) | (F.col("d") != F.lit(last))).count() == 0
    # Densifying keeps every location's sums.
    dense = deltas.groupBy("state", "country").agg(F.sum("confirmed").alias("c"))
    sparse = ctx.sums.groupBy("state", "country").agg(F.sum("confirmed").alias("c"))
    assert dense.exceptAll(sparse).count() == 0


def test_packed_totals_give_the_same_panel(spark, small_tables):
    ctx = ReportContext(spark, small_tables)
    assert ctx.unpacked_deltas.columns == ctx.deltas.columns
    assert ctx.unpacked_deltas.exceptAll(ctx.deltas).count() == 0 and ctx.deltas.exceptAll(ctx.unpacked_deltas).count() == 0


def test_input_order_does_not_matter(spark, small_tables):
    ctx = ReportContext(spark, small_tables)
    shuffled = ctx.lines.repartition(7, F.rand(seed=3))
    a = deltas_of(ctx.lines)
    b = deltas_of(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rejected_plus_kept_is_everything(spark, small_tables):
    ctx = ReportContext(spark, small_tables)
    rejected = cleanse.rejected_lines(ctx.classified).count()
    assert rejected + ctx.kept.count() == ctx.lines.count()
