"""Series and file reports of a few report lines made up for the test, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casepanel.operators.feed import slice_by_dimension
from casepanel.plans import publishing, reports
from casepanel.streaming.reports import LINE_SCHEMA

WRITTEN = dt.datetime(2020, 3, 10, 8)


def line(day, place, country, confirmed):
    return (f"r/{day}-2020.csv", place, country, "3/1/20 10:00", confirmed, 0, 0, None, None, WRITTEN)


# Days of three weeks, with a repeated county line and a label without a second part.
EARLY = [line("02-29", "Hubei", "Mainland China", 7)]
DAILY = [
    line("03-01", "Hubei", "China", 10), line("03-01", "King County, WA", "US", 1), line("03-01", "King County, WA", "US", 1),
    line("03-01", "Austin,TX", "US", 50), line("03-02", "Hubei", "China", 12), line("03-02", "Beijing", "China", 1),
    line("03-03", "Washington", "US", 5), line("03-08", "Hubei", "China", 11), line("03-08", "Washington", "US", 9),
    line("03-09", "Hubei", "China", 9), line("03-09", "Washington", "US", 9),
]
DAYS = ["02-29", "03-01", "03-02", "03-03", "03-08", "03-09"]


def write_tables(spark, folder, daily, early):
    spark.createDataFrame(daily, LINE_SCHEMA).write.parquet(f"{folder}/daily_reports.parquet")
    spark.createDataFrame(early, LINE_SCHEMA).drop("latitude", "longitude").write.parquet(f"{folder}/early_reports.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("series")), DAILY, EARLY)


def by_day(frame, place, *columns):
    """The columns' values of one place, a list each, in order of the days."""
    rows = sorted(frame.where(F.col("state") == place).collect(), key=lambda r: r["recordDate"])
    assert [f"{r['recordDate']:%m-%d}" for r in rows] == DAYS
    return [[r[c] for r in rows] for c in columns]


def test_gaps_are_zero_in_the_series(spark, tables):
    deltas = reports.daily_deltas(spark, tables)
    assert by_day(deltas, "Hubei", "confirmed", "newConfirmed") == [[7, 10, 12, 0, 11, 9], [7, 3, 2, -12, 11, -2]]
    assert by_day(deltas, "Washington", "confirmed", "newConfirmed") == [[0, 2, 0, 5, 9, 9], [0, 2, -2, 5, 4, 0]]


def test_totals_are_carried_over_gaps(spark, tables):
    carried = reports.carry_forward_deltas(spark, tables)
    assert by_day(carried, "Hubei", "confirmed", "newConfirmed", "carried") == [
        [7, 10, 12, 12, 11, 9], [7, 3, 2, 0, -1, -2], [False, False, False, True, False, False]
    ]
    assert by_day(carried, "Beijing", "confirmed", "newConfirmed") == [[0, 0, 1, 1, 1, 1], [0, 0, 1, 0, 0, 0]]


def test_drops_are_told_from_revisions(spark, tables):
    found = {(r["state"], f"{r['recordDate']:%m-%d}", r["newConfirmed"], r["filled"], r["after_gap"]) for r in reports.negative_revisions(spark, tables).collect()}
    assert found == {
        ("Hubei", "03-03", -12, True, False), ("Hubei", "03-09", -2, False, False),
        ("Washington", "03-02", -2, True, False), ("Beijing", "03-03", -1, True, False),
    }


def test_weeks_start_on_sunday(spark, tables):
    weeks = reports.weekly_new_by_location(spark, tables).where("state != 'Beijing'").collect()
    assert {(r["state"], f"{r['week_start']:%m-%d}", r["new_confirmed"], r["end_confirmed"], r["report_dates"]) for r in weeks} == {
        ("Hubei", "02-23", 7, 7, 1), ("Hubei", "03-01", -7, 0, 3), ("Hubei", "03-08", 9, 9, 2),
        ("Washington", "02-23", 0, 0, 1), ("Washington", "03-01", 5, 5, 3), ("Washington", "03-08", 4, 9, 2),
    }


def test_countries_add_up_their_locations(spark, tables):
    totals = reports.country_daily_totals(spark, tables).withColumnRenamed("country", "state")
    assert by_day(totals, "China", "confirmed", "newConfirmed", "locations") == [[7, 10, 13, 0, 11, 9], [7, 3, 3, -13, 11, -2], [2] * 6]


def test_file_inventory(spark, tables):
    columns = ["layout", "lines", "repeated_lines", "rejected_lines", "locations", "days_late"]
    found = {r["source_file"]: tuple(r[c] for c in columns) for r in reports.report_file_inventory(spark, tables).collect()}
    assert found == {
        "r/02-29-2020.csv": ("six", 1, 0, 0, 1, 10), "r/03-01-2020.csv": ("eight", 4, 1, 1, 2, 9),
        "r/03-02-2020.csv": ("eight", 2, 0, 0, 2, 8), "r/03-03-2020.csv": ("eight", 1, 0, 0, 1, 7),
        "r/03-08-2020.csv": ("eight", 2, 0, 0, 2, 2), "r/03-09-2020.csv": ("eight", 2, 0, 0, 2, 1),
    }


def test_late_files_by_bound(spark, tables):
    late = lambda **bound: {r["source_file"][2:7] for r in reports.late_file_report(spark, tables, **bound).collect()}
    assert late(max_days=8) == {"02-29", "03-01"}
    assert late() == {"02-29", "03-01", "03-02", "03-03"}


def test_export_order(spark, tables):
    rows = sorted(publishing.sort_panel(spark, tables).collect(), key=lambda r: r["position"])
    assert [(r["position"], r["state"], f"{r['recordDate']:%m-%d}") for r in rows] == [
        (i + 1, place, day) for i, (place, day) in enumerate((p, d) for p in ("Beijing", "Hubei", "Washington") for d in reversed(DAYS))
    ]


def test_highest_changes_of_each_date(spark, tables):
    top = reports.top_new_cases_per_date(spark, tables, k=1).collect()
    assert {f"{r['recordDate']:%m-%d}": r["state"] for r in top if r["newConfirmed"] > 0} == {
        "02-29": "Hubei", "03-01": "Hubei", "03-02": "Hubei", "03-03": "Washington", "03-08": "Hubei"
    }


def test_lines_with_and_without_state(spark, scratch):
    tables = write_tables(spark, scratch, [line("03-01", None, "UK", 1), line("03-01", "Hubei", "China", 1)], [])
    found = [reports.filter_missing_state(spark, tables, complement).collect() for complement in (False, True)]
    assert [[r["country_region"] for r in rows] for rows in found] == [["UK"], ["China"]]


def test_places_that_share_an_id(spark, scratch):
    """The ids of these two places are equal on 1 March."""
    places = ["Place 21323", "Place 29660", "Place 1"]
    tables = write_tables(spark, scratch, [line("03-01", place, "Atlantis", 1) for place in places], [])
    assert [tuple(r) for r in publishing.document_id_collisions(spark, tables).collect()] == [
        (1762305448, 2, ["Place 21323|Atlantis|2020-03-01", "Place 29660|Atlantis|2020-03-01"])
    ]


def test_feed_slices(spark):
    rows = [(1, dt.date(2020, 3, 1), "US", "Texas"), (2, dt.date(2020, 3, 2), "US", "Ohio"), (3, None, "US", "Texas"), (4, dt.date(2020, 3, 3), "Peru", None)]
    typed = spark.createDataFrame(rows, "n int, date date, countryOrRegion string, provinceOrState string")
    found = lambda **filters: {r["n"] for r in slice_by_dimension(typed, **filters).collect()}
    assert found() == {1, 2, 3, 4}
    assert found(date_from=dt.date(2020, 3, 2)) == {2, 4}
    assert found(date_to=dt.date(2020, 3, 2)) == {1, 2}
    assert found(countries=["US"], states=["Texas"]) == {1, 3}
    assert found(countries=["Peru"], date_to=dt.date(2020, 3, 2)) == set()
