"""The page's feed, its comparison with the series and the seven-day trend, on lines made up for the test."""

from __future__ import annotations

import datetime as dt

from casepanel.operators import dashboard
from casepanel.operators.feed import type_dashboard_feed
from casepanel.plans.context import ReportContext
from casepanel.sinks.csv_export import write_csv
from casepanel.sources.feed import FEED_COLUMNS, read_feed_csv

LINES = "source_file string, province_state string, country_region string, confirmed int, deaths int, latitude double, longitude double"


def context(spark, rows) -> ReportContext:
    lines = spark.createDataFrame(rows, LINES).selectExpr("*", "cast(null as string) last_update", "cast(null as int) recovered")
    return ReportContext(spark, "", given=lines)


def test_feed_file_reads_back_as_written(spark, scratch):
    ctx = context(
        spark,
        [
            ("03-01-2020.csv", ' A "B" ', "Côte, d'Or", 1204, 3, 0.00001, -70.5),
            ("03-02-2020.csv", ' A "B" ', "Côte, d'Or", 1201, None, 10.0, None),
            ("03-02-2020.csv", None, "Peru", 5, None, None, None),
            ("notes.csv", None, "Peru", 5, None, 1.0, 1.0),
        ],
    )
    typed = type_dashboard_feed(spark.createDataFrame([["2020-03-01", "Peru", "", "", "", "", "", "", "", p] for p in ("0", "x", "7", "32000000")], FEED_COLUMNS))
    made = dashboard.dashboard_feed(ctx.deltas, dashboard.location_coordinates(ctx.kept), dashboard.country_populations(typed))
    write_csv(made, f"{scratch}/feed")
    assert sorted(tuple(r) for r in read_feed_csv(spark, f"{scratch}/feed").collect()) == [
        ("2020-03-01", "Côte, d'Or", ' A "B" ', "0.00001", "-70.5", "1204", "1204", "3", "3", ""),
        ("2020-03-01", "Peru", "", "", "", "0", "0", "0", "0", "32000000"),
        ("2020-03-02", "Côte, d'Or", ' A "B" ', "0.00001", "-70.5", "-3", "1201", "-3", "0", ""),
        ("2020-03-02", "Peru", "", "", "", "5", "5", "0", "0", "32000000"),
    ]


def test_comparison_counts_repeated_feed_lines_once(spark):
    day = dt.date(2020, 3, 1)
    series = spark.createDataFrame([("United States", day, 10, 1), ("Peru", day, 4, 0)], "country string, recordDate date, confirmed long, deaths long")
    feed = [("US", "Texas", "7", "x"), ("US", "Texas", "6", "1"), ("US", "", "5", ""), ("us", "", "x", "2")]
    typed = type_dashboard_feed(spark.createDataFrame([["2020-03-01", c, p, "", "", "", cases, "", deaths, ""] for c, p, cases, deaths in feed], FEED_COLUMNS))
    assert {tuple(r) for r in dashboard.compare_feed_with_series(series, typed).collect()} == {
        ("United States", day, "both", 10, 12, 2, 1, 1, 0),
        ("Peru", day, "series", 4, None, None, 0, None, None),
        ("us", day, "feed", None, None, None, None, 2, None),
    }


def test_trend_counts_calendar_days(spark):
    days = [dt.date(2020, 3, d) for d in (1, 7, 8, 14, 22)]
    carried = spark.createDataFrame([("A", "B", d, n, 1) for d, n in zip(days, (7, 1, -2, 14, 3))], "state string, country string, recordDate date, newConfirmed int, newDeaths int")
    rows = dashboard.seven_day_trend(carried).orderBy("recordDate").collect()
    assert [(r["cases_7d"], r["previous_cases_7d"], r["deaths_7d"]) for r in rows] == [(7, 0, 1), (8, 0, 2), (-1, 7, 2), (12, 8, 2), (3, 14, 1)]
    assert rows[0]["avg_cases"] == 1.0 and rows[3]["avg_deaths"] == 2 / 7


def test_coordinates_become_text_once_for_each_location(spark):
    deltas = spark.range(2).selectExpr(
        "'Ohio' AS state", "'US' AS country", "date_add(DATE'2020-03-01', int(id)) AS recordDate", "1 AS confirmed", "0 AS deaths", "1 AS newConfirmed", "0 AS newDeaths"
    )
    places = spark.range(1).selectExpr("'Ohio' AS state", "'US' AS country", "id + 0.5D AS latitude", "double(null) AS longitude")
    made = dashboard.dashboard_feed(deltas, places, spark.range(1).selectExpr("'US' AS country", "id + 7 AS population"))
    assert {(r["date"], r["latitude"], r["longitude"], r["country_population_2018"]) for r in made.collect()} == {
        ("2020-03-01", "0.5", "", "7"), ("2020-03-02", "0.5", "", "7")
    }
    plan = made._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("format_string")
