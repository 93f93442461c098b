"""Dashboard feed typing, the page's table and the census check on built rows."""

from __future__ import annotations

import datetime as dt

from casepanel.operators import feed, validation

FEED_SCHEMA = (
    "date string, country_or_region string, province_or_state string, latitude string, "
    "longitude string, daily_new_cases string, running_total_cases string, "
    "daily_new_deaths string, running_total_deaths string, country_population_2018 string"
)

# Feed lines made up for the test, including junk values.
FEED = [
    ("2020-02-29", "A", "", "47.5N", "x", "1", "1", "0", "0", "3"),
    ("2020-03-01", "B", "P", "", "-3.5", "50", "50", "", "1", "1000000"),
    ("2020-03-07", "C", "", "1e2", "0", "7", "7", "n/a", "0", ""),
    ("2020-03-07", "D", "", "0", "0", "1", "-", "0", "0", "0"),
    ("2020-02-30", "E", "", "0", "0", "1", "1", "0", "0", "10"),
    ("yesterday", "F", "", "0", "0", "1,2", "1", "0", "0", "10"),
]


def test_typing_and_buckets(spark):
    typed = {r.countryOrRegion: r for r in feed.type_dashboard_feed(spark.createDataFrame(FEED, FEED_SCHEMA)).collect()}
    assert typed["A"].month == dt.date(2020, 2, 1) and typed["A"].week == dt.date(2020, 2, 23)
    assert typed["B"].week == dt.date(2020, 3, 1) and typed["C"].week == dt.date(2020, 3, 1)
    assert (typed["A"].latitude, typed["A"].longitude) == (47.5, 0.0)
    assert (typed["B"].latitude, typed["C"].latitude) == (0.0, 100.0)
    assert typed["B"].newDeaths == 0 and typed["C"].newDeaths is None and typed["D"].totalCases is None
    assert typed["C"].population == 0 and typed["E"].date is None and typed["F"].newCases is None


def test_dashboard_table(spark):
    typed = feed.type_dashboard_feed(spark.createDataFrame(FEED, FEED_SCHEMA))
    rows = feed.dashboard_table(typed, size=3).collect()
    # Latest dates first: both 2020-03-07 rows, then 2020-03-01; shown by total cases.
    assert [(r.position, r.countryOrRegion) for r in rows] == [(1, "B"), (2, "C"), (3, "D")]
    pct = {r.countryOrRegion: r.percentOfPopulation for r in feed.dashboard_table(typed, size=10).collect()}
    assert pct["A"] == "33.33333%" and pct["B"] == "0.00500%"
    assert pct["C"] is None and pct["D"] is None
    assert rows[0].date == "2020-03-01"


def test_invalid_values(spark):
    bad = feed.feed_invalid_values(spark.createDataFrame(FEED, FEED_SCHEMA)).collect()
    found = {(r.country_or_region, r.field) for r in bad}
    assert ("A", "latitude") in found and ("A", "longitude") in found
    assert ("B", "latitude") in found and ("B", "daily_new_deaths") not in found
    assert ("C", "daily_new_deaths") in found and ("D", "running_total_cases") in found
    assert ("E", "date") in found and ("F", "date") in found and ("F", "daily_new_cases") in found


def test_census_total_check(spark):
    schema = (
        "sumlev string, region string, division string, state string, name string, "
        "popestimate2019 bigint, popest18plus2019 bigint, pcnt_popest18plus double"
    )
    rows = [
        ("010", "0", "0", "00", "United States", 35, 20, 57.1),
        ("040", "3", "6", "01", "Alabama", 10, 8, 80.0),
        ("040", "3", "5", "11", "District of Columbia", 20, 10, 50.0),
        ("040", "X", "X", "72", "Puerto Rico", 100, 50, 50.0),
    ]
    r = validation.census_total_check(spark.createDataFrame(rows, schema)).collect()
    assert [(x.name, x.states_sum, x.difference, x.adult_difference, x.states) for x in r] == [
        ("United States", 30, 5, 2, 2)
    ]
