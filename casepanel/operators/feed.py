"""The dashboard feed: typing its text fields, filters, calendar roll-ups, validation and
the page's table.

Every feed field arrives as text. Typing follows the page: an empty count means 0, junk
means null, coordinates keep their leading number, dates must be real ``yyyy-MM-dd`` days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepanel.functions.dates import month_start, week_start
from casepanel.functions.values import (
    FEED_BLANK,
    WHOLE_DECIMAL,
    feed_date,
    feed_integer,
    leading_decimal,
)

# Feed count columns -> typed names.
FEED_COUNTS = {
    "daily_new_cases": "newCases",
    "running_total_cases": "totalCases",
    "daily_new_deaths": "newDeaths",
    "running_total_deaths": "totalDeaths",
    "country_population_2018": "population",
}

TYPED_COLUMNS = [
    "date",
    "month",
    "week",
    "countryOrRegion",
    "provinceOrState",
    "latitude",
    "longitude",
    "newCases",
    "totalCases",
    "newDeaths",
    "totalDeaths",
    "population",
]


def type_dashboard_feed(feed: DataFrame) -> DataFrame:
    """One typed row per feed line, with month and Sunday-week buckets of the date."""
    day = feed_date(F.col("date"))
    return feed.select(
        day.alias("date"),
        F.col("country_or_region").alias("countryOrRegion"),
        F.col("province_or_state").alias("provinceOrState"),
        leading_decimal(F.col("latitude")).alias("latitude"),
        leading_decimal(F.col("longitude")).alias("longitude"),
        *[feed_integer(F.col(raw)).alias(name) for raw, name in FEED_COUNTS.items()],
    ).select(
        "date",
        month_start(F.col("date")).alias("month"),
        week_start(F.col("date")).alias("week"),
        *TYPED_COLUMNS[3:],
    )


def percent_value(total: Column, population: Column) -> Column:
    """100 x total / population as double; null when either is null or population is 0."""
    return F.when(
        total.isNotNull() & population.isNotNull() & (population != 0),
        F.lit(100.0) * total.cast("double") / population.cast("double"),
    )


def percent_of_population(typed: DataFrame) -> DataFrame:
    """Share of the country's population with confirmed cases, per dated feed row."""
    return typed.where(F.col("date").isNotNull()).select(
        "date",
        "countryOrRegion",
        "provinceOrState",
        "totalCases",
        "population",
        percent_value(F.col("totalCases"), F.col("population")).alias("pct"),
    )


def slice_by_dimension(
    typed: DataFrame,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    countries: Sequence[str] | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Typed feed rows meeting every given filter; an absent filter does not restrict.

    A null date fails any date bound. The filters are plain predicates, so they reach
    the scan when the feed is read from a columnar table.
    """
    out = typed
    if date_from is not None:
        out = out.where(F.col("date") >= F.lit(date_from))
    if date_to is not None:
        out = out.where(F.col("date") <= F.lit(date_to))
    if countries is not None:
        out = out.where(F.col("countryOrRegion").isin(list(countries)))
    if states is not None:
        out = out.where(F.col("provinceOrState").isin(list(states)))
    return out


def feed_weekly_new_by_country(typed: DataFrame) -> DataFrame:
    """Weekly new cases and deaths per country, weeks starting on Sunday."""
    return (
        typed.where(F.col("date").isNotNull())
        .groupBy("countryOrRegion", "week")
        .agg(
            F.sum("newCases").alias("new_cases"),
            F.sum("newDeaths").alias("new_deaths"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("newCases").isNull() | F.col("newDeaths").isNull()).alias(
                "null_values"
            ),
        )
    )


def feed_monthly_totals_by_country(typed: DataFrame) -> DataFrame:
    """Month-end running totals per country, summing its provinces.

    Per province and month, the latest date's largest non-null totals are taken (a max
    over (date, total) pairs, so no join back is needed), then provinces are summed.
    """
    per_province = (
        typed.where(F.col("date").isNotNull())
        .groupBy("countryOrRegion", "provinceOrState", "month")
        .agg(
            F.max(F.struct("date", "totalCases"))["totalCases"].alias("end_cases"),
            F.max(F.struct("date", "totalDeaths"))["totalDeaths"].alias("end_deaths"),
        )
    )
    return per_province.groupBy("countryOrRegion", "month").agg(
        F.sum("end_cases").alias("end_total_cases"),
        F.sum("end_deaths").alias("end_total_deaths"),
        F.count(F.lit(1)).alias("provinces"),
    )


def feed_invalid_values(feed: DataFrame) -> DataFrame:
    """One row per feed line and field whose text does not type cleanly, with the raw text."""
    checks = [
        ("date", feed_date(F.col("date")).isNull()),
        ("latitude", ~F.coalesce(F.col("latitude").rlike(WHOLE_DECIMAL), F.lit(False))),
        ("longitude", ~F.coalesce(F.col("longitude").rlike(WHOLE_DECIMAL), F.lit(False))),
        *[
            (raw, ~F.col(raw).rlike(FEED_BLANK) & feed_integer(F.col(raw)).isNull())
            for raw in FEED_COUNTS
        ],
    ]
    problems = F.filter(
        F.array(
            *[
                F.struct(F.lit(name).alias("field"), F.col(name).alias("value"), bad.alias("bad"))
                for name, bad in checks
            ]
        ),
        lambda x: x["bad"],
    )
    return (
        feed.select(
            "date",
            "country_or_region",
            "province_or_state",
            F.explode(problems).alias("problem"),
        )
        .select(
            "date",
            "country_or_region",
            "province_or_state",
            F.col("problem.field").alias("field"),
            F.col("problem.value").alias("value"),
        )
    )


def dashboard_table(typed: DataFrame, size: int = 25) -> DataFrame:
    """The page's table: the ``size`` rows with the latest dates, ranked by total cases.

    Rows of one date are taken by total cases (descending, nulls last), then country and
    province. The chosen rows are shown by total cases with the same tie order, numbered
    from 1, with the date as text and the share of population formatted to five decimals.
    """
    ties = [F.col("countryOrRegion").asc(), F.col("provinceOrState").asc()]
    cases = F.col("totalCases").desc_nulls_last()
    chosen = (
        typed.where(F.col("date").isNotNull())
        .orderBy(F.col("date").desc(), cases, *ties)
        .limit(size)
    )
    shown = Window.orderBy(cases, *ties, F.col("date").desc())
    pct = percent_value(F.col("totalCases"), F.col("population"))
    return chosen.select(
        F.row_number().over(shown).cast("int").alias("position"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "countryOrRegion",
        "provinceOrState",
        "newCases",
        "totalCases",
        "newDeaths",
        "totalDeaths",
        "population",
        F.when(pct.isNotNull(), F.format_string("%.5f%%", pct)).alias("percentOfPopulation"),
    )
