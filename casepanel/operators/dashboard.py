"""The data behind the dashboard page, made from the published series: the page's feed, a comparison of
a given feed with the series, and the seven-day trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepanel.functions.aliases import normalize_country
from casepanel.operators.panel import LOCATION


def location_coordinates(kept: DataFrame) -> DataFrame:
    """One pair of coordinates per location: the smallest that a kept line reports in full, else null.

    Lines are reduced to distinct pairs first, so a location with most of the lines arrives small.
    """
    whole = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (
        kept.select(*LOCATION, F.when(whole, F.struct("latitude", "longitude")).alias("pair"))
        .distinct()
        .groupBy(*LOCATION)
        .agg(F.min("pair").alias("at"))
        .select(*LOCATION, "at.latitude", "at.longitude")
    )


def country_populations(typed: DataFrame) -> DataFrame:
    """The largest population above 0 that a typed feed states for each country."""
    return (
        typed.where(F.col("population") > 0)
        .groupBy(F.col("countryOrRegion").alias("country"))
        .agg(F.max("population").alias("population"))
    )


def _decimal_text(value: Column) -> Column:
    """A number in plain decimals, without exponent or trailing zeros."""
    return F.when(value.isNotNull(), F.regexp_replace(F.format_string("%.20f", value), r"\.?0+$", ""))


def dashboard_feed(deltas: DataFrame, coordinates: DataFrame, populations: DataFrame) -> DataFrame:
    """The panel in the feed's columns, every field as text and missing values as empty text.

    Populations join the few places first, so the panel is joined once, by location, which it is dealt by.
    What is the same on all dates of a location is written as text there, once.
    """

    def text(value: Column) -> Column:
        return F.coalesce(value.cast("string"), F.lit(""))

    places = coordinates.join(populations, "country", "left").select(
        *LOCATION, *[_decimal_text(F.col(c)).alias(c) for c in ("latitude", "longitude")], F.col("population").cast("string").alias("population")
    )
    placed = deltas.join(places, LOCATION, "left")
    return placed.select(
        text(F.col("recordDate")).alias("date"),
        F.col("country").alias("country_or_region"),
        F.when(F.col("state") == F.col("country"), F.lit("")).otherwise(F.col("state")).alias("province_or_state"),
        *[text(F.col(c)).alias(c) for c in ("latitude", "longitude")],
        text(F.col("newConfirmed")).alias("daily_new_cases"),
        text(F.col("confirmed")).alias("running_total_cases"),
        text(F.col("newDeaths")).alias("daily_new_deaths"),
        text(F.col("deaths")).alias("running_total_deaths"),
        text(F.col("population")).alias("country_population_2018"),
    )


def compare_feed_with_series(by_country: DataFrame, typed: DataFrame) -> DataFrame:
    """Totals per country and date of the published series and of a typed feed, side by side.

    Repeated feed lines of a province count once, with their largest totals. Differences are feed minus
    series, null where either is missing.
    """
    feed = (
        typed.where(F.col("date").isNotNull())
        .groupBy(normalize_country(F.col("countryOrRegion")).alias("country"), "provinceOrState", F.col("date").alias("recordDate"))
        .agg(F.max("totalCases").alias("cases"), F.max("totalDeaths").alias("deaths"))
        .groupBy("country", "recordDate")
        .agg(F.sum("cases").alias("feed_cases"), F.sum("deaths").alias("feed_deaths"), F.lit(True).alias("in_feed"))
    )
    series = by_country.select(
        "country", "recordDate", F.col("confirmed").alias("series_confirmed"), F.col("deaths").alias("series_deaths"), F.lit(True).alias("in_series")
    )
    return series.join(feed, ["country", "recordDate"], "full").select(
        "country",
        "recordDate",
        F.when(F.col("in_feed") & F.col("in_series"), "both").when(F.col("in_series"), "series").otherwise("feed").alias("found_in"),
        "series_confirmed",
        "feed_cases",
        (F.col("feed_cases") - F.col("series_confirmed")).alias("case_difference"),
        "series_deaths",
        "feed_deaths",
        (F.col("feed_deaths") - F.col("series_deaths")).alias("death_difference"),
    )


def seven_day_trend(carried: DataFrame) -> DataFrame:
    """New cases and deaths of each location over the seven calendar days up to each report date, and
    new cases over the seven days before.

    ``carried`` is the panel with carried totals, where skipped dates cause no false drops. It is already
    dealt by location, so the windows only sort. Averages divide by seven days, also where the
    series is younger or days have no report.
    """
    by_day = Window.partitionBy(*LOCATION).orderBy(F.unix_date("recordDate"))
    week, before = by_day.rangeBetween(-6, 0), by_day.rangeBetween(-13, -7)
    return carried.select(
        *LOCATION,
        "recordDate",
        F.sum("newConfirmed").over(week).alias("cases_7d"),
        F.sum("newDeaths").over(week).alias("deaths_7d"),
        F.coalesce(F.sum("newConfirmed").over(before), F.lit(0).cast("bigint")).alias("previous_cases_7d"),
    ).select("*", (F.col("cases_7d") / 7.0).alias("avg_cases"), (F.col("deaths_7d") / 7.0).alias("avg_deaths"))
