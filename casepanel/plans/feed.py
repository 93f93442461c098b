"""Named jobs over the dashboard feed and the census table of a folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casepanel.operators import dashboard, feed, rollups, validation
from casepanel.plans.context import ReportContext
from casepanel.plans.job import write_quarantine
from casepanel.session import work_dir
from casepanel.sinks.csv_export import write_csv
from casepanel.sources.census import conform_census
from casepanel.sources.feed import as_text, read_feed_csv
from casepanel.sources.reports import read_table


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return feed.type_dashboard_feed(read_table(spark, root, "dashboard_feed"))


def scan_dashboard_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed with every field as text, in feed column order."""
    return as_text(read_table(spark, root, "dashboard_feed"))


def type_dashboard_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed's text fields typed, with month and Sunday-week buckets."""
    return _typed(spark, root)


def percent_of_population(spark: SparkSession, root: str) -> DataFrame:
    """Share of the country's population with confirmed cases, per feed row."""
    return feed.percent_of_population(_typed(spark, root))


def slice_by_dimension(
    spark: SparkSession,
    root: str,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    countries: Sequence[str] | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """The typed feed restricted by date range, countries or states."""
    return feed.slice_by_dimension(_typed(spark, root), date_from, date_to, countries, states)


def feed_weekly_new_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Weekly new cases and deaths per country from the feed."""
    return feed.feed_weekly_new_by_country(_typed(spark, root))


def feed_monthly_totals_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Month-end running totals per country from the feed."""
    return feed.feed_monthly_totals_by_country(_typed(spark, root))


def feed_invalid_values(spark: SparkSession, root: str) -> DataFrame:
    """Every feed field whose text does not type cleanly."""
    return feed.feed_invalid_values(read_table(spark, root, "dashboard_feed"))


def dashboard_table(spark: SparkSession, root: str, size: int = 25) -> DataFrame:
    """The dashboard page's table of the latest feed rows."""
    return feed.dashboard_table(_typed(spark, root), size)


def scan_population(spark: SparkSession, root: str) -> DataFrame:
    """The census table with its declared schema."""
    return conform_census(read_table(spark, root, "census_population"))


def census_total_check(spark: SparkSession, root: str) -> DataFrame:
    """The national total against the sum of the states and the District of Columbia."""
    return validation.census_total_check(scan_population(spark, root))


def build_dashboard_feed(spark: SparkSession, root: str, num_files: int | None = None) -> DataFrame:
    """The feed that the page loads, written as CSV from the published series and read back.

    Rejected lines go to a quarantine table beside it. A page that loads a single file needs
    ``num_files=1``.
    """
    ctx = ReportContext(spark, root)
    out = work_dir(spark, "dashboard")
    write_quarantine(ctx, out)
    made = dashboard.dashboard_feed(
        ctx.deltas, dashboard.location_coordinates(ctx.kept), dashboard.country_populations(_typed(spark, root))
    )
    write_csv(made, f"{out}/feed", num_files)
    return read_feed_csv(spark, f"{out}/feed")


def compare_feed_with_series(spark: SparkSession, root: str) -> DataFrame:
    """Totals per country and date in the feed and in the published series, side by side."""
    ctx = ReportContext(spark, root)
    return dashboard.compare_feed_with_series(rollups.country_daily_totals(ctx.stable_sums, ctx.dates), _typed(spark, root))
