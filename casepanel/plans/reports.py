"""Named jobs over the report tables of a folder: cleaning, the panel and its reports.

Each function takes a session and the folder holding the tables (``daily_reports``,
``early_reports`` and, where named, ``census_population``) and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.operators import approx, cleanse, dashboard, labels, location_series, outbreaks, panel, revisions, rollups, spellings, validation
from casepanel.plans.context import ReportContext
from casepanel.plans.job import write_quarantine
from casepanel.session import work_dir
from casepanel.sources import reports as report_sources
from casepanel.sources.time_series import parse_time_series_files

# Stand-in for a missing last-update time in reproducible runs.
DEFAULT_AS_OF = dt.datetime(2022, 1, 1, 0, 0, 0)


def daily_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Totals and day-over-day changes for every location on every report date.

    Rejected lines go to a quarantine table, with their reason.
    """
    ctx = ReportContext(spark, root)
    write_quarantine(ctx, work_dir(spark, "deltas"))
    return ctx.deltas


def dense_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every location on every report date, zero-filled, before changes."""
    return panel.dense_panel(ReportContext(spark, root).rows)


def carry_forward_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Deltas where skipped dates carry the last reported totals instead of zero."""
    ctx = ReportContext(spark, root)
    return panel.carry_forward_deltas(ctx.stable_sums, ctx.dates)


def seven_day_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each location's new cases and deaths over seven days, with the seven days before."""
    return dashboard.seven_day_trend(carry_forward_deltas(spark, root))


def sum_by_location_day(spark: SparkSession, root: str) -> DataFrame:
    """Sums per location and report date, as reported, without filling gaps."""
    return ReportContext(spark, root).sums


def steady_totals(spark: SparkSession, root: str) -> DataFrame:
    """Reported totals of each location and date, and the nearest ones that never fall."""
    return revisions.steady_totals(ReportContext(spark, root).sums)


def series_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the published series, with the span of time in which it held.

    Rejected lines go to a quarantine table, with their reason.
    """
    ctx = ReportContext(spark, root)
    out = work_dir(spark, "history")
    write_quarantine(ctx, out)
    revisions.arrivals(ctx.kept).write.parquet(f"{out}/arrivals")
    arrived = spark.read.parquet(f"{out}/arrivals")
    known = arrived.groupBy("recordDate").agg(F.min("known").alias("known")).collect()
    return revisions.series_history(arrived, {row["recordDate"]: row["known"] for row in known})


def outbreak_waves(spark: SparkSession, root: str, min_cases: int = 20) -> DataFrame:
    """When each wave of cases began, peaked and ended in every location."""
    days = ReportContext(spark, root).place_days
    span = location_series.reporting_span(days)
    return outbreaks.outbreak_waves(location_series.case_series(days, span[0]), span, min_cases)


def forecast_cases(spark: SparkSession, root: str) -> DataFrame:
    """Each location's confirmed cases for the next 14 days, with a test on the last 14 known days."""
    days = ReportContext(spark, root).place_days
    span = location_series.reporting_span(days)
    path = work_dir(spark, "series")
    location_series.case_series(days, span[0]).write.parquet(path)
    return outbreaks.forecast_cases(spark.read.parquet(path), span)


def nearby_cases(spark: SparkSession, root: str, radius_km: float = 200.0) -> DataFrame:
    """New cases of the last week around every place with a position."""
    days = ReportContext(spark, root).place_days
    return outbreaks.nearby_cases(days, location_series.reporting_span(days)[1], radius_km)


def match_place_spellings(spark: SparkSession, root: str) -> DataFrame:
    """For each location of the time-series files that no report line has, the known one spelled most like it."""
    lines = parse_time_series_files(report_sources.read_table(spark, root, "time_series_files"))
    found = {"known": ReportContext(spark, root).sums, "given": lines.where(F.col("reason").isNull())}
    # Both are read several times.
    out = work_dir(spark, "places")
    for name, rows in found.items():
        rows.select(*panel.LOCATION).distinct().write.parquet(f"{out}/{name}")
    return spellings.match_spellings(spark.read.parquet(f"{out}/given"), spark.read.parquet(f"{out}/known"))


def clean_reports(spark: SparkSession, root: str, check_timestamps: bool = False) -> DataFrame:
    """One clean row per kept report line."""
    return ReportContext(spark, root, check_timestamps, DEFAULT_AS_OF).clean


def quarantine_rejected_lines(
    spark: SparkSession, root: str, check_timestamps: bool = False
) -> DataFrame:
    """Every report line the panel leaves out, with the reason: the quarantine table, read back."""
    ctx = ReportContext(spark, root, check_timestamps, DEFAULT_AS_OF)
    return spark.read.parquet(write_quarantine(ctx, work_dir(spark, "rejected")))


def distinct_locations(spark: SparkSession, root: str) -> DataFrame:
    """Reporting locations with their first and last report dates."""
    return rollups.distinct_locations(ReportContext(spark, root).sums)


def distinct_dates(spark: SparkSession, root: str) -> DataFrame:
    """Report dates with kept lines, their line, location and file counts."""
    return rollups.distinct_dates(ReportContext(spark, root).classified)


def default_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Every report line with -1.0 where no coordinates were reported."""
    return cleanse.default_coordinates(ReportContext(spark, root).lines)


def filter_missing_state(spark: SparkSession, root: str, complement: bool = False) -> DataFrame:
    """Report lines that name no state (or, with ``complement``, those that do)."""
    return cleanse.filter_missing_state(ReportContext(spark, root).lines, complement)


def notebook_clean_reports(spark: SparkSession, root: str) -> DataFrame:
    """The exploratory cleaning of every report line."""
    return cleanse.notebook_clean_reports(ReportContext(spark, root).lines)


def normalize_country(spark: SparkSession, root: str) -> DataFrame:
    """Each raw country spelling with its canonical name."""
    return labels.normalize_country(ReportContext(spark, root).lines)


def normalize_state(spark: SparkSession, root: str) -> DataFrame:
    """Each state token with its state name."""
    return labels.normalize_state(ReportContext(spark, root).lines)


def split_locality(spark: SparkSession, root: str) -> DataFrame:
    """Each comma place label split into parts, with its state token."""
    return labels.split_locality(ReportContext(spark, root).lines)


def split_uk_label(spark: SparkSession, root: str) -> DataFrame:
    """Each country label split into country and region."""
    return labels.split_uk(ReportContext(spark, root).lines)


def resolve_location(spark: SparkSession, root: str) -> DataFrame:
    """Each raw label pair resolved to a location or a rejection."""
    return labels.resolve_locations(ReportContext(spark, root).lines)


def normalize_timestamps(
    spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Each last-update text parsed to a UTC timestamp."""
    return labels.normalize_timestamps(ReportContext(spark, root).lines, as_of)


def report_date_from_filename(spark: SparkSession, root: str) -> DataFrame:
    """Each report file with the date its name states."""
    return labels.report_date_from_filename(ReportContext(spark, root).lines)


def tag_source_file(spark: SparkSession, root: str) -> DataFrame:
    """Each report file with its bare name and stem."""
    return labels.tag_source_file(ReportContext(spark, root).lines)


def scan_daily_reports(spark: SparkSession, root: str) -> DataFrame:
    """Report lines in the declared eight-column order with file and report date."""
    return report_sources.scan_daily_reports(ReportContext(spark, root).lines)


def union_reports_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Report lines of both layouts stacked by column name, with the layout."""
    return ReportContext(spark, root).lines


def country_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """The panel rolled up to countries per report date."""
    ctx = ReportContext(spark, root)
    return rollups.country_daily_totals(ctx.stable_sums, ctx.dates)


def global_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """World totals and changes per report date."""
    ctx = ReportContext(spark, root)
    return rollups.global_daily_totals(ctx.stable_sums, ctx.dates)


def weekly_new_by_location(spark: SparkSession, root: str) -> DataFrame:
    """New counts per location and Sunday-started week."""
    ctx = ReportContext(spark, root)
    return rollups.weekly_new_by_location(ctx.stable_sums, ctx.dates)


def monthly_new_by_country(spark: SparkSession, root: str) -> DataFrame:
    """New counts per country and month with month-end totals."""
    ctx = ReportContext(spark, root)
    return rollups.monthly_new_by_country(rollups.country_daily_totals(ctx.stable_sums, ctx.dates))


def first_case_date(spark: SparkSession, root: str) -> DataFrame:
    """Per location, the first date with cases and the latest totals."""
    ctx = ReportContext(spark, root)
    return rollups.first_case_date(ctx.summary, ctx.dates)


def latest_totals_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Per location, totals on the latest report date and its last reported date."""
    ctx = ReportContext(spark, root)
    return rollups.latest_totals_per_location(ctx.summary, ctx.dates)


def zero_filled_cells(spark: SparkSession, root: str) -> DataFrame:
    """Per location, how many report dates were filled with zero."""
    ctx = ReportContext(spark, root)
    return rollups.zero_filled_cells(ctx.summary, ctx.dates)


def negative_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with a negative change, told apart by cause."""
    ctx = ReportContext(spark, root)
    return rollups.negative_revisions(ctx.stable_sums, ctx.dates)


def top_locations_latest(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    """The k locations with the highest confirmed total on the latest report date."""
    return rollups.top_locations_latest(ReportContext(spark, root).summary, k)


def top_new_cases_per_date(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per report date, the k locations with the most new confirmed cases."""
    return rollups.top_new_cases_per_date(ReportContext(spark, root).rows, k)


def state_per_capita_latest(spark: SparkSession, root: str) -> DataFrame:
    """Cases and deaths per 100,000 residents for US states on the latest report date."""
    ctx = ReportContext(spark, root)
    return rollups.state_per_capita_latest(ctx.summary, ctx.table("census_population"))


def missing_report_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days without any kept line inside the reporting span."""
    return rollups.missing_report_dates(ReportContext(spark, root).sums)


def extract_county(spark: SparkSession, root: str) -> DataFrame:
    """Counties and cities behind comma labels, per resolved state."""
    classified = ReportContext(spark, root).classified
    kept = F.col("reason").isNull()
    return (
        classified.where(F.col("rule") == 5)
        .groupBy("county", "state", "country")
        .agg(
            F.count_distinct(F.when(kept, F.col("province_state"))).alias("raw_labels"),
            F.count_if(kept).alias("lines"),
            F.min(F.when(kept, F.col("recordDate"))).alias("first_date"),
            F.max(F.when(kept, F.col("recordDate"))).alias("last_date"),
        )
        .where(F.col("lines") > 0)
    )


def duplicate_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Report lines repeated within one file."""
    return validation.duplicate_report_lines(ReportContext(spark, root).lines)


def report_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per report file: date, line counts, rejections, locations and lateness."""
    return validation.report_file_inventory(ReportContext(spark, root).classified)


def late_file_report(spark: SparkSession, root: str, max_days: int = 2) -> DataFrame:
    """Report files written more than ``max_days`` after their report date."""
    return validation.late_file_report(ReportContext(spark, root).classified, max_days)


def state_and_county_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Locations and dates summing both whole-state and county lines."""
    return validation.state_and_county_overlap(ReportContext(spark, root).classified)


def alias_merged_locations(spark: SparkSession, root: str) -> DataFrame:
    """Locations whose lines use several country spellings."""
    return validation.alias_merged_locations(ReportContext(spark, root).classified)


def approx_locations_per_date(spark: SparkSession, root: str) -> DataFrame:
    """Estimated reporting locations per report date."""
    return approx.approx_locations_per_date(ReportContext(spark, root).classified)


def approx_new_case_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated quantiles of daily new confirmed cases per report date."""
    ctx = ReportContext(spark, root)
    return approx.approx_new_case_quantiles(ctx.stable_sums, ctx.dates)


def approx_counties_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct counties and cities per state."""
    return approx.approx_counties_per_state(ReportContext(spark, root).classified)
