"""Shared building blocks of the named jobs: read the tables of a folder once per job and
derive the cleaned lines, sparse sums, report dates, panel rows and location summaries."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.operators import cleanse, location_series, panel
from casepanel.session import work_dir
from casepanel.sources.reports import read_report_tables, read_table


@dataclass
class ReportContext:
    """Lazily built frames of one job over the tables in ``root``."""

    spark: SparkSession
    root: str
    check_timestamps: bool = False
    as_of: dt.datetime | None = None
    #: Report lines to use instead of the tables'.
    given: DataFrame | None = None

    @cached_property
    def lines(self) -> DataFrame:
        return read_report_tables(self.spark, self.root) if self.given is None else self.given

    @cached_property
    def classified(self) -> DataFrame:
        if "reason" in self.lines.columns:  # Read with their places resolved.
            return self.lines
        return cleanse.classify_lines(self.lines, self.check_timestamps, self.as_of)

    @cached_property
    def kept(self) -> DataFrame:
        return cleanse.kept_lines(self.classified)

    @cached_property
    def clean(self) -> DataFrame:
        return cleanse.clean_reports(self.classified)

    @cached_property
    def sums(self) -> DataFrame:
        """The sparse sums, for jobs that read them once.

        All lines are summed, and the groups of rejected ones, which have no whole key, go by their count of
        lines: a condition on the keys would move into the scan and clean every line twice.
        """
        if self.check_timestamps:
            return panel.sum_by_location_day(self.clean)
        return panel.sum_by_location_day(cleanse.clean_all(self.classified)).where(F.col("lines") > 0)

    @cached_property
    def place_days(self) -> DataFrame:
        """What every place label reported on each date, written once."""
        path = work_dir(self.spark, "places")
        location_series.place_days(self.kept).write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def stable_sums(self) -> DataFrame:
        """The sparse sums written once as a parquet table in the shared checkpoint folder.

        Jobs that need the report dates read the sums twice (once for the dates, once for
        the panel); writing them computes them once from the lines and cuts the lineage,
        so a lost executor re-reads the table instead of rescanning the input.
        """
        path = work_dir(self.spark, "sums")
        if self.check_timestamps:
            self.sums.write.parquet(path)
            return self.spark.read.parquet(path)
        # Every rejected line has a null report date, state or country, and no kept line
        # does, so all lines can be summed and the null-key groups dropped when the table is
        # read back. No filter reaches the scan, so the cleaning expressions run once, after
        # the input has been spread, instead of also in the scan tasks.
        everything = panel.sum_by_location_day(cleanse.clean_all(self.classified))
        everything.write.parquet(path)
        return self.spark.read.parquet(path).where(
            F.col("state").isNotNull() & F.col("country").isNotNull() & F.col("recordDate").isNotNull()
        )

    @cached_property
    def dates(self) -> list[dt.date]:
        return panel.report_dates(self.stable_sums)

    @cached_property
    def rows(self) -> DataFrame:
        return panel.panel_rows(self.stable_sums, self.dates)

    @cached_property
    def summary(self) -> DataFrame:
        return panel.location_summary(self.stable_sums, self.dates)

    @cached_property
    def deltas(self) -> DataFrame:
        return panel.daily_deltas(self.rows)

    @cached_property
    def unpacked_deltas(self) -> DataFrame:
        """The rows of ``deltas`` for a reader of one task: their totals are written once, packed, and the rows are
        made where they are read."""
        path = work_dir(self.spark, "totals")
        panel.packed_totals(self.rows).write.option("compression", "zstd").parquet(path)
        return panel.unpacked_deltas(self.spark.read.parquet(path), self.dates)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
