"""Declared layouts of stored tables and files, the number of exported files, and plans without detours."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from casepanel.plans import job, publishing, reports
from casepanel.sources.census import CENSUS_SCHEMA, read_census_csv


def test_a_table_with_another_type_or_without_a_column_is_refused(spark, small_tables, scratch):
    daily = spark.read.parquet(f"{small_tables}/daily_reports.parquet")
    spark.read.parquet(f"{small_tables}/early_reports.parquet").write.parquet(f"{scratch}/early_reports.parquet")
    daily.withColumn("confirmed", F.col("confirmed").cast("string")).drop("latitude").write.parquet(f"{scratch}/daily_reports.parquet")
    with pytest.raises(ValueError, match="confirmed is string, not int; latitude is missing, not double"):
        reports.scan_daily_reports(spark, scratch)


def test_the_export_is_one_file_unless_asked_otherwise(spark, small_tables):
    assert len(publishing.export_deltas_csv(spark, small_tables).inputFiles()) == 1
    assert len(publishing.export_deltas_csv(spark, small_tables, num_files=3).inputFiles()) == 3


def test_the_panel_is_not_shuffled_into_one_file(spark, small_tables, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(DataFrameWriter, "csv", lambda writer, path: written.append(writer._df))
    job.run(spark, "csv", small_tables, scratch, num_files=1)
    assert written[0].rdd.getNumPartitions() == 1
    assert "Exchange" not in written[0]._jdf.queryExecution().executedPlan().toString()


def test_sums_come_from_one_aggregation_of_the_tables(spark, small_tables):
    plan = reports.sum_by_location_day(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 2
    assert "daily_reports" in plan and "early_reports" in plan


def test_census_file_keeps_leading_zeros(spark, scratch):
    lines = [",".join(CENSUS_SCHEMA.fieldNames()).upper(), '040,3,6,01,Alabama,4903185,3814879,77.8', '040,X,X,72,"Puerto Rico",3193694,2620963,82']
    Path(scratch, "census.csv").write_text("\n".join(lines))
    rows = [tuple(r) for r in read_census_csv(spark, f"{scratch}/census.csv").collect()]
    assert rows == [("040", "3", "6", "01", "Alabama", 4903185, 3814879, 77.8), ("040", "X", "X", "72", "Puerto Rico", 3193694, 2620963, 82.0)]
