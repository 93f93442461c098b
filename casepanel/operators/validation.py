"""Validation reports: rejected and repeated lines, per-file inventories, late files,
overlapping state and county lines, merged country spellings and the census total.

Per-file reports aggregate with partial aggregation before shuffling by file, so a file
holding a large share of all lines reaches the exchange pre-summed from every map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepanel.functions.dates import report_date_from_path
from casepanel.sources.census import NATION, STATE
from casepanel.sources.reports import EIGHT, SIX

RAW_VALUES = [
    "source_file",
    "province_state",
    "country_region",
    "last_update",
    "confirmed",
    "deaths",
    "recovered",
    "latitude",
    "longitude",
]


def duplicate_report_lines(lines: DataFrame) -> DataFrame:
    """Lines that occur two or more times in the same file with all values equal.

    Few lines repeat, so they are spread by their values before they are counted: counting within each
    part of the input first would hold all its lines in memory and leave out almost none.
    """
    return (
        lines.select(*RAW_VALUES).repartition(*RAW_VALUES)
        .groupBy(*RAW_VALUES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _days_late(record_date: str, modified: str):
    return F.datediff(F.to_date(F.col(modified)), F.col(record_date)).cast("int")


def _digest(*columns: str) -> Column:
    """The first 128 bits of the SHA-256 digest of a row's values: equal where all of them are, nulls included."""
    # Zero has two forms that are equal, and adding it leaves one.
    values = [(F.col(c) + F.lit(0.0) if c in ("latitude", "longitude") else F.col(c)).cast("string").alias(c) for c in columns]
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*values)), 256), 1, 32))


def report_file_inventory(classified: DataFrame) -> DataFrame:
    """One row per report file: layout, report date, line counts, repeated and rejected
    lines, resolved locations, last write time and how many days late it was written.

    Distinct lines are told apart by a digest of all their values, so only digests are shuffled for them.
    All else is summed per file within each part of the input first.
    """
    line = ["source_file", "line"]
    different = (
        classified.select("source_file", _digest(*RAW_VALUES[1:], "layout", "file_modified").alias("line"))
        .repartition(*line).groupBy(*line).agg(F.lit(1).alias("one"))
        .groupBy(F.col("source_file").alias("file")).agg(F.count("one").alias("different"))
    )
    kept = F.col("reason").isNull()
    summed = classified.groupBy("source_file").agg(
        F.max((F.col("layout") == SIX).cast("int")).alias("short"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~kept).alias("rejected_lines"),
        F.count_distinct(F.when(kept, F.struct("state", "country"))).alias("locations"),
        F.max("file_modified").alias("file_modified"),
    )
    per_file = summed.join(different, F.col("source_file").eqNullSafe(F.col("file"))).withColumn("repeated_lines", F.col("lines") - F.col("different"))
    return per_file.withColumn(
        "recordDate", report_date_from_path(F.col("source_file"))
    ).select(
        "source_file",
        F.when(F.col("short") == 1, SIX).otherwise(EIGHT).alias("layout"),
        "recordDate",
        "lines",
        "repeated_lines",
        "rejected_lines",
        "locations",
        "file_modified",
        _days_late("recordDate", "file_modified").alias("days_late"),
    )


def late_file_report(classified: DataFrame, max_days: int = 2) -> DataFrame:
    """Report files written more than ``max_days`` days after the date they report."""
    kept = F.col("reason").isNull()
    per_file = classified.groupBy("source_file").agg(
        F.max("file_modified").alias("file_modified"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(kept, F.struct("state", "country"))).alias("locations"),
    )
    dated = per_file.withColumn("recordDate", report_date_from_path(F.col("source_file")))
    return (
        dated.withColumn("days_late", _days_late("recordDate", "file_modified"))
        .where(F.col("recordDate").isNotNull() & (F.col("days_late") > max_days))
        .select("source_file", "recordDate", "file_modified", "days_late", "lines", "locations")
    )


def state_and_county_overlap(classified: DataFrame) -> DataFrame:
    """Locations and dates summing both a whole-state line and county or city lines.

    Kept lines are selected inside the aggregates, so no cleaning predicate is pushed
    back into the scan; groups without kept lines of both kinds are dropped.
    """
    kept = F.col("reason").isNull()
    is_state, is_county = kept & (F.col("rule") == 6), kept & (F.col("rule") == 5)
    confirmed = F.coalesce(F.col("confirmed").cast("bigint"), F.lit(0).cast("bigint"))
    zero = F.lit(0).cast("bigint")
    return (
        classified.where(F.col("rule").isin(5, 6))
        .groupBy("state", "country", "recordDate")
        .agg(
            F.count_if(is_state).alias("state_lines"),
            F.count_if(is_county).alias("county_lines"),
            F.coalesce(F.sum(F.when(is_state, confirmed)), zero).alias("state_confirmed"),
            F.coalesce(F.sum(F.when(is_county, confirmed)), zero).alias("county_confirmed"),
        )
        .where((F.col("state_lines") > 0) & (F.col("county_lines") > 0))
    )


def alias_merged_locations(classified: DataFrame) -> DataFrame:
    """Locations whose lines use two or more country spellings, with the spellings, the
    line count and the number of report dates on which several spellings occur.

    One pass: spellings of kept lines are collected per location and date, then per
    location. The spellings of one location are bounded by the alias table, so the sets
    stay small.
    """
    kept = F.col("reason").isNull()
    per_day = (
        classified.groupBy("state", "country", "recordDate")
        .agg(
            F.collect_set(F.when(kept, F.col("country_region"))).alias("day_spellings"),
            F.count_if(kept).alias("lines"),
        )
        .where(F.col("lines") > 0)
    )
    per_location = per_day.groupBy("state", "country").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("day_spellings")))).alias(
            "spellings"
        ),
        F.sum("lines").alias("lines"),
        F.count_if(F.size("day_spellings") >= 2).alias("dates_with_several"),
    )
    return per_location.where(F.size("spellings") >= 2).select(
        "state", "country", "spellings", "lines", "dates_with_several"
    )


def census_total_check(census: DataFrame) -> DataFrame:
    """Each national total row against the sum of the state rows (Puerto Rico excluded).

    The census is a fixed dimension of about fifty rows, so the whole-table window that
    spreads the state sums onto the total rows runs on a handful of rows.
    """
    counted = (F.col("sumlev") == STATE) & (F.col("region") != "X")
    everything = Window.partitionBy()
    zero = F.lit(0).cast("bigint")
    with_sums = census.select(
        "sumlev",
        "name",
        "popestimate2019",
        "popest18plus2019",
        F.sum(F.when(counted, F.col("popestimate2019"))).over(everything).alias("states_sum"),
        F.sum(F.when(counted, F.col("popest18plus2019"))).over(everything).alias("adult_sum"),
        F.count_if(counted).over(everything).alias("states"),
    )
    return with_sums.where(F.col("sumlev") == NATION).select(
        "name",
        F.col("popestimate2019").alias("total"),
        F.coalesce("states_sum", zero).alias("states_sum"),
        (F.col("popestimate2019") - F.coalesce("states_sum", zero)).alias("difference"),
        F.col("popest18plus2019").alias("adult_total"),
        F.coalesce("adult_sum", zero).alias("adult_sum"),
        (F.col("popest18plus2019") - F.coalesce("adult_sum", zero)).alias("adult_difference"),
        "states",
    )
