"""Cleaning of report lines: report dates, resolved locations, rejections and null counts.

Every line is classified once with column expressions. A line is *kept* when its file name
states a date and its place labels resolve; otherwise it is *rejected* with a reason, first
match wins: ``bad_file_name``, ``no_country``, ``bad_locality`` and, only when timestamp
checking is asked for, ``bad_last_update``. Rejected plus kept lines are exactly all lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casepanel.functions.aliases import normalize_country
from casepanel.functions.dates import file_stem, report_date_from_path
from casepanel.functions.places import with_location
from casepanel.functions.timestamps import parse_last_update

REASON_BAD_FILE_NAME = "bad_file_name"
REASON_BAD_LAST_UPDATE = "bad_last_update"

COUNTS = ["confirmed", "deaths", "recovered"]
RAW_LINE_COLUMNS = [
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


def classify_lines(
    lines: DataFrame,
    check_timestamps: bool = False,
    as_of: dt.datetime | Column | None = None,
) -> DataFrame:
    """Add ``recordDate``, the resolved ``state``, ``country``, ``county``, the location
    ``rule`` and the rejection ``reason`` (null for kept lines) to report lines."""
    located = with_location(lines)
    record_date = F.col("recordDate")
    reason = F.when(record_date.isNull(), F.lit(REASON_BAD_FILE_NAME)).otherwise(F.col("reason"))
    if check_timestamps:
        ts_ok = parse_last_update(F.col("last_update"), as_of)["ok"]
        reason = F.coalesce(reason, F.when(~ts_ok, F.lit(REASON_BAD_LAST_UPDATE)))
    return located.withColumn(
        "recordDate", report_date_from_path(F.col("source_file"))
    ).withColumn("reason", reason)


def kept_lines(classified: DataFrame) -> DataFrame:
    """Lines the panel uses."""
    return classified.where(F.col("reason").isNull())


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines the panel leaves out, with their values and the reason."""
    return classified.where(F.col("reason").isNotNull()).select(*RAW_LINE_COLUMNS, "reason")


def clean_all(classified: DataFrame) -> DataFrame:
    """Report date, resolved state and country and counts (null as 0) of every line,
    rejected ones included (those have a null date, state or country)."""
    return classified.select(
        "recordDate",
        "state",
        "country",
        *[F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c) for c in COUNTS],
    )


def clean_reports(classified: DataFrame) -> DataFrame:
    """One row per kept line: report date, resolved state and country, counts with null as 0."""
    return clean_all(kept_lines(classified))


def default_coordinates(lines: DataFrame) -> DataFrame:
    """Every line with null coordinates replaced by -1.0 (a reported 0.0 stays)."""
    return lines.select(
        "source_file",
        "province_state",
        "country_region",
        *[F.coalesce(F.col(c), F.lit(-1.0)).alias(c) for c in ("latitude", "longitude")],
    )


def filter_missing_state(lines: DataFrame, complement: bool = False) -> DataFrame:
    """Lines that name no state (or, with ``complement``, those that do) with their
    canonical country; no line is rejected and counts are kept as read."""
    test = F.col("province_state").isNotNull() if complement else F.col("province_state").isNull()
    return lines.where(test).select(
        "source_file",
        "province_state",
        "country_region",
        normalize_country(F.col("country_region")).alias("Country"),
        *COUNTS,
    )


def split_state_parts(province_state: Column) -> tuple[Column, Column]:
    """Candidate city and state of a label split on every bare comma (untrimmed); the
    second is null when there is no comma."""
    parts = F.split(province_state, ",", -1)
    return F.get(parts, 0), F.get(parts, 1)


def strip_state_annotation(state: Column) -> Column:
    """``state`` with every `` (From Diamond Princess)`` removed (null stays null)."""
    return F.replace(state, F.lit(" (From Diamond Princess)"), F.lit(""))


def pick_state(first: Column, second: Column) -> Column:
    """The second part when there is one, else the first."""
    return F.coalesce(second, first)


def backfill_state(state: Column, country: Column) -> Column:
    """A missing state filled with the row's country."""
    return F.coalesce(state, country)


def notebook_clean_reports(lines: DataFrame) -> DataFrame:
    """The exploratory cleaning: file stem as ``UpdatedDate``, canonical ``Country`` and a
    ``NewState`` for every line.

    ``NewState`` is the second part of ``province_state`` split on every comma (untrimmed,
    with every `` (From Diamond Princess)`` removed) when there is one, else the whole
    value, else the country. Coordinates are dropped; nothing is rejected.
    """
    first, second = split_state_parts(F.col("province_state"))
    country = normalize_country(F.col("country_region"))
    return lines.select(
        file_stem(F.col("source_file")).alias("UpdatedDate"),
        country.alias("Country"),
        backfill_state(pick_state(first, strip_state_annotation(second)), country).alias(
            "NewState"
        ),
        F.col("last_update").alias("LastUpdateTimestamp"),
        F.col("confirmed").alias("Confirmed"),
        F.col("deaths").alias("Deaths"),
        F.col("recovered").alias("Recovered"),
    )
