"""The dashboard feed: every field is text, read by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.sources.reports import CSV_OPTIONS

FEED_COLUMNS = [
    "date",
    "country_or_region",
    "province_or_state",
    "latitude",
    "longitude",
    "daily_new_cases",
    "running_total_cases",
    "daily_new_deaths",
    "running_total_deaths",
    "country_population_2018",
]


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read feed CSV by its header with every field as text; an empty field stays ``""``."""
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("nullValue", "\u0000")
        .option("multiLine", True)
        .options(**CSV_OPTIONS)
        .csv(path)
    )
    return as_text(df)


def as_text(feed: DataFrame) -> DataFrame:
    """The feed's columns in feed order, each as text, with null read as ``""``."""
    return feed.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in FEED_COLUMNS]
    )
