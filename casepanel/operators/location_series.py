"""A location's whole series as one row, for work that goes through the dates in order.

Sparse series are gathered into one array per location, which the calendar bounds (one entry for each date),
and tasks work on batches of such rows with NumPy.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casepanel.operators.panel import LOCATION

PLACE = ["province_state", "country_region"]


def place_days(kept: DataFrame) -> DataFrame:
    """What each place label reported on each date: its highest confirmed total, and its position.

    Several usable positions of a date give the one with the smallest latitude, then longitude. Null and 0/0
    coordinates and those outside the globe are not usable.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    usable = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    key = [*PLACE, *LOCATION, "recordDate"]
    # Most places have one line on a date. Gathering within each part of the input first would sort all its lines in memory.
    return kept.select(*key, "confirmed", F.when(usable, F.struct("latitude", "longitude")).alias("position")).repartition(*key).groupBy(*key).agg(
        F.max("confirmed").cast("bigint").alias("confirmed"), F.min("position").alias("position")
    )


def reporting_span(days: DataFrame) -> tuple[dt.date, dt.date]:
    """The first and the last report date; without any, both are the first day of 1970."""
    first, last = days.agg(F.min("recordDate"), F.max("recordDate")).first()
    return first or dt.date(1970, 1, 1), last or dt.date(1970, 1, 1)


def case_series(days: DataFrame, first: dt.date) -> DataFrame:
    """One row per location with ``steps``: days since ``first`` and the cases added on them.

    A place has the highest total that it has reported so far, and a location the sum over its places, so
    skipped dates, repeated lines and downward revisions change nothing.
    """
    so_far = Window.partitionBy(*PLACE, *LOCATION).orderBy("recordDate")
    highest = F.max(F.greatest("confirmed", F.lit(0))).over(so_far)
    steps = (
        days.withColumn("highest", F.coalesce(highest, F.lit(0)))
        .withColumn("added", F.col("highest") - F.lag("highest", 1, 0).over(so_far))
        .groupBy(*LOCATION, F.date_diff("recordDate", F.lit(first)).alias("day"))
        .agg(F.sum("added").alias("added"))
    )
    return steps.groupBy(*LOCATION).agg(F.collect_list(F.when(F.col("added") > 0, F.struct("day", "added"))).alias("steps"))


def entries(batch: pa.RecordBatch, column: str) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The fields of all entries of an array column, and the row that each entry is in."""
    lists = batch.column(column)
    flat = lists.flatten()
    fields = {field.name: flat.field(field.name).to_numpy(zero_copy_only=False) for field in flat.type}
    return fields, np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))


def running_totals(batch: pa.RecordBatch, days: int) -> np.ndarray:
    """Cases by each day, a row for each location of the batch."""
    steps, row = entries(batch, "steps")
    added = np.zeros((batch.num_rows, days), dtype=np.int64)
    added[row, steps["day"]] = steps["added"]
    return added.cumsum(axis=1)


def located(batch: pa.RecordBatch, row: np.ndarray) -> list[pa.Array]:
    """State and country of these rows of the batch."""
    return [batch.column(name).take(pa.array(row)) for name in LOCATION]


def small_rows(batches, most: int = 1000):
    """The same rows in batches of at most ``most``."""
    for batch in batches:
        for start in range(0, batch.num_rows, most):
            yield batch.slice(start, most)
