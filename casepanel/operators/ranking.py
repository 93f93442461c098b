"""Ordered outputs: a distributed global position column, the export order of the panel
and short previews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepanel.operators.panel import with_date_index
from casepanel.session import checkpoint_dir

# Bits of monotonically_increasing_id that hold the row number within a partition.
_ROW_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based position in the given total order, computed without moving
    all rows to one task.

    Rows are range partitioned and sorted within partitions; each row's id then encodes
    its partition and its index inside it. The sorted rows are checkpointed to the shared
    checkpoint folder so the ids stay fixed, the per-partition counts (one row per
    partition) are turned into offsets, and every row adds its partition's offset.
    """
    checkpoint_dir(df.sparkSession)
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright("_row_id", _ROW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_part", "_row_id", "_offset")
    )


def sort_panel(deltas: DataFrame, locations: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The panel with its position in export order: country, state, then newest date first.

    Every location has exactly one row per report date, so a row's position is its
    location's rank (by country, then state) times the number of dates, plus the rank of
    its date from the newest. Only the locations are ranked globally; panel rows pick up
    their location's rank with a join on the location, by which they are already
    partitioned.
    """
    n = len(dates)
    ranked = with_position(
        locations.select("state", "country").distinct(),
        [F.col("country").asc(), F.col("state").asc()],
        name="location_rank",
    )
    positioned = with_date_index(deltas, dates).join(ranked, ["state", "country"]).withColumn(
        "position", (F.col("location_rank") - 1) * n + (F.lit(n) - F.col("idx") + 1)
    )
    return positioned.select("position", *deltas.columns)


def preview_rows(clean: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` clean rows in a defined order, numbered from 1."""
    order = [F.col(c).asc() for c in ["recordDate", "state", "country", "confirmed", "deaths", "recovered"]]
    head = clean.orderBy(*order).limit(n)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *clean.columns
    )
