"""The panel: per-location, per-report-date totals with gaps filled and day-over-day changes.

Plan shape, chosen so that the big input is shuffled once and the dense panel never is:

1. ``sum_by_location_day``: kept lines -> sums per (state, country, recordDate). Partial
   aggregation runs before the shuffle, so a location holding a large share of all lines
   (say, every county of one state) reaches the exchange as one row per map task and date.
2. ``report_dates``: the distinct report dates. Their number is bounded by the calendar
   (one per day of the reporting span), not by the data volume. They are a small table
   that gives each observation the place of its date, and a literal array that gives a
   place its date back.
3. ``panel_rows``: the sparse sums are partitioned by location once; a window over each
   location's observed dates gives the previous and next observed report date, and every
   observed row then emits itself plus zero-filled rows for the report dates up to its next
   observation (and, for the first one, the dates before it). Each dense row is produced
   exactly once with code-generated expressions, changes come from the neighbouring
   observation, and the dense panel is never shuffled or joined.
4. Per-location summaries (latest totals, reporting spans) are computed from the sparse
   sums with one aggregation, without materialising the dense panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepanel.functions.values import checked_int, row_id

LOCATION = ["state", "country"]
KEY = ["state", "country", "recordDate"]
COUNTS = ["confirmed", "deaths", "recovered"]
NEW = {"confirmed": "newConfirmed", "deaths": "newDeaths", "recovered": "newRecovered"}


def sum_by_location_day(clean: DataFrame) -> DataFrame:
    """Sums of the counts of clean report rows per location and report date, as bigint,
    with the number of lines summed, which is 0 without a whole key. Nothing is deduplicated."""
    whole_key = F.col("state").isNotNull() & F.col("country").isNotNull() & F.col("recordDate").isNotNull()
    return clean.groupBy(*KEY).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTS],
        F.count_if(whole_key).alias("lines"),
    )


def report_dates(frame: DataFrame) -> list[dt.date]:
    """Sorted distinct ``recordDate`` values of a frame (one per day reported)."""
    return [r[0] for r in frame.select("recordDate").distinct().orderBy("recordDate").collect()]


def dates_literal(dates: list[dt.date]) -> Column:
    """An ``array<date>`` literal of the given dates."""
    if not dates:
        return F.array().cast("array<date>")
    return F.array(*[F.lit(d) for d in dates])


def with_date_index(frame: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Adds ``idx``, the place of each row's ``recordDate`` among the report dates, from 1.

    The dates are a small table, one row each, which the planner joins as it sees fit.
    """
    table = frame.sparkSession.range(1).select(F.posexplode(dates_literal(dates)).alias("_at", "_day"))
    return (
        frame.join(table, frame["recordDate"] == table["_day"])
        .withColumn("idx", F.col("_at") + 1)
        .drop("_at", "_day")
    )


def panel_rows(
    sums: DataFrame,
    dates: list[dt.date],
    keys: list[str] | None = None,
    narrow: bool = True,
) -> DataFrame:
    """Every series on every report date, with changes, from sparse sums per series and date.

    A series is a location by default (``keys``: state, country); any other key columns
    (a country, or none for the world) work the same way. Columns: the keys, recordDate,
    confirmed, deaths, recovered (0 where the series has no line that date; int unless
    ``narrow`` is false), lines, filled (no line that date), newConfirmed, newDeaths,
    newRecovered (change from the previous report date; the total itself on the first)
    and after_gap (the previous report date was filled).
    """
    keys = LOCATION if keys is None else keys
    n = len(dates)
    days = dates_literal(dates)
    w = Window.partitionBy(*keys).orderBy("idx")

    def fit(value: Column, name: str) -> Column:
        return checked_int(value, name) if narrow else value.cast("bigint")

    indexed = with_date_index(sums, dates)
    neighbours = indexed.select(
        *keys,
        "idx",
        "lines",
        *[fit(F.col(c), c).alias(c) for c in COUNTS],
        F.lag("idx", 1, 0).over(w).alias("prev_idx"),
        F.lead("idx", 1, n + 1).over(w).alias("next_idx"),
        *[F.lag(c, 1, 0).over(w).alias(f"prev_{c}") for c in COUNTS],
    )
    i, p = F.col("idx"), F.col("prev_idx")
    first = F.when(p == 0, F.lit(1)).otherwise(i)
    exploded = neighbours.withColumn("j", F.explode(F.sequence(first, F.col("next_idx") - 1)))
    j = F.col("j")
    observed = j == i
    prev_adjacent = (p > 0) & (p == i - 1)

    def change(c: str) -> Column:
        total = F.col(c).cast("bigint")
        prev = F.when(prev_adjacent, F.col(f"prev_{c}")).otherwise(F.lit(0)).cast("bigint")
        return fit(
            F.when(observed, total - prev).when(j == i + 1, -total).otherwise(F.lit(0).cast("bigint")),
            NEW[c],
        )

    return exploded.select(
        *keys,
        F.element_at(days, j).alias("recordDate"),
        *[
            F.when(observed, F.col(c)).otherwise(F.lit(0).cast("int" if narrow else "bigint")).alias(c)
            for c in COUNTS
        ],
        F.when(observed, F.col("lines")).otherwise(F.lit(0).cast("bigint")).alias("lines"),
        (~observed).alias("filled"),
        *[change(c).alias(NEW[c]) for c in COUNTS],
        F.when(observed, (i > 1) & ~prev_adjacent)
        .when(j < i, j > 1)
        .otherwise(j != i + 1)
        .alias("after_gap"),
    )


def dense_panel(rows: DataFrame) -> DataFrame:
    """Every location on every report date, zero-filled, with ``filled`` and the row ``id``."""
    return rows.select(*KEY, *COUNTS, "filled", row_id(*KEY).alias("id"))


def daily_deltas(rows: DataFrame) -> DataFrame:
    """Totals and day-over-day changes for every location on every report date."""
    return rows.select(*KEY, *COUNTS, row_id(*KEY).alias("id"), *NEW.values())


def packed_totals(rows: DataFrame) -> DataFrame:
    """One row per location with its totals on all report dates, an array of each count in the order of the dates.

    This is the whole panel in a few bytes a row, as its ids and changes follow from it: see :func:`unpacked_deltas`.
    """
    by_date = F.array_sort(F.collect_list(F.struct("recordDate", *COUNTS)))
    return rows.groupBy(*LOCATION).agg(by_date.alias("_days")).select(*LOCATION, *[F.col(f"_days.{c}").alias(c) for c in COUNTS])


def unpacked_deltas(packed: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The rows of :func:`daily_deltas` from packed totals, without a shuffle or a sort."""
    at = F.col("_at")

    def change(c: str) -> Column:
        before = F.when(at > 0, F.get(c, at - 1)).otherwise(0)
        return checked_int(F.get(c, at).cast("bigint") - before, NEW[c])

    return packed.select("*", F.posexplode(dates_literal(dates)).alias("_at", "recordDate")).select(
        *KEY, *[F.get(c, at).alias(c) for c in COUNTS], row_id(*KEY).alias("id"), *[change(c).alias(NEW[c]) for c in COUNTS]
    )


def carry_forward_deltas(sums: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Like :func:`daily_deltas`, but a date without lines carries the location's latest
    earlier reported totals (0 before its first line) instead of 0; ``carried`` marks the
    rows whose totals were carried from an earlier date.

    Built like the zero-filled panel: each observation fills the report dates up to the
    next observation of its location, here with its own totals, so changes are the
    difference from the previous observation and 0 on carried dates.
    """
    n = len(dates)
    days = dates_literal(dates)
    w = Window.partitionBy(*LOCATION).orderBy("idx")
    indexed = with_date_index(sums, dates)
    neighbours = indexed.select(
        *LOCATION,
        "idx",
        *[checked_int(F.col(c), c).alias(c) for c in COUNTS],
        F.lag("idx", 1, 0).over(w).alias("prev_idx"),
        F.lead("idx", 1, n + 1).over(w).alias("next_idx"),
        *[F.lag(c, 1, 0).over(w).alias(f"prev_{c}") for c in COUNTS],
    )
    i, p = F.col("idx"), F.col("prev_idx")
    first = F.when(p == 0, F.lit(1)).otherwise(i)
    exploded = neighbours.withColumn("j", F.explode(F.sequence(first, F.col("next_idx") - 1)))
    j = F.col("j")
    before_first = j < i
    observed = j == i
    return exploded.select(
        *LOCATION,
        F.element_at(days, j).alias("recordDate"),
        *[F.when(before_first, F.lit(0)).otherwise(F.col(c)).alias(c) for c in COUNTS],
        *[
            checked_int(
                F.when(observed, F.col(c).cast("bigint") - F.col(f"prev_{c}").cast("bigint"))
                .otherwise(F.lit(0).cast("bigint")),
                NEW[c],
            ).alias(NEW[c])
            for c in COUNTS
        ],
        (j > i).alias("carried"),
    )


def location_summary(sums: DataFrame, dates: list[dt.date]) -> DataFrame:
    """One row per location, from the sparse sums in a single aggregation.

    Columns: first_reported, last_reported, reported_dates, lines, first_case_date and
    first_case_confirmed (first date with confirmed above 0), last_reported_confirmed,
    the totals on the latest report date (``latest_*``, 0 if not reported then) and on the
    report date before it (``before_latest_*``).
    """
    latest = dates[-1] if dates else None
    before = dates[-2] if len(dates) > 1 else None
    d = F.col("recordDate")

    def on(day: dt.date | None, c: str) -> Column:
        if day is None:
            return F.lit(0).cast("bigint")
        return F.coalesce(F.sum(F.when(d == F.lit(day), F.col(c))), F.lit(0).cast("bigint"))

    positive = F.col("confirmed") > 0
    return sums.groupBy(*LOCATION).agg(
        F.min(d).alias("first_reported"),
        F.max(d).alias("last_reported"),
        F.count(F.lit(1)).alias("reported_dates"),
        F.sum("lines").alias("lines"),
        F.min(F.when(positive, d)).alias("first_case_date"),
        F.min_by(F.col("confirmed"), F.when(positive, d)).alias("first_case_confirmed"),
        F.max_by("confirmed", d).alias("last_reported_confirmed"),
        *[on(latest, c).alias(f"latest_{c}") for c in COUNTS],
        *[on(before, c).alias(f"before_latest_{c}") for c in COUNTS],
    )
