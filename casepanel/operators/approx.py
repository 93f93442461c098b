"""Approximate summaries that stay cheap at any scale: sketches merge on the map side, so
each group's state is bounded whatever the number of rows behind it."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casepanel.functions.values import checked_int
from casepanel.operators.panel import dates_literal, with_date_index

# Relative standard deviation of the distinct-count sketches (1%; results within 5%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches: rank error at most 1/accuracy (0.1%) of the group
# size, well inside the 1% the report promises.
QUANTILE_ACCURACY = 1000


def approx_locations_per_date(classified: DataFrame) -> DataFrame:
    """Per report date: exact count of kept lines and an estimate of the reporting locations.

    Kept lines are selected inside the aggregates (rejected ones give null, which the
    sketch ignores), so no row filter is pushed back into the scan.
    """
    kept = F.col("reason").isNull()
    return (
        classified.groupBy("recordDate")
        .agg(
            F.count_if(kept).alias("lines"),
            F.approx_count_distinct(F.when(kept, F.struct("state", "country")), DISTINCT_RSD).alias(
                "approx_locations"
            ),
        )
        .where(F.col("lines") > 0)
    )


# Percentile grid of the candidate sketch: ranks are read off at steps of 1/GRID.
GRID = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_new_case_quantiles(sums: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per report date: median, 90th and 99th percentile of new confirmed cases across all
    locations (zero-filled rows included), with the exact count and maximum.

    A location's change can be non-zero only on a date it reported or on the first
    zero-filled date after one, so only those candidate values are sketched; every other
    location contributes an implicit 0. The wanted rank is then located among the
    negative candidates, the zeros, or the positive candidates by rank arithmetic and read
    from a fine percentile grid of the candidate sketch, keeping the rank error within
    0.2% of the number of locations. The dense panel is never expanded.
    """
    n_dates = len(dates)
    days = dates_literal(dates)
    n = sums.select("state", "country").distinct().count()
    w = Window.partitionBy("state", "country").orderBy("idx")
    nb = with_date_index(sums, dates).select(
        "idx",
        F.col("confirmed").cast("bigint").alias("total"),
        F.lag("idx", 1, 0).over(w).alias("prev_idx"),
        F.lead("idx", 1, n_dates + 1).over(w).alias("next_idx"),
        F.lag("confirmed", 1, 0).over(w).cast("bigint").alias("prev_total"),
    )
    i, p = F.col("idx"), F.col("prev_idx")
    on_date = F.struct(
        i.alias("j"),
        (F.col("total") - F.when((p > 0) & (p == i - 1), F.col("prev_total")).otherwise(0)).alias("v"),
    )
    after = F.when(F.col("next_idx") > i + 1, F.struct((i + 1).alias("j"), (-F.col("total")).alias("v")))
    candidates = nb.select(F.explode(F.array(on_date, after)).alias("c")).where(F.col("c").isNotNull())
    grid = [k / GRID for k in range(GRID + 1)]
    per_date = candidates.groupBy(F.col("c.j").alias("j")).agg(
        F.count(F.lit(1)).alias("c"),
        F.count_if(F.col("c.v") < 0).alias("neg"),
        F.count_if(F.col("c.v") == 0).alias("zero_c"),
        F.max("c.v").alias("max_c"),
        F.percentile_approx("c.v", grid, QUANTILE_ACCURACY).alias("grid"),
    )
    c = F.col("c")
    zeros = F.lit(n) - c + F.col("zero_c")

    def at_rank(k: Column) -> Column:
        # The largest grid fraction p <= k / c: the sketch's value at p has rank exactly k
        # while c <= GRID, and within c / GRID of k beyond that.
        return F.element_at("grid", F.floor(k * GRID / c).cast("int") + 1)

    def quantile(q: float) -> Column:
        r = F.lit(math.ceil(q * n))
        value = (
            F.when(r <= F.col("neg"), at_rank(r))
            .when(r <= F.col("neg") + zeros, F.lit(0).cast("bigint"))
            .otherwise(at_rank(r - (F.lit(n) - c)))
        )
        return checked_int(value, "newConfirmed")

    return per_date.select(
        F.element_at(days, F.col("j")).alias("recordDate"),
        F.lit(n).cast("bigint").alias("locations"),
        *[quantile(q).alias(name) for name, q in QUANTILES.items()],
        checked_int(
            F.when(zeros > 0, F.greatest("max_c", F.lit(0).cast("bigint"))).otherwise(F.col("max_c")),
            "newConfirmed",
        ).alias("max_new"),
    )


def approx_counties_per_state(classified: DataFrame) -> DataFrame:
    """Per state reached through comma labels: exact count of kept lines and an estimate
    of the distinct counties and cities behind it."""
    kept = F.col("reason").isNull()
    return (
        classified.where(F.col("rule") == 5)
        .groupBy("state", "country")
        .agg(
            F.count_if(kept).alias("lines"),
            F.approx_count_distinct(F.when(kept, F.col("county")), DISTINCT_RSD).alias(
                "approx_counties"
            ),
        )
        .where(F.col("lines") > 0)
    )
