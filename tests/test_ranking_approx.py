"""Distributed positions against a brute-force numbering; sketches against exact counts."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from casepanel.operators import approx, ranking
from casepanel.plans.context import ReportContext


def test_position_matches_row_number(spark):
    # Ties in the first key, several partitions, and an odd row count.
    df = spark.range(0, 1001).select(
        (F.col("id") % 7).alias("a"), (F.col("id") * 37 % 1001).alias("b")
    ).repartition(5)
    order = [F.col("a").asc(), F.col("b").desc()]
    got = ranking.with_position(df, order).select("a", "b", "position")
    want = df.select("a", "b", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"))
    assert got.exceptAll(want).count() == 0 and got.count() == 1001


def test_approx_within_bounds(spark, small_tables):
    ctx = ReportContext(spark, small_tables)
    est = approx.approx_locations_per_date(ctx.classified)
    exact = ctx.kept.groupBy("recordDate").agg(F.count_distinct("state", "country").alias("n"))
    for r in est.join(exact, "recordDate").collect():
        assert abs(r.approx_locations - r.n) <= 0.05 * r.n
    q = approx.approx_new_case_quantiles(ctx.stable_sums, ctx.dates).collect()
    rows = ctx.rows.select("recordDate", "newConfirmed").collect()
    by_date = {}
    for r in rows:
        by_date.setdefault(r.recordDate, []).append(r.newConfirmed)
    for r in q:
        v = sorted(by_date[r.recordDate])
        n = len(v)
        assert r.locations == n and r.max_new == v[-1]
        for quant, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(quant * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_counties_within_bounds(spark, small_tables):
    ctx = ReportContext(spark, small_tables)
    est = approx.approx_counties_per_state(ctx.classified)
    exact = (
        ctx.kept.where(F.col("rule") == 5)
        .groupBy("state", "country")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("county").alias("n"))
    )
    joined = est.join(exact, ["state", "country"], "full").collect()
    assert joined
    for r in joined:
        assert r.lines == r.n_lines
        assert abs(r.approx_counties - r.n) <= 0.05 * r.n
