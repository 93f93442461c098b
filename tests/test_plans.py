"""Plan shape: no Python evaluation, pruned scans, one exchange per step of the panel."""

from __future__ import annotations

import datetime as dt

import pytest

from casepanel.operators import documents, location_series, panel, validation
from casepanel.plans.context import ReportContext
from casepanel.streaming import reports as streams


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plan(spark, small_tables):
    ctx = ReportContext(spark, small_tables)
    text = plan_text(ctx.deltas)
    assert "Python" not in text and "ArrowEval" not in text
    assert text.count("Window ") + text.count("Window [") >= 1
    assert "rangepartitioning" not in text
    # The sums are dealt by location once; the few report dates are sent to every task.
    assert text.count("Exchange hashpartitioning") == 1
    assert text.count("BroadcastExchange") == text.count("BroadcastHashJoin") == 1


def test_index_merges_use_no_sorted_aggregates(spark, small_tables):
    ctx = ReportContext(spark, small_tables)
    old, new = ctx.table("index_documents"), documents.shape_documents(ctx.deltas)
    for df in (documents.upsert_by_identity(old, new), documents.changed_documents(old, new)):
        assert "SortAggregate" not in plan_text(df)


def test_file_inventory_uses_no_sorted_aggregates(spark, small_tables):
    assert "SortAggregate" not in plan_text(validation.report_file_inventory(ReportContext(spark, small_tables).classified))


def test_sums_plan_prunes_columns_and_aggregates_partially(spark, small_tables):
    ctx = ReportContext(spark, small_tables)
    text = ctx.sums._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in text
    assert "latitude" not in text.split("ReadSchema")[1].split("\n")[0]


def test_sparse_reports_do_not_expand_the_daily_panel(spark, small_tables):
    from casepanel.operators import approx, rollups

    ctx = ReportContext(spark, small_tables)
    for df in (
        rollups.negative_revisions(ctx.stable_sums, ctx.dates),
        approx.approx_new_case_quantiles(ctx.stable_sums, ctx.dates),
        rollups.latest_totals_per_location(ctx.summary, ctx.dates),
    ):
        assert "sequence(" not in plan_text(df)
    weekly = plan_text(rollups.weekly_new_by_location(ctx.stable_sums, ctx.dates))
    assert weekly.count("sequence(") == 1


def test_only_digests_of_lines_are_shuffled_for_the_file_inventory(spark, small_tables):
    text = plan_text(validation.report_file_inventory(ReportContext(spark, small_tables).classified))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("last_update" in line or "latitude" in line for line in exchanges)


def test_repeats_are_equal_in_every_value(spark):
    day = dt.datetime(2020, 3, 1)
    line = ("03-01-2020.csv", "Texas", "US", "x", 1, 0, None, 0.0, float("nan"), day)
    others = [line[:7] + (-0.0,) + line[8:], line[:3] + ("",) + line[4:], line[:3] + (None,) + line[4:], line[:9] + (day + dt.timedelta(microseconds=1),)]
    schema = "source_file string, province_state string, country_region string, last_update string, confirmed int, deaths int, recovered int, latitude double, longitude double, file_modified timestamp_ntz"
    lines = spark.createDataFrame([line, *others], schema).selectExpr("*", "'eight' AS layout")
    row = validation.report_file_inventory(ReportContext(spark, "", given=lines).classified).first()
    assert (row["lines"], row["repeated_lines"], row["locations"]) == (5, 1, 1)


@pytest.mark.parametrize("step", ["repeated lines", "place days"])
def test_lines_are_not_gathered_before_they_are_spread(spark, small_tables, step):
    ctx = ReportContext(spark, small_tables)
    text = plan_text(validation.duplicate_report_lines(ctx.lines) if step == "repeated lines" else location_series.place_days(ctx.kept))
    assert text.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in text.split("Exchange hashpartitioning")[1]


def test_finalized_sums_are_shuffled_once(spark, scratch, monkeypatch):
    row = ("Texas", "US", dt.date(2020, 3, 1), 1, 0, 0, 1, dt.datetime(2020, 3, 1))
    spark.createDataFrame([row], "state string, country string, recordDate date, confirmed long, deaths long, recovered long, lines long, event_time timestamp").write.parquet(f"{scratch}/finalized")
    dated, plain = [], panel.report_dates
    monkeypatch.setattr(panel, "report_dates", lambda frame: dated.append(frame) or plain(frame))
    assert plan_text(streams.finalized_deltas(spark, scratch)).count("Exchange hashpartitioning") == 1
    assert "Exchange" not in plan_text(dated[0])
