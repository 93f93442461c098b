"""Streaming sums survive restarts: files arrive in waves, out of date order, and the stream
is stopped and started again between waves; the end result equals the batch result."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from casepanel.operators import cleanse, panel
from casepanel.streaming import reports as streams

SCHEMA = streams.LINE_SCHEMA
T0 = dt.datetime(2020, 3, 5)


def line(file, ps, cr, confirmed, deaths=None):
    return (file, ps, cr, "3/1/20 10:00", confirmed, deaths, None, None, None, T0)


# Report lines made up for the test, arriving in three waves.
WAVES = [
    [line("r/03-01-2020.csv", "King County, WA", "US", 1), line("r/03-01-2020.csv", "King County, WA", "US", 1),
     line("r/03-02-2020.csv", None, "UK", 2)],
    # A late file for an earlier date, a rejected line and a file without a date.
    [line("r/03-03-2020.csv", "Hubei", "Mainland China", 5, 1), line("r/02-29-2020.csv", "Washington", "US", 7),
     line("r/03-03-2020.csv", "Austin,TX", "US", 9), line("r/notes.csv", "Hubei", "China", 3)],
    [line("r/03-01-2020.csv", "Snohomish County, WA", "US", 4)],
]


def test_restarts_lose_and_repeat_nothing(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for k, rows in enumerate(WAVES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/wave-{k}")
        for q in streams.start_daily_sums(spark, f"{landing}/*", out, ckpt):
            q.awaitTermination()
        if k == 1:
            # Fold the first batches into a base table; later batches are read on top.
            assert streams.compact_sums(spark, out) is not None
    all_lines = spark.createDataFrame([r for rows in WAVES for r in rows], SCHEMA)
    batch = panel.sum_by_location_day(cleanse.clean_reports(cleanse.classify_lines(all_lines)))
    got = streams.current_sums(spark, out)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    assert {r.state for r in got.collect()} == {"Washington", "UK", "Hubei"}
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r.reason for r in quarantine.collect()) == ["bad_file_name", "bad_locality"]


def test_sums_need_no_memory_between_batches(spark, scratch):
    """Each epoch holds the sums of its own lines only, and no state is kept beside them."""
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for k, confirmed in enumerate((1, 4)):
        rows = [line("r/03-01-2020.csv", "Ohio", "US", confirmed)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/wave-{k}")
        for start in (streams.start_daily_sums, streams.start_daily_deltas):
            for q in start(spark, f"{landing}/*", f"{out}/{start.__name__}", f"{ckpt}/{start.__name__}"):
                q.awaitTermination()
    assert not list(Path(ckpt).glob("*/*/state"))
    written = spark.read.parquet(f"{out}/start_daily_sums/sums").orderBy("epoch").collect()
    assert [(r["epoch"], r["confirmed"], r["lines"]) for r in written] == [(0, 1, 1), (1, 4, 1)]
    now = streams.current_deltas(spark, f"{out}/start_daily_deltas")
    assert [r["confirmed"] for r in now.collect()] == [5]
    assert "Sort" not in now._jdf.queryExecution().executedPlan().toString()


def test_latest_totals_are_summed_without_sorting(spark):
    sums = spark.createDataFrame(
        [("Ohio", "US", dt.date(2020, 3, d), 10 * d, d, 0, 1) for d in (2, 3, 1)],
        "state string, country string, recordDate date, confirmed bigint, deaths bigint, recovered bigint, lines bigint",
    )
    latest = streams.latest_totals(sums)
    assert [tuple(r) for r in latest.collect()] == [("Ohio", "US", dt.date(2020, 3, 3), 30, 3, 0, 1)]
    assert "Sort" not in latest._jdf.queryExecution().executedPlan().toString()


def test_incremental_deltas_equal_batch(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for k, rows in enumerate(WAVES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/wave-{k}")
        for q in streams.start_daily_deltas(spark, f"{landing}/*", out, ckpt):
            q.awaitTermination()
        if k == 1:
            assert streams.compact_deltas(spark, out) is not None
    all_lines = spark.createDataFrame([r for rows in WAVES for r in rows], SCHEMA)
    sums = panel.sum_by_location_day(cleanse.clean_reports(cleanse.classify_lines(all_lines)))
    batch = panel.daily_deltas(panel.panel_rows(sums, panel.report_dates(sums)))
    got = streams.current_deltas(spark, out)
    assert got.count() == 3 * 4
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert sorted((r["source_file"], r["reason"]) for r in quarantine.collect()) == [("r/03-03-2020.csv", "bad_locality"), ("r/notes.csv", "bad_file_name")]


def test_a_new_date_writes_a_row_for_each_location(spark, scratch):
    """Days in order, then a day that was skipped, then a late line and a new location."""
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    places = [f"Place {i}" for i in range(20)]
    every = lambda day, n: [line(f"r/03-{day:02d}-2020.csv", p, "US", n) for p in places]
    waves = [
        sum((every(day, day) for day in (1, 2, 3, 4, 6)), []), every(7, 9), every(5, 3)[:10],
        every(2, 1)[:1], [line("r/03-03-2020.csv", "Elsewhere", "US", 5)],
    ]
    # The skipped day also changes the one after it; a new location has a row on all seven.
    expected = [20 * 5, 20, 40, 2, 7]
    for rows in waves:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{landing}/all")
        for q in streams.start_daily_deltas(spark, f"{landing}/*", out, ckpt):
            q.awaitTermination()
    written = spark.read.parquet(f"{out}/deltas").groupBy("epoch").count().orderBy("epoch").collect()
    assert [r["count"] for r in written] == expected
    lines = spark.createDataFrame([r for rows in waves for r in rows], SCHEMA)
    sums = panel.sum_by_location_day(cleanse.clean_reports(cleanse.classify_lines(lines)))
    batch = panel.daily_deltas(panel.panel_rows(sums, panel.report_dates(sums)))
    got = streams.current_deltas(spark, out)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_a_batch_reads_only_the_dates_that_it_needs(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for day in (1, 2, 3, 4):
        if day == 4:
            # The sums of the first two days are made unreadable for the test.
            for file in Path(out, "sums").glob("epoch=*/recordDate=2020-03-0[12]/*.parquet"):
                Path(file.parent, f".{file.name}.crc").unlink()
                file.write_text("not a table")
        rows = [line(f"r/03-{day:02d}-2020.csv", place, "US", 10 * day) for place in ("Ohio", "Iowa")]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{landing}/all")
        for q in streams.start_daily_deltas(spark, f"{landing}/*", out, ckpt):
            q.awaitTermination()
    last = streams.current_deltas(spark, out).where("recordDate = '2020-03-04'").collect()
    assert [(r["confirmed"], r["newConfirmed"]) for r in last] == [(40, 10)] * 2


def test_lateness_bound_finalizes_and_tells_late_files(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    days = [dt.date(2020, 3, d) for d in range(1, 11)]

    def report(day, written, confirmed):
        return [(*line(f"r/{day:%m-%d-%Y}.csv", "Hubei", "China", confirmed)[:-1], dt.datetime(2020, 3, written, 20))]

    waves = [report(d, d.day, 10 * d.day) for d in days]
    # A file that is misnamed with a date in 2021 is written on 4 March; the days after it still count.
    waves.insert(4, report(dt.date(2021, 3, 4), 4, 7))
    # A file for 1 March arriving after 10 March: beyond a 2-day bound.
    waves.append(report(days[0], 10, 1000))
    for k, rows in enumerate(waves):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/wave-{k:03d}")
        streams.start_finalized_sums(spark, f"{landing}/*", out, ckpt, lateness_days=2).awaitTermination()
    final = {r.recordDate: r.confirmed for r in spark.read.parquet(f"{out}/finalized").collect()}
    # Dates at least the bound behind the newest date are final, with on-time lines only.
    assert final.pop(dt.date(2021, 3, 4)) == 7
    assert final == {d: 10 * d.day for d in days[:8]}
    late = streams.late_sums(spark.createDataFrame([r for rows in waves for r in rows], SCHEMA), out).collect()
    assert [(r["state"], r["recordDate"], r["confirmed"], r["lines"], r["reason"]) for r in late] == [("Hubei", days[0], 1000, 1, "too_late")]
    deltas = {r.recordDate: r.newConfirmed for r in streams.finalized_deltas(spark, out).collect()}
    assert deltas == {**{d: 10 for d in days[:8]}, dt.date(2021, 3, 4): 7 - 80}
