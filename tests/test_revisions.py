"""Steady totals and the history of the series, against plain Python over the same lines."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from casepanel.operators import revisions
from casepanel.plans import reports
from casepanel.plans.context import ReportContext

KEPT = ["state", "country", "recordDate", "file_modified", "confirmed", "deaths", "recovered"]


def panel_of(lines):
    """Totals and changes of every location on every date, from lines as in ``KEPT``."""
    sums = defaultdict(lambda: [0, 0, 0])
    for state, country, day, _, *counts in lines:
        total = sums[state, country, day]
        for i, n in enumerate(counts):
            total[i] += n or 0
    days = sorted({day for _, _, day in sums})
    out = {}
    for place in {key[:2] for key in sums}:
        before = [0, 0, 0]
        for day in days:
            own = sums.get((*place, day), [0, 0, 0])
            out[(*place, day)] = (*own, *(a - b for a, b in zip(own, before)))
            before = own
    return out


def check_history(versions, lines, times):
    for time in times:
        held = [r for r in versions if r["known_from"] <= time and (r["known_to"] is None or r["known_to"] > time)]
        assert {tuple(r)[:3]: tuple(r)[5:] for r in held} == panel_of([line for line in lines if line[3] <= time])
        assert len({tuple(r)[:3] for r in held}) == len(held)


def check_spans(versions):
    by_key = defaultdict(list)
    for r in sorted(versions, key=lambda r: r["known_from"]):
        by_key[tuple(r)[:3]].append(r)
    for spans in by_key.values():
        assert spans[-1]["known_to"] is None
        for one, other in zip(spans, spans[1:]):
            assert one["known_to"] == other["known_from"] and tuple(one)[5:] != tuple(other)[5:]


def test_history_is_the_series_at_any_time(spark, small_tables):
    lines = [tuple(r) for r in ReportContext(spark, small_tables).kept.select(*KEPT).collect()]
    versions = reports.series_history(spark, small_tables).collect()
    times = sorted({line[3] for line in lines})
    check_history(versions, lines, [times[i * (len(times) - 1) // 9] for i in range(10)])
    check_spans(versions)


def test_history_of_late_dates_and_places(spark):
    rng = random.Random(7)
    start = dt.datetime(2020, 3, 1)
    for _ in range(4):
        lines = [
            (place, "Land", start.date() + dt.timedelta(rng.randrange(8)), start + dt.timedelta(hours=rng.randrange(40)), rng.choice([None, 1, 5, 9]), 1, 0)
            for place in "AABC" for _ in range(rng.randrange(1, 9))
        ]
        kept = spark.createDataFrame(lines, "state string, country string, recordDate date, file_modified timestamp_ntz, confirmed int, deaths int, recovered int")
        known = defaultdict(lambda: dt.datetime.max)
        for line in lines:
            known[line[2]] = min(known[line[2]], line[3])
        versions = revisions.series_history(revisions.arrivals(kept), dict(known)).collect()
        check_history(versions, lines, sorted({line[3] for line in lines}))
        check_spans(versions)


def test_steady_series_is_the_nearest_that_never_falls():
    rng = random.Random(1)
    for _ in range(300):
        totals = np.array([rng.randrange(20) for _ in range(rng.randrange(1, 12))])
        found = revisions.steady(totals)
        # The value at i is the largest mean from some start up to i of the smallest means beyond.
        n = len(totals)
        mean = lambda a, b: totals[a : b + 1].sum() / (b - a + 1)
        assert found == pytest.approx([max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)])
        assert (np.diff(found) >= 0).all() and found.sum() == pytest.approx(totals.sum())


def test_steady_totals_keep_reported_rows(spark, small_tables):
    rows = reports.steady_totals(spark, small_tables).collect()
    sums = {tuple(r)[:6] for r in reports.sum_by_location_day(spark, small_tables).collect()}
    assert {tuple(r)[:6] for r in rows} == sums and len(rows) == len(sums)
    series = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["recordDate"]):
        series[r["state"], r["country"]].append(r)
    for own in series.values():
        for c in ("confirmed", "deaths", "recovered"):
            assert [r[f"steady_{c}"] for r in own] == pytest.approx(revisions.steady(np.array([r[c] for r in own])).tolist())
