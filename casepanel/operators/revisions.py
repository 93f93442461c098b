"""Revisions: running totals made steady again, and every version of the published series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.operators.location_series import entries, located, small_rows
from casepanel.operators.panel import COUNTS, LOCATION, NEW

_STEADY = ", ".join(["state string, country string, recordDate date", *[f"{c} bigint" for c in COUNTS], *[f"steady_{c} double" for c in COUNTS]])
_VERSIONS = ", ".join(
    ["state string, country string, recordDate date, known_from timestamp_ntz, known_to timestamp_ntz", *[f"{c} bigint" for c in (*COUNTS, *NEW.values())]]
)


def steady(totals: np.ndarray) -> np.ndarray:
    """The series that never falls and is nearest to ``totals`` by squared differences.

    Neighbours that fall are pooled at their mean until no pool is lower than the one before it. Pools are
    compared by their whole sums, so no rounding decides.
    """
    if (totals[1:] >= totals[:-1]).all():
        return totals.astype(np.float64)
    sums: list[int] = []
    sizes: list[int] = []
    for total in totals.tolist():
        size = 1
        while sums and sums[-1] * size > total * sizes[-1]:
            total += sums.pop()
            size += sizes.pop()
        sums.append(total)
        sizes.append(size)
    return np.repeat([total / size for total, size in zip(sums, sizes, strict=True)], sizes)


def _steady(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_rows(batches):
        series, row = entries(batch, "series")
        cuts = np.flatnonzero(np.diff(row)) + 1
        corrected = [np.concatenate([steady(part) for part in np.split(series[c], cuts)]) for c in COUNTS]
        columns = [*located(batch, row), pa.array(series["recordDate"], pa.date32()), *[pa.array(series[c]) for c in COUNTS], *map(pa.array, corrected)]
        yield pa.RecordBatch.from_arrays(columns, ["state", "country", "recordDate", *COUNTS, *[f"steady_{c}" for c in COUNTS]])


def steady_totals(sums: DataFrame) -> DataFrame:
    """Reported totals of each location and date, and the nearest totals that never fall.

    ``sums`` has a row per location and reported date. Each count is corrected by itself; a series that never falls
    stays as it is, and its sum over all dates always does.
    """
    series = sums.groupBy(*LOCATION).agg(F.array_sort(F.collect_list(F.struct("recordDate", *COUNTS))).alias("series"))
    return series.mapInArrow(_steady, _STEADY)


def arrivals(kept: DataFrame) -> DataFrame:
    """Sums of the lines of each location and date by the time when they became known.

    A line without such a time counts as known from its report date on.
    """
    known = F.coalesce(F.col("file_modified"), F.col("recordDate").cast("timestamp_ntz")).alias("known")
    return kept.groupBy(*LOCATION, "recordDate", known).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS])


class Calendar:
    """Which report dates are known at which time, and which one comes before another then.

    Dates are days since 1970 and times microseconds since then.
    """

    def __init__(self, known: dict[int, int]) -> None:
        self.days = np.array(sorted(known), dtype=np.int64)
        self.known = np.array([known[day] for day in self.days.tolist()], dtype=np.int64)
        # For each date, the times at which another date became the one before it; -1 is none.
        self._at: list[tuple[int, int, int]] = []
        for place, since in enumerate(self.known.tolist()):
            later, before = [], place - 1
            latest = None
            while before >= 0 and (latest is None or latest > since):
                if latest is None or self.known[before] < latest:
                    latest = int(self.known[before])
                    later.append((max(latest, since), before))
                before -= 1
            if latest is None or latest > since:
                later.append((since, -1))
            self._at += [(place, time, before) for time, before in reversed(later)]
        self.place, self.time, self.before = np.array(self._at, dtype=np.int64).reshape(-1, 3).T


def _versions(batches: Iterator[pa.RecordBatch], calendar: Calendar) -> Iterator[pa.RecordBatch]:
    for batch in small_rows(batches, 200):
        yield _versions_of(batch, calendar)


def _versions_of(batch: pa.RecordBatch, calendar: Calendar) -> pa.RecordBatch:
    """All versions of the series of some locations.

    A location's date can change when lines of the date arrive, when lines of the date before it do, and when
    another date becomes the one before. The counts are looked up at all these times, and times at which they
    stayed the same are dropped.
    """
    lines, row = entries(batch, "lines")
    known = lines["known"].astype("datetime64[us]").astype(np.int64)
    day = np.searchsorted(calendar.days, lines["recordDate"].astype("datetime64[D]").astype(np.int64))
    times = np.unique(np.concatenate([known, calendar.time, calendar.known]))
    days, moments = len(calendar.days), len(times)

    def key(row: np.ndarray, day: np.ndarray, time: np.ndarray) -> np.ndarray:
        """Orders by location, then date, then time."""
        return (row * (days + 1) + day) * moments + np.searchsorted(times, time)

    order = np.argsort(key(row, day, known))
    arrived = key(row, day, known)[order]
    counts = np.vstack([np.zeros(3, dtype=np.int64), np.cumsum(np.stack([lines[c] for c in COUNTS], axis=1)[order], axis=0)])

    def totals(row: np.ndarray, day: np.ndarray, time: np.ndarray) -> np.ndarray:
        """The counts of a location's date as known at a time; 0 for date -1."""
        upto = np.searchsorted(arrived, key(row, day, time), side="right")
        start = np.searchsorted(arrived, key(row, day, np.full_like(time, times[0])), side="left")
        return np.where((day >= 0)[:, None], counts[upto] - counts[start], 0)

    switches = calendar.place * moments + np.searchsorted(times, calendar.time)

    def before(day: np.ndarray, time: np.ndarray) -> np.ndarray:
        return calendar.before[np.searchsorted(switches, day * moments + np.searchsorted(times, time), side="right") - 1]

    n = batch.num_rows
    first = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(first, row, known)
    # The date that follows one at the time when lines of it arrive: the next that is known by then.
    after = day + 1
    while (unknown := (after < days) & (calendar.known[np.minimum(after, days - 1)] > known)).any():
        after[unknown] += 1
    follows = after < days
    places = len(calendar.place)
    rows = np.concatenate([np.repeat(np.arange(n), places), row, row[follows]])
    dates = np.concatenate([np.tile(calendar.place, n), day, after[follows]])
    since = np.concatenate([np.tile(calendar.time, n), known, known[follows]])
    since = np.maximum(since, first[rows])  # Before its first line a location isn't known.
    _, once = np.unique(key(rows, dates, since), return_index=True)
    rows, dates, since = rows[once], dates[once], since[once]
    own = totals(rows, dates, since)
    values = np.hstack([own, own - totals(rows, before(dates, since), since)])
    same = np.zeros(len(rows), dtype=bool)
    same[1:] = (rows[1:] == rows[:-1]) & (dates[1:] == dates[:-1]) & (values[1:] == values[:-1]).all(axis=1)
    rows, dates, since, values = rows[~same], dates[~same], since[~same], values[~same]
    last = np.ones(len(rows), dtype=bool)
    last[:-1] = (rows[1:] != rows[:-1]) | (dates[1:] != dates[:-1])
    stamp = pa.timestamp("us")
    return pa.RecordBatch.from_arrays(
        [
            *located(batch, rows), pa.array(calendar.days[dates].astype(np.int32)).cast(pa.date32()), pa.array(since).cast(stamp),
            pa.array(np.append(since[1:], 0), mask=last).cast(stamp), *map(pa.array, np.ascontiguousarray(values.T)),
        ],
        ["state", "country", "recordDate", "known_from", "known_to", *COUNTS, *NEW.values()],
    )


def series_history(arrived: DataFrame, known: dict[dt.date, dt.datetime]) -> DataFrame:
    """Every version of the published series, with the span of time in which it held.

    ``arrived`` is :func:`arrivals` and ``known`` tells since when each report date is known. At any time the rows with
    known_from up to it and known_to after it, or null, are the series over the lines known by then.
    """
    epoch = dt.datetime(1970, 1, 1)
    calendar = Calendar({(day - epoch.date()).days: (time - epoch) // dt.timedelta(microseconds=1) for day, time in known.items()})
    series = arrived.groupBy(*LOCATION).agg(F.collect_list(F.struct("recordDate", "known", *COUNTS)).alias("lines"))
    return series.mapInArrow(partial(_versions, calendar=calendar), _VERSIONS)
