"""Outbreaks: the waves of each location, a forecast, and new cases around each place."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casepanel.operators.location_series import PLACE, located, running_totals, small_rows

WAVES = "state string, country string, wave int, start_date date, peak_date date, end_date date, peak_cases bigint"
FORECAST = "state string, country string, recordDate date, confirmed bigint, baseline double, predicted double"
#: Days that a forecast looks ahead.
AHEAD = 14
#: How much of the last weeks' growth a forecast carries on; 0 is the last week carried on.
_CARRIED = np.array([0.0, 0.1, 0.2, 0.3, 0.4, 0.5])
EARTH_KM = 6371.0
#: Cells along the radius within which places count as near.
_CELLS = 8


def _stand_out(values: list[int], equal_ends: bool) -> list[bool]:
    """Whether the values after each one fall to half of it before they exceed it, or never exceed it.

    With ``equal_ends`` an equal value ends the search too. The stack holds values not exceeded so far, each
    with its place and the lowest value between it and the next on the stack.
    """
    out = [True] * len(values)
    stack: list[list[int]] = []
    for at, value in enumerate(values):
        lowest = value
        while stack and (stack[-1][0] < value or (equal_ends and stack[-1][0] == value)):
            peak, place, low = stack.pop()
            lowest = min(lowest, low)
            out[place] = 2 * lowest <= peak
        if stack:
            stack[-1][2] = min(stack[-1][2], lowest)
        stack.append([value, at, 1 << 62])
    return out


def peaks(weekly: np.ndarray, min_cases: int) -> list[int]:
    """Days whose weekly cases are higher than all around until they have halved."""
    values = weekly.tolist()
    after, before = _stand_out(values, False), _stand_out(values[::-1], True)[::-1]
    return [at for at, value in enumerate(values) if value >= min_cases and after[at] and before[at]]


def _waves(batches: Iterator[pa.RecordBatch], first: dt.date, days: int, min_cases: int) -> Iterator[pa.RecordBatch]:
    for batch in small_rows(batches):
        weekly = running_totals(batch, days)
        weekly[:, 7:] -= weekly[:, :-7].copy()
        found = []
        for row in np.flatnonzero(weekly.max(axis=1) >= min_cases).tolist():
            x = weekly[row]
            for wave, at in enumerate(peaks(x, min_cases), 1):
                low = np.flatnonzero(2 * x <= x[at])
                split = int(np.searchsorted(low, at))
                start = int(low[split - 1]) + 1 if split else 0
                found.append((row, wave, start, at, int(low[split]) if split < len(low) else None, int(x[at])))
        row, wave, start, peak, end, cases = zip(*found, strict=True) if found else [()] * 6
        day = lambda places: pa.array([None if i is None else first + dt.timedelta(i) for i in places], pa.date32())
        yield pa.RecordBatch.from_arrays(
            [*located(batch, np.array(row, dtype=np.int64)), pa.array(wave, pa.int32()), day(start), day(peak), day(end), pa.array(cases, pa.int64())],
            ["state", "country", "wave", "start_date", "peak_date", "end_date", "peak_cases"],
        )


def outbreak_waves(series: DataFrame, span: tuple[dt.date, dt.date], min_cases: int = 20) -> DataFrame:
    """When each wave of cases began, peaked and ended in every location.

    ``series`` is :func:`~casepanel.operators.location_series.case_series` from the first day of ``span`` on. A wave's peak is a day whose cases of the
    last seven days are at least ``min_cases`` and higher than on all days around it until they have halved; of
    equal days the first counts. The wave lasts while weekly cases are over half of the peak's; end_date is null
    if they still are on the last day.
    """
    days = (span[1] - span[0]).days + 1
    return series.mapInArrow(partial(_waves, first=span[0], days=days, min_cases=min_cases), WAVES)


def _forecast(totals: np.ndarray, carried: float) -> np.ndarray:
    """Totals of the next days for series of 15 known days, a row each.

    The last week's daily cases go on, times the growth from the week before as far as it is carried.
    """
    recent, older = totals[:, 14] - totals[:, 7], totals[:, 7] - totals[:, 0]
    growth = np.clip((recent + 5) / (older + 5), 2 / 3, 1.5)
    daily = recent[:, None] / 7 * growth[:, None] ** (carried * np.arange(1, AHEAD + 1) / 7)
    return totals[:, 14:15] + daily.cumsum(axis=1)


def _known_days(batch: pa.RecordBatch, days: int) -> np.ndarray:
    """Totals of the last 43 days: 15 to forecast from, then twice 14 to compare with."""
    totals = running_totals(batch, days)
    return np.pad(totals, ((0, 0), (max(0, 43 - days), 0)))[:, -43:]


def _errors(batches: Iterator[pa.RecordBatch], days: int) -> Iterator[pa.RecordBatch]:
    """How far each way to carry growth on was off, in the second last and in the last 14 days."""
    for batch in small_rows(batches):
        known = _known_days(batch, days)
        off = [np.abs(_forecast(known[:, at : at + 15], c) - known[:, at + 15 : at + 29]).sum() for at in (0, 14) for c in _CARRIED]
        which = [(period, i) for period in (0, 1) for i in range(len(_CARRIED))]
        period, way = zip(*which, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(period, pa.int32()), pa.array(way, pa.int32()), pa.array(off)], ["period", "way", "off"])


def _forecasts(batches: Iterator[pa.RecordBatch], last: dt.date, days: int, carried: tuple[float, float]) -> Iterator[pa.RecordBatch]:
    dates = pa.array([last + dt.timedelta(i) for i in range(1 - AHEAD, AHEAD + 1)], pa.date32())
    for batch in small_rows(batches):
        known = _known_days(batch, days)
        by_test, by_now = known[:, 14:29], known[:, 28:43]
        baseline = np.hstack([_forecast(by_test, 0), _forecast(by_now, 0)])
        predicted = np.hstack([_forecast(by_test, carried[0]), _forecast(by_now, carried[1])])
        confirmed = np.hstack([known[:, 29:], np.zeros((len(known), AHEAD), dtype=np.int64)])
        future = np.tile(np.arange(2 * AHEAD) >= AHEAD, len(known))
        yield pa.RecordBatch.from_arrays(
            [
                *located(batch, np.repeat(np.arange(len(known)), 2 * AHEAD)), dates.take(pa.array(np.tile(np.arange(2 * AHEAD), len(known)))),
                pa.array(confirmed.ravel(), mask=future), pa.array(baseline.ravel()), pa.array(predicted.ravel()),
            ],
            ["state", "country", "recordDate", "confirmed", "baseline", "predicted"],
        )


def forecast_cases(series: DataFrame, span: tuple[dt.date, dt.date]) -> DataFrame:
    """Each location's confirmed cases for the next 14 days, after a test on the last 14 known days.

    ``series`` is :func:`~casepanel.operators.location_series.case_series` from the first day of ``span`` on; it is read
    twice. The last week's cases go on, together with part of their growth. How much of it is what would
    have been best, over all locations, in the 14 days before those to forecast; the test doesn't see its
    own days. ``baseline`` is the last week carried on without growth.
    """
    days = (span[1] - span[0]).days + 1
    errors = series.mapInArrow(partial(_errors, days=days), "period int, way int, off double").groupBy("period", "way").agg(F.sum("off").alias("off"))
    best = {row["period"]: row["way"] for row in errors.groupBy("period").agg(F.min_by("way", F.struct("off", "way")).alias("way")).collect()}
    carried = tuple(float(_CARRIED[best.get(period, 0)]) for period in (0, 1))
    return series.mapInArrow(partial(_forecasts, last=span[1], days=days, carried=carried), FORECAST)


def _distance(a: str, b: str) -> Column:
    """Kilometres between two positions by great circle."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(f"{side}.{name}") for side in (a, b) for name in ("latitude", "longitude"))
    half = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cube(position: str, side: float) -> Column:
    """The cube of this side, in km, that holds a position on the globe."""
    lat, lon = F.radians(f"{position}.latitude"), F.radians(f"{position}.longitude")
    at = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(*[F.floor(x * EARTH_KM / side).cast("int").alias(name) for x, name in zip(at, "xyz", strict=True)])


def nearby_cases(days: DataFrame, last: dt.date, radius_km: float = 200.0) -> DataFrame:
    """New cases of the seven days up to ``last`` within ``radius_km`` of every place that has a position.

    ``days`` is :func:`~casepanel.operators.location_series.place_days`. Positions are put into small
    cubes of space, which know no poles or date line. A cube that lies within the radius of all places
    of another counts as a whole; only places of cubes at the edge are compared with each other. Places at
    one position are one point, so many of them cost no more than one.
    """
    week_ago = F.max(F.when(F.col("recordDate") <= F.lit(last - dt.timedelta(7)), F.col("confirmed")))
    highest = lambda value: F.greatest(F.coalesce(value, F.lit(0)), F.lit(0))
    places = (
        days.groupBy(*PLACE)
        .agg(
            F.max_by("position", F.when(F.col("position").isNotNull(), F.col("recordDate"))).alias("position"),
            (highest(F.max("confirmed")) - highest(week_ago)).cast("bigint").alias("new_cases"),
        )
        .where(F.col("position").isNotNull())
    )
    points = places.groupBy("position").agg(F.count("*").alias("places"), F.sum("new_cases").alias("cases"))
    points = points.withColumn("cube", _cube("position", radius_km / _CELLS))
    # A cube is known by one of its points and how far the others are from it.
    centre = points.groupBy("cube").agg(F.min("position").alias("centre"))
    cubes = (
        points.join(centre, "cube").withColumn("far", _distance("position", "centre"))
        .groupBy("cube", "centre").agg(F.max("far").alias("far"), F.sum("places").alias("places"), F.sum("cases").alias("cases"))
        .withColumn("block", _cube("centre", 1.5 * radius_km))
    )
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    blocks = F.flatten(F.flatten(F.transform(around, lambda i: F.transform(around, lambda j: F.transform(
        around, lambda k: F.struct((F.col("block.x") + i).alias("x"), (F.col("block.y") + j).alias("y"), (F.col("block.z") + k).alias("z")))))))
    these = cubes.select("cube", F.col("centre").alias("a"), F.col("far").alias("far_a"), F.explode(blocks).alias("block"))
    those = cubes.select("block", F.col("cube").alias("other"), F.col("centre").alias("b"), F.col("far").alias("far_b"), "places", "cases")
    slack = F.col("far_a") + F.col("far_b") + 1e-6
    pairs = these.join(those, "block").withColumn("km", _distance("a", "b")).where(F.col("km") - slack <= radius_km).withColumn("whole", F.col("km") + slack <= radius_km)
    inside = pairs.where("whole").groupBy("cube").agg(F.sum("places").alias("places"), F.sum("cases").alias("cases"))
    edge = (
        pairs.where("NOT whole").select("cube", "other")
        .join(points.select("cube", F.col("position").alias("a")), "cube")
        .join(points.select(F.col("cube").alias("other"), F.col("position").alias("b"), "places", "cases"), "other")
        .where(_distance("a", "b") <= radius_km)
    )
    sums = (
        points.select("cube", "position").join(inside, "cube").select("position", "places", "cases")
        .unionByName(edge.select(F.col("a").alias("position"), "places", "cases"))
        .groupBy("position").agg(F.sum("places").alias("places"), F.sum("cases").alias("cases"))
    )
    return places.join(sums, "position", "left").select(
        *PLACE, "position.latitude", "position.longitude", "new_cases",
        # A place is within its own radius.
        (F.coalesce("places", F.lit(1)) - 1).alias("neighbours"), (F.coalesce("cases", F.col("new_cases")) - F.col("new_cases")).alias("nearby_cases"),
    )
