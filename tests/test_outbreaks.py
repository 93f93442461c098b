"""Waves, forecasts and nearby cases, against plain Python over the same lines."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from casepanel.operators import location_series, outbreaks
from casepanel.plans import reports
from casepanel.plans.context import ReportContext


@pytest.fixture(scope="module")
def lines(spark, small_tables):
    kept = ReportContext(spark, small_tables).kept
    return kept.select("province_state", "country_region", "state", "country", "recordDate", "confirmed", "latitude", "longitude").collect()


@pytest.fixture(scope="module")
def cases(lines):
    """Cases of each location by each day: the highest total so far of each label, summed."""
    first, last = min(r["recordDate"] for r in lines), max(r["recordDate"] for r in lines)
    days = (last - first).days + 1
    labels = defaultdict(lambda: [0] * days)
    for r in lines:
        own, at = labels[r["province_state"], r["country_region"], r["state"], r["country"]], (r["recordDate"] - first).days
        own[at] = max(own[at], r["confirmed"] or 0)
    totals = defaultdict(lambda: [0] * days)
    for label, own in labels.items():
        highest = 0
        for at in range(days):
            highest = max(highest, own[at])
            totals[label[2:]][at] += highest
    return first, totals


def plain_waves(totals, first, least):
    x = [c - (totals[i - 7] if i >= 7 else 0) for i, c in enumerate(totals)]
    found = []
    for d, top in enumerate(x):
        after = next((y for y in x[d + 1 :] if y > top or 2 * y <= top), 0)
        before = next((y for y in x[:d][::-1] if y >= top or 2 * y <= top), 0)
        if top >= least and 2 * after <= top and 2 * before <= top:
            start = next((e + 1 for e in range(d - 1, -1, -1) if 2 * x[e] <= top), 0)
            end = next((e for e in range(d + 1, len(x)) if 2 * x[e] <= top), None)
            found.append((len(found) + 1, *(None if e is None else first + dt.timedelta(e) for e in (start, d, end)), top))
    return found


def test_waves(spark, small_tables, cases):
    first, totals = cases
    expected = {(*place, *wave) for place, own in totals.items() for wave in plain_waves(own, first, 20)}
    rows = reports.outbreak_waves(spark, small_tables).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 0


def test_waves_with_ties_and_plateaus():
    rng = random.Random(2)
    first = dt.date(2020, 1, 1)
    for _ in range(500):
        new = [rng.choice([0, 0, 1, 1, 2, 3, 4, 8]) for _ in range(rng.randrange(8, 40))]
        totals = [sum(new[: i + 1]) for i in range(len(new))]
        weekly = [c - (totals[i - 7] if i >= 7 else 0) for i, c in enumerate(totals)]
        assert [first + dt.timedelta(at) for at in outbreaks.peaks(np.array(weekly), 2)] == [w[2] for w in plain_waves(totals, first, 2)]


def test_forecast(spark, small_tables, cases):
    first, totals = cases
    rows = defaultdict(list)
    for r in reports.forecast_cases(spark, small_tables).orderBy("recordDate").collect():
        rows[r["state"], r["country"]].append(r)
    assert set(rows) == set(totals)
    off = base_off = 0
    for place, own in rows.items():
        known = totals[place]
        last = first + dt.timedelta(len(known) - 1)
        assert [r["recordDate"] for r in own] == [last + dt.timedelta(i) for i in range(-13, 15)]
        assert [r["confirmed"] for r in own] == known[-14:] + [None] * 14
        for part, at in ((own[:14], len(known) - 15), (own[14:], len(known) - 1)):
            assert [r["baseline"] for r in part] == pytest.approx([known[at] + h * (known[at] - known[at - 7]) / 7 for h in range(1, 15)])
            predicted = [known[at], *[r["predicted"] for r in part]]
            assert all(a <= b + 1e-9 for a, b in zip(predicted, predicted[1:]))
        off += sum(abs(r["predicted"] - r["confirmed"]) for r in own[:14])
        base_off += sum(abs(r["baseline"] - r["confirmed"]) for r in own[:14])
    assert off <= 1.1 * base_off


def distance(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def around(places, radius):
    """Position, new cases, neighbours and their new cases of each place, over all pairs."""
    out = {}
    for place, (position, new) in places.items():
        near = [other[1] for key, other in places.items() if key != place and distance(position, other[0]) <= radius]
        out[place] = (*position, new, len(near), sum(near))
    return out


def test_nearby_cases(spark, small_tables, lines):
    last = max(r["recordDate"] for r in lines)
    reported = defaultdict(list)
    for r in lines:
        reported[r["province_state"], r["country_region"]].append(r)
    places = {}
    for place, own in reported.items():
        usable = [
            (r["recordDate"], (r["latitude"], r["longitude"])) for r in own
            if r["latitude"] is not None and r["longitude"] is not None and abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180 and (r["latitude"], r["longitude"]) != (0, 0)
        ]
        if usable:
            latest = max(day for day, _ in usable)
            by = lambda day: max([0, *[r["confirmed"] or 0 for r in own if r["recordDate"] <= day]])
            places[place] = min(at for day, at in usable if day == latest), by(last) - by(last - dt.timedelta(7))
    for radius in (200.0, 3000.0):
        rows = reports.nearby_cases(spark, small_tables, radius).collect()
        assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == around(places, radius) and len(rows) == len(places)


def test_nearby_places_at_poles_date_line_and_one_point(spark):
    rng = random.Random(6)
    at = [(89.9, rng.uniform(-180, 180)) for _ in range(15)] + [(rng.uniform(-1, 1), s * rng.uniform(179, 180)) for s in (-1, 1) for _ in range(15)]
    at += [(50.0, 8.0)] * 20 + [(50 + rng.uniform(-3, 3), 8 + rng.uniform(-4, 4)) for _ in range(150)]
    day = dt.date(2021, 1, 9)
    rows = [(f"p{i}", None, "s", "c", day, i, lat, lon) for i, (lat, lon) in enumerate(at)]
    kept = spark.createDataFrame(rows, "province_state string, country_region string, state string, country string, recordDate date, confirmed int, latitude double, longitude double")
    found = outbreaks.nearby_cases(location_series.place_days(kept), day).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == around({(f"p{i}", None): (p, i) for i, p in enumerate(at)}, 200)


def test_no_lines_at_all(spark):
    kept = spark.createDataFrame([], "province_state string, country_region string, state string, country string, recordDate date, confirmed int, latitude double, longitude double")
    days = location_series.place_days(kept)
    span = location_series.reporting_span(days)
    series = location_series.case_series(days, span[0])
    assert outbreaks.outbreak_waves(series, span).count() == outbreaks.forecast_cases(series, span).count() == outbreaks.nearby_cases(days, span[1]).count() == 0
