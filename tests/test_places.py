"""Alarm context, floor utilisation and device drift against row-by-row models."""

import math
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from conftest import data_dir
from deckwatch.operators import context, drift, utilisation
from deckwatch.plans import batch
from deckwatch.session import materialize
from deckwatch.sources import tables as src

HOUR = timedelta(hours=1)


class Recorded:
    def __init__(self, spark, name):
        self.dir = data_dir(name)
        self.readings = materialize(batch.decode_readings(spark, self.dir))
        self.rows = sorted((r for r in self.readings.collect() if r.ts), key=lambda r: (r.ts, r.msg_id))
        self.catalog_rows, self.rules = src.catalog(spark, self.dir), src.rules(spark, self.dir)
        self.catalog = {r.sensor_type: r for r in self.catalog_rows.collect()}
        self.alarms = {r.alarm_id: r.severity for r in batch.threshold_alarms(spark, self.dir).collect()}

    def in_range(self, r):
        entry = self.catalog.get(r.sensor_type)
        return entry is not None and r.value is not None and entry.min_value <= r.value <= entry.max_value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def recorded(spark, request):
    return Recorded(spark, request.param)


def hour_of(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


@pytest.mark.parametrize("chunk_s", [60, 86_400])
def test_alarm_context(recorded, chunk_s):
    expected, latest, waiting = {}, defaultdict(dict), []

    def settle():
        for a in waiting:
            for kind, r in latest[a.parking_lot, a.floor].items():
                if kind != a.sensor_type:
                    expected[a.msg_id, kind] = (r.msg_id, r.ts, r.value, recorded.alarms.get(r.msg_id),
                                                (a.ts - r.ts).total_seconds())
        waiting.clear()
    for r in recorded.rows:
        if r.parking_lot is None or r.floor is None:
            continue
        if waiting and waiting[0].ts < r.ts:
            settle()
        if r.sensor_type in recorded.catalog and r.value is not None and not math.isnan(r.value):
            latest[r.parking_lot, r.floor][r.sensor_type] = r
        if r.msg_id in recorded.alarms:
            waiting.append(r)
    settle()
    found = context.alarm_context(recorded.readings, recorded.catalog_rows, recorded.rules, chunk_s).collect()
    assert len(found) == len(expected) > 0
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected


def utilisation_model(rows):
    """Mean, peak and devices per place and hour, by looking at every moment."""
    stretches = defaultdict(list)
    devices = defaultdict(list)
    for r in rows:
        devices[r.sensor_id].append(r)
    for series in devices.values():
        for a, b in zip(series, series[1:]):
            begin = a.ts
            while begin < b.ts:
                end = min(b.ts, hour_of(begin) + HOUR)
                stretches[a.parking_lot, a.floor, hour_of(begin)].append((begin, end, a.value, a.sensor_id))
                begin = end
    expected = {}
    for key, found in stretches.items():
        seconds = sum((b - a).total_seconds() for a, b, *_ in found)
        mean = sum((b - a).total_seconds() * v for a, b, v, _ in found) / seconds
        peak = max(statistics.fmean(v for a, b, v, _ in found if a <= at < b) for at in {a for a, *_ in found}
                   | {b for _, b, *_ in found} if any(a <= at < b for a, b, *_ in found))
        expected[key] = (pytest.approx(mean, abs=1e-12), pytest.approx(peak, abs=1e-12), len({s for *_, s in found}))
    return expected


@pytest.mark.parametrize("slot_s", [60, 3600])
def test_utilisation(recorded, slot_s):
    rows = [r for r in recorded.rows if r.sensor_type == "occupancy" and r.sensor_id is not None and recorded.in_range(r)]
    found = utilisation.occupancy_utilisation(recorded.readings, recorded.catalog_rows, slot_s).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == utilisation_model(rows)
    assert len(found) > 0 and all(r.avg_taken <= r.peak_taken for r in found)


def test_repeating_a_reading_changes_no_utilisation(spark, recorded):
    """Made-up readings: three devices that always report 0.1, then one more report between two others."""
    at = datetime(2026, 3, 2, 10)
    rows = [(i, f"s{i % 3}", "occupancy", at + timedelta(minutes=7 * i), 0.1, "A", None) for i in range(30)]
    schema = ("msg_id long, sensor_id string, sensor_type string, ts timestamp, value double, parking_lot string, "
              "floor string")
    more = [*rows, (99, "s0", "occupancy", at + timedelta(minutes=5), 0.1, "A", None)]
    first, second = ({tuple(r) for r in utilisation.occupancy_utilisation(
        spark.createDataFrame(x, schema), recorded.catalog_rows).collect()} for x in (rows, more))
    assert first == second and {r[3:5] for r in first} == {(0.1, 0.1)}


@pytest.mark.parametrize("buckets", [1, 1000])
def test_drift(recorded, buckets):
    values = defaultdict(list)
    for r in recorded.rows:
        if r.sensor_id is not None and r.parking_lot is not None and recorded.in_range(r):
            values[r.sensor_type, r.parking_lot, hour_of(r.ts), r.sensor_id].append(r.value)
    groups = defaultdict(dict)
    for (*group, device), found in values.items():
        groups[tuple(group)][device] = statistics.fmean(found)
    gaps = defaultdict(list)
    for (kind, _, hour), means in groups.items():
        entry = recorded.catalog[kind]
        for device, mean in means.items():
            others = [m for d, m in means.items() if d != device]
            if others:
                gap = (mean - statistics.median(others)) / (entry.max_value - entry.min_value)
                gaps[device, kind].append((hour.timestamp() / 86_400, gap))
    expected = {}
    for key, found in gaps.items():
        if len({day for day, _ in found}) > 1:
            expected[key] = (len(found), pytest.approx(statistics.median(g for _, g in found), abs=1e-9),
                             pytest.approx(statistics.linear_regression(*zip(*found)).slope, abs=1e-6))
    known = recorded.readings.join(recorded.catalog_rows.select("sensor_type"), "sensor_type", "left_semi")
    found = {tuple(r) for r in drift.sensor_drift(known, recorded.catalog_rows, buckets).collect()}
    assert {r[:2]: r[2:] for r in found} == expected and expected
    again = drift.sensor_drift(known.repartition(7, "value"), recorded.catalog_rows, buckets).collect()
    assert {tuple(r) for r in again} == found
