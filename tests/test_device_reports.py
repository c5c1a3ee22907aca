"""Anomalies, incidents, outages and threshold reports against row-by-row models."""

import math
import statistics
import tempfile
from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from deckwatch.operators import anomalies, forecast, outages
from deckwatch.operators.intervals import with_island
from deckwatch.plans import batch, jobs
from deckwatch.session import materialize
from deckwatch.sources import tables as src

TABLES = ["sf0.001", "odd"]


class Recorded:
    """Decoded readings of one set of tables, in Spark and as plain rows."""

    def __init__(self, spark, name):
        self.dir = data_dir(name)
        self.readings = materialize(batch.decode_readings(spark, self.dir))
        self.rows = self.readings.collect()
        self.rules = {r.sensor_type: r for r in src.rules(spark, self.dir).collect()}
        self.catalog = {r.sensor_type: r for r in src.catalog(spark, self.dir).collect()}
        self.episodes = batch.alarm_episodes(spark, self.dir).collect()
        self.by_id = {r.msg_id: r for r in self.rows}
        self.devices = defaultdict(list)
        for r in sorted((r for r in self.rows if r.sensor_id is not None and r.ts), key=lambda r: (r.ts, r.msg_id)):
            self.devices[r.sensor_id].append(r)

    def run(self, episode):
        """The episode's readings, and whether the device sent any later."""
        series = self.devices[episode.sensor_id]
        first = next(i for i, r in enumerate(series) if r.msg_id == episode.start_msg_id)
        return series[first:first + episode.readings], first + episode.readings < len(series)


@pytest.fixture(scope="module", params=TABLES)
def recorded(spark, request):
    return Recorded(spark, request.param)


def number(value):
    return value is not None and not math.isnan(value)


def test_anomalies(spark, recorded):
    expected = {}
    series = defaultdict(list)
    for rows in recorded.devices.values():
        for r in rows:
            if r.sensor_type in recorded.catalog and number(r.value):
                series[r.sensor_id, r.sensor_type].append(r)
    for rows in series.values():
        times = [r.ts for r in rows]
        for r in rows:
            low, high = bisect_left(times, r.ts - timedelta(hours=1)), bisect_left(times, r.ts)
            before = [x.value for x in rows[low:high]]
            if len(before) >= 10 and len(set(before)) > 1:
                mean, deviation = statistics.fmean(before), statistics.stdev(before)
                if abs(r.value - mean) / deviation > 3:
                    expected[r.msg_id] = (len(before), mean, deviation)
    found = {r.msg_id: (r.n, r.mean, r.stddev) for r in batch.sensor_anomalies(spark, recorded.dir).collect()}
    assert found.keys() == expected.keys()
    for key, (n, *values) in expected.items():
        assert found[key][0] == n and found[key][1:] == pytest.approx(values, rel=1e-9)


def test_one_busy_device_with_extremes_and_equal_values(spark):
    """Made-up readings: one device, many at the same time, huge values, then a constant."""
    start = datetime(2026, 3, 2)
    values = [(i // 3 * 20, 1e15 if i == 500 else float(i * 7919 % 101)) for i in range(3000)]
    values += [(40_000 + i * 20, 0.1) for i in range(600)]
    rows = [(i, "busy", "co2", start + timedelta(seconds=at), value) for i, (at, value) in enumerate(values)]
    rows.append((5000, "busy", "co2", rows[-1][3] + timedelta(seconds=1), 5.0))
    df = spark.createDataFrame(rows, "msg_id long, sensor_id string, sensor_type string, ts timestamp, value double")
    expected = {}
    for i, *_, ts, value in rows:
        before = [v for *_, t, v in rows if ts - timedelta(hours=1) <= t < ts]
        if len(before) >= 10 and len(set(before)) > 1 and \
                abs(value - statistics.fmean(before)) > statistics.stdev(before):
            expected[i] = (len(before), statistics.fmean(before), statistics.stdev(before))
    found = {r.msg_id: (r.n, r.mean, r.stddev) for r in
             anomalies.sensor_anomalies(df.repartition(5), limit=1).collect()}
    assert found.keys() == expected.keys() and 5000 not in found
    assert all(found[i] == pytest.approx(expected[i], rel=1e-9) for i in expected)


def test_incidents(spark, recorded):
    places = defaultdict(list)
    for e in recorded.episodes:
        r = recorded.by_id[e.start_msg_id]
        places[r.parking_lot, r.floor, r.section].append(e)
    expected = []
    for place, episodes in places.items():
        group, end = [], None
        for e in [*sorted(episodes, key=lambda e: e.start_ts), None]:
            if group and (e is None or e.start_ts > end):
                expected.append((*place, group[0].start_ts, end, len(group), len({g.sensor_id for g in group}),
                                 sum(g.readings for g in group), sorted({g.sensor_type for g in group}),
                                 min(g.peak_severity for g in group)))
                group, end = [], None
            if e is not None:
                group.append(e)
                end = max(end or e.end_ts, e.end_ts)
    found = [tuple(r) for r in batch.alarm_incidents(spark, recorded.dir).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("chunk_s", [5, 3600])
def test_islands_do_not_depend_on_chunks(spark, chunk_s):
    spans = [(None, 0, 3), (None, 3, 4), (None, 5, 50), (None, 7, 8), (None, 49, 60), ("a", 0, 1), ("a", 2, 2),
             ("a", 2, 9), ("a", 30, 31), (None, 62, 62)]
    at = [(k, datetime.fromtimestamp(a), datetime.fromtimestamp(b)) for k, a, b in spans]
    rows = spark.createDataFrame(at, "k string, a timestamp, b timestamp")
    found = with_island(rows, ["k"], "a", "b", chunk_s=chunk_s).groupBy("k", "island").count().collect()
    assert Counter((r.k, r["count"]) for r in found) == Counter(
        [(None, 2), (None, 3), (None, 1), ("a", 1), ("a", 2), ("a", 1)])


def test_outages(spark, recorded):
    limit, arrivals = timedelta(minutes=15), defaultdict(list)
    now = max(r.broker_ts for r in recorded.rows)
    for r in recorded.rows:
        if r.sensor_id is not None:
            arrivals[r.sensor_id].append(r.broker_ts)
    expected = set()
    for device, times in arrivals.items():
        times.sort()
        for a, b in zip(times, [*times[1:], None]):
            if (b or now) - a > limit:
                expected.add((device, a, b, ((b or now) - a).total_seconds()))
    found = outages.device_outages(recorded.readings)
    assert {tuple(r) for r in found.collect()} == expected
    still = {(r.sensor_id, r.last_seen, r.silent_s) for r in batch.stale_sensors(spark, recorded.dir).collect()}
    assert {(d, a, s) for d, a, b, s in expected if b is None} == still
    # Batches in any order lead to the same outages.
    parts = [recorded.readings.where(F.pmod(F.hash("msg_id"), F.lit(3)) == i) for i in (2, 0, 1)]
    stretches = None
    for part in parts:
        stretches = materialize(outages.arrival_stretches(part, stored=stretches))
    assert {tuple(r) for r in outages.outages_between(stretches).collect()} == expected


def test_threshold_backtest(spark, recorded):
    expected = {}
    for name, rule in recorded.rules.items():
        entry = recorded.catalog.get(name)
        if entry is None:
            continue
        for step in range(21):
            threshold = entry.min_value + (step * (entry.max_value - entry.min_value)) / 20

            def breach(r):
                return number(r.value) and (r.value - threshold) * rule.direction >= 0
            rows = [r for r in recorded.rows if r.sensor_type == name]
            opened = 0
            for series in recorded.devices.values():
                flags = [breach(r) for r in series if r.sensor_type == name]
                opened += sum(b and not a for a, b in zip([False, *flags], flags))
            hit = [r for r in rows if breach(r)]
            expected[name, step] = (threshold, len(hit), len({r.sensor_id for r in hit} - {None}), opened)
    found = {(r.sensor_type, r.step): (r.threshold, r.breaching, r.devices, r.openings)
             for r in batch.alarm_threshold_backtest(spark, recorded.dir).collect()}
    assert found == expected


def test_escalations_and_repeat_runs(spark, scratch, recorded):
    acks, now = {}, max(r.broker_ts for r in recorded.rows)
    for a in src.acks(spark, recorded.dir).collect():
        acks[a.alarm_id] = min(acks.get(a.alarm_id, a.acked_ts), a.acked_ts)
    expected = set()
    for e in recorded.episodes:
        if e.peak_severity == "critical":
            run, _ = recorded.run(e)
            rule = recorded.rules
            first = next(r for r in run if (r.value - rule[r.sensor_type].critical) * rule[r.sensor_type].direction >= 0)
            due = first.broker_ts + timedelta(minutes=15)
            acked = min((acks[r.msg_id] for r in run if r.msg_id in acks), default=None)
            if due <= now and (acked is None or acked > due):
                expected.add((e.sensor_id, e.start_msg_id, e.sensor_type, first.msg_id, first.parking_lot,
                              first.floor, first.section, due, acked))
    path = tempfile.mkdtemp(dir=scratch) + "/outbox"
    for _ in range(2):
        found = [tuple(r) for r in jobs.alarm_escalations(spark, recorded.dir, path).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_flapping(spark, recorded):
    hours = defaultdict(list)
    for e in recorded.episodes:
        if recorded.run(e)[1]:
            hour = e.start_ts.replace(minute=0, second=0, microsecond=0)
            excess = abs(e.worst_value - recorded.rules[e.sensor_type].warning)
            hours[e.sensor_id, e.sensor_type, hour].append(excess)
    groups = defaultdict(dict)
    for (device, kind, hour), flaps in hours.items():
        if len(flaps) > 1:
            groups[device, kind][hour] = flaps
    expected = {}
    for key, found in groups.items():
        peak = min(found, key=lambda hour: (-len(found[hour]), hour))
        every = [x for flaps in found.values() for x in flaps]
        expected[key] = (len(found), len(every), peak, len(found[peak]), pytest.approx(statistics.median(every)))
    assert {(r.sensor_id, r.sensor_type): (r.flapping_hours, r.flaps, r.peak_hour, r.peak_flaps, r.median_excess)
            for r in batch.alarm_flapping(spark, recorded.dir, most=1).collect()} == expected


def test_forecast_beats_repeating_and_ignores_later_readings(spark, recorded):
    split = datetime(2026, 3, 3)
    catalog = src.catalog(spark, recorded.dir)
    known = recorded.readings.join(catalog.select("sensor_type"), "sensor_type", "left_semi")
    means = {(r.parking_lot, r.sensor_type, r.hour_start): r.actual
             for r in forecast.hourly_means(known, catalog).collect()}
    found = {tuple(r)[:3]: r for r in forecast.next_hour_forecast(known, catalog, split).collect()}
    earlier = {key: max((h for lot, kind, h in means if (lot, kind) == key[:2] and h < key[2]), default=None)
               for key in means if key[2] >= split}
    assert found.keys() == {key for key, hour in earlier.items() if hour}
    errors = [0.0, 0.0]
    for key, r in found.items():
        entry = recorded.catalog[key[1]]
        assert r.actual == means[key] and entry.min_value <= r.forecast <= entry.max_value
        for i, guess in enumerate((r.forecast, means[(*key[:2], earlier[key])])):
            errors[i] += abs(guess - r.actual) / (entry.max_value - entry.min_value)
    assert errors[0] <= 1.1 * errors[1]
    cut = split + timedelta(hours=12)
    later = (F.col("ts") >= F.lit(cut)) & F.col("value").between(F.col("min_value"), F.col("max_value"))
    changed = known.join(catalog.select("sensor_type", "min_value", "max_value"), "sensor_type").withColumn(
        "value", F.when(later, F.col("max_value")).otherwise(F.col("value"))).select(*known.columns)
    again = {tuple(r)[:3]: r.forecast for r in forecast.next_hour_forecast(changed, catalog, split).collect()}
    assert all(again[key] == r.forecast for key, r in found.items() if key[2] <= cut)


def test_anomalies_handle_arrays_by_block_only(spark):
    rows = spark.range(50).selectExpr("id AS msg_id", "'s' AS sensor_id", "'t' AS sensor_type",
                                      "timestamp_seconds(id * 60) AS ts", "double(id % 7) AS value")
    plan = anomalies.sensor_anomalies(rows)._jdf.queryExecution().optimizedPlan().toString()
    arrays = [line for line in plan.splitlines() if "lambdafunction" in line]
    assert arrays and not any("msg_id" in line for line in arrays)
