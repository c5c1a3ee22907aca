"""Report jobs compared with pandas computations over the same small tables."""

import math
import os
import time
from datetime import timedelta

import pandas as pd
import pytest

import model
from conftest import data_dir
from deckwatch.plans import batch

os.environ["TZ"] = "UTC"
time.tzset()


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    d = data_dir(request.param)
    good, _ = model.decode(d)
    good["tsd"] = pd.to_datetime(good["ts"])
    cat = model.load(d, "sensor_catalog")
    rules = model.load(d, "alarm_rules")
    alarms = model.threshold_alarms(good, rules)
    acks = model.load(d, "alarm_acks")
    return {"dir": d, "good": good, "cat": cat, "rules": rules, "alarms": alarms, "acks": acks}


def test_stale_and_busiest(spark, case):
    g = case["good"]
    ref = g.broker_ts.max()
    dev = g[g.sensor_id.notna()]
    last = dev.sort_values(["broker_ts", "msg_id"]).groupby("sensor_id").tail(1)
    exp = {r.sensor_id: r.sensor_type for r in last.itertuples()
           if (ref - r.broker_ts).total_seconds() > 900}
    got = {r["sensor_id"]: r["sensor_type"] for r in rows(batch.stale_sensors(spark, case["dir"]))}
    assert got == exp
    counts = dev.groupby("sensor_id").size().reset_index(name="n")
    counts = counts.sort_values(["n", "sensor_id"], ascending=[False, True]).head(10)
    busy = sorted(rows(batch.busiest_sensors(spark, case["dir"])), key=lambda r: r["rank"])
    assert [(r["sensor_id"], r["readings"]) for r in busy] == list(zip(counts.sensor_id, counts.n))
    assert math.isclose(busy[0]["share"], counts.n.iloc[0] / len(dev))


def test_ingest_lag_and_anomalies(spark, case):
    g = case["good"].copy()
    g["hour"] = g.broker_ts.dt.floor("h")
    got = {(r["sensor_type"], r["hour_start"]): r for r in rows(batch.ingest_lag_stats(spark,
                                                                                        case["dir"]))}
    for (t, h), grp in g.groupby(["sensor_type", "hour"], dropna=False):
        r = got[(None if pd.isna(t) else t, h)]
        assert r["readings"] == len(grp) and r["untimed"] == int(grp.tsd.isna().sum())
        lags = (grp.broker_ts - grp.tsd).dt.total_seconds().dropna()
        if len(lags):
            assert math.isclose(r["max_lag_s"], lags.max(), abs_tol=1e-6)
    assert len(got) == g.groupby(["sensor_type", "hour"], dropna=False).ngroups
    anomalies = {r["msg_id"]: r["problem"] for r in rows(batch.timestamp_anomalies(spark,
                                                                                   case["dir"]))}
    exp = {}
    for r in g.itertuples():
        if pd.isna(r.tsd):
            exp[r.msg_id] = "missing"
        elif r.tsd > r.broker_ts:
            exp[r.msg_id] = "ahead"
    assert anomalies == exp


def test_known_unknown_and_silent(spark, case):
    g, cat = case["good"], set(case["cat"].sensor_type)
    known = {r["msg_id"] for r in rows(batch.known_sensor_readings(spark, case["dir"]))}
    assert known == set(g[g.sensor_type.isin(cat)].msg_id)
    unknown = {r["sensor_type"]: r["readings"]
               for r in rows(batch.unknown_sensor_types(spark, case["dir"]))}
    u = g[~g.sensor_type.isin(cat)]
    assert unknown == {(None if pd.isna(k) else k): v
                       for k, v in u.groupby("sensor_type", dropna=False).size().items()}
    silent = {(r["sensor_type"], r["minute_start"]) for r in rows(batch.silent_minutes(spark,
                                                                                       case["dir"]))}
    exp = set()
    kn = g[g.sensor_type.isin(cat) & g.tsd.notna()]
    for t, grp in kn.groupby("sensor_type"):
        mins = set(grp.tsd.dt.floor("min"))
        m, hi = min(mins), max(mins)
        while m <= hi:
            if m not in mins:
                exp.add((t, m.to_pydatetime()))
            m += timedelta(minutes=1)
    assert silent == exp


def test_alarm_bookkeeping(spark, case):
    alarms, acks = case["alarms"], case["acks"]
    acked = set(acks.alarm_id)
    alarms = alarms.assign(ack=alarms.alarm_id.isin(acked))
    backlog = {r["sensor_type"]: (r["critical"], r["warning"])
               for r in rows(batch.unacked_alarm_backlog(spark, case["dir"]))}
    open_ = alarms[~alarms.ack]
    assert backlog == {t: (int((grp.severity == "critical").sum()),
                           int((grp.severity == "warning").sum()))
                       for t, grp in open_.groupby("sensor_type")}
    by_minute = rows(batch.alarm_counts_by_minute(spark, case["dir"]))
    timed = alarms[alarms.ts.notna()]
    assert sum(r["alarms"] for r in by_minute) == len(timed)
    assert sum(r["acknowledged"] for r in by_minute) == int(timed.ack.sum())
    lat = {(r["sensor_type"], r["severity"]): r for r in rows(batch.alarm_ack_latency(spark,
                                                                                      case["dir"]))}
    first = acks.groupby("alarm_id").acked_ts.min()
    for (t, s), grp in alarms.groupby(["sensor_type", "severity"]):
        r = lat[(t, s)]
        assert r["alarms"] == len(grp) and r["unacknowledged"] == int((~grp.ack).sum())
        done = grp[grp.ack]
        if len(done):
            secs = [(first[a] - b).total_seconds() for a, b in zip(done.alarm_id, done.broker_ts)]
            assert math.isclose(r["max_latency_s"], max(secs), abs_tol=1e-6)
        else:
            assert r["avg_latency_s"] is None
    top = sorted(rows(batch.top_alarming_sensors(spark, case["dir"])), key=lambda r: r["rank"])
    dev = alarms[alarms.sensor_id.notna()].groupby("sensor_id").size().reset_index(name="n")
    dev = dev.sort_values(["n", "sensor_id"], ascending=[False, True]).head(20)
    assert [(r["sensor_id"], r["alarms"]) for r in top] == list(zip(dev.sensor_id, dev.n))
    recent = sorted(rows(batch.recent_alarms(spark, case["dir"])), key=lambda r: r["pos"])
    exp = alarms.sort_values(["broker_ts", "alarm_id"], ascending=False).head(10)
    assert [r["alarm_id"] for r in recent] == list(exp.alarm_id)
    orphans = {r["alarm_id"]: (r["kind"], r["ack_rows"]) for r in rows(batch.orphan_acks(
        spark, case["dir"]))}
    msg_ids = set(model.load(case["dir"], "sensor_messages").msg_id)
    exp_o = {}
    for a, grp in acks.groupby("alarm_id"):
        if a not in set(alarms.alarm_id):
            exp_o[a] = ("not_alarm" if a in msg_ids else "unknown_id", len(grp))
    assert orphans == exp_o


def test_device_views(spark, case):
    g = case["good"]
    cand = g[g.sensor_id.notna() & g.tsd.notna() & g.value.apply(model.is_num)]
    last = cand.sort_values(["tsd", "msg_id"]).groupby("sensor_id").tail(1)
    got = {r["sensor_id"]: r["msg_id"] for r in rows(batch.sensor_latest_values(spark,
                                                                                case["dir"]))}
    assert got == dict(zip(last.sensor_id, last.msg_id))
    tail = rows(batch.sensor_series_tail(spark, case["dir"]))
    timed = g[g.sensor_id.notna() & g.tsd.notna()].sort_values(["tsd", "msg_id"],
                                                               ascending=False)
    exp = {(s, i + 1): m for s, grp in timed.groupby("sensor_id")
           for i, m in enumerate(grp.msg_id.head(20))}
    assert {(r["sensor_id"], r["pos"]): r["msg_id"] for r in tail} == exp


def test_location_and_daily(spark, case):
    g = case["good"]
    timed = g[g.tsd.notna()].assign(hour=lambda x: x.tsd.dt.floor("h"))
    got = rows(batch.location_window_stats(spark, case["dir"]))
    assert len(got) == timed.groupby(["parking_lot", "floor", "sensor_type", "hour"],
                                     dropna=False).ngroups
    assert sum(r["readings"] for r in got) == len(timed)
    daily = {(r["day"], r["sensor_type"]): r for r in rows(batch.daily_type_summary(spark,
                                                                                     case["dir"]))}
    cat = set(case["cat"].sensor_type)
    kn = timed[timed.sensor_type.isin(cat)]
    al = case["alarms"]
    al = al[al.ts.notna()].assign(day=lambda x: pd.to_datetime(x.ts).dt.date)
    for (day, t), grp in kn.groupby([kn.tsd.dt.date, "sensor_type"]):
        r = daily[(day, t)]
        assert r["readings"] == len(grp)
        assert r["null_values"] == int((~grp.value.apply(model.is_num)).sum())
        mine = al[(al.day == day) & (al.sensor_type == t)]
        assert r["critical"] == int((mine.severity == "critical").sum())
    assert len(daily) == kn.groupby([kn.tsd.dt.date, "sensor_type"]).ngroups


def test_health_report(spark, case):
    g = case["good"]
    dev = g[g.sensor_id.notna()]
    got = {r["sensor_id"]: r for r in rows(batch.sensor_health_report(spark, case["dir"]))}
    assert set(got) == set(dev.sensor_id)
    cat = set(case["cat"].sensor_type)
    al = case["alarms"]
    for s, grp in dev.groupby("sensor_id"):
        r = got[s]
        assert r["readings"] == len(grp) and r["untimed"] == int(grp.tsd.isna().sum())
        assert r["unknown_type"] == int((~grp.sensor_type.isin(cat)).sum())
        assert r["alarms"] == int((al.sensor_id == s).sum())
        assert r["last_seen"] == grp.broker_ts.max()


def test_feed_rows_and_labels(spark, case):
    g = case["good"]
    units = dict(zip(case["cat"].sensor_type, case["cat"].unit))
    sev = dict(zip(case["alarms"].alarm_id, case["alarms"].severity))
    got = {r["msg_id"]: r for r in rows(batch.event_feed_rows(spark, case["dir"]))}
    assert set(got) == set(g.msg_id)
    for r in g.itertuples():
        f = got[r.msg_id]
        exp_t = None if pd.isna(r.tsd) else r.tsd.strftime("%Y-%m-%d %H:%M:%S")
        assert f["time_label"] == exp_t
        if model.is_num(r.value):
            num = f"{r.value:.2f}"
            exp_v = num if r.sensor_type not in units else f"{num} {units[r.sensor_type]}"
        else:
            exp_v = None
        assert f["value_label"] == exp_v
        parts = (r.parking_lot, r.floor, r.section)
        exp_l = None if any(p is None for p in parts) else \
            f"{parts[0]}, Floor {parts[1]}, Section {parts[2]}"
        assert f["location_label"] == exp_l
        assert f["severity_label"] == (sev[r.msg_id].upper() if r.msg_id in sev else None)


def test_duplicate_deliveries(spark, case):
    raw = model.load(case["dir"], "sensor_messages")
    raw = raw[raw.value.apply(lambda v: isinstance(v, (bytes, bytearray)) and len(v) > 0)]
    raw = raw.assign(key=raw.value.apply(bytes))
    exp = {}
    for _, grp in raw.groupby("key"):
        if len(grp) > 1:
            first = grp.sort_values(["broker_ts", "msg_id"]).iloc[0]
            exp[first.msg_id] = (grp.msg_id.nunique(), len(grp))
    got = {r["first_msg_id"]: (r["deliveries"], r["landed_rows"])
           for r in rows(batch.duplicate_deliveries(spark, case["dir"]))}
    assert got == exp


def test_approximations_within_bounds(spark, case):
    g = case["good"]
    dev = g[g.sensor_id.notna() & g.tsd.notna()]
    exact = dev.groupby(dev.tsd.dt.floor("h")).sensor_id.nunique()
    got = {r["hour_start"]: r["est_sensors"] for r in rows(batch.approx_active_sensors(
        spark, case["dir"]))}
    assert set(got) == set(exact.index.to_pydatetime())
    for h, n in exact.items():
        assert abs(got[h.to_pydatetime()] - n) <= max(1, 0.05 * n)
    cat = set(case["cat"].sensor_type)
    kn = g[g.sensor_type.isin(cat) & g.tsd.notna() & g.value.apply(model.is_num)]
    q = {(r["sensor_type"], r["hour_start"]): r for r in rows(batch.approx_value_quantiles(
        spark, case["dir"]))}
    assert len(q) == kn.groupby(["sensor_type", kn.tsd.dt.floor("h")]).ngroups
    for (t, h), grp in kn.groupby(["sensor_type", kn.tsd.dt.floor("h")]):
        r = q[(t, h.to_pydatetime())]
        vals = sorted(grp.value.astype(float))
        n = len(vals)
        assert r["n"] == n
        for name, frac in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            target = math.ceil(frac * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_occupancy_by_location(spark, case):
    g = case["good"]
    occ = g[(g.sensor_type == "occupancy") & g.sensor_id.notna() & g.tsd.notna()
            & g.value.apply(model.is_num) & g.parking_lot.notna() & g.floor.notna()]
    last = occ.sort_values(["tsd", "msg_id"]).groupby("sensor_id").tail(1)
    exp = {(lot, fl): (len(grp), max(grp.value))
           for (lot, fl), grp in last.groupby(["parking_lot", "floor"])}
    got = {(r["parking_lot"], r["floor"]): (r["devices"], r["max_occupancy"])
           for r in rows(batch.occupancy_by_location(spark, case["dir"]))}
    assert got == exp


def test_sensor_uptime(spark, case):
    g = case["good"]
    dev = g[g.sensor_id.notna() & g.tsd.notna()]
    dev = dev.assign(day=dev.tsd.dt.date, minute=dev.tsd.dt.floor("min"))
    exp = {}
    for (s, d), grp in dev.groupby(["sensor_id", "day"]):
        mins = set(grp.minute)
        span = int((max(mins) - min(mins)).total_seconds() // 60) + 1
        exp[(s, d)] = (len(mins), span)
    got = {(r["sensor_id"], r["day"]): (r["active_minutes"], r["span_minutes"])
           for r in rows(batch.sensor_uptime(spark, case["dir"]))}
    assert got == exp
