"""Batch jobs compared with the brute-force pandas model on whole small tables.

Runs on sf0.001 and on ``odd`` (nulls, repeated rows, repeated keys).
"""

import math
import os
import time

import pandas as pd
import pytest

import model
from conftest import data_dir
from deckwatch.plans import batch

os.environ["TZ"] = "UTC"
time.tzset()

DIRS = ["sf0.001", "odd"]


def rows(df):
    return [r.asDict() for r in df.collect()]


def same_float(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))


@pytest.fixture(scope="module", params=DIRS)
def case(request):
    d = data_dir(request.param)
    good, bad = model.decode(d)
    return {"dir": d, "good": good, "bad": bad, "rules": model.load(d, "alarm_rules"),
            "catalog": model.load(d, "sensor_catalog")}


def test_decode_matches_model(spark, case):
    got = {r["msg_id"]: r for r in rows(batch.decode_readings(spark, case["dir"]))}
    exp = {r["msg_id"]: r for r in case["good"].to_dict("records")}
    assert set(got) == set(exp)
    for mid, e in exp.items():
        g = got[mid]
        for c in ["sensor_id", "sensor_type", "parking_lot", "floor", "section", "unit",
                  "description"]:
            assert g[c] == e[c], (mid, c)
        ev, gv = e["value"], g["value"]
        if ev is None:
            assert gv is None, mid
        elif math.isnan(ev):
            assert gv is not None and math.isnan(gv), mid
        else:
            assert gv == ev, (mid, gv, ev)
        assert g["ts"] == e["ts"], mid


def test_rejects_match_model(spark, case):
    got = {r["msg_id"]: r for r in rows(batch.rejected_messages(spark, case["dir"]))}
    exp = {r["msg_id"]: r for r in case["bad"].to_dict("records")}
    assert {k: v["reason"] for k, v in got.items()} == {k: v["reason"] for k, v in exp.items()}
    for k, e in exp.items():
        assert got[k]["payload"] == e["payload"]


def test_minute_window_stats(spark, case):
    exp = model.minute_stats(case["good"])
    got = rows(batch.minute_window_stats(spark, case["dir"]))
    assert len(got) == len(exp)
    for g in got:
        n, avg, lo, hi = exp[(g["sensor_type"], g["window_start"])]
        assert same_float(g["avg_value"], avg) and g["min_value"] == lo and g["max_value"] == hi
        if lo is not None:
            tol = 1e-9 * max(1.0, abs(lo), abs(hi))
            assert lo - tol <= g["avg_value"] <= hi + tol


def test_window_stats_by_length(spark, case):
    exp = model.minute_stats(case["good"], 900)
    got = rows(batch.window_stats_by_length(spark, case["dir"]))
    assert len(got) == len(exp)
    for g in got:
        n, avg, lo, hi = exp[(g["sensor_type"], g["window_start"])]
        assert g["readings"] == n and same_float(g["avg_value"], avg)


def test_sensor_window_stats(spark, case):
    good = case["good"][case["good"].sensor_id.notna()]
    exp = model.minute_stats(good, 300, keys=("sensor_id",))
    got = rows(batch.sensor_window_stats(spark, case["dir"]))
    assert len(got) == len(exp)
    for g in got:
        n, avg, lo, hi = exp[(g["sensor_id"], g["sensor_type"], g["window_start"])]
        assert g["readings"] == n and g["max_value"] == hi


def test_threshold_alarms(spark, case):
    exp = model.threshold_alarms(case["good"], case["rules"])
    got = rows(batch.threshold_alarms(spark, case["dir"]))
    assert {(r["alarm_id"], r["severity"], r["message"]) for r in got} == \
        {(r["alarm_id"], r["severity"], r["message"]) for r in exp.to_dict("records")}


def test_proximity_alerts(spark, case):
    g = case["good"]
    exp = {}
    for r in g.to_dict("records"):
        if (r["sensor_type"] == "distance" and model.is_num(r["value"]) and r["value"] < 50
                and all(r[c] is not None for c in ("parking_lot", "floor", "section"))):
            exp[r["msg_id"]] = (f"CRITICAL ALERT: Distance to next car is {r['value']:.2f}cm at "
                                f"{r['parking_lot']}, Floor {r['floor']}, "
                                f"Section {r['section']}")
    got = {r["event_id"]: r["message"] for r in rows(batch.proximity_alerts(spark, case["dir"]))}
    assert got == exp


def test_late_readings(spark, case):
    exp = model.late_readings(case["good"])
    got = {r["msg_id"]: r["watermark"] for r in rows(batch.late_readings(spark, case["dir"]))}
    assert got == exp


def test_step_violations(spark, case):
    cat = set(case["catalog"].sensor_type)
    known = case["good"][case["good"].sensor_type.isin(cat)]
    exp = model.step_violations(known, case["catalog"])
    got = {r["msg_id"]: (r["prev_msg_id"], r["prev_value"])
           for r in rows(batch.step_violations(spark, case["dir"]))}
    assert got == exp


def test_alarm_episodes(spark, case):
    exp = model.episodes(case["good"], case["rules"])
    got = {(r["sensor_id"], r["start_msg_id"]): r
           for r in rows(batch.alarm_episodes(spark, case["dir"]))}
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        assert g["readings"] == e["readings"] and g["end_ts"] == e["end_ts"]
        assert g["peak_severity"] == ("critical" if e["crit"] else "warning")
        worst = min(e["vals"]) if e["dir"] < 0 else max(e["vals"])
        assert g["worst_value"] == worst


def test_acknowledged_and_active_counts(spark, case):
    alarms = model.threshold_alarms(case["good"], case["rules"])
    acks = model.load(case["dir"], "alarm_acks")
    acked_ids = set(acks.alarm_id)
    got = {r["alarm_id"]: r for r in rows(batch.acknowledged_alarms(spark, case["dir"]))}
    assert set(got) == set(alarms.alarm_id)
    for a in alarms.to_dict("records"):
        g = got[a["alarm_id"]]
        assert g["acknowledged"] == (a["alarm_id"] in acked_ids)
        mine = acks[acks.alarm_id == a["alarm_id"]]
        pairs = {(t, o) for t, o in zip(mine.acked_ts, mine.operator)}
        assert g["ack_rows"] == len(pairs)
    counts = rows(batch.active_alarm_counts(spark, case["dir"]))
    assert len(counts) == 1
    c = counts[0]
    open_ = [a for a in alarms.to_dict("records") if a["alarm_id"] not in acked_ids]
    assert c["critical"] == sum(a["severity"] == "critical" for a in open_)
    assert c["warning"] == sum(a["severity"] == "warning" for a in open_)
    assert c["active"] == c["critical"] + c["warning"]


def test_latest_values_and_tail(spark, case):
    cat = case["catalog"]
    good = case["good"]
    got = {r["sensor_type"]: r for r in rows(batch.latest_values(spark, case["dir"]))}
    assert set(got) == set(cat.sensor_type)
    for c in cat.to_dict("records"):
        cand = good[(good.sensor_type == c["sensor_type"]) & good.ts.notna()
                    & good.value.apply(model.is_num)].copy()
        cand["ts"] = pd.to_datetime(cand["ts"])
        g = got[c["sensor_type"]]
        if len(cand) == 0:
            assert g["is_default"] and g["value"] == c["default_value"]
        else:
            top = cand.sort_values(["ts", "msg_id"]).iloc[-1]
            assert g["msg_id"] == top.msg_id and g["value"] == top.value
            assert g["value_label"] == f"{top.value:.2f} {c['unit']}"
    tail = rows(batch.series_tail(spark, case["dir"]))
    for t in set(cat.sensor_type):
        mine = sorted([r for r in tail if r["sensor_type"] == t], key=lambda r: r["pos"])
        cand = good[(good.sensor_type == t) & good.ts.notna()].copy()
        cand["ts"] = pd.to_datetime(cand["ts"])
        cand = cand.sort_values(["ts", "msg_id"], ascending=False).head(20)
        assert [r["msg_id"] for r in mine] == list(cand.msg_id)


def test_override_audit_and_merge(spark, case):
    ov = model.load(case["dir"], "manual_overrides")
    cat = {r["sensor_type"]: r for r in case["catalog"].to_dict("records")}
    got = {r["override_id"]: r for r in rows(batch.override_audit(spark, case["dir"]))}
    firsts = ov.drop_duplicates("override_id")
    assert set(got) == set(firsts.override_id)
    applied = 0
    for r in firsts.to_dict("records"):
        p = model.parse_number(r["value_text"])
        c = cat.get(r["sensor_type"])
        status = ("unknown_type" if c is None else "unparseable" if p is None else
                  "out_of_range" if not c["min_value"] <= p <= c["max_value"] else "applied")
        assert got[r["override_id"]]["status"] == status, r
        assert got[r["override_id"]]["copies"] == int((ov.override_id == r["override_id"]).sum())
        applied += status in ("applied", "out_of_range")
    merged = batch.merged_overrides(spark, case["dir"])
    assert merged.filter("manual").count() == applied
    assert merged.count() == applied + len(case["good"])


def test_monitor_summary(spark, case):
    good = case["good"]
    alarms = model.threshold_alarms(good, case["rules"])
    r = rows(batch.monitor_summary(spark, case["dir"]))[0]
    assert r["total_events"] == len(good)
    assert r["active_types"] == good.sensor_type.dropna().nunique()
    assert r["total_alarms"] == len(alarms)
    assert r["last_alarm_ts"] == alarms.broker_ts.max()


def test_event_rate_and_recent(spark, case):
    good = case["good"]
    got = rows(batch.event_rate(spark, case["dir"]))
    secs = good.broker_ts.dt.floor("s").value_counts()
    assert len(got) == len(secs)
    assert sum(r["events"] for r in got) == len(good)
    recent = rows(batch.recent_events(spark, case["dir"]))
    top = good.sort_values(["broker_ts", "msg_id"], ascending=False).head(50)
    assert [r["msg_id"] for r in sorted(recent, key=lambda r: r["pos"])] == list(top.msg_id)


def test_dedup_and_duplicates(spark, case):
    raw = model.load(case["dir"], "sensor_messages").drop_duplicates("msg_id")
    good_ids = set(case["good"].msg_id)
    dec = raw[raw.msg_id.isin(good_ids)]
    groups = dec.groupby(dec.value.apply(bytes))
    exp = {}
    for _, g in groups:
        first = g.sort_values(["broker_ts", "msg_id"]).iloc[0]
        exp[first.msg_id] = len(g)
    got = {r["msg_id"]: r["copies"] for r in rows(batch.deduplicated_readings(spark,
                                                                            case["dir"]))}
    assert got == exp


def test_history_reconcile_statuses(spark, case):
    got = rows(batch.aggregate_history_reconcile(spark, case["dir"]))
    assert {r["status"] for r in got} <= {"missing", "orphan", "stale"}
    good = case["good"]
    timed = good.assign(ts=pd.to_datetime(good.ts))[good.ts.notna() & good.sensor_type.notna() & (good.sensor_type != "")]
    computed = set(zip(timed.sensor_type, timed.ts.dt.floor("min")))
    stored = model.load(case["dir"], "aggregate_history")
    # Windows after the last stored one aren't missing yet.
    until = pd.to_datetime(stored.window_start).max()
    missing = {key for key in computed - set(zip(stored.sensor_type, stored.window_start)) if key[1] <= until}
    assert sum(r["status"] == "missing" for r in got) == len(missing) > 0
    for r in got:
        if r["status"] == "missing":
            assert r["stored_avg"] is None and r["computed_max"] is not None or \
                r["computed_avg"] is None
