"""Brute-force pandas model of the jobs, for comparing on small tables.

Written straight from the rules, row by row where that is clearest, with no
Spark involved. Only suitable for test-sized data.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

import duckdb
import pandas as pd

TS_TEXT = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?")
NUM_TEXT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def load(tables_dir: str, name: str) -> pd.DataFrame:
    df = duckdb.connect().execute(f"select * from '{tables_dir}/{name}.parquet'").fetchdf()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].dt.tz_localize(None) if df[c].dt.tz is not None else df[c]
    return df


def _parse_ts(text):
    if not isinstance(text, str) or not TS_TEXT.fullmatch(text):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def classify(payload: bytes | None):
    """(reason, fields) of one payload following the decoding rules."""
    if payload is None or len(payload) == 0:
        return "empty", None
    try:
        text = payload.decode("utf-8")
        o = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not isinstance(o, dict):
        return "malformed", None
    for k in ("sensor_id", "timestamp", "sensor_type"):
        if o.get(k) is not None and not isinstance(o[k], str):
            return "bad_type", None
    v = o.get("value")
    if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
        return "bad_type", None
    for k in ("metadata", "location"):
        x = o.get(k)
        if x is not None and (not isinstance(x, dict)
                              or any(y is not None and not isinstance(y, str)
                                     for y in x.values())):
            return "bad_type", None
    loc = o.get("location") or {}
    md = o.get("metadata") or {}
    return None, {
        "ts": _parse_ts(o.get("timestamp")),
        "sensor_id": o.get("sensor_id"), "sensor_type": o.get("sensor_type"),
        "value": None if v is None else float(v),
        "parking_lot": loc.get("parking_lot"), "floor": loc.get("floor"),
        "section": loc.get("section"), "unit": md.get("unit"),
        "description": md.get("description")}


def decode(tables_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    raw = load(tables_dir, "sensor_messages").drop_duplicates("msg_id")
    good, bad = [], []
    for r in raw.itertuples():
        payload = r.value if isinstance(r.value, (bytes, bytearray)) else None
        reason, f = classify(payload)
        if reason is None:
            good.append({"msg_id": r.msg_id, "broker_ts": r.broker_ts, **f})
        else:
            text = None if payload is None else payload.decode("utf-8", errors="replace")
            bad.append({"msg_id": r.msg_id, "broker_ts": r.broker_ts, "reason": reason,
                        "payload": text})
    readings = pd.DataFrame(good)
    # Keep null and NaN apart, and null times as None.
    readings["value"] = pd.Series([g["value"] for g in good], dtype=object)
    readings["ts"] = pd.Series([g["ts"] for g in good], dtype=object)
    return readings, pd.DataFrame(bad)


def is_num(v) -> bool:
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def severity(value, rule) -> str | None:
    if rule is None or not is_num(value):
        return None
    d = rule["direction"]
    if value * d >= rule["critical"] * d:
        return "critical"
    if value * d >= rule["warning"] * d:
        return "warning"
    return None


def threshold_alarms(readings: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    rmap = {r["sensor_type"]: r for r in rules.to_dict("records")}
    out = []
    for r in readings.to_dict("records"):
        rule = rmap.get(r["sensor_type"])
        sev = severity(r["value"], rule)
        if sev:
            out.append({"alarm_id": r["msg_id"], "ts": r["ts"], "broker_ts": r["broker_ts"],
                        "sensor_id": r["sensor_id"], "sensor_type": r["sensor_type"],
                        "value": r["value"], "severity": sev,
                        "message": rule[f"{sev}_message"], "parking_lot": r["parking_lot"],
                        "floor": r["floor"], "section": r["section"]})
    return pd.DataFrame(out)


def minute_stats(readings: pd.DataFrame, length_s: int = 60, keys=()) -> dict:
    """{(keys..., sensor_type, window_start): (n, avg, min, max)}."""
    groups: dict = {}
    for r in readings.to_dict("records"):
        ts = r["ts"]
        if ts is None or pd.isna(ts):
            continue
        epoch = datetime(1970, 1, 1)
        micros = (ts - epoch) // timedelta(microseconds=1)
        start = epoch + timedelta(microseconds=micros - micros % (length_s * 1_000_000))
        k = tuple(r[c] for c in keys) + (r["sensor_type"], start)
        groups.setdefault(k, []).append(r["value"])
    out = {}
    for k, vals in groups.items():
        nums = [v for v in vals if is_num(v)]
        out[k] = (len(vals), sum(nums) / len(nums) if nums else None,
                  min(nums) if nums else None, max(nums) if nums else None)
    return out


def parse_number(text):
    if text is None:
        return None
    t = text.strip()
    if not NUM_TEXT.fullmatch(t):
        return None
    return float(t)


def late_readings(readings: pd.DataFrame, delay_s: int = 60) -> dict:
    """{msg_id: watermark} of late readings, in arrival order."""
    rows = readings.sort_values(["broker_ts", "msg_id"]).to_dict("records")
    best = None
    out = {}
    for r in rows:
        ts = r["ts"]
        if ts is None or pd.isna(ts):
            continue
        if best is not None:
            mark = best - timedelta(seconds=delay_s)
            if ts <= mark:
                out[r["msg_id"]] = mark
        best = ts if best is None or ts > best else best
    return out


def step_violations(known: pd.DataFrame, catalog: pd.DataFrame, fraction=0.1) -> dict:
    rng = {r["sensor_type"]: r["max_value"] - r["min_value"]
           for r in catalog.to_dict("records")}
    rows = known[known.sensor_id.notna() & known.ts.notna()
                 & known.value.notna()].copy()
    rows["ts"] = pd.to_datetime(rows["ts"])
    rows = rows.sort_values(["sensor_id", "ts", "msg_id"])
    out, prev = {}, {}
    for r in rows.to_dict("records"):
        if math.isnan(r["value"]):
            continue
        p = prev.get(r["sensor_id"])
        if p is not None and abs(r["value"] - p[1]) > fraction * rng[r["sensor_type"]] + 1e-9:
            out[r["msg_id"]] = (p[0], p[1])
        prev[r["sensor_id"]] = (r["msg_id"], r["value"])
    return out


def episodes(readings: pd.DataFrame, rules: pd.DataFrame) -> dict:
    rmap = {r["sensor_type"]: r for r in rules.to_dict("records")}
    rows = readings[readings.sensor_id.notna() & readings.ts.notna()].copy()
    rows["ts"] = pd.to_datetime(rows["ts"])
    rows = rows.sort_values(["sensor_id", "ts", "msg_id"])
    out, cur, cur_dev = {}, None, None
    for r in rows.to_dict("records"):
        rule = rmap.get(r["sensor_type"])
        sev = severity(r["value"], rule)
        if r["sensor_id"] != cur_dev:
            cur, cur_dev = None, r["sensor_id"]
        if sev is None:
            cur = None
            continue
        if cur is None:
            cur = {"sensor_id": r["sensor_id"], "start_msg_id": r["msg_id"],
                   "sensor_type": r["sensor_type"], "start_ts": r["ts"], "end_ts": r["ts"],
                   "readings": 0, "crit": False, "dir": rule["direction"], "vals": []}
            out[(r["sensor_id"], r["msg_id"])] = cur
        cur["end_ts"] = r["ts"]
        cur["readings"] += 1
        cur["crit"] |= sev == "critical"
        cur["vals"].append(r["value"])
    return out


def utc(dt):
    return dt.replace(tzinfo=timezone.utc) if dt is not None else None
