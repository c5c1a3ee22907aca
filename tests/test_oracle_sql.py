"""Jobs compared with the DuckDB statements of what they return, at sf0.01."""

import math
import os
import time

import duckdb
import pytest

from conftest import data_dir
from deckwatch.plans import batch, oracle

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["sensor_messages", "manual_overrides", "alarm_acks", "sensor_catalog", "alarm_rules",
          "aggregate_history"]

CASES = {
    "decode_readings": (oracle.DECODE_READINGS, batch.decode_readings),
    "minute_window_stats": (oracle.MINUTE_WINDOW_STATS, batch.minute_window_stats),
    "threshold_alarms": (oracle.THRESHOLD_ALARMS, batch.threshold_alarms),
    "active_alarm_counts": (oracle.ACTIVE_ALARM_COUNTS, batch.active_alarm_counts),
    "event_rate": (oracle.EVENT_RATE, batch.event_rate),
    "unknown_sensor_types": (oracle.UNKNOWN_SENSOR_TYPES, batch.unknown_sensor_types),
    "latest_values": (oracle.LATEST_VALUES, batch.latest_values),
    "override_audit": (oracle.OVERRIDE_AUDIT, batch.override_audit),
    "aggregate_history_range": (oracle.AGGREGATE_HISTORY_RANGE, batch.aggregate_history_range),
    "proximity_alerts": (oracle.PROXIMITY_ALERTS, batch.proximity_alerts),
    "known_sensor_readings": (oracle.KNOWN_SENSOR_READINGS, batch.known_sensor_readings),
    "out_of_range_readings": (oracle.OUT_OF_RANGE_READINGS, batch.out_of_range_readings),
    "clamped_readings": (oracle.CLAMPED_READINGS, batch.clamped_readings),
    "timestamp_anomalies": (oracle.TIMESTAMP_ANOMALIES, batch.timestamp_anomalies),
    "window_stats_by_length": (oracle.WINDOW_STATS_BY_LENGTH, batch.window_stats_by_length),
    "location_window_stats": (oracle.LOCATION_WINDOW_STATS, batch.location_window_stats),
    "stale_sensors": (oracle.STALE_SENSORS, batch.stale_sensors),
    "busiest_sensors": (oracle.BUSIEST_SENSORS, batch.busiest_sensors),
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def con():
    d = data_dir("sf0.01")
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return c


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, con, name):
    sql, job = CASES[name]
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    exp = sorted((tuple(norm(v) for v in row) for row in res.fetchall()), key=repr)
    got_df = job(spark, data_dir("sf0.01")).select(*cols)
    got = sorted((tuple(norm(v) for v in r) for r in got_df.collect()), key=repr)
    assert len(got) == len(exp)
    assert got == exp
