"""Properties that must hold when keys and arrival times are heavily skewed.

The readings here are made up for the tests: one device sends a third of
all rows, and a third of all rows arrive within one second.
"""

import os
import random
import time
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

import model
from deckwatch.operators import windows

os.environ["TZ"] = "UTC"
time.tzset()

START = datetime(2026, 3, 2)
SCHEMA = ("msg_id BIGINT, broker_ts TIMESTAMP, ts TIMESTAMP, sensor_id STRING, "
          "sensor_type STRING, value DOUBLE, parking_lot STRING, floor STRING, section STRING, "
          "unit STRING, description STRING")


def made_up_readings(n=30_000, seed=7):
    rng = random.Random(seed)
    rows = []
    burst_at = START + timedelta(hours=20)
    for i in range(n):
        if i % 3 == 0:
            # A third of all rows arrive within one second.
            arrival = burst_at + timedelta(microseconds=rng.randrange(1_000_000))
        else:
            arrival = START + timedelta(seconds=rng.uniform(0, 2 * 86400))
        lag = rng.choice([0.1, 0.5, 2, 30, 90, 600, 4000]) if rng.random() < 0.1 else 0.2
        ts = arrival - timedelta(seconds=lag)
        if rng.random() < 0.02:
            ts = None
        # One device sends a third of all rows.
        device = "HOT-1" if i % 3 == 1 else f"DEV-{rng.randrange(200)}"
        value = rng.uniform(0, 500) if rng.random() < 0.5 else 250 + rng.uniform(-5, 5)
        rows.append((i, arrival, ts, device, "distance", value, "A", "1", "B", "cm", "d"))
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    rows = made_up_readings()
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])
    pdf["ts"] = pd.Series([r[2] for r in rows], dtype=object)
    pdf["value"] = pd.Series([r[5] for r in rows], dtype=object)
    return df, pdf


def test_window_stats_do_not_depend_on_partitioning(spark, skewed):
    df, _ = skewed
    cols = ["sensor_type", "window_start", "min_value", "max_value"]

    def rows_of(frame):
        out = windows.minute_window_stats(frame)
        return {tuple(r[c] for c in cols): r.avg_value for r in out.collect()}

    a = rows_of(df.repartition(3))
    b = rows_of(df.repartition(17, "msg_id"))
    assert set(a) == set(b)
    for k in a:
        assert abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(a[k]))


def test_min_avg_max_law(spark, skewed):
    df, _ = skewed
    bad = windows.minute_window_stats(df).filter(
        (F.col("min_value") > F.col("avg_value") + 1e-9)
        | (F.col("avg_value") > F.col("max_value") + 1e-9))
    assert bad.count() == 0
