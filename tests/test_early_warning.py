"""Outcomes of the early warning against a row-by-row model, and the error of its chances."""

import math
from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from deckwatch.operators.early_warning import alarm_early_warning
from deckwatch.plans import batch
from deckwatch.session import materialize
from deckwatch.sources import tables as src

SPLIT, HOUR = datetime(2026, 3, 3), timedelta(hours=1)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_outcomes_and_no_look_ahead(spark, name):
    readings, rules = materialize(batch.decode_readings(spark, data_dir(name))), src.rules(spark, data_dir(name))
    types = {r.sensor_type for r in rules.collect()}
    critical = {r.alarm_id for r in batch.threshold_alarms(spark, data_dir(name)).collect() if r.severity == "critical"}
    rows = [r for r in readings.collect() if r.sensor_id is not None and r.ts and r.sensor_type in types
            and r.value is not None and not math.isnan(r.value)]
    alarms = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.ts):
        if r.msg_id in critical:
            alarms[r.sensor_id, r.sensor_type].append(r.ts)
    end = max(r.ts for r in rows) - HOUR
    expected = {}
    for r in rows:
        if r.msg_id not in critical and SPLIT <= r.ts <= end:
            times = alarms[r.sensor_id, r.sensor_type]
            expected[r.msg_id] = bisect_right(times, r.ts + HOUR) > bisect_right(times, r.ts)
    found = alarm_early_warning(readings, rules, SPLIT, chunk_s=600).collect()
    assert len(found) == len(expected) and {r.msg_id: r.actual for r in found} == expected
    assert all(0 <= r.chance <= 1 for r in found)

    cut = SPLIT + timedelta(hours=9)
    changed = readings.withColumn("value", F.when(F.col("ts") > F.lit(cut), F.lit(0.0)).otherwise(F.col("value")))
    again = {r.msg_id: r.chance for r in alarm_early_warning(changed, rules, SPLIT).collect()}
    assert all(again[r.msg_id] == r.chance for r in found if r.ts <= cut)


def test_chances_beat_the_overall_share(spark):
    rows = batch.alarm_early_warning(spark, data_dir("sf0.1"))
    actual = F.col("actual").cast("double")
    n, share, error = rows.agg(F.count("msg_id"), F.avg(actual), F.avg((F.col("chance") - actual) ** 2)).first()
    assert n > 20_000 and error <= 0.85 * share * (1 - share)
