"""Devices that fall silent: pauses between messages, by time of arrival.

A device's arrivals are kept as stretches without a longer pause. Stretches
merge in any order, so late files and batches lead to the same outages, and
their number grows with the outages and not with the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckwatch.operators.intervals import with_island

SILENCE_S = 900
STRETCH_SCHEMA = "sensor_id STRING, first_ts TIMESTAMP, last_ts TIMESTAMP"


def arrival_stretches(readings: DataFrame, limit_s: float = SILENCE_S,
                      stored: DataFrame | None = None) -> DataFrame:
    """Stretches of arrivals per device with no pause above ``limit_s``, merged with ``stored`` ones.

    Readings without a device only tell how late it is; they form one stretch.
    """
    # One row per device and pause-free slot first, so a chatty device costs few rows.
    slot = F.floor(F.unix_micros("broker_ts") / F.lit(max(1, round(limit_s * 1e6)))).alias("slot")
    rows = readings.groupBy("sensor_id", slot).agg(
        F.min("broker_ts").alias("first_ts"), F.max("broker_ts").alias("last_ts")).drop("slot")
    if stored is not None:
        rows = rows.unionByName(stored)
    named = with_island(rows.filter(F.col("sensor_id").isNotNull()), ["sensor_id"], "first_ts", "last_ts", limit_s)
    merged = named.groupBy("sensor_id", "island").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")).drop("island")
    others = rows.filter(F.col("sensor_id").isNull()).groupBy("sensor_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return merged.unionByName(others)


def outages_between(stretches: DataFrame, limit_s: float = SILENCE_S) -> DataFrame:
    """Pauses between stretches, and those that last at the latest arrival of all (back_at is null)."""
    # One row: the latest arrival.
    now = F.broadcast(stretches.agg(F.max("last_ts").alias("now")))
    back = F.lead("first_ts").over(Window.partitionBy("sensor_id").orderBy("first_ts"))
    silent = (F.unix_micros(F.coalesce("back_at", "now")) - F.unix_micros("last_ts")) / 1e6
    return (stretches.filter(F.col("sensor_id").isNotNull()).withColumn("back_at", back)
            .join(now, F.lit(True)).withColumn("outage_s", silent).filter(F.col("outage_s") > F.lit(float(limit_s)))
            .select("sensor_id", F.col("last_ts").alias("silent_from"), "back_at", "outage_s"))


def device_outages(readings: DataFrame, limit_s: float = SILENCE_S) -> DataFrame:
    """Every pause of a device longer than ``limit_s``, the lasting ones included."""
    return outages_between(arrival_stretches(readings, limit_s), limit_s)
