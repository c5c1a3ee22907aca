"""Tumbling-window aggregates over event time or arrival time.

Windows of length L seconds are ``[k*L, (k+1)*L)`` since the epoch in UTC;
the start is computed with integer microsecond arithmetic, so a reading at
00:00:59.999999 and one at 00:01:00 always land in different windows. All
aggregates here are combinable, so Spark aggregates partially before the
shuffle and a hot sensor type costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwatch.operators.exact import finished_stats, partial_stats

# Window length of the stored aggregates, in seconds.
MINUTE = 60


def window_start(ts: Column | str, length_s: int) -> Column:
    """Start of the tumbling window of ``length_s`` seconds holding ``ts``."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = F.lit(int(length_s) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def window_end(start: Column, length_s: int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(int(length_s) * 1_000_000))


def window_stats(readings: DataFrame, length_s: int = MINUTE, keys: tuple[str, ...] = (),
                 with_count: bool = False) -> DataFrame:
    """avg/min/max of values per ``keys`` + sensor_type and tumbling window.

    Readings without event time are left out; null and NaN values are
    ignored by the aggregates; empty windows give no row.
    """
    grouped = finished_stats(window_partials(readings, length_s, keys),
                             ["window_start", *keys, "sensor_type"])
    return grouped.select("window_start",
                          window_end(F.col("window_start"), length_s).alias("window_end"),
                          *keys, "sensor_type", *(["readings"] if with_count else []),
                          "avg_value", "min_value", "max_value")


def window_partials(readings: DataFrame, length_s: int = MINUTE,
                    keys: tuple[str, ...] = ()) -> DataFrame:
    """Mergeable partial results of :func:`window_stats`."""
    timed = readings.filter(F.col("ts").isNotNull()).select(
        window_start("ts", length_s).alias("window_start"), *keys, "sensor_type", "value")
    return partial_stats(timed, ["window_start", *keys, "sensor_type"])


def minute_window_stats(readings: DataFrame) -> DataFrame:
    """The store's aggregate: avg/min/max per sensor type and UTC minute."""
    return window_stats(readings, MINUTE)


def location_window_stats(readings: DataFrame) -> DataFrame:
    """Hourly aggregates per parking lot, floor and sensor type."""
    keys = ["parking_lot", "floor", "sensor_type", "hour_start"]
    timed = readings.filter(F.col("ts").isNotNull()).withColumn("hour_start", F.date_trunc("hour", "ts"))
    return finished_stats(partial_stats(timed, keys), keys)


def event_rate(readings: DataFrame, length_s: int = 1) -> DataFrame:
    """Readings per arrival window and their rate per second."""
    start = window_start("broker_ts", length_s)
    counted = (readings.select(start.alias("window_start"))
               .groupBy("window_start").agg(F.count(F.lit(1)).alias("events")))
    return counted.select("window_start",
                          window_end(F.col("window_start"), length_s).alias("window_end"),
                          "events", (F.col("events") / F.lit(float(length_s))).alias("rate"))


def silent_minutes(known: DataFrame) -> DataFrame:
    """Minutes without a timed reading, between a type's first and last minute.

    Each type's span is expanded into days and those into minutes, so that no
    row grows with the span; the minutes that hold readings are removed with an
    anti join.
    """
    minutes = (known.filter(F.col("ts").isNotNull())
               .select("sensor_type", F.date_trunc("minute", "ts").alias("minute_start")))
    seen = minutes.distinct()
    spans = seen.groupBy("sensor_type").agg(F.min("minute_start").alias("lo"),
                                            F.max("minute_start").alias("hi"))
    days = spans.select("sensor_type", "lo", "hi", F.explode(F.sequence(
        F.date_trunc("day", "lo"), F.date_trunc("day", "hi"), F.expr("INTERVAL 1 DAY")))
        .alias("day"))
    last = F.col("day") + F.expr("INTERVAL 23 HOURS 59 MINUTES")
    every = days.select("sensor_type", F.explode(F.sequence(
        F.greatest("lo", "day"), F.least(F.col("hi"), last), F.expr("INTERVAL 1 MINUTE")))
        .alias("minute_start"))
    return every.join(seen, ["sensor_type", "minute_start"], "left_anti")


def approx_active_sensors(readings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting devices per UTC hour (HyperLogLog++)."""
    rows = readings.filter(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
    return (rows.select(F.date_trunc("hour", "ts").alias("hour_start"), "sensor_id")
            .groupBy("hour_start")
            .agg(F.approx_count_distinct("sensor_id", relative_sd).alias("est_sensors")))


def approx_value_quantiles(known: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 per sensor type and UTC hour.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregation is partial before the shuffle and stays bounded per group.
    """
    rows = known.filter(F.col("ts").isNotNull() & F.col("value").isNotNull()
                        & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    agg = (rows.select("sensor_type", F.date_trunc("hour", "ts").alias("hour_start"), "value")
           .groupBy("sensor_type", "hour_start")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return agg.select("sensor_type", "hour_start", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
