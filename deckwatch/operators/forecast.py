"""Forecast a parking lot's next hourly mean per sensor type.

The model says how fast a series returns to its own level: the forecast is that
level plus a share of the latest hour's distance from it. The share is fitted
for each sensor type by least squares on the hours before a split.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckwatch.operators.exact import finished_stats, partial_stats
from deckwatch.operators.lookups import bounded_broadcast
from deckwatch.session import materialize

SERIES = ["parking_lot", "sensor_type"]


def hourly_means(known: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean per parking lot, sensor type and UTC hour, of values inside the catalog range."""
    ranges = bounded_broadcast(catalog.select("sensor_type", "min_value", "max_value"))
    inside = known.join(ranges, "sensor_type").filter(
        F.col("parking_lot").isNotNull() & F.col("ts").isNotNull() & ~F.isnan("value")
        & F.col("value").between(F.col("min_value"), F.col("max_value")))
    keys = [*SERIES, "hour_start"]
    hours = inside.select(*SERIES, F.date_trunc("hour", "ts").alias("hour_start"), "value")
    return finished_stats(partial_stats(hours, keys), keys).select(*keys, F.col("avg_value").alias("actual"))


def next_hour_forecast(known: DataFrame, catalog: DataFrame, split: datetime) -> DataFrame:
    """Each hour from ``split`` on, forecast from the hours before it.

    A series' first hour has nothing to go by and gives no row. A type without
    hours to learn from repeats the latest one.
    """
    earlier = Window.partitionBy(*SERIES).orderBy("hour_start")
    hours = materialize(hourly_means(known, catalog).withColumn("latest", F.lag("actual").over(earlier)).withColumn(
        "level", F.avg("actual").over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
        .filter(F.col("latest").isNotNull()))
    at_split = F.lit(split)
    known_levels = hours.filter(F.col("hour_start") < at_split)
    off = F.col("latest") - F.col("level")
    fitted = known_levels.groupBy("sensor_type").agg(
        (F.sum(off * (F.col("actual") - F.col("level"))) / F.nullif(F.sum(off * off), F.lit(0.0))).alias("share"))
    share = F.least(F.greatest(F.coalesce("share", F.lit(1.0)), F.lit(0.0)), F.lit(1.0))
    ranges = bounded_broadcast(catalog.select("sensor_type", "min_value", "max_value").join(
        fitted, "sensor_type", "left"))
    forecast = F.col("level") + share * off
    return hours.filter(F.col("hour_start") >= at_split).join(ranges, "sensor_type").select(
        *SERIES, "hour_start", "actual", F.least(F.greatest(forecast, "min_value"), "max_value").alias("forecast"))
