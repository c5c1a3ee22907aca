"""How far each device drifts away from its neighbours of the same type.

A device's hourly mean is compared with the median of all others in its lot.
Leaving out one value moves a median by at most one place, so two or three
values in the middle of a group are enough for all of its devices. They are
found by counting: values fall into buckets of the type's range, and only their
order inside a bucket is sorted. So a lot with very many devices needs no
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckwatch.operators.exact import finished_stats, partial_stats
from deckwatch.operators.lookups import catalog_lookup
from deckwatch.operators.windows import window_start
from deckwatch.session import materialize

HOUR_S = 3600
BUCKETS = 1000
GROUP = ["sensor_type", "parking_lot", "hour_start"]
DAY_US = 86_400_000_000.0


def hourly_means(known: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean per device, type, lot and UTC hour of the values inside the catalog range."""
    ranges = catalog_lookup(catalog).select("sensor_type", "min_value", "max_value")
    keys = ["sensor_id", *GROUP]
    rows = (known.dropna(subset=["sensor_id", "parking_lot", "ts"]).join(ranges, "sensor_type")
            .filter(F.col("value").between(F.col("min_value"), F.col("max_value")))
            .withColumn("hour_start", window_start("ts", HOUR_S)))
    means = finished_stats(partial_stats(rows, keys), keys).select(*keys, F.col("avg_value").alias("mean"))
    return means.join(ranges, "sensor_type")


def middle_values(means: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Per group its size ``n`` and ``m0``, ``m1``, ``m2``: the values ranked n // 2 and after."""
    share = F.try_divide(F.col("mean") - F.col("min_value"), F.col("max_value") - F.col("min_value"))
    counts = means.groupBy(*GROUP, F.floor(share * buckets).alias("bucket"), "mean").agg(F.count(F.lit(1)).alias("c"))
    whole = Window.partitionBy(*GROUP)
    earlier = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy(*GROUP, "bucket").agg(F.sum("c").alias("c")).select(
        *GROUP, "bucket", F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("offset"), F.sum("c").over(whole).alias("n"))
    in_bucket = (Window.partitionBy(*GROUP, "bucket").orderBy("mean")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.withColumn("upto", F.sum("c").over(in_bucket)).join(offsets, [*GROUP, "bucket"])
    last = F.col("offset") + F.col("upto")
    half = F.floor(F.col("n") / 2)

    def ranked_at(rank: Column) -> Column:
        return F.max(F.when((rank > last - F.col("c")) & (rank <= last), F.col("mean")))
    return ranked.groupBy(*GROUP).agg(F.max("n").alias("n"), *(ranked_at(half + i).alias(f"m{i}") for i in range(3)))


def sensor_drift(known: DataFrame, catalog: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Per device and type, its median gap to its neighbours and how fast that gap grows.

    Gaps are shares of the catalog range. A device needs gaps in two different
    hours. Hours without neighbours give no gap.
    """
    means = materialize(hourly_means(known, catalog))
    value = F.col("mean")
    lower = F.when(value > F.col("m0"), F.col("m0")).otherwise(F.col("m1"))
    upper = F.when(value > F.col("m1"), F.col("m1")).otherwise(F.col("m2"))
    of_others = F.when(F.col("n") % 2 == 0, lower).otherwise((lower + upper) / 2)
    gaps = means.join(middle_values(means, buckets).filter(F.col("n") > 1), GROUP).select(
        "sensor_id", "sensor_type", "hour_start", "parking_lot",
        F.try_divide(value - of_others, F.col("max_value") - F.col("min_value")).alias("gap")).dropna(subset=["gap"])
    # One entry for each hour of one device; sorting them makes the sums below repeatable.
    series = gaps.groupBy("sensor_id", "sensor_type").agg(
        F.count(F.lit(1)).alias("gaps"), F.median("gap").alias("median_gap"), F.min("hour_start").alias("since"),
        F.max("hour_start").alias("until"),
        F.array_sort(F.collect_list(F.struct("hour_start", "parking_lot", "gap"))).alias("series"))

    def total(term) -> Column:
        return F.aggregate("series", F.lit(0.0), lambda done, g: done + term(g))

    def days(g: Column) -> Column:
        return (F.unix_micros(g["hour_start"]) - F.unix_micros("since")) / DAY_US
    centred = series.filter(F.col("since") < F.col("until")).withColumn("day", total(days) / F.col("gaps")).withColumn(
        "gap", total(lambda g: g["gap"]) / F.col("gaps"))
    slope = (total(lambda g: (days(g) - F.col("day")) * (g["gap"] - F.col("gap")))
             / total(lambda g: (days(g) - F.col("day")) * (days(g) - F.col("day"))))
    return centred.select("sensor_id", "sensor_type", "gaps", "median_gap", slope.alias("drift_per_day"))
