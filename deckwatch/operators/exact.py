"""Averages that don't depend on row order, partitioning or micro-batches.

Adding doubles rounds, so a plain sum changes with the order of its rows. Here a
value is cut into whole numbers that stand for fixed shares of a power of two,
and those are added as longs, which is exact. Values of very different size go
to different ``scale`` rows, so neither hides the other.

Partial results are rows of (keys, scale) that merge by adding up. Batch
aggregates and stream state use the same ones and end in the same bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwatch.functions.labels import bounded_average, clean_value

# Values of one scale share a range of this many powers of two.
SCALE_BITS = 16
# The fraction below a whole number of its scale takes two parts of this many bits.
PART_BITS = 27

SUMS = ["sum_high", "sum_middle", "sum_low", "value_n", "readings"]
PARTIAL_COLUMNS = ["scale", *SUMS, "min_value", "max_value"]
PARTIAL_SCHEMA = ("scale INT, sum_high BIGINT, sum_middle BIGINT, sum_low BIGINT, value_n BIGINT, "
                  "readings BIGINT, min_value DOUBLE, max_value DOUBLE")


def _times_power(value: Column, exponent: Column) -> Column:
    """``value`` times a power of two, in two steps so that the power stays finite."""
    half = F.pow(F.lit(2.0), F.floor(exponent / 2))
    return value * half * F.pow(F.lit(2.0), exponent - F.floor(exponent / 2))


def partial_stats(rows: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Mergeable count, sum, minimum and maximum per ``keys``, null and NaN left out.

    A group of up to 2^36 values is exact. Values must be finite.
    """
    # Adding zero turns -0.0 into 0.0; which of the two a minimum keeps would depend on order.
    clean = rows.select(*keys, (clean_value(F.col(value)) + 0.0).alias("_v"))
    scale = F.coalesce(F.floor(F.log2(F.abs("_v")) / SCALE_BITS), F.lit(0)).cast("int")
    scaled = clean.withColumn("scale", scale).withColumn(
        "_s", _times_power(F.col("_v"), F.col("scale") * -SCALE_BITS))
    part = float(1 << PART_BITS)
    # Casting to a long cuts towards zero, and what is left over stays exact.
    high = F.col("_s").cast("long")
    rest = (F.col("_s") - high) * part
    middle = rest.cast("long")
    low = ((rest - middle) * part).cast("long")
    return scaled.groupBy(*keys, "scale").agg(
        F.sum(high).alias("sum_high"), F.sum(middle).alias("sum_middle"), F.sum(low).alias("sum_low"),
        F.count("_v").alias("value_n"), F.count(F.lit(1)).alias("readings"),
        F.min("_v").alias("min_value"), F.max("_v").alias("max_value"))


def merge_stats(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Add up partial results of the same keys and scale."""
    return partials.groupBy(*keys, "scale").agg(
        *(F.sum(c).alias(c) for c in SUMS),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))


def finished_stats(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: readings, avg_value, min_value and max_value (null without values)."""
    part = float(1 << PART_BITS)
    total = _times_power((F.col("sum_low") / part + F.col("sum_middle")) / part + F.col("sum_high"),
                         F.col("scale") * SCALE_BITS)
    # A group has few scales; adding them by size makes their order fixed.
    ordered = F.array_sort(F.collect_list(F.struct("scale", F.coalesce(total, F.lit(0.0)).alias("total"))))
    mean = F.aggregate(ordered, F.lit(0.0), lambda done, row: done + row["total"]) / F.nullif(
        F.sum("value_n"), F.lit(0))
    low, high = F.min("min_value"), F.max("max_value")
    return partials.groupBy(*keys).agg(
        F.sum("readings").alias("readings"),
        F.when(F.sum("value_n") > 0, bounded_average(mean, low, high)).alias("avg_value"),
        low.alias("min_value"), high.alias("max_value"))
