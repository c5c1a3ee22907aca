"""Readings far from what the same device reported in the time before.

Each reading is compared with the mean and deviation of a sliding time range.
Time is cut into blocks, and the range of a reading is made up of the end of one
block, some whole blocks, and the beginning of the reading's own block. Each of
these parts is a running result, so the work per reading doesn't grow with the
readings in its range. Parts are only ever joined and never subtracted, so a
reading outside the range can't leave a trace in the result.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckwatch.functions import labels
from deckwatch.session import materialize

SPAN_S = 3600
BLOCKS = 12
LEAST = 10
LIMIT = 3.0
SERIES = ["sensor_id", "sensor_type"]


def _part(over: Window | None = None) -> Column:
    """Count, mean, squared deviations, minimum and maximum of values."""
    found = [F.count("value"), F.avg("value"), F.var_pop("value"), F.min("value"), F.max("value")]
    n, mean, variance, low, high = (f.over(over) if over is not None else f for f in found)
    return F.struct(n.alias("n"), labels.bounded_average(mean, low, high).alias("mean"),
                    (variance * n).alias("squares"), low.alias("low"), high.alias("high"))


def _sum_of(terms: Iterable[Column]) -> Column:
    """Sum that skips the terms of parts without values."""
    return reduce(operator.add, (F.coalesce(t, F.lit(0)) for t in terms))


def _squares_about(part: Column, mean: Column) -> Column:
    """Squared deviations of a part's values from another mean than its own."""
    return part["squares"] + part["n"] * (part["mean"] - mean) * (part["mean"] - mean)


def _joined(parts: str) -> Column:
    """One part made of an array of parts that all have values; its fields are null if there are none."""
    n = F.aggregate(parts, F.lit(0).cast("long"), lambda done, p: done + p["n"])
    total = F.aggregate(parts, F.lit(0.0), lambda done, p: done + p["mean"] * p["n"])
    mean = F.try_divide(total, n)
    squares = F.aggregate(parts, F.lit(0.0), lambda done, p: done + _squares_about(p, mean))
    return F.struct(n.alias("n"), mean.alias("mean"), squares.alias("squares"),
                    F.array_min(F.transform(parts, lambda p: p["low"])).alias("low"),
                    F.array_max(F.transform(parts, lambda p: p["high"])).alias("high"))


def sensor_anomalies(known: DataFrame, span_s: int = SPAN_S, least: int = LEAST, limit: float = LIMIT,
                     blocks: int = BLOCKS) -> DataFrame:
    """Readings more than ``limit`` standard deviations from their device's last ``span_s``.

    The range includes its start and excludes the reading's own time. It must
    hold ``least`` values that aren't all equal. ``blocks`` cut the range and
    must divide it into whole microseconds.
    """
    length = int(span_s) * 1_000_000 // blocks
    rows = materialize(known.filter(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull()
                                    & labels.is_number(F.col("value")))
                       .select("msg_id", *SERIES, "ts", "value", F.unix_micros("ts").alias("at"),
                               F.floor(F.unix_micros("ts") / F.lit(length)).alias("block")))
    block = Window.partitionBy(*SERIES, "block")
    upto, onwards = (block.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
                     for order in (["at", "msg_id"], [F.desc("at"), F.desc("msg_id")]))

    # The beginning of the reading's own block, without readings of the same time.
    begun = rows.withColumn("upto", _part(upto)).withColumn(
        "upto", F.lag("upto").over(block.orderBy("at", "msg_id")))
    own = begun.withColumn("upto", F.first("upto").over(
        Window.partitionBy(*SERIES, "block", "at").orderBy("msg_id")))

    # The end of the block in which the range starts, moved to where it is needed.
    ends = rows.select(*SERIES, (F.col("block") + blocks).alias("block"), (F.col("at") + length * blocks).alias("at"),
                       "msg_id", _part(onwards).alias("onwards"))
    # From late to early, moved ends come before readings of the same time.
    seen = block.orderBy(F.desc("at"), F.col("onwards").isNull(), F.desc("msg_id")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = own.unionByName(ends, allowMissingColumns=True).withColumn(
        "onwards", F.last("onwards", ignorenulls=True).over(seen)).filter(F.col("value").isNotNull())

    # The whole blocks between, joined once for all readings of a block.
    whole = rows.groupBy(*SERIES, "block").agg(_part().alias("part"))
    between = Window.partitionBy(*SERIES).orderBy("block").rangeBetween(1 - blocks, -1)
    listed = whole.select(*SERIES, "block", F.collect_list("part").over(between).alias("parts"))
    middle = listed.select(*SERIES, "block", _joined("parts").alias("middle"))

    joined = placed.join(middle, [*SERIES, "block"])
    parts = [F.col(c) for c in ("onwards", "middle", "upto")]
    n = _sum_of(p["n"] for p in parts)
    low, high = F.least(*(p["low"] for p in parts)), F.greatest(*(p["high"] for p in parts))
    varied = joined.withColumn("n", n).filter((F.col("n") >= int(least)) & (F.col("n") > 1) & (low < high))
    centred = varied.withColumn("mean", F.try_divide(_sum_of(p["mean"] * p["n"] for p in parts), "n"))
    squares = _sum_of(_squares_about(p, F.col("mean")) for p in parts)
    judged = centred.withColumn("stddev", F.sqrt(F.try_divide(squares, F.col("n") - 1))).filter(F.col("stddev") > 0) \
        .withColumn("deviation", F.try_divide(F.col("value") - F.col("mean"), "stddev"))
    return judged.filter(F.abs("deviation") > F.lit(float(limit))).select(
        "msg_id", *SERIES, "ts", "value", "n", "mean", "stddev", "deviation")
