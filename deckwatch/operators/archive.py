"""Offset ranges held by a topic archive, and the gaps between them.

One row stands for a run of consecutive offsets, so these tables grow with the
gaps in a topic and not with its messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckwatch.operators.offsets import BLOCK_BITS

PARTITION = ["topic", "kafka_partition"]
RANGE_SCHEMA = ("topic STRING, kafka_partition INT, from_offset BIGINT, to_offset BIGINT, messages BIGINT, "
                "first_ts TIMESTAMP, last_ts TIMESTAMP, first_id BIGINT, last_id BIGINT")
GAP_SCHEMA = ("topic STRING, kafka_partition INT, from_offset BIGINT, to_offset BIGINT, missing BIGINT, "
              "noticed_ts TIMESTAMP, closed_ts TIMESTAMP")


def _joined(runs: DataFrame, keys: list[str]) -> DataFrame:
    ends = [f(c).alias(c) for f, names in ((F.min, ["from_offset", "first_ts", "first_id"]),
                                           (F.max, ["to_offset", "last_ts", "last_id"])) for c in names]
    return runs.groupBy(*keys).agg(F.sum("messages").alias("messages"), *ends)


def with_archived(ranges: DataFrame, messages: DataFrame) -> DataFrame:
    """The ranges after adding ``messages``, which must be distinct and in none of them yet."""
    # Runs are first found in blocks of offsets, so that a busy partition spreads over many tasks.
    block = F.shiftright("kafka_offset", BLOCK_BITS).alias("block")
    place = F.row_number().over(Window.partitionBy(*PARTITION, "block").orderBy("kafka_offset"))
    single = messages.select(
        *PARTITION, block, "kafka_offset", F.lit(1).alias("messages"),
        *(F.col("kafka_offset").alias(c) for c in ("from_offset", "to_offset")),
        *(F.col("broker_ts").alias(c) for c in ("first_ts", "last_ts")),
        *(F.col("msg_id").alias(c) for c in ("first_id", "last_id")))
    new = _joined(single.withColumn("run", F.col("kafka_offset") - place), [*PARTITION, "block", "run"])
    order = Window.partitionBy(*PARTITION).orderBy("from_offset")
    follows = F.col("from_offset") == F.lag("to_offset").over(order) + 1
    both = ranges.unionByName(new.drop("block", "run")).withColumn(
        "opens", F.when(follows, F.lit(0)).otherwise(F.lit(1)))
    return _joined(both.withColumn("run", F.sum("opens").over(order)), [*PARTITION, "run"]).drop("run")


def held_ranges(ranges: DataFrame) -> DataFrame:
    """The ranges with ``missing_before``: how many offsets lie between a range and the previous one."""
    before = F.lag("to_offset").over(Window.partitionBy(*PARTITION).orderBy("from_offset"))
    return ranges.select(*PARTITION, "from_offset", "to_offset", "messages", "first_ts", "last_ts",
                         (F.col("from_offset") - before - 1).alias("missing_before"))


def gap_report(ranges: DataFrame, reported: DataFrame) -> DataFrame:
    """All gaps reported so far, after comparing them with the ranges held now.

    A reported gap keeps its row: ``missing`` counts the offsets it still lacks,
    and ``closed_ts`` is set once it lacks none. What is left of an open gap isn't
    reported again. Times are those of the newest message held.
    """
    now = ranges.agg(F.max("last_ts").alias("now"))
    gaps = held_ranges(ranges).filter(F.col("missing_before") > 0).select(
        *PARTITION, (F.col("from_offset") - F.col("missing_before")).alias("from_offset"),
        (F.col("from_offset") - 1).alias("to_offset"), F.col("missing_before").alias("missing"),
        F.lit(None).cast("timestamp").alias("noticed_ts"))
    still_open = reported.filter(F.col("closed_ts").isNull()).withColumn("missing", F.lit(0).cast("long"))
    # Present gaps are parts of open ones or new, so the nearest open gap at or before one decides.
    place = Window.partitionBy(*PARTITION).orderBy("from_offset", F.col("noticed_ts").isNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row = F.struct("from_offset", "to_offset")
    owner = F.last(F.when(F.col("noticed_ts").isNotNull(), row), ignorenulls=True).over(place)
    owned = gaps.unionByName(still_open.drop("closed_ts")).withColumn("owner", owner).withColumn(
        "owner", F.when(F.col("to_offset") <= F.col("owner.to_offset"), F.col("owner")).otherwise(row))
    current = owned.groupBy(*PARTITION, "owner").agg(
        F.sum("missing").alias("missing"), F.max("noticed_ts").alias("noticed_ts"))
    # ``now`` is a single row.
    timed = current.join(F.broadcast(now)).select(
        *PARTITION, "owner.from_offset", "owner.to_offset", "missing",
        F.coalesce("noticed_ts", "now").alias("noticed_ts"), F.when(F.col("missing") == 0, F.col("now")).alias("closed_ts"))
    return timed.unionByName(reported.filter(F.col("closed_ts").isNotNull()))
