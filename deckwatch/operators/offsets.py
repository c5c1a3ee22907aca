"""Which messages of a topic are held, as ranges of consecutive offsets.

A message id packs the topic partition above the offset, so neighbours in a
partition have neighbouring ids, and one range stands for any number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_SCHEMA = "first_id BIGINT, last_id BIGINT"
# msg_id packs the topic partition above the offset: partition * 2^40 + offset.
PARTITION_BITS = 40
# Messages are compared and grouped in blocks of this many offsets, so that one
# busy topic partition spreads over many tasks.
BLOCK_BITS = 20


def _block(message_id: Column) -> Column:
    return F.shiftright(message_id, BLOCK_BITS)


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges that overlap or follow each other without a gap."""
    topic = F.shiftright("first_id", PARTITION_BITS)
    earlier = Window.partitionBy(topic).orderBy("first_id", "last_id")
    reach = F.max("last_id").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("starts", F.coalesce(F.col("first_id") > reach + 1, F.lit(True)).cast("int"))
    runs = starts.withColumn("run", F.sum("starts").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy(topic.alias("topic"), "run")
            .agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
            .select("first_id", "last_id"))


def with_taken(taken: DataFrame, messages: DataFrame) -> DataFrame:
    """The ranges after adding the ids of ``messages``, which must be distinct."""
    block = _block(F.col("msg_id")).alias("block")
    order = Window.partitionBy("block").orderBy("msg_id")
    # Consecutive ids keep their distance from their row number.
    runs = messages.select("msg_id", block).withColumn("run", F.col("msg_id") - F.row_number().over(order))
    new = runs.groupBy("block", "run").agg(F.min("msg_id").alias("first_id"), F.max("msg_id").alias("last_id"))
    return merged_ranges(taken.unionByName(new.select("first_id", "last_id")))


def not_taken(messages: DataFrame, taken: DataFrame) -> DataFrame:
    """The messages whose id lies in none of the ranges.

    Ranges are first cut down to the blocks of offsets that the messages touch,
    so an id is compared with the few ranges of its own block. Only ids are
    gathered by block; whole messages stay spread by their id.
    """
    ids = messages.select("msg_id", _block(F.col("msg_id")).alias("at"))
    blocks = ids.select("at").distinct()
    topic = F.shiftright(F.col("at"), PARTITION_BITS - BLOCK_BITS) == F.shiftright(F.col("first_id"), PARTITION_BITS)
    near = blocks.join(taken, topic & F.col("at").between(_block(F.col("first_id")), _block(F.col("last_id"))))
    held = ids.join(near, "at").filter(F.col("msg_id").between(F.col("first_id"), F.col("last_id")))
    return messages.join(held.select("msg_id"), "msg_id", "left_anti").select(*messages.columns)
