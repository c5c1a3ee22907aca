"""Archiving the raw topic before the broker drops it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckwatch.operators import archive, offsets
from deckwatch.sinks import keyed, snapshots
from deckwatch.streaming.jobs import each_batch, non_empty

MESSAGE_COLUMNS = ["msg_id", "topic", "kafka_partition", "kafka_offset", "broker_ts", "value"]
ARCHIVE_SCHEMA = ("msg_id BIGINT, topic STRING, kafka_partition INT, kafka_offset BIGINT, broker_ts TIMESTAMP, "
                  "value BINARY, arrival_date DATE")


def archive_topic(raw: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Store every message of the topic once, payloads unchanged, and report missing offsets.

    ``folder`` gets three tables: the messages, the offset ranges held and the
    gaps noticed. The ranges also tell which messages are new, so a replayed
    batch, a repeated file or a fresh checkpoint adds nothing. After a crash
    between two writes, the next run finds the stored messages by their id.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark, ranges = batch.sparkSession, f"{folder}/ranges"
        held = snapshots.read(spark, ranges, archive.RANGE_SCHEMA)
        # Not kept in memory: the ranges need no payloads, so reading the files again costs less.
        new = offsets.not_taken(batch.dropDuplicates(["msg_id"]), held)
        keyed.insert_new(new.select(*MESSAGE_COLUMNS, F.to_date("broker_ts").alias("arrival_date")),
                         f"{folder}/messages", ["msg_id"], partition_by=["arrival_date"])
        snapshots.replace(archive.with_archived(held, new), ranges, str(batch_id))
        gaps = f"{folder}/gaps"
        snapshots.replace(archive.gap_report(snapshots.read(spark, ranges, archive.RANGE_SCHEMA),
                                             read_gaps(spark, folder)), gaps, str(batch_id))

    each_batch(raw, non_empty(step), checkpoint, trigger)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived messages."""
    return keyed.table_rows(spark, f"{folder}/messages", MESSAGE_COLUMNS, ARCHIVE_SCHEMA)


def read_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every gap noticed so far, the closed ones included."""
    return snapshots.read(spark, f"{folder}/gaps", archive.GAP_SCHEMA)


def read_held_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The offset ranges that the archive holds."""
    return archive.held_ranges(snapshots.read(spark, f"{folder}/ranges", archive.RANGE_SCHEMA))
