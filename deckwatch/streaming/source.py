"""Streaming sources of topic messages.

Offline the topic is a folder of landed Parquet files with the columns of
``sensor_messages``; files are taken in order of modification, so
landing them in arrival order replays the topic in arrival order. Online, the Kafka source
is mapped onto the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckwatch.sinks.keyed import fs_path
from deckwatch.sources.tables import MESSAGES_SCHEMA, OVERRIDES_SCHEMA

# msg_id packs the topic partition above the offset: partition * 2^40 + offset.
PARTITION_SHIFT = 40


def stream_location(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a glob."""
    fs, p = fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def file_stream(spark: SparkSession, path: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_location(spark, path))


def message_stream(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic messages as a stream (columns of ``sensor_messages``).

    Rows stay as the files are split, so the number of tasks follows the size of
    a micro-batch.
    """
    return file_stream(spark, path, MESSAGES_SCHEMA, max_files_per_trigger)


def override_stream(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Operator overrides as a stream (columns of ``manual_overrides``)."""
    return file_stream(spark, path, OVERRIDES_SCHEMA, max_files_per_trigger)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str,
                         starting_offsets: str = "earliest",
                         max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The live topic mapped to the landed-message columns.

    Needs the Spark Kafka connector on the classpath. ``msg_id`` packs
    partition and offset, so it is unique per delivery and orders the
    messages of one partition by arrival.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    k = reader.load()
    return k.select(
        (F.col("partition").cast("bigint") * F.lit(1 << PARTITION_SHIFT)
         + F.col("offset")).alias("msg_id"),
        "topic", F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("broker_ts"),
        "value")
