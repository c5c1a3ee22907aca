"""Writers for the message topic and an external keyed store.

Both need their Spark connector on the classpath (the Kafka source/sink and
the Cassandra connector); offline, the file tables in ``keyed`` play these
roles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwatch.operators.readings import encode_readings


def topic_records(readings: DataFrame) -> DataFrame:
    """Readings as unkeyed topic records: a ``value`` column of UTF-8 JSON."""
    return encode_readings(readings).select(F.encode("json", "UTF-8").alias("value"))


def publish_readings(readings: DataFrame, servers: str, topic: str) -> None:
    """Publish readings to a topic as wire JSON (batch)."""
    (topic_records(readings).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_readings_stream(readings: DataFrame, servers: str, topic: str, checkpoint: str,
                            trigger: dict | None = None):
    """Publish a stream of readings to a topic as wire JSON; returns the query."""
    writer = (topic_records(readings).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def write_keyed_store(df: DataFrame, keyspace: str, table: str) -> None:
    """Append rows to a Cassandra table; its primary key makes every write an upsert."""
    (df.write.format("org.apache.spark.sql.cassandra").mode("append")
     .options(keyspace=keyspace, table=table).save())
