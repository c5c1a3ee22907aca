"""Landed tables, one Parquet dataset each, under a tables folder.

Schemas are given explicitly so no job pays for inference and a drifted file
fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw topic messages as landed: one row per delivery (copies possible).
MESSAGES_SCHEMA = ("msg_id BIGINT, topic STRING, kafka_partition INT, kafka_offset BIGINT, "
                   "broker_ts TIMESTAMP, value BINARY")
# Values pushed by operators from the dashboard.
OVERRIDES_SCHEMA = ("override_id BIGINT, received_ts TIMESTAMP, client_id STRING, "
                    "sensor_type STRING, value_text STRING")
# Operator acknowledgements of alarms.
ACKS_SCHEMA = "alarm_id BIGINT, acked_ts TIMESTAMP, operator STRING"
# The sensor types with unit, text, valid range and display default.
CATALOG_SCHEMA = ("sensor_type STRING, unit STRING, description STRING, min_value DOUBLE, "
                  "max_value DOUBLE, default_value DOUBLE")
# Threshold rules per sensor type.
RULES_SCHEMA = ("sensor_type STRING, direction INT, warning DOUBLE, critical DOUBLE, "
                "warning_message STRING, critical_message STRING")
# Stored one-minute aggregates keyed by (sensor_type, window_start, window_end).
HISTORY_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, sensor_type STRING, "
                  "avg_value DOUBLE, min_value DOUBLE, max_value DOUBLE")

SCHEMAS = {
    "sensor_messages": MESSAGES_SCHEMA,
    "manual_overrides": OVERRIDES_SCHEMA,
    "alarm_acks": ACKS_SCHEMA,
    "sensor_catalog": CATALOG_SCHEMA,
    "alarm_rules": RULES_SCHEMA,
    "aggregate_history": HISTORY_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table by name with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_messages")


def overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "manual_overrides")


def acks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alarm_acks")


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_catalog")


def rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alarm_rules")


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "aggregate_history")
