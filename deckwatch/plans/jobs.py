"""Jobs that maintain tables: alarms, alert outbox, readings, aggregate history.

Each library function takes the DataFrame to store and the table path. The
named jobs of (spark, tables_dir) run them into a fresh folder under the
session's storage root and return the table as it is after the job.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckwatch.operators import alarms as al
from deckwatch.operators import history as hist
from deckwatch.operators import readings as rd
from deckwatch.operators import incidents, versions, windows
from deckwatch.operators.lookups import require_valid_lookups
from deckwatch.session import materialize, run_folder, use_utc
from deckwatch.sinks import keyed, snapshots
from deckwatch.sources import tables as src

# Stored schemas of the maintained tables (partition column last).
ALARMS_TABLE_SCHEMA = ("alarm_id BIGINT, ts TIMESTAMP, broker_ts TIMESTAMP, sensor_id STRING, "
                       "sensor_type STRING, value DOUBLE, severity STRING, message STRING, "
                       "parking_lot STRING, floor STRING, section STRING, arrival_date DATE")
OUTBOX_TABLE_SCHEMA = ("event_id BIGINT, ts TIMESTAMP, value DOUBLE, message STRING, "
                       "arrival_date DATE")
READINGS_TABLE_SCHEMA = ("msg_id BIGINT, broker_ts TIMESTAMP, ts TIMESTAMP, sensor_id STRING, "
                         "sensor_type STRING, value DOUBLE, parking_lot STRING, floor STRING, "
                         "section STRING, unit STRING, description STRING, event_date DATE")
QUARANTINE_TABLE_SCHEMA = ("msg_id BIGINT, broker_ts TIMESTAMP, reason STRING, payload STRING, "
                           "arrival_date DATE")
HISTORY_TABLE_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, sensor_type STRING, "
                        "avg_value DOUBLE, min_value DOUBLE, max_value DOUBLE, window_date DATE")

# Default range rebuilt by the history backfill.
BACKFILL_FROM = datetime(2026, 3, 2, 0, 0)
BACKFILL_TO = datetime(2026, 3, 2, 1, 0)


# -- table writers ----------------------------------------------------------

def store_by_arrival(rows: DataFrame, path: str, key: str, columns: list[str]) -> None:
    """Append rows whose key is not stored yet, partitioned by the date of arrival."""
    keyed.insert_new(rows.select(*columns, F.to_date("broker_ts").alias("arrival_date")), path,
                     [key], partition_by=["arrival_date"])


def store_alarms(alarms: DataFrame, path: str) -> None:
    """Append alarms not yet stored, keyed by alarm_id."""
    store_by_arrival(alarms, path, "alarm_id", al.ALARM_COLUMNS)


def read_alarms(spark: SparkSession, path: str) -> DataFrame:
    return keyed.table_rows(spark, path, al.ALARM_COLUMNS, ALARMS_TABLE_SCHEMA)


def store_outbox(alerts: DataFrame, path: str) -> None:
    """Append proximity alerts not yet in the outbox, keyed by event_id."""
    store_by_arrival(alerts, path, "event_id", al.OUTBOX_COLUMNS)


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    return keyed.table_rows(spark, path, al.OUTBOX_COLUMNS, OUTBOX_TABLE_SCHEMA)


def store_rejects(rejects: DataFrame, path: str) -> None:
    """Append undecodable messages to the quarantine, keyed by msg_id."""
    store_by_arrival(rejects, path, "msg_id", REJECT_COLUMNS)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return keyed.table_rows(spark, path, REJECT_COLUMNS, QUARANTINE_TABLE_SCHEMA)


REJECT_COLUMNS = ["msg_id", "broker_ts", "reason", "payload"]
READINGS_TABLE_COLUMNS = [*rd.READING_COLUMNS, "event_date"]


def replace_readings(readings: DataFrame, path: str) -> None:
    """Write readings partitioned by event date, replacing the dates they cover."""
    keyed.replace_partitions(readings.withColumn("event_date", F.to_date("ts")), path,
                             ["event_date"])


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    return keyed.table_rows(spark, path, READINGS_TABLE_COLUMNS, READINGS_TABLE_SCHEMA)


def create_history(stored: DataFrame, path: str) -> None:
    """Create the managed history table from an existing export of it."""
    snapshots.replace(_dated(stored.select(*hist.HISTORY_COLUMNS)), path, "created", "window_date")


def _dated(windows_: DataFrame) -> DataFrame:
    return windows_.withColumn("window_date", F.to_date("window_start"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return snapshots.read(spark, path, HISTORY_TABLE_SCHEMA).select(*hist.HISTORY_COLUMNS)


def upsert_history(computed: DataFrame, path: str, batch_tag: str) -> None:
    """Merge computed aggregates into the history; the newest value per key wins.

    Only the dates the computed rows touch are read and rewritten. They change
    all at once, and doing it again changes nothing.
    """
    spark = computed.sparkSession
    new = hist.storable(computed)
    # At most one row for each day that the computed rows touch.
    touched = F.broadcast(_dated(new).select("window_date").distinct())
    affected = snapshots.read(spark, path, HISTORY_TABLE_SCHEMA).join(touched, "window_date", "left_semi")
    snapshots.replace(_dated(hist.merge(affected.select(*hist.HISTORY_COLUMNS), new)), path, batch_tag, "window_date")


def backfill_history(computed: DataFrame, path: str, start: datetime, end: datetime,
                     batch_tag: str) -> None:
    """Replace every stored row of [start, end) with the recomputed rows.

    Only the dates of that range are read and rewritten.
    """
    spark = computed.sparkSession
    first, last = start.date(), (end - timedelta(microseconds=1)).date()
    inside = F.col("window_date").between(F.lit(first), F.lit(last))
    stored = snapshots.read(spark, path, HISTORY_TABLE_SCHEMA).filter(inside).select(*hist.HISTORY_COLUMNS)
    days = [str(first + timedelta(days=i)) for i in range((last - first).days + 1)]
    snapshots.replace(_dated(hist.backfill(stored, computed, start, end)), path, batch_tag, "window_date",
                      emptied=days)


# Versions are stored by the hour that ends them; what was there before has version "0".
VERSIONS_TABLE_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, sensor_type STRING, avg_value DOUBLE, "
                         "min_value DOUBLE, max_value DOUBLE, valid_from TIMESTAMP, version STRING")


def publish_versions(rows: DataFrame, path: str) -> None:
    """Add the versions that are newer than all published ones; those never change again.

    They appear all at once. Doing it again adds nothing.
    """
    label = F.coalesce(F.date_format("valid_from", "yyyy-MM-dd-HH"), F.lit("0"))
    newest = max((part.split("=")[1] for part in snapshots.folders(rows.sparkSession, path)), default="")
    snapshots.replace(rows.withColumn("version", label).filter(F.col("version") > newest), path, "published", "version")


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every published version, with the time span in which it was the current one."""
    return versions.with_valid_to(snapshots.read(spark, path, VERSIONS_TABLE_SCHEMA))


ESCALATION_SCHEMA = ("sensor_id STRING, start_msg_id BIGINT, sensor_type STRING, critical_id BIGINT, "
                     "parking_lot STRING, floor STRING, section STRING, due_ts TIMESTAMP, "
                     "late_acked_ts TIMESTAMP, due_date DATE")


def store_escalations(escalations: DataFrame, path: str) -> None:
    """Append escalations not yet in the outbox, one per alarm episode."""
    keyed.insert_new(escalations.withColumn("due_date", F.to_date("due_ts")), path,
                     ["sensor_id", "start_msg_id"], partition_by=["due_date"])


# -- named jobs -------------------------------------------------------------

def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return rd.decode_readings(src.messages(spark, tables_dir))


def checked_lookups(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Catalog and rules, after stopping the job if either fails validation."""
    catalog, rules = src.catalog(spark, tables_dir), src.rules(spark, tables_dir)
    require_valid_lookups(catalog, rules)
    return catalog, rules


def alarm_table_write(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store threshold alarms keyed by alarm_id; return the stored table.

    ``path`` names the table to add to; without it the run makes a new one.
    """
    checked_lookups(spark, tables_dir)
    path = path or run_folder(spark, "alarm_table_write") + "/alarms"
    store_alarms(al.threshold_alarms(_readings(spark, tables_dir),
                                     src.rules(spark, tables_dir)), path)
    return read_alarms(spark, path)


def alert_outbox(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store proximity alerts in the outbox (at ``path``, or a new one); return the outbox."""
    path = path or run_folder(spark, "alert_outbox") + "/outbox"
    store_outbox(al.proximity_alerts(_readings(spark, tables_dir)), path)
    return read_outbox(spark, path)


def rejected_messages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Quarantine the messages that can't be decoded (at ``path``, or in a new table)."""
    use_utc(spark)
    path = path or run_folder(spark, "rejected_messages") + "/quarantine"
    store_rejects(rd.rejected_messages(src.messages(spark, tables_dir)), path)
    return read_rejects(spark, path)


def readings_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the landed topic into the readings table; quarantine the rejects."""
    use_utc(spark)
    folder = run_folder(spark, "readings_table_write")
    # Parse the topic once; both tables are written from the same rows. Parquet keeps
    # them in a fraction of the space that a checkpoint takes.
    decoded = rd.messages_once(src.messages(spark, tables_dir))
    keyed.write_new_table(decoded, folder + "/decoded.staging")
    parsed = keyed.read(spark, folder + "/decoded.staging", decoded.schema)
    replace_readings(parsed.filter(F.col("reason").isNull()).select(*rd.READING_COLUMNS),
                     folder + "/readings")
    store_rejects(parsed.filter(F.col("reason").isNotNull()), folder + "/quarantine")
    return read_readings(spark, folder + "/readings")


def aggregate_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge freshly computed minute aggregates into the keyed history."""
    path = run_folder(spark, "aggregate_history_upsert") + "/history"
    create_history(src.history(spark, tables_dir), path)
    upsert_history(windows.minute_window_stats(_readings(spark, tables_dir)), path, f"run-{uuid.uuid4().hex}")
    return read_history(spark, path)


def aggregate_history_backfill(spark: SparkSession, tables_dir: str,
                               start: datetime = BACKFILL_FROM,
                               end: datetime = BACKFILL_TO) -> DataFrame:
    """Rebuild the history of [start, end) from the raw topic."""
    path = run_folder(spark, "aggregate_history_backfill") + "/history"
    create_history(src.history(spark, tables_dir), path)
    backfill_history(windows.minute_window_stats(_readings(spark, tables_dir)), path, start,
                     end, f"run-{uuid.uuid4().hex}")
    return read_history(spark, path)


def alarm_escalations(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Put critical episodes that nobody acknowledged in time into an outbox; return the outbox."""
    _, rules = checked_lookups(spark, tables_dir)
    path = path or run_folder(spark, "alarm_escalations") + "/outbox"
    store_escalations(incidents.alarm_escalations(_readings(spark, tables_dir), rules,
                                                  src.acks(spark, tables_dir)), path)
    return keyed.table_rows(spark, path, [c.split()[0] for c in ESCALATION_SCHEMA.split(", ")[:-1]],
                            ESCALATION_SCHEMA)


def aggregate_history_versions(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish an hourly version of the minute aggregates (at ``path``, or in a new table); return all."""
    path = path or run_folder(spark, "aggregate_history_versions") + "/versions"
    rows = versions.window_versions(_readings(spark, tables_dir))
    publish_versions(versions.first_version(src.history(spark, tables_dir)).unionByName(rows), path)
    return read_versions(spark, path)
