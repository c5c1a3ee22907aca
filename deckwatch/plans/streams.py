"""Named streaming jobs: each takes (spark, tables_dir) and returns a DataFrame.

Each job reads ``sensor_messages`` (and ``manual_overrides``) under
``tables_dir`` as a file stream, runs to the end of what has landed with an
``availableNow`` trigger in a fresh folder under the storage root, and
returns its sink table, so it can be compared with the batch job of the
same name without the ``stream_`` prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deckwatch.operators import monitor as mon
from deckwatch.plans import jobs as tables
from deckwatch.session import run_folder, use_utc
from deckwatch.sinks import keyed, snapshots
from deckwatch.sources import tables as src
from deckwatch.streaming import archive, jobs as sj
from deckwatch.streaming.source import message_stream, override_stream


def _start(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, str]:
    use_utc(spark)
    return message_stream(spark, src.table_path(tables_dir, "sensor_messages")), \
        run_folder(spark, job)


def stream_window_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute aggregates in complete output mode; the last snapshot."""
    raw, folder = _start(spark, tables_dir, "stream_window_complete")
    sj.window_complete(raw, folder + "/snapshot", folder + "/checkpoint")
    return keyed.read(spark, folder + "/snapshot")


def stream_window_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute aggregates with a one-minute watermark; late readings dropped.

    Changed windows are upserted into a copy of the history, too.
    """
    raw, folder = _start(spark, tables_dir, "stream_window_update")
    tables.create_history(src.history(spark, tables_dir), folder + "/history")
    sj.watermark_windows(raw, folder + "/windows", folder + "/checkpoint", history_path=folder + "/history")
    return sj.read_windows(spark, folder + "/windows")


def stream_window_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute aggregates emitted once, final, when the watermark passes them."""
    raw, folder = _start(spark, tables_dir, "stream_window_final")
    sj.watermark_windows(raw, folder + "/windows", folder + "/checkpoint",
                         final_path=folder + "/final")
    return keyed.table_rows(spark, folder + "/final", sj.WINDOW_COLUMNS, sj.WINDOW_SCHEMA)


def minute_aggregates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream job: decode, aggregate per minute, upsert into the history.

    Messages that can't be decoded go to a quarantine table beside the history.
    """
    raw, folder = _start(spark, tables_dir, "minute_aggregates_job")
    history = folder + "/history"
    tables.create_history(src.history(spark, tables_dir), history)
    sj.minute_aggregates(raw, history, folder + "/checkpoint",
                         quarantine_path=folder + "/quarantine")
    return tables.read_history(spark, history)


def stream_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aggregate job stopped and started again from its checkpoint.

    The second start finds every landed file committed in the checkpoint
    and leaves the history unchanged.
    """
    raw, folder = _start(spark, tables_dir, "stream_resume")
    history = folder + "/history"
    tables.create_history(src.history(spark, tables_dir), history)
    sj.minute_aggregates(raw, history, folder + "/checkpoint")
    again = message_stream(spark, src.table_path(tables_dir, "sensor_messages"))
    sj.minute_aggregates(again, history, folder + "/checkpoint")
    return tables.read_history(spark, history)


def live_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard consumer fanning each batch out to four tables; their tally."""
    tables.checked_lookups(spark, tables_dir)
    raw, folder = _start(spark, tables_dir, "live_monitor_job")
    sj.live_monitor(raw, src.rules(spark, tables_dir), folder + "/tables",
                    folder + "/checkpoint")
    return sj.live_monitor_tally(spark, folder + "/tables")


def stream_monitor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running monitor counters after all input."""
    raw, folder = _start(spark, tables_dir, "stream_monitor_summary")
    sj.monitor_counters(raw, src.rules(spark, tables_dir), folder + "/snapshot",
                        folder + "/checkpoint")
    return sj.read_monitor_counters(spark, folder + "/snapshot")


def stream_latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running latest value per catalog type, defaults for types not seen."""
    tables.checked_lookups(spark, tables_dir)
    raw, folder = _start(spark, tables_dir, "stream_latest_values")
    catalog = src.catalog(spark, tables_dir)
    sj.latest_value_state(raw, catalog, folder + "/snapshot", folder + "/checkpoint")
    return mon.with_defaults(sj.read_latest_state(spark, folder + "/snapshot"), catalog)


def stream_series_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-type buffer of the 20 newest readings after all input."""
    tables.checked_lookups(spark, tables_dir)
    raw, folder = _start(spark, tables_dir, "stream_series_tail")
    sj.series_tail_state(raw, src.catalog(spark, tables_dir), folder + "/state",
                         folder + "/checkpoint")
    return sj.read_series_tail(spark, folder + "/state")


def stream_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of undecodable messages after all input."""
    raw, folder = _start(spark, tables_dir, "stream_rejected")
    sj.rejected_message_stream(raw, folder + "/quarantine", folder + "/checkpoint")
    return tables.read_rejects(spark, folder + "/quarantine")


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with producer retries within ten minutes of arrival dropped."""
    raw, folder = _start(spark, tables_dir, "stream_dedup")
    sj.drop_retries(raw, folder + "/kept", folder + "/checkpoint")
    return sj.read_kept(spark, folder + "/kept")


def stream_threshold_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms table fed by the stream after all input."""
    tables.checked_lookups(spark, tables_dir)
    raw, folder = _start(spark, tables_dir, "stream_threshold_alarms")
    sj.threshold_alarm_stream(raw, src.rules(spark, tables_dir), folder + "/alarms",
                              folder + "/checkpoint")
    return tables.read_alarms(spark, folder + "/alarms")


def stream_alert_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert outbox fed by the stream after all input."""
    raw, folder = _start(spark, tables_dir, "stream_alert_outbox")
    sj.alert_outbox_stream(raw, folder + "/outbox", folder + "/checkpoint")
    return tables.read_outbox(spark, folder + "/outbox")


def stream_event_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per second of arrival, computed on the stream."""
    raw, folder = _start(spark, tables_dir, "stream_event_rate")
    sj.arrival_rate(raw, folder + "/rate", folder + "/checkpoint")
    return sj.read_arrival_rate(spark, folder + "/rate")


MERGED_SCHEMA = ("event_id BIGINT, ts TIMESTAMP, sensor_id STRING, sensor_type STRING, "
                 "value DOUBLE, parking_lot STRING, floor STRING, section STRING, unit STRING, "
                 "manual BOOLEAN, event_date DATE")


def stream_override_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and applied overrides merged on the stream."""
    tables.checked_lookups(spark, tables_dir)
    raw, folder = _start(spark, tables_dir, "stream_override_merge")
    ov = override_stream(spark, src.table_path(tables_dir, "manual_overrides"))
    sj.override_merge(raw, ov, src.catalog(spark, tables_dir), folder + "/merged",
                      folder + "/checkpoint")
    return keyed.table_rows(spark, folder + "/merged",
                            [c.split()[0] for c in MERGED_SCHEMA.split(", ")[:-1]], MERGED_SCHEMA)


def stream_device_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages of silent devices after all input, the lasting ones included."""
    raw, folder = _start(spark, tables_dir, "stream_device_outages")
    sj.device_outage_stream(raw, folder + "/outages", folder + "/checkpoint")
    return snapshots.read(spark, folder + "/outages", sj.OUTAGE_SCHEMA)


def topic_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the raw topic, each message once; the offset ranges held after all input."""
    raw, folder = _start(spark, tables_dir, "topic_archive_job")
    archive.archive_topic(raw, folder + "/archive", folder + "/checkpoint")
    return archive.read_held_ranges(spark, folder + "/archive")
