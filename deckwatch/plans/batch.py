"""Named batch jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the landed tables (``sensor_messages.parquet`` and the
lookups). Every job decodes what it needs from the raw messages and lets
Catalyst prune the columns it does not use. Jobs run in UTC.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckwatch.operators import alarms as al
from deckwatch.operators import forecast, history as hist, incidents
from deckwatch.operators import monitor as mon
from deckwatch.operators import readings as rd
from deckwatch.operators import series, thresholds, windows
from deckwatch.operators import context, drift, early_warning, utilisation
from deckwatch.operators.anomalies import sensor_anomalies as far_readings
from deckwatch.operators.lookups import lookup_problems
from deckwatch.session import materialize, use_utc
from deckwatch.sources import tables as src


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return rd.decode_readings(src.messages(spark, tables_dir))


def _known(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.known_readings(_readings(spark, tables_dir), src.catalog(spark, tables_dir))


def _alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.threshold_alarms(_readings(spark, tables_dir), src.rules(spark, tables_dir))


def _acked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.acknowledged_alarms(_alarms(spark, tables_dir), src.acks(spark, tables_dir))


# -- ingest -----------------------------------------------------------------

def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed message decoded into one typed reading per msg_id."""
    return _readings(spark, tables_dir)


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be decoded, with the reason."""
    use_utc(spark)
    return rd.rejected_messages(src.messages(spark, tables_dir))


def deduplicated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with producer retries (identical payloads) collapsed."""
    use_utc(spark)
    return rd.deduplicate_payloads(src.messages(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered or landed more than once."""
    use_utc(spark)
    return rd.duplicate_deliveries(src.messages(spark, tables_dir))


def restamped_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stamped with the processing time, event time kept."""
    return rd.restamp(_readings(spark, tables_dir))


def encode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings serialised back to wire JSON."""
    return rd.encode_readings(_readings(spark, tables_dir))


def enriched_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with catalog unit, description, range and display labels."""
    return rd.enrich(_readings(spark, tables_dir), src.catalog(spark, tables_dir))


def known_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of catalog sensor types only."""
    return _known(spark, tables_dir)


def unknown_sensor_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor type spellings the catalog does not know, with volumes."""
    return rd.unknown_sensor_types(_readings(spark, tables_dir), src.catalog(spark, tables_dir))


def clamped_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known readings clamped into the catalog range."""
    return rd.clamped_readings(_known(spark, tables_dir), src.catalog(spark, tables_dir))


def out_of_range_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known readings outside the catalog range, with the excess."""
    return rd.out_of_range_readings(_known(spark, tables_dir), src.catalog(spark, tables_dir))


def timestamp_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with missing event time or event time after arrival."""
    return rd.timestamp_anomalies(_readings(spark, tables_dir))


def ingest_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival lag per sensor type and arrival hour."""
    return rd.ingest_lag_stats(_readings(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings behind the one-minute arrival watermark."""
    return series.late_readings(_readings(spark, tables_dir))


def step_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings jumping more than a tenth of the range from the device's previous one."""
    return series.step_violations(_known(spark, tables_dir), src.catalog(spark, tables_dir))


def merged_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings plus applied operator overrides as manual readings."""
    return rd.merge_overrides(_readings(spark, tables_dir), src.overrides(spark, tables_dir),
                              src.catalog(spark, tables_dir))


def override_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator override with its status."""
    use_utc(spark)
    return rd.override_audit(src.overrides(spark, tables_dir), src.catalog(spark, tables_dir))


def lookup_tables_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems found in the sensor catalog and alarm rules."""
    use_utc(spark)
    return lookup_problems(src.catalog(spark, tables_dir), src.rules(spark, tables_dir))


# -- windows ----------------------------------------------------------------

def minute_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """avg/min/max value per sensor type and one-minute event-time window."""
    return windows.minute_window_stats(_readings(spark, tables_dir))


def window_stats_by_length(spark: SparkSession, tables_dir: str,
                           length_s: int = 900) -> DataFrame:
    """Window aggregates with reading counts for any window length."""
    return windows.window_stats(_readings(spark, tables_dir), length_s, with_count=True)


def sensor_window_stats(spark: SparkSession, tables_dir: str,
                        length_s: int = 300) -> DataFrame:
    """Per-device window aggregates."""
    rows = _readings(spark, tables_dir).filter(F.col("sensor_id").isNotNull())
    return windows.window_stats(rows, length_s, keys=("sensor_id",), with_count=True)


def location_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly aggregates per parking lot, floor and sensor type."""
    return windows.location_window_stats(_readings(spark, tables_dir))


def event_rate(spark: SparkSession, tables_dir: str, length_s: int = 1) -> DataFrame:
    """Events per second of arrival."""
    return windows.event_rate(_readings(spark, tables_dir), length_s)


def silent_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes in which a catalog type sent nothing, inside its active span."""
    return windows.silent_minutes(_known(spark, tables_dir))


def approx_active_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting devices per hour."""
    return windows.approx_active_sensors(_readings(spark, tables_dir))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 per catalog type and hour."""
    return windows.approx_value_quantiles(_known(spark, tables_dir))


# -- alarms -----------------------------------------------------------------

def threshold_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alarm per reading that crosses its type's thresholds."""
    return _alarms(spark, tables_dir)


def proximity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical alert for every distance reading below 50 cm."""
    return al.proximity_alerts(_readings(spark, tables_dir))


def acknowledged_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms with their acknowledgement state."""
    return _acked(spark, tables_dir)


def active_alarm_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unacknowledged critical and warning counts."""
    return al.active_alarm_counts(_acked(spark, tables_dir))


def recent_alarms(spark: SparkSession, tables_dir: str, sensor_type: str | None = None,
                  severity: str | None = None, n: int = 10) -> DataFrame:
    """Newest alarms, optionally filtered."""
    return al.newest_alarms(_alarms(spark, tables_dir), src.acks(spark, tables_dir),
                            sensor_type, severity, n)


def alarm_counts_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm volume per minute, type and severity."""
    return al.alarm_counts_by_minute(_acked(spark, tables_dir))


def alarm_ack_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acknowledgement latency per type and severity."""
    return al.alarm_ack_latency(_acked(spark, tables_dir))


def alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive alarming readings per device."""
    return series.alarm_episodes(_readings(spark, tables_dir), src.rules(spark, tables_dir))


def top_alarming_sensors(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Devices raising the most alarms."""
    return al.top_alarming_sensors(_alarms(spark, tables_dir), k)


def unacked_alarm_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open alarms per sensor type and the oldest one."""
    return al.unacked_alarm_backlog(_acked(spark, tables_dir))


def orphan_acks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acknowledgements that match no alarm."""
    return al.orphan_acks(src.acks(spark, tables_dir), _alarms(spark, tables_dir),
                          src.messages(spark, tables_dir))


# -- monitor ----------------------------------------------------------------

def monitor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counters of the monitor page."""
    return mon.monitor_summary(_readings(spark, tables_dir), src.rules(spark, tables_dir))


def latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value per catalog type, default before any reading."""
    return mon.latest_values(_known(spark, tables_dir), src.catalog(spark, tables_dir))


def series_tail(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Last n readings of each catalog type."""
    return mon.series_tail(_known(spark, tables_dir), n)


def recent_events(spark: SparkSession, tables_dir: str, sensor_type: str | None = None,
                  n: int = 50) -> DataFrame:
    """Newest readings by arrival, optionally of one type."""
    return mon.recent_events(_readings(spark, tables_dir), sensor_type, n)


def event_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display rows of the event feed."""
    return mon.event_feed_rows(_readings(spark, tables_dir), src.catalog(spark, tables_dir),
                               src.rules(spark, tables_dir))


def sensor_latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every device."""
    return mon.sensor_latest_values(_readings(spark, tables_dir))


def sensor_series_tail(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Last n readings of every device."""
    rows = _readings(spark, tables_dir)
    return mon.series_tail(rows, n, key="sensor_id")


def stale_sensors(spark: SparkSession, tables_dir: str, limit_s: float = 900) -> DataFrame:
    """Devices silent for longer than the limit."""
    return mon.stale_sensors(_readings(spark, tables_dir), limit_s)


def busiest_sensors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Devices with most readings."""
    return mon.busiest_sensors(_readings(spark, tables_dir), k)


def sensor_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device maintenance report."""
    readings = materialize(_readings(spark, tables_dir))
    catalog = src.catalog(spark, tables_dir)
    known = rd.known_readings(readings, catalog)
    return mon.sensor_health_report(
        readings, known, rd.out_of_range_readings(known, catalog),
        series.step_violations(known, catalog),
        al.threshold_alarms(readings, src.rules(spark, tables_dir)))


def daily_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report per catalog type."""
    return mon.daily_type_summary(_known(spark, tables_dir), src.catalog(spark, tables_dir),
                                  src.rules(spark, tables_dir))


# -- aggregate history ------------------------------------------------------

def aggregate_history_range(spark: SparkSession, tables_dir: str,
                            sensor_type: str = "temperature",
                            start: datetime = datetime(2026, 3, 1, 18, 0),
                            end: datetime = datetime(2026, 3, 2, 0, 30)) -> DataFrame:
    """Stored aggregates of one type in [start, end), oldest first."""
    use_utc(spark)
    return hist.history_range(src.history(spark, tables_dir), sensor_type, start, end)


def aggregate_history_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored versus recomputed minute aggregates: stale, missing, orphan."""
    computed = windows.minute_window_stats(_readings(spark, tables_dir))
    return hist.reconcile(src.history(spark, tables_dir), computed)


def occupancy_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current occupancy per parking lot and floor from each device's latest reading."""
    return mon.occupancy_by_location(_readings(spark, tables_dir))


def sensor_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day, the share of spanned minutes that had a reading."""
    return mon.sensor_uptime(_readings(spark, tables_dir))


def alarm_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm episodes that overlap at one place, as one incident each."""
    return incidents.alarm_incidents(_readings(spark, tables_dir), src.rules(spark, tables_dir))


def alarm_flapping(spark: SparkSession, tables_dir: str, most: int = incidents.FLAPS_AN_HOUR) -> DataFrame:
    """Devices whose alarms open and clear too often, to tune thresholds."""
    return incidents.alarm_flapping(_readings(spark, tables_dir), src.rules(spark, tables_dir), most)


def alarm_threshold_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each possible alarm threshold would have caused on the recorded readings."""
    return thresholds.threshold_backtest(_readings(spark, tables_dir), src.catalog(spark, tables_dir),
                                         src.rules(spark, tables_dir))


def sensor_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from what the same device reported in the hour before."""
    return far_readings(_known(spark, tables_dir))


def next_hour_forecast(spark: SparkSession, tables_dir: str,
                       split: datetime = datetime(2026, 3, 3)) -> DataFrame:
    """Each parking lot's mean value per sensor type, forecast one hour ahead."""
    return forecast.next_hour_forecast(_known(spark, tables_dir), src.catalog(spark, tables_dir), split)


def alarm_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the other kinds of sensor on an alarm's floor last reported."""
    return context.alarm_context(_readings(spark, tables_dir), src.catalog(spark, tables_dir),
                                 src.rules(spark, tables_dir))


def occupancy_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full each floor was per hour, weighted by time."""
    return utilisation.occupancy_utilisation(_readings(spark, tables_dir), src.catalog(spark, tables_dir))


def sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far and how fast each device drifts away from its neighbours."""
    return drift.sensor_drift(_known(spark, tables_dir), src.catalog(spark, tables_dir))


def alarm_early_warning(spark: SparkSession, tables_dir: str, split: datetime = datetime(2026, 3, 3)) -> DataFrame:
    """How likely each device is to raise a critical alarm within the next hour."""
    return early_warning.alarm_early_warning(_readings(spark, tables_dir), src.rules(spark, tables_dir), split)
