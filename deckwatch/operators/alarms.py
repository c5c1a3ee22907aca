"""Threshold alarms, proximity alerts and alarm bookkeeping.

Rules are data: ``direction`` 1 alarms at or above a threshold and -1 at or
below it, critical tested first. Multiplying both sides by the direction
turns both cases into one ``>=`` test. Null and NaN values never alarm (in
Spark ``NaN >= x`` is true, so NaN is excluded explicitly).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwatch.functions import labels
from deckwatch.operators.lookups import bounded_broadcast, rules_lookup

# Columns of an alarm row.
ALARM_COLUMNS = ["alarm_id", "ts", "broker_ts", "sensor_id", "sensor_type", "value",
                 "severity", "message", "parking_lot", "floor", "section"]
# Columns of an alert outbox row.
OUTBOX_COLUMNS = ["event_id", "ts", "value", "message"]
# Distance below which the server raises a proximity alert, in cm.
PROXIMITY_LIMIT_CM = 50.0


def with_severity(readings: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Readings with ``severity`` and the rule's alarm ``message`` (null when none).

    The rules are broadcast, so this is a map-side lookup on every reading.
    """
    joined = readings.join(rules_lookup(rules), "sensor_type", how)
    v = F.col("value") * F.col("direction")
    crit = F.col("critical") * F.col("direction")
    warn = F.col("warning") * F.col("direction")
    number = labels.is_number(F.col("value")) & F.col("direction").isNotNull()
    severity = (F.when(number & (v >= crit), F.lit("critical"))
                .when(number & (v >= warn), F.lit("warning")))
    message = (F.when(F.col("severity") == "critical", F.col("critical_message"))
               .when(F.col("severity") == "warning", F.col("warning_message")))
    return (joined.withColumn("severity", severity).withColumn("message", message)
            .drop("direction", "warning", "critical", "warning_message", "critical_message"))


def threshold_alarms(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """At most one alarm per reading that crosses its type's thresholds."""
    flagged = with_severity(readings, rules).filter(F.col("severity").isNotNull())
    return flagged.select(F.col("msg_id").alias("alarm_id"), "ts", "broker_ts", "sensor_id",
                          "sensor_type", "value", "severity", "message",
                          "parking_lot", "floor", "section")


def proximity_alerts(readings: DataFrame, limit_cm: float = PROXIMITY_LIMIT_CM) -> DataFrame:
    """A critical alert for each distance reading strictly below the limit.

    A reading lacking any location part raises no alert.
    """
    hit = ((F.col("sensor_type") == "distance") & labels.is_number(F.col("value"))
           & (F.col("value") < F.lit(float(limit_cm)))
           & F.col("parking_lot").isNotNull() & F.col("floor").isNotNull()
           & F.col("section").isNotNull())
    return readings.filter(hit).select(
        F.col("msg_id").alias("event_id"), "ts", "broker_ts", "sensor_id", "value",
        labels.proximity_message(F.col("value"), F.col("parking_lot"), F.col("floor"),
                                 F.col("section")).alias("message"))


def ack_summary(acks: DataFrame) -> DataFrame:
    """Per alarm id: first ack time and distinct (acked_ts, operator) pairs.

    Aggregated before any join, so an alarm acknowledged many times costs one
    row; the distinct count is split by Spark into two partial aggregates.
    """
    return acks.groupBy("alarm_id").agg(
        F.min("acked_ts").alias("first_acked_ts"),
        F.count_distinct(F.struct("acked_ts", "operator")).alias("ack_rows"))


def acknowledged_alarms(alarms: DataFrame, acks: DataFrame) -> DataFrame:
    """Alarms with acknowledged flag, first ack time and ack count.

    Acks of unknown ids are ignored; repeated acks add no rows.
    """
    joined = alarms.join(ack_summary(acks), "alarm_id", "left")
    return joined.select(*ALARM_COLUMNS,
                         F.col("first_acked_ts").isNotNull().alias("acknowledged"),
                         "first_acked_ts",
                         F.coalesce("ack_rows", F.lit(0)).cast("bigint").alias("ack_rows"))


def active_alarm_counts(acked: DataFrame) -> DataFrame:
    """One row: unacknowledged critical and warning counts and their sum."""
    open_ = ~F.col("acknowledged")
    counts = acked.agg(
        F.count_if(open_ & (F.col("severity") == "critical")).alias("critical"),
        F.count_if(open_ & (F.col("severity") == "warning")).alias("warning"))
    return counts.select("critical", "warning",
                         (F.col("critical") + F.col("warning")).alias("active"))


def recent_alarms(acked: DataFrame, sensor_type: str | None = None,
                  severity: str | None = None, n: int = 10) -> DataFrame:
    """Newest ``n`` alarms by arrival, after the optional filters."""
    rows = acked
    if sensor_type is not None:
        rows = rows.filter(F.col("sensor_type") == sensor_type)
    if severity is not None:
        rows = rows.filter(F.col("severity") == severity)
    top = rows.orderBy(F.col("broker_ts").desc(), F.col("alarm_id").desc()).limit(int(n))
    ranked = top.withColumn("pos", F.row_number().over(
        _global_order(F.col("broker_ts").desc(), F.col("alarm_id").desc())))
    return ranked.select(F.col("pos").cast("int").alias("pos"), "alarm_id", "ts", "broker_ts",
                         "sensor_type", "value", "severity", "message", "acknowledged")


def newest_alarms(alarms: DataFrame, acks: DataFrame, sensor_type: str | None = None,
                  severity: str | None = None, n: int = 10) -> DataFrame:
    """The alarm feed computed from the alarms themselves: newest first, then acks.

    The newest ``n`` alarms are picked before any acknowledgement is looked
    at, so only their (at most ``n``) ids are broadcast to the acks instead
    of joining every alarm with every acknowledgement.
    """
    rows = alarms
    if sensor_type is not None:
        rows = rows.filter(F.col("sensor_type") == sensor_type)
    if severity is not None:
        rows = rows.filter(F.col("severity") == severity)
    top = rows.orderBy(F.col("broker_ts").desc(), F.col("alarm_id").desc()).limit(int(n))
    # At most n ids, n being the feed size.
    ids = F.broadcast(top.select("alarm_id"))
    return recent_alarms(acknowledged_alarms(top, acks.join(ids, "alarm_id", "left_semi")),
                         None, None, n)


def _global_order(*cols):
    from pyspark.sql import Window
    return Window.orderBy(*cols)


def alarm_counts_by_minute(acked: DataFrame) -> DataFrame:
    rows = acked.filter(F.col("ts").isNotNull())
    return (rows.select(F.date_trunc("minute", "ts").alias("minute_start"), "sensor_type",
                        "severity", "acknowledged")
            .groupBy("minute_start", "sensor_type", "severity")
            .agg(F.count(F.lit(1)).alias("alarms"),
                 F.count_if("acknowledged").alias("acknowledged")))


def alarm_ack_latency(acked: DataFrame) -> DataFrame:
    latency = F.when(F.col("acknowledged"),
                     (F.unix_micros("first_acked_ts") - F.unix_micros("broker_ts")) / 1e6)
    return (acked.select("sensor_type", "severity", "acknowledged", latency.alias("lat"))
            .groupBy("sensor_type", "severity")
            .agg(F.count(F.lit(1)).alias("alarms"),
                 F.count_if(~F.col("acknowledged")).alias("unacknowledged"),
                 F.avg("lat").alias("avg_latency_s"), F.max("lat").alias("max_latency_s")))


def unacked_alarm_backlog(acked: DataFrame) -> DataFrame:
    open_ = acked.filter(~F.col("acknowledged"))
    return open_.groupBy("sensor_type").agg(
        F.count_if(F.col("severity") == "critical").alias("critical"),
        F.count_if(F.col("severity") == "warning").alias("warning"),
        F.min("broker_ts").alias("oldest_broker_ts"))


def top_alarming_sensors(alarms: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` devices with most alarms, ties by sensor id."""
    counts = (alarms.filter(F.col("sensor_id").isNotNull())
              .groupBy("sensor_id")
              .agg(F.count(F.lit(1)).alias("alarms"),
                   F.count_if(F.col("severity") == "critical").alias("critical")))
    order = (F.col("alarms").desc(), F.col("sensor_id").asc())
    top = counts.orderBy(*order).limit(int(k))
    return top.select(F.row_number().over(_global_order(*order)).cast("int").alias("rank"),
                      "sensor_id", "alarms", "critical")


def orphan_acks(acks: DataFrame, alarms: DataFrame, messages: DataFrame) -> DataFrame:
    """Acknowledged ids that are no alarm, split into non-alarm messages and unknown ids."""
    per_id = acks.groupBy("alarm_id").agg(F.count(F.lit(1)).alias("ack_rows"),
                                         F.min("acked_ts").alias("first_acked_ts"))
    orphans = per_id.join(alarms.select("alarm_id"), "alarm_id", "left_anti")
    # Orphans are few next to the messages: probe the messages with them
    # (broadcast when their size allows) instead of shuffling every msg_id.
    ids = bounded_broadcast(orphans.select(F.col("alarm_id").alias("msg_id")))
    known_ids = (messages.select("msg_id").join(ids, "msg_id", "left_semi").distinct()
                 .select(F.col("msg_id").alias("alarm_id"), F.lit(True).alias("is_msg")))
    tagged = orphans.join(known_ids, "alarm_id", "left")
    return tagged.select("alarm_id",
                         F.when(F.col("is_msg"), F.lit("not_alarm"))
                         .otherwise(F.lit("unknown_id")).alias("kind"),
                         "ack_rows", "first_acked_ts")
