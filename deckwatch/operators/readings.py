"""Readings: decoding landed messages and per-reading quality operators.

``decode_readings`` is the base of most other jobs. Landed copies of a message
(same ``msg_id``) are collapsed after decoding, so only the narrow decoded
columns are shuffled, never the raw payload bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckwatch.functions import labels
from deckwatch.functions.decode import (READING_COLUMNS, parse_payload, reading_fields,
                                        reject_reason)
from deckwatch.functions.numbers import parse_number
from deckwatch.operators.lookups import catalog_lookup


def parse_messages(raw: DataFrame, keep_payload_hash: bool = False) -> DataFrame:
    """Every landed row with its reject ``reason`` (null when decoded) and fields.

    Columns: msg_id, broker_ts, reason, payload (UTF-8 text, of rejected rows
    only), the reading fields, and optionally ``payload_hash`` (SHA-256 of the
    raw bytes).
    """
    extra = [F.sha2(F.col("value"), 256).alias("payload_hash")] if keep_payload_hash else []
    parsed = raw.select("msg_id", "broker_ts", "value",
                        parse_payload(F.col("value")).alias("_p"), *extra)
    flagged = parsed.select(
        "msg_id", "broker_ts",
        reject_reason(F.col("value"), F.col("_p")).alias("reason"),
        F.col("_p.text").alias("payload"),
        F.col("_p.j").alias("_j"),
        *[c for c in ["payload_hash"] if keep_payload_hash])
    return flagged.select(
        "msg_id", "broker_ts", "reason",
        # An accepted payload is in the fields already, and would be most of each row.
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
        *reading_fields(F.col("_j"), F.col("reason").isNull()),
        *[c for c in ["payload_hash"] if keep_payload_hash])


def spread_if_few(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Hash-partition ``raw`` by msg_id when its scan has fewer tasks than cores.

    With many landed files (the normal case at scale) the parse runs where
    the files are read and only the parsed, pruned columns are shuffled for
    the de-duplication. With only a few files the parse would run in a few
    tasks, so the raw rows are spread first; the de-duplication then reuses
    that partitioning and needs no second shuffle.
    """
    if raw.isStreaming:
        return raw
    if raw.rdd.getNumPartitions() < raw.sparkSession.sparkContext.defaultParallelism:
        return raw.repartition(tasks, "msg_id") if tasks else raw.repartition("msg_id")
    return raw


def messages_once(raw: DataFrame, keep_payload_hash: bool = False, tasks: int | None = None) -> DataFrame:
    """Parsed messages, one row per msg_id (landed copies collapsed).

    Filters on ``reason`` are applied above the de-duplication, so the JSON
    is parsed once per row rather than once for the filter (which Catalyst
    would otherwise push into the parse) and again for the output.

    ``tasks`` is the number of tasks that share the rows, if the session's number
    of shuffle partitions won't do.
    """
    spread = spread_if_few(raw, tasks)
    parsed = parse_messages(spread, keep_payload_hash)
    if tasks and spread is raw:
        parsed = parsed.repartition(tasks, "msg_id")
    return parsed.dropDuplicates(["msg_id"])


def decode_readings(raw: DataFrame) -> DataFrame:
    """One typed reading per accepted message id."""
    return (messages_once(raw)
            .filter(F.col("reason").isNull())
            .select(*READING_COLUMNS))


def rejected_messages(raw: DataFrame) -> DataFrame:
    """One row per message id that cannot be decoded, with its reason."""
    return (messages_once(raw)
            .filter(F.col("reason").isNotNull())
            .select("msg_id", "broker_ts", "reason", "payload"))


def restamp(readings: DataFrame, clock: Column | None = None) -> DataFrame:
    """Readings with ``ingest_ts``, the time the job handled them.

    The event time ``ts`` is kept; ``clock`` may be injected for tests.
    """
    return readings.withColumn("ingest_ts", clock if clock is not None else F.current_timestamp())


def deduplicate_payloads(raw: DataFrame) -> DataFrame:
    """Readings with producer retries removed: one per distinct payload.

    Payloads are grouped by their SHA-256 digest. The kept reading is the
    earliest by (broker_ts, msg_id); ``copies`` counts the message ids that
    carried the payload. ``min_by`` aggregates partially before the shuffle,
    so a payload repeated very often still costs one row per task.
    """
    decoded = (messages_once(raw, keep_payload_hash=True)
               .filter(F.col("reason").isNull())
               .select(*READING_COLUMNS, "payload_hash"))
    order = F.struct("broker_ts", "msg_id")
    kept = (decoded.groupBy("payload_hash")
            .agg(F.min_by(F.struct(*READING_COLUMNS), order).alias("r"),
                 F.count(F.lit(1)).alias("copies")))
    return kept.select("r.*", "copies")


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Payloads landed more than once, to size at-least-once duplication."""
    rows = (raw.filter(F.col("value").isNotNull() & (F.octet_length("value") > 0))
            .select("msg_id", "broker_ts", F.sha2(F.col("value"), 256).alias("payload_hash")))
    groups = rows.groupBy("payload_hash").agg(
        F.min_by("msg_id", F.struct("broker_ts", "msg_id")).alias("first_msg_id"),
        F.count_distinct("msg_id").alias("deliveries"),
        F.count(F.lit(1)).alias("landed_rows"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"))
    return groups.filter(F.col("landed_rows") > 1).drop("payload_hash")


def encode_readings(readings: DataFrame, pretty: bool = False) -> DataFrame:
    """Readings serialised back to the wire JSON, null fields omitted.

    Compact by default (one message per line on the topic); ``pretty``
    indents it for display.
    """
    metadata = F.struct(F.col("unit").alias("unit"), F.col("description").alias("description"))
    location = F.struct(F.col("parking_lot").alias("parking_lot"),
                        F.col("floor").alias("floor"), F.col("section").alias("section"))
    body = F.struct(
        F.col("sensor_id").alias("sensor_id"),
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        F.col("sensor_type").alias("sensor_type"),
        F.col("value").alias("value"),
        F.when(F.col("unit").isNotNull() | F.col("description").isNotNull(), metadata)
        .alias("metadata"),
        F.when(F.col("parking_lot").isNotNull() | F.col("floor").isNotNull()
               | F.col("section").isNotNull(), location).alias("location"))
    options = {"pretty": "true"} if pretty else {}
    # to_json quotes non-finite doubles; the wire format carries them as bare tokens.
    text = F.regexp_replace(F.to_json(body, options),
                            r'"value"(\s*):(\s*)"(NaN|Infinity|-Infinity)"', r'"value"$1:$2$3')
    return readings.select("msg_id", text.alias("json"))


def enrich(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings with catalog unit, text and range, and display labels.

    Types match exactly; unknown types keep null catalog columns.
    """
    joined = readings.join(catalog_lookup(catalog), "sensor_type", "left")
    return joined.select(
        "msg_id", "sensor_type", "value", "cat_unit", "cat_description",
        "min_value", "max_value",
        labels.value_label(F.col("value"), F.col("cat_unit")).alias("value_label"),
        labels.location_label(F.col("parking_lot"), F.col("floor"), F.col("section"))
        .alias("location_label"))


def known_readings(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings whose sensor type is exactly a catalog type."""
    return readings.join(catalog_lookup(catalog).select("sensor_type"), "sensor_type",
                         "left_semi").select(*readings.columns)


def unknown_sensor_types(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sensor type values the catalog does not know (null included), with volumes."""
    unknown = readings.join(catalog_lookup(catalog).select("sensor_type"),
                            "sensor_type", "left_anti")
    return unknown.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"))


def clamp_value(value: Column, lo: Column, hi: Column) -> Column:
    """Value clamped into [lo, hi]; null and NaN pass through unchanged."""
    return (F.when(value.isNull() | F.isnan(value), value)
            .when(value < lo, lo).when(value > hi, hi).otherwise(value))


def clamped_readings(known: DataFrame, catalog: DataFrame) -> DataFrame:
    joined = known.join(catalog_lookup(catalog), "sensor_type")
    clamped = clamp_value(F.col("value"), F.col("min_value"), F.col("max_value"))
    return joined.select(
        "msg_id", "sensor_type", "value", clamped.alias("clamped_value"),
        (labels.is_number(F.col("value")) & (clamped != F.col("value"))).alias("was_clamped"))


def out_of_range_readings(known: DataFrame, catalog: DataFrame) -> DataFrame:
    joined = known.join(catalog_lookup(catalog), "sensor_type")
    v, lo, hi = F.col("value"), F.col("min_value"), F.col("max_value")
    return (joined.filter(labels.is_number(v) & ((v < lo) | (v > hi)))
            .select("msg_id", "sensor_id", "sensor_type", "ts", "value", "min_value",
                    "max_value", F.when(v < lo, lo - v).otherwise(v - hi).alias("excess")))


def timestamp_anomalies(readings: DataFrame) -> DataFrame:
    """Readings with no event time, or an event time after broker arrival."""
    missing = F.col("ts").isNull()
    ahead = F.col("ts") > F.col("broker_ts")
    seconds = (F.unix_micros("ts") - F.unix_micros("broker_ts")) / 1e6
    return (readings.filter(missing | ahead)
            .select("msg_id", "broker_ts", "ts", "sensor_type",
                    F.when(missing, F.lit("missing")).otherwise(F.lit("ahead")).alias("problem"),
                    F.when(~missing, seconds).alias("ahead_s")))


def ingest_lag_stats(readings: DataFrame) -> DataFrame:
    """Arrival lag (broker_ts - ts, seconds) per sensor type and arrival hour."""
    lag = (F.unix_micros("broker_ts") - F.unix_micros("ts")) / 1e6
    return (readings
            .select("sensor_type", F.date_trunc("hour", "broker_ts").alias("hour_start"),
                    F.col("ts").isNull().alias("untimed"), lag.alias("lag"))
            .groupBy("sensor_type", "hour_start")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if("untimed").alias("untimed"),
                 F.min("lag").alias("min_lag_s"), F.avg("lag").alias("avg_lag_s"),
                 F.max("lag").alias("max_lag_s")))


# Columns of the merged reading stream (readings plus applied overrides).
MERGED_COLUMNS = ["event_id", "ts", "sensor_id", "sensor_type", "value", "parking_lot",
                  "floor", "section", "unit", "manual"]


def distinct_overrides(overrides: DataFrame) -> DataFrame:
    """One row per override id, with how many landed copies it had."""
    return overrides.groupBy("override_id").agg(
        F.first("received_ts").alias("received_ts"), F.first("client_id").alias("client_id"),
        F.first("sensor_type").alias("sensor_type"), F.first("value_text").alias("value_text"),
        F.count(F.lit(1)).alias("copies"))


def override_audit(overrides: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each override with its parsed value and whether and why it was applied."""
    ov = distinct_overrides(overrides)
    joined = ov.join(catalog_lookup(catalog), "sensor_type", "left")
    parsed = parse_number(F.col("value_text"))
    status = (F.when(F.col("min_value").isNull(), F.lit("unknown_type"))
              .when(parsed.isNull(), F.lit("unparseable"))
              .when((parsed < F.col("min_value")) | (parsed > F.col("max_value")),
                    F.lit("out_of_range"))
              .otherwise(F.lit("applied")))
    return joined.select("override_id", "received_ts", "client_id", "sensor_type",
                         "value_text", parsed.alias("parsed_value"), status.alias("status"),
                         "copies")


def _override_readings(overrides: DataFrame, catalog: DataFrame) -> DataFrame:
    cat = catalog_lookup(catalog).select("sensor_type", "cat_unit")
    parsed = parse_number(F.col("value_text"))
    return (overrides.join(cat, "sensor_type")
            .select(F.col("override_id").alias("event_id"), F.col("received_ts").alias("ts"),
                    F.lit(None).cast("string").alias("sensor_id"), "sensor_type",
                    parsed.alias("value"), F.lit(None).cast("string").alias("parking_lot"),
                    F.lit(None).cast("string").alias("floor"),
                    F.lit(None).cast("string").alias("section"),
                    F.col("cat_unit").alias("unit"), F.lit(True).alias("manual"))
            .filter(F.col("value").isNotNull()))


def applied_overrides(overrides: DataFrame, catalog: DataFrame) -> DataFrame:
    """Overrides as manual readings: known type and a parseable value.

    Override values are not clamped into the catalog range.
    """
    return _override_readings(overrides.dropDuplicates(["override_id"]), catalog)


def merge_overrides(readings: DataFrame, overrides: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings plus applied overrides as manual readings, in one frame."""
    base = readings.select(F.col("msg_id").alias("event_id"), "ts", "sensor_id", "sensor_type",
                           "value", "parking_lot", "floor", "section", "unit",
                           F.lit(False).alias("manual"))
    return base.unionByName(applied_overrides(overrides, catalog))
