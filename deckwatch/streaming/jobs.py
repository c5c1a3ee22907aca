"""Structured Streaming jobs over the message topic.

Every job checkpoints to its own folder and writes through keyed tables, so
stopping and restarting it, or replaying a micro-batch after a crash, neither
loses nor double-counts messages. Jobs whose outputs are all keyed by msg_id
parse and de-duplicate each batch on its own and let the keyed tables absorb
copies landed in later batches. Jobs that aggregate take each message once, by
the offset ranges taken so far; no message is dropped for arriving behind others.

Jobs are started with ``availableNow`` by default (process what has landed,
then stop), which is how they are scheduled offline and tested; pass another
trigger to run them continuously.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deckwatch.functions import labels
from deckwatch.functions.decode import READING_COLUMNS
from deckwatch.operators import alarms as al, exact, offsets, outages
from deckwatch.operators import readings as rd
from deckwatch.operators import series
from deckwatch.operators.lookups import catalog_lookup, rules_lookup
from deckwatch.operators.windows import MINUTE, window_end, window_partials, window_start
from deckwatch.plans import jobs as tables
from deckwatch.session import materialize
from deckwatch.sinks import keyed, snapshots

# Arrival window within which an identical payload counts as a producer retry.
RETRY_WINDOW_S = 600
# Decoded messages take about twice the space of their files. So many tasks for each
# split of the files keep a task's share at about half a split.
TASKS_PER_SPLIT = 4


# -- running ---------------------------------------------------------------

def start(writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream writer with its checkpoint."""
    trig = trigger if trigger is not None else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trig).start()


def wait(*queries: StreamingQuery) -> None:
    """Wait until all queries stop; if one fails, stop the others and raise its error."""
    try:
        while any([not q.awaitTermination(1) for q in queries]):
            pass
    finally:
        for q in queries:
            q.stop()


def run(writer, checkpoint: str, trigger: dict | None = None) -> None:
    """Start a stream writer with its checkpoint and wait until it stops."""
    wait(start(writer, checkpoint, trigger))


def each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
               trigger: dict | None = None, mode: str = "append") -> None:
    run(df.writeStream.outputMode(mode).foreachBatch(fn), checkpoint, trigger)


def non_empty(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Run ``fn`` on each batch that has rows; empty batches write nothing.

    The batch isn't kept. Raw messages take many times the space of their files,
    so ``fn`` keeps what it makes of them if it reads that more than once.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            fn(batch, batch_id)
    return step


def tasks_for(batch: DataFrame) -> int | None:
    """Number of tasks to share a batch's messages, if it takes more than the session's shuffles have.

    Splits of files have a largest size, so a task's share doesn't grow with the batch.
    """
    tasks = TASKS_PER_SPLIT * batch.rdd.getNumPartitions()
    return tasks if tasks > int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def keyed_batches(raw: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None) -> None:
    """Feed each batch of messages, parsed once and one row per msg_id, to ``fn``.

    For jobs whose every output is a table keyed by msg_id: a message landed
    again in a later batch finds its key stored and adds nothing, so the
    stream keeps no de-duplication state of its own.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = rd.messages_once(batch, tasks=tasks_for(batch)).persist()
        try:
            fn(parsed, batch_id)
        finally:
            parsed.unpersist()

    each_batch(raw, non_empty(step), checkpoint, trigger)


@dataclass
class Batch:
    """One micro-batch: its messages, a tag that names it for good, and its query's state folder.

    ``tasks`` is the number of tasks that share it, if the session's shuffles have too few.
    """

    parsed: DataFrame
    tag: str
    state: str
    tasks: int | None = None

    @property
    def readings(self) -> DataFrame:
        return self.parsed.filter(F.col("reason").isNull())

    @property
    def rejects(self) -> DataFrame:
        return self.parsed.filter(F.col("reason").isNotNull())

    def update(self, name: str, schema: str, merge: Callable[[DataFrame], DataFrame],
               partition_by: str | None = None) -> str:
        """Replace a state table (or the partitions that ``merge`` returns) once per batch."""
        spark, path = self.parsed.sparkSession, f"{self.state}/{name}"
        if snapshots.last_tag(spark, path) != self.tag:
            snapshots.replace(merge(snapshots.read(spark, path, schema)), path, self.tag, partition_by)
        return path


def each_message_once(raw: DataFrame, fn: Callable[[Batch], None], checkpoint: str,
                      trigger: dict | None = None, keep_payload_hash: bool = False) -> None:
    """Feed every message of the topic to ``fn`` exactly once, in micro-batches.

    A message landed again in a later batch is dropped, however late and in
    whatever order files arrive. What was taken is kept as ranges of offsets, so
    this state grows with the gaps in the topic and not with its messages. A
    batch replayed after a crash gets the same messages again; state changed
    through :meth:`Batch.update` then stays as it is.
    """
    names: list[str] = []

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Batch numbers restart with a new checkpoint; the query's id doesn't.
        names[:] = names or [json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]]
        tag, state = f"{names[0]}-{batch_id}", f"{checkpoint}-state/{names[0]}"
        if snapshots.last_tag(spark, f"{state}/taken") == tag:
            return
        taken = snapshots.read(spark, f"{state}/taken", offsets.RANGE_SCHEMA)
        tasks = tasks_for(batch)
        parsed = offsets.not_taken(rd.messages_once(batch, keep_payload_hash, tasks), taken).persist()
        try:
            fn(Batch(parsed, tag, state, tasks))
            snapshots.replace(offsets.with_taken(taken, parsed), f"{state}/taken", tag)
        finally:
            parsed.unpersist()

    each_batch(raw, non_empty(step), checkpoint, trigger)


# -- minute aggregates ------------------------------------------------------

SUMS_SCHEMA = f"window_start TIMESTAMP, sensor_type STRING, {exact.PARTIAL_SCHEMA}, window_date DATE"
MARK_SCHEMA = "max_ts TIMESTAMP"
WINDOW_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, sensor_type STRING, "
                 "avg_value DOUBLE, min_value DOUBLE, max_value DOUBLE, window_date DATE")
WINDOW_COLUMNS = ["window_start", "window_end", "sensor_type", "avg_value", "min_value", "max_value"]
WINDOW_KEYS = ["window_start", "sensor_type"]


def add_to_windows(batch: Batch, readings: DataFrame) -> DataFrame:
    """Add readings to the query's partial sums per minute; returns the sums.

    Only the dates that the readings touch are read and written.
    """
    new = window_partials(readings).withColumn("window_date", F.to_date("window_start"))
    # At most one row for each day of the readings.
    dates = F.broadcast(new.select("window_date").distinct())
    path = batch.update("sums", SUMS_SCHEMA, lambda stored: exact.merge_stats(
        stored.join(dates, "window_date", "left_semi").unionByName(new), [*WINDOW_KEYS, "window_date"]),
        "window_date")
    return snapshots.read(readings.sparkSession, path, SUMS_SCHEMA)


def changed_windows(batch: Batch, readings: DataFrame) -> DataFrame:
    """Add readings to the query's windows; returns those they changed, with their totals so far."""
    sums = add_to_windows(batch, readings)
    start = window_start("ts", MINUTE)
    keys = readings.filter(F.col("ts").isNotNull()).select(
        F.to_date(start).alias("_window_date"), start.alias("_window_start"),
        F.col("sensor_type").alias("_sensor_type")).distinct()
    same = [sums[c].eqNullSafe(keys[f"_{c}"]) for c in ["window_date", *WINDOW_KEYS]]
    return materialize(window_rows(sums.join(keys, same, "left_semi")))


def window_rows(sums: DataFrame) -> DataFrame:
    """Window aggregates from their partial sums."""
    done = exact.finished_stats(sums, WINDOW_KEYS)
    return done.withColumn("window_end", window_end(F.col("window_start"), MINUTE)).select(*WINDOW_COLUMNS)


def window_complete(raw: DataFrame, snapshot_path: str, checkpoint: str,
                    trigger: dict | None = None) -> None:
    """Minute aggregates re-emitted in full: every trigger rewrites every window.

    Late readings always revise their window (no watermark on event time).
    """
    def write(batch: Batch) -> None:
        keyed.write_new_table(window_rows(add_to_windows(batch, batch.readings)), snapshot_path)

    each_message_once(raw, write, checkpoint, trigger)


def minute_aggregates(raw: DataFrame, history: str | Callable[[DataFrame, str], None],
                      checkpoint: str, trigger: dict | None = None,
                      quarantine_path: str | None = None) -> None:
    """The aggregate job: upsert changed minute windows into the history.

    Each batch passes on the windows it changed, with their totals so far, so
    late readings still revise their window. ``history`` is the path of the
    history table, or a function that upserts a batch into another store; it
    gets the rows and a tag that names the batch for good, and may see a batch
    twice after a crash. ``quarantine_path`` stores the messages that can't be
    decoded.
    """
    def upsert(batch: Batch) -> None:
        changed = changed_windows(batch, batch.readings)
        if callable(history):
            history(changed, batch.tag)
        else:
            tables.upsert_history(changed, history, batch.tag)
        if quarantine_path:
            tables.store_rejects(batch.rejects, quarantine_path)

    each_message_once(raw, upsert, checkpoint, trigger)


# -- bounded lateness -------------------------------------------------------

def watermark_windows(raw: DataFrame, folder: str, checkpoint: str,
                      delay_s: int = series.WATERMARK_DELAY_S, final_path: str | None = None,
                      history_path: str | None = None, trigger: dict | None = None) -> None:
    """Minute aggregates with a per-reading watermark; late readings dropped.

    A reading meets the largest ts of all readings that arrived before it,
    minus ``delay_s``, exactly as if each message were its own micro-batch
    (Spark's own watermark only moves between micro-batches). Within a batch
    the watermark is computed by :func:`deckwatch.operators.series.with_watermark`;
    the largest ts of earlier batches is kept as state.

    Changed windows are upserted into ``folder`` and, with ``history_path``,
    into that history table. With ``final_path``, windows are appended there
    once the watermark passes their end (each window emitted once, final).
    """
    def step(batch: Batch) -> None:
        spark = batch.parsed.sparkSession
        marks = f"{batch.state}/marks"
        prior = None
        if snapshots.last_tag(spark, marks) != batch.tag:
            prior = snapshots.read(spark, marks, MARK_SCHEMA).agg(F.max("max_ts")).first()[0]
            # Only what the windows need is put in order of arrival.
            narrow = batch.readings.select("msg_id", "broker_ts", "ts", "sensor_type", "value")
            kept = series.with_watermark(narrow, delay_s, F.lit(prior).cast("timestamp"), batch.tasks)
            kept = kept.filter(F.col("watermark").isNull() | (F.col("ts") > F.col("watermark")))
            changed = changed_windows(batch, kept)
            store_windows(changed, folder, batch.tag)
            if history_path:
                tables.upsert_history(changed, history_path, batch.tag)
        newest = batch.readings.agg(F.max("ts")).first()[0]
        mark = max((t for t in (prior, newest) if t is not None), default=None)
        if final_path is not None and mark is not None:
            # Older windows were emitted when an earlier batch moved the watermark past them.
            done = read_windows(spark, folder).filter(F.col("window_end") <= F.lit(mark - timedelta(seconds=delay_s)))
            if prior is not None:
                done = done.filter(F.col("window_end") > F.lit(prior - timedelta(seconds=delay_s)))
            keyed.insert_new(done.withColumn("window_date", F.to_date("window_start")), final_path, WINDOW_KEYS,
                             partition_by=["window_date"])
        batch.update("marks", MARK_SCHEMA, lambda _: spark.createDataFrame([(mark,)], MARK_SCHEMA))

    each_message_once(raw, step, checkpoint, trigger)


def store_windows(changed: DataFrame, path: str, tag: str) -> None:
    """Upsert windows into a table partitioned by date."""
    spark = changed.sparkSession
    new = changed.withColumn("window_date", F.to_date("window_start"))
    stored = snapshots.read(spark, path, WINDOW_SCHEMA).join(
        F.broadcast(new.select("window_date").distinct()), "window_date", "left_semi")
    keys = changed.select(*(F.col(c).alias(f"_{c}") for c in WINDOW_KEYS))
    same = [stored[c].eqNullSafe(keys[f"_{c}"]) for c in WINDOW_KEYS]
    snapshots.replace(stored.join(keys, same, "left_anti").unionByName(new), path, tag, "window_date")


def read_windows(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.read(spark, folder, WINDOW_SCHEMA).select(*WINDOW_COLUMNS)


# -- keyed appends ------------------------------------------------------------

def threshold_alarm_stream(raw: DataFrame, rules: DataFrame, path: str, checkpoint: str,
                           trigger: dict | None = None) -> None:
    """Append threshold alarms to the alarms table as readings stream in."""
    def write(parsed: DataFrame, batch_id: int) -> None:
        readings = parsed.filter(F.col("reason").isNull()).select(*READING_COLUMNS)
        tables.store_alarms(al.threshold_alarms(readings, rules), path)

    keyed_batches(raw, write, checkpoint, trigger)


def alert_outbox_stream(raw: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> None:
    """Append proximity alerts to the outbox, each alert once."""
    def write(parsed: DataFrame, batch_id: int) -> None:
        readings = parsed.filter(F.col("reason").isNull()).select(*READING_COLUMNS)
        tables.store_outbox(al.proximity_alerts(readings), path)

    keyed_batches(raw, write, checkpoint, trigger)


def rejected_message_stream(raw: DataFrame, path: str, checkpoint: str,
                            trigger: dict | None = None) -> None:
    """Quarantine undecodable messages; the stream never stops for them."""
    def write(parsed: DataFrame, batch_id: int) -> None:
        tables.store_rejects(parsed.filter(F.col("reason").isNotNull()), path)

    keyed_batches(raw, write, checkpoint, trigger)


def live_monitor(raw: DataFrame, rules: DataFrame, folder: str, checkpoint: str,
                 clock: Column | None = None, trigger: dict | None = None) -> None:
    """The dashboard consumer: each batch is fanned out to four keyed tables.

    readings (with ingest_ts), alarms, the proximity alert outbox and the
    quarantine of rejects. The batch is parsed once for all four.
    """
    def fan_out(parsed: DataFrame, batch_id: int) -> None:
        readings = parsed.filter(F.col("reason").isNull()).select(*READING_COLUMNS)
        stamped = rd.restamp(readings, clock)
        tables.store_by_arrival(stamped, f"{folder}/readings", "msg_id", stamped.columns)
        tables.store_alarms(al.threshold_alarms(readings, rules), f"{folder}/alarms")
        tables.store_outbox(al.proximity_alerts(readings), f"{folder}/outbox")
        tables.store_rejects(parsed.filter(F.col("reason").isNotNull()), f"{folder}/quarantine")

    keyed_batches(raw, fan_out, checkpoint, trigger)


LIVE_TABLES = {"readings": "readings", "alarms": "alarms", "outbox": "outbox",
               "rejected": "quarantine"}


def live_monitor_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each table written by :func:`live_monitor`."""
    parts = []
    for name, sub in LIVE_TABLES.items():
        path = f"{folder}/{sub}"
        if keyed.exists(spark, path):
            rows = keyed.read(spark, path).agg(F.count(F.lit(1)).alias("rows"))
        else:
            rows = spark.range(1).select(F.lit(0).cast("bigint").alias("rows"))
        parts.append(rows.select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- running state ------------------------------------------------------------

COUNTER_SCHEMA = ("sensor_type STRING, events BIGINT, last_event_ts TIMESTAMP, alarms BIGINT, "
                  "last_alarm_ts TIMESTAMP")


def monitor_counters(raw: DataFrame, rules: DataFrame, snapshot_path: str, checkpoint: str,
                     trigger: dict | None = None) -> None:
    """Running monitor counters, kept as one row per sensor type (exact, no expiry)."""
    lookup = rules_lookup(rules)

    def count(batch: Batch) -> None:
        v = F.col("value") * F.col("direction")
        number = labels.is_number(F.col("value")) & F.col("direction").isNotNull()
        alarm = number & ((v >= F.col("critical") * F.col("direction"))
                          | (v >= F.col("warning") * F.col("direction")))
        new = batch.readings.join(lookup, "sensor_type", "left").groupBy("sensor_type").agg(
            F.count(F.lit(1)).alias("events"), F.max("broker_ts").alias("last_event_ts"),
            F.count_if(alarm).alias("alarms"),
            F.max(F.when(alarm, F.col("broker_ts"))).alias("last_alarm_ts"))
        path = batch.update("counters", COUNTER_SCHEMA, lambda stored: stored.unionByName(new).groupBy(
            "sensor_type").agg(F.sum("events").alias("events"), F.max("last_event_ts").alias("last_event_ts"),
                               F.sum("alarms").alias("alarms"), F.max("last_alarm_ts").alias("last_alarm_ts")))
        snapshots.replace(snapshots.read(batch.parsed.sparkSession, path, COUNTER_SCHEMA), snapshot_path, batch.tag)

    each_message_once(raw, count, checkpoint, trigger)


def read_monitor_counters(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """One row of counters over all sensor types, zeros before any reading."""
    return snapshots.read(spark, snapshot_path, COUNTER_SCHEMA).agg(
        F.coalesce(F.sum("events"), F.lit(0)).alias("total_events"),
        F.count("sensor_type").alias("active_types"), F.max("last_event_ts").alias("last_event_ts"),
        F.coalesce(F.sum("alarms"), F.lit(0)).alias("total_alarms"),
        F.max("last_alarm_ts").alias("last_alarm_ts"))


LATEST_SCHEMA = "sensor_type STRING, value DOUBLE, ts TIMESTAMP, msg_id BIGINT"
LATEST_COLUMNS = ["sensor_type", "msg_id", "ts", "value"]
TAIL_SCHEMA = "sensor_type STRING, pos INT, msg_id BIGINT, ts TIMESTAMP, value DOUBLE"


def newest_per_type(raw: DataFrame, catalog: DataFrame, path: str, checkpoint: str, n: int,
                    numbers_only: bool = False, trigger: dict | None = None) -> None:
    """Per-type buffer of the ``n`` newest readings by (ts, msg_id).

    Each batch keeps its own newest ``n`` per type (a partial group limit, so a
    busy type costs at most ``n`` rows per task) and merges them with the
    buffer. A late reading enters only when it ranks among the newest ``n``.
    """
    known = catalog_lookup(catalog).select("sensor_type")
    newest = Window.partitionBy("sensor_type").orderBy(F.col("ts").desc(), F.col("msg_id").desc())

    def merge(batch: Batch) -> None:
        rows = batch.readings.join(known, "sensor_type", "left_semi").filter(F.col("ts").isNotNull())
        if numbers_only:
            rows = rows.filter(labels.is_number(F.col("value")))
        buffer = batch.update("newest", TAIL_SCHEMA, lambda stored: rows.select(*LATEST_COLUMNS).unionByName(
            stored.select(*LATEST_COLUMNS)).withColumn("pos", F.row_number().over(newest))
            .filter(F.col("pos") <= int(n)).select("sensor_type", "pos", "msg_id", "ts", "value"))
        snapshots.replace(snapshots.read(batch.parsed.sparkSession, buffer, TAIL_SCHEMA), path, batch.tag)

    each_message_once(raw, merge, checkpoint, trigger)


def latest_value_state(raw: DataFrame, catalog: DataFrame, snapshot_path: str,
                       checkpoint: str, trigger: dict | None = None) -> None:
    """Latest numeric reading per catalog type by (ts, msg_id), kept as running state."""
    newest_per_type(raw, catalog, snapshot_path, checkpoint, 1, numbers_only=True, trigger=trigger)


def read_latest_state(spark: SparkSession, snapshot_path: str) -> DataFrame:
    return snapshots.read(spark, snapshot_path, TAIL_SCHEMA).select("sensor_type", "value", "ts", "msg_id")


def series_tail_state(raw: DataFrame, catalog: DataFrame, folder: str, checkpoint: str,
                      n: int = 20, trigger: dict | None = None) -> None:
    """The ``n`` newest readings of each catalog type, for live charts."""
    newest_per_type(raw, catalog, folder, checkpoint, n, trigger=trigger)


def read_series_tail(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.read(spark, folder, TAIL_SCHEMA)


ARRIVAL_SCHEMA = "payload_hash STRING, msg_id BIGINT, broker_ts TIMESTAMP, bucket BIGINT"


def drop_retries(raw: DataFrame, out_path: str, checkpoint: str,
                 window_s: int = RETRY_WINDOW_S, trigger: dict | None = None) -> None:
    """Drop producer retries: a payload that arrived within ``window_s`` before.

    A message is a retry when the previous message with the same payload (by
    SHA-256) arrived at most ``window_s`` earlier; retries still count as the
    previous arrival of the next one.

    ``out_path/readings`` gets every message and ``out_path/retries`` the ids to
    leave out; :func:`read_kept` joins them. So a message read late, from a slow
    topic partition, can still turn a stored one into a retry. Arrivals are kept
    in buckets of ``window_s``. A batch reads and writes only those within
    ``window_s`` of its own, however long the stream runs.
    """
    window_us = int(window_s) * 1_000_000
    bucket = F.floor(F.unix_micros("broker_ts") / F.lit(window_us)).cast("bigint")

    def step(batch: Batch) -> None:
        new = batch.readings.select("payload_hash", "msg_id", "broker_ts", bucket.alias("bucket"))
        touched = new.select("bucket").distinct()
        if batch.tasks:
            # Each task would write a file for every bucket; so a bucket goes to as few tasks as keep all busy.
            parts = -(-batch.tasks // max(1, touched.count()))
            new = new.repartition(batch.tasks, "bucket", F.pmod("msg_id", F.lit(parts)))

        def merge(stored: DataFrame) -> DataFrame:
            return stored.join(F.broadcast(touched), "bucket", "left_semi").unionByName(new)

        path = batch.update("arrivals", ARRIVAL_SCHEMA, merge, "bucket")
        near = touched.select(F.explode(F.array(*(F.col("bucket") + i for i in (-1, 0, 1)))).alias("bucket")).distinct()
        arrivals = snapshots.read(batch.parsed.sparkSession, path, ARRIVAL_SCHEMA) \
            .join(F.broadcast(near), "bucket", "left_semi")
        if batch.tasks:
            arrivals = arrivals.repartition(batch.tasks, "payload_hash")
        before = F.lag("broker_ts").over(Window.partitionBy("payload_hash").orderBy("broker_ts", "msg_id"))
        gap = F.unix_micros("broker_ts") - F.unix_micros(before)
        retries = arrivals.withColumn("gap", gap).filter(F.col("gap") <= window_us)
        tables.store_by_arrival(batch.readings, f"{out_path}/readings", "msg_id", READING_COLUMNS)
        tables.store_by_arrival(retries, f"{out_path}/retries", "msg_id", ["msg_id"])

    each_message_once(raw, step, checkpoint, trigger, keep_payload_hash=True)


def read_kept(spark: SparkSession, out_path: str) -> DataFrame:
    """Readings without the producer retries."""
    dated = f"{tables.READINGS_TABLE_SCHEMA.rsplit(', ', 1)[0]}, arrival_date DATE"
    readings = keyed.table_rows(spark, f"{out_path}/readings", [*READING_COLUMNS, "arrival_date"], dated)
    retries = keyed.table_rows(spark, f"{out_path}/retries", ["msg_id", "arrival_date"],
                               "msg_id BIGINT, arrival_date DATE")
    return readings.join(retries, ["msg_id", "arrival_date"], "left_anti").select(*READING_COLUMNS)


RATE_SCHEMA = "window_start TIMESTAMP, events BIGINT, arrival_date DATE"


def arrival_rate(raw: DataFrame, path: str, checkpoint: str, length_s: int = 1,
                 trigger: dict | None = None) -> None:
    """Events per arrival window, however far behind the others a topic partition is read."""
    def count(batch: Batch) -> None:
        new = (batch.readings.select(window_start("broker_ts", length_s).alias("window_start"))
               .groupBy("window_start").agg(F.count(F.lit(1)).alias("events"))
               .withColumn("arrival_date", F.to_date("window_start")))
        dates = F.broadcast(new.select("arrival_date").distinct())
        state = batch.update("counts", RATE_SCHEMA, lambda stored: stored.join(
            dates, "arrival_date", "left_semi").unionByName(new).groupBy("window_start", "arrival_date")
            .agg(F.sum("events").alias("events")), "arrival_date")
        counts = snapshots.read(batch.parsed.sparkSession, state, RATE_SCHEMA)
        snapshots.replace(counts.join(dates, "arrival_date", "left_semi"), path, batch.tag, "arrival_date")

    each_message_once(raw, count, checkpoint, trigger)


def read_arrival_rate(spark: SparkSession, path: str, length_s: int = 1) -> DataFrame:
    return snapshots.read(spark, path, RATE_SCHEMA).select(
        "window_start", window_end(F.col("window_start"), length_s).alias("window_end"), "events",
        (F.col("events") / F.lit(float(length_s))).alias("rate"))


OUTAGE_SCHEMA = "sensor_id STRING, silent_from TIMESTAMP, back_at TIMESTAMP, outage_s DOUBLE"


def device_outage_stream(raw: DataFrame, path: str, checkpoint: str, limit_s: float = outages.SILENCE_S,
                         trigger: dict | None = None) -> None:
    """Keep the table of device outages at ``path`` up to date.

    An outage appears as soon as a batch shows that its device is silent for
    longer than ``limit_s``, and gets its end when the device returns.
    """
    def watch(batch: Batch) -> None:
        state = batch.update("stretches", outages.STRETCH_SCHEMA, lambda stored: outages.arrival_stretches(
            batch.readings, limit_s, stored))
        stretches = snapshots.read(batch.parsed.sparkSession, state, outages.STRETCH_SCHEMA)
        snapshots.replace(outages.outages_between(stretches, limit_s), path, batch.tag)

    each_message_once(raw, watch, checkpoint, trigger)


def override_merge(raw: DataFrame, overrides: DataFrame, catalog: DataFrame, path: str,
                   checkpoint: str, trigger: dict | None = None) -> None:
    """Union decoded readings and applied overrides into one table keyed by event_id.

    Both arrive on one stream as they landed, and each batch parses its messages
    once, as the batch job does.
    """
    landed = raw.select("msg_id", "broker_ts", "value").unionByName(overrides, allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        readings = rd.decode_readings(batch.filter(F.col("msg_id").isNotNull()))
        merged = rd.merge_overrides(readings, batch.filter(F.col("override_id").isNotNull()), catalog)
        dated = merged.withColumn("event_date", F.to_date("ts")).persist()
        try:
            keyed.insert_new(dated, path, ["event_id"], partition_by=["event_date"])
        finally:
            dated.unpersist()

    each_batch(landed, non_empty(write), checkpoint, trigger)
