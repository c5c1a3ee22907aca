"""Streaming jobs replayed over the topic landed as several files.

The messages of a small table are written as arrival-ordered files and read
one file per micro-batch, so every job sees several batches, restarts from
its checkpoint and sees a batch again. The result must equal the batch job.
"""

import math
import os
import tempfile
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from deckwatch.operators import history as hist
from deckwatch.operators import offsets, outages, windows
from deckwatch.plans import batch, jobs
from deckwatch.sinks import keyed, snapshots
from deckwatch.sources import tables as src
from deckwatch.streaming import jobs as sj
from deckwatch.streaming.source import message_stream, override_stream

os.environ["TZ"] = "UTC"
time.tzset()

PARTS = 4
DIR = "sf0.001"


def land(spark, tables_dir, name, order, parts, folder):
    """Write a table as ``parts`` files in ``order``, oldest modification first."""
    pdf = spark.read.parquet(src.table_path(tables_dir, name)).orderBy(*order).toPandas()
    os.makedirs(folder, exist_ok=True)
    chunk = math.ceil(len(pdf) / parts)
    schema = src.SCHEMAS[name]
    for i in range(parts):
        part = pdf.iloc[i * chunk:(i + 1) * chunk]
        out = f"{folder}/part-{i:03d}.parquet"
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(out + ".dir")
        produced = [f for f in os.listdir(out + ".dir") if f.endswith(".parquet")][0]
        os.rename(f"{out}.dir/{produced}", out)
        os.utime(out, (1_000_000 + i, 1_000_000 + i))
    return folder


@pytest.fixture(scope="module")
def topic(spark, scratch):
    tables_dir = data_dir(DIR)
    folder = tempfile.mkdtemp(prefix="topic-", dir=scratch)
    land(spark, tables_dir, "sensor_messages", ["broker_ts", "msg_id"], PARTS,
         folder + "/messages")
    land(spark, tables_dir, "manual_overrides", ["received_ts", "override_id"], 2,
         folder + "/overrides")
    return {"tables": tables_dir, "messages": folder + "/messages",
            "overrides": folder + "/overrides"}


def stream(spark, topic):
    return message_stream(spark, topic["messages"], max_files_per_trigger=1)


def fresh(scratch):
    return tempfile.mkdtemp(prefix="job-", dir=scratch)


def as_set(df, cols):
    out = set()
    for r in df.select(*cols).collect():
        out.add(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v
                      for v in r))
    return out


HCOLS = ["sensor_type", "window_start", "window_end", "avg_value", "min_value", "max_value"]


def test_window_complete_equals_batch(spark, scratch, topic):
    f = fresh(scratch)
    sj.window_complete(stream(spark, topic), f + "/snap", f + "/ck")
    got = keyed.read(spark, f + "/snap")
    exp = batch.minute_window_stats(spark, topic["tables"])
    assert as_set(got, HCOLS) == as_set(exp, HCOLS)


def test_minute_aggregates_resume_equals_upsert(spark, scratch, topic):
    f = fresh(scratch)
    history = f + "/history"
    jobs.create_history(src.history(spark, topic["tables"]), history)
    # First run sees half of the landed files, the restart sees the rest.
    half = f + "/landed"
    os.makedirs(half)
    files = sorted(os.listdir(topic["messages"]))
    for name in files[:2]:
        os.symlink(f"{topic['messages']}/{name}", f"{half}/{name}")
    sj.minute_aggregates(message_stream(spark, half, 1), history, f + "/ck")
    for name in files[2:]:
        os.symlink(f"{topic['messages']}/{name}", f"{half}/{name}")
    sj.minute_aggregates(message_stream(spark, half, 1), history, f + "/ck")
    before = as_set(jobs.read_history(spark, history), HCOLS)
    # As after a crash between writing a batch and committing it: the last
    # batch's commit marker is gone, so the restart replays that batch.
    commits = [int(n) for n in os.listdir(f + "/ck/commits") if n.isdigit()]
    last = max(commits)
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{f}/ck/commits/{name}"):
            os.remove(f"{f}/ck/commits/{name}")
    sj.minute_aggregates(message_stream(spark, half, 1), history, f + "/ck")
    after = as_set(jobs.read_history(spark, history), HCOLS)
    readings = batch.decode_readings(spark, topic["tables"])
    exp = hist.merge(src.history(spark, topic["tables"]),
                     windows.minute_window_stats(readings))
    assert before == after == as_set(exp, HCOLS)


def test_history_upsert_is_idempotent(spark, scratch, topic):
    f = fresh(scratch)
    history = f + "/history"
    jobs.create_history(src.history(spark, topic["tables"]), history)
    computed = windows.minute_window_stats(batch.decode_readings(spark, topic["tables"]))
    jobs.upsert_history(computed, history, "b0")
    once = as_set(jobs.read_history(spark, history), HCOLS)
    jobs.upsert_history(computed, history, "b1")
    assert as_set(jobs.read_history(spark, history), HCOLS) == once
    keys = jobs.read_history(spark, history).groupBy("sensor_type", "window_start").count()
    assert keys.filter("count > 1").count() == 0


def test_backfill_replaces_range(spark, scratch, topic):
    from datetime import datetime
    f = fresh(scratch)
    history = f + "/history"
    stored = src.history(spark, topic["tables"])
    jobs.create_history(stored, history)
    lo, hi = datetime(2026, 3, 2, 0, 0), datetime(2026, 3, 2, 1, 0)
    computed = windows.minute_window_stats(batch.decode_readings(spark, topic["tables"]))
    jobs.backfill_history(computed, history, lo, hi, "bf0")
    got = jobs.read_history(spark, history)
    inside = (F.col("window_start") >= F.lit(lo)) & (F.col("window_start") < F.lit(hi))
    assert as_set(got.filter(~inside), HCOLS) == as_set(stored.filter(~inside), HCOLS)
    assert as_set(got.filter(inside), HCOLS) == \
        as_set(hist.storable(computed).filter(inside), HCOLS)
    first = as_set(got, HCOLS)
    jobs.backfill_history(computed, history, lo, hi, "bf1")
    assert as_set(jobs.read_history(spark, history), HCOLS) == first


def test_watermark_windows_drop_exactly_late_readings(spark, scratch, topic):
    f = fresh(scratch)
    jobs.create_history(src.history(spark, topic["tables"]), f + "/history")
    sj.watermark_windows(stream(spark, topic), f + "/state", f + "/ck",
                         final_path=f + "/final", history_path=f + "/history")
    readings = batch.decode_readings(spark, topic["tables"])
    late = batch.late_readings(spark, topic["tables"]).select("msg_id")
    kept = readings.join(late, "msg_id", "left_anti")
    exp = windows.minute_window_stats(kept)
    got = sj.read_windows(spark, f + "/state")
    assert as_set(got, HCOLS) == as_set(exp, HCOLS)
    assert as_set(jobs.read_history(spark, f + "/history"), HCOLS) == \
        as_set(hist.merge(src.history(spark, topic["tables"]), exp), HCOLS)
    final_mark = readings.agg(F.max("ts")).first()[0]
    from datetime import timedelta
    closed = exp.filter(F.col("window_end") <= F.lit(final_mark - timedelta(seconds=60)))
    assert as_set(keyed.read(spark, f + "/final"), HCOLS) == as_set(closed, HCOLS)


def test_keyed_stream_tables_equal_batch(spark, scratch, topic):
    f = fresh(scratch)
    rules = src.rules(spark, topic["tables"])
    sj.threshold_alarm_stream(stream(spark, topic), rules, f + "/alarms", f + "/ck1")
    got = jobs.read_alarms(spark, f + "/alarms")
    exp = batch.threshold_alarms(spark, topic["tables"])
    assert as_set(got, got.columns) == as_set(exp, got.columns)
    sj.alert_outbox_stream(stream(spark, topic), f + "/outbox", f + "/ck2")
    out = jobs.read_outbox(spark, f + "/outbox")
    exp_out = batch.proximity_alerts(spark, topic["tables"]).select(*out.columns)
    assert as_set(out, out.columns) == as_set(exp_out, out.columns)
    sj.rejected_message_stream(stream(spark, topic), f + "/q", f + "/ck3")
    q = jobs.read_rejects(spark, f + "/q")
    exp_q = batch.rejected_messages(spark, topic["tables"])
    assert as_set(q, q.columns) == as_set(exp_q, q.columns)


def test_live_monitor_tally(spark, scratch, topic):
    f = fresh(scratch)
    rules = src.rules(spark, topic["tables"])
    sj.live_monitor(stream(spark, topic), rules, f + "/t", f + "/ck",
                    clock=F.lit("2026-03-05 00:00:00").cast("timestamp"))
    # Restarting finds nothing new and writes nothing twice.
    sj.live_monitor(stream(spark, topic), rules, f + "/t", f + "/ck")
    tally = {r.table_name: r.rows for r in sj.live_monitor_tally(spark, f + "/t").collect()}
    d = topic["tables"]
    assert tally == {
        "readings": batch.decode_readings(spark, d).count(),
        "alarms": batch.threshold_alarms(spark, d).count(),
        "outbox": batch.proximity_alerts(spark, d).count(),
        "rejected": batch.rejected_messages(spark, d).count()}
    stamped = keyed.read(spark, f + "/t/readings")
    assert stamped.filter(F.col("ingest_ts").isNull()).count() == 0


def test_event_rate_and_override_merge(spark, scratch, topic):
    f = fresh(scratch)
    d = topic["tables"]
    sj.arrival_rate(stream(spark, topic), f + "/rate", f + "/ck1")
    got = sj.read_arrival_rate(spark, f + "/rate")
    cols = ["window_start", "window_end", "events", "rate"]
    assert as_set(got, cols) == as_set(batch.event_rate(spark, d), cols)
    ov = override_stream(spark, topic["overrides"], 1)
    sj.override_merge(stream(spark, topic), ov, src.catalog(spark, d), f + "/merged", f + "/ck2")
    merged = keyed.read(spark, f + "/merged")
    exp = batch.merged_overrides(spark, d)
    mcols = ["event_id", "sensor_type", "value", "manual"]
    assert as_set(merged, mcols) == as_set(exp, mcols)


def test_stream_dedup_matches_batch_within_window(spark, scratch, topic):
    f = fresh(scratch)
    d = topic["tables"]
    sj.drop_retries(stream(spark, topic), f + "/kept", f + "/ck")
    kept = {r.msg_id for r in sj.read_kept(spark, f + "/kept").select("msg_id").collect()}
    # Brute force: drop a message when the previous identical payload arrived
    # at most ten minutes earlier.
    raw = spark.read.parquet(src.table_path(d, "sensor_messages")).dropDuplicates(["msg_id"])
    good = {r.msg_id for r in batch.decode_readings(spark, d).select("msg_id").collect()}
    pdf = raw.select("msg_id", "broker_ts", "value").toPandas()
    pdf = pdf[pdf.msg_id.isin(good)].sort_values(["broker_ts", "msg_id"])
    last, exp = {}, set()
    for r in pdf.itertuples():
        key = bytes(r.value)
        prev = last.get(key)
        if prev is None or (r.broker_ts - prev) > pd.Timedelta(minutes=10):
            exp.add(r.msg_id)
        last[key] = r.broker_ts
    assert kept == exp


def test_reports_from_the_readings_table_match(spark, scratch, topic):
    f = fresh(scratch)
    d = topic["tables"]
    jobs.replace_readings(batch.decode_readings(spark, d), f + "/readings")
    stored = jobs.read_readings(spark, f + "/readings")
    assert as_set(windows.minute_window_stats(stored), HCOLS) == \
        as_set(batch.minute_window_stats(spark, d), HCOLS)
    one_day = stored.where("event_date = '2026-03-02'")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    # Writing the same readings again leaves the table as it was.
    before = stored.count()
    jobs.replace_readings(batch.decode_readings(spark, d), f + "/readings")
    assert jobs.read_readings(spark, f + "/readings").count() == before


def test_messages_read_hours_behind_others_count(spark, scratch, topic):
    """The newest messages land first; older ones still reach their windows."""
    folder = tempfile.mkdtemp(prefix="late-", dir=scratch)
    land(spark, topic["tables"], "sensor_messages", [F.desc("broker_ts"), "msg_id"], 2, folder)
    path = fresh(scratch)
    sj.window_complete(message_stream(spark, folder, max_files_per_trigger=1), path + "/out",
                       path + "/checkpoint")
    keys = ["window_start", "sensor_type", "min_value", "max_value"]
    expected = batch.minute_window_stats(spark, topic["tables"])
    assert as_set(spark.read.parquet(path + "/out"), keys) == as_set(expected, keys)


def test_new_checkpoint_updates_an_old_history(spark, scratch, topic):
    path = fresh(scratch) + "/history"
    jobs.create_history(spark.createDataFrame([], src.SCHEMAS["aggregate_history"]), path)
    for run in range(2):
        sj.minute_aggregates(stream(spark, topic), path, fresh(scratch))
        expected = hist.storable(batch.minute_window_stats(spark, topic["tables"]))
        assert jobs.read_history(spark, path).count() == expected.count() > 0
        path = fresh(scratch) + "/history"
        jobs.create_history(spark.createDataFrame([], src.SCHEMAS["aggregate_history"]), path)


def test_partial_staged_copy_is_written_again(spark, scratch):
    path = fresh(scratch) + "/table"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, day string")
    rows.where("x = 1").write.partitionBy("day").parquet(path + ".staging/batch")
    os.remove(path + ".staging/batch/_SUCCESS")
    keyed.staged_replace(spark, rows, path, ["day"], "batch")
    assert spark.read.parquet(path).count() == 2


def test_aggregates_take_any_store_and_quarantine_rejects(spark, scratch, topic):
    f, tags = fresh(scratch), []

    def store(rows, tag):
        tags.append(tag)
        rows.write.parquet(f"{f}/stored/{tag}")

    sj.minute_aggregates(stream(spark, topic), store, f + "/ck", quarantine_path=f + "/rejects")
    assert len(set(tags)) == len(tags) == PARTS
    stored = spark.read.parquet(*(f"{f}/stored/{tag}" for tag in tags))
    computed = windows.minute_window_stats(batch.decode_readings(spark, topic["tables"]))
    key = ["sensor_type", "window_start"]
    assert as_set(stored, key) == as_set(computed, key)
    rejects = jobs.read_rejects(spark, f + "/rejects")
    expected = batch.rejected_messages(spark, topic["tables"])
    assert rejects.count() == expected.count() > 0
    assert as_set(rejects, rejects.columns) == as_set(expected, rejects.columns)


@pytest.mark.parametrize("job", [jobs.alarm_table_write, jobs.alert_outbox, jobs.rejected_messages])
def test_writing_again_adds_nothing(spark, scratch, topic, job):
    path = fresh(scratch) + "/table"
    first = job(spark, topic["tables"], path).count()
    assert job(spark, topic["tables"], path).count() == first > 0


def test_new_keys_are_compared_with_their_own_dates_only(spark, scratch):
    path = fresh(scratch) + "/table"
    rows = spark.sql("SELECT id, date_add(DATE'2026-03-01', CAST(id AS INT)) AS day FROM range(9)")
    keyed.insert_new(rows, path, ["id"], ["day"])
    stored = keyed.overlapping(keyed.read(spark, path), rows.where("id = 4"), ["day"])
    assert len(stored.inputFiles()) == 9
    scan = stored._jdf.queryExecution().executedPlan().toString()
    assert "2026-03-05" in scan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert [r.id for r in stored.collect()] == [4]
    keyed.insert_new(rows.where("id > 6").unionAll(
        spark.sql("SELECT 20L AS id, CAST(NULL AS DATE) AS day")), path, ["id"], ["day"])
    assert sorted(r.id for r in keyed.read(spark, path).collect()) == [*range(9), 20]


def test_messages_landed_again_in_any_order_count_once(spark, scratch, topic):
    """Newest half first, then everything, then the oldest half once more."""
    folder, raw = tempfile.mkdtemp(prefix="again-", dir=scratch), src.messages(spark, topic["tables"])
    middle = raw.approxQuantile("kafka_offset", [0.5], 0.01)[0]
    parts = [raw.where(F.col("kafka_offset") > middle), raw, raw.where(F.col("kafka_offset") <= middle)]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/write-{i}")
        produced = next(name for name in os.listdir(f"{folder}/write-{i}") if name.endswith(".parquet"))
        os.makedirs(f"{folder}/landed", exist_ok=True)
        os.rename(f"{folder}/write-{i}/{produced}", f"{folder}/landed/{i}.parquet")
        os.utime(f"{folder}/landed/{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    f = fresh(scratch)
    sj.monitor_counters(message_stream(spark, folder + "/landed", 1), src.rules(spark, topic["tables"]),
                        f + "/counters", f + "/ck")
    assert sj.read_monitor_counters(spark, f + "/counters").first() == \
        batch.monitor_summary(spark, topic["tables"]).first()
    query = os.listdir(f + "/ck-state")[0]
    taken = snapshots.read(spark, f"{f}/ck-state/{query}/taken", offsets.RANGE_SCHEMA)
    # No gap is left in any topic partition, so each needs one range.
    assert taken.count() == raw.select("kafka_partition").distinct().count()


def test_outages_open_and_close_on_the_stream(spark, scratch, topic):
    f = fresh(scratch)
    sj.device_outage_stream(stream(spark, topic), f + "/outages", f + "/ck")
    found = snapshots.read(spark, f + "/outages", sj.OUTAGE_SCHEMA)
    expected = outages.device_outages(batch.decode_readings(spark, topic["tables"]))
    assert as_set(found, found.columns) == as_set(expected, found.columns)


def test_offset_ranges(spark):
    """Ids of two topic partitions, over several blocks of offsets."""
    def ids(*spans):
        return spark.createDataFrame([(i,) for a, b in spans for i in range(a, b)], "msg_id long")
    other = 1 << offsets.PARTITION_BITS
    edge = 1 << offsets.BLOCK_BITS
    taken = spark.createDataFrame([(0, 9), (20, 20), (other, other + 3)], offsets.RANGE_SCHEMA)
    new = ids((5, 12), (edge - 2, edge + 2), (other + 2, other + 6))
    left = offsets.not_taken(new, taken)
    assert {r.msg_id for r in left.collect()} == {10, 11, *range(edge - 2, edge + 2), other + 4, other + 5}
    assert {tuple(r) for r in offsets.with_taken(taken, left).collect()} == {
        (0, 11), (20, 20), (edge - 2, edge + 1), (other, other + 5)}


def land_one_file(spark, folder):
    """3,000 messages made up for these tests, whose payloads can't be decoded."""
    rows = spark.range(3000).selectExpr("id AS msg_id", "'t' AS topic", "0 AS kafka_partition", "id AS kafka_offset",
                                        "timestamp_seconds(id) AS broker_ts", "encode(uuid(), 'utf-8') AS value")
    rows.select(*(F.col(c.split()[0]).cast(c.split()[1]) for c in src.MESSAGES_SCHEMA.split(", "))) \
        .coalesce(1).write.parquet(folder + "/topic")


@pytest.mark.parametrize("feed", ["keyed_batches", "each_message_once"])
def test_a_task_gets_no_more_messages_than_its_split_allows(spark, scratch, feed):
    """A batch of many splits goes to more tasks than the session's shuffles have."""
    folder, largest = fresh(scratch), []
    land_one_file(spark, folder)

    def count(batch, *_):
        rows = getattr(batch, "parsed", batch).groupBy(F.spark_partition_id()).count()
        largest.append(rows.agg(F.sum("count"), F.max("count")).first())

    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        getattr(sj, feed)(message_stream(spark, folder + "/topic"), count, folder + "/checkpoint")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    (total, most), = largest
    assert total == 3000 and most < 3000 / int(spark.conf.get("spark.sql.shuffle.partitions")) / 2


def test_tasks_of_a_batch_follow_the_size_of_its_files(spark, scratch):
    folder, seen = fresh(scratch), []
    land_one_file(spark, folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        sj.each_batch(message_stream(spark, folder + "/topic"), sj.non_empty(
            lambda b, _: seen.append((b.rdd.getNumPartitions(), b.storageLevel.useMemory))), folder + "/checkpoint")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    (tasks, kept), = seen
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) and not kept


def test_override_merge_parses_each_message_once(spark, scratch, topic, monkeypatch):
    plans = []
    monkeypatch.setattr(keyed, "insert_new", lambda df, *_, **__: plans.append(
        df._jdf.queryExecution().executedPlan().toString()))
    f = fresh(scratch)
    sj.override_merge(message_stream(spark, topic["messages"]), override_stream(spark, topic["overrides"]),
                      src.catalog(spark, topic["tables"]), f + "/merged", f + "/checkpoint")
    assert len(plans) == 1 and plans[0].count("from_json(") == 1


@pytest.fixture(scope="module")
def long_topic(spark, scratch):
    """Messages made up for these tests: 40 devices report every few seconds, some late and some twice."""
    folder = tempfile.mkdtemp(prefix="long-", dir=scratch)
    at = "timestamp_seconds(1772409600 + id)"
    value = ("""'{"sensor_id": "d' || (id % 40) || '", "timestamp": "' || date_format(timestamp_seconds(1772409600 + """
             """id - if(id % 11 = 0, 200, 0)), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") || '", "sensor_type": "temperature", """
             """"value": ' || (id % 7) || '}'""")
    rows = spark.range(4000).selectExpr("id AS msg_id", "'t' AS topic", "0 AS kafka_partition", "id AS kafka_offset",
                                        f"{at} AS broker_ts", f"encode({value}, 'utf-8') AS value")
    again = rows.filter("msg_id % 9 = 0").selectExpr(
        "msg_id + 4000 AS msg_id", "topic", "kafka_partition", "msg_id + 4000 AS kafka_offset",
        "broker_ts + make_interval(0, 0, 0, 0, 0, 0, if(msg_id % 2 = 0, 5, 900)) AS broker_ts", "value")
    rows.union(again).select(*(F.col(c.split()[0]).cast(c.split()[1]) for c in src.MESSAGES_SCHEMA.split(", "))) \
        .coalesce(1).write.parquet(folder + "/topic")
    return folder + "/topic"


def test_messages_of_a_large_batch_are_shared_by_more_tasks(spark, scratch, long_topic):
    """The share of one task must not grow with the batch."""
    seen = []
    spark.conf.set("spark.sql.files.maxPartitionBytes", "12k")
    try:
        for job in (sj.keyed_batches, sj.each_message_once):
            job(message_stream(spark, long_topic), lambda batch, *_: seen.append(
                getattr(batch, "parsed", batch).groupBy(F.spark_partition_id()).count().collect()), fresh(scratch))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(seen) == 2
    for tasks in seen:
        assert sum(t["count"] for t in tasks) == 4445
        assert len(tasks) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_results_do_not_depend_on_the_number_of_tasks(spark, scratch, long_topic):
    found = []
    try:
        for size in ("128m", "12k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            f = fresh(scratch)
            sj.drop_retries(message_stream(spark, long_topic), f + "/kept", f + "/c1")
            sj.watermark_windows(message_stream(spark, long_topic), f + "/windows", f + "/c2", final_path=f + "/final")
            kept = sj.read_kept(spark, f + "/kept")
            found.append((sorted(r.msg_id for r in kept.select("msg_id").collect()),
                          *(sorted(map(tuple, t.select(*sj.WINDOW_COLUMNS).collect()))
                            for t in (sj.read_windows(spark, f + "/windows"), keyed.read(spark, f + "/final")))))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    few, many = found
    assert few == many
    # Of 445 messages sent again, those after 5 s are retries and those after 15 minutes aren't.
    assert len(few[0]) == 4445 - 223 and few[1] and few[2]
