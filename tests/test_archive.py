"""The topic archive over files in any order, and the versions of the aggregates."""

import os
import tempfile
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from deckwatch.operators import offsets
from deckwatch.operators.windows import minute_window_stats
from deckwatch.plans import batch, jobs, streams
from deckwatch.sources import tables as src
from deckwatch.streaming import archive
from deckwatch.streaming.source import message_stream


def expected_ranges(rows):
    held, expected = defaultdict(dict), set()
    for r in rows:
        held[r.topic, r.kafka_partition][r.kafka_offset] = r.broker_ts
    for key, times in held.items():
        runs, before = [], None
        for offset in sorted(times):
            if runs and offset == runs[-1][-1] + 1:
                runs[-1].append(offset)
            else:
                runs.append([offset])
        for run in runs:
            seen = [times[o] for o in run]
            expected.add((*key, run[0], run[-1], len(run), min(seen), max(seen),
                          None if before is None else run[0] - before - 1))
            before = run[-1]
    return expected


def land(rows, folder, number):
    """Add one file to the landed topic."""
    part = tempfile.mkdtemp(dir=os.path.dirname(folder))
    rows.coalesce(1).write.mode("overwrite").parquet(part)
    name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.link(f"{part}/{name}", f"{folder}/part-{number}.parquet")


def test_archive_reports_gaps_and_closes_them(spark, scratch):
    raw = src.messages(spark, data_dir("sf0.001"))
    rows = raw.collect()
    home = tempfile.mkdtemp(dir=scratch)
    topic, folder = home + "/topic", home + "/archive"
    # The second third of the offsets comes last, and its first half is landed twice.
    middle = [F.percentile_approx("kafka_offset", F.lit(x)) for x in (0.33, 0.5, 0.66)]
    a, b, c = raw.agg(*middle).first()
    offset = F.col("kafka_offset")
    parts = [offset > c, offset <= a, offset.between(a + 1, b), offset.between(a + 1, c)]
    reports = []
    for i, part in enumerate(parts):
        land(raw.filter(part), topic, i)
        archive.archive_topic(message_stream(spark, topic), folder, home + "/checkpoint")
        so_far = {r for j in range(i + 1) for r in rows if
                  [r.kafka_offset > c, r.kafka_offset <= a, a < r.kafka_offset <= b, a < r.kafka_offset <= c][j]}
        assert {tuple(r) for r in archive.read_held_ranges(spark, folder).collect()} == expected_ranges(so_far)
        gaps = archive.read_gaps(spark, folder).collect()
        reports.append(gaps)
        missing = sum(r[-1] or 0 for r in expected_ranges(so_far))
        assert sum(g.missing for g in gaps) == missing
        assert all((g.closed_ts is None) == (g.missing > 0) for g in gaps)
    assert any(g.closed_ts is None for g in reports[1]) and any(g.closed_ts for g in reports[3])
    # A new checkpoint reads the whole topic again and adds nothing.
    archive.archive_topic(message_stream(spark, topic), folder, home + "/another")
    assert {tuple(r) for r in archive.read_held_ranges(spark, folder).collect()} == expected_ranges(rows)
    stored = archive.read_archive(spark, folder).collect()
    assert len(stored) == len({r.msg_id for r in rows})
    assert {(r.msg_id, r.value and bytes(r.value)) for r in stored} == {(r.msg_id, r.value and bytes(r.value)) for r in rows}


def test_archive_finds_messages_written_before_a_crash(spark, scratch, monkeypatch):
    home = tempfile.mkdtemp(dir=scratch)
    topic = src.table_path(data_dir("odd"), "sensor_messages")
    with monkeypatch.context() as broken:
        broken.setattr(archive.archive, "with_archived", None)
        with pytest.raises(Exception, match="not callable"):
            archive.archive_topic(message_stream(spark, topic), home, home + "/checkpoint")
    assert archive.read_archive(spark, home).count() > 0
    archive.archive_topic(message_stream(spark, topic), home, home + "/checkpoint")
    rows = src.messages(spark, data_dir("odd")).collect()
    assert archive.read_archive(spark, home).count() == len({r.msg_id for r in rows})
    assert {tuple(r) for r in archive.read_held_ranges(spark, home).collect()} == expected_ranges(rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_archive_job(spark, name):
    found = streams.topic_archive_job(spark, data_dir(name)).collect()
    assert {tuple(r) for r in found} == expected_ranges(src.messages(spark, data_dir(name)).collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_versions(spark, scratch, name):
    tables, path = data_dir(name), tempfile.mkdtemp(dir=scratch) + "/versions"
    found = jobs.aggregate_history_versions(spark, tables, path).collect()
    again = jobs.aggregate_history_versions(spark, tables, path).collect()
    assert len(found) == len(again) and set(map(str, found)) == set(map(str, again))
    columns = ["window_start", "window_end", "sensor_type", "avg_value", "min_value", "max_value"]
    latest = {str([r[c] for c in columns]) for r in found if r.valid_to is None}
    assert latest == {str([r[c] for c in columns]) for r in jobs.aggregate_history_upsert(spark, tables).collect()}
    # What was current at one time equals the aggregates of the readings that had arrived by then.
    readings = batch.decode_readings(spark, tables).filter("sensor_type != ''")
    hours = sorted({r.valid_from for r in found if r.valid_from})
    at = hours[len(hours) // 2]
    arrived = minute_window_stats(readings.filter(F.col("broker_ts") < F.lit(at))).collect()
    current = [r for r in found if (r.valid_from is None or r.valid_from <= at) and (r.valid_to is None or r.valid_to > at)]
    assert len({(r.sensor_type, r.window_start) for r in current}) == len(current)
    assert {str([r[c] for c in columns]) for r in current if r.valid_from} == {str([r[c] for c in columns]) for r in arrived}
    # Each version comes from an hour in which a reading of its window arrived.
    hour = timedelta(hours=1)
    touched = {(r.sensor_type, r.ts.replace(second=0, microsecond=0),
                r.broker_ts.replace(minute=0, second=0, microsecond=0) + hour) for r in readings.collect() if r.ts}
    assert {(r.sensor_type, r.window_start, r.valid_from) for r in found if r.valid_from} == touched


def test_messages_of_one_offset_block_stay_spread(spark):
    """Messages of one busy topic partition must not meet in one task."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        messages = spark.range(4000).select(F.col("id").alias("msg_id"), F.lit("x").alias("value"))
        taken = spark.createDataFrame([(100, 199), (3000, 9000)], offsets.RANGE_SCHEMA)
        new = offsets.not_taken(messages.dropDuplicates(["msg_id"]), taken).withColumn("task", F.spark_partition_id())
        rows = new.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert {r.msg_id for r in rows} == {*range(100), *range(200, 3000)}
    assert len({r.task for r in rows}) > 4
