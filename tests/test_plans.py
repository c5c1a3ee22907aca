"""Physical plan shapes that keep the jobs cheap at scale."""

import pytest

from conftest import data_dir
from deckwatch.plans import batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_lookups_are_broadcast(spark, tables):
    p = plan(batch.threshold_alarms(spark, tables))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    p = plan(batch.enriched_readings(spark, tables))
    assert "BroadcastHashJoin" in p


def test_per_key_top_n_limits_before_the_shuffle(spark, tables):
    p = plan(batch.series_tail(spark, tables))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_feeds_are_bounded_top_k(spark, tables):
    assert "TakeOrderedAndProject" in plan(batch.recent_events(spark, tables))
    assert "TakeOrderedAndProject" in plan(batch.recent_alarms(spark, tables))


def test_scan_reads_only_needed_columns(spark, tables):
    p = plan(batch.minute_window_stats(spark, tables))
    scans = [line for line in p.splitlines() if "FileScan parquet" in line]
    assert scans and all("topic" not in s and "kafka_offset" not in s for s in scans)


def test_no_python_in_batch_plans(spark, tables):
    for job in (batch.minute_window_stats, batch.threshold_alarms, batch.step_violations,
                batch.latest_values, batch.acknowledged_alarms, batch.event_feed_rows):
        p = plan(job(spark, tables))
        assert "Python" not in p and "ArrowEval" not in p, job.__name__


def test_flagship_aggregates_partially(spark, tables):
    p = plan(batch.minute_window_stats(spark, tables))
    assert "partial_sum" in p and "partial_min" in p and "partial_max" in p
