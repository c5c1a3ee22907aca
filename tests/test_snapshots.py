"""Tables that change all at once: a write cut off anywhere leaves the old contents."""

import os
import tempfile

import pytest

from deckwatch.sinks import snapshots

SCHEMA = "id INT, day STRING"


def contents(spark, path):
    return sorted(map(tuple, snapshots.read(spark, path, SCHEMA).collect()), key=str)


def test_only_the_written_partitions_change(spark, scratch):
    path = tempfile.mkdtemp(dir=scratch) + "/table"
    assert contents(spark, path) == [] and snapshots.last_tag(spark, path) is None
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], SCHEMA)
    snapshots.replace(rows, path, "first", "day")
    kept = snapshots.folders(spark, path)["day=b"]
    changed = snapshots.read(spark, path, SCHEMA).where("day = 'a'").selectExpr("id + 10 AS id", "day")
    snapshots.replace(changed, path, "second", "day")
    assert contents(spark, path) == [(11, "a"), (2, "b"), (3, None)]
    assert snapshots.folders(spark, path)["day=b"] == kept
    assert snapshots.last_tag(spark, path) == "second"
    snapshots.replace(rows.where("id = 1"), path, "third", "day", emptied=["b"])
    assert contents(spark, path) == [(1, "a"), (3, None)]


@pytest.mark.parametrize("step", ["_pointer", "_point"])
def test_a_write_cut_off_changes_nothing(spark, scratch, monkeypatch, step):
    path = tempfile.mkdtemp(dir=scratch) + "/table"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    snapshots.replace(rows, path, "first", "day")
    with monkeypatch.context() as patch:
        def crash(*args):
            raise OSError("cut off by the test")
        patch.setattr(snapshots, step, crash)
        with pytest.raises(OSError):
            snapshots.replace(rows.selectExpr("id * 2 AS id", "day"), path, "second", "day")
    assert contents(spark, path) == [(1, "a"), (2, "b")]
    assert snapshots.last_tag(spark, path) == "first"


def test_replaced_folders_go_after_some_writes(spark, scratch):
    path = tempfile.mkdtemp(dir=scratch) + "/table"
    for i in range(snapshots.KEPT_WRITES + 4):
        snapshots.replace(spark.createDataFrame([(i, "a")], SCHEMA), path, str(i))
    assert contents(spark, path) == [(i, "a")]
    assert sum(name.startswith("write=") for name in os.listdir(path)) <= snapshots.KEPT_WRITES + 2
