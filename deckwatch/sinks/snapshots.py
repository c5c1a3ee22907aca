"""Parquet tables whose contents change all at once, or not at all.

Each write goes to a folder of its own. A small pointer file then names, for
every partition, the folder that holds it, and replaces the previous pointer in
one atomic rename. A crash at any step leaves the old table or the new one, and
a write costs as much as the partitions it replaces.

The pointer also keeps the tag of the last write. A micro-batch that is replayed
after a crash sees that its own write went through, and doesn't repeat it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from deckwatch.sinks.keyed import fs_path

POINTER = "current.json"
# A replaced folder is removed after this many later writes; a reader may still use it.
KEPT_WRITES = 5
# Folders written by this process and since replaced, oldest first, per table.
_replaced: dict[str, list[list[str]]] = {}
_written: set[str] = set()


def _pointer(spark: SparkSession, path: str) -> dict:
    fs, file = fs_path(spark, f"{path}/{POINTER}")
    if not fs.exists(file):
        return {"tag": None, "parts": {}}
    stream = fs.open(file)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _point(spark: SparkSession, path: str, pointer: dict) -> None:
    jvm = spark.sparkContext._jvm
    fs, draft = fs_path(spark, f"{path}/{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    try:
        stream.write(json.dumps(pointer).encode())
    finally:
        stream.close()
    file = jvm.org.apache.hadoop.fs.Path(f"{path}/{POINTER}")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.makeQualified(file).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(fs.makeQualified(draft), fs.makeQualified(file), overwrite)


def last_tag(spark: SparkSession, path: str) -> str | None:
    """Tag of the last write that went through."""
    return _pointer(spark, path)["tag"]


def folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that holds each partition now."""
    return {part: f"{path}/{write}/{part}".rstrip("/")
            for part, write in _pointer(spark, path)["parts"].items()}


def read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table as it stands; empty if nothing was written yet."""
    held = list(folders(spark, path).values())
    columns = [field.strip().split()[0] for field in schema.split(",")]
    if not held:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*held).select(*columns)


def replace(rows: DataFrame, path: str, tag: str, partition_by: str | None = None,
            emptied: list[str] | None = None) -> None:
    """Replace the partitions that occur in ``rows``, or the whole table without ``partition_by``.

    ``emptied`` lists further partition values whose rows go. ``rows`` may be
    computed from the table itself.
    """
    spark = rows.sparkSession
    # Reads list the column after the partitions, so the name must look like one.
    write = f"write={uuid.uuid4().hex}"
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.parquet(f"{path}/{write}")
    _written.add(f"{path}/{write}")
    old = _pointer(spark, path)["parts"]
    if partition_by:
        fs, folder = fs_path(spark, f"{path}/{write}")
        names = [status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory()]
        gone = {f"{partition_by}={value}" for value in emptied or []}
        new = {part: at for part, at in old.items() if part not in gone} | dict.fromkeys(names, write)
    else:
        new = {"": write}
    _point(spark, path, {"tag": tag, "parts": new})
    _forget(spark, path, [f"{path}/{at}/{part}".rstrip("/") for part, at in old.items() if new.get(part) != at])


def _forget(spark: SparkSession, path: str, folders: list[str]) -> None:
    """Remove folders that this process wrote and later replaced."""
    own = [f for f in folders if "/".join([path, f[len(path) + 1:].split("/")[0]]) in _written]
    waiting = _replaced.setdefault(path, [])
    waiting.append(own)
    if len(waiting) > KEPT_WRITES:
        for folder in waiting.pop(0):
            fs, old = fs_path(spark, folder)
            fs.delete(old, True)
