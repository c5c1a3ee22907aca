"""Keyed Parquet tables written so that reruns and replays change nothing.

* :func:`insert_new` appends only rows whose key is not stored yet (alarms,
  alert outbox, quarantine, readings fed by a stream). A replayed batch, or a
  rerun after a crash that left some files behind, finds its keys already
  stored and adds nothing.
* :func:`replace_partitions` overwrites only the partitions present in the
  new rows (dynamic partition overwrite), for jobs that recompute whole
  partitions (batch ingest, aggregate history).

Writes that must read the table they replace first stage the new contents in
a sibling ``<table>.staging/<batch>`` folder, so the overwrite never reads
from the files it deletes. A complete staged batch is kept and reused when
the same batch is replayed after a crash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fs_path(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed table (a ``_SUCCESS`` marker or data)."""
    fs, p = fs_path(spark, path)
    if not fs.exists(p):
        return False
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name == "_SUCCESS" or not name.startswith(("_", ".")):
            return True
    return False


def complete(spark: SparkSession, path: str) -> bool:
    """True when the write of the folder at ``path`` was committed."""
    fs, p = fs_path(spark, path + "/_SUCCESS")
    return fs.exists(p)


def read(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table; ``schema`` (DDL text or StructType) avoids inference."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def overlapping(stored: DataFrame, new: DataFrame, partition_by: list[str]) -> DataFrame:
    """The stored partitions from the lowest to the highest that occur in ``new``.

    The bounds are literals, so the scan lists and reads no other partition.
    """
    if not partition_by:
        return stored
    ends = new.agg(*(end(c).alias(f"{end.__name__}_{c}") for c in partition_by
                     for end in (F.min, F.max))).first()
    for c in partition_by:
        low, high = ends[f"min_{c}"], ends[f"max_{c}"]
        inside = F.col(c).isNull()
        if low is not None:
            inside = inside | F.col(c).between(F.lit(low), F.lit(high))
        stored = stored.filter(inside)
    return stored


def insert_new(df: DataFrame, path: str, keys: list[str],
               partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose ``keys`` are not yet in the table at ``path``.

    ``df`` should hold one row per key. The existence check is an anti join
    on the key columns. A key must always come with the same partition values;
    then only the partitions that ``df`` can meet are read, and the cost follows
    the batch rather than the table.
    """
    spark = df.sparkSession
    new = df
    if exists(spark, path):
        cols = [*keys, *(partition_by or [])]
        stored = overlapping(read(spark, path, df.schema), df, partition_by or []).select(
            *[F.col(c).alias(f"_s_{c}") for c in cols])
        cond = [df[c].eqNullSafe(stored[f"_s_{c}"]) for c in cols]
        new = df.join(stored, cond, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite exactly the partitions that occur in ``df``; others stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_new_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a table at ``path``, replacing any previous contents."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _stage(spark: SparkSession, merged: DataFrame, path: str, partition_by: list[str],
           batch_tag: str) -> DataFrame:
    staging = f"{path}.staging/{batch_tag}"
    if not complete(spark, staging):
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*partition_by).parquet(staging))
    return read(spark, staging, merged.schema)


def staged_replace(spark: SparkSession, merged: DataFrame, path: str, partition_by: list[str],
                   batch_tag: str) -> None:
    """Replace the partitions of ``path`` that occur in ``merged``.

    ``merged`` is usually computed from the table itself, so it is written to
    a staging folder first and only a complete staged copy is swapped in.
    Replaying the same ``batch_tag`` after a crash reuses the staged copy
    instead of recomputing it from a half-replaced table. A tag must belong to
    one batch of one job for good; a copy cut off while staging is written anew.
    """
    replace_partitions(_stage(spark, merged, path, partition_by, batch_tag), path, partition_by)


def table_rows(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    """The table at ``path`` (empty with ``schema`` when not written yet)."""
    if exists(spark, path):
        return read(spark, path, schema).select(*columns)
    return spark.createDataFrame([], schema).select(*columns)
