"""Session settings and shared storage locations.

Every job works in UTC: event times are parsed as UTC and windows, hours and
dates are UTC. Jobs that write tables put them under a storage root read from
the session, so on a cluster they land on shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Optional setting naming the folder where jobs keep their tables.
STORE_CONF = "spark.deckwatch.storeDir"


def build_session(app_name: str = "deckwatch", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings these jobs assume (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make the session parse and bucket times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if one is configured."""
    sc = spark.sparkContext
    found = sc._jsc.sc().getCheckpointDir()
    if found.isDefined():
        return found.get()
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def store_root(spark: SparkSession) -> str:
    """Folder for tables and stream checkpoints written by the jobs.

    Taken from ``spark.deckwatch.storeDir`` when set, else from the shared
    ``spark.checkpoint.dir``, else from the session's table warehouse
    (``spark.sql.warehouse.dir``), which is where Spark keeps managed tables.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
        if base:
            root = base.rstrip("/") + "/deckwatch-store"
    if not root:
        raise RuntimeError(
            f"no storage folder: set {STORE_CONF} or spark.checkpoint.dir to a shared path")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return f"{store_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for a job that reads it several times.

    Uses a reliable checkpoint in the cluster's shared checkpoint folder,
    which also cuts the lineage, so a lost executor never forces the JSON
    parse to be redone from the raw topic. Without a configured checkpoint
    folder the plan is returned unchanged and simply recomputed per use.
    """
    if df.isStreaming or checkpoint_dir(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)
