"""The keyed history of one-minute aggregates: merge, backfill, range, reconcile.

Key: (sensor_type, window_start, window_end); rows without a usable sensor
type (null or empty) cannot be keyed and are never stored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["window_start", "window_end", "sensor_type", "avg_value", "min_value",
                   "max_value"]
HISTORY_KEY = ["sensor_type", "window_start", "window_end"]
# Relative difference above which two stored numbers count as different.
RECONCILE_TOLERANCE = 1e-9


def storable(computed: DataFrame) -> DataFrame:
    """Computed aggregates that the store can key."""
    return computed.filter(F.col("sensor_type").isNotNull() & (F.col("sensor_type") != "")) \
        .select(*HISTORY_COLUMNS)


def merge(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """History after merging ``computed`` in: new rows replace stored ones by key."""
    new = storable(computed)
    kept = stored.select(*HISTORY_COLUMNS).join(new.select(*HISTORY_KEY), HISTORY_KEY,
                                                "left_anti")
    return kept.unionByName(new)


def _in_range(start: datetime | Column, end: datetime | Column) -> Column:
    lo = start if isinstance(start, Column) else F.lit(start).cast("timestamp")
    hi = end if isinstance(end, Column) else F.lit(end).cast("timestamp")
    return (F.col("window_start") >= lo) & (F.col("window_start") < hi)


def backfill(stored: DataFrame, computed: DataFrame, start: datetime,
             end: datetime) -> DataFrame:
    """History with every row of [start, end) replaced by the recomputed rows."""
    inside = _in_range(start, end)
    kept = stored.select(*HISTORY_COLUMNS).filter(~inside)
    return kept.unionByName(storable(computed).filter(inside))


def history_range(stored: DataFrame, sensor_type: str, start: datetime,
                  end: datetime) -> DataFrame:
    """Stored rows of one type in [start, end), numbered oldest first."""
    rows = stored.filter((F.col("sensor_type") == sensor_type) & _in_range(start, end))
    pos = F.row_number().over(Window.partitionBy("sensor_type").orderBy("window_start",
                                                                         "window_end"))
    return rows.select(pos.cast("int").alias("pos"), *HISTORY_COLUMNS)


def _differs(a: Column, b: Column) -> Column:
    both = a.isNotNull() & b.isNotNull()
    scale = F.greatest(F.abs(a), F.abs(b))
    far = F.abs(a - b) > F.lit(RECONCILE_TOLERANCE) * scale
    return (a.isNull() != b.isNull()) | (both & far)


def reconcile(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Keys where stored and recomputed aggregates disagree.

    Both sides are restricted to window starts from the earliest computed
    window to the latest stored one; the bounds are scalar subqueries.
    """
    comp = storable(computed)
    lo = comp.agg(F.min("window_start")).scalar()
    hi = stored.agg(F.max("window_start")).scalar()
    span = (F.col("window_start") >= lo) & (F.col("window_start") <= hi)
    s = stored.filter(span).select(
        "sensor_type", "window_start", F.lit(True).alias("in_s"),
        F.col("avg_value").alias("stored_avg"), F.col("min_value").alias("stored_min"),
        F.col("max_value").alias("stored_max"))
    c = comp.filter(span).select(
        "sensor_type", "window_start", F.lit(True).alias("in_c"),
        F.col("avg_value").alias("computed_avg"), F.col("min_value").alias("computed_min"),
        F.col("max_value").alias("computed_max"))
    both = s.join(c, ["sensor_type", "window_start"], "full_outer")
    stale = (_differs(F.col("stored_avg"), F.col("computed_avg"))
             | _differs(F.col("stored_min"), F.col("computed_min"))
             | _differs(F.col("stored_max"), F.col("computed_max")))
    status = (F.when(F.col("in_s").isNull(), F.lit("missing"))
              .when(F.col("in_c").isNull(), F.lit("orphan"))
              .when(stale, F.lit("stale")))
    return (both.withColumn("status", status).filter(F.col("status").isNotNull())
            .select("sensor_type", "window_start", "status", "stored_avg", "stored_min",
                    "stored_max", "computed_avg", "computed_min", "computed_max"))
