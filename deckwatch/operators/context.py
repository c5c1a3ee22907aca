"""What the other sensors of a floor last reported before each alarm.

This is an as-of lookup: alarms and readings of one floor and sensor type are
followed together in time order. The order is followed within chunks of event
time, and only the latest reading of each chunk is carried on, so a busy floor
spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckwatch.functions import labels
from deckwatch.operators.alarms import with_severity
from deckwatch.operators.readings import known_readings
from deckwatch.session import materialize

CHUNK_S = 600
PLACE = ["parking_lot", "floor"]


def latest_before(probes: DataFrame, rows: DataFrame, keys: list[str], chunk_s: int = CHUNK_S) -> DataFrame:
    """Add ``found`` to each probe: the greatest ``found`` of ``rows`` of the same keys by then.

    ``found`` is a struct that starts with ``ts``; a row at a probe's own ``ts``
    counts. Probes that no row precedes are left out.
    """
    chunk = F.floor(F.unix_micros("ts") / F.lit(int(chunk_s) * 1_000_000)).alias("chunk")
    others = [c for c in probes.columns if c not in [*keys, "ts"]]
    both = materialize(
        rows.select(*keys, F.col("found.ts").alias("ts"), "found", F.lit(None).alias("probe"))
        .unionByName(probes.select(*keys, "ts", F.lit(None).alias("found"), F.struct(*others).alias("probe")))
        .select("*", chunk))
    before = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*keys, "chunk").agg(F.max("found").alias("latest")).select(
        *keys, "chunk", F.max("latest").over(before).alias("carried"))
    in_chunk = (Window.partitionBy(*keys, "chunk").orderBy("ts", F.col("probe").isNotNull())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn("found", F.max("found").over(in_chunk)).filter(F.col("probe").isNotNull())
            .join(carried, [*keys, "chunk"]).withColumn("found", F.coalesce("found", "carried"))
            .filter(F.col("found").isNotNull()).select(*keys, "ts", "probe.*", "found"))


def alarm_context(readings: DataFrame, catalog: DataFrame, rules: DataFrame, chunk_s: int = CHUNK_S) -> DataFrame:
    """Per alarm and other sensor type of its floor, that type's latest reading by then.

    ``other_severity`` tells whether that reading raised an alarm itself.
    Readings and alarms without time, lot or floor are left out.
    """
    placed = readings.dropna(subset=["ts", *PLACE]).select("msg_id", "sensor_type", *PLACE, "ts", "value")
    judged = materialize(with_severity(placed, rules, how="left").drop("message"))
    others = known_readings(judged, catalog).filter(labels.is_number(F.col("value"))).select(
        *PLACE, F.col("sensor_type").alias("other_type"), F.struct("ts", "msg_id", "value", "severity").alias("found"))
    # At most one entry for each catalog type.
    types = others.groupBy(*PLACE).agg(F.collect_set("other_type").alias("types"))
    alarms = judged.filter(F.col("severity").isNotNull()).join(types, PLACE).select(
        *PLACE, "ts", F.col("msg_id").alias("alarm_id"),
        F.explode(F.array_remove("types", F.col("sensor_type"))).alias("other_type"))
    age = (F.unix_micros("ts") - F.unix_micros("found.ts")) / 1e6
    return latest_before(alarms, others, [*PLACE, "other_type"], chunk_s).select(
        "alarm_id", "other_type", F.col("found.msg_id").alias("other_msg_id"), F.col("found.ts").alias("other_ts"),
        F.col("found.value").alias("other_value"), F.col("found.severity").alias("other_severity"), age.alias("age_s"))
