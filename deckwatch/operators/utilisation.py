"""How full each floor was, weighted by time.

A reading is in force until its device's next one. These stretches are cut at
the edges of short time slots, so every slot of a floor can be followed on its
own and a busy floor spreads over many tasks. Values are added as decimals:
what a device adds to a floor it takes away again without a trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckwatch.operators.lookups import catalog_lookup
from deckwatch.operators.series import with_previous
from deckwatch.operators.windows import window_start
from deckwatch.session import materialize

HOUR_S = 3600
SLOT_S = 600
PLACE = ["parking_lot", "floor"]
# Sixteen digits after the point, eight before it.
VALUE = "decimal(24,16)"


def stretches_in_force(readings: DataFrame, slot_s: int = SLOT_S) -> DataFrame:
    """Each reading's time in force, cut at slot edges: ``begins`` and ``ends`` in microseconds."""
    rows = materialize(readings.select(
        "sensor_id", "msg_id", "ts", F.struct("ts", "value", *PLACE).alias("state")))
    length = F.lit(int(slot_s) * 1_000_000)
    begins, ends = F.unix_micros("previous.ts"), F.unix_micros("ts")
    slots = F.sequence(F.floor(begins / length), F.floor((ends - 1) / length))
    cut = (with_previous(rows, "state", ["sensor_id"]).filter(F.col("previous.ts") < F.col("ts"))
           .select("sensor_id", "previous", begins.alias("from"), ends.alias("to"), F.explode(slots).alias("slot")))
    return cut.select("sensor_id", *(F.col(f"previous.{c}").alias(c) for c in PLACE), "slot",
                      F.col("previous.value").cast(VALUE).alias("value"),
                      F.greatest("from", F.col("slot") * length).alias("begins"),
                      F.least("to", (F.col("slot") + 1) * length).alias("ends"))


def occupancy_utilisation(readings: DataFrame, catalog: DataFrame, slot_s: int = SLOT_S,
                          sensor_type: str = "occupancy") -> DataFrame:
    """Mean and peak occupancy per lot, floor and UTC hour.

    The mean weighs each value by its time in force. The peak is the greatest
    mean over the devices at any moment. Readings outside the catalog range are
    left out. ``slot_s`` must divide an hour.
    """
    ranged = readings.filter((F.col("sensor_type") == sensor_type) & F.col("sensor_id").isNotNull()
                             & F.col("ts").isNotNull()).join(catalog_lookup(catalog), "sensor_type")
    pieces = materialize(stretches_in_force(
        ranged.filter(F.col("value").between(F.col("min_value"), F.col("max_value"))), slot_s))
    hour = window_start(F.timestamp_micros("begins"), HOUR_S).alias("hour_start")

    lasted = (F.col("ends") - F.col("begins")).cast("decimal(10,0)")
    per_device = pieces.groupBy(*PLACE, hour, "sensor_id").agg(
        F.sum(F.col("value") * lasted).alias("weighted"), F.sum(lasted).alias("lasted"))

    changes = pieces.select(*PLACE, "slot", F.explode(F.array(
        F.struct(F.col("begins").alias("at"), F.col("value").alias("value"), F.lit(1).alias("n")),
        F.struct(F.col("ends").alias("at"), (-F.col("value")).cast(VALUE).alias("value"), F.lit(-1).alias("n")),
    )).alias("change")).groupBy(*PLACE, "slot", F.col("change.at").alias("begins")).agg(
        F.sum("change.value").cast(VALUE).alias("value"), F.sum("change.n").alias("n"))
    so_far = (Window.partitionBy(*PLACE, "slot").orderBy("begins")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    moments = changes.select(*PLACE, "begins", F.sum("value").over(so_far).alias("value"),
                             F.sum("n").over(so_far).alias("n")).filter(F.col("n") > 0)
    peaks = moments.groupBy(*PLACE, hour).agg(F.max(F.col("value") / F.col("n")).cast("double").alias("peak"))

    # One grouping joins both results, null places included.
    both = per_device.unionByName(peaks, allowMissingColumns=True).groupBy(*PLACE, "hour_start").agg(
        (F.sum("weighted") / F.sum("lasted")).cast("double").alias("avg"), F.max("peak").alias("peak_taken"),
        F.count("sensor_id").alias("sensors"))
    return both.select(*PLACE, "hour_start", F.least("avg", "peak_taken").alias("avg_taken"), "peak_taken", "sensors")
