"""What-if table for alarm thresholds: what each possible one would have caused.

Thresholds of a type are ordered from the easiest to breach to the hardest, so a
reading breaches the first few of them, and one number, its level, says which.
All counts then come from histograms of levels, in one pass over the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckwatch.functions import labels
from deckwatch.operators.lookups import bounded_broadcast
from deckwatch.operators.series import with_previous
from deckwatch.session import materialize

STEPS = 20


def threshold_backtest(readings: DataFrame, catalog: DataFrame, rules: DataFrame,
                       steps: int = STEPS) -> DataFrame:
    """Breaching readings, their devices, and alarm openings per type and threshold.

    Thresholds cut the catalog range into ``steps`` equal parts, both ends
    included. An opening is a breaching reading whose device's previous reading
    of the type doesn't breach, or doesn't exist.
    """
    step = F.explode(F.sequence(F.lit(0), F.lit(int(steps)))).alias("step")
    span = F.col("max_value") - F.col("min_value")
    tests = rules.select("sensor_type", "direction").join(catalog, "sensor_type").select(
        "sensor_type", "direction", "min_value", span.alias("span"), step).select(
        "sensor_type", "direction", "step",
        (F.col("min_value") + F.col("step") * F.col("span") / int(steps)).alias("threshold"),
        F.when(F.col("direction") > 0, F.col("step")).otherwise(int(steps) - F.col("step")).alias("place"))
    # As many rows as there are alarm rules.
    lookup = bounded_broadcast(tests.groupBy("sensor_type", "direction").agg(
        F.collect_list("threshold").alias("thresholds")))
    breached = F.filter("thresholds", lambda t: F.col("value") * F.col("direction") >= t * F.col("direction"))
    level = F.when(labels.is_number(F.col("value")), F.size(breached)).otherwise(0)
    levels = materialize(readings.join(lookup, "sensor_type").select(
        "sensor_type", "sensor_id", "ts", "msg_id", level.alias("level")))

    series = ["sensor_type", "sensor_id"]
    most = levels.filter(F.col("sensor_id").isNotNull()).groupBy(*series).agg(F.max("level").alias("level"))
    timed = levels.filter(F.col("sensor_id").isNotNull() & F.col("ts").isNotNull())
    rises = with_previous(timed, "level", series).select(
        "sensor_type", "level", F.coalesce("previous", F.lit(0)).alias("previous")).filter("level > previous")
    # (type, from, to): one more for all thresholds from place ``from`` up to ``to``.
    counted = [(levels, "breaching", F.lit(0)), (most, "devices", F.lit(0)), (rises, "openings", F.col("previous"))]
    parts = [df.groupBy("sensor_type", low.alias("low"), F.col("level").alias("high")).agg(
        F.count(F.lit(1)).alias(name)) for df, name, low in counted]
    histogram = parts[0]
    for part in parts[1:]:
        histogram = histogram.unionByName(part, allowMissingColumns=True)
    hit = F.col("place").between(F.col("low"), F.col("high") - 1)
    joined = tests.join(histogram.withColumnRenamed("sensor_type", "of"), (F.col("of") == F.col("sensor_type")) & hit,
                        "left")
    return joined.groupBy("sensor_type", "step", "threshold").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for _, name, _ in counted))
