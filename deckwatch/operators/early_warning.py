"""How likely each device is to raise a critical alarm soon.

Values move little by little, so what counts is how far a reading still is from
the critical threshold and how often its device reports. Readings are grouped by
these two; the chance of a group is the share of its earlier readings that an
alarm followed. Groups with few readings lean towards the overall share.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckwatch.functions import labels
from deckwatch.operators.alarms import with_severity
from deckwatch.operators.lookups import rules_lookup
from deckwatch.session import materialize

HORIZON_S = 3600
CHUNK_S = 600
# How often a device reports is counted over this many chunks before: six hours.
LATELY = 36
# How many readings of overall behaviour every group starts with.
PRIOR = 10.0
DEVICE = ["sensor_id", "sensor_type"]
GROUP = ["margin", "sent"]
# Margins are graded in quarter powers of two; from this grade on they count as equally far.
FAR = 16


def _margin() -> Column:
    """Grade of the distance to the critical threshold, in steps from warning to critical."""
    distance = F.try_divide((F.col("crit") - F.col("value")) * F.col("direction"), F.abs(F.col("crit") - F.col("warn")))
    grade = F.log2(F.greatest(distance, F.lit(0.0)) + 1) * 4
    return F.floor(F.least(F.coalesce(grade, F.lit(FAR)), F.lit(FAR))).cast("int")


def followed_readings(readings: DataFrame, rules: DataFrame, horizon_s: int = HORIZON_S,
                      chunk_s: int = CHUNK_S) -> DataFrame:
    """Readings of alarming types with their group and whether a critical alarm followed in time.

    The group depends on nothing later than the reading. Series are followed in
    chunks of event time; each chunk passes on only counts and alarm times.
    """
    limits = rules_lookup(rules).select("sensor_type", "direction", F.col("warning").alias("warn"),
                                        F.col("critical").alias("crit"))
    rows = with_severity(readings.dropna(subset=["sensor_id", "ts"]), rules).filter(
        labels.is_number(F.col("value"))).join(limits, "sensor_type")
    at = F.unix_micros("ts")
    critical = F.coalesce(F.col("severity") == "critical", F.lit(False))
    timed = materialize(rows.select("msg_id", *DEVICE, "ts", at.alias("at"), F.when(critical, at).alias("alarm"),
                                    _margin().alias("margin"), F.floor(at / F.lit(int(chunk_s) * 1_000_000)).alias("chunk")))
    chunks = timed.groupBy(*DEVICE, "chunk").agg(F.count(F.lit(1)).alias("sent"), F.min("alarm").alias("first"))
    device = Window.partitionBy(*DEVICE)
    sent = F.coalesce(F.sum("sent").over(device.orderBy("chunk").rangeBetween(-LATELY, -1)), F.lit(0))
    # Followed from late to early, the rows before one in order are those that come after it in time.
    carried = chunks.select(
        *DEVICE, "chunk", F.floor(F.log2(sent + 1)).cast("int").alias("sent"),
        F.min("first").over(device.orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)).alias("next"))
    later = (Window.partitionBy(*DEVICE, "chunk").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1))
    following = F.coalesce("next_here", "next") - F.col("at") <= F.lit(int(horizon_s) * 1_000_000)
    return timed.withColumn("next_here", F.min("alarm").over(later)).join(carried, [*DEVICE, "chunk"]).select(
        "msg_id", *DEVICE, "ts", F.col("alarm").isNotNull().alias("critical"),
        F.coalesce(following, F.lit(False)).alias("actual"), *GROUP)


def alarm_early_warning(readings: DataFrame, rules: DataFrame, split: datetime, horizon_s: int = HORIZON_S,
                        chunk_s: int = CHUNK_S) -> DataFrame:
    """The chance of a critical alarm within ``horizon_s``, for each reading from ``split`` on.

    Only readings before ``split`` teach the model. Readings that are critical
    themselves, and those whose outcome isn't known yet, are left out.
    """
    horizon = timedelta(seconds=horizon_s)
    rows = materialize(followed_readings(readings, rules, horizon_s, chunk_s))
    calm = rows.filter(~F.col("critical"))
    taught = calm.filter(F.col("ts") < F.lit(split - horizon))
    hits, n = F.count_if("actual"), F.count(F.lit(1))
    overall = taught.agg(F.coalesce(F.try_divide(hits, n), F.lit(0.5)).alias("overall"))
    share = F.first("overall")
    # The groups are grades of two amounts: a few hundred at most, whatever the input.
    groups = taught.join(F.broadcast(overall)).groupBy(*GROUP).agg(((hits + share * PRIOR) / (n + PRIOR)).alias("share"))
    end = rows.agg(F.max("ts") - F.expr(f"make_dt_interval(0, 0, 0, {int(horizon_s)})")).scalar()
    return (calm.filter((F.col("ts") >= F.lit(split)) & (F.col("ts") <= end))
            .join(F.broadcast(groups), GROUP, "left").join(F.broadcast(overall))
            .select("msg_id", *DEVICE, "ts", "actual", F.coalesce("share", "overall").alias("chance")))
