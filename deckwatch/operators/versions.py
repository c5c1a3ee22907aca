"""Every version of the minute aggregates, so that past reports can be reproduced.

Late readings revise windows that were reported before. Each hour of arrival
ends with a new version of the windows it touched, made of all readings that had
arrived by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deckwatch.operators.exact import SUMS, finished_stats
from deckwatch.operators.history import HISTORY_COLUMNS, HISTORY_KEY, storable
from deckwatch.operators.windows import MINUTE, window_end, window_partials, window_start
from deckwatch.session import materialize

HOUR_S = 3600


def window_versions(readings: DataFrame) -> DataFrame:
    """Minute aggregates per arrival hour that changed them; ``valid_from`` is that hour's end."""
    arrived = readings.withColumn("valid_from", window_end(window_start("broker_ts", HOUR_S), HOUR_S))
    partials = materialize(window_partials(arrived, MINUTE, ("valid_from",)).filter(F.col("sensor_type") != ""))
    keys = ["window_start", "sensor_type"]
    # Partial sums are kept apart by size, so each version needs every size that its window has.
    versions, scales = (partials.select(*keys, c).distinct() for c in ("valid_from", "scale"))
    filled = versions.join(scales, keys).join(partials, [*keys, "valid_from", "scale"], "left")
    so_far = (Window.partitionBy(*keys, "scale").orderBy("valid_from")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = filled.select(
        *keys, "valid_from", "scale", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in SUMS),
        F.min("min_value").over(so_far).alias("min_value"), F.max("max_value").over(so_far).alias("max_value"))
    done = finished_stats(totals, [*keys, "valid_from"]).withColumn("window_end", window_end(F.col("window_start"), MINUTE))
    return done.select(*HISTORY_COLUMNS, "valid_from")


def first_version(stored: DataFrame) -> DataFrame:
    """Aggregates stored before versions were kept; their ``valid_from`` is null."""
    return storable(stored).withColumn("valid_from", F.lit(None).cast("timestamp"))


def with_valid_to(versions: DataFrame) -> DataFrame:
    """Versions with ``valid_to``, the time at which the window's next version replaced them."""
    later = Window.partitionBy(*HISTORY_KEY).orderBy(F.asc_nulls_first("valid_from"))
    return versions.select(*HISTORY_KEY, "valid_from", F.lead("valid_from").over(later).alias("valid_to"),
                           "avg_value", "min_value", "max_value")
