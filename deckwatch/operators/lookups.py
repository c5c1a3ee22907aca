"""Small lookup tables (sensor catalog, alarm rules) and how they are joined.

Lookups are broadcast only after their row count is checked against a bound;
a lookup that has grown beyond it is joined with a normal shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a lookup table may have and still be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the table turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def catalog_lookup(catalog: DataFrame) -> DataFrame:
    """Catalog columns renamed for joining onto readings."""
    return bounded_broadcast(catalog.select(
        "sensor_type",
        F.col("unit").alias("cat_unit"),
        F.col("description").alias("cat_description"),
        "min_value", "max_value", "default_value"))


def rules_lookup(rules: DataFrame) -> DataFrame:
    return bounded_broadcast(rules.select(
        "sensor_type", "direction", "warning", "critical",
        "warning_message", "critical_message"))


def lookup_problems(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per failed check of the catalog and the rules; none when clean."""
    cat = catalog.select("sensor_type", "min_value", "max_value", "default_value")
    bad_range = cat.filter(F.col("min_value") >= F.col("max_value")).select(
        "sensor_type", F.lit("bad_range").alias("problem"))
    outside = cat.filter((F.col("default_value") < F.col("min_value"))
                         | (F.col("default_value") > F.col("max_value"))).select(
        "sensor_type", F.lit("default_outside").alias("problem"))
    dup = (cat.groupBy("sensor_type").count().filter(F.col("count") > 1)
           .select("sensor_type", F.lit("duplicate_type").alias("problem")))
    catalog_rows = bad_range.unionByName(outside).unionByName(dup) \
        .withColumn("table_name", F.lit("sensor_catalog"))
    r = rules.select("sensor_type", "direction", "warning", "critical")
    unknown = r.join(catalog.select("sensor_type"), "sensor_type", "left_anti").select(
        "sensor_type", F.lit("unknown_type").alias("problem"))
    bad_dir = r.filter(~F.coalesce(F.col("direction").isin(1, -1), F.lit(False))).select(
        "sensor_type", F.lit("bad_direction").alias("problem"))
    misordered = r.filter(((F.col("direction") == 1) & (F.col("critical") < F.col("warning")))
                          | ((F.col("direction") == -1)
                             & (F.col("critical") > F.col("warning")))).select(
        "sensor_type", F.lit("misordered").alias("problem"))
    rule_rows = unknown.unionByName(bad_dir).unionByName(misordered) \
        .withColumn("table_name", F.lit("alarm_rules"))
    return catalog_rows.unionByName(rule_rows).select(
        "table_name", "sensor_type", "problem").distinct()


class InvalidLookups(ValueError):
    """Raised when the lookup tables fail validation."""


def require_valid_lookups(catalog: DataFrame, rules: DataFrame) -> None:
    """Stop a dependent job when the catalog or the rules fail a check."""
    problems = lookup_problems(catalog, rules)
    found = problems.limit(20).collect()
    if found:
        listed = ", ".join(f"{r.table_name}:{r.sensor_type}:{r.problem}" for r in found)
        raise InvalidLookups(f"lookup tables failed {problems.count()} checks, such as: {listed}")
