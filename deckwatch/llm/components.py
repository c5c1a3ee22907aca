"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from deckwatch.llm.blocks import durable


def both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def towards_smallest(links: DataFrame, upwards: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest one.

    Alternating the two turns every component into a star around its smallest
    node within a logarithmic number of rounds.
    """
    near = both_ways(links) if upwards else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.min("b").alias("least"))
    least = smallest.select("a", F.least("a", "least").alias("least"))
    moved = near.join(least, "a")
    if upwards:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of each linked node.

    ``links`` has integer columns a and b. Returns (node, component) for every
    node that isn't the smallest of its component. Links must not hold nulls.
    """
    links, seen = durable(links.where("a <> b").distinct()), None
    while True:
        links = durable(towards_smallest(towards_smallest(links, True), False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
