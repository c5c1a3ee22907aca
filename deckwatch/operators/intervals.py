"""Merging intervals that overlap or lie close together.

Intervals are followed in order of their start. One that starts after all
earlier ones have ended opens a new island. The order is followed within chunks
of start time; a small table carries the latest end, and the islands counted,
from chunk to chunk. So no key needs a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckwatch.session import materialize

CHUNK_S = 3600


def with_island(rows: DataFrame, keys: list[str], start: str, end: str, gap_s: float = 0,
                chunk_s: int = CHUNK_S) -> DataFrame:
    """Add ``island``: a number per ``keys`` that intervals linked in time share.

    Two intervals are linked when at most ``gap_s`` lies between them; touching
    ones always are. Null keys equal each other.
    """
    key, at = F.struct(*keys).alias("_key"), F.unix_micros(start)
    gap = F.lit(round(gap_s * 1e6))
    chunked = materialize(rows.select("*", key, F.floor(at / F.lit(int(chunk_s) * 1_000_000)).alias("_chunk"),
                                      at.alias("_from"), F.unix_micros(end).alias("_to")))
    chunks = chunked.groupBy("_key", "_chunk").agg(F.max("_to").alias("_to"))
    before = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    reach = chunks.select("_key", "_chunk", F.max("_to").over(before).alias("_reach"))
    in_chunk = Window.partitionBy("_key", "_chunk").orderBy("_from", "_to")
    earlier = F.max("_to").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1))
    opened = _same_chunk(chunked, reach).withColumn("_earlier", F.greatest(earlier, "_reach")).withColumn(
        "_opens", F.coalesce(F.col("_from") > F.col("_earlier") + gap, F.lit(True)).cast("long"))
    counts = opened.groupBy("_key", "_chunk").agg(F.sum("_opens").alias("_n"))
    offsets = counts.select("_key", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    number = F.sum("_opens").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_same_chunk(opened.withColumn("_number", number), offsets)
            .withColumn("island", F.col("_offset") + F.col("_number"))
            .select(*rows.columns, "island"))


def _same_chunk(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    other = chunks.withColumnsRenamed({"_key": "_key2", "_chunk": "_chunk2"})
    same: Column = F.col("_key").eqNullSafe(F.col("_key2")) & (F.col("_chunk") == F.col("_chunk2"))
    return rows.join(other, same).drop("_key2", "_chunk2")
