"""Approximate nearest neighbours by cosine, from low-dimensional projections.

Gaussian projections are stable: the squared projected distance of two vectors
is their squared distance times a chi-square variable. A kd-tree over the
projected points of a block hands out candidates by growing projected distance,
and each is verified on its original vector. The search stops once a nearer
vector would, with the wanted confidence, already have turned up.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

PROJECTED = 24
LEAF_POINTS = 64
# Values of the vectors in one index block, and queries searched in it together.
BLOCK_VALUES = 4_000_000
QUERY_ROWS = 1000


def chi_square_quantile(confidence: float, freedom: int) -> float:
    """Value that a chi-square variable of even ``freedom`` exceeds by 1 - confidence."""
    def above(x: float) -> float:
        terms = ((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        return math.exp(-x / 2) * sum(terms)
    low, high = 0.0, 100.0 * freedom
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) > 1 - confidence else (low, middle)
    return high


class ProjectedTree:
    """kd-tree over projected points: leaves of neighbouring points with their boxes."""

    def __init__(self, points: np.ndarray):
        leaves, parts = [], [np.arange(len(points))]
        while parts:
            part = parts.pop()
            if len(part) <= LEAF_POINTS:
                leaves.append(part)
                continue
            widest = int(np.argmax(np.ptp(points[part], axis=0)))
            order = np.argpartition(points[part, widest], len(part) // 2)
            parts += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
        self.order = np.concatenate(leaves)
        self.points = points[self.order]
        self.ends = np.cumsum([len(leaf) for leaf in leaves])
        starts = np.append(0, self.ends[:-1])
        self.low = np.minimum.reduceat(self.points, starts)
        self.high = np.maximum.reduceat(self.points, starts)
        self.leaf = np.repeat(np.arange(len(leaves)), np.diff(np.append(0, self.ends)))

    def boxes(self, query: np.ndarray) -> np.ndarray:
        """Squared distance of every leaf's box."""
        gap = np.maximum(np.maximum(self.low - query, query - self.high), 0)
        return (gap * gap).sum(axis=1)

    def between(self, query: np.ndarray, box: np.ndarray, inner: float, outer: float) -> np.ndarray:
        """Points whose squared projected distance lies above inner and up to outer."""
        inside = np.flatnonzero((box <= outer)[self.leaf])
        offset = self.points[inside] - query
        distance = np.einsum("ij,ij->i", offset, offset)
        return self.order[inside[(distance > inner) & (distance <= outer)]]


def vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors as stored, and their norms in double precision."""
    column = table.column("vector").combine_chunks()
    data = column.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
    return (table.column("id").to_numpy().astype(np.int64), data,
            np.sqrt(np.square(data, dtype=float).sum(axis=1)))


def block_neighbours(rows: pa.Table, queries: pa.Table, k: int, confidence: float) -> pa.Table:
    """The k nearest of a block for each query, as far as the stopping test finds them."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not len(rows) or not len(queries):
        return schema.empty_table()
    ids, data, norms = vectors(rows)
    query_ids, query_data, query_norms = vectors(queries)
    plane = np.random.default_rng(0).standard_normal((data.shape[1], PROJECTED))
    tree = ProjectedTree((data / norms[:, None] @ plane).astype(np.float32))
    projected = (query_data / query_norms[:, None] @ plane).astype(np.float32)
    limit = chi_square_quantile(confidence, PROJECTED)
    farthest = 4 * float((plane * plane).sum())  # no projected distance exceeds this
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for i, query in enumerate(query_data):
        best, scores = np.zeros(0, np.int64), np.zeros(0)
        box = tree.boxes(projected[i])
        seen, radius = -1.0, float(PROJECTED)  # the mean for vectors at distance 1
        while seen < radius:
            near = tree.between(projected[i], box, seen, radius)
            near = near[ids[near] != query_ids[i]]
            cosine = np.multiply(data[near], query, dtype=float).sum(axis=1) / (norms[near] * query_norms[i])
            best, scores = np.append(best, ids[near]), np.append(scores, cosine)
            top = np.lexsort((best, -scores))
            best, scores = best[top], scores[top]
            # Multiples of a vector under one id are one neighbour.
            new = np.append(True, (best[1:] != best[:-1]) | (scores[1:] != scores[:-1]))[:len(best)]
            best, scores = best[new][:k], scores[new][:k]
            seen = radius
            # A vector nearer than the k-th best is unlikely beyond this radius;
            # the squared distance of unit vectors is 2 - 2 cosine.
            radius = limit * (2 - 2 * scores[-1]) if len(best) == k else (
                radius * 2 if radius < farthest else radius)
        found.append((np.full(len(best), query_ids[i]), best, scores))
    return pa.table([np.concatenate(c) for c in zip(*found)], schema=schema)


def usable(vector: Column) -> Column:
    """Vectors with finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 5, confidence: float = 0.9,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest cosine found for each query.

    Every row is indexed, in blocks, and every query searches every block.
    Returns query_id, rank (from 1), vec_id and score, the exact cosine in
    double precision; ties go to the smaller id. A row with the query's own id
    isn't a candidate, repeated rows count once, and queries with the same id are one. With fewer than
    ``k`` candidates, all are returned.

    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do rows without id. A query is compared with vectors of its own length.
    """
    def chosen(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column)
                         .alias("vector")).where(usable(F.col("vector")) & F.col("id").isNotNull())

    data = chosen(rows)
    count, length = data.agg(F.count("*"), F.max(F.size("vector"))).first()
    # A repeated row would take several of the k places.
    data = data.dropDuplicates(["id", "vector"])
    asked = chosen(queries).dropDuplicates(["id"])
    blocks = max(1, math.ceil(count * (length or 0) / BLOCK_VALUES))
    parts = max(1, math.ceil(asked.count() / QUERY_ROWS))

    def spread(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))) \
            .groupBy(F.size("vector").alias("length"), "block", "part")

    found = spread(data, "block", blocks, "part", parts).cogroup(
        spread(asked, "part", parts, "block", blocks)).applyInArrow(
        partial(block_neighbours, k=k, confidence=confidence),
        "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
