"""Near duplicates by SimHash: link fingerprints that differ in few bits.

Two fingerprints that differ in at most ``bits`` of 64 agree on some of the
blocks that the 64 bits are cut into, so they meet in the group of that block's
value. Each group is searched with a pivot table: the distances of all its
fingerprints to the same reference fingerprints. By the triangle inequality, two
fingerprints are at least as far apart as any of these distances differs, which
discards most pairs before their bits are compared.

The search floods from one fingerprint to those near it that no earlier one has
reached, so a group gives fewer links than it has members, however alike they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from deckwatch.llm.blocks import byte_texts, durable
from deckwatch.llm.components import components

SEED = 42
PIVOTS = 24
# Groups of more fingerprints than this are cut, and their parts searched in pairs.
GROUP_POINTS = 1 << 15
# The blocks are chosen so that an even spread of fingerprints leaves groups of this size.
EVEN_GROUP = 64


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's word n-grams, repeats included, A-Z folded to a-z.

    A text with fewer words is one n-gram; without words the fingerprint is zero.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found])
    starts = [0, *ends.tolist()]
    last = ends[min(words, len(found)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text, words) for text in byte_texts(batch, "text")], np.uint64)
        yield batch.select(["id"]).append_column("print", pa.array(prints.view(np.int64)))


def block_masks(count: int, bits: int) -> list[int]:
    """Bit masks of which fingerprints within ``bits`` of each other must agree on one.

    Cut into n blocks, at most ``bits`` of them can differ. n grows with the
    number of fingerprints, which makes the masks wider and the groups smaller.
    """
    blocks = bits + 1
    while count >> (64 * (blocks - bits) // blocks) > EVEN_GROUP and blocks < 2 * bits + 2:
        blocks += 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - bits)]


class PivotTable:
    """Distances of a group's fingerprints to common reference fingerprints."""

    pivots = np.random.default_rng(7).integers(0, 1 << 64, PIVOTS, np.uint64, endpoint=False)

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.distances = [np.bitwise_count(prints ^ pivot).astype(np.int8) for pivot in self.pivots]

    def near(self, point: int, among: np.ndarray, bits: int) -> np.ndarray:
        """Those of ``among`` that differ from ``point`` in at most ``bits`` bits."""
        for distances in self.distances:
            if len(among) < 16:
                break
            among = among[np.abs(distances[among] - distances[point]) <= bits]
        return among[np.bitwise_count(self.prints[among] ^ self.prints[point]) <= bits]


def group_links(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a group which chains of near ones connect."""
    table, waiting = PivotTable(prints), np.arange(len(prints))
    ones, others = [waiting[:0]], [waiting[:0]]
    reached: list[int] = []
    while len(waiting):
        if not reached:
            reached, waiting = [int(waiting[-1])], waiting[:-1]
        point = reached.pop()
        near = table.near(point, waiting, bits)
        if len(near):
            ones.append(np.full(len(near), point))
            others.append(near)
            reached += near.tolist()
            left = np.ones(len(waiting), bool)
            left[np.searchsorted(waiting, near)] = False
            waiting = waiting[left]
    return np.concatenate(ones), np.concatenate(others)


def linked_prints(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows, which come sorted by group."""
    group, held = None, []

    def links() -> pa.RecordBatch:
        prints = np.unique(np.concatenate(held))
        a, b = group_links(prints.view(np.uint64), bits)
        return pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], names=["a", "b"])

    for batch in batches:
        groups, prints = (batch.column(i).to_numpy() for i in range(2))
        cuts = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1), len(groups)]
        found = []
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and groups[start] != group:
                found.append(links())
                held = []
            group = groups[start]
            held.append(prints[start:end])
        yield from found
    if held:
        yield links()


def meeting_groups(prints: DataFrame, masks: list[int], group_points: int) -> DataFrame:
    """Rows (group, print): fingerprints that agree on a mask share a group.

    A group above ``group_points`` is cut into parts, and each two parts make a group.
    """
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keyed = prints.select("print", F.posexplode(F.array(*map(F.lit, signed))).alias("i", "mask")) \
        .select("print", F.xxhash64("i", F.col("print").bitwiseAND(F.col("mask"))).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1").select(
        "key", F.ceil(F.col("count") / group_points).alias("parts"))
    part, other = F.col("part"), F.col("other")
    return (keyed.join(sizes, "key").withColumn("part", F.pmod(F.xxhash64("print"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select(F.when(F.col("parts") == 1, F.col("key")).otherwise(
                F.xxhash64("key", F.least(part, other), F.greatest(part, other))).alias("group"),
                "print"))


def simhash_documents(docs: DataFrame, words: int = 3, bits: int = 3,
                      group_points: int = GROUP_POINTS, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Fingerprint and component of every document.

    Two documents are linked if their fingerprints differ in at most ``bits``
    bits; a component is what links connect, named by its smallest id. Returns
    (id, fingerprint as 16 hex digits, component_id), one row per input row.

    Null and empty texts have the fingerprint zero, which is linked like any
    other. A null id is kept, and never names a component that holds another id.
    Rows with a repeated id each count by their own text. The id must be an
    integer. Other columns are ignored. An empty table gives an empty result.
    """
    rows = durable(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
                   .mapInArrow(partial(fingerprints, words=words), "id long, print long"))
    # Equal fingerprints are one from here on.
    prints = durable(rows.groupBy("print").agg(F.min("id").alias("least")))
    masks = block_masks(prints.count(), bits)
    links = (meeting_groups(prints, masks, group_points).repartition("group").sortWithinPartitions("group")
             .mapInArrow(partial(linked_prints, bits=bits), "a long, b long"))
    joined = components(links)
    named = prints.join(joined, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    known = named.join(least, "component").select("print", "component_id")
    return rows.join(known, "print").select(
        F.col("id").alias(id_column), hex_digits(F.col("print")).alias("fingerprint"), "component_id")


def hex_digits(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")
