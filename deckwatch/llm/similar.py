"""Join documents whose sets of word n-grams overlap by a Jaccard similarity.

Documents meet where they share an n-gram. Each then is a point: its n-grams
are hashed into groups, and the group counts are the coordinates. The summed
smaller coordinates of two points bound the overlap of their sets, so an R-tree
over the points leaves few pairs to verify on the texts.

This happens twice. First each document meets others at its smallest n-gram
hashes, and only neighbours in the tree's leaf order are paired, which links
even huge groups of near copies by few pairs. Then documents meet at all
n-grams that two similar sets can't all avoid, but only where components are
still apart. So no link between components is missed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deckwatch.llm.blocks import (SPACES, RangeHashes, byte_texts, durable, folded_values, mix,
                                  runs, text_blocks)
from deckwatch.llm.components import components

GROUPS = 64
# Candidate pairs are compared once more on this many groups before their texts are read.
FINE_GROUPS = 1024
MEETING_HASHES = 12
# Neighbours on each side that a document is paired with there.
REACH = 3
FANOUT = 16
# Larger groups of documents with a common n-gram are cut into blocks of about this size.
GROUP_POINTS = 8192
# Candidate pairs are passed on in batches of about this many.
PAIRS_HELD = 1 << 20
# N-grams in more than this share of documents count as frequent.
FREQUENT = 1 / 2000
# Tables of up to this many ids are sent to every executor (16 bytes a row).
BROADCAST_IDS = 1_000_000

IN_WORD = np.ones(256, bool)
IN_WORD[list(SPACES)] = False
VALUES = folded_values()


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams, A-Z folded to a-z.

    A text with fewer words is one n-gram; without words the set is empty.
    """
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, bounds in text_blocks(texts):
        starts, ends = runs(data, IN_WORD)
        hashes = RangeHashes(data, VALUES).of(starts, ends)
        windows = max(0, len(hashes) - words + 1)
        grams = np.zeros(windows, np.uint64)
        for i, factor in enumerate(factors):
            grams += hashes[i:i + windows] * factor
        grams = mix(grams)
        cuts = np.searchsorted(starts, bounds)
        for a, b in zip(cuts, cuts[1:]):
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            else:
                yield mix(np.array([(hashes[a:b] * factors[:b - a]).sum()])) if b > a else grams[:0]


def binary(rows: list[np.ndarray]) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def sketches(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Per document: set size, digest, smallest hashes and group counts.

    Rows without a document carry n-grams that many texts of a batch share.
    """
    for batch in batches:
        sets = list(shingle_sets(byte_texts(batch, "text"), words))
        fine = [np.bincount(s % np.uint64(FINE_GROUPS), minlength=FINE_GROUPS).astype(np.int32)
                for s in sets]
        counts = [f.reshape(-1, GROUPS).sum(axis=0, dtype=np.int32) for f in fine]
        digests = np.array([(s.sum(), np.bitwise_xor.reduce(mix(s + np.uint64(1))))
                            for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
        grams, found = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]),
                                 return_counts=True)
        common = found >= max(2, len(sets) // 2500)
        n, extra = len(sets), int(common.sum())

        def column(values: pa.Array) -> pa.Array:
            return pa.concat_arrays([values, pa.nulls(extra, values.type)])

        smallest = pa.array([s[:MEETING_HASHES].view(np.int64) for s in sets], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [column(batch.column(0)), column(pa.array([len(s) for s in sets], pa.int64())),
             column(pa.array(digests[:, 0].copy())), column(pa.array(digests[:, 1].copy())),
             column(smallest), column(binary(counts)),
             column(pa.array([zlib.compress(f.tobytes(), 1) for f in fine], pa.binary())),
             pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(grams[common].view(np.int64))]),
             pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(found[common].astype(np.int64))])],
            names=["doc", "n", "digest1", "digest2", "smallest", "counts", "fine",
                   "gram", "found"])


SKETCH = ("doc long, n long, digest1 long, digest2 long, smallest array<long>, counts binary, "
          "fine binary, gram long, found long")


def meeting_grams(batches: Iterable[pa.RecordBatch], words: int, similarity: float,
                  frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """So many of a document's rarest n-grams that a similar set has one of them.

    All documents rank n-grams alike: frequent ones last, then by hash.
    """
    for batch in batches:
        chosen = []
        for grams in shingle_sets(byte_texts(batch, "text"), words):
            size = len(grams) - math.ceil(similarity * len(grams) - 1e-9) + 1 if len(grams) else 0
            known = np.searchsorted(frequent, grams)
            late = frequent[np.minimum(known, len(frequent) - 1)] == grams if len(frequent) else \
                np.zeros(len(grams), bool)
            chosen.append(np.concatenate([grams[~late], grams[late]])[:size].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(chosen, pa.list_(pa.int64()))], names=["doc", "grams"])


def least_overlap(n1: np.ndarray, n2: np.ndarray, similarity: float) -> np.ndarray:
    """Shared n-grams that sets of these sizes need."""
    return similarity / (1 + similarity) * (n1 + n2) - 1e-6


class CountTree:
    """R-tree over group counts; a node holds its largest counts and smallest size."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.levels = [(counts, sizes)]
        while len(counts) > FANOUT:
            cuts = np.arange(0, len(counts), FANOUT)
            counts = np.maximum.reduceat(counts, cuts)
            sizes = np.minimum.reduceat(sizes, cuts)
            self.levels.append((counts, sizes))

    def pairs(self, similarity: float, *allowed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of points that may be similar and differ in all ``allowed`` labels, in parts."""
        counts, sizes = self.levels[0]
        for start in range(0, len(counts), 256):
            query = np.arange(start, min(start + 256, len(counts)))
            top = np.arange(len(self.levels[-1][0]))
            q, node = np.repeat(query, len(top)), np.tile(top, len(query))
            for level in range(len(self.levels) - 1, -1, -1):
                boxes, least = self.levels[level]
                if level == 0:
                    apart = q < node
                    for labels in allowed:
                        apart &= labels[q] != labels[node]
                    q, node = q[apart], node[apart]
                near = np.zeros(len(q), bool)
                for part in range(0, len(q), 1 << 16):
                    s = slice(part, part + (1 << 16))
                    overlap = np.minimum(counts[q[s]], boxes[node[s]]).sum(axis=1)
                    near[s] = overlap >= least_overlap(sizes[q[s]], least[node[s]], similarity)
                q, node = q[near], node[near]
                if level:
                    children = len(self.levels[level - 1][0])
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    q = np.repeat(q, FANOUT)[node < children]
                    node = node[node < children]
            yield q, node


def point_columns(batch: pa.RecordBatch, names: tuple[str, ...]) -> list[np.ndarray]:
    points = np.frombuffer(b"".join(batch.column(batch.schema.get_field_index("counts"))
                                    .to_pylist()), np.int32).reshape(-1, GROUPS)
    return [*(batch.column(batch.schema.get_field_index(n)).to_numpy(zero_copy_only=False)
              for n in names), points]


def pair_rows(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    pairs = np.unique(np.sort(np.column_stack([a, b]), axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())],
                                      names=["a", "b"])


def neighbour_pairs(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of documents that follow each other at a shared n-gram."""
    for batch in batches:
        gram, doc, n, counts = point_columns(batch, ("gram", "doc", "n"))
        found = []
        for gap in range(1, REACH + 1):
            near = (gram[gap:] == gram[:-gap]) & (
                np.minimum(counts[gap:], counts[:-gap]).sum(axis=1)
                >= least_overlap(n[gap:], n[:-gap], similarity))
            found.append((doc[gap:][near], doc[:-gap][near]))
        yield pair_rows(*map(np.concatenate, zip(*found)))


class FineCounts:
    """Fine group counts of points, unpacked when first asked for."""

    def __init__(self, packed: np.ndarray):
        self.packed = packed
        self.place = np.full(len(packed), -1)
        self.counts = np.zeros((0, FINE_GROUPS), np.int32)

    def close(self, q: np.ndarray, p: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
        """Which pairs the fine counts leave, too."""
        used = np.zeros(len(self.packed), bool)
        used[q] = used[p] = True
        new = np.flatnonzero(used & (self.place < 0))
        if len(new):
            self.place[new] = np.arange(len(self.counts), len(self.counts) + len(new))
            self.counts = np.concatenate([self.counts, np.frombuffer(
                b"".join(map(zlib.decompress, self.packed[new])), np.int32).reshape(-1, FINE_GROUPS)])
        near = np.zeros(len(q), bool)
        for start in range(0, len(q), 4096):
            one, other = q[start:start + 4096], p[start:start + 4096]
            overlap = np.minimum(self.counts[self.place[one]], self.counts[self.place[other]]).sum(axis=1)
            near[start:start + 4096] = overlap >= least_overlap(sizes[one], sizes[other], similarity)
        return near


def tree_pairs(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of different components, from an R-tree for each group.

    A group that holds two blocks is searched for pairs between them only.
    """
    held: list[list[np.ndarray]] = []

    def search(parts: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        group, doc, n, component, fine, block, counts = (np.concatenate(c) for c in zip(*parts))
        cuts = [*np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)]
        a, b, waiting = [doc[:0]], [doc[:0]], 0
        for start, end in zip(cuts, cuts[1:]):
            own = slice(start, end)
            docs, sizes, details = doc[own], n[own], FineCounts(fine[own])
            labels = [component[own]]
            if (block[own] != block[start]).any():
                labels.append(block[own])
            for q, p in CountTree(counts[own], sizes).pairs(similarity, *labels):
                near = details.close(q, p, sizes, similarity)
                a.append(docs[q[near]])
                b.append(docs[p[near]])
                waiting += len(a[-1])
                if waiting >= PAIRS_HELD:
                    yield pair_rows(np.concatenate(a), np.concatenate(b))
                    a, b, waiting = [doc[:0]], [doc[:0]], 0
        yield pair_rows(np.concatenate(a), np.concatenate(b))

    for batch in batches:
        if not batch.num_rows:
            continue
        arrays = point_columns(batch, ("group", "doc", "n", "component", "fine", "block"))
        last = int(np.searchsorted(arrays[0], arrays[0][-1]))  # the last group may go on
        if last:
            yield from search([*held, [a[:last] for a in arrays]])
            held = []
        held.append([a[last:] for a in arrays])
    if held:
        yield from search(held)


def close_pairs(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """The pairs whose fine group counts allow similar sets."""
    for batch in batches:
        sides = [[np.frombuffer(zlib.decompress(f), np.int32) for f in
                  batch.column(batch.schema.get_field_index(side)).to_pylist()]
                 for side in ("value_a", "value_b")]
        near = [np.minimum(a, b).sum() >= least_overlap(a.sum(), b.sum(), similarity)
                for a, b in zip(*sides)]
        yield batch.filter(pa.array(near, pa.bool_())).select(["a", "b"])


def similar_pairs(batches: Iterable[pa.RecordBatch], words: int,
                  similarity: float) -> Iterator[pa.RecordBatch]:
    """The pairs whose texts really have similar sets."""
    for batch in batches:
        sides = [shingle_sets(byte_texts(batch, side), words) for side in ("value_a", "value_b")]
        linked = []
        for one, other in zip(*sides):
            shared = len(np.intersect1d(one, other, assume_unique=True))
            linked.append(shared >= similarity * (len(one) + len(other) - shared) - 1e-9)
        yield batch.filter(pa.array(linked, pa.bool_())).select(["a", "b"])


def hinted(ids: DataFrame) -> DataFrame:
    """Broadcast a table of ids if it has few enough rows."""
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return F.broadcast(ids) if few else ids


def with_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Attach each document's value (a column beside ``doc``) to both sides of the pairs."""
    value = next(c for c in values.columns if c != "doc")
    ids = hinted(durable(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()))
    needed = values.join(ids, "doc")
    for side in "ab":
        pairs = pairs.join(needed.select(F.col("doc").alias(side),
                                         F.col(value).alias(f"value_{side}")), side)
    return pairs.select("a", "b", "value_a", "value_b")


def verified(pairs: DataFrame, fine: DataFrame, texts: DataFrame, words: int,
             similarity: float) -> DataFrame:
    """The pairs with similar sets, sifted by fine counts before the texts are compared."""
    near = with_values(durable(pairs.distinct()), fine).mapInArrow(
        partial(close_pairs, similarity=similarity), "a long, b long")
    return with_values(durable(near), texts).mapInArrow(
        partial(similar_pairs, words=words, similarity=similarity), "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, similarity: float = 0.8,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Number of distinct word n-grams and component of every document.

    Two documents are linked if the Jaccard similarity of their n-gram sets is
    at least ``similarity``; a component is what links connect, named by its
    smallest id. Returns (id, n_shingles, component_id), one row per input row.

    A null or empty text has an empty set and no links. Rows with the same id
    are one document; rows with a null id form one too, ranked last, whose
    component is null unless a smaller one is reached. The id must be an
    integer. An empty table gives an empty result.
    """
    last = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(last)).alias("doc"),
                        F.col(text_column).alias("text"))
    sketched = durable(texts.mapInArrow(partial(sketches, words=words), SKETCH))
    rows = sketched.where("doc is not null").drop("gram", "found")
    total = rows.count()
    frequent = (sketched.where("gram is not null").groupBy("gram").agg(F.sum("found").alias("found"))
                .where(F.col("found") > FREQUENT * total).select("gram").toPandas())
    ranked_last = np.sort(frequent.gram.to_numpy(np.int64).view(np.uint64))

    # Equal sets: only the smallest id of each goes on.
    equal = ["n", "digest1", "digest2"]
    sets = rows.where("n > 0").groupBy(*equal).agg(
        F.min_by(F.struct("doc", "smallest", "counts", "fine"), "doc").alias("first"))
    unique = durable(sets.select("n", "first.*"))
    copies = rows.where("n > 0").join(sets.select(*equal, F.col("first.doc").alias("b")), equal) \
        .select(F.col("doc").alias("a"), "b").where("a <> b")

    fine = unique.select("doc", "fine")
    # Beside a shared hash, similar documents mostly share the next one, which sorts them
    # together among all that meet there.
    meeting = unique.select(F.posexplode("smallest").alias("i", "gram"), "smallest", "doc", "n",
                            "counts").select(
        "gram", F.get("smallest", F.col("i") + 1).alias("next"), "doc", "n", "counts")
    order = ["gram", "next", F.xxhash64("gram", "doc")]
    close = (meeting.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(partial(neighbour_pairs, similarity=similarity), "a long, b long"))
    known = components(copies.union(verified(close, fine, texts, words, similarity)))

    # Documents that share an n-gram but not yet a component.
    labels = hinted(durable(known.join(copies.select(F.col("a").alias("node"), F.lit(True)
                                                     .alias("copy")).distinct(), "node", "left")))
    grams = texts.where("text is not null").mapInArrow(
        partial(meeting_grams, words=words, similarity=similarity, frequent=ranked_last),
        "doc long, grams array<long>")
    labelled = (grams.join(labels, F.col("doc") == F.col("node"), "left").where("copy is null")
                .select(F.explode("grams").alias("gram"), "doc",
                        F.coalesce("component", "doc").alias("component")))
    members = labelled.groupBy("gram").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
        F.sum(F.shiftrightunsigned(F.xxhash64("doc"), 40)).alias("who1"),
        F.sum(F.xxhash64("doc").bitwiseAND(F.lit(0xFFFFFF))).alias("who2")).where("low <> high")
    # N-grams with the same documents need only one search.
    apart = hinted(durable(members.groupBy(*members.columns[1:])
                           .agg(F.min("gram").alias("gram"))
                           .select("gram", F.ceil(F.col("n") / GROUP_POINTS).alias("blocks"))))
    # Each block of a large group meets itself and every other block in a group of their own.
    block, other = F.pmod(F.xxhash64("doc"), "blocks"), F.col("other")
    points = (labelled.join(apart, "gram").join(unique.select("doc", "n", "counts", "fine"), "doc")
              .withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select(F.xxhash64("gram", F.least("block", other), F.greatest("block", other))
                      .alias("group"), "doc", "n", "component", "block", "counts", "fine"))
    distant = (points.repartition("group").sortWithinPartitions("group", "n")
               .mapInArrow(partial(tree_pairs, similarity=similarity), "a long, b long"))
    merged = known.select(F.col("node").alias("a"), F.col("component").alias("b")).union(
        verified(distant, fine, texts, words, similarity))
    final = components(merged)
    component = F.coalesce("component", "doc")
    return rows.join(final, F.col("doc") == F.col("node"), "left").select(
        F.when(F.col("doc") < last, F.col("doc")).alias(id_column), F.col("n").alias("n_shingles"),
        F.when(component < last, component).alias("component_id"))
