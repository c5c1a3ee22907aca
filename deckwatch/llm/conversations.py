"""Prefix trie of conversations: which openings are shared, and what sharing saves.

Conversations are sequences of turn ids, range-partitioned in their order, so a
shard holds neighbouring branches. Even the conversations that open alike, or are
equal, spread over several shards. Each shard builds a ternary search tree over
its sequences by inserting the middle one first, which keeps the choice among
sibling turns balanced.

Only the nodes on the paths to a shard's first and last sequence can reach into
other shards. Each shard sums up what hangs below those, and the few boundary
nodes are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from deckwatch.llm.blocks import durable
from deckwatch.llm.similar import hinted

ROOT = b""
WORD = r"[^\x20\x09-\x0D]+"
# A task works through its conversations in shards of about this many turns.
SHARD_TURNS = 200_000


class TernaryTree:
    """Ternary search tree over sequences of small ints; node 0 is the textless root.

    ``less`` and ``more`` lead to siblings of smaller and larger turn, ``down``
    to the first child. ``parent`` and ``turn`` describe the trie's node.
    """

    def __init__(self):
        self.turn, self.less, self.more, self.down = [-1], [0], [0], [0]
        self.parent, self.depth = [-1], [0]

    def _new(self, turn: int, parent: int) -> int:
        self.turn.append(turn)
        for links in (self.less, self.more, self.down):
            links.append(0)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        return len(self.turn) - 1

    def insert(self, sequence: list[int]) -> int:
        """Add a sequence; returns its last node."""
        at = 0
        for turn in sequence:
            parent, links, child = at, self.down, self.down[at]
            while child and self.turn[child] != turn:
                at, links = child, self.less if turn < self.turn[child] else self.more
                child = links[at]
            if not child:
                child = links[at] = self._new(turn, parent)
            at = child
        return at


def median_order(n: int) -> Iterator[int]:
    """0 to n-1, the middle first, then the middles of both halves, and so on."""
    spans = [(0, n)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def node_key(parent: bytes, turn: bytes) -> bytes:
    """Names a node by its whole path, alike in every shard."""
    return hashlib.blake2b(parent + turn, digest_size=16).digest()


class Shard:
    """Neighbouring conversations: turns as 16-byte ids, words per turn, and ids in order."""

    def __init__(self):
        self.ids: list[int] = []
        self.turns: list[np.ndarray] = []
        self.words: list[np.ndarray] = []
        self.size = 0

    def add(self, batch: pa.RecordBatch) -> None:
        self.ids += batch.column("id").to_pylist()
        for name, rows in (("turns", self.turns), ("words", self.words)):
            column = batch.column(name)
            values = column.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
            rows += np.split(values, ends[:-1])
        self.size += len(batch.column("words").flatten())

    def nodes(self) -> Iterator[pa.RecordBatch]:
        # Small turn numbers in the order of the turn ids: the shard's dictionary.
        pairs = np.concatenate(self.turns).reshape(-1, 2)
        known, coded = np.unique(pairs, axis=0, return_inverse=True)
        sequences = np.split(coded.ravel(), np.cumsum([len(t) // 2 for t in self.turns])[:-1])
        tree = TernaryTree()
        last = [0] * len(sequences)
        for i in median_order(len(sequences)):
            last[i] = tree.insert(sequences[i].tolist())

        n = len(tree.turn)
        size, members, least = np.zeros(n, np.int64), [0] * n, [None] * n
        children, leaves, saved = [0] * n, [0] * n, [0] * n
        for i, node in enumerate(last):
            members[node] += 1
            if least[node] is None or self.ids[i] < least[node]:
                least[node] = self.ids[i]
            for words in reversed(self.words[i].tolist()):
                if size[node]:
                    break
                size[node], node = words + 1, tree.parent[node]
        # Nodes on the way to the first and the last sequence may go on in other shards.
        boundary = {0: ROOT}
        for end in (last[0], last[-1]):
            path = []
            while end:
                path.append(end)
                end = tree.parent[end]
            for node in reversed(path):
                boundary[node] = node_key(boundary[tree.parent[node]], known[tree.turn[node]].tobytes())
        # A child is always newer than its parent, so this goes from the leaves up.
        for node in range(n - 1, -1, -1):
            if node not in boundary:
                leaves[node] = leaves[node] or 1
                saved[node] += (members[node] - 1) * (int(size[node]) - 1)
            parent = tree.parent[node]
            if parent >= 0:
                members[parent] += members[node]
                if least[parent] is None or least[node] < least[parent]:
                    least[parent] = least[node]
                if node not in boundary:
                    children[parent] += 1
                    leaves[parent] += leaves[node]
                    saved[parent] += saved[node]
        parents = [tree.parent[node] for node in range(n)]
        keys = [boundary.get(node) for node in range(n)]
        up = [boundary.get(parent) if parent >= 0 else None for parent in parents]
        yield rows(kind=["node"] * n, key=keys, up=up, conv_id=least, depth=tree.depth,
                   parent_conv_id=[least[p] if p >= 0 else None for p in parents], n_convs=members,
                   n_children=children, n_leaves=leaves, saved=saved, words=np.maximum(size - 1, 0))
        yield rows(kind=["end"] * len(last), key=[boundary.get(node) for node in last],
                   conv_id=[least[node] for node in last], depth=[tree.depth[node] for node in last],
                   member=self.ids)


FIELDS = pa.schema([("kind", pa.string()), ("key", pa.binary()), ("up", pa.binary()), *(
    (name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                                    "n_leaves", "saved", "words", "member"))])


def rows(**columns: list) -> pa.RecordBatch:
    n = len(columns["kind"])
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in FIELDS],
        schema=FIELDS)


def shard_nodes(batches: Iterable[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    shard = Shard()
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            shard.add(batch.slice(start, 1000))
            if shard.size >= shard_turns:
                yield from shard.nodes()
                shard = Shard()
    if shard.ids:
        yield from shard.nodes()


def merged_boundary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up boundary nodes from the deepest to the root; they come in that order."""
    below: dict[bytes, list[int]] = {}
    for batch in batches:
        table = batch.to_pydict()
        for i, key in enumerate(table["key"]):
            children, leaves, saved = below.pop(key, (0, 0, 0))
            table["n_children"][i] += children
            table["n_leaves"][i] = table["n_leaves"][i] + leaves or 1
            table["saved"][i] += saved + (table["n_convs"][i] - 1) * table["words"][i]
            if key != ROOT:
                total = below.setdefault(table["up"][i], [0, 0, 0])
                for j, value in enumerate((1, table["n_leaves"][i], table["saved"][i])):
                    total[j] += value
        yield pa.RecordBatch.from_pydict(table, schema=batch.schema)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      shard_turns: int = SHARD_TURNS, id_column: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Nodes of the prefix trie, and the node at which each conversation ends.

    ``turns`` has the columns turn, role and text beside the id. A conversation is
    its turns in order of turn, null first; equal ones follow in a fixed order. A
    null role or text is empty. ``conversations`` may list ids that exist even
    without turns. Rows without an id are left out, other columns ignored.

    A node stands for a distinct opening of ``depth`` turns, the root for none.
    It is named by depth and the smallest conversation that opens so (conv_id).
    Nodes: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves (childless
    nodes at or below it) and saved_tokens (words that needn't be read again when
    each shared turn at or below it is read once). Ends: member, conv_id, depth.

    Tasks build trees of about ``shard_turns`` turns at a time. A conversation is
    held as one row of 24 bytes a turn. Without conversations,
    both results are empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    words = F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).cast("long")
    turn = F.struct(F.col("turn").alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("half0"),
                    F.xxhash64(text, F.lit(1), role).alias("half1"), words.alias("words"))
    coded = turns.select(F.col(id_column).cast("long").alias("id"), turn.alias("t"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select(F.col(id_column).cast("long").alias("id")),
                                  allowMissingColumns=True)
    coded = coded.where("id is not null")
    held = coded.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "id", F.flatten(F.transform("t", lambda t: F.array(t["half0"], t["half1"]))).alias("turns"),
        F.transform("t", lambda t: t["words"]).alias("words"))
    found = durable(held.repartitionByRange("turns", "id").sortWithinPartitions("turns", "id")
                    .mapInArrow(partial(shard_nodes, shard_turns=shard_turns), spark_schema()))
    nodes = found.where("kind = 'node'").drop("kind", "member")
    # Two paths a shard: few rows, whatever the number of conversations.
    shared = nodes.where("key is not null").groupBy("key").agg(
        F.max("up").alias("up"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.max("words").alias("words"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")))
    merged = durable(shared.repartition(1).sortWithinPartitions(F.desc("depth"))
                     .mapInArrow(merged_boundary, shared.schema))
    names = hinted(merged.select(F.col("key").alias("of"), F.col("conv_id").alias("name")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               F.col("saved").alias("saved_tokens")]
    whole = nodes.where("key is null").unionByName(merged, allowMissingColumns=True)
    trie = whole.join(names, F.col("up") == F.col("of"), "left").withColumn(
        "parent_conv_id", F.coalesce("name", "parent_conv_id")).select(*columns)
    ends = found.where("kind = 'end'").join(names, F.col("key") == F.col("of"), "left").select(
        "member", F.coalesce("name", "conv_id").alias("conv_id"), "depth")
    return trie, ends


def spark_schema() -> str:
    types = {pa.string(): "string", pa.binary(): "binary", pa.int64(): "long"}
    return ", ".join(f"{field.name} {types[field.type]}" for field in FIELDS)


def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's members, joined by commas; rows come sorted by node and member."""
    node, hashed = None, None

    def done(found: list[tuple]) -> pa.RecordBatch:
        a, b, c = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.string())],
                                          names=["conv_id", "depth", "ends_sha256"])

    for batch in batches:
        found = []
        for conv, depth, member in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "member"))):
            if node == (conv, depth):
                hashed.update(b",%d" % member)
                continue
            if node:
                found.append((*node, hashed.hexdigest()))
            node, hashed = (conv, depth), hashlib.sha256(b"%d" % member)
        yield done(found)
    if node:
        yield done([(*node, hashed.hexdigest())])


def with_end_digests(trie: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``ends_sha256``: the digest of the conversations that end at each node.

    Each node's members are hashed in numeric order as they stream by, so a node
    with very many of them needs no more memory than others.
    """
    hashed = (ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
              .mapInArrow(digests, "conv_id long, depth long, ends_sha256 string"))
    return trie.join(hashed, ["conv_id", "depth"], "left").fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"])
