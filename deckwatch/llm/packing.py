"""Pack tokenized documents into fixed-length training sequences.

Documents are tokenized where they are read, and only piece lengths are
shuffled. Each task then packs its share of the pieces by the sum-of-squares
rule: a piece goes where the squared counts of open sequences per residual gap
become smallest, which keeps a varied stock of gaps for the pieces to come.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from deckwatch.llm.blocks import byte_texts
from deckwatch.llm.tokens import encode, encoder


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Cut a document into full pieces after a shorter first one."""
    head = tokens % capacity
    return [head] * (head > 0) + [capacity] * (tokens // capacity)


def tokenized_pieces(batches: Iterable[pa.RecordBatch], ranks: bytes, id_column: str,
                     text_column: str, capacity: int, separator: int) -> Iterator[pa.RecordBatch]:
    encoding = encoder(ranks)
    for batch in batches:
        rows, columns = [], ([], [], [], [])
        for row, text in enumerate(byte_texts(batch, text_column)):
            ids = np.append(encode(encoding, text.decode(), special=True), separator).astype("<u4")
            start = 0
            for piece, length in enumerate(piece_lengths(len(ids), capacity)):
                rows.append(row)
                crc = zlib.crc32(ids[start:start + length].tobytes())
                for column, value in zip(columns, (piece, start, length, crc)):
                    column.append(value)
                start += length
        yield pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index(id_column)).take(pa.array(rows, pa.int64())),
             pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:])],
            names=["doc_id", "piece", "start", "length", "ids_crc32"])


class SumOfSquares:
    """Online bin packing that keeps the counts of open bins per gap even."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """The bin that takes a piece of this length, and the piece's offset in it."""
        gap = self._best_gap(length)
        if gap == self.capacity:
            chosen, self.bins = self.bins, self.bins + 1
        else:
            chosen = self.open[gap].pop()
            self.counts[gap] -= 1
        if gap > length:
            self.open[gap - length].append(chosen)
            self.counts[gap - length] += 1
        return chosen, self.capacity - gap

    def _best_gap(self, length: int) -> int:
        """Gap whose use changes the sum of squared counts least; full bins don't count."""
        counts, capacity = self.counts, self.capacity
        if length == capacity:
            return capacity
        best, change = capacity, 2 * counts[capacity - length] + 1
        if counts[length] and 1 - 2 * counts[length] < change:
            best, change = length, 1 - 2 * counts[length]
        before = counts[length + 1:capacity]
        if len(before):
            changes = np.where(before > 0, 2 * (counts[1:capacity - length] - before + 1),
                               np.iinfo(np.int64).max)
            i = int(changes.argmin())
            if changes[i] < change:
                best = length + 1 + i
        return best


def placed_pieces(batches: Iterable[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    packer, task = SumOfSquares(capacity), TaskContext.get().partitionId() << 40
    for batch in batches:
        lengths = batch.column(batch.schema.get_field_index("length")).to_pylist()
        places = np.array([packer.place(n) for n in lengths], np.int64).reshape(-1, 2)
        yield (batch.append_column("sequence_id", pa.array(places[:, 0] + task))
               .append_column("offset", pa.array(places[:, 1])))


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 2048, separator: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    ``ranks`` is the content of a byte-level BPE rank file. A document's tokens
    are followed by ``separator``. Only documents longer than ``capacity`` are
    cut, into full pieces after a shorter first one.

    Returns one row per piece: doc_id, piece (from 0), start (tokens of the
    document before it), length, ids_crc32 (of the little-endian 32-bit ids),
    sequence_id and offset (its place; sequences have no gaps).

    A null or empty text is a lone separator. Rows with a null or repeated id
    are packed like any other. Other columns are ignored. An empty table gives
    an empty result.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    pieces = docs.select(id_column, text_column).mapInArrow(
        partial(tokenized_pieces, ranks=ranks, id_column=id_column, text_column=text_column,
                capacity=capacity, separator=separator),
        f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")
    # Long pieces come longest first; the short ones then fill gaps in random order.
    long_first = F.when(F.col("length") > capacity // 4, -F.col("length")).otherwise(0)
    dealt = (pieces.repartition("doc_id", "piece", "ids_crc32")
             .sortWithinPartitions(long_first, F.xxhash64("doc_id", "piece"), "ids_crc32"))
    return dealt.mapInArrow(
        partial(placed_pieces, capacity=capacity),
        pieces.schema.simpleString()[len("struct<"):-1] + ",sequence_id:bigint,offset:bigint")
