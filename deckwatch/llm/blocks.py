"""Vectorised hashing of words in blocks of texts, and durable intermediate results."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deckwatch.session import checkpoint_dir

# Texts are hashed together in blocks of about this many bytes, which bounds
# the working memory; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# The white space that separates words: space and the controls 9 to 13.
SPACES = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values() -> np.ndarray:
    """A random-looking 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def folded_values() -> np.ndarray:
    """Like ``byte_values``, with A-Z equal to a-z."""
    values = byte_values()
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the hash base and of its inverse, kept for later blocks."""
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, INVERSE_BASE)):
            grown = np.full(n, base, np.uint64)
            grown[0] = 1
            _powers[i] = np.multiply.accumulate(grown)
    return _powers[0][:n], _powers[1][:n]


class RangeHashes:
    """Hashes of any ranges of a byte block, all read from one running sum."""

    def __init__(self, data: np.ndarray, values: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def runs(data: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes for which ``member`` is true.

    The block must end with a byte outside any run.
    """
    inside = np.concatenate(([False], member[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def byte_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A string column as UTF-8 bytes; null counts as empty."""
    values = batch.column(batch.schema.get_field_index(column)).cast(pa.binary()).to_pylist()
    return [value or b"" for value in values]


def text_blocks(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of consecutive texts, each text followed by a line feed.

    Yields the index of the block's first text, the bytes, and the offset of
    each text plus the block's end.
    """
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= BLOCK_BYTES or i == len(texts) - 1:
            part = texts[first:i + 1]
            data = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
            bounds = np.cumsum([0] + [len(t) + 1 for t in part])
            yield first, data, bounds
            first, size = i + 1, 0


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder.

    A lost executor then never forces the work to be redone. A session on one
    machine without such a folder gets a temporary one.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        folder = checkpoint_dir(spark)
        if folder is None:
            if not re.match(r"local(\[|$)", context.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="deckwatch-")
        context.setCheckpointDir(folder)
    return df.checkpoint()
