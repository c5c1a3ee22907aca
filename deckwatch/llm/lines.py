"""Remove lines that an earlier document already holds.

Line hashes are range-partitioned and sorted by hash, document and position,
so one pass over the sorted rows finds each line's first document. Only hashes
and positions are shuffled for this; what comes back per document is a
compressed bitmap of the lines to keep. A very common line may span many
partitions: its first document is then carried from one to the next.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from deckwatch.llm.blocks import SPACES, byte_texts, durable

OCCURRENCE = "high long, low long, doc long, version long, line int"


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: case of A-Z and outer white space don't count."""
    return line.strip(SPACES).lower()


def line_rows(batches: Iterable[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Hash and position of every line long enough to be compared."""
    for batch in batches:
        digests, rows, positions = [], [], []
        for row, text in enumerate(byte_texts(batch, "text")):
            for position, line in enumerate(text.split(b"\n")):
                key = line_key(line)
                if len(key) >= min_chars and (len(key) >= 4 * min_chars
                                              or len(key.decode()) >= min_chars):
                    digests.append(xxhash.xxh3_128_digest(key))
                    rows.append(row)
                    positions.append(position)
        hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        taken = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes[:, 0].copy()), pa.array(hashes[:, 1].copy()),
             batch.column(0).take(taken), batch.column(1).take(taken),
             pa.array(positions, pa.int32())],
            names=["high", "low", "doc", "version", "line"])


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(batch.schema.get_field_index(n)).to_numpy(zero_copy_only=False)
            for n in names]


def key_changes(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Index of the first row of each run of equal keys."""
    return np.flatnonzero(np.concatenate(
        ([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1]))))


def open_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the partition: its last key, the key's first document here,
    and whether the partition holds that key alone."""
    last, single = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc = columns(batch, "high", "low", "doc")
        starts = key_changes(high, low)
        continues = last is not None and last[:2] == (high[0], low[0])
        single &= len(starts) == 1 and (continues or last is None)
        if len(starts) > 1 or not continues:
            last = (int(high[-1]), int(low[-1]), int(doc[starts[-1]]))
    if last:
        row = (TaskContext.get().partitionId(), *last, bool(single))
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row],
                                         names=["part", "high", "low", "doc", "single"])


def carried_keys(ends: list) -> dict[int, tuple[int, int, int]]:
    """For each partition, the key left open before it with its first document."""
    carried, left = {}, None
    for end in sorted(ends, key=lambda row: row.part):
        if left:
            carried[end.part] = left
        if not (left and end.single and left[:2] == (end.high, end.low)):
            left = (end.high, end.low, end.doc)
    return carried


def later_copies(batches: Iterable[pa.RecordBatch],
                 carried: dict[int, tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
    """Rows whose key an earlier document holds."""
    left = carried.get(TaskContext.get().partitionId())
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc = columns(batch, "high", "low", "doc")
        starts = key_changes(high, low)
        first = doc[starts].copy()
        if left and left[:2] == (high[0], low[0]):
            first[0] = left[2]
        left = (high[-1], low[-1], first[-1])
        later = doc > np.repeat(first, np.diff(np.append(starts, len(doc))))
        yield batch.filter(pa.array(later)).select(["doc", "version", "line"])


@F.pandas_udf(BinaryType())
def keep_bitmap(dropped: pd.Series) -> pd.Series:
    """Compressed bitmap of the lines to keep, up to the last dropped one."""
    def pack(lines: np.ndarray) -> bytes:
        keep = np.ones((int(max(lines)) // 8 + 1) * 8, bool)  # whole bytes
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes(), 1)
    return dropped.map(pack)


def unpacked(bitmap: bytes, lines: int) -> np.ndarray:
    """Lines to keep; those past the bitmap's end stay."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).astype(bool)
    keep = np.ones(lines, bool)
    known = min(lines, len(bits))
    keep[:known] = bits[:known]
    return keep


def repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Keep bitmaps of the documents (doc, version, text) that lose lines.

    ``version`` tells rows apart whose ``doc`` is the same. A line goes if its
    key has at least ``min_chars`` code points and a smaller ``doc`` holds it.
    """
    order = ["high", "low", "doc", "version", "line"]
    occurrences = docs.mapInArrow(partial(line_rows, min_chars=min_chars), OCCURRENCE)
    ordered = durable(occurrences.repartitionByRange(*order).sortWithinPartitions(*order))
    ends = ordered.mapInArrow(open_keys, "part long, high long, low long, doc long, single boolean")
    dropped = ordered.mapInArrow(partial(later_copies, carried=carried_keys(ends.collect())),
                                 "doc long, version long, line int")
    return (dropped.groupBy("doc", "version").agg(F.collect_list("line").alias("lines"))
            .select("doc", "version", keep_bitmap("lines").alias("bitmap")))


def kept_lines(batches: Iterable[pa.RecordBatch], text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(text_column)).cast(pa.binary())
        kept, total, dropped = [], [], []
        for text, bitmap in zip(texts.to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
            count = (text or b"").count(b"\n") + 1
            lost = 0
            if bitmap:
                keep = unpacked(bitmap, count)
                text = b"\n".join(line for line, k in zip(text.split(b"\n"), keep) if k)
                lost = int(count - keep.sum())
            kept.append(text)
            total.append(count)
            dropped.append(lost)
        data = {name: batch.column(i) for i, name in enumerate(batch.schema.names[:-1])}
        data |= {text_column: pa.array(kept, pa.binary()).cast(pa.string()),
                 "n_lines": pa.array(total, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
        yield pa.RecordBatch.from_pydict(data)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Documents without the lines that a document with a smaller id holds too.

    Lines end at a line feed and are equal if they are after outer white space
    is stripped and A-Z lower-cased. Shorter lines than ``min_chars`` code
    points stay, as do repeats within the first document.

    Adds n_lines (before dropping) and n_dropped; columns of these names are
    replaced. A null text stays null and counts as one empty line. Rows with
    the same id are one document; a null id ranks after all others. The id
    must be an integer.
    """
    docs = docs.drop("n_lines", "n_dropped")
    doc = F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1))
    version = F.xxhash64(F.col(text_column))
    bitmaps = repeated_lines(docs.select(doc.alias("doc"), version.alias("version"),
                                         F.col(text_column).alias("text")), min_chars)
    bitmaps = bitmaps.select(F.struct("doc", "version").alias("__key"), "bitmap")
    joined = docs.join(bitmaps, F.struct(doc.alias("doc"), version.alias("version"))
                       == F.col("__key"), "left").drop("__key")
    schema = StructType([*docs.schema, StructField("n_lines", LongType()),
                         StructField("n_dropped", LongType())])
    return joined.mapInArrow(partial(kept_lines, text_column=text_column), schema)
