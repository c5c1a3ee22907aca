"""Remove byte strings that the corpus holds more than once, from any position.

Sorting all suffixes would find every repeated string, but most positions can
be ruled out first. Each window of the wanted length has an anchor: its
smallest k-gram hash. Equal windows have equal anchors, so a window can only
repeat if its anchor does. Runs of windows that repeat as a whole are settled
by their hash. The rest, mostly around edits, is cut out of the texts, and its
suffixes are sorted deep-shallow: multikey quicksort on 8-byte characters down
to a shallow depth, then blind tries for groups with long common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from deckwatch.llm.blocks import (RangeHashes, byte_texts, byte_values, durable, mix, text_blocks)

GRAM = 128
SHALLOW = 32
# Suffixes sorted together; a larger group is sorted by parts that can't match.
SORTED_TOGETHER = 1 << 20
VALUES = byte_values()


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of ``width`` values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchored_spans(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with the same anchor: anchor hash, hash of the whole run, place."""
    for batch in batches:
        rows, columns = [], []
        for first, data, bounds in text_blocks(byte_texts(batch, "text")):
            if len(data) <= length:
                continue
            hashes = RangeHashes(data, VALUES)
            grams = hashes.of(np.arange(len(data) - GRAM + 1), np.arange(GRAM, len(data) + 1))
            # Smallest upper half first, then leftmost: the same choice in equal windows.
            ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
            anchor = (sliding_minimum(ranked, length - GRAM + 1)
                      & np.uint64(0xFFFFFFFF)).astype(np.int64)
            sizes = np.diff(bounds) - 1
            windows = np.maximum(sizes - length + 1, 0)
            text = np.repeat(np.arange(len(sizes)), windows)
            start = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) \
                + bounds[:-1][text]
            if not len(start):
                continue
            own = anchor[start]
            new = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (text[1:] != text[:-1])))
            last = np.append(new[1:], len(start)) - 1
            begin, end, place = start[new], start[last], own[new]
            whole = mix(hashes.of(begin, end + length) + (place - begin).astype(np.uint64))
            rows.append(text[new] + first)
            offset = bounds[:-1][text[new]]
            columns.append([grams[place].view(np.int64), whole.view(np.int64), begin - offset,
                            end - offset, place - offset])
        if rows:
            values = [np.concatenate(c) for c in zip(*columns)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.concatenate(rows))), *map(pa.array, values)],
                names=["row", "gram", "whole", "start", "last", "anchor"])


def cut_spans(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each text's unsettled spans."""
    for batch in batches:
        rows, found = [], []
        spans = batch.column(batch.schema.get_field_index("spans")).to_pylist()
        for row, (text, wanted) in enumerate(zip(byte_texts(batch, "text"), spans)):
            for span in wanted:
                rows.append(row)
                found.append((span["gram"], span["start"], span["anchor"], span["single"],
                              text[span["start"]:span["last"] + length]))
        columns = list(zip(*found)) or [()] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)],
            names=["row", "gram", "start", "anchor", "single", "bytes"])


def regrouped(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by group and key; returns the order and the new groups' labels."""
    order = np.lexsort((key, group))
    g, k = group[order], key[order]
    return order, np.cumsum(np.append(False, (g[1:] != g[:-1]) | (k[1:] != k[:-1])))[:len(g)]


def in_company(group: np.ndarray) -> np.ndarray:
    """Which entries of a sorted label array share their label with another."""
    same = group[1:] == group[:-1]
    return (np.append(same, False) | np.append(False, same))[:len(group)]


def repeated_suffixes(words: np.ndarray, start: np.ndarray, group: np.ndarray,
                      length: int) -> np.ndarray:
    """Which suffixes share their first ``length`` bytes with another of their group.

    ``words`` holds the 8 bytes from each position on as one number.
    """
    repeated = np.zeros(len(start), bool)
    left = np.arange(len(start))
    for depth in range(0, SHALLOW, 8):  # multikey quicksort
        order, labels = regrouped(group, words[start[left] + depth])
        left, group = left[order], labels
        keep = in_company(group)
        left, group = left[keep], group[keep]
    depth = np.full(len(left), SHALLOW)
    while len(left):  # blind tries: one branching depth per group and round
        firsts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        sizes = np.diff(np.append(firsts, len(group)))
        model = np.repeat(start[left][firsts], sizes)
        common = depth.copy()
        active = np.arange(len(left))
        while len(active):
            at = np.minimum(common[active], length - 8)
            equal = words[start[left[active]] + at] == words[model[active] + at]
            active = active[equal]
            common[active] = np.minimum(common[active] + 8, length)
            active = active[common[active] < length]
        branch = np.repeat(np.minimum.reduceat(common, firsts), sizes)
        whole = branch >= length
        repeated[left[whole]] = True
        left, group, branch = left[~whole], group[~whole], branch[~whole]
        at = np.minimum(branch, length - 8)  # the last character may overlap the one before
        order, labels = regrouped(group, words[start[left] + at])
        left, group, depth = left[order], labels, np.minimum(at[order] + 8, length)
        keep = in_company(group)
        left, group, depth = left[keep], group[keep], depth[keep]
    return repeated


def sorted_repeats(parts: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    """Runs of repeated windows among spans that are complete groups of equal anchors."""
    table = pa.Table.from_batches(parts)
    spans = table.column("bytes").to_pylist()
    row, gram, start, anchor = (table.column(n).to_numpy() for n in ("row", "gram", "start", "anchor"))
    single = table.column("single").to_numpy()
    data = np.frombuffer(b"".join(spans) + bytes(8), np.uint8).astype(np.uint64)
    words = np.zeros(len(data) - 7, np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | data[i:len(data) - 7 + i]
    sizes = np.array([len(s) for s in spans])
    windows = sizes - length + 1
    offset = np.cumsum(sizes) - sizes
    found = []
    # Equal windows lie at the same distance from their anchors, so distances sort apart.
    lead = anchor - start
    step = max(1, SORTED_TOGETHER // len(spans))
    for near in range(int((lead - windows).min()) + 1, int(lead.max()) + 1, step):
        low = np.maximum(lead - (near + step - 1), 0)
        count = np.maximum(np.minimum(lead - near + 1, windows) - low, 0)
        span = np.repeat(np.arange(len(spans)), count)
        if not len(span):
            continue
        window = np.arange(len(span)) - np.repeat(np.cumsum(count) - count, count) + low[span]
        order, labels = regrouped(gram[span], lead[span] - window)
        repeated = np.zeros(len(span), bool)
        repeated[order] = repeated_suffixes(words, (offset[span] + window)[order], labels, length)
        repeated &= single[span]
        found.append((span[repeated], window[repeated]))
    span, window = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((window, span))
    span, window = span[order], window[order]
    new = np.flatnonzero(np.append(True, (span[1:] != span[:-1]) | (window[1:] != window[:-1] + 1))) \
        if len(span) else np.zeros(0, int)
    last = np.append(new[1:], len(span))[:len(new)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(row[span[new]]), pa.array(start[span[new]] + window[new]),
         pa.array(start[span[new]] + window[last])], names=["row", "start", "last"])


def sort_spans(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of whole anchor groups, which arrive one after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        grams = batch.column(batch.schema.get_field_index("gram")).to_numpy()
        last = int(np.searchsorted(grams, grams[-1]))  # the last group may go on
        if last:
            yield sorted_repeats([*held, batch.slice(0, last)], length)
            held = []
        held.append(batch.slice(last))
    if held:
        yield sorted_repeats(held, length)


def without_spans(batches: Iterable[pa.RecordBatch], length: int,
                  text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column(batch.num_columns - 1).to_pylist()
        results = []
        for raw, runs in zip(byte_texts(batch, text_column), spans):
            change = np.zeros(len(raw) + 1, np.int64)
            for run in runs or ():
                change[run["start"]] += 1
                change[run["last"] + length] -= 1
            keep = np.cumsum(change[:-1]) == 0
            removed = np.append(False, ~keep)
            kept = np.frombuffer(raw, np.uint8)[keep].tobytes() if runs else raw
            results.append((kept, len(raw), len(raw) - len(kept),
                            int((removed[1:] & ~removed[:-1]).sum())))
        columns = list(zip(*results)) or [()] * 4
        data = {name: batch.column(i) for i, name in enumerate(batch.schema.names[:-1])}
        data |= {name: pa.array(values, kind) for name, values, kind in zip(
            ("kept", "n_bytes", "n_removed", "n_spans"), columns,
            (pa.binary(), pa.int64(), pa.int64(), pa.int64()))}
        yield pa.RecordBatch.from_pydict(data)


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows, (row, start, last), of texts (row, text)."""
    spans = texts.mapInArrow(partial(anchored_spans, length=length),
                             "row long, gram long, whole long, start long, last long, anchor long")
    anchors = spans.groupBy("gram").agg(F.count("*").alias("n"), F.min("whole").alias("low"),
                                        F.max("whole").alias("high")).where("n > 1")
    # Kept on its own, so that the join's shuffles stand alone and Spark can split a hot anchor.
    repeated = durable(anchors.select("gram", (F.col("low") != F.col("high")).alias("mixed")))
    shared = durable(spans.join(repeated.hint("merge"), "gram"))
    mixed = shared.where("mixed")
    kinds = durable(mixed.groupBy("gram", "whole").agg(
        F.count("*").alias("n"),
        F.min(F.struct("row", "start", "last", "anchor")).alias("first")))
    settled = shared.where("not mixed").select("row", "start", "last").union(
        mixed.join(kinds.where("n > 1").select("gram", "whole"), ["gram", "whole"])
        .select("row", "start", "last"))

    # One span of each kind is sorted, if its anchor has a span that isn't settled.
    unsettled = kinds.where("n = 1").select("gram").distinct()
    wanted = (kinds.join(unsettled, "gram", "left_semi")
              .select("first.row", F.struct("gram", "first.start", "first.last", "first.anchor",
                                            (F.col("n") == 1).alias("single")).alias("span"))
              .groupBy("row").agg(F.collect_list("span").alias("spans")))
    pieces = texts.join(wanted, "row").mapInArrow(
        partial(cut_spans, length=length),
        "row long, gram long, start long, anchor long, single boolean, bytes binary")
    found = (pieces.repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(partial(sort_spans, length=length), "row long, start long, last long"))
    return settled.union(found)


def remove_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Texts without the bytes of any ``length``-byte string that starts twice.

    Texts are UTF-8 bytes, strings don't cross texts, and all are judged on the
    input: every copy goes, the first included. Adds kept (the bytes that stay,
    as binary, since a cut may split a character), n_bytes, n_removed and
    n_spans (runs removed); columns of these names are replaced.

    A null text counts as empty. Rows are texts of their own even if their ids
    are equal or null. An empty table gives an empty result.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    row = F.xxhash64(id_column, text_column)
    texts = docs.select(row.alias("row"), F.col(text_column).alias("text"))
    runs = repeated_runs(texts, length).groupBy("row").agg(
        F.collect_list(F.struct("start", "last")).alias("__runs"))
    joined = docs.join(runs.withColumnRenamed("row", "__row"), row == F.col("__row"), "left")
    schema = StructType([*docs.schema, StructField("kept", BinaryType()),
                         *(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans"))])
    return joined.drop("__row").mapInArrow(
        partial(without_spans, length=length, text_column=text_column), schema)
