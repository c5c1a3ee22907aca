"""Align the tokens that two tokenizers make of the same texts.

Both tokenizations cover the same bytes, so tokens are compared by where they
end. Where both end at the same offset, a group closes. Most stretches are one
to one: there the two lists of ends agree at a constant difference of indexes,
and the aligner jumps them by comparing ever longer slices at that difference.
Only the irregular groups between are walked token by token.

How often two token ids are linked anywhere in the corpus decides which link is
an id's usual one. Documents are therefore held in blocks. A block lists its
distinct id pairs once, and gets back the corpus-wide counts of just those.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from deckwatch.llm.blocks import byte_texts, durable
from deckwatch.llm.tokens import encode, encoder, rank_table

# A block of documents closes at about this many bytes of text.
BLOCK_TEXT = 12 << 20
INT = 8  # bytes of an offset


class Vocabulary:
    """Bytes of each token id, and their number."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def names(self, last: str) -> list[str]:
        """Each id as decimal text, followed by a comma; then all again, followed by ``last``."""
        return [f"{i}{mark}" for mark in ("," + last) for i in range(len(self.tokens))]


@lru_cache(maxsize=1)
def byte_vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(sorted((table := rank_table(ranks)), key=table.get))


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    """Tokenizer of a sentencepiece model's content, and its vocabulary as bytes."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode()
              for i in range(pieces.get_piece_size())]
    return pieces, Vocabulary(tokens)


def equal_run(a: bytes, b: bytes, at: int, gap: int) -> int:
    """Where the run of equal ends from byte ``at`` of ``a`` stops, ``gap`` bytes further in ``b``.

    Compares slices of doubling length, then halves the one that differs. The
    first ends must be equal.
    """
    step = INT
    at += step
    while a[at:at + step] == b[at + gap:at + gap + step]:
        at += step
        if at >= len(a):
            return len(a)
        step *= 2
    while step > INT:
        step //= 2
        if a[at:at + step] == b[at + gap:at + gap + step]:
            at += step
    return at


def shared_stretches(ends_a: np.ndarray, ends_b: np.ndarray) -> list[int]:
    """Where the stretches end that one token of each side has in common.

    Each stretch is a link between two overlapping tokens. Both arrays hold
    growing byte offsets and end at the same one.
    """
    a, b = ends_a.tobytes(), ends_b.tobytes()
    at_a, at_b = ends_a.tolist(), ends_b.tolist()
    found: list[int] = []
    add = found.append
    i, shift, n = 0, 0, len(at_a)
    while i < n:
        j = i + shift
        end_a, end_b = at_a[i], at_b[j]
        if end_a == end_b:
            start, i = i, equal_run(a, b, i * INT, shift * INT) // INT
            found += at_a[start:i]
            continue
        while end_a != end_b:
            if end_a < end_b:
                add(end_a)
                i += 1
                end_a = at_a[i]
            else:
                add(end_b)
                j += 1
                end_b = at_b[j]
        add(end_a)
        i += 1
        shift = j + 1 - i
    return found


class Alignment:
    """Links between the tokens of one text, and the groups they form."""

    def __init__(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray):
        self.a, self.b = a, b
        ends = np.array(shared_stretches(ends_a, ends_b), np.int64)
        self.link_a, self.link_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        closing = ends_a[self.link_a] == ends_b[self.link_b]
        self.last_a, self.last_b = self.link_a[closing], self.link_b[closing]

    def group_text(self, names: list[str], size_a: int, size_b: int) -> str:
        """Groups as ``a1,a2|b1;a3|b2``: token ids of both sides in order."""
        tokens_a, tokens_b = np.diff(self.last_a, prepend=-1), np.diff(self.last_b, prepend=-1)
        order = np.empty(len(self.a) + len(self.b), np.int64)
        mark_a, mark_b = self.a.copy(), self.b + 2 * size_a
        mark_a[self.last_a] += size_a
        mark_b[self.last_b] += size_b
        # A token comes after the other side's tokens of the groups before it.
        order[np.arange(len(self.a)) + np.repeat(self.last_b + 1 - tokens_b, tokens_a)] = mark_a
        order[np.arange(len(self.b)) + np.repeat(self.last_a + 1, tokens_b)] = mark_b
        return "".join(map(names.__getitem__, order.tolist()))[:-1]


class Block:
    """Documents whose links are numbered by a common list of id pairs."""

    def __init__(self):
        self.rows: list[tuple] = []
        self.pairs: list[np.ndarray] = []
        self.size = 0

    def batches(self, number: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        """One row per document, then one per distinct id pair."""
        codes, pairs = pd.factorize(np.concatenate([*self.pairs, np.zeros(0, np.int64)]))
        found = np.bincount(codes, minlength=len(pairs))
        links, start = [], 0
        for own in self.pairs:
            used, times = np.unique(codes[start:start + len(own)], return_counts=True)
            # Steps between sorted numbers are small, so they compress well.
            links.append(zlib.compress(np.concatenate(
                [np.diff(used, prepend=0), times]).astype(np.int32).tobytes(), 1))
            start += len(own)
        columns = list(zip(*self.rows))
        n, m = len(self.rows), len(pairs)
        types = [id_type, *[pa.int64()] * 4, pa.string(), pa.binary()]
        documents = [pa.array(c, t) for c, t in zip([*columns, links], types)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, number)), *documents, *[pa.nulls(n, pa.int64())] * 3], names=NAMES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(m, number)), *[pa.nulls(m, t) for t in types],
             pa.array(np.arange(m)), pa.array(pairs), pa.array(found.astype(np.int64))], names=NAMES)


NAMES = ["block", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "code", "pair", "found"]


def alignment(raw: bytes, encoding: tiktoken.Encoding, one: Vocabulary,
              pieces: sentencepiece.SentencePieceProcessor, other: Vocabulary) -> Alignment | None:
    """Align a text's tokens, if both tokenizers give back its bytes."""
    try:
        text = raw.decode()
    except UnicodeDecodeError:
        return None
    b = np.array(pieces.encode(text), np.int64)
    if not raw or b"".join(map(other.tokens.__getitem__, b.tolist())) != b" " + raw:
        return None
    a = encode(encoding, " " + text, special=False).astype(np.int64)
    return Alignment(a, b, np.cumsum(one.sizes[a]), np.cumsum(other.sizes[b]))


def aligned_blocks(batches: Iterable[pa.RecordBatch], ranks: bytes, model: bytes,
                   digest: bool) -> Iterator[pa.RecordBatch]:
    encoding, one = encoder(ranks), byte_vocabulary(ranks)
    pieces, other = piece_encoder(model)
    names = one.names("|") + other.names(";")
    numbers = count(TaskContext.get().partitionId() << 32)
    block, id_type = Block(), pa.int64()
    for batch in batches:
        id_type = batch.schema.field(0).type
        for key, raw in zip(batch.column(0).to_pylist(), byte_texts(batch, "text")):
            found = alignment(raw, encoding, one, pieces, other)
            if found is None:
                block.rows.append((key, 0, 0, 0, 0, ""))
                block.pairs.append(np.zeros(0, np.int64))
            else:
                groups = found.group_text(names, len(one.tokens), len(other.tokens))
                if digest:
                    groups = hashlib.sha256(groups.encode()).hexdigest()
                block.rows.append((key, len(found.a), len(found.b), len(found.last_a),
                                   len(found.link_a), groups))
                block.pairs.append(found.a[found.link_a] << 32 | found.b[found.link_b])
            block.size += len(raw)
            if block.size >= BLOCK_TEXT:
                yield from block.batches(next(numbers), id_type)
                block = Block()
    if block.rows:
        yield from block.batches(next(numbers), id_type)


def counted_links(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Look up every link of a block's documents in the corpus-wide counts."""
    totals, best = np.zeros((2, len(pairs)), np.int64)
    code = pairs.column("code").to_numpy()
    totals[code] = pairs.column("total").to_numpy()
    best[code] = totals[code] == pairs.column("most").to_numpy()
    sums = []
    for packed in documents.column("links").to_pylist():
        steps, times = np.frombuffer(zlib.decompress(packed), np.int32).reshape(2, -1).astype(np.int64)
        used = np.cumsum(steps)
        sums.append((int(times @ best[used]), int(times @ totals[used])))
    n_best, count_sum = zip(*sums) if sums else ((), ())
    return (documents.drop_columns(["home", "links"])
            .append_column("n_best", pa.array(n_best, pa.int64()))
            .append_column("count_sum", pa.array(count_sum, pa.int64())))


def align_tokenizers(docs: DataFrame, ranks: bytes, model: bytes, digest: bool = False,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE (A) with those of a sentencepiece model (B).

    ``ranks`` is the content of A's rank file, ``model`` that of B's model file.
    B puts a space before each text, so A is given one too. Marker strings inside
    texts are plain text.

    Returns one row per input row: the id; n_a and n_b, its tokens; n_groups, the
    smallest stretches where tokens of both end together; n_links, the pairs of
    overlapping tokens; n_best, the links whose id pair is the corpus-wide most
    frequent of its B id, ties included; count_sum, the corpus-wide counts of its
    links added up; groups, as ``a1,a2|b1;a3|b2``. With ``digest``, groups holds
    the SHA-256 of that text instead, which spares moving the texts.

    A null or empty text has no tokens, nor has one that a tokenizer doesn't give
    back byte by byte: zeros, and an empty ``groups``. Rows with a null or repeated
    id are aligned like any other. Other columns are ignored. An empty table gives
    an empty result.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long, groups string"
    found = durable(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                    .mapInArrow(partial(aligned_blocks, ranks=ranks, model=model, digest=digest),
                                f"block long, id {id_type}, {counts}, links binary, code long, "
                                "pair long, found long"))
    pairs = found.where("code is not null").select("block", "code", "pair", "found")
    totals = pairs.groupBy("pair").agg(F.sum("found").alias("total"))
    other = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    most = totals.groupBy(other.alias("other")).agg(F.max("total").alias("most"))
    known = (pairs.join(totals.withColumn("other", other).join(most, "other"), "pair")
             .select("block", "code", "total", "most"))
    documents = found.where("code is null").drop("code", "pair", "found").withColumnRenamed("block", "home")
    return documents.groupBy("home").cogroup(known.groupBy("block")).applyInArrow(
        counted_links, f"id {id_type}, {counts}, n_best long, count_sum long") \
        .withColumnRenamed("id", id_column)
