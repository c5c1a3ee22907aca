"""Toxicity scores from a sparse linear model over hashed word n-grams.

The model is logistic regression trained online by FTRL-proximal updates. Each
coordinate has its own learning rate, and the L1 penalty leaves most weights at
zero, so the model that goes to the executors stays small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from deckwatch.llm.blocks import RangeHashes, byte_texts, folded_values, mix, runs, text_blocks

BUCKET_BITS = 20
# Inflected words share their first letters, so each word also counts as its stems
# of these lengths in bytes.
STEMS = (4, 7)

LETTERS = np.zeros(256, bool)
LETTERS[128:] = True
LETTERS[ord("A"):ord("Z") + 1] = LETTERS[ord("a"):ord("z") + 1] = True
VALUES = folded_values()


@dataclass(frozen=True)
class Model:
    """Non-zero weights by bucket, and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket of every word, stem, word pair and skip-gram of a block.

    Words are runs of letters, so symbols glued to a word don't hide it.
    """
    starts, ends = runs(data, LETTERS)
    hashes = RangeHashes(data, VALUES)
    text = np.searchsorted(bounds, starts, "right") - 1
    word = hashes.of(starts, ends)
    found = [(text, word)]
    for length in STEMS:
        found.append((text, hashes.of(starts, np.minimum(starts + length, ends)) + np.uint64(1)))
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        pair = word[:-gap] * np.uint64(3 + 2 * gap) + word[gap:]
        found.append((text[gap:][same], pair[same]))
    buckets = mix(np.concatenate([f[1] for f in found])) >> np.uint64(64 - BUCKET_BITS)
    return np.concatenate([f[0] for f in found]), buckets.astype(np.int64)


def text_features(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The distinct buckets of each text."""
    for _, data, bounds in text_blocks(texts):
        text, bucket = word_features(data, bounds)
        keys = np.unique((text << BUCKET_BITS) | bucket)
        cuts = np.searchsorted(keys, np.arange(len(bounds)) << BUCKET_BITS)
        keys &= (1 << BUCKET_BITS) - 1
        yield from (keys[a:b] for a, b in zip(cuts, cuts[1:]))


def feature_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [f.astype(np.int32) for f in text_features(byte_texts(batch, "text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(features, pa.list_(pa.int32()))],
            names=["ordinal", "label", "features"])


def ftrl_weights(batches: Iterable[pa.RecordBatch], alpha: float, beta: float, l1: float,
                 l2: float) -> Iterator[pa.RecordBatch]:
    """One online pass over labelled feature rows; the last bucket holds the bias."""
    size = (1 << BUCKET_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(i: np.ndarray) -> np.ndarray:
        shrunk = np.maximum(np.abs(z[i]) - l1 * (i < size - 1), 0) * np.sign(z[i])
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    for batch in batches:
        values = batch.column(batch.schema.get_field_index("features"))
        labels = batch.column(batch.schema.get_field_index("label")).to_pylist()
        for label, features in zip(labels, values):
            i = np.append(np.asarray(features.values), size - 1)
            w = weights(i)
            slope = probability(w.sum()) - label
            rate = (np.sqrt(n[i] + slope * slope) - np.sqrt(n[i])) / alpha
            z[i] += slope - rate * w
            n[i] += slope * slope
    found = np.arange(size)
    w = weights(found)
    kept = (w != 0) | (found == size - 1)
    yield pa.RecordBatch.from_arrays([pa.array(found[kept]), pa.array(w[kept])],
                                     names=["bucket", "weight"])


def probability(margin: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def train_toxicity(labelled: DataFrame, max_rows: int = 20_000, epochs: int = 2,
                   alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0,
                   l2: float = 0.0) -> Model:
    """Fit the model on rows of (doc_id, text, label 0/1).

    At most about ``max_rows`` rows, chosen by a hash of the id, are used, so
    training takes the same time on any corpus. Rows without a label are left
    out. Without any row the model scores every text alike.
    """
    rows = labelled.where("label is not null").select(
        F.xxhash64("doc_id").alias("ordinal"), F.col("label").cast("int").alias("label"), "text")
    share = min(1.0, max_rows / max(1, rows.select("label").count()))
    sample = rows.where(F.pmod("ordinal", F.lit(1_000_000)) < int(share * 1_000_000))
    features = sample.mapInArrow(feature_rows, "ordinal long, label int, features array<int>")
    ordered = (features.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
               .repartition(1).sortWithinPartitions("epoch", F.xxhash64("ordinal", "epoch")))
    learn = partial(ftrl_weights, alpha=alpha, beta=beta, l1=l1, l2=l2)
    found = ordered.mapInArrow(learn, "bucket long, weight double").toPandas()
    found = found.sort_values("bucket")
    is_bias = found.bucket == 1 << BUCKET_BITS
    return Model(found.bucket[~is_bias].to_numpy(), found.weight[~is_bias].to_numpy(),
                 float(found.weight[is_bias].sum()))


def scored(batches: Iterable[pa.RecordBatch], model: Model, text_column: str,
           score_column: str) -> Iterator[pa.RecordBatch]:
    table = np.zeros(1 << BUCKET_BITS)
    table[model.buckets] = model.weights
    for batch in batches:
        margins = []
        for _, data, bounds in text_blocks(byte_texts(batch, text_column)):
            text, bucket = word_features(data, bounds)
            used = table[bucket] != 0
            keys = np.unique((text[used] << BUCKET_BITS) | bucket[used])
            margins.append(np.bincount(keys >> BUCKET_BITS,
                                       table[keys & ((1 << BUCKET_BITS) - 1)], len(bounds) - 1))
        scores = probability(np.concatenate(margins or [np.zeros(0)]) + model.bias)
        yield batch.append_column(score_column, pa.array(scores, pa.float64()))


def score_toxicity(docs: DataFrame, model: Model, text_column: str = "text",
                   score_column: str = "toxicity") -> DataFrame:
    """Add the probability, 0 to 1, that each text is toxic.

    A null or empty text gets the score of a text without words. All rows and
    other columns are kept; a column already named ``score_column`` is replaced.
    """
    docs = docs.drop(score_column)
    schema = StructType([*docs.schema, StructField(score_column, DoubleType())])
    return docs.mapInArrow(partial(scored, model=model, text_column=text_column,
                                   score_column=score_column), schema)
