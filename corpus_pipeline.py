"""Prepare a training corpus: filter, deduplicate, mix and pack documents.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and
returns a DataFrame that the next one takes as its docs; all but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from deckwatch.llm import queries
from deckwatch.llm.blocks import durable
from deckwatch.llm.lines import drop_repeated_lines
from deckwatch.llm.mixing import longer_first, mix_sources
from deckwatch.llm.packing import pack_documents
from deckwatch.llm.similar import similar_documents
from deckwatch.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity model rejects."""
    model = queries.toxicity_model(docs, queries.table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs, model, score_column="__toxicity")
    return scored.where(F.col("__toxicity") < queries.TOXIC_FROM).select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each line only in the first document that holds it."""
    kept = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates.

    Ids may be missing or clash, so rows are told apart by id and text. The one
    with the smallest hash of both stays.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    first = (similar_documents(keyed, id_column="__row").where("__row = component_id")
             .select("__row").distinct())
    return keyed.join(first, "__row", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    mixed = mix_sources(docs, preference=longer_first()).where("copies > 0")
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of fixed length."""
    return pack_documents(docs, queries.tokenizer_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix_by_weight),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is kept on shared storage."""
    docs = queries.table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = durable(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
