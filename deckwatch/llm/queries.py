"""The corpus operators applied to whole landed tables.

Each function takes (spark, tables_dir) and returns the operator's result as
plain columns: ids, counts and digests rather than texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from deckwatch.llm.alignment import align_tokenizers
from deckwatch.llm.html import extract_main_text
from deckwatch.llm.licenses import license_notices
from deckwatch.llm.lines import drop_repeated_lines
from deckwatch.llm.mixing import longer_first, mix_sources
from deckwatch.llm.neighbours import nearest_neighbours
from deckwatch.llm.packing import pack_documents
from deckwatch.llm.quality import quality_verdicts
from deckwatch.llm.repeats import remove_repeats
from deckwatch.llm.similar import similar_documents
from deckwatch.llm.simhash import simhash_documents
from deckwatch.llm.toxicity import Model, score_toxicity, train_toxicity

# Documents that score this or more count as toxic.
TOXIC_FROM = 0.7


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """Rank file of the 50k byte-level vocabulary."""
    return tokenizer_file("byte_bpe_50k.tiktoken", folder)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_ranks())


def toxicity_model(documents: DataFrame, labels: DataFrame) -> Model:
    """The model of the labelled documents, without those held out for testing."""
    known = (labels.where(~held_out()).groupBy("doc_id")
             .agg(F.max("toxic").alias("label")))
    return train_toxicity(documents.select("doc_id", "text").join(known, "doc_id"))


def held_out() -> Column:
    """A third of all documents, by id, whose labels no model may see."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; ``predicted`` is 1 from a score of 0.7."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(documents, table(spark, tables_dir, "labels"))
    return score_toxicity(documents, model, score_column="score").select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines each document loses to earlier documents, and the digest of what stays."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the training mix takes of each document, repeats counted."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(documents, preference=longer_first()).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 80% of their 5-word shingles."""
    return similar_documents(table(spark, tables_dir, "documents"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in the documents."""
    return license_notices(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_verdicts(
        table(spark, tables_dir, "documents"),
        measures=("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th vector."""
    embeddings = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes each document loses to 400-byte repeats, and the digest of what stays."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document and the components of nearly equal ones."""
    return simhash_documents(table(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the 32k piece vocabulary align in every document."""
    return align_tokenizers(table(spark, tables_dir, "documents"), tokenizer_ranks(),
                            tokenizer_file("piece_bpe_32k.model"), digest=True) \
        .withColumnRenamed("groups", "groups_sha256")
