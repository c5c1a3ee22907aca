"""Mix sources to target weights by taking whole documents, some repeatedly.

Each source gets a share of all words. A document is first taken as many whole
times as its source's rate allows for sure; what is still missing is sampled.
For that, documents are ranked by random odds divided by inclusion odds
(Pareto order sampling), and the first ones up to the missing words are taken.
A histogram of the ranks finds the cut, so no source is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from deckwatch.llm.blocks import durable

WORD = r"[^\x20\x09-\x0D]+"
# Rank buckets per source; only the bucket that holds the cut is sorted.
RANK_BUCKETS = 4096
# Up to this many sources, their rates are sent to every executor.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Words each source contributes: by weight, but at most its repeated size.

    ``sizes`` has one row per source. Sources in code point order, null last,
    take the weights in turn. What a source can't fill goes to the others by
    weight, which raises all of them to one common level of words per weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    full = sizes.withColumn("weight", weight).withColumn(
        "most", F.col("source_size") * F.lit(float(max_repeats)))
    # In this order, sources are full before those after them.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    levels = full.withColumn("level", level)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    common = F.coalesce(F.max(reached).over(everything), F.lit(0.0))
    return levels.select("source", "source_size",
                         F.least("most", common * F.col("weight")).alias("target"))


def rank(odds: Column, preference: Column, ticket: Column) -> Column:
    """Random odds of a document over its inclusion odds, scaled to 0..1."""
    random = (F.pmod(ticket, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ratio = random / (1 - random) / (odds * preference)
    return ratio / (1 + ratio)


def sampling_cuts(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: certain copies, inclusion odds, and the last rank to take once more."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = (targets.withColumn("certain", F.floor(rate + 1e-9))
             .withColumn("part", F.greatest(rate - F.col("certain"), F.lit(0.0)))
             .withColumn("odds", F.greatest(F.col("part") / (1 - F.col("part")), F.lit(1e-12)))
             .withColumn("missing", F.col("part") * F.col("source_size")))
    rates = with_hint(durable(rates))
    ranked = (join_source(measured, rates)
              .withColumn("rank", rank(F.col("odds"), F.col("preference"), F.col("ticket")))
              .withColumn("bucket", F.floor(F.col("rank") * RANK_BUCKETS)))
    buckets = ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words"),
                                                     F.first("missing").alias("missing"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    cut = (buckets.withColumn("upto", upto)
           .where("upto > missing and upto - words <= missing")
           .groupBy("source").agg(F.min_by(F.struct("bucket", (F.col("upto") - F.col("words"))
                                                    .alias("before")), "bucket").alias("cut")))
    near = join_source(ranked, with_hint(cut)).where("bucket = cut.bucket")
    taken = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    # A document is taken if that brings the source nearer to its target.
    inside = (near.withColumn("taken", F.col("cut.before") + taken)
              .where("taken - size / 2 <= missing")
              .groupBy("source").agg(F.max("rank").alias("last")))
    lower = F.when(F.col("cut").isNotNull(), F.col("cut.bucket") / RANK_BUCKETS).otherwise(1.0)
    return (join_source(join_source(rates, cut, "left"), inside, "left")
            .withColumn("last", F.coalesce("last", lower))
            .select("source", "source_size", "target", "certain", "odds", "last",
                    (F.col("missing") > 0).alias("samples")))


def join_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, null included."""
    right = right.withColumnRenamed("source", "__source")
    return left.join(right, F.col("source").eqNullSafe(F.col("__source")), how).drop("__source")


def with_hint(sources: DataFrame) -> DataFrame:
    """Broadcast a table of one row per source if there are few enough."""
    few = sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    return F.broadcast(sources) if few else sources


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                max_repeats: int = 3, seed: int = 0, preference: Column | None = None,
                id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """Say how often to take each document so that sources reach their weights.

    Adds size (words of the text), source_size, target (words wanted from its
    source) and copies (0 to ``max_repeats``); columns of these names are
    replaced. The targets add up to the size of all documents. ``preference``
    multiplies a document's odds within its source; null counts as 1.

    The choice depends on the seed, id and text alone, so reruns agree. Rows
    alike in both are taken together. A null text has no words; a null source
    is a source of its own. An empty table gives an empty result.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    measures = {"size": size, "ticket": F.xxhash64(F.lit(seed), id_column, text_column),
                "preference": F.coalesce(preference if preference is not None else F.lit(1.0),
                                         F.lit(1.0))}
    measured = durable(docs.select(F.col(source_column).alias("source"),
                                   *(c.alias(n) for n, c in measures.items())))
    targets = source_targets(measured.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, max_repeats)
    cuts = with_hint(durable(sampling_cuts(measured, targets)))
    inner = {name: f"__{name}" for name in ("ticket", "preference")}
    found = docs.withColumns({inner.get(n, n): c for n, c in measures.items()})
    cut = F.struct(*(c for c in cuts.columns if c != "source")).alias("__cut")
    found = found.join(cuts.select(F.col("source").alias("__source"), cut),
                       F.col(source_column).eqNullSafe(F.col("__source")))
    order = rank(F.col("__cut.odds"), F.col("__preference"), F.col("__ticket"))
    extra = (F.col("__cut.samples") & (order <= F.col("__cut.last"))).cast("int")
    copies = F.least(F.col("__cut.certain") + extra, F.lit(max_repeats)).cast("int")
    return found.select(*docs.columns, "size", "__cut.source_size", "__cut.target", copies.alias("copies"))


def longer_first(text_column: str = "text") -> Column:
    """Preference for longer documents: from a quarter to four times the odds of an average one."""
    return F.least(F.greatest(F.sqrt(F.length(text_column) / 3000), F.lit(0.25)), F.lit(4.0))
