"""Mixing sources to target weights with a limit on repetition.

Every source should give its share of the mix, but none is read more often than
``max_epochs``.  Filling works like water in vessels of different height: the
level rises over all sources in proportion to their weights, sources that reach
their limit stay there, and the rest share what those cannot hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.workspace import written

#: Parts into which a source's documents are dealt; the mix takes whole parts, so it misses a target by half a part at most.
PARTS = 4096


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts as empty."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")).cast("bigint")


def fill_targets(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight), which sum to ``total`` where the limits allow.

    Sources are sorted by the level at which they reach their limit.  The level
    that fills ``total`` follows from running sums: a source is clamped exactly
    if the level needed by it and all later ones is not below its own limit.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.col("full_at"), F.col("source").asc_nulls_first())
    everything = Window.partitionBy()
    held = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sources.withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", (total - held) / sharing)
            .withColumn("clamped", F.col("level") >= F.col("full_at"))
            .withColumn("level", F.min(F.when(~F.col("clamped"), F.struct("full_at", "source", "level"))).over(everything)["level"])
            .withColumn("target", F.when(F.col("clamped") | F.col("level").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("level") * F.col("weight"))))
            .drop("limit", "full_at", "level", "clamped"))


def part_of(doc_id: Column, seed: int) -> Column:
    """The part of its source into which a document is dealt."""
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(PARTS)).cast("int")


def source_targets(sized: DataFrame, weight: Column, budget: float, max_epochs: float) -> DataFrame:
    """(of, source_size, target, whole, parts) for each source of (source, size, part) rows.

    A document is taken ``whole`` times, and once more if it lies in one of the
    first ``parts`` parts of its source.
    """
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("size"))
    # One row for each source and part at most from here on.
    parts = parts.withColumn("reached", F.sum("size").over(Window.partitionBy("source").orderBy("part")))
    sources = parts.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).withColumn("weight", weight.cast("double"))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(budget))
    filled = fill_targets(ranked.withColumn("total", total), F.col("total"), max_epochs).select("source", "source_size", "target")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    filled = filled.withColumn("whole", F.floor(epochs)).withColumn("extra", F.col("target") - F.floor(epochs) * F.col("source_size"))
    # The number of leading parts whose words come nearest to the extra target.
    taken = F.when((F.col("extra") > 0) & (F.col("reached") - F.col("size") / 2 <= F.col("extra")), F.col("part") + 1).otherwise(0)
    return written(parts.withColumnRenamed("source", "of").join(filled, F.col("of").eqNullSafe(F.col("source")))
                   .groupBy("of", "source_size", "target", "whole").agg(F.max(taken).alias("parts")), "source-targets")


TIMES = "int(whole + int(part < parts))"


def mix_sources(docs: DataFrame, weight: Column, budget: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document, so that sources meet their targets.

    ``weight`` is an expression over ``source``, ``place`` (the source's rank by
    code point from 0, null last) and ``source_size`` (its words).  The mix
    holds ``budget`` times all words.  Returns (doc_id, source, size,
    source_size, target, times).

    A source whose target is 1.3 times its size gives every document once and a
    seeded 0.3 of its words again.  The documents of a source are dealt into
    4096 parts by a hash of id and seed, and the extra copies are the leading
    parts up to the target.  Reruns agree.  No text: size 0.  A null source is a
    source of its own.  Repeated rows count and are taken alike.  An empty table
    gives no rows.
    """
    sized = written(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), part_of(F.col("doc_id"), seed).alias("part")), "document-sizes")
    targets = source_targets(sized, weight, budget, max_epochs)
    return sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "source", "size", "source_size", "target", F.expr(TIMES).alias("times"))


def repeat_documents(docs: DataFrame, weight: Column, budget: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` says, in its own columns.

    Texts meet only the short table of sources, not each other's sizes.
    """
    sized = docs.select("source", count_words(F.col("text")).alias("size"), part_of(F.col("doc_id"), seed).alias("part"))
    targets = source_targets(sized, weight, budget, max_epochs).select("of", "whole", "parts").withColumnsRenamed({"of": "mixed_of", "whole": "mixed_whole", "parts": "mixed_parts"})
    times = F.col("mixed_whole") + (part_of(F.col("doc_id"), seed) < F.col("mixed_parts")).cast("int")
    joined = docs.join(targets, F.col("source").eqNullSafe(F.col("mixed_of"))).withColumn("mixed_times", times.cast("int"))
    return joined.where("mixed_times > 0").withColumn("mixed_copy", F.explode(F.sequence(F.lit(1), F.col("mixed_times")))).select(*(F.col(f"`{c}`") for c in docs.columns))
