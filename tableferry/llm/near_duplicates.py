"""Near-duplicate documents by min-hash sketches, confirmed on full shingle sets.

Documents with the same shingles are one class.  Classes that agree in a band of
their sketches meet in a bucket, where each is compared with the bucket's
smallest id only, so a bucket of n classes gives n - 1 pairs.  That leaves out
pairs whose two sides are both unlike the smallest one: a second look takes the
buckets that still hold several components and compares across these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.components import connected_components
from tableferry.llm.key_filter import column_test, key_filter
from tableferry.llm.shingles import band_keys, fingerprints, shingle_sets, sketch_bits, sketches
from tableferry.llm.textscan import text_slices
from tableferry.llm.workspace import written

#: Sets that are 80% alike agree in none of 36 bands of 5 bins with a probability below 1 in a million.
BANDS, ROWS = 36, 5
WORDS = -(-BANDS * ROWS // 64)
#: Bits of two sketches that may differ: five standard deviations above what sets 80% alike have, if they
#: have enough shingles for the bins to differ independently. Smaller sets are always compared in full.
APART, ENOUGH = 40, 256


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Set size, fingerprint, sketch bits and band keys of each document's shingles."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                sets = shingle_sets(data, offsets, width)
                used = np.array([len(s) > 0 for s in sets])
                sketch = sketches([s for s in sets if len(s)], BANDS * ROWS)
                prints = fingerprints(sets).view(np.int64)
                bits, keys = np.zeros((len(sets), WORDS), np.int64), np.zeros((len(sets), BANDS), np.int64)
                bits[used], keys[used] = sketch_bits(sketch).view(np.int64), band_keys(sketch, BANDS).view(np.int64)
                lists = [pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel()) for x in (bits, keys)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), *lists], names=["doc_id", "n_shingles", "print_a", "print_b", "bits", "bands"])

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(scan, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, bits array<bigint>, bands array<bigint>")


def shingles_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of the documents listed in ``ids``, and perhaps of a few others.

    Texts stay where they are: a filter tells which of them are listed, and only
    shingles are moved.
    """
    listed = key_filter(ids.select(F.xxhash64("id").alias("key")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.filter(pa.array(listed(batch.column("key").to_numpy())))):
                sets = [s.view(np.int64) for s in shingle_sets(data, offsets, width)]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), np.concatenate(sets))
                yield pa.RecordBatch.from_arrays([rows.column("id"), lists], names=["id", "shingles"])

    texts = docs.select(docs["doc_id"].cast("bigint").alias("id"), "text").where("id is not null").withColumn("key", F.xxhash64("id"))
    return texts.mapInArrow(scan, "id bigint, shingles array<bigint>").dropDuplicates(["id"])


def alike(a: str, b: str, percent: int) -> Column:
    """Whether two sets share at least ``percent`` of their union."""
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are alike."""
    sides = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    return sides.where(alike("of_a", "of_b", percent)).select("a", "b")


def across_components(buckets: DataFrame, classes: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents that share a bucket but no component.

    Every such link has a side outside the bucket's main component, so only
    those few rows are compared with the rest of the bucket.  The comparison is
    part of the join, so that pairs which are not alike never become rows; a
    pair that shares several buckets is compared in the first of them.
    """
    placed = written(buckets.select("key", "id").join(components, "id", "left").withColumn("component", F.coalesce("component", "id")), "bucket-components")
    mixed = placed.groupBy("key").agg(F.mode("component").alias("main"), F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key", "main")
    placed = written(placed.join(mixed, "key"), "mixed-buckets")
    members = placed.join(classes.select("id", "n_shingles", "bits", "bands"), "id").join(sets, "id")
    strays = members.where("component != main").select("key", *(F.col(c).alias(f"stray_{c}") for c in ("id", "component", "n_shingles", "bits", "bands", "shingles")))
    once = (F.col("stray_component") != F.col("component")) & ((F.col("component") == F.col("main")) | (F.col("stray_id") < F.col("id")))
    sizes = 100 * F.least("n_shingles", "stray_n_shingles") >= percent * F.greatest("n_shingles", "stray_n_shingles")
    differ = sum((F.bit_count(F.col("bits")[k].bitwiseXOR(F.col("stray_bits")[k])) for k in range(WORDS)), F.lit(0))
    here = F.array_min(F.array_intersect("bands", "stray_bands")) == F.col("key")
    near = (F.least("n_shingles", "stray_n_shingles") < ENOUGH) | (differ <= APART)
    linked = (F.col("key") == F.col("of")) & once & sizes & near & here & alike("shingles", "stray_shingles", percent)
    return strays.join(members.withColumnRenamed("key", "of"), linked).select(F.least("id", "stray_id").alias("a"), F.greatest("id", "stray_id").alias("b"))


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents are linked if the sets of their runs of ``width`` words share
    at least ``percent`` of their union (80 or more); a component is all that
    links reach, named by its smallest id.  With fewer words than ``width`` the
    whole sequence is the one shingle.  A document without words or text is
    linked with nothing.  Repeated rows with one id share a component.
    """
    if percent < 80:
        raise ValueError("the sketches find links of 80% or more")
    sketched = written(sketch_documents(docs, width), "sketches")
    # Equal sets have equal sketches, so the smallest id's row stands for its class.
    classes = sketched.where("n_shingles > 0 and doc_id is not null").groupBy("print_a", "print_b").agg(F.min(F.struct("doc_id", "n_shingles", "bits", "bands")).alias("c"))
    classes = written(classes.select("print_a", "print_b", F.col("c.doc_id").alias("id"), "c.n_shingles", "c.bits", "c.bands"), "classes")

    in_bands = classes.select("id", F.explode("bands").alias("key"))
    centres = in_bands.groupBy("key").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = written(in_bands.join(centres, "key"), "buckets")
    sets = written(shingles_of(docs, buckets.select("id"), width), "shingle-sets")
    stars = buckets.where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    links = written(confirmed(stars, sets, percent), "near-links")
    components = written(connected_components(links), "components")

    more = written(across_components(buckets, classes, components, sets, percent), "near-links")
    if not more.isEmpty():
        components = written(connected_components(components.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more)), "components")

    named = classes.select("print_a", "print_b", "id").join(components, "id", "left").select("print_a", "print_b", F.coalesce("component", "id").alias("component"))
    return (sketched.select("doc_id", "n_shingles", "print_a", "print_b").join(named, ["print_a", "print_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group, the one with the smallest id, in all its columns.

    Of rows that repeat an id, one stays.  A document without an id is compared
    like any other, under a number made from its text that is larger than usual
    ids; so of equal texts, one with an id is kept.  Documents that certainly stay
    are not moved.
    """
    made = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2) + F.lit(1 << 62)
    keyed = docs.withColumn("near_key", F.coalesce(F.col("doc_id").cast("bigint"), made))
    groups = group_near_duplicates(keyed.select(F.col("near_key").alias("doc_id"), "text"), width, percent)
    kept = written(groups.groupBy(F.col("doc_id").alias("near_key")).agg(F.count_if(F.expr("doc_id = component_id")).alias("n")), "kept-documents")
    others = column_test(key_filter(kept.where("n != 1").select(F.xxhash64("near_key").alias("key"))))
    doubtful = keyed.where(others(F.xxhash64("near_key")))
    once = keyed.where(~others(F.xxhash64("near_key"))).union(doubtful.join(kept.where("n = 1"), "near_key", "left_semi").select(keyed.columns))
    repeated = kept.where("n > 1")
    if not repeated.isEmpty():
        once = once.union(doubtful.join(repeated, "near_key", "left_semi").dropDuplicates(["near_key"]).select(keyed.columns))
    return once.select(docs.columns)
