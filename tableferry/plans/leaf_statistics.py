"""Column statistics of a partitioned table, kept current from a saved summary of each leaf.

A summary holds exact counts and two sketches of fixed size: HyperLogLog for
distinct values and KLL for quantiles.  Summaries of leaves merge into those of
the table, so after a change only the leaves that were copied again are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.profile import USAGE
from ..operators.verify import leaf_pairs
from ..sources.snapshot import Attribute, Snapshot, decode_records
from .copy import open_warehouse
from .ledger import LEDGER_SCHEMA
from .partitions import sync_changed_leaves

#: 2^14 registers: a standard error of 0.8% of the distinct count.
DISTINCT_BITS = 14
#: Ranks are wrong by less than 0.5% of the values.
QUANTILE_K = 800
NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")
SUMMARY = "leaf_name string, version bigint, att_name string, rows bigint, nulls bigint, texts binary, numbers binary"


def column_summary(column: Attribute) -> Column:
    """Aggregate: the summary of one column, given as text."""
    text = F.col(f"`{column.name}`")
    number = text.try_cast("double") if column.ctype.spark_type.startswith(NUMERIC) else F.lit(None).cast("double")
    number = F.when(~F.isnan(number), number)
    numbers = F.when(F.count(number) > 0, F.kll_sketch_agg_double(number, F.lit(QUANTILE_K)))
    texts = F.when(F.count(text) > 0, F.hll_sketch_agg(text, F.lit(DISTINCT_BITS)))
    return F.struct(F.lit(column.name).alias("att_name"), F.count("*").alias("rows"), F.count_if(text.isNull()).alias("nulls"), texts.alias("texts"), numbers.alias("numbers"))


def summarize_leaves(snap: Snapshot, side: str, leaves: dict[str, int], columns: list[Attribute], version: Column) -> DataFrame:
    """One row for each leaf with rows and each column, in ``SUMMARY`` columns."""
    rows = decode_records(snap.records(side, list(leaves.values())), columns, keep=("rel_id",), text=True)
    names = snap.spark.createDataFrame([(i, n) for n, i in leaves.items()], "rel_id bigint, leaf_name string")
    by_leaf = rows.groupBy("rel_id").agg(F.array(*[column_summary(c) for c in columns]).alias("columns"))
    # A leaf without rows keeps one line without a column, which tells that it was read.
    found = names.join(by_leaf, "rel_id", "left").select("leaf_name", version.alias("version"), F.inline_outer("columns"))
    return found.select("leaf_name", "version", "att_name", "rows", "nulls", "texts", "numbers")


def merge_summaries(summaries: DataFrame, columns: list[Attribute]) -> DataFrame:
    """Statistics of each column over all leaves given."""
    merged = summaries.where("att_name is not null").groupBy("att_name").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
        F.when(F.count("texts") > 0, F.hll_sketch_estimate(F.hll_union_agg("texts"))).alias("n_distinct"),
        F.when(F.count("numbers") > 0, F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("numbers"), F.lit(0.5))).alias("median"))
    listed = summaries.sparkSession.createDataFrame([(c.name,) for c in columns], "att_name string")
    zero = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return listed.join(merged, "att_name", "left").select("att_name", zero("rows", "bigint"), zero("nulls", "bigint"), zero("n_distinct", "double"), "median")


def refresh_stored_statistics(spark: SparkSession, folder: str, table=USAGE, root: str | None = None) -> DataFrame:
    """Copy a table's changed leaves, then bring its column statistics up to date from those leaves alone.

    A leaf is read when its last copy is newer than its summary, so a run that
    died between the two is made up for by the next.
    """
    snap = Snapshot(spark, folder)
    wh = open_warehouse(spark, "refresh_stored_statistics", root)
    path = f"{wh.root}/summaries"
    source, dest = ({n: r.rel_id for n, r in side.items()} for side in leaf_pairs(snap, table))
    columns = snap.source.exported_columns(snap.source.by_name(*table).rel_id)
    if not wh.fs.exists(path):
        summarize_leaves(snap, "dest", dest, columns, F.lit(0).cast("bigint")).coalesce(1).write.parquet(path)
    leaves = [r["leaf_name"] for r in sync_changed_leaves(spark, folder, table, root=wh.root).collect() if r["action"] != "dropped"]

    summaries = spark.read.schema(SUMMARY).parquet(path)
    saved = {r["leaf_name"]: r["version"] for r in summaries.groupBy("leaf_name").agg(F.max("version").alias("version")).collect()}
    own = spark.read.schema(LEDGER_SCHEMA).parquet(f"{wh.root}/ledger").where("status = 'succeeded'")
    copied = {r["src_name"]: r["run_id"] for r in own.groupBy("src_name").agg(F.max("run_id").alias("run_id")).collect()}
    stale = {n: source[n] for n in leaves if copied.get(n, 0) > saved.get(n, -1)}
    if stale:
        version = max(copied[n] for n in stale)
        summarize_leaves(snap, "source", stale, columns, F.lit(version)).coalesce(1).write.mode("append").parquet(path)
        saved |= dict.fromkeys(stale, version)
    current = spark.createDataFrame([(n, saved[n]) for n in leaves], "leaf_name string, version bigint")
    return merge_summaries(spark.read.schema(SUMMARY).parquet(path).join(current, ["leaf_name", "version"]), columns)
