"""Physical layout on the way: partitions, buckets, shards, clustering, files, codecs.

Partition trees become Spark partition columns (a leaf label per row, written
with ``partitionBy``); hash distribution becomes a hash bucket or shard number;
``CLUSTER ON`` becomes a range repartition plus a sort within partitions.
Every job writes through the warehouse and reports what it reads back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..plans.warehouse import Warehouse
from ..sources.snapshot import Snapshot, decode_records
from .profile import SUBSCRIBERS, USAGE, table_rows

SINGLE_STREAM_THRESHOLD = 1_000_000


def _warehouse(spark: SparkSession, job: str, root: str | None) -> Warehouse:
    return Warehouse(spark, root or session.job_folder(spark, job))


def _month_starts(start: date, end: date, every: int = 1) -> list[date]:
    out, y, m = [], start.year, start.month
    while date(y, m, 1) < end:
        out.append(date(y, m, 1))
        m += every
        while m > 12:
            y, m = y + 1, m - 12
    return out


def monthly_range_label(col: Column, start: date, end: date, prefix: str = "m", default: str = "other") -> Column:
    """Leaf label ``mYYYY_MM`` for ``[start, end)`` by calendar month, else ``default``.

    One expression per row (no join): rows inside the bounds get the label of
    their month, everything else, NULL included, the default leaf.
    """
    inside = (col >= F.lit(start).cast("timestamp_ntz")) & (col < F.lit(end).cast("timestamp_ntz"))
    return F.when(inside, F.concat(F.lit(prefix), F.date_format(col, "yyyy_MM"))).otherwise(F.lit(default))


def list_label(col: Column, lists: dict[str, list[str]], default: str = "default") -> Column:
    """Leaf label by exact value lists; NULL and unlisted values go to ``default``."""
    expr = None
    for leaf, values in lists.items():
        cond = col.isin(*values)
        expr = F.when(cond, F.lit(leaf)) if expr is None else expr.when(cond, F.lit(leaf))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def range_label(col: Column, start: int, end: int, every: int = 1, prefix: str = "y", default: str = "other") -> Column:
    """Leaf label for integer ranges ``[start + k*every, start + (k+1)*every)``."""
    inside = (col >= start) & (col < end)
    lo = F.lit(start) + F.floor((col - F.lit(start)) / F.lit(every)) * F.lit(every)
    return F.when(inside, F.concat(F.lit(prefix), lo.cast("bigint").cast("string"))).otherwise(F.lit(default))


def gathered(df: DataFrame, labels: list[str]) -> DataFrame:
    """Bring rows of one folder together, so that a write leaves few files in each.

    Spark splits a folder that holds much of the data over several tasks, and
    joins small ones.
    """
    return df.hint("rebalance", *[F.col(c) for c in labels])


def write_partitioned(wh: Warehouse, key, df: DataFrame, labels: list[str], run_id: int = 1) -> DataFrame:
    """Write ``df`` partitioned by its label columns; returns rows per label combination read back."""
    staged = wh.stage(run_id, key, gathered(df, labels), partition_by=labels)
    wh.publish(run_id, staged)
    return wh.read(key).groupBy(*labels).agg(F.count(F.lit(1)).alias("rows"))


def _with_all(spark, counts: DataFrame, labels: list[str], combos: list[tuple]) -> DataFrame:
    grid = spark.createDataFrame(combos, ", ".join(f"{lab} string" for lab in labels))
    return grid.join(counts, labels, "left").select(*labels, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def partition_by_range(spark: SparkSession, folder: str, column: str = "recorded_at",
                       start: date = date(2024, 1, 1), end: date = date(2027, 1, 1), root: str | None = None) -> DataFrame:
    """Route usage rows to monthly range leaves with a default leaf; rows per leaf."""
    snap = Snapshot(spark, folder)
    rows = table_rows(snap, USAGE, keep=(), strict=True)
    labeled = rows.withColumn("leaf", monthly_range_label(F.col(column), start, end))
    counts = write_partitioned(_warehouse(spark, "partition_by_range", root), ("billing", "public", "usage_by_month"),
                               labeled, ["leaf"])
    leaves = [f"m{d.year:04d}_{d.month:02d}" for d in _month_starts(start, end)] + ["other"]
    return _with_all(spark, counts, ["leaf"], [(x,) for x in leaves])


REGION_LISTS = {"eu": ["EU-NORTH", "EU-SOUTH"], "na": ["NA-EAST", "NA-WEST"], "apac": ["APAC"]}


def partition_by_list(spark: SparkSession, folder: str, column: str = "region", lists=None,
                      root: str | None = None) -> DataFrame:
    """Route subscriber rows to list leaves by exact values, with a default leaf; rows per leaf."""
    lists = REGION_LISTS if lists is None else lists
    snap = Snapshot(spark, folder)
    rows = table_rows(snap, SUBSCRIBERS, keep=(), strict=True)
    labeled = rows.withColumn("leaf", list_label(F.col(column), lists))
    counts = write_partitioned(_warehouse(spark, "partition_by_list", root), ("crm", "public", "subscribers_by_region"),
                               labeled, ["leaf"])
    return _with_all(spark, counts, ["leaf"], [(x,) for x in [*lists, "default"]])


STATUS_LISTS = {"active": ["open", "billed"], "closed": ["void", "disputed"]}


def subpartition_two_level(spark: SparkSession, folder: str, start: int = 2022, end: int = 2027,
                           lists=None, root: str | None = None) -> DataFrame:
    """Two-level tree: range on year, then the same status lists under every year leaf."""
    lists = STATUS_LISTS if lists is None else lists
    snap = Snapshot(spark, folder)
    rows = table_rows(snap, USAGE, keep=(), strict=True)
    labeled = rows.withColumns({"l1": range_label(F.col("year"), start, end),
                                "l2": list_label(F.col("status"), lists, default="other")})
    counts = write_partitioned(_warehouse(spark, "subpartition_two_level", root), ("billing", "public", "usage_tree"),
                               labeled, ["l1", "l2"])
    l1 = [f"y{y}" for y in range(start, end)] + ["other"]
    l2 = [*lists, "other"]
    return _with_all(spark, counts, ["l1", "l2"], [(a, b) for a in l1 for b in l2])


def hash_bucket(cols: list[str], n: int) -> Column:
    """Bucket number of a distribution key: Spark's Murmur3 hash, mod ``n``.

    NULL keys hash to one fixed value, so all NULL-key rows share a bucket.
    """
    return F.pmod(F.hash(*[F.col(c) for c in cols]), F.lit(n))


def distribute(df: DataFrame, keys: list[str] | None, n: int, label: str = "bucket") -> DataFrame:
    """Co-locate equal keys (``keys``) or spread rows evenly (``keys=None``) over ``n`` buckets."""
    if not keys:
        # Round-robin repartitioning (Spark sorts first, so retries are stable).
        return df.repartition(n).withColumn(label, F.spark_partition_id())
    return df.withColumn(label, hash_bucket(keys, n).cast("int")).transform(gathered, [label])


def distribute_by_keys(spark: SparkSession, folder: str, key: str = "acct_id", buckets: int = 16,
                       root: str | None = None) -> DataFrame:
    """Lay usage rows out in hash buckets of ``key``; per bucket: rows, distinct keys, NULL-key rows."""
    snap = Snapshot(spark, folder)
    rows = table_rows(snap, USAGE, keep=(), strict=True)
    wh = _warehouse(spark, "distribute_by_keys", root)
    placed = distribute(rows, [key], buckets)
    wh.publish(1, wh.stage(1, ("billing", "public", "usage_bucketed"), placed, partition_by=["bucket"]))
    back = wh.read(("billing", "public", "usage_bucketed"))
    stats = back.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("accts"),
                                       F.count_if(F.col(key).isNull()).alias("null_rows"))
    grid = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return grid.join(stats, "bucket", "left").select(
        "bucket", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "accts", "null_rows")])


def reshard_growing(spark: SparkSession, folder: str, shards: int = 12, root: str | None = None) -> DataFrame:
    """Redistribute usage rows by their distribution key into more shards; rows and ids per shard."""
    snap = Snapshot(spark, folder)
    root_rel = snap.source.by_name(*USAGE)
    keys = list(root_rel.dist_keys or ["id"])
    rows = table_rows(snap, USAGE, keep=(), strict=True)
    wh = _warehouse(spark, "reshard_growing", root)
    placed = distribute(rows, keys, shards, label="shard")
    wh.publish(1, wh.stage(1, ("billing", "public", "usage"), placed, partition_by=["shard"]))
    back = wh.read(("billing", "public", "usage"))
    stats = back.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(keys[0]).alias("ids"))
    grid = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    return grid.join(stats, "shard", "left").select(
        "shard", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"))


def reshard_shrinking(spark: SparkSession, folder: str, table=("billing", "public", "t_ints_b"), shards: int = 3,
                      root: str | None = None) -> DataFrame:
    """Shrink a randomly distributed table: source shard k goes whole to shard k mod n."""
    snap = Snapshot(spark, folder)
    rel = snap.source.by_name(*table)
    rows = snap.decoded("source", [rel.rel_id], snap.source.exported_columns(rel.rel_id), keep=("seg_id",), strict=True)
    placed = rows.withColumn("shard", F.pmod(F.col("seg_id"), F.lit(shards)).cast("int")).drop("seg_id")
    wh = _warehouse(spark, "reshard_shrinking", root)
    wh.publish(1, wh.stage(1, table, placed, partition_by=["shard"]))
    stats = wh.read(table).groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    return grid.join(stats, "shard", "left").select("shard", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def aligned_rows(records: DataFrame, columns) -> DataFrame:
    """Decoded rows with the ``shard`` that their records came from."""
    return decode_records(records, columns, keep=("seg_id",), strict=True).withColumnRenamed("seg_id", "shard")


def copy_aligned(spark: SparkSession, folder: str, table=("billing", "public", "t_ints_c"), shards: int = 8,
                 root: str | None = None) -> DataFrame:
    """Copy shard to shard into the same shard count: rows keep their shard, no redistribution.

    Retried export lines are removed first and the records stored; the copy
    reads those and writes each row under its own ``seg_id`` without a shuffle.
    """
    snap = Snapshot(spark, folder)
    rel = snap.source.by_name(*table)
    records = snap.records_source("source", [rel.rel_id])([rel.rel_id])
    wh = _warehouse(spark, "copy_aligned", root)
    wh.publish(1, wh.stage(1, table, aligned_rows(records, snap.source.exported_columns(rel.rel_id)), partition_by=["shard"]))
    dst = wh.read(table).groupBy("shard").agg(F.count(F.lit(1)).alias("dst_rows"))
    src = records.groupBy(F.col("seg_id").alias("shard")).agg(
        F.count(F.lit(1)).alias("src_rows"))
    grid = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    return grid.join(src, "shard", "left").join(dst, "shard", "left").select(
        "shard", F.coalesce("src_rows", F.lit(0)).cast("bigint").alias("src_rows"),
        F.coalesce("dst_rows", F.lit(0)).cast("bigint").alias("dst_rows"))


def cluster_by(df: DataFrame, keys: list[str | Column], partitions: int | None = None) -> DataFrame:
    """Order rows by ``keys`` (ascending, NULLs last) across and within output partitions."""
    order = [(F.col(k) if isinstance(k, str) else k).asc_nulls_last() for k in keys]
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return df.repartitionByRange(int(n), *order).sortWithinPartitions(*order)


def stored_positions(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a Parquet folder with ``pos``: 1-based position in file-name order, then row order."""
    df = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("_file"),
                                         F.col("_metadata.row_index").alias("_row"))
    per_file = sorted(df.groupBy("_file").count().collect(), key=lambda r: r["_file"])
    offsets, total = [], 0
    for r in per_file:
        offsets.append((r["_file"], total))
        total += r["count"]
    off = spark.createDataFrame(offsets or [("", 0)], "_file string, _offset bigint")
    return df.join(off, "_file").withColumn("pos", F.col("_offset") + F.col("_row") + 1) \
        .drop("_file", "_row", "_offset")


def cluster_by_key(spark: SparkSession, folder: str, leaf=("billing", "public", "usage_1_prt_y2026_2_prt_q4"),
                   keys=("acct_id", "recorded_at"), root: str | None = None) -> DataFrame:
    """Rewrite a table so its stored order follows the key; rows with their stored position."""
    snap = Snapshot(spark, folder)
    rel = snap.source.by_name(*leaf)
    rows = snap.decoded("source", [rel.rel_id], snap.source.exported_columns(rel.rel_id), keep=(), strict=True)
    wh = _warehouse(spark, "cluster_by_key", root)
    wh.publish(1, wh.stage(1, leaf, cluster_by(rows, list(keys))))
    back = stored_positions(spark, wh.data_path(leaf))
    return back.select(F.col("id").cast("bigint"), F.col("acct_id").cast("bigint"),
                       F.col("recorded_at").cast("timestamp_ntz"), F.col("pos").cast("bigint"))


def _billing_tables_with_rows(snap: Snapshot, db: str = "billing"):
    tables = snap.source.user_tables([db])
    counts = {r["rel_id"]: r["count"] for r in
              snap.record_keys("source", [t.rel_id for t in tables]).groupBy("rel_id").count().collect()}
    return [(t, counts[t.rel_id]) for t in tables if counts.get(t.rel_id, 0) > 0]


def is_small(est_rows, threshold: int = SINGLE_STREAM_THRESHOLD) -> bool:
    """A table moves as a single stream when its estimate is at most ``threshold`` (unknown counts as small)."""
    return est_rows is None or est_rows <= threshold


def compact_small_tables(spark: SparkSession, folder: str, db: str = "billing",
                         threshold: int = SINGLE_STREAM_THRESHOLD, root: str | None = None) -> DataFrame:
    """Write small tables as one file (one stream), larger ones in parallel; files and rows read back."""
    snap = Snapshot(spark, folder)
    wh = _warehouse(spark, "compact_small_tables", root)
    tables = _billing_tables_with_rows(snap, db)
    source = snap.records_source("source", [t.rel_id for t, _ in tables])

    def one(item):
        t, _ = item
        rows = decode_records(source([t.rel_id]), snap.source.exported_columns(t.rel_id), keep=(), strict=True)
        single = is_small(t.est_rows, threshold)
        staged = wh.stage(1, t.full_name, rows, repartition=1 if single else None)
        wh.publish(1, staged)
        return (t.schema, t.name, t.est_rows, single, len(wh.files(t.full_name)), wh.read(t.full_name).count())

    out = session.run_concurrently(one, tables)
    return spark.createDataFrame(out, "src_schema string, src_name string, est_rows bigint, single_stream boolean, "
                                      "files int, rows bigint")


def codec_of_files(files: list[str]) -> str:
    """The compression codec named in Parquet data file names (``….zstd.parquet``)."""
    codecs = set()
    for f in files:
        name = f.rsplit("/", 1)[-1]
        parts = name.split(".")
        codecs.add(parts[-2] if len(parts) >= 3 and parts[-1] == "parquet" else "uncompressed")
    return ",".join(sorted(codecs))


def export_compressed(spark: SparkSession, folder: str, db: str = "billing",
                      threshold: int = SINGLE_STREAM_THRESHOLD, root: str | None = None) -> DataFrame:
    """Export tables compressed: snappy at or below the single-stream threshold, zstd above."""
    snap = Snapshot(spark, folder)
    wh = _warehouse(spark, "export_compressed", root)
    tables = _billing_tables_with_rows(snap, db)
    source = snap.records_source("source", [t.rel_id for t, _ in tables])

    def one(item):
        t, _ = item
        rows = decode_records(source([t.rel_id]), snap.source.exported_columns(t.rel_id), keep=(), strict=True)
        codec = "snappy" if is_small(t.est_rows, threshold) else "zstd"
        wh.publish(1, wh.stage(1, t.full_name, rows, compression=codec))
        return (t.schema, t.name, codec_of_files(wh.files(t.full_name)), wh.read(t.full_name).count())

    out = session.run_concurrently(one, tables)
    return spark.createDataFrame(out, "src_schema string, src_name string, codec string, rows bigint")


CODEC_RULE = {"zlib": "zstd", "quicklz": "zstd", "zstd": "zstd"}


def convert_storage_codec(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Copy append-optimized tables with codecs the target lacks rewritten to zstd."""
    snap = Snapshot(spark, folder)
    wh = _warehouse(spark, "convert_storage_codec", root)
    tables = [t for t in snap.source.user_tables() if t.storage in ("ao_row", "ao_column")]
    source = snap.records_source("source", [t.rel_id for t in tables])

    def one(t):
        src_codec = t.compress_type if t.compress_type not in (None, "", "none") else None
        dst_codec = CODEC_RULE.get(src_codec, "uncompressed") if src_codec else "uncompressed"
        rows = decode_records(source([t.rel_id]), snap.source.exported_columns(t.rel_id), keep=(), strict=True)
        wh.publish(1, wh.stage(1, t.full_name, rows, compression=dst_codec))
        written = codec_of_files(wh.files(t.full_name)) if wh.files(t.full_name) else dst_codec
        return (t.schema, t.name, src_codec, written, wh.read(t.full_name).count())

    out = session.run_concurrently(one, tables)
    return spark.createDataFrame(out, "src_schema string, src_name string, src_codec string, dst_codec string, "
                                      "rows bigint")
