"""Verification of copied tables: counts, checksums, row differences.

Every check is a Spark aggregation or join over the record streams; only the
catalog (table names and ids) is handled on the driver.  Counts and checksums
are grouped by ``rel_id`` after the record dedup, so each check costs the dedup
shuffle plus one tiny partial-aggregated shuffle, whatever the skew between
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.checksum import ZERO_XOR, md5_lanes, row_text, xor_digest
from ..sources.snapshot import RECORD_KEY, Relation, Snapshot
from .catalog_frames import relation_frame


def table_fingerprints(snap: Snapshot, side: str, ids: list[int]) -> DataFrame:
    """Per ``rel_id``: row count and md5_xor of the record texts.

    Each text becomes its digest where it is read, so the dedup of retried lines
    moves keys and digests only.
    """
    lanes = [lane.alias(f"lane{i}") for i, lane in enumerate(md5_lanes(F.col("rec")))]
    lines = snap.raw_records(side, ids).select(*RECORD_KEY, *lanes).distinct()
    return lines.groupBy("rel_id").agg(F.count(F.lit(1)).alias("rows"), xor_digest([F.col(f"lane{i}") for i in range(4)]).alias("xor"))


def md5_xor_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """Order-independent checksum of every source user table, empty ones included."""
    snap = Snapshot(spark, folder)
    tables = snap.source.user_tables()
    ids = [t.rel_id for t in tables]
    fp = table_fingerprints(snap, "source", ids)
    scope = relation_frame(spark, tables)
    return (scope.join(fp, "rel_id", "left")
            .select(F.col("rel_id").cast("bigint"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("xor", F.lit(ZERO_XOR)).alias("md5_xor")))


def _matched_pairs(snap: Snapshot) -> list[tuple[Relation, Relation | None]]:
    dest = snap.dest
    return [(t, dest.by_name(*t.full_name)) for t in snap.source.user_tables()]


def _pair_frame(spark: SparkSession, pairs) -> DataFrame:
    rows = [(s.rel_id, s.db, s.schema, s.name, d.rel_id if d else None) for s, d in pairs]
    return spark.createDataFrame(rows, "src_id bigint, src_db string, src_schema string, src_name string, dst_id bigint")


def validate_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each source user table against its same-named destination."""
    snap = Snapshot(spark, folder)
    pairs = [(s, d) for s, d in _matched_pairs(snap) if d is not None]
    pf = _pair_frame(spark, pairs)
    src = snap.record_keys("source", [s.rel_id for s, _ in pairs]).groupBy("rel_id").agg(F.count(F.lit(1)).alias("n"))
    dst = snap.record_keys("dest", [d.rel_id for _, d in pairs]).groupBy("rel_id").agg(F.count(F.lit(1)).alias("n"))
    out = (pf.join(src.withColumnRenamed("rel_id", "src_id").withColumnRenamed("n", "src_n"), "src_id", "left")
           .join(dst.withColumnRenamed("rel_id", "dst_id").withColumnRenamed("n", "dst_n"), "dst_id", "left"))
    src_rows = F.coalesce("src_n", F.lit(0)).cast("bigint")
    dst_rows = F.coalesce("dst_n", F.lit(0)).cast("bigint")
    return out.select("src_db", "src_schema", "src_name", src_rows.alias("src_rows"), dst_rows.alias("dst_rows"),
                      (src_rows == dst_rows).alias("equal"))


def verify_database_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Per source user table: counts and checksums on both sides and one verdict."""
    snap = Snapshot(spark, folder)
    pairs = _matched_pairs(snap)
    pf = _pair_frame(spark, pairs)
    src = table_fingerprints(snap, "source", [s.rel_id for s, _ in pairs])
    dst = table_fingerprints(snap, "dest", [d.rel_id for _, d in pairs if d is not None])
    out = (pf.join(src.toDF("src_id", "s_rows", "s_xor"), "src_id", "left")
           .join(dst.toDF("dst_id", "d_rows", "d_xor"), "dst_id", "left"))
    src_rows = F.coalesce("s_rows", F.lit(0)).cast("bigint")
    src_xor = F.coalesce("s_xor", F.lit(ZERO_XOR))
    has_dst = F.col("dst_id").isNotNull()
    dst_rows = F.when(has_dst, F.coalesce("d_rows", F.lit(0))).cast("bigint")
    dst_xor = F.when(has_dst, F.coalesce("d_xor", F.lit(ZERO_XOR)))
    verdict = (F.when(~has_dst, "missing_destination")
               .when(src_rows != dst_rows, "count_mismatch")
               .when(src_xor != dst_xor, "content_mismatch")
               .otherwise("match"))
    return out.select("src_db", "src_schema", "src_name", src_rows.alias("src_rows"), dst_rows.alias("dst_rows"),
                      src_xor.alias("src_xor"), dst_xor.alias("dst_xor"), verdict.alias("verdict"))


def leaf_pairs(snap: Snapshot, table=("billing", "public", "usage")):
    """Leaves of a partitioned table on both sides, matched by leaf name."""
    src_root = snap.source.by_name(*table)
    dst_root = snap.dest.by_name(*table)
    src = {r.name: r for r in snap.source.leaves(src_root.rel_id)} if src_root else {}
    dst = {r.name: r for r in snap.dest.leaves(dst_root.rel_id)} if dst_root else {}
    return src, dst


def compare_checksums_by_leaf(spark: SparkSession, folder: str, table=("billing", "public", "usage")) -> DataFrame:
    """Counts and checksums leaf by leaf, full outer on leaf name."""
    snap = Snapshot(spark, folder)
    src, dst = leaf_pairs(snap, table)
    names = sorted(set(src) | set(dst))
    lf = spark.createDataFrame(
        [(n, src[n].rel_id if n in src else None, dst[n].rel_id if n in dst else None) for n in names],
        "leaf_name string, src_id bigint, dst_id bigint")
    s = table_fingerprints(snap, "source", [r.rel_id for r in src.values()]).toDF("src_id", "s_rows", "s_xor")
    d = table_fingerprints(snap, "dest", [r.rel_id for r in dst.values()]).toDF("dst_id", "d_rows", "d_xor")
    out = lf.join(s, "src_id", "left").join(d, "dst_id", "left")
    src_rows = F.coalesce("s_rows", F.lit(0)).cast("bigint")
    dst_rows = F.coalesce("d_rows", F.lit(0)).cast("bigint")
    src_xor = F.coalesce("s_xor", F.lit(ZERO_XOR))
    dst_xor = F.coalesce("d_xor", F.lit(ZERO_XOR))
    return out.select("leaf_name", src_rows.alias("src_rows"), dst_rows.alias("dst_rows"),
                      src_xor.alias("src_xor"), dst_xor.alias("dst_xor"),
                      ((src_rows == dst_rows) & (src_xor == dst_xor)).alias("ok"))


def segment_skew(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """How evenly each non-replicated source table spreads over the shards."""
    snap = Snapshot(spark, folder)
    tables = [t for t in snap.source.user_tables() if t.dist_policy != "replicated"]
    per_shard = (snap.record_keys("source", [t.rel_id for t in tables])
                 .groupBy("rel_id", "seg_id").agg(F.count(F.lit(1)).alias("n")))
    agg = per_shard.groupBy("rel_id").agg(
        F.sum("n").alias("rows"), F.max("n").alias("max_n"), F.min("n").alias("min_n"),
        F.count_distinct("seg_id").alias("used"))
    rows = F.col("rows").cast("bigint")
    min_rows = F.when(F.col("used") < shards, F.lit(0)).otherwise(F.col("min_n")).cast("bigint")
    return agg.select(F.col("rel_id").cast("bigint"), rows.alias("rows"), F.col("max_n").cast("bigint").alias("max_rows"),
                      min_rows.alias("min_rows"), (F.col("max_n") / (F.col("rows") / F.lit(shards))).alias("skew"))


def _leaf_digests(snap: Snapshot, side: str, leaves: dict, columns, key: str) -> DataFrame:
    """``(leaf_name, key, row)`` of named leaves on one side, ``row`` being a digest of all values.

    Rows become digests where they are read, so removing retried lines moves
    keys and digests only.
    """
    from ..sources.snapshot import decode_records

    ids = {r.rel_id: n for n, r in leaves.items()}
    names = snap.spark.createDataFrame(list(ids.items()), "rel_id bigint, leaf_name string")
    rows = decode_records(snap.raw_records(side, list(ids)).withColumnsRenamed({k: f"_{k}" for k in RECORD_KEY}), columns, keep=[f"_{k}" for k in RECORD_KEY])
    lines = rows.select(*[f"_{k}" for k in RECORD_KEY], key, F.md5(row_text(*[F.col(f"`{c.name}`") for c in columns])).alias("row")).distinct()
    # One short row for each leaf of one table, taken from the catalog.
    return lines.join(F.broadcast(names), lines["_rel_id"] == names["rel_id"]).select("leaf_name", key, "row")


def keyed_diff(src: DataFrame, dst: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Per key: ``missing`` (source only), ``extra`` (destination only) or ``changed``.

    Each side is reduced to ``(key, row digest) -> copies``; the two are
    full-outer-joined on key and digest (NULL keys match NULL keys) and folded
    per key: repeated keys compare as multisets and NULL values compare equal.
    A key held by many rows becomes many small groups with map-side combining,
    never one collected list.
    """
    def copies(df, name):
        d = F.md5(row_text(*[F.col(c) for c in value_cols]))
        return df.groupBy(*keys, d.alias("_h")).agg(F.count(F.lit(1)).alias(name))

    s, d = copies(src, "_s").alias("s"), copies(dst, "_d").alias("d")
    cond = F.col("s._h") == F.col("d._h")
    for k in keys:
        cond = cond & F.col(f"s.{k}").eqNullSafe(F.col(f"d.{k}"))
    j = s.join(d, cond, "full_outer").select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"d.{k}")).alias(k) for k in keys],
        F.coalesce("_s", F.lit(0)).alias("_s"), F.coalesce("_d", F.lit(0)).alias("_d"))
    per_key = j.groupBy(*keys).agg(F.sum("_s").alias("s"), F.sum("_d").alias("d"),
                                   F.max((F.col("_s") != F.col("_d")).cast("int")).alias("differs"))
    kind = (F.when(F.col("d") == 0, "missing").when(F.col("s") == 0, "extra")
            .when(F.col("differs") == 1, "changed"))
    return per_key.select(*keys, kind.alias("kind")).filter(F.col("kind").isNotNull())


def diff_rows_keyed(spark: SparkSession, folder: str, table=("billing", "public", "usage"), key: str = "id") -> DataFrame:
    """Rows missing from, extra in, or changed in the destination, by leaf and key."""
    snap = Snapshot(spark, folder)
    src_leaves, dst_leaves = leaf_pairs(snap, table)
    root = snap.source.by_name(*table)
    cols = snap.source.exported_columns(root.rel_id)
    src = _leaf_digests(snap, "source", src_leaves, cols, key)
    dst = _leaf_digests(snap, "dest", dst_leaves, cols, key)
    out = keyed_diff(src, dst, ["leaf_name", key], ["row"])
    return out.select("leaf_name", F.col(key).cast("bigint").alias(key), "kind")


def multiset_diff(src: DataFrame, dst: DataFrame, cols: list[str]) -> DataFrame:
    """Values whose copy counts differ: ``side`` missing (more in source) or extra, with ``copies``."""
    s = src.groupBy(*cols).agg(F.count(F.lit(1)).alias("s"))
    d = dst.groupBy(*cols).agg(F.count(F.lit(1)).alias("d"))
    cond = None
    for c in cols:
        e = s[c].eqNullSafe(d[c])
        cond = e if cond is None else cond & e
    j = s.join(d, cond, "full_outer").select(
        *[F.coalesce(s[c], d[c]).alias(c) for c in cols],
        F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("d", F.lit(0)).alias("d"))
    return j.filter(F.col("s") != F.col("d")).select(
        *cols, F.when(F.col("s") > F.col("d"), "missing").otherwise("extra").alias("side"),
        F.abs(F.col("s") - F.col("d")).cast("bigint").alias("copies"))


def diff_rows_multiset(spark: SparkSession, folder: str,
                       tables=(("billing", "public", "t_ints_a"), ("billing", "public", "t_empty"))) -> DataFrame:
    """Keyless tables compared as multisets of rows, per table."""
    from ..sources.snapshot import decode_records

    snap = Snapshot(spark, folder)
    src_parts, dst_parts = [], []
    for t in tables:
        s = snap.source.by_name(*t)
        d = snap.dest.by_name(*t)
        cols = snap.source.exported_columns(s.rel_id)
        src_parts.append(decode_records(snap.records("source", [s.rel_id]), cols, keep=())
                         .withColumn("table_name", F.lit(t[2])))
        if d is not None:
            dst_parts.append(decode_records(snap.records("dest", [d.rel_id]), cols, keep=())
                             .withColumn("table_name", F.lit(t[2])))
    src = src_parts[0]
    for p in src_parts[1:]:
        src = src.unionByName(p)
    dst = dst_parts[0] if dst_parts else src.limit(0)
    for p in dst_parts[1:]:
        dst = dst.unionByName(p)
    out = multiset_diff(src, dst, ["table_name", "i"])
    return out.select("table_name", F.col("i").cast("int"), "side", "copies")


def stale_destination_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Destination tables that still hold rows while their source table is empty.

    A truncate copy skips an empty source before truncating, so such rows
    survive every run; this lists them with their row counts.
    """
    snap = Snapshot(spark, folder)
    pairs = [(s, d) for s, d in _matched_pairs(snap) if d is not None]
    pf = _pair_frame(spark, pairs)
    src = snap.record_keys("source", [s.rel_id for s, _ in pairs]).groupBy("rel_id").agg(F.count(F.lit(1)).alias("n"))
    dst = snap.record_keys("dest", [d.rel_id for _, d in pairs]).groupBy("rel_id").agg(F.count(F.lit(1)).alias("n"))
    out = (pf.join(src.toDF("src_id", "src_n"), "src_id", "left").join(dst.toDF("dst_id", "dst_n"), "dst_id", "left"))
    return out.filter(F.col("src_n").isNull() & (F.col("dst_n") > 0)).select(
        "src_db", "src_schema", "src_name", F.col("dst_n").cast("bigint").alias("dst_rows"))
