"""Profiling: table and column statistics computed from the rows.

Statistics follow the database's conventions (null fraction, mean width,
distinct count with negative values meaning a fraction of the rows, most
common values, equal-depth histograms, order correlation, functional
dependencies).  Column values are unpivoted into ``(column, value)`` pairs and
aggregated with map-side combining, so a hot value or a large table adds
partial-aggregate work, not a single big task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut
from ..sources.snapshot import Attribute, Snapshot
from .catalog_frames import relation_frame
from .ordering import values_at_positions, with_positions

USAGE = ("billing", "public", "usage")
SUBSCRIBERS = ("crm", "public", "subscribers")


def table_rows(snap: Snapshot, table, text: bool = False, keep=("rel_id", "seg_id", "line_no"),
               columns: list[Attribute] | None = None, strict: bool = False) -> DataFrame:
    """Rows of a source table (all leaves of a partitioned one), decoded by position."""
    cat = snap.source
    rel = cat.by_name(*table)
    cols = columns or cat.exported_columns(rel.rel_id)
    ids = [r.rel_id for r in cat.leaves(rel.rel_id)]
    return snap.decoded("source", ids, cols, keep=keep, strict=strict) if not text else \
        _text_rows(snap, ids, cols, keep)


def _text_rows(snap: Snapshot, ids, cols, keep) -> DataFrame:
    from ..sources.snapshot import decode_records

    return decode_records(snap.records("source", ids), cols, keep=keep, text=True)


def unpivot_text(df: DataFrame, names: list[str], id_cols=()) -> DataFrame:
    """``(att_name, value)`` pairs, values as text, NULLs kept."""
    return df.select(*id_cols, *[F.col(f"`{n}`").cast("string").alias(n) for n in names]).unpivot(
        list(id_cols), names, "att_name", "value")


def column_stats(rows: DataFrame, names: list[str], exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Null fraction, mean byte width of non-null texts, and distinct count.

    ``n_distinct`` is ``d`` when ``d <= 0.1 * rows``, else ``-(d / rows)``.
    The exact form groups by value first (one shuffle of distinct values); the
    approximate form is a single HyperLogLog pass without a value shuffle.
    """
    pairs = unpivot_text(rows, names)
    if exact:
        per_value = pairs.groupBy("att_name", "value").agg(F.count(F.lit(1)).alias("n"))
        agg = per_value.groupBy("att_name").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.count("value").alias("d"),
            F.sum(F.when(F.col("value").isNotNull(), F.octet_length("value") * F.col("n"))).alias("bytes"))
    else:
        agg = pairs.groupBy("att_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("value").isNull()).alias("nulls"),
            F.approx_count_distinct("value", rsd).alias("d"),
            F.sum(F.octet_length("value")).alias("bytes"))
    rows_c = F.col("rows")
    non_null = rows_c - F.col("nulls")
    # An estimate can overshoot; there are never more distinct values than non-null rows.
    d = F.least(F.col("d"), non_null).cast("double")
    return agg.select(
        "att_name",
        (F.col("nulls") / rows_c).cast("double").alias("null_frac"),
        F.when(non_null > 0, F.col("bytes") / non_null).cast("double").alias("avg_width"),
        F.when(d > rows_c * 0.1, -(d / rows_c)).otherwise(d).cast("double").alias("n_distinct"))


def column_stats_exact(spark: SparkSession, folder: str, table=USAGE) -> DataFrame:
    """Exact per-column statistics of a table's exported columns."""
    snap = Snapshot(spark, folder)
    cols = snap.source.exported_columns(snap.source.by_name(*table).rel_id)
    rows = table_rows(snap, table, text=True, keep=())
    return column_stats(rows, [c.name for c in cols], exact=True)


def column_stats_approx(spark: SparkSession, folder: str, table=USAGE, rsd: float = 0.01) -> DataFrame:
    """Per-column statistics with a HyperLogLog distinct count (relative error ``rsd``)."""
    snap = Snapshot(spark, folder)
    cols = snap.source.exported_columns(snap.source.by_name(*table).rel_id)
    rows = table_rows(snap, table, text=True, keep=())
    return column_stats(rows, [c.name for c in cols], exact=False, rsd=rsd)


def most_common_values(spark: SparkSession, folder: str, table=SUBSCRIBERS, k: int = 10) -> DataFrame:
    """Each non-array column's ``k`` most frequent field texts with their frequency.

    Ties rank by value in code-point order.  The top-k filter on ``row_number``
    is planned as a per-partition group limit before the shuffle.
    """
    snap = Snapshot(spark, folder)
    cols = [c for c in snap.source.exported_columns(snap.source.by_name(*table).rel_id)
            if not c.ctype.spark_type.startswith("array")]
    all_cols = snap.source.exported_columns(snap.source.by_name(*table).rel_id)
    rows = table_rows(snap, table, text=True, keep=(), columns=all_cols)
    pairs = unpivot_text(rows.select(*[c.name for c in cols]), [c.name for c in cols])
    # Every row yields one pair per column (NULLs included), so a column's
    # counts add up to the table's row count: one row per column, joined back.
    counts = pairs.groupBy("att_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("att_name").agg(F.sum("n").alias("total"))
    w = Window.partitionBy("att_name").orderBy(F.col("n").desc(), F.col("value").asc())
    top = counts.filter(F.col("value").isNotNull()).withColumn("rank", F.row_number().over(w)) \
        .filter(F.col("rank") <= k)
    return top.join(F.broadcast(totals), "att_name").select(
        "att_name", F.col("rank").cast("int"), "value", (F.col("n") / F.col("total")).cast("double").alias("freq"))


def histogram_bounds(values: DataFrame, col: str, n: int) -> DataFrame:
    """Exact equal-depth bounds: bound k is the value at position max(1, ceil(k*N/n))."""
    spark = values.sparkSession
    non_null = cut(values.select(col).filter(F.col(col).isNotNull()))
    total = non_null.count()
    if total == 0:
        return spark.createDataFrame([], f"k int, bound {dict(values.dtypes)[col]}")
    targets = spark.createDataFrame([(k, max(1, math.ceil(k * total / n))) for k in range(n + 1)], "k int, p bigint")
    found = values_at_positions(non_null, col, targets)
    return found.select(F.col("k").cast("int"), F.col(col).alias("bound"))


def histogram_bounds_exact(spark: SparkSession, folder: str, table=USAGE, column: str = "amount",
                           n: int = 10) -> DataFrame:
    """Exact equal-depth histogram of a column, usable as range-partition bounds."""
    snap = Snapshot(spark, folder)
    rows = table_rows(snap, table, keep=())
    return histogram_bounds(rows, column, n)


def histogram_bounds_approx(spark: SparkSession, folder: str, table=USAGE, column: str = "units",
                            n: int = 20, accuracy: int = 10_000) -> DataFrame:
    """Approximate equal-depth histogram of a float column in one pass.

    Inner bounds come from ``percentile_approx`` (rank error about N/accuracy);
    bound 0 and bound n are the exact minimum and maximum.  NaN is left out.
    """
    snap = Snapshot(spark, folder)
    rows = table_rows(snap, table, keep=())
    v = F.col(column)
    clean = rows.select(v).filter(v.isNotNull() & ~F.isnan(v))
    qs = [k / n for k in range(1, n)]
    agg = clean.agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.percentile_approx(v, qs, accuracy).alias("mid"))
    bounds = agg.select(F.concat(F.array("lo"), F.col("mid"), F.array("hi")).alias("b"))
    return bounds.select(F.posexplode("b").alias("k", "bound")).select(F.col("k").cast("int"), F.col("bound").cast("double"))


def order_correlation(spark: SparkSession, folder: str,
                      leaf=("billing", "public", "usage_1_prt_y2026_2_prt_q4"),
                      columns=("id", "amount", "recorded_at")) -> DataFrame:
    """Per column and shard: Pearson correlation of storage rank and value rank."""
    snap = Snapshot(spark, folder)
    cat = snap.source
    rel = cat.by_name(*leaf)
    cols = cat.exported_columns(rel.rel_id)
    rows = snap.decoded("source", [rel.rel_id], cols, keep=("seg_id", "line_no"))
    parts = []
    for name in columns:
        base = rows.select("seg_id", "line_no", F.col(name).alias("v")).filter(F.col("v").isNotNull())
        ranked = with_positions(base, ["line_no"], ["seg_id"], out="storage_rank")
        ranked = with_positions(ranked, ["v", "line_no"], ["seg_id"], out="value_rank")
        parts.append(ranked.groupBy("seg_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.corr(F.col("storage_rank").cast("double"), F.col("value_rank").cast("double")).alias("c"))
            .select(F.lit(name).alias("att_name"), F.col("seg_id").cast("int"),
                    F.when(F.col("n") >= 2, F.col("c")).cast("double").alias("correlation")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dependency_stats(spark: SparkSession, folder: str, table=USAGE,
                     columns=("year", "month", "status", "acct_id")) -> DataFrame:
    """Distinct counts of column pairs and functional-dependency degrees.

    One grouping-sets aggregate gives every unordered pair's distinct
    combinations with their row counts; each direction's degree is then the
    share of rows in groups of equal ``a`` holding a single ``b``.  NULL is a
    value of its own.
    """
    snap = Snapshot(spark, folder)
    rows = table_rows(snap, table, keep=()).select(*[F.col(c).cast("string").alias(c) for c in columns])
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    # Null-safe group keys: the value plus a null flag per column.
    tagged = rows.select(*[F.struct(F.col(c).isNull().alias("null"), F.col(c).alias("v")).alias(c) for c in cols])
    tagged.createOrReplaceTempView("_dep_rows")
    sets = ", ".join(f"(`{a}`, `{b}`)" for a, b in pairs)
    gid = ", ".join(f"grouping(`{c}`) AS g_{c}" for c in cols)
    combos = spark.sql(f"SELECT {', '.join('`' + c + '`' for c in cols)}, count(1) AS n, {gid} "
                       f"FROM _dep_rows GROUP BY GROUPING SETS ({sets})")
    outs = []
    for a, b in pairs:
        sel = combos.filter((F.col(f"g_{a}") == 0) & (F.col(f"g_{b}") == 0)).select(
            F.col(a).alias("a"), F.col(b).alias("b"), "n")
        for x, y, name_x, name_y in (("a", "b", a, b), ("b", "a", b, a)):
            # Per value of x: how many combinations and rows it has.  Summed,
            # these give the pair's distinct combinations and the table's rows.
            per_x = sel.groupBy(x).agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("rows"))
            deg = per_x.agg(F.coalesce(F.sum("groups"), F.lit(0)).alias("n_ab"), F.sum("rows").alias("total"),
                            F.coalesce(F.sum(F.when(F.col("groups") == 1, F.col("rows"))), F.lit(0)).alias("single"))
            outs.append(deg.select(
                F.lit(name_x).alias("att_a"), F.lit(name_y).alias("att_b"),
                F.col("n_ab").cast("bigint").alias("n_distinct_ab"),
                (F.col("single") / F.col("total")).cast("double").alias("degree")))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def profile_database(spark: SparkSession, folder: str, dbs=("billing", "crm")) -> DataFrame:
    """Rows, nulls and distinct field texts of every column of every user table, in one job.

    Records of all tables are split into at most ``max columns`` fields and
    exploded to ``(rel_id, attnum, value)``; a join with the catalog's column list
    names them.
    """
    snap = Snapshot(spark, folder)
    cat = snap.source
    tables = cat.user_tables(dbs)
    col_rows = [(t.rel_id, a.attnum, a.name) for t in tables for a in cat.exported_columns(t.rel_id)]
    width = max([len(cat.exported_columns(t.rel_id)) for t in tables] + [1])
    attrs = spark.createDataFrame(col_rows, "rel_id bigint, pos int, att_name string")
    from ..functions.records import fields_array

    recs = snap.records("source", [t.rel_id for t in tables])
    exploded = recs.select("rel_id", F.posexplode(fields_array(F.col("rec"), width)).alias("pos0", "value")) \
        .select("rel_id", (F.col("pos0") + 1).alias("pos"), "value")
    # One short row for each column in the catalog.
    named = exploded.join(F.broadcast(attrs), ["rel_id", "pos"], "inner")
    per_value = named.groupBy("rel_id", "pos", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("rel_id", "pos").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"))
    return attrs.join(stats, ["rel_id", "pos"], "left").select(
        F.col("rel_id").cast("bigint"), "att_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))


def approx_distinct_accounts(spark: SparkSession, folder: str, table=USAGE, column: str = "acct_id",
                             rsd: float = 0.01) -> DataFrame:
    """Per leaf with rows: exact row count and a HyperLogLog distinct count of ``column``."""
    snap = Snapshot(spark, folder)
    rows = table_rows(snap, table, keep=("rel_id",))
    return rows.groupBy("rel_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(column, rsd).cast("bigint").alias("accts"))


def partition_closure(spark: SparkSession, cat, rels) -> DataFrame:
    """``(rel_id, leaf_id)`` for each relation and every true leaf below it (itself for a leaf)."""
    pairs = [(r.rel_id, leaf.rel_id) for r in rels for leaf in cat.leaves(r.rel_id)]
    return spark.createDataFrame(pairs, "rel_id bigint, leaf_id bigint")


def table_stats_by_leaf(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and stored bytes per source table and leaf, rolled up to every intermediate and root.

    ``bytes`` is the size of the relation's export stream (record text plus
    line end, UTF-8), summed over the leaves below it.
    """
    snap = Snapshot(spark, folder)
    cat = snap.source
    rels = sorted([r for r in cat.relations.values() if r.kind in ("r", "p") and r.is_user_object],
                  key=lambda r: r.rel_id)
    closure = partition_closure(spark, cat, rels)
    leaf_ids = sorted({leaf.rel_id for r in rels for leaf in cat.leaves(r.rel_id)})
    per_leaf = snap.records("source", leaf_ids).groupBy(F.col("rel_id").alias("leaf_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("rec") + 1).alias("bytes"))
    rolled = closure.join(per_leaf, "leaf_id", "left").groupBy("rel_id").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
    scope = relation_frame(spark, rels)
    return scope.join(rolled, "rel_id", "left").select(
        F.col("rel_id").cast("bigint"), "rel_kind",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"))
