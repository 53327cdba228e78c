"""Keeping migrated databases up to date by copying only what changed.

A table's change markers, saved with each copy, tell whether it changed.  Some
tables have none.  For these the contents decide: both sides are reduced to a
row count and sums of the rows' digests, which differ unless both hold the same
records equally often.  A copy saves its table's figures, so the next run
compares the source with those and need not read the destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.checksum import md5_lanes
from ..sources.snapshot import RECORD_KEY, Relation, Snapshot
from .copy import CopyRun, CopyTask, Key, open_warehouse
from .ledger import LEDGER_SCHEMA, append_lines, detect_changes
from .warehouse import Warehouse

CONTENTS = "run_id bigint, db_name string, schema_name string, table_name string, figures array<decimal(38,0)>"


def contents(snap: Snapshot, side: str, ids: list[int]) -> dict[int, list]:
    """Row count and sums of the records' digests, for each table of a catalog that has rows.

    A sum, unlike an exclusive or, tells two equal rows from none.
    """
    lanes = [lane.alias(f"lane{k}") for k, lane in enumerate(md5_lanes(F.col("rec")))]
    lines = snap.raw_records(side, ids).select(*RECORD_KEY, *lanes).distinct()
    sums = [F.sum(F.col(f"lane{k}").cast("decimal(20,0)")).cast("decimal(38,0)") for k in range(4)]
    found = lines.groupBy("rel_id").agg(F.array(F.count("*").cast("decimal(38,0)"), *sums).alias("figures"))
    return {r["rel_id"]: r["figures"] for r in found.collect()}


def saved_contents(spark: SparkSession, wh: Warehouse) -> dict[Key, list]:
    """The figures that the latest copy of each table saved."""
    if not wh.fs.exists(f"{wh.root}/contents"):
        return {}
    name = ("db_name", "schema_name", "table_name")
    latest = spark.read.schema(CONTENTS).parquet(f"{wh.root}/contents").groupBy(*name).agg(F.max_by("figures", "run_id").alias("figures"))
    return {tuple(r[c] for c in name): r["figures"] for r in latest.collect()}


def unlike_destination(run: CopyRun, tables: list[Relation]) -> set[int]:
    """Ids of tables whose source and destination do not hold the same records equally often."""
    if not tables:
        return set()
    source, saved = contents(run.snap, "source", [t.rel_id for t in tables]), saved_contents(run.spark, run.wh)
    untouched = {t.rel_id: run.dest.relation(t.full_name) for t in tables if t.full_name not in saved}
    there = contents(run.snap, "dest", [d.rel_id for d in untouched.values() if d])
    held = {t.rel_id: saved[t.full_name] if t.full_name in saved else there.get(untouched[t.rel_id].rel_id) if untouched[t.rel_id] else None for t in tables}
    return {t.rel_id for t in tables if source.get(t.rel_id) != held[t.rel_id]}


def vanished_leaves(snap: Snapshot, databases) -> list[Relation]:
    """Destination leaves that the source has no more, although it still has their partitioned table."""
    source, dest = snap.source, snap.dest
    leaves = [r for r in dest.user_tables(databases) if dest.is_partition(r) and source.by_name(*r.full_name) is None]
    return [r for r in leaves if source.by_name(*dest.root_of(r.rel_id).full_name) is not None]


def sync_changed_database(spark: SparkSession, folder: str, databases=("billing", "crm"), root: str | None = None) -> DataFrame:
    """Recopy the databases' changed tables, and drop leaves that vanished; each table's action and rows afterwards.

    A table that does not fit its destination fails alone and keeps its rows.
    Run again with the same ``root``, this copies only what changed since.
    """
    snap = Snapshot(spark, folder)
    wh = open_warehouse(spark, "sync_changed_database", root)
    run = CopyRun(spark, snap, wh, copy_empty=True)
    own = spark.createDataFrame([], LEDGER_SCHEMA)
    if wh.fs.exists(f"{wh.root}/ledger"):
        own = spark.read.schema(LEDGER_SCHEMA).parquet(f"{wh.root}/ledger")
    tables = snap.source.user_tables(databases)
    change = {r["rel_id"]: r["change"] for r in detect_changes(spark, snap, snap.table("run_ledger").unionByName(own)).collect()}
    missing = {t.rel_id for t in tables if not run.dest.exists(t.full_name)}
    changed = {t.rel_id for t in tables if change[t.rel_id] not in ("unchanged", "no_marker")} | missing
    changed |= unlike_destination(run, [t for t in tables if change[t.rel_id] == "no_marker" and t.rel_id not in missing])

    copied = run.run([CopyTask(t, t.full_name) for t in tables if t.rel_id in changed])
    unmarked = [o.task.src for o in copied if o.status == "succeeded" and o.task.src.mod_count is None]
    if unmarked:
        figures = contents(snap, "source", [t.rel_id for t in unmarked])
        lines = [(run.run_id, *t.full_name, figures.get(t.rel_id)) for t in unmarked]
        spark.createDataFrame(lines, CONTENTS).coalesce(1).write.mode("append").parquet(f"{wh.root}/contents")

    gone = {r["dst_name"] for r in own.where("status = 'dropped'").select("dst_name").collect()}
    dropped = [leaf for leaf in vanished_leaves(snap, databases) if leaf.name not in gone]
    if dropped:
        append_lines(spark, wh.root, [(run.run_id, run.started_at, "truncate", *leaf.full_name, *leaf.full_name, "dropped", None, 0, 0, run.started_at, None, None) for leaf in dropped])
    failed = {o.task.src.rel_id for o in copied if o.status == "failed"}
    after = run.dest.row_counts([t.full_name for t in tables])
    action = lambda t: "failed" if t.rel_id in failed else "created" if t.rel_id in missing else "recopied" if t.rel_id in changed else "kept"
    rows = [(*t.full_name, action(t), n) for t, n in zip(tables, after, strict=True)] + [(*leaf.full_name, "dropped", 0) for leaf in dropped]
    return spark.createDataFrame(rows, "db_name string, schema_name string, table_name string, action string, rows_after bigint")
