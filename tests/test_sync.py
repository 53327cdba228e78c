"""Database syncs: what is recopied, kept and dropped, over two runs and a changed source."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tableferry.plans import sync
from tableferry.sources.snapshot import Snapshot


def texts(folder: str, side: str, rel_id: int) -> Counter:
    query = f"SELECT rec FROM (SELECT DISTINCT rel_id, seg_id, line_no, rec FROM '{folder}/{side}_records.parquet') WHERE rel_id = {rel_id}"
    return Counter(r[0] for r in duckdb.sql(query).fetchall())


@pytest.fixture(scope="module")
def changed_source(spark, sf0001, tmp_path_factory):
    """A snapshot whose source lacks one leaf."""
    folder = str(tmp_path_factory.mktemp("snapshot"))
    catalog = Snapshot(spark, sf0001).source
    gone = catalog.by_name("billing", "public", "usage_1_prt_y2024_2_prt_q1").rel_id
    for name in ("relations", "attributes", "run_ledger", "src_records", "dst_records"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name in ("relations", "src_records"):
            table = table.where(F.col("rel_id") != gone)
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_only_changes_are_copied_and_only_once(spark, sf0001, changed_source, scratch):
    first = {(r["db_name"], r["schema_name"], r["table_name"]): r for r in sync.sync_changed_database(spark, sf0001, root=scratch).collect()}
    snap = Snapshot(spark, sf0001)
    for name, r in first.items():
        source, dest = snap.source.by_name(*name), snap.dest.by_name(*name)
        there = texts(f"{sf0001}", "dst", dest.rel_id) if dest else Counter()
        here = texts(sf0001, "src", source.rel_id)
        assert r["rows_after"] == sum((there if r["action"] in ("kept", "failed") else here).values())
        assert (r["action"] == "created") == (dest is None)
        if r["action"] == "kept" and source.mod_count is None:
            assert here == there
    assert first["billing", "ops", "audit_log"]["action"] == "failed"
    again = sync.sync_changed_database(spark, sf0001, root=scratch).collect()
    assert {r["action"] for r in again} == {"kept", "failed"}
    later = {r["table_name"]: (r["action"], r["rows_after"]) for r in sync.sync_changed_database(spark, changed_source, root=scratch).collect()}
    assert later.pop("usage_1_prt_y2024_2_prt_q1") == ("dropped", 0) and {a for a, _ in later.values()} == {"kept", "failed"}
    assert "usage_1_prt_y2024_2_prt_q1" not in {r["table_name"] for r in sync.sync_changed_database(spark, changed_source, root=scratch).collect()}


def test_equal_counts_with_other_rows_are_a_change(spark, sf0001):
    snap = Snapshot(spark, sf0001)
    table = snap.source.by_name("billing", "public", "t_ints_b")
    before = sync.contents(snap, "source", [table.rel_id])[table.rel_id]
    doubled = snap.raw_records("source", [table.rel_id])
    first = doubled.agg(F.min("rec")).first()[0]

    class Changed(Snapshot):
        def raw_records(self, side="source", rel_ids=None):
            return doubled.withColumn("rec", F.lit(first))

    after = sync.contents(Changed(spark, sf0001), "source", [table.rel_id])[table.rel_id]
    assert before[0] == after[0] and before != after
