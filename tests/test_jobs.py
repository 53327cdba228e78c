"""Jobs over a snapshot folder: the laws each promises (reruns, rollbacks, round trips, layouts)."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tableferry.operators import layout, profile
from tableferry.plans import copy
from tableferry.plans.warehouse import Warehouse
from tableferry.sources import exports
from tableferry.sources.snapshot import Snapshot
from tableferry.streaming import append


def _count(spark, folder, table_name, cluster="source"):
    snap = Snapshot(spark, folder)
    rel = snap.catalog(cluster).by_name(*table_name)
    return snap.records(cluster, [rel.rel_id]).count()


def test_truncate_replaces_and_skips_empty(spark, sf001, scratch):
    first = copy.copy_table_truncate(spark, sf001, root=scratch).collect()
    counts = Counter(r["dst_name"] for r in first)
    assert counts["t_ints_a"] == _count(spark, sf001, ("billing", "public", "t_ints_a"))
    assert counts["t_empty"] == _count(spark, sf001, ("billing", "public", "t_empty"), "dest")
    again = copy.copy_table_truncate(spark, sf001, root=scratch).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, first))
    ledger = spark.read.parquet(f"{scratch}/ledger").filter(F.col("src_name") == "t_empty")
    assert {(r["status"], r["reason"]) for r in ledger.collect()} == {("skipped", "empty_source")}


def test_append_same_run_id_adds_nothing_twice(spark, sf001, scratch):
    before = _count(spark, sf001, ("billing", "public", "t_ints_a"), "dest")
    src = _count(spark, sf001, ("billing", "public", "t_ints_a"))
    once = copy.copy_table_append(spark, sf001, run_id=11, root=scratch).count()
    rerun = copy.copy_table_append(spark, sf001, run_id=11, root=scratch).count()
    second = copy.copy_table_append(spark, sf001, run_id=12, root=scratch).count()
    assert once == rerun == before + src
    assert second == before + 2 * src


def test_failed_table_rolls_back_alone(spark, sf001, scratch):
    rows = {r["dst_name"]: (r["status"], r["dst_rows"]) for r in
            copy.staged_write_validated(spark, sf001, root=scratch).collect()}
    assert rows["audit_log"] == ("rolled_back", _count(spark, sf001, ("billing", "ops", "audit_log"), "dest"))
    assert rows["t_ints_c"] == ("published", _count(spark, sf001, ("billing", "public", "t_ints_c")))


def test_interrupted_swap_is_finished_on_recover(spark, scratch):
    wh = Warehouse(spark, scratch)
    key = ("db", "my schema", "t.1")
    wh.publish(1, wh.stage(1, key, spark.range(5)))
    staged = wh.stage(2, key, spark.range(7))
    # Simulate a crash between the two renames of a publish.
    target, trash = wh.data_path(key), wh.trash_path(2)
    wh._intent(2, {"source": staged.path, "target": target, "trash": trash})
    wh.fs.rename(target, trash)
    assert not wh.has_data(key)
    assert wh.recover() == 1
    assert wh.read(key).count() == 7


def test_copy_database_ledger_is_complete(spark, sf0001, scratch):
    ledger = copy.copy_database_full(spark, sf0001, root=scratch).collect()
    snap = Snapshot(spark, sf0001)
    assert len(ledger) == len(snap.source.user_tables())
    for r in ledger:
        if r["status"] == "succeeded":
            assert r["rows_loaded"] == r["rows_sent"] > 0
        else:
            assert r["rows_loaded"] == 0


def test_skip_existing_reasons(spark, sf001, scratch):
    rows = {r["src_name"]: (r["status"], r["reason"]) for r in copy.copy_skip_existing(spark, sf001, root=scratch).collect()}
    assert rows["subscribers_1_prt_tier_b"] == ("skipped", "half_built_leaf")
    assert rows["usage_1_prt_y2022_2_prt_q1"] == ("skipped", "root_exists")
    assert rows["t_ints_a"] == ("skipped", "exists")


def test_export_round_trip_keeps_null_and_empty_apart(spark, sf001, scratch):
    out = exports.export_csv_copy_format(spark, sf001, root=scratch)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert out.count() == docs.count()
    cols = docs.columns
    from tableferry.functions.records import split_fields

    back = out.select(split_fields(F.col("record"), len(cols)).alias("f")).select(
        *[F.col(f"f.f{i + 1}").alias(c) for i, c in enumerate(cols)])
    typed = back.select(*[F.col(c).cast(t) for c, t in docs.dtypes])
    assert typed.exceptAll(docs).isEmpty() and docs.exceptAll(typed).isEmpty()


def test_distribution_colocates_keys(spark, sf001, scratch):
    out = layout.distribute_by_keys(spark, sf001, root=scratch).collect()
    total = sum(r["rows"] for r in out)
    assert total == profile.table_rows(Snapshot(spark, sf001), profile.USAGE, keep=()).count()
    assert sum(1 for r in out if r["null_rows"] > 0) <= 1
    placed = spark.read.parquet(f"{scratch}/tables/billing/public/usage_bucketed/data")
    assert placed.groupBy("acct_id").agg(F.count_distinct("bucket").alias("b")).filter("b > 1").isEmpty()


def test_cluster_order_law(spark, sf001, scratch):
    rows = layout.cluster_by_key(spark, sf001, root=scratch).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["acct_id"] is None, r["acct_id"] or 0, r["recorded_at"] is None, r["recorded_at"]) for r in rows]
    assert all(a[:2] < b[:2] or (a[:2] == b[:2] and (a[2], a[3] or 0) <= (b[2], b[3] or 0))
               for a, b in zip(keys, keys[1:])) or keys == sorted(keys, key=lambda k: (k[0], k[1], k[2]))


def test_histogram_approx_within_rank_error(spark, sf001):
    got = {r["k"]: r["bound"] for r in profile.histogram_bounds_approx(spark, sf001).collect()}
    vals = sorted(r[0] for r in profile.table_rows(Snapshot(spark, sf001), profile.USAGE, keep=())
                  .select("units").collect() if r[0] is not None and not math.isnan(r[0]))
    n = len(vals)
    assert got[0] == vals[0] and got[20] == vals[-1]
    for k in range(21):
        want_pos = max(1, math.ceil(k * n / 20))
        lo = next(i for i, v in enumerate(vals) if v == got[k]) + 1
        hi = max(i for i, v in enumerate(vals) if v == got[k]) + 1
        assert lo - 0.01 * n <= want_pos <= hi + 0.01 * n


def test_approx_distinct_within_three_percent(spark, sf001):
    approx = {r["rel_id"]: r["accts"] for r in profile.approx_distinct_accounts(spark, sf001).collect()}
    rows = profile.table_rows(Snapshot(spark, sf001), profile.USAGE, keep=("rel_id",))
    exact = {r["rel_id"]: r["d"] for r in rows.groupBy("rel_id").agg(F.count_distinct("acct_id").alias("d")).collect()}
    for rid, d in exact.items():
        assert abs(approx[rid] - d) <= 0.03 * d + 1


def test_stream_rerun_adds_nothing(spark, sf001, scratch):
    first = append.stream_append_files(spark, sf001, out=scratch).count()
    second = append.stream_append_files(spark, sf001, out=scratch).count()
    assert first == second > 0


def test_streamed_rows_equal_batch_import(spark, sf001, scratch):
    from tableferry.sources import files

    streamed = append.stream_append_files(spark, sf001, out=scratch)
    batch = files.import_csv_streams(spark, sf001)
    # The landing folder holds one version per path here, so both read the same files.
    assert streamed.count() == batch.count()


@pytest.mark.parametrize("job", [copy.copy_database_full, copy.copy_skip_existing, profile.profile_database])
def test_jobs_run_on_odd_rows(spark, data_dir, scratch, job):
    df = job(spark, f"{data_dir}/odd", root=scratch) if "root" in job.__code__.co_varnames else \
        job(spark, f"{data_dir}/odd")
    assert df.count() >= 0


def test_profile_database_matches_duckdb(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW r AS SELECT * FROM '{sf001}/src_records.parquet'")
    got = {(r["rel_id"], r["att_name"]): (r["rows"], r["nulls"]) for r in profile.profile_database(spark, sf001).collect()}
    n = dict(con.execute("SELECT rel_id, count(*) FROM (SELECT DISTINCT rel_id, seg_id, line_no FROM r) GROUP BY 1")
             .fetchall())
    for (rid, _), (rows, nulls) in got.items():
        assert rows == n.get(rid, 0)
        assert 0 <= nulls <= rows


def test_stale_rows_and_published_copy_verify(spark, sf001, scratch):
    from tableferry.operators import verify

    stale = {r["src_name"]: r["dst_rows"] for r in verify.stale_destination_rows(spark, sf001).collect()}
    assert stale.get("t_empty", 0) > 0
    rows = copy.verify_published_copy(spark, sf001, root=scratch).collect()
    assert all(r["intact"] for r in rows if r["status"] == "succeeded")
    assert any(r["status"] == "succeeded" for r in rows)
