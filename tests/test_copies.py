"""What copies promise beyond their rows: created objects, resumed runs, appends, views and load decisions."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tableferry.operators import layout
from tableferry.plans import copy, views
from tableferry.plans.warehouse import Warehouse
from tableferry.sources import files, snapshot
from tableferry.sources.snapshot import Attribute, Snapshot, decode_records


def test_mapped_copy_creates_empty_tables_schemas_and_partition_roots(spark, sf0001, scratch):
    copy.copy_databases_mapped(spark, sf0001, root=scratch).count()
    wh = Warehouse(spark, scratch)
    assert wh.definition(("billing_v2", "public", "t_empty")) is not None
    assert not wh.has_data(("billing_v2", "public", "t_empty"))
    assert wh.fs.exists(f"{scratch}/tables/billing_v2/ext/_namespace.json")
    root = wh.definition(("billing_v2", "public", "usage"))["properties"]
    assert (root["part_strategy"], root["part_key"]) == ("range", "year")
    year = wh.definition(("billing_v2", "public", "usage_1_prt_y2022"))["properties"]
    assert (year["bound_from"], year["bound_to"], year["parent_name"]) == ("2022", "2023", "usage")


def test_resume_copies_what_it_lists(spark, sf0001, scratch):
    listed = {r["src_name"] for r in copy.resume_failed_run(spark, sf0001, root=scratch).collect()}
    ledger = spark.read.parquet(f"{scratch}/ledger")
    assert listed == {r["src_name"] for r in ledger.collect()}
    assert ledger.select("run_id").distinct().count() == 1


def test_append_databases_adds_once_per_run(spark, sf0001, scratch):
    def rows_after(run_id):
        out = copy.append_databases(spark, sf0001, databases=("crm",), run_id=run_id, root=scratch).collect()
        return {r["src_name"]: (r["rows_after"], r["rows_loaded"]) for r in out}

    first, again, second = rows_after(5), rows_after(5), rows_after(6)
    assert {k: v[0] for k, v in first.items()} == {k: v[0] for k, v in again.items()}
    assert all(second[k][0] == n + second[k][1] for k, (n, _) in first.items())
    assert any(loaded for _, loaded in first.values())


def test_top_up_leaves_tables_of_the_first_run(spark, sf0001, scratch):
    rows = copy.top_up_missing_tables(spark, sf0001, root=scratch).collect()
    second = {r["src_name"]: (r["status"], r["reason"]) for r in rows if r["run"] == 2}
    assert second["t_ints_b"] == second["t_empty"] == ("skipped", "exists")
    assert second["usage_1_prt_y2024_2_prt_q1"] == ("skipped", "root_exists")
    assert {r["reason"] for r in rows if r["run"] == 1 and r["src_name"] == "t_empty"} == {"empty_source"}


def test_copied_views_read_the_copied_tables(spark, sf0001, scratch):
    rows = {r["dst_name"]: r["rows"] for r in views.copy_tables_and_views(spark, sf0001, root=scratch).collect()}
    usage = layout.table_rows(Snapshot(spark, sf0001), layout.USAGE, keep=())
    assert rows["usage"] == usage.count()
    assert rows["v_usage_monthly"] == usage.select("year", "month").distinct().count()
    assert rows["v_usage_acct"] == usage.where("status <> 'void'").select("acct_id", "year").distinct().count()


def test_view_levels_and_cycles(spark):
    names = spark.createDataFrame([(1,), (2,), (3,)], "rel_id bigint")
    reads = spark.createDataFrame([(2, 1), (3, 2), (3, 1)], "rel_id bigint, reads bigint")
    assert {tuple(r) for r in views.view_levels(names, reads).collect()} == {(1, 0), (2, 1), (3, 2)}
    with pytest.raises(ValueError, match="cycle"):
        views.view_levels(names, reads.unionByName(spark.createDataFrame([(1, 3)], "rel_id bigint, reads bigint")))


def test_structure_matches_the_catalog(spark, sf0001, scratch):
    got = views.create_database_structure(spark, sf0001, root=scratch).collect()
    want = duckdb.sql(f"""SELECT rel_id, schema_name, rel_name, part_key, bound_from, dist_keys
        FROM '{sf0001}/relations.parquet' WHERE cluster = 'source' AND db_name = 'billing'
        AND schema_name NOT LIKE 'pg\\_%' ESCAPE '\\' AND schema_name <> 'information_schema'""").fetchall()
    assert sorted((r["src_rel_id"], r["dst_schema"], r["dst_name"], r["part_key"], r["bound_from"], r["dist_keys"])
                  for r in got) == sorted(want)


def test_external_loads_keep_to_their_limits(spark, sf0001, scratch):
    rows = {r["table_name"]: r for r in files.load_external_tables(spark, sf0001, root=scratch).collect()}
    assert set(rows) == {"tariff_feed", "usage_text_feed", "meter_fixed", "event_records"}
    for r in rows.values():
        assert r["rows_after"] == (r["accepted"] if r["status"] == "loaded" else 0)
        errors = Warehouse(spark, scratch).read(("billing", "feeds", f"{r['table_name']}__errors"))
        assert errors.count() == r["rejected"]
    assert rows["tariff_feed"]["accepted"] == files.read_external_table(spark, sf0001).count()
    assert rows["meter_fixed"]["accepted"] == files.import_fixed_width(spark, sf0001).count()


def test_load_decision_and_rejected_lines_are_reported(spark, sf0001, scratch):
    log = files.load_with_reject_limit(spark, sf0001, root=f"{scratch}/a").count()
    decision = Warehouse(spark, f"{scratch}/a").read(("billing", "ext", "tariff_feed__loads")).first()
    assert decision["rejected"] == log
    assert decision["status"] == ("aborted" if log * 10 > decision["lines"] else "loaded")
    accepted = files.import_text_format(spark, sf0001, root=f"{scratch}/b").count()
    counts = spark.read.parquet(f"{scratch}/b/line_counts").agg(F.sum("lines"), F.sum("rejected")).first()
    assert counts[0] - counts[1] == accepted


def test_values_that_do_not_convert_fail_the_write(spark):
    records = spark.createDataFrame([(1, 0, 1, "7"), (1, 0, 2, "seven"), (1, 0, 3, "")], "rel_id long, seg_id int, line_no long, rec string")
    columns = [Attribute(1, 1, "i", "integer", False)]
    assert [r["i"] for r in decode_records(records.where("line_no <> 2"), columns, strict=True).collect()] == [7, None]
    with pytest.raises(PySparkException, match="cannot hold: seven"):
        decode_records(records, columns, strict=True).collect()


def test_stored_records_are_dealt_evenly(spark, scratch, monkeypatch):
    monkeypatch.setattr(snapshot, "ROWS_PER_TASK", 1000)
    lines = spark.range(20_000).selectExpr("if(id < 19000, 1L, 2 + id % 5) AS rel_id", "CAST(id % 2 AS int) AS seg_id", "id AS line_no", "concat('r', id) AS rec")
    lines.union(lines.where("line_no < 300")).write.parquet(f"{scratch}/src_records.parquet")
    store = Snapshot(spark, scratch).materialize("source", range(1, 7), scratch)
    assert sorted(map(tuple, store.all().select(lines.columns).collect())) == sorted(map(tuple, lines.collect()))
    files = [r["count"] for r in store.all().groupBy("_metadata.file_path").count().collect()]
    assert max(files) <= 1200 and len(files) <= 21 + 6


def test_aligned_copy_has_no_shuffle(spark, sf0001):
    snap = Snapshot(spark, sf0001)
    rel = snap.source.by_name("billing", "public", "t_ints_c")
    rows = layout.aligned_rows(snap.records_source("source", [rel.rel_id])([rel.rel_id]), snap.source.exported_columns(rel.rel_id))
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
