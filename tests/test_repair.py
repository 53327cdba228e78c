"""Repairs of destination tables, statistics from leaf summaries, and order by collation."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tableferry.operators import collated, verify
from tableferry.plans import leaf_statistics, repair
from tableferry.plans.warehouse import Warehouse
from tableferry.sources.snapshot import Attribute, Snapshot


def texts(folder: str, side: str) -> dict[int, Counter]:
    found: dict[int, Counter] = {}
    for rel_id, rec in duckdb.sql(f"SELECT rel_id, rec FROM (SELECT DISTINCT rel_id, seg_id, line_no, rec FROM '{folder}/{side}_records.parquet')").fetchall():
        found.setdefault(rel_id, Counter())[rec] += 1
    return found


def test_repair_writes_what_differs_and_only_once(spark, sf0001, scratch):
    snap = Snapshot(spark, sf0001)
    source, dest = texts(sf0001, "src"), texts(sf0001, "dst")
    first = repair.repair_destination_rows(spark, sf0001, root=scratch).collect()
    held: dict[int, Counter] = {}
    ids = [r.rel_id for r in snap.dest.user_tables()]
    for r in repair.RepairedTables(snap, Warehouse(spark, scratch)).lines(ids).drop("part").distinct().collect():
        held.setdefault(r["rel_id"], Counter())[r["rec"]] += 1
    for r in first:
        name = (r["db_name"], r["schema_name"], r["table_name"])
        here, there = (side.get(cat.by_name(*name).rel_id, Counter()) for side, cat in ((source, snap.source), (dest, snap.dest)))
        now = held.get(snap.dest.by_name(*name).rel_id, Counter())
        if r["status"] == "failed":
            assert now == there and (r["inserted"], r["deleted"]) == (0, 0)
            continue
        assert now == here and r["rows_after"] == sum(here.values())
        assert (r["inserted"], r["deleted"]) == (sum((here - there).values()), sum((there - here).values()))
        assert (r["status"] == "equal") == (here == there)
    assert {r["status"] for r in first} == {"equal", "repaired", "failed"}
    again = repair.repair_destination_rows(spark, sf0001, root=scratch).collect()
    assert [(r["table_name"], r["rows_after"]) for r in again] == [(r["table_name"], r["rows_after"]) for r in first]
    assert {r["status"] for r in again} == {"equal", "failed"}


def test_unlike_parts_are_few(spark):
    lines = spark.range(20_000).select(F.lit(1).alias("rel_id"), F.lit(0).alias("seg_id"), F.col("id").alias("line_no"), F.col("id").cast("string").alias("rec"))
    other = lines.withColumn("rec", F.when(F.col("line_no") == 77, "x").otherwise(F.col("rec")))
    assert repair.unlike_parts(repair.in_parts(lines), repair.in_parts(other.union(other.limit(9)))).count() <= 2


def test_differences_are_counted_after_one_move(spark):
    columns = "rel_id bigint, seg_id int, line_no bigint, rec string"
    source = [(1, 0, k, t) for k, t in enumerate(["a", "a", "b", None, ""])]
    dest = [(1, 0, k, t) for k, t in enumerate(["a", "c", "c", None])]
    found = repair.text_differences(*(repair.in_parts(spark.createDataFrame(side + side[:2], columns)) for side in (source, dest)))
    assert [tuple(r) for r in found.collect()] == [(1, 3, 2)]
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 2


def test_statistics_follow_changed_leaves(spark, sf0001, scratch):
    stats = {r["att_name"]: r for r in leaf_statistics.refresh_stored_statistics(spark, sf0001, root=scratch).collect()}
    table = Warehouse(spark, scratch).read(("billing", "public", "usage")).collect()
    assert len(stats) == 9
    for name, r in stats.items():
        values = [row[name] for row in table if row[name] is not None]
        assert (r["rows"], r["nulls"]) == (len(table), len(table) - len(values))
        assert abs(r["n_distinct"] - len(set(map(str, values)))) <= 0.05 * len(set(map(str, values)))
        if name in ("id", "year", "month", "acct_id", "amount", "units"):
            numbers = sorted(v for v in map(float, values) if v == v)
            low, high = (next((k for k, v in enumerate(numbers, 1) if after(v)), len(numbers) + 1) for after in (lambda v: v >= r["median"], lambda v: v > r["median"]))
            middle, error = (len(numbers) + 1) // 2, max(1, 0.01 * len(numbers))
            assert r["median"] in numbers and low - error <= middle <= high - 1 + error
        else:
            assert r["median"] is None
    files = len(Warehouse(spark, scratch).fs.data_files(f"{scratch}/summaries"))
    again = {r["att_name"]: r for r in leaf_statistics.refresh_stored_statistics(spark, sf0001, root=scratch).collect()}
    assert {n: r["rows"] for n, r in again.items()} == {n: r["rows"] for n, r in stats.items()}
    assert len(Warehouse(spark, scratch).fs.data_files(f"{scratch}/summaries")) == files


@pytest.mark.parametrize(("collation", "ordered"), [
    (None, ["", " b", "-a", "1", "a", "A", "á", "Á", "ab", "Ab", "b", "Émile", "emu", "z", "Z", None]),
    ("C", ["", " b", "-a", "1", "A", "Ab", "Z", "a", "ab", "b", "emu", "z", "Á", "Émile", "á", None]),
])
def test_stored_order_follows_the_collation(spark, scratch, collation, ordered):
    column = Attribute(1, 1, "name", "text", False, collation=collation)
    rows = spark.createDataFrame([(v,) for v in sorted(ordered, key=lambda v: (v or "")[::-1])], "name string")
    stored = collated.store_by_text(rows, column, f"{scratch}/names").orderBy("pos").collect()
    assert [r["name"] for r in stored] == ordered and [r["pos"] for r in stored] == list(range(1, len(ordered) + 1))


def test_keyed_differences_match_a_plain_comparison(spark, sf0001):
    snap = Snapshot(spark, sf0001)
    sides = []
    for name, leaves in zip(("src", "dst"), verify.leaf_pairs(snap), strict=True):
        held, found = texts(sf0001, name), {}
        for leaf, r in leaves.items():
            for rec, n in held.get(r.rel_id, Counter()).items():
                found.setdefault((leaf, int(rec.split(",")[0].strip('"'))), Counter())[rec] += n
        sides.append(found)
    source, dest = sides
    expected = {(*k, "extra" if k not in source else "missing" if k not in dest else "changed") for k in source.keys() | dest.keys() if source.get(k) != dest.get(k)}
    assert {tuple(r) for r in verify.diff_rows_keyed(spark, sf0001).collect()} == expected
