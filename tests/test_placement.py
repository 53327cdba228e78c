"""Tables placed by key or by range, and functions that return tables."""

from __future__ import annotations

import bisect
import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from tableferry.operators import colocated, ranges, table_functions, verify
from tableferry.sources import files
from tableferry.sources.snapshot import Snapshot

FIELD = re.compile(r'(?:^|,)("(?:[^"]|"")*"|[^,"]*)')


def leaf_fields(folder: str, snap: Snapshot, table: tuple[str, str, str]) -> list[list[str]]:
    """Fields of a partitioned table's records, split by a pattern."""
    ids = [r.rel_id for r in snap.source.leaves(snap.source.by_name(*table).rel_id)]
    rows = duckdb.sql(f"SELECT rec FROM (SELECT DISTINCT rel_id, seg_id, line_no, rec FROM '{folder}/src_records.parquet') WHERE rel_id IN {tuple(ids)}")
    return [FIELD.findall(r[0]) for r in rows.fetchall()]


def test_tables_stored_by_key_join_without_a_shuffle(spark, sf0001, scratch):
    found = colocated.join_colocated_tables(spark, sf0001, root=scratch, buckets=4)
    rows = {r["acct_id"]: tuple(r)[1:] for r in found.collect()}
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    snap, want = Snapshot(spark, sf0001), {}
    for fields in leaf_fields(sf0001, snap, ("crm", "public", "subscribers")):
        if fields[0]:
            want.setdefault(int(fields[0]), [0, 0, None])[0] += 1
    for fields in leaf_fields(sf0001, snap, ("billing", "public", "usage")):
        if fields[3]:
            total = want.setdefault(int(fields[3]), [0, 0, None])
            total[1] += 1
            total[2] = (total[2] or 0) + Decimal(fields[4]) if fields[4] else total[2]
    assert rows == {k: tuple(v) for k, v in want.items()}


def test_values_find_their_leaf_among_uneven_bounds(spark):
    leaves = [(1, 0, 3), (2, 3, 4), (3, 4, 4), (4, 10, 500), (5, 500, 501), (6, 700, 900)]
    df = spark.range(-5, 1000).select(F.when(F.col("id") != 7, F.col("id")).alias("v"))
    label = lambda v: next((k for k, low, high in leaves if v is not None and low <= v < high), 0)
    assert all(r["leaf"] == label(r["v"]) for r in df.select("v", ranges.leaf_by_bounds(F.col("v"), leaves).alias("leaf")).collect())
    assert {r[0] for r in df.select(ranges.leaf_by_bounds(F.col("v"), [])).collect()} == {0}


def test_rebalanced_leaves_are_even(spark, sf001, scratch):
    rows = sorted(ranges.rebalance_partitions(spark, sf001, root=scratch).collect())
    times = [f[7] for f in leaf_fields(sf001, Snapshot(spark, sf001), ("billing", "public", "usage"))]
    inside = sorted(t for x in times if x and (t := datetime.fromisoformat(x)) and datetime(2022, 1, 1) <= t < datetime(2027, 1, 1))
    assert rows[0]["rows"] == len(times) - len(inside) and sum(r["rows"] for r in rows) == len(times)
    assert rows[1]["bound_from"] == datetime(2022, 1, 1) and rows[24]["bound_to"] == datetime(2027, 1, 1)
    for k, r in enumerate(rows[1:], start=1):
        assert r["rows"] == bisect.bisect_left(inside, r["bound_to"]) - bisect.bisect_left(inside, r["bound_from"])
        assert abs(bisect.bisect_left(inside, r["bound_to"]) - k / 24 * len(inside)) <= 0.01 * len(inside)


def test_functions_that_return_none_one_or_many_rows(spark):
    table_functions.register_table_function(spark, "plan_months", [("period", table_functions.DATE_RANGE)], [("month", "DATE")], table_functions.PLAN_MONTHS)
    day = date(2024, 1, 31)
    periods = {1: (day, date(2024, 3, 1), True, False, False), 2: (day, date(2024, 3, 1), False, True, False), 3: (None, day, False, False, False), 4: (None, None, False, False, True),
               5: None, 6: (day, day, True, True, False), 7: (day, day + timedelta(1), False, False, False), 8: (day, None, True, False, False)}
    df = spark.createDataFrame([*periods.items(), (6, periods[6])], f"id bigint, period {table_functions.DATE_RANGE}")
    found = table_functions.call_for_each_row(df, ["id"], "plan_months(called.period)").collect()
    months = {1: ["01", "02"], 2: ["02", "03"], 6: ["01", "01"]}
    assert Counter((r["id"], r["month"]) for r in found) == Counter((i, date(2024, int(m), 1)) for i, ms in months.items() for m in ms)


def test_text_escapes_are_read_from_left_to_right(spark):
    texts = {r"a\\n": r"a\n", r"\n\t\r": "\n\t\r", "\x01": "\x01", r"\\\\": "\\\\", r"\N": None, r"x\N": "xN", "end\\": "end\\", "": "", "plain": "plain"}
    df = spark.createDataFrame([(k,) for k in texts], "v string")
    assert {r[0]: r[1] for r in df.select("v", files.unescape_text_field(F.col("v"))).collect()} == texts


def test_differences_to_a_tree_that_the_destination_lacks(spark, sf0001):
    snap = Snapshot(spark, sf0001)
    missing = next(r for r in snap.source.relations.values() if r.kind == "p" and not snap.source.is_partition(r) and snap.dest.by_name(*r.full_name) is None)
    rows = verify.diff_rows_keyed(spark, sf0001, table=missing.full_name).collect()
    assert rows and {r["kind"] for r in rows} == {"missing"}
