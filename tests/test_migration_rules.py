"""Counting without texts, change markers in any time zone, and repeated syncs."""

from __future__ import annotations

import os
import re
import time

from tableferry.operators import verify
from tableferry.plans import copy, ledger
from tableferry.sources.snapshot import Snapshot


def exchanged(df) -> str:
    """Output columns below each exchange of the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " ".join(re.findall(r"Exchange hashpartitioning\(([^\n]*)\n[^\n]*HashAggregate\(([^\n]*)", plan).__str__().split())


def test_counts_and_checksums_move_no_texts(spark, sf0001):
    for job in (verify.validate_row_counts, verify.md5_xor_checksum, verify.segment_skew):
        plan = exchanged(job(spark, sf0001))
        assert "line_no" in plan and not re.search(r"\brec#", plan)


def test_changes_do_not_depend_on_the_time_zone(spark, sf0001):
    before = os.environ.get("TZ")
    found = []
    try:
        for zone in ("UTC", "America/New_York"):
            os.environ["TZ"] = zone
            time.tzset()
            found.append(sorted(map(tuple, ledger.detect_changed_tables(spark, sf0001).collect())))
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert found[0] == found[1] and "unchanged" in {change for _, change in found[0]}


def test_copy_reads_each_table_from_its_own_partition(spark, sf0001, scratch):
    outcomes = copy.copy_database_full(spark, sf0001, root=scratch).collect()
    snap = Snapshot(spark, sf0001)
    rows = {r["rel_id"]: r["count"] for r in snap.record_keys().groupBy("rel_id").count().collect()}
    for o in outcomes:
        sent = rows.get(snap.source.by_name(o["src_db"], o["src_schema"], o["src_name"]).rel_id, 0)
        assert o["rows_sent"] == sent
        assert o["status"] != "succeeded" or o["rows_loaded"] == sent
