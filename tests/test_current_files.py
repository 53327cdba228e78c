"""A table that follows a folder of files, over stops, rewrites and late old versions."""

from __future__ import annotations

from datetime import datetime

import pytest

from tableferry.streaming.append import FILES_SCHEMA, file_arrivals
from tableferry.streaming.current import current_rejects, follow_usage_files


def line(i: int, amount: str = "1.50") -> str:
    return f'{i},2025,1,7,{amount},2.5,open,2025-01-0{i} 00:00:00,"note\n{i}"\n'


# Made up for the test: versions of three files as (path, day written, content).
VERSIONS = [("a", 1, line(1) + line(2)), ("a", 3, line(1, "9.00")), ("a", 2, line(3) + line(4)), ("b", 1, line(5) + "short,line\n" + line(6, "x")),
            ("c", 1, line(7)), ("c", 2, ""), ("b.retry.1", 4, line(5))]
EXPECTED = [("a", 1, "9.00"), ("b", 5, "1.50"), ("b.retry.1", 5, "1.50")]


@pytest.mark.parametrize("deliveries", [[VERSIONS], [VERSIONS[:2], VERSIONS[2:5], VERSIONS[5:]], [VERSIONS[::-1][:3], VERSIONS[::-1][3:], VERSIONS[:1]]])
def test_newest_version_replaces_older_ones(spark, scratch, deliveries):
    for k, versions in enumerate(deliveries):
        files = [(p, datetime(2025, 1, day), len(text), bytearray(text.encode())) for p, day, text in versions]
        spark.createDataFrame(files, FILES_SCHEMA).write.parquet(f"{scratch}/landing/{k}")
        rows = follow_usage_files(file_arrivals(spark, f"{scratch}/landing/*"), f"{scratch}/out")
    found = lambda: sorted((r["path"], r["id"], str(r["amount"])) for r in rows.collect())
    assert found() == EXPECTED
    assert sorted((r["path"], r["raw_line"][:5]) for r in current_rejects(spark, f"{scratch}/out").collect()) == [("b", "6,202"), ("b", "short")]
    rows = follow_usage_files(file_arrivals(spark, f"{scratch}/landing/*"), f"{scratch}/out")
    assert found() == EXPECTED
