"""Archives of tables: rebuilt rows against an independent parser, and damaged files."""

from __future__ import annotations

import glob
import hashlib
import re

import duckdb
import pytest

from tableferry.plans import archive
from tableferry.sources.snapshot import Snapshot

FIELD = re.compile(r'(?:^|,)("(?:[^"]|"")*"|[^,"]*)')


@pytest.fixture(scope="module")
def moved(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("archive"))
    rows = archive.migrate_through_files(spark, sf0001, databases=("billing", "crm"), root=root).collect()
    return root, {(r["db_name"], r["schema_name"], r["table_name"]): tuple(r)[3:] for r in rows}


def test_rebuilt_tables_hold_the_source_rows(spark, sf0001, moved):
    catalog = Snapshot(spark, sf0001).source
    tables = catalog.user_tables(("billing", "crm"))
    want = {t.full_name: [0, 0, 0, 0] for t in tables}
    names = {t.rel_id: t.full_name for t in tables}
    for rel_id, record in duckdb.sql(f"SELECT rel_id, rec FROM (SELECT DISTINCT rel_id, seg_id, line_no, rec FROM '{sf0001}/src_records.parquet')").fetchall():
        if rel_id in names:
            total, fields = want[names[rel_id]], FIELD.findall(record)
            total[0] += 1
            total[1] += fields.count("")
            total[2] += fields.count('""')
            total[3] ^= int(hashlib.md5(record.encode()).hexdigest(), 16)
    assert moved[1] == {k: (n, nulls, empty, f"{xor:032x}") for k, (n, nulls, empty, xor) in want.items()}


def test_a_damaged_file_fails_its_table_alone(spark, sf0001, moved):
    root, rebuilt = moved
    table = Snapshot(spark, sf0001).source.by_name("billing", "public", "t_ints_c")
    path = glob.glob(f"{root}/archive/data/rel_id={table.rel_id}/part-*.gz")[0]
    with open(path, "r+b") as file:  # damaged on purpose
        file.seek(12)
        file.write(b"\xff" * 20)
    for crc in glob.glob(f"{root}/archive/data/rel_id={table.rel_id}/.*.crc"):
        with open(crc, "r+b") as file:
            file.truncate(0)
    index = {(r["db_name"], r["schema_name"], r["table_name"]): r for r in archive.rebuild_archive(spark, f"{root}/archive", f"{root}/again").collect()}
    assert {k for k, r in index.items() if r["status"] == "failed"} == {table.full_name}
    assert index[table.full_name]["path"] is None and index.keys() == rebuilt.keys()
