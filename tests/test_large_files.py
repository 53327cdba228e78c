"""Cutting large CSV files in parallel, against a parser that reads the whole text."""

from __future__ import annotations

import random

import pytest

from tableferry.sources import large_files


def invented_records(seed: int, rows: int, longest: int) -> list[str]:
    """Made-up records with quoted line breaks, doubled quotes and long fields."""
    rng = random.Random(seed)
    texts = ["plain", "", '""', '"a ""quoted"" word"', '"two\nlines"', '"\r\n\n"', '"comma, inside"', " outer ", "é∂", '"' + "x\n" * longest + '"']
    return [f"{i}," + ",".join(rng.choices(texts, weights=[8] * 9 + [1], k=2)) for i in range(rows)]


def place(records: list[str]) -> list[tuple[int, int, str]]:
    placed, line = [], 1
    for number, record in enumerate(records, start=1):
        placed.append((number, line, record))
        line += record.count("\n") + 1
    return placed


@pytest.mark.parametrize(("block_bytes", "longest"), [(64, 3), (300, 400), (4096, 3000), (1 << 20, 5)])
def test_any_blocks_give_the_same_records(spark, scratch, block_bytes, longest):
    records = invented_records(block_bytes, 600, longest)
    with open(f"{scratch}/export.csv", "w", newline="") as file:
        file.write("\n".join(records) + "\n")
    found = large_files.read_records(spark, f"{scratch}/export.csv", f"{scratch}/out", block_bytes=block_bytes)
    assert sorted((r["record_no"], r["start_line"], r["record"]) for r in found.collect()) == place(records)
    if block_bytes < 4096:
        assert spark.read.parquet(f"{scratch}/out/blocks").count() > 8


def test_several_files_and_odd_ends(spark, scratch):
    texts = {"a.csv": '1,"x\r\ny"\r\n2,z\r\n', "b.csv": "1,no end", "c.csv": '1,a\n2,"never closed\n3,b\n', "d.csv": "", "e.csv": "\n\n"}
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", newline="") as file:
            file.write(text)
    found = large_files.read_records(spark, [f"{scratch}/{name}" for name in texts], f"{scratch}/out", block_bytes=8)
    by_file = {}
    for r in sorted(found.collect()):
        by_file.setdefault(r["file"], []).append((r["record_no"], r["start_line"], r["record"]))
    assert sorted(by_file.values()) == sorted([[(1, 1, '1,"x\r\ny"'), (2, 3, "2,z")], [(1, 1, "1,no end")], [(1, 1, "1,a"), (2, 2, '2,"never closed\n3,b')], [(1, 1, ""), (2, 2, "")]])


def test_records_that_do_not_fit_keep_their_place(spark, scratch):
    with open(f"{scratch}/export.csv", "w", newline="") as file:
        file.write('1,2.50,"a\nb"\nx,1,c\n3,,\n4,1\n5,7,""\n')
    columns = [("id", "bigint"), ("amount", "numeric(12,2)"), ("note", "text")]
    rows = large_files.load_large_file(spark, f"{scratch}/export.csv", columns, f"{scratch}/out", block_bytes=6)
    assert sorted((r["record_no"], r["start_line"], r["id"], r["note"]) for r in rows.collect()) == [(1, 1, 1, "a\nb"), (3, 4, 3, None), (5, 6, 5, "")]
    rejected = spark.read.parquet(f"{scratch}/out/records").where("accepted = 'false'").collect()
    assert sorted((r["record_no"], r["start_line"], r["record"]) for r in rejected) == [(2, 3, "x,1,c"), (4, 5, "4,1")]
