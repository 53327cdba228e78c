"""Record splitting, text forms, type conversion and checksums on small hand-made rows."""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import functions as F

from tableferry.functions import textforms
from tableferry.functions.checksum import md5_xor, row_text
from tableferry.functions.records import field_count, join_record, quotes_balanced, split_fields
from tableferry.functions.types import column_type, convert

# Odd records: NULL vs empty string, quotes, commas, CR/LF inside quotes,
# outer spaces, a backslash, the literal \N and a quoted \. field.
RECORDS = [
    ("a,,\"\",\"x,y\",\"q\"\"r\"", ["a", None, "", "x,y", 'q"r']),
    ("", [None]),
    (" padded ,\\N", [" padded ", "\\N"]),
    ("\"crlf one\r\ncrlf two\",\"line\nbreak\"", ["crlf one\r\ncrlf two", "line\nbreak"]),
    ("\"\\.\",back\\slash", ["\\.", "back\\slash"]),
    (",", [None, None]),
]


def test_split_fields_keeps_null_and_empty_apart(spark):
    df = spark.createDataFrame([(r,) for r, _ in RECORDS], "rec string")
    got = df.select("rec", field_count(F.col("rec")).alias("n"), split_fields(F.col("rec"), 5).alias("f")).collect()
    for row, (_, want) in zip(got, RECORDS):
        assert row["n"] == len(want)
        assert list(row["f"])[: len(want)] == want


def test_long_quoted_value_does_not_overflow(spark):
    rec = "1,\"" + ('y""' * 6000) + "\"," + "x" * 30000
    df = spark.createDataFrame([(rec,)], "rec string")
    row = df.select(field_count(F.col("rec")).alias("n"), split_fields(F.col("rec"), 3).alias("f")).first()
    assert row["n"] == 3
    assert row["f"]["f2"] == 'y"' * 6000
    assert len(row["f"]["f3"]) == 30000


def test_unbalanced_quotes_are_flagged(spark):
    df = spark.createDataFrame([("\"open,x",), ("ok,\"closed\"",)], "rec string")
    assert [r[0] for r in df.select(quotes_balanced(F.col("rec"))).collect()] == [False, True]


def test_join_record_round_trips(spark):
    values = [(None, "", "a,b", 'say "hi"', "two\nlines", " sp ", "\\.")]
    df = spark.createDataFrame(values, ", ".join(f"c{i} string" for i in range(7)))
    rec = df.select(join_record([F.col(f"c{i}") for i in range(7)]).alias("rec")).first()["rec"]
    assert rec == ',"","a,b","say ""hi""","two\nlines", sp ,"\\."'
    back = spark.createDataFrame([(rec,)], "rec string").select(split_fields(F.col("rec"), 7).alias("f")).first()["f"]
    assert list(back) == list(values[0])


def test_text_arrays(spark):
    df = spark.createDataFrame([("{a,\"b c\",NULL,null}",), ("{}",), ("{\"quote\\\"d\",\"back\\\\slash\"}",),
                                (None,), ("not an array",)], "v string")
    rows = df.select(*textforms.text_array(F.col("v"))).collect()
    assert rows[0][0] == ["a", "b c", None, None]
    assert rows[1][0] == []
    assert rows[2][0] == ['quote"d', "back\\slash"]
    assert rows[3][0] is None and rows[3][1] is True
    assert rows[4][0] is None and rows[4][1] is False


def test_composite_and_range(spark):
    df = spark.createDataFrame([("(\"+1 555\",123)", "[2024-01-01,2025-01-01)"), ("(,)", "empty"),
                                ("(x,)", "(,2024-03-01]")], "c string, r string")
    rows = df.select(textforms.composite(F.col("c"), ["phone", "zip"])[0].alias("c"),
                     textforms.date_range(F.col("r"))[0].alias("r")).collect()
    assert tuple(rows[0]["c"]) == ("+1 555", "123")
    assert tuple(rows[1]["c"]) == (None, None)
    assert tuple(rows[2]["c"]) == ("x", None)
    assert tuple(rows[0]["r"]) == (date(2024, 1, 1), date(2025, 1, 1), True, False, False)
    assert tuple(rows[1]["r"]) == (None, None, False, False, True)
    assert tuple(rows[2]["r"]) == (None, date(2024, 3, 1), False, True, False)


def test_intervals_keep_each_units_sign(spark):
    cases = {
        "-1 days +23:00:00": (0, -1, 82_800_000_000),
        "1 year 2 mons 3 days 04:05:06.5": (14, 3, 14_706_500_000),
        "-00:00:01": (0, 0, -1_000_000),
        "00:00:01.5": (0, 0, 1_500_000),
        "3 mons": (3, 0, 0),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: tuple(r["i"]) for r in df.select("v", textforms.interval(F.col("v"))[0].alias("i")).collect()}
    assert got == cases


def test_bytea(spark):
    df = spark.createDataFrame([("\\x0a0d22",), ("\\x",), ("\\xzz",)], "v string")
    rows = df.select(*textforms.bytea(F.col("v"))).collect()
    assert bytes(rows[0][0]) == b"\n\r\"" and bytes(rows[1][0]) == b""
    assert rows[2][0] is None and rows[2][1] is False


def test_convert_fits(spark):
    cases = [
        ("integer", "12", 12, True), ("integer", "1.5", None, False), ("integer", "99999999999", None, False),
        ("numeric(5,2)", "123.456", None, False), ("numeric(5,2)", "123.450", Decimal("123.45"), True), ("numeric(5,2)", "12345.6", None, False),
        ("date", "2025-02-30", None, False), ("date", "2024", None, False), ("date", "2024-02-29", date(2024, 2, 29), True),
        ("timestamp without time zone", "2024-01-01 10:00:00.5", datetime(2024, 1, 1, 10, 0, 0, 500000), True),
        ("boolean", "t", True, True), ("boolean", "maybe", None, False),
        ("character varying(3)", "abcd", None, False), ("character varying(3)", "abc", "abc", True),
        ("json", "{\"a\": 1}", "{\"a\": 1}", True), ("json", "{bad", None, False),
        ("double precision", "NaN", float("nan"), True),
    ]
    for type_text, text, want, fits in cases:
        df = spark.createDataFrame([(text,)], "v string")
        value, ok = convert(F.col("v"), column_type(type_text))
        row = df.select(value.alias("x"), ok.alias("ok")).first()
        if isinstance(want, float):
            assert row["x"] != row["x"], type_text
        else:
            assert row["x"] == want, (type_text, text, row["x"])
        assert row["ok"] is fits, (type_text, text)


def test_md5_xor_matches_bruteforce(spark):
    # Repeated rows cancel in pairs; an empty input gives 32 zeros.
    texts = ["a", "b", "b", "naïve,\"x\"", "", "line\nbreak"]
    want = reduce(lambda x, y: x ^ y, (int(hashlib.md5(t.encode()).hexdigest(), 16) for t in texts))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.agg(md5_xor(F.col("t"))).first()[0] == f"{want:032x}"
    assert df.limit(0).agg(md5_xor(F.col("t"))).first()[0] == "0" * 32


def test_row_text_is_injective(spark):
    df = spark.createDataFrame([("a,b", "c"), ("a", "b,c"), (None, "x"), ("", "x")], "p string, q string")
    texts = [r[0] for r in df.select(row_text(F.col("p"), F.col("q"))).collect()]
    assert len(set(texts)) == 4
