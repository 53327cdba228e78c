"""Operators on small hand-made rows, checked against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tableferry.operators.ordering import values_at_positions, with_positions
from tableferry.operators.profile import column_stats, histogram_bounds
from tableferry.operators.verify import keyed_diff, multiset_diff


def test_positions_are_a_permutation_in_order(spark):
    rnd = random.Random(7)
    # A third of the rows share one value, to exercise a hot key.
    vals = [rnd.randint(0, 500) for _ in range(600)] + [42] * 300
    rows = [(i, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = sorted((r["pos"], r["v"], r["id"]) for r in with_positions(df, ["v", "id"]).collect())
    want = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(v, i) for _, v, i in got] == [(v, i) for i, v in want]


def test_positions_restart_per_partition(spark):
    rows = [(s, n) for s in range(3) for n in range(50)]
    df = spark.createDataFrame(rows, "seg int, line long")
    got = with_positions(df, ["line"], ["seg"]).collect()
    assert all(r["pos"] == r["line"] + 1 for r in got)


def test_values_at_positions_bruteforce(spark):
    vals = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5] * 7 + [7] * 40
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    n = len(vals)
    targets = spark.createDataFrame([(k, max(1, math.ceil(k * n / 10))) for k in range(11)], "k int, p long")
    got = {r["k"]: r["v"] for r in values_at_positions(df, "v", targets).collect()}
    s = sorted(vals)
    assert got == {k: s[max(1, math.ceil(k * n / 10)) - 1] for k in range(11)}


def test_histogram_bounds_skips_nulls(spark):
    df = spark.createDataFrame([(v,) for v in [None, 10, 20, 30, 40, None]], "x long")
    got = sorted((r["k"], r["bound"]) for r in histogram_bounds(df, "x", 4).collect())
    assert got == [(0, 10), (1, 10), (2, 20), (3, 30), (4, 40)]


def test_column_stats_convention(spark):
    # Four rows as in the database's statistics test: distinct ratios -1 and -0.5.
    df = spark.createDataFrame([("1", "a", "t"), ("2", "b", "f"), ("3", "c", "t"), ("4", "d", "f")],
                               "i string, j string, k string")
    got = {r["att_name"]: (r["null_frac"], r["avg_width"], r["n_distinct"])
           for r in column_stats(df, ["i", "j", "k"]).collect()}
    assert got == {"i": (0.0, 1.0, -1.0), "j": (0.0, 1.0, -1.0), "k": (0.0, 1.0, -0.5)}


def test_multiset_diff(spark):
    src = spark.createDataFrame([(1,), (1,), (2,), (None,)], "i int").withColumn("t", F.lit("a"))
    dst = spark.createDataFrame([(1,), (3,), (None,), (None,)], "i int").withColumn("t", F.lit("a"))
    got = sorted((r["i"] if r["i"] is not None else -1, r["side"], r["copies"])
                 for r in multiset_diff(src, dst, ["t", "i"]).collect())
    assert got == [(-1, "extra", 1), (1, "missing", 1), (2, "missing", 1), (3, "extra", 1)]


def test_keyed_diff(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, v string")
    dst = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (4, "d")], "id int, v string")
    got = sorted(tuple(r) for r in keyed_diff(src, dst, ["id"], ["v"]).collect())
    assert got == [(2, "changed"), (4, "extra")]


def test_keyed_diff_repeated_keys_bruteforce(spark):
    from collections import Counter

    rnd = random.Random(11)
    # A third of the rows share key 7; some keys are NULL; rows repeat.
    def side(n):
        rows = [(rnd.choice([None, 1, 2, 3, 4, 5, 6]), rnd.choice(["a", "b", None])) for _ in range(n)]
        return rows + [(7, rnd.choice(["x", "y"])) for _ in range(n // 2)]

    src, dst = side(200), side(200)
    dst += [(8, "only in dst")]
    want = {}
    for k in {r[0] for r in src} | {r[0] for r in dst}:
        s = Counter(v for key, v in src if key == k)
        d = Counter(v for key, v in dst if key == k)
        if not d:
            want[k] = "missing"
        elif not s:
            want[k] = "extra"
        elif s != d:
            want[k] = "changed"
    schema = "id int, v string"
    got = {r["id"]: r["kind"] for r in keyed_diff(spark.createDataFrame(src, schema),
                                                  spark.createDataFrame(dst, schema), ["id"], ["v"]).collect()}
    assert got == want


def test_positions_put_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, None), (4, 1)], "id long, v long")
    got = {r["id"]: r["pos"] for r in with_positions(df, ["v", "id"]).collect()}
    assert got == {4: 1, 2: 2, 1: 3, 3: 4}
