"""Vector search against brute force."""

from __future__ import annotations

import numpy as np

from tableferry.llm import vector_search
from tableferry.llm.vector_search import nearest_neighbours

SCHEMA = "id bigint, vector array<double>"


def test_nearest_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 12)).round(1)
    vectors[100:140] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, [1e300] * 12), (905, [1.0, 2.0]), (906, [])]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = {}
    for r in nearest_neighbours(table, table.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 600, 50):
        scores = (unit @ unit[q]).round(12)
        scores[q] = -2
        hits += len(set(np.lexsort([np.arange(600), -scores])[:5].tolist()) & set(found[q]))
    assert hits >= 0.95 * 60 and found[50] == [100, 101, 102, 103, 104] and 900 not in found


def test_many_cells_match_brute_force(spark, monkeypatch):
    """Vectors around few centres, over many cells: found as by brute force, without searching every cell."""
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((40, 16))[rng.integers(0, 40, 4000)] + 0.05 * rng.standard_normal((4000, 16))
    vectors[::3] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    cells = vector_search.fit_cells(table)[16]
    directions = np.random.default_rng(vector_search.SEED).standard_normal((16, vector_search.DIRECTIONS))
    assert len(cells.low) > 16 and cells.open_to(unit[1:2] @ directions, np.array([0.99])).mean() < 0.5
    found = {}
    for r in nearest_neighbours(table, table.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 4000, 50):
        scores = (unit @ unit[q]).round(12)
        scores[q] = -2
        hits += len(set(np.lexsort([np.arange(4000), -scores])[:5].tolist()) & set(found[q]))
    assert hits >= 0.95 * 5 * 80 and found[0] == [3, 6, 9, 12, 15] and found[150] == [0, 3, 6, 9, 12]


def test_repeated_rows_count_once(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(20)], SCHEMA)
    found = lambda t: sorted(map(tuple, nearest_neighbours(t, t.where("id % 5 = 0"), 3).collect()))
    assert found(table.union(table)) == found(table)


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(nothing, nothing).count() == 0
