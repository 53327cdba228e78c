"""Clusters of vectors against a plain Lloyd's algorithm on whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np

from tableferry.llm.vector_clusters import cluster_vectors

SCHEMA = "id bigint, vector array<double>, cluster string"


def plain_clusters(ids: list[int], x: np.ndarray, clusters: int, rounds: int, seed: str):
    first = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"{seed}:{ids[k]}".encode()).hexdigest())[:clusters]
    centroids = x[first].copy()
    for r in range(rounds + 1):
        away = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        label = away.argmin(axis=1)
        for k in range(len(centroids)) if r < rounds else ():
            if (label == k).any():
                centroids[k] = x[label == k].sum(axis=0) // (label == k).sum()
    return label, away.min(axis=1), centroids


def test_clusters_match_a_plain_version(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 40)).round(2)  # two blocks of columns, the second one narrower
    vectors[50:90] = vectors[7]
    odd = [(900, None), (901, [1.0]), (902, [float("nan")] * 40), (903, [None] * 40), (904, [1e300] * 40), (905, [float("inf")] + [0.0] * 39)]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(*o, "x") for o in odd], SCHEMA).repartition(5)
    label, away, centroids = plain_clusters(list(range(400)), np.floor(1024 * vectors).astype(np.int64), 6, 4, "9")
    rows = {r["id"]: r for r in cluster_vectors(table, width=40, clusters=6, rounds=4, seed="9").collect()}
    assert sorted(rows) == list(range(400))
    for i, r in rows.items():
        assert (r["cluster"], r["distance"]) == (label[i], away[i]) and r["centroid"] == centroids[label[i]].tolist()
        assert (r["cluster_inertia"], r["inertia"]) == (away[label == label[i]].sum(), away.sum())


def test_few_repeated_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (None, [5.0, 2.0], "")], SCHEMA)
    rows = cluster_vectors(table, width=2, clusters=8).collect()
    assert len(rows) == 3 and len({r["cluster"] for r in rows if r["id"]}) == 1
    empty = cluster_vectors(table, width=3)
    assert empty.count() == 0 and empty.columns == cluster_vectors(table, width=2).columns
