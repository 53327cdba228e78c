"""Periodic runs of words against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tableferry.llm import jobs, word_runs

SCHEMA = "doc_id bigint, text string, runs string, collapsed string"


def all_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, period), by trying every period from the smallest."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for k in range(len(words) - q + 1):
            if k == len(words) - q or words[k] != words[k + q]:
                if k + q - start >= max(shortest, 2 * q):
                    found.setdefault((start, k + q - start), q)
                start = k + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> str:
    dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def fibonacci(n: int) -> list[int]:
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def test_runs_of_repetitive_sequences():
    rng = random.Random(7)
    for _ in range(300):
        rows = [[rng.randrange(2) for _ in range(rng.randrange(60))], fibonacci(rng.randrange(1, 90)), [], [x for _ in range(6) for x in rng.choices(range(2), k=1) * rng.randrange(1, 9)],
                (rng.choices(range(2), k=rng.randrange(1, 25)) * 4)[: rng.randrange(1, 99)]]
        bounds = np.cumsum([0, *map(len, rows)])
        start, end, period = word_runs.periodic_runs(np.array(sum(rows, []), np.uint64), bounds, shortest=2)
        want = [(b + s, n, q) for b, row in zip(bounds.tolist(), rows) for s, n, q in all_runs(row, 2)]
        assert sorted(zip(start.tolist(), (end - start).tolist(), period.tolist())) == sorted(want)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    draw = lambda n: rng.choices(["la", "di", "da", "é", "."], k=n)
    made = [" ".join(draw(20) + draw(rng.randrange(1, 9)) * rng.randrange(2, 12) + draw(5)) for _ in range(40)]
    return [*made, made[0], None, "", " \n\t ", "one", "same\n" * 50, " ".join(fibonacci_words(200)), "x" * 5000]


def fibonacci_words(n: int) -> list[str]:
    return [str(x) for x in fibonacci(n)]


def test_documents_are_described_and_collapsed(spark, texts):
    ids = [*range(len(texts) - 2), 3, None]
    docs = spark.createDataFrame([(i, t, "r", "c") for i, t in zip(ids, texts)], SCHEMA).repartition(3)
    found = sorted((r["doc_id"] is None, r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in word_runs.find_word_runs(docs).collect() if r["doc_id"] is not None)
    want = []
    for i, text in zip(ids, texts):
        words = (text or "").split()
        if i is not None:
            want.append((False, i, len(words), all_runs(words, 12), collapsed(words, all_runs(words, 12))))
    assert found == sorted(want)
    assert word_runs.find_word_runs(docs.where("doc_id is null")).count() == 1 and word_runs.find_word_runs(docs.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    text = " ".join(["a b"] * 6 + ["x y z"] * 4 + ["u"] * 12)
    rows = {r["doc_id"]: r for r in jobs.summarise_word_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[1])[1:6] == (3, 0, 12, 2, 6000) and rows[1]["runs_sha256"] == digest("0,12,2\n12,12,3\n24,12,1\n")
    assert rows[1]["collapsed_sha256"] == digest("a b x y z u")
    assert tuple(rows[2]) == (2, 0, None, None, None, None, digest(""), digest(""))
