"""The string kernel and its classifier on invented texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tableferry.llm import toxicity

INSULTS = ["grumblesnout", "wexelfrotz", "plimpard", "zonkertwit"]  # made up for the test


def invented_texts(rows: int = 500) -> list[tuple[int, str, int, str]]:
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeilmnorst", k=rng.randint(2, 9))) for _ in range(400)]
    texts = []
    for i in range(rows):
        text = rng.choices(words, k=rng.randint(20, 90))
        for _ in range(2 if i % 4 == 0 else 0):
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        texts.append((i, " ".join(text), int(i % 4 == 0), "extra"))
    return texts


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(invented_texts(), "doc_id bigint, text string, label int, score string").repartition(4)


@pytest.fixture(scope="module")
def model(table):
    return toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "label"))


def test_kernel_sums_up_all_spread_triples():
    def explicit(word: str) -> dict:
        spelled, shares = f"_{word}_", {}
        for a, b, c in combinations(range(len(spelled)), 3):
            if c - a < toxicity.SPAN:
                key = spelled[a] + spelled[b] + spelled[c]
                shares[key] = shares.get(key, 0) + toxicity.DECAY ** (c - a + 1)
        plain = sum(toxicity.DECAY ** (2 * (c - a + 1)) for a, _, c in combinations(range(len(spelled)), 3) if c - a < toxicity.SPAN)
        return {k: v / plain**0.5 for k, v in shares.items()}

    words = ["idle", "iddle", "a", "banana", "the", "x" * 20]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    letters, breaks, _ = toxicity.word_pieces(data, np.array([0, len(data)]))
    for k, word in enumerate(words):
        found = toxicity.kernel_sums(letters, breaks, toxicity.triple_shares(letters[breaks[k] : breaks[k + 1]]))
        want = [sum(share * explicit(word).get(key, 0) for key, share in explicit(w).items()) for w in words]
        assert found == pytest.approx(want, rel=1e-4)


def test_held_out_texts_and_hidden_insults(spark, table, model):
    scored = toxicity.score_documents(table, model)
    assert scored.columns == ["doc_id", "text", "label", "score"] and scored.count() == table.count()
    held_out = scored.where("doc_id >= 400").collect()
    assert sum((r["score"] >= 0.7) == (r["label"] == 1) for r in held_out) >= 0.97 * len(held_out)
    clean = next(t for _, t, label, _ in invented_texts() if not label)
    hidden = ["gruxmblesnout plimpxard", "g-r-u-m-b-l-e-s-n-o-u-t pl.imp.ard", "g r u m b l e s n o u t ZONKERtwit!!", "wexelfrrotz xzonkertwitx"]
    docs = spark.createDataFrame([(k, f"{clean} {h} {clean}") for k, h in enumerate(hidden)] + [(90, clean), (91, None), (92, ""), (93, "7 !? ###")], "doc_id bigint, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, model).collect()}
    assert all(score[k] >= 0.7 for k in range(len(hidden))) and max(score[k] for k in (90, 91, 92, 93)) < 0.3


def test_tables_without_labels_or_rows(spark, table):
    nothing = table.select("doc_id", "label").limit(0)
    scored = toxicity.score_documents(table, toxicity.train(table, nothing))
    assert scored.where("score = 0.5").count() == table.count()
    assert toxicity.score_documents(table.limit(0), toxicity.train(table.limit(0), nothing)).count() == 0
