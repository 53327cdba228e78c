"""Text operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tableferry import session
from tableferry.llm import language_model, mixing, near_duplicates, packing, personal_data, quality_model, quality_rules, repeated_text, token_files, workspace

WORD = re.compile("[^ \t-\r]+")
SCHEMA = "doc_id bigint, text string, source string, score double, key string, spans string"


def invented(seed: int = 3, rows: int = 60) -> list[str | None]:
    """Invented texts with copies, small edits, repeated lines, capitals and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(rows)]
    edited = [re.sub(r"^\S+", "edited", t) for t in texts[:12]]
    return [*texts, *texts[:5], *edited, None, "", " \n\t ", "One", "tie tie tie tie", "x" * 450, "LOUD WORDS!! " * 70, "\n".join(["same line"] * 40)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(invented()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b"][i % 3], 1.0, "k", "s") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_rules_measure_whole_texts(docs, empty, texts):
    ledger = quality_rules.evaluate_rules(docs)
    for row in ledger.collect():
        text = texts[row["doc_id"]] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        seen, again = Counter(windows), set()
        for k, window in enumerate(windows):
            again |= {k, k + 1, k + 2} if seen[window] > 1 else set()
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == want
        assert bool(row["failed"] & 1) == (len(words) < 50)
    few = next(r for r in quality_rules.ablate(ledger, "web-1").collect() if r["rule"] == "few_words")
    assert few["failed"] == sum(len(WORD.findall(t or "")) < 50 for t in texts.values()) >= few["failed_alone"] > 0
    assert quality_rules.evaluate_rules(empty).count() == 0


def test_mix_meets_targets_and_limits(docs, empty, texts):
    rows = mixing.mix_sources(docs, F.when(F.col("source") == "a", 8.0).otherwise(1.0), budget=1.2, max_epochs=2.0).collect()
    assert len(rows) == len(texts) and all(0 <= r["times"] <= 2 for r in rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]] or ""))
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["times"]
        targets[r["source"]] = r["target"]
    assert targets["a"] == pytest.approx(2 * sizes["a"])
    assert sum(targets.values()) == pytest.approx(1.2 * sum(sizes.values()))
    assert targets["b"] == pytest.approx(targets[None])
    assert all(abs(taken[s] - targets[s]) <= 121 for s in targets)
    assert mixing.mix_sources(empty, F.lit(1.0)).count() == 0
    mixed = mixing.repeat_documents(docs, F.lit(1.0), budget=2.0)
    assert mixed.columns == docs.columns and mixed.where("text != ''").count() == 2 * docs.where("text != ''").count()


def without_repeats(texts: dict, depth: int) -> dict:
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - depth + 1):
            gone[k : k + depth] |= data[k : k + depth] in seen
            seen.add(data[k : k + depth])
        out[i] = hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()
    return out


def test_repeats_are_removed_exactly(docs, empty, texts):
    found = {r["doc_id"]: r for r in repeated_text.find_repeats(docs).collect()}
    assert {i: r["kept_sha256"] for i, r in found.items()} == without_repeats(texts, 100)
    for i, r in found.items():
        assert hashlib.sha256(repeated_text.cut(texts[i], r["spans"])).hexdigest() == r["kept_sha256"]
    assert repeated_text.find_repeats(empty).count() == 0


def test_repeated_row_is_one_document(spark):
    text = " ".join(map(str, range(90)))
    rows = repeated_text.find_repeats(spark.createDataFrame([(1, text), (1, text), (None, "a")], "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (1, 0), (1, 0)]


def test_different_texts_with_one_id_are_documents_of_their_own(spark):
    shared = " ".join(map(str, range(60)))
    texts = ["a" + shared, "b" * 3, "b" + shared + "longer", "c" + shared]
    docs = spark.createDataFrame([(1, texts[2]), (1, texts[0]), (1, texts[2]), (None, texts[1]), (5, texts[3])], "doc_id bigint, text string")
    expected = without_repeats(dict(enumerate(texts)), 100)
    rows = repeated_text.find_repeats(docs).collect()
    assert sorted((r["doc_id"] or 0, r["kept_sha256"]) for r in rows) == sorted([(1, expected[0]), (1, expected[2]), (1, expected[2]), (0, expected[1]), (5, expected[3])])


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(docs, empty, texts, width):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().encode().split()
        sets[i] = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    rows = near_duplicates.group_near_duplicates(docs, width=width).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs, width=width)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_repeated_rows_and_rows_without_an_id(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (None, "alone"), (None, "alone"), (3, None), (3, None)], "doc_id bigint, text string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, text), (3, None), (None, "alone")]


def test_links_of_short_texts_are_all_found(spark):
    # The last two share four of five words, and each of their buckets has a text with a smaller id that is unlike both.
    words = [f"word{k}" for k in range(68, 73)]
    texts = [*(words[:k] + words[k + 1 : 4] for k in range(4)), words[:4], words]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.group_near_duplicates(docs, width=1).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4}


def test_only_shingles_of_listed_texts_are_moved(spark, texts):
    ids = spark.createDataFrame([(3,), (4,), (9000,)], "id bigint")
    sets = near_duplicates.shingles_of(spark.createDataFrame([*texts.items(), (None, "no id")], "doc_id bigint, text string"), ids, width=2)
    plan = sets._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Exchange" not in plan[plan.index("MapInArrow") :]
    assert {r["id"] for r in sets.collect()} == {3, 4}


def python_workers(df) -> int:
    """The most Python functions that one task of the plan runs side by side."""
    above, most = [], 0
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, n) for d, n in above if d < depth]
        n = 0 if "Exchange" in line else (above[-1][1] if above else 0) + ("EvalPython" in line or "MapInArrow" in line)
        above, most = [*above, (depth, n)], max(most, n)
    return most


def test_a_task_holds_one_python_worker(spark):
    # Made-up addresses for the test.
    rows = [(i, "to ann.lee@mail.example.com, quixotry") for i in (1, 2)] + [(i, "now to write and again") for i in range(3, 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert python_workers(personal_data.redact(docs)) == 1 and python_workers(personal_data.find_personal_data(docs)) == 1


def test_personal_data_and_what_discloses_it(spark, empty):
    # Made-up addresses and numbers for the test.
    rows = [(1, "write to ann.lee@mail.example.com quixotry now"), (2, "to ann.lee@mail.example.com, quixotry again"), (3, "host 10.0.0.300 and 10.0.0.3 now"),
            (4, "card 4111 1111 1111 1111 or 4111 1111 1111 1112"), (5, "call +1 (555) 010-9999 now"), (6, None), (7, "")] + [(i, "now to write and again") for i in range(8, 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}
    assert found[1] == [("email", 9, 33), ("term", 34, 42)] and found[3] == [("ip", 20, 28)]
    assert found[4] == [("card", 5, 24)] and found[5] == [("phone", 5, 22)] and found[6] == found[7] == found[8] == []
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert clean[2] == "to <EMAIL>, <TERM> again" and clean[6] is None and clean[9] == "now to write and again"
    assert personal_data.find_personal_data(empty).count() == 0 and personal_data.redact(empty).columns == empty.columns


def test_disclosing_words_are_found_in_the_whole_text(spark):
    # Made-up letters and an invented address for the test.
    far = "and so on " * 30
    rows = [(i, f"Quixotry writes {far} to ann.lee@mail.example.com {far} yours quixotry") for i in (1, 2)] + [(i, f"to write {far} yours") for i in range(3, 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert clean[1] == clean[2] == f"<TERM> <TERM> {far} to <EMAIL> {far} yours <TERM>" and clean[3] == rows[2][1]


def test_dotted_number_of_thousands_of_digits(spark):
    text = f"see {'0' * 5000}7.1.2.3 and {'9' * 5000}.1.2.3"
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert [tuple(s) for s in found["spans"]] == [("ip", 4, 5011)]


def test_language_model_prefers_known_text(spark, docs, empty, texts):
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, docs).collect()}
    counts = Counter(w for t in texts.values() for w in [*re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split(), None])
    total = sum(counts.values())
    for i, r in rows.items():
        words = [*re.sub("[A-Z]", lambda m: m[0].lower(), texts[i] or "").encode().split(), None]
        want = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert r["base_score"] == pytest.approx(want) and (r["n_tokens"], r["train_tokens"]) == (len(words), total)
        assert r["score"] < 0
    odd = spark.createDataFrame([(1, texts[0]), (2, texts[0][::-1])], "doc_id bigint, text string")
    known, backwards = (r["score"] for r in language_model.score_texts(odd, docs).orderBy("doc_id").collect())
    assert known > backwards
    assert language_model.score_texts(odd, empty).where("score < 0").count() == 2 and language_model.score_texts(empty, docs).count() == 0


def test_language_model_scores_alike_at_every_size(docs, monkeypatch):
    score = lambda: {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, docs.where("doc_id % 3 > 0")).collect()}
    want = score()
    for most in (1 << 12, 1):
        monkeypatch.setattr(language_model, "MOST_GRAMS", most)
        assert score() == pytest.approx(want)
        monkeypatch.undo()


def test_classifier_on_held_out_rows(spark, docs):
    # Invented labels: texts in capitals are bad.
    rng = random.Random(5)
    made = [" ".join("".join(rng.choices("abcdef", k=4)) for _ in range(rng.randint(5, 60))) for _ in range(400)]
    rows = [(i, t.upper() if i % 4 == 0 else t, int(i % 4 > 0)) for i, t in enumerate(made)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = quality_model.train(table.drop("label"), table.where("doc_id < 300").select("doc_id", "label"))
    scored = quality_model.score_documents(table, model).where("doc_id >= 300").collect()
    assert all((r["score"] >= 0.3) == (r["label"] == 1) for r in scored)
    out = quality_model.score_documents(docs, model)
    assert out.count() == docs.count() and out.where("score between 0 and 1").count() == docs.count()
    nothing = quality_model.train(docs, spark.createDataFrame([], "doc_id bigint, label int"))
    assert nothing.score(np.zeros((1, len(quality_model.FEATURES))))[0] == pytest.approx(0.5)


@pytest.fixture(scope="module")
def plain_ids(texts):
    from tokenizers import Tokenizer

    def encode(name: str) -> dict[int, list[int]]:
        model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        return {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}

    return encode


def test_token_files_give_back_every_document(docs, empty, texts, plain_ids, scratch):
    want, path = plain_ids("word_bpe_49k.json"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(docs, f"{scratch}/a", path, 1).cache()
    start = 0
    for r in sorted(token_files.read_token_files(files).collect()):
        assert r["start"] == start and np.frombuffer(r["tokens"], "<u4").tolist() == want[r["doc_id"]]
        start += len(want[r["doc_id"]])
    assert start == sum(map(len, want.values()))
    odd = docs.limit(1).select(F.lit(None).cast("bigint").alias("doc_id"), "text")
    assert token_files.read_token_files(token_files.write_token_files(odd, f"{scratch}/c", path, 1).cache()).first()["doc_id"] is None
    some = token_files.read_token_files(files, wanted={3, 7}).collect()
    assert sorted(r["doc_id"] for r in some) == [3, 7]
    assert token_files.write_token_files(empty, f"{scratch}/b", path, 1).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_odd_words(name):
    from tokenizers import Tokenizer

    from tableferry.llm.word_tokens import WordCachedTokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["İ. AKTİ! İ", "end <|endoftext|> of text<|endoftext|>", "<|startoftext|>a b", "", "don't stop--now...", " lead", "ǅ! ŉ? ß."]
    plain = Tokenizer.from_file(path)
    assert [np.frombuffer(x, "<u4").tolist() for x in WordCachedTokenizer(path).ids(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_full_word_cache_keeps_the_first_words():
    from tableferry.llm.word_tokens import WordCachedTokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    small, large = WordCachedTokenizer(path, cached_words=2), WordCachedTokenizer(path)
    texts = ["one two three, four", "four three, two one\nfive"]
    assert small.ids(texts) == large.ids(texts) == small.ids(texts)
    assert list(small.cache) == ["\none", "two"]


def test_packing_loses_and_pads_nothing(docs, empty, plain_ids):
    want, path = plain_ids("byte_bpe_50k.json"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents, sequences = {}, {}
    for r in packing.pack_documents(docs, path, 1, capacity=64).collect():
        documents.setdefault(r["doc_id"], []).append((r["start"], np.frombuffer(r["tokens"], "<u4").tolist()))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert {i: sum((t for _, t in sorted(p)), []) for i, p in documents.items()} == want
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    assert packing.pack_documents(empty, path, 1).count() == 0


def test_long_texts_reach_workers_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    workspace.ready_workers(spark)
    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    found = [r["size"] for r in texts.mapInArrow(sizes, "size bigint").collect()]
    assert sum(found) >= 40 << 20 and max(found) <= 6 << 20
    with session.settings(spark, {workspace.BATCH_SETTING: "4m"}):
        workspace.ready_workers(spark)
        assert spark.conf.get(workspace.BATCH_SETTING) == "4m"
