"""Toxic texts by a string kernel that sees through gaps and inserted characters.

Two words are alike as far as they share letter triples in the same order,
whether or not other letters stand between them; a triple counts less the wider
it is spread.  "idxiot" thus stays close to "idiot".  A support vector machine
with this kernel tells words of toxic texts from others.  It works on a few
landmark words (Nyström's method), so what it has learned folds into one weight
for each triple, and scoring a text is a sum of looked-up weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tableferry.llm.textscan import IS_WORD, firsts, mix, row_of, text_slices, word_hashes, word_spans

#: Letters that a triple may span, and the weight that it loses with each of them.
SPAN, DECAY = 8, 0.7
#: Longer words are read in overlapping pieces, so that an insult inside one stands out.
PIECE = 24
#: Labelled documents to learn from, about, and the most words that the machine sees and compares others with.
TRAINING_ROWS, TRAINING_WORDS, LANDMARKS = 20_000, 10_000, 384
#: How much more often a word must occur in toxic texts than in others to speak for toxicity.
ODDS = 2.0
#: Cost of all words on the wrong side of the margin, on either side.
COST = 1e5
#: Words of clean texts that score above this are shown to the machine a second time, as weak evidence.
DOUBTFUL, WEAK = -0.5, -0.002
#: The worst words of a text, which decide about it.
WORST = 3
#: Keeps the regression's weights finite.
DAMPING = 0.1

#: Bytes of text scored at a time; their triples take many times that.
SLICE = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)
#: 0 divides words, 1 to 26 are a to z, and 27 to 90 the last bytes of longer characters. Other bytes are skipped.
LETTERS = 91
CODES = np.zeros(256, np.uint8)
CODES[65:91] = CODES[97:123] = np.arange(1, 27)
CODES[128:192] = np.arange(27, LETTERS)
TRIPLES = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def word_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words with a 0 before, between and after them, the places of these zeros, and each word's row.

    Only letters count, in lower case.  Single letters in a row are one word.
    Words of more than ``PIECE`` letters become pieces that overlap by half.
    """
    codes = CODES[data]
    after = np.zeros(len(data), bool)
    after[1:] = data[:-1] == 0xC3
    codes[after & (data >= 0x80) & (data <= 0x9E)] += 32  # À to Þ
    starts, _, bounds = word_spans(data, offsets)
    count = np.add.reduceat(codes > 0, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    row, count = row_of(bounds)[count > 0], count[count > 0]
    single = count == 1
    new = np.ones(len(count), bool)
    new[1:] = ~(single[1:] & single[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    row, count = row[at], np.add.reduceat(count, at) if len(at) else count
    first = np.cumsum(count) - count
    pieces = np.maximum(1, -(-count // (PIECE // 2)) - 1)
    of = np.repeat(np.arange(len(count)), pieces)
    skip = (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * (PIECE // 2)
    size = np.minimum(PIECE, count[of] - skip)
    breaks = np.concatenate([[0], np.cumsum(size + 1)])
    letters = np.zeros(breaks[-1] + 1, np.int32)
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    letters[np.repeat(breaks[:-1] + 1, size) + within] = codes[codes > 0][np.repeat(first[of] + skip, size) + within]
    return letters, breaks, row[of]


def kernel_sums(letters: np.ndarray, breaks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each word's triples, as if the word had length one."""
    if len(breaks) < 2:
        return np.zeros(0)
    size = np.diff(breaks)
    room = np.repeat(breaks[1:], size) - np.arange(breaks[-1])
    total, norm = np.zeros(breaks[-1], np.float32), np.zeros(len(size))
    for b in range(2, SPAN):
        at = np.flatnonzero(room >= b)
        ends, found = letters[at] * LETTERS**2 + letters[at + b], np.zeros(len(at), np.float32)
        for a in range(1, b):
            found += weights[ends + letters[at + a] * LETTERS]
        total[at] += DECAY ** (b + 1) * found
        norm += (b - 1) * DECAY ** (2 * b + 2) * np.maximum(size + 1 - b, 0)
    return np.add.reduceat(total, breaks[:-1]) / np.sqrt(norm)


def triple_shares(word: np.ndarray) -> np.ndarray:
    """A weight for each triple, with which another word's sum is its kernel with ``word`` (letters after a 0)."""
    table, word = np.zeros(LETTERS**3, np.float32), np.append(word, 0)
    norm = sum(DECAY ** (2 * b + 2) * max(len(word) - b, 0) for _, b in TRIPLES)
    for a, b in TRIPLES:
        if len(word) > b:
            np.add.at(table, word[:-b] * LETTERS**2 + word[a : len(word) - b + a] * LETTERS + word[b:], np.float32(DECAY ** (b + 1)))
    return table / np.float32(np.sqrt(norm))


def descend(loss: Callable[[np.ndarray], float], step: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Minimise a convex ``loss`` by Newton steps, each halved until it helps."""
    w = np.zeros(size)
    for _ in range(60):
        move = step(w)
        while loss(w + move) > loss(w) and np.abs(move).max() > 1e-9:
            move = move / 2
        w = w + move
        if np.abs(move).max() < 1e-9:
            break
    return w


def margin_weights(x: np.ndarray, sign: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss."""

    def step(w: np.ndarray) -> np.ndarray:
        inside = sign * (x @ w) < 1
        held = x[inside] * cost[inside, None]
        return np.linalg.solve(held.T @ x[inside] + np.eye(len(w)), held.T @ sign[inside]) - w

    return descend(lambda w: w @ w + (cost * np.maximum(0, 1 - sign * (x @ w)) ** 2).sum(), step, x.shape[1])


@dataclass
class KernelModel:
    """A weight for each triple of letters, a constant, and what the worst words of a text say about it."""

    weights: np.ndarray
    constant: float
    calibration: np.ndarray

    def worst_words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The highest scores among each row's words, cut to -1 ... 1; missing ones count as -1."""
        letters, breaks, row = word_pieces(data, offsets)
        score = np.clip(kernel_sums(letters, breaks, self.weights) + self.constant, -1, 1)
        found = np.full((len(offsets) - 1, WORST), -1.0)
        order = np.lexsort([-score, row])
        rank = np.arange(len(row)) - np.searchsorted(row[order], row[order], "left")
        top = rank < WORST
        found[row[order][top], rank[top]] = score[order][top]
        return found

    def score(self, worst: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return 1 / (1 + np.exp(-(worst @ self.calibration[1:] + self.calibration[0])))


def chosen_labels(labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` labelled ids, chosen by a hash; null labels and ids are left out."""
    labels = labels.where("label is not null and doc_id is not null").select(F.col("doc_id").alias("labelled"), F.col("label").cast("int").alias("label"))
    share = min(1.0, rows / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < int(share * 1_000_000))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, letters, toxic, other): in how many texts of either label each word occurs, summed for each block of rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                letters, breaks, row = word_pieces(data, offsets)
                words = word_hashes(letters.astype(np.uint8), breaks[:-1], breaks[1:])
                order = np.argsort(mix(words + row.astype(np.uint64) * ODD), kind="stable")
                once = order[firsts(mix(words + row.astype(np.uint64) * ODD)[order])]
                once = once[np.argsort(words[once], kind="stable")]
                at = np.flatnonzero(firsts(words[once]))
                toxic = rows.column("label").to_numpy()[row[once]] == 1
                counts = [np.add.reduceat(x, at, dtype=np.int64) if len(at) else np.zeros(0, np.int64) for x in (toxic, ~toxic)]
                spelled = [letters[breaks[k] : breaks[k + 1]].astype(np.uint8).tobytes() for k in once[at]]
                yield pa.RecordBatch.from_arrays([pa.array(words[once[at]].view(np.int64)), pa.array(spelled, pa.binary()), *map(pa.array, counts)], names=["word", "letters", "toxic", "other"])

    return texts.mapInArrow(scan, "word bigint, letters binary, toxic bigint, other bigint")


def learn_words(words: list[np.ndarray], evidence: np.ndarray) -> tuple[np.ndarray, float]:
    """Triple weights and constant of the machine, from words and how strongly each speaks for (or, below 0, against) toxicity.

    Landmarks are taken one by one, each the most telling word that those before
    it describe least (a pivoted Cholesky decomposition of the kernel).
    """
    breaks = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
    letters = np.concatenate([*words, [0]]).astype(np.int32)
    telling, left = np.sqrt(np.abs(evidence)), np.ones(len(words))
    x, landmarks = np.zeros((len(words), 0)), []
    while len(landmarks) < LANDMARKS and (telling * left).max() > 0:
        k = int(np.argmax(telling * left))
        rest = kernel_sums(letters, breaks, triple_shares(words[k])) - x @ x[k]
        left[k] = 0
        if rest[k] > 1e-3:
            landmarks.append(k)
            x = np.column_stack([x, rest / np.sqrt(rest[k])])
            left = np.where(left > 0, np.maximum(left - x[:, -1] ** 2, 1e-6), 0)
    cost = telling.copy()
    for side in (evidence > 0, evidence < 0):
        cost[side] *= COST / cost[side].sum() if side.any() else 0
    w = margin_weights(np.column_stack([x, np.ones(len(words))]), np.sign(evidence), cost)
    weights = np.zeros(LETTERS**3, np.float32)
    for k, share in zip(landmarks, np.linalg.solve(x[landmarks].T, w[:-1]), strict=True):
        weights += np.float32(share) * triple_shares(words[k])
    return weights, float(w[-1])


def calibrate(worst: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Constant and weights of a logistic regression; slight damping keeps them finite."""
    x, sign = np.column_stack([np.ones(len(worst)), worst]), np.where(label > 0, 1.0, -1.0)

    def step(w: np.ndarray) -> np.ndarray:
        p = 1 / (1 + np.exp(-(x @ w)))
        return np.linalg.solve((x.T * (p * (1 - p))) @ x + DAMPING * np.eye(len(w)), x.T @ (label - p) - DAMPING * w)

    return descend(lambda w: np.logaddexp(0, -sign * (x @ w)).sum() + DAMPING * w @ w / 2, step, x.shape[1])


def clear_evidence(toxic: int, other: int) -> Column:
    """How far a word's share of the toxic texts exceeds ``ODDS`` times that of the others, or falls short of it.

    Two standard deviations are left out on both sides, so a word that may owe
    its counts to chance gives 0.
    """
    least = lambda n: F.greatest(F.lit(0), F.col(n) - 2 * F.sqrt(n))
    most = lambda n: F.col(n) + 2 * F.sqrt(n) + 1
    speaks_for = least("toxic") / toxic - ODDS * most("other") / other
    speaks_against = ODDS * least("other") / other - most("toxic") / toxic
    return F.greatest(F.lit(0), speaks_for) - F.greatest(F.lit(0), speaks_against)


def doubtful_words(texts: DataFrame, model: KernelModel) -> DataFrame:
    """(letters, score): words that the model finds too close to toxic ones."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch, limit=SLICE):
                letters, breaks, _ = word_pieces(data, offsets)
                score = kernel_sums(letters, breaks, model.weights) + model.constant
                found = {letters[breaks[k] : breaks[k + 1]].astype(np.uint8).tobytes(): score[k] for k in np.flatnonzero(score > DOUBTFUL)}
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.float64())], names=["letters", "score"])

    return texts.mapInArrow(scan, "letters binary, score double").groupBy("letters").agg(F.max("score").alias("score"))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> KernelModel:
    """Learn from about ``rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds doc_id and ``label`` (0 or 1).  The driver gets at most
    twice ``TRAINING_WORDS`` words and the worst words' scores of each of these
    documents, never their texts.  Without labels of both kinds, every text
    scores the smoothed share of label 1.
    """
    chosen = F.broadcast(chosen_labels(labels, rows))
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled")).select("text", "label")
    sizes = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, other = sizes.get(1, 0), sum(n for label, n in sizes.items() if label != 1)
    model = KernelModel(np.zeros(LETTERS**3, np.float32), 0.0, np.array([np.log((toxic + 1) / (other + 1)), *[0.0] * WORST]))
    if not toxic or not other:
        return model
    counted = count_words(texts).groupBy("word").agg(F.min("letters").alias("letters"), F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    telling = counted.select("letters", clear_evidence(toxic, other).alias("evidence")).where("evidence != 0")
    known = {r["letters"]: r["evidence"] for r in telling.orderBy(F.abs("evidence").desc(), "letters").limit(TRAINING_WORDS).collect()}
    if any(e > 0 for e in known.values()):
        spelled = lambda words: [np.frombuffer(w, np.uint8).astype(np.int64) for w in words]
        model.weights, model.constant = learn_words(spelled(known), np.array(list(known.values())))
        doubtful = doubtful_words(texts.where("label != 1"), model).orderBy(F.desc("score"), "letters").limit(TRAINING_WORDS)
        known = {r["letters"]: WEAK for r in doubtful.collect()} | known
        model.weights, model.constant = learn_words(spelled(known), np.array(list(known.values())))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_, data, offsets in text_slices(batch, limit=SLICE):
                yield pa.RecordBatch.from_arrays([pa.array(list(model.worst_words(data, offsets)), pa.list_(pa.float64())), slice_.column("label")], names=["worst", "label"])

    seen = texts.mapInArrow(scan, "worst array<double>, label int").toPandas()
    worst, label = np.stack(seen["worst"].to_list()), seen["label"].to_numpy(float)
    order = np.lexsort([*worst.T, label])  # sums in one order, so that reruns agree to the last bit
    model.calibration = calibrate(worst[order], label[order])
    return model


def score_documents(docs: DataFrame, model: KernelModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to the documents, keeping every other column and row.

    Whole texts are read.  A null or empty text is scored as one without words.
    """
    plain = docs.drop("score")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, limit=SLICE):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.score(model.worst_words(data, offsets)))], names=[*rows.schema.names, "score"])

    return plain.mapInArrow(scan, StructType([*plain.schema.fields, StructField("score", DoubleType())]))
