"""A quality classifier that stays readable: additive lookup tables.

The score of a document is a sum of table entries, one for each feature's bin
and one for each chosen pair of features.  Tables are learned by cyclic
boosting: shallow trees are fitted to one feature at a time, in turn, on what
the others leave unexplained.  Scoring adds up looked-up bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tableferry.llm.text_measures import measure
from tableferry.llm.textscan import text_slices

FEATURES = ("log_words", "word_length", "symbols", "repeated_lines", "repeated_windows", "capitals", "digits", "marks", "distinct_words", "stuttered", "line_length")
#: Labelled documents to learn from, about; more change the tables very little.
TRAINING_ROWS = 20_000
PREVIEW = "features array<float>, label int"


def features(m: dict[str, np.ndarray]) -> np.ndarray:
    """Ratios that do not depend on a text's language or length, but for its first column."""
    words, chars, lines = np.maximum(m["n_words"], 1), np.maximum(m["word_chars"], 1), np.maximum(m["n_lines"], 1)
    return np.stack([np.log1p(m["n_words"]), m["word_chars"] / words, m["n_symbols"] / words, m["n_dup_lines"] / lines, m["n_repeat_words"] / words, m["n_capitals"] / chars, m["n_digits"] / chars, m["n_marks"] / words, m["n_distinct_words"] / words, m["n_stuttered"] / words, m["n_words"] / lines], axis=1).astype(np.float32)


def split_gain(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> float:
    return gradient.sum() ** 2 / (weight.sum() + smooth)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int, smooth: float = 5.0) -> np.ndarray:
    """Step for every bin from a tree over summed gradients; the bins may have one axis or two."""
    best, gain = None, split_gain(gradient, weight, smooth) + 1e-6
    for axis in range(gradient.ndim) if depth else ():
        other = tuple(a for a in range(gradient.ndim) if a != axis)
        g, w = np.cumsum(gradient.sum(axis=other))[:-1], np.cumsum(weight.sum(axis=other))[:-1]
        if len(g):
            both = g**2 / (w + smooth) + (gradient.sum() - g) ** 2 / (weight.sum() - w + smooth)
            if (top := both.max()) > gain:
                best, gain = (axis, int(both.argmax()) + 1), top
    if best is None:
        return np.full(gradient.shape, gradient.sum() / (weight.sum() + smooth))
    axis, cut = best
    halves = zip(np.split(gradient, [cut], axis), np.split(weight, [cut], axis), strict=True)
    return np.concatenate([shallow_tree(g, w, depth - 1, smooth) for g, w in halves], axis)


@dataclass
class AdditiveModel:
    """Bin edges, one table for each feature and pair, and a constant."""

    edges: list[np.ndarray]
    constant: float = 0.0
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        bins = self.bins(x)
        total = self.constant + sum((table[tuple(bins[list(of)])] for of, table in self.tables.items()), np.zeros(len(x)))
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 120, pairs: int = 6, rate: float = 0.15, depth: int = 2, bins: int = 32) -> AdditiveModel:
    """Learn the tables from features and 0/1 labels.

    After the single features, the pairs that explain most of the remaining
    error get tables of their own.  Without labels, or with one kind only, the
    model is the smoothed share of label 1.
    """
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for k in range(x.shape[1])]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    binned, size = model.bins(x), [len(e) + 1 for e in edges]
    total = np.full(len(y), model.constant)

    def summed(of: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = [size[k] for k in of]
        at = np.ravel_multi_index(tuple(binned[list(of)]), shape)
        p = 1 / (1 + np.exp(-total))
        return at, *(np.bincount(at, v, int(np.prod(shape))).reshape(shape) for v in (y - p, p * (1 - p)))

    def boost(terms: list[tuple[int, ...]]) -> None:
        for of in terms:
            model.tables[of] = np.zeros([size[k] for k in of])
        for _ in range(rounds):
            for of in terms:
                at, gradient, weight = summed(of)
                step = rate * shallow_tree(gradient, weight, depth)
                model.tables[of] += step
                total[:] += step.ravel()[at]

    boost([(k,) for k in range(x.shape[1])])

    def explained(of: tuple[int, int]) -> float:
        _, gradient, weight = summed(of)
        return float((shallow_tree(gradient, weight, 2) * gradient).sum())

    boost(sorted(combinations(range(x.shape[1]), 2), key=explained, reverse=True)[:pairs])
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on about ``rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds doc_id and ``label`` (0 or 1; null rows are left out).  The
    chosen labels have a fixed bound, so they travel to the documents and no
    text is moved; only their features reach the driver.
    """
    labels = labels.where("label is not null and doc_id is not null").select(F.col("doc_id").alias("labelled"), F.col("label").cast("int").alias("label"))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = F.broadcast(labels.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < int(share * 1_000_000)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_, data, offsets in text_slices(batch):
                yield pa.RecordBatch.from_arrays([pa.array(list(features(measure(data, offsets))), pa.list_(pa.float32())), slice_.column("label")], names=["features", "label"])

    seen = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled")).select("text", "label").mapInArrow(scan, PREVIEW).toPandas()
    x = np.stack(seen["features"].to_list()) if len(seen) else np.zeros((0, len(FEATURES)), np.float32)
    y = seen["label"].to_numpy(float)
    order = np.lexsort([*x.T, y])  # sums in one order, so that reruns agree to the last bit
    return fit(x[order], y[order])


def score_documents(docs: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """Add ``column`` (0 to 1, higher: better) to the documents, keeping every other column and row.

    A null or empty text is scored as a text without words.
    """
    plain = docs.drop(column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.score(features(measure(data, offsets))))], names=[*rows.schema.names, column])

    return plain.mapInArrow(scan, StructType([*plain.schema.fields, StructField(column, DoubleType())]))
