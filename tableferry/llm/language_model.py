"""Scoring texts with language models learned from the corpus.

The main model predicts each byte from the few before it (``byte_contexts``).
Beside it stands a plain word model, which shows what contexts add.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.byte_contexts import TAIL, ContextModel, Table, grams_of
from tableferry.llm.textscan import row_of, summed, text_slices, word_hashes, word_spans
from tableferry.llm.workspace import written

ORDER = 5
#: Contexts with a byte that are looked up where the texts are, about half a GB in each Python worker; the others are joined.
MOST_GRAMS = 1 << 23
#: Words with at least this share of all tokens, so a million at most, are looked up where the texts are.
FREQUENT = 1 / (1 << 20)
END_WORD = np.uint64(0x2545F4914F6CDD1D)
WORDS, GRAMS = 0, 1
SMOOTHING = 0.1


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's words and its end token, with the rows' ranges."""
    starts, ends, bounds = word_spans(data, offsets)
    return np.insert(word_hashes(data, starts, ends, lower=True), bounds[1:], END_WORD), bounds + np.arange(len(bounds))


def count_corpus(docs: DataFrame, order: int) -> DataFrame:
    """(kind, key, n): how often each word and each byte with its context occurs in ``docs``.

    Counts are summed over a block of rows before they are shuffled, so the most
    frequent word costs one row for each block.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {WORDS: [], GRAMS: []}
            for _, data, offsets in text_slices(batch):
                for kind, keys in ((WORDS, tokens_of(data, offsets)[0]), (GRAMS, grams_of(data, offsets, order))):
                    found[kind].append(np.unique(keys, return_counts=True))
            for kind, parts in found.items():
                if parts:
                    keys, n = summed(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], names=["kind", "key", "n"])

    rows = docs.select("text").mapInArrow(scan, "kind int, key bigint, n bigint")
    return written(rows.groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus-counts")


def tail_of(gram: str) -> Column:
    """The last bytes of a gram's context."""
    return F.shiftrightunsigned(gram, 8).bitwiseAND(F.lit((1 << 8 * TAIL) - 1))


def arrays(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.select("key", "n").toArrow()
    return table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy()


def context_model(grams: DataFrame, order: int) -> tuple[ContextModel, tuple[np.ndarray, np.ndarray] | None]:
    """The byte model of the most frequent tails, as many as fit ``MOST_GRAMS``, and all short grams if some do not."""
    if order < TAIL or grams.count() <= MOST_GRAMS:
        return ContextModel(*arrays(grams), order), None
    short = arrays(grams.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * TAIL) - 1)).alias("key")).agg(F.sum("n").alias("n")))
    tails = written(grams.groupBy(tail_of("key").alias("tail")).agg(F.sum("n").alias("times"), F.count("*").alias("size")), "context-tails")
    found = tails.select("times", "size").toArrow()
    times, size = (found.column(c).to_numpy() for c in ("times", "size"))
    falling = np.argsort(-times)
    beyond = times[falling][np.cumsum(size[falling]) > MOST_GRAMS]
    held = grams.join(tails.where(F.col("times") > int(beyond[0])), tail_of("key") == F.col("tail"), "left_semi")
    return ContextModel(*arrays(held), order, short), short


def costs_by_tail(wanted: DataFrame, grams: DataFrame, order: int, short: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(key, cost) for each distinct gram of ``wanted``, from models of a part of all tails each."""
    shared = grams.sparkSession.sparkContext.broadcast(short)
    parts = 1 + 32 * grams.count() // MOST_GRAMS
    by_part = lambda df: df.withColumn("part", F.pmod(F.xxhash64(tail_of("key")), F.lit(parts))).groupBy("part")

    def look_up(known: pa.Table, asked: pa.Table) -> pa.Table:
        keys = asked.column("key").to_numpy()
        if not len(keys):
            return pa.table({"key": pa.array([], pa.int64()), "cost": pa.array([], pa.float64())})
        model = ContextModel(known.column("key").to_numpy().view(np.uint64), known.column("n").to_numpy(), order, shared.value)
        return pa.table({"key": keys, "cost": model.costs(keys.view(np.uint64))})

    return by_part(grams).cogroup(by_part(wanted.select("key").distinct())).applyInArrow(look_up, "key bigint, cost double")


def score_texts(docs: DataFrame, training: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every document of ``docs`` with models learned from all of ``training``.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score).  Scores
    are log10 probabilities of the whole text and its end: ``score`` by bytes,
    ``base_score`` by words with additive smoothing.  A null or empty text is its
    end alone.  Without training rows, bytes are equally likely.  Repeated rows
    are scored alike, each by itself.
    """
    counts = count_corpus(training, order)
    words = counts.where(F.col("kind") == WORDS).select("key", "n")
    total, distinct = (x or 0 for x in words.agg(F.sum("n"), F.count("*")).first())
    frequent = words.where(F.col("n") >= FREQUENT * total).toArrow()
    context = docs.sparkSession.sparkContext
    grams = counts.where(F.col("kind") == GRAMS).select("key", "n")
    near, short = context_model(grams, order)
    model = context.broadcast((near, Table(frequent.column("key").to_numpy().view(np.uint64)), frequent.column("n").to_numpy()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, table, known = model.value
        cost, row = np.log10(known + SMOOTHING), TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                tokens, bounds = tokens_of(data, offsets)
                at, of, n = table.find(tokens), row_of(bounds), len(bounds) - 1
                hit = at >= 0
                rest = np.concatenate([[0], np.cumsum(np.bincount(of[~hit], minlength=n))]).astype(np.int32)
                keys = grams_of(data, offsets, contexts.order)
                here, ends = contexts.covers(keys), offsets + np.arange(n + 1)
                byte_costs = np.zeros(len(keys))
                byte_costs[here] = contexts.costs(keys[here])
                far = np.concatenate([[0], np.cumsum(~here)])[ends].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), rows.column("doc_id"), pa.array(np.diff(bounds)),
                    pa.array(np.bincount(of[hit], minlength=n)), pa.array(np.bincount(of[hit], cost[at[hit]], n).astype(float)),
                    pa.ListArray.from_arrays(rest, tokens[~hit].view(np.int64)),
                    pa.ListArray.from_arrays(far, keys[~here].view(np.int64)),
                    pa.array(np.add.reduceat(byte_costs, ends[:-1]))], names=["row", "doc_id", "n_tokens", "n_known", "cost", "rare", "far", "score"])
                row += n

    scored = written(docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(scan, "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, cost double, rare array<bigint>, far array<bigint>, score double"), "scored-texts")
    # Each remaining word makes up less than a millionth of all tokens, so none is a hot key here.
    rare = scored.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    n = F.coalesce("n", F.lit(0))
    rare = rare.join(words, "key", "left").groupBy("row").agg(F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_known"), F.sum(F.col("times") * F.log10(n + SMOOTHING)).alias("rare_cost"))
    if short is not None:
        far = scored.select("row", F.explode("far").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
        far = far.join(written(costs_by_tail(far, grams, order, short), "gram-costs"), "key").groupBy("row").agg(F.sum(F.col("times") * F.col("cost")).alias("far_cost"))
        scored = scored.join(far, "row", "left").withColumn("score", F.col("score") + F.coalesce("far_cost", F.lit(0.0))).drop("far_cost")
    share = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return (scored.drop("rare", "far").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
                    (F.col("cost") + F.coalesce("rare_cost", F.lit(0.0)) - F.col("n_tokens") * share).alias("base_score"), "score"))
