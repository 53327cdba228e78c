"""Removing long strings that occur earlier in the corpus.

Suffixes are grouped in passes, no deeper than the length that counts as a
repeat.  A pass looks at a longer part of their beginning than the one before
and deals them out by the smallest hash of any string of fixed length in it, so
that neighbouring suffixes mostly stay together.  Suffixes alone in their group are unique and leave;
whole runs of suffixes with equal contents are decided at once; only groups
with different contents go on to the next pass.  In the last pass the digit is
the full length, and equal groups are exactly the repeated strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.byte_runs import runs
from tableferry.llm.textscan import firsts, mix, text_slices
from tableferry.llm.workspace import written
from tableferry.operators.ordering import with_positions

DEPTH = 100
#: Leading digits of the passes, in bytes; the last is the whole depth.
DIGITS = (24, 84, 100)
SLICE = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)
NO_ID = -(1 << 63)
#: What a dealt row asks for: to be compared, to be removed, or to go to the next pass.
COMPARE, REMOVE, DEEPER = 0, 1, 2
DEALT = "digit bigint, content bigint, doc bigint, start int, count int, ask int"
SPANS = "array<struct<start: int, end: int>>"
SETTLED = f"doc bigint, text string, spans {SPANS}, deeper {SPANS}, n_bytes bigint, n_removed bigint, kept_sha256 string"


def marks(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which places lie in any of the spans."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps)[:-1] > 0


def spans_in(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of marked places."""
    steps = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def joined_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge touching and overlapping spans of each document."""
    order = np.lexsort([start, doc])
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    part = np.cumsum(firsts(doc)) - 1
    reach = np.maximum.accumulate(end + part * (1 << 32)) - part * (1 << 32)
    new = firsts(doc)
    new[1:] |= start[1:] > reach[:-1]
    at = np.flatnonzero(new)
    return doc[at], start[at], np.maximum.reduceat(end, at)


def settle_block(doc: np.ndarray, start: np.ndarray, count: np.ndarray, digit: np.ndarray, content: np.ndarray, depth: int) -> Iterator[tuple]:
    """Decide what can be decided among the runs of one block of rows.

    Later copies are removed here.  Of the runs that share a digit, two with
    different contents are enough to tell other blocks that the group is mixed;
    the others go on by themselves.  So a very common string costs every block
    two rows at most.
    """
    order = np.lexsort([start, doc])
    doc, start, count, digit, content = (x[order] for x in (doc, start, count, digit, content))
    order = np.argsort(mix(digit + content * ODD), kind="stable")
    new = firsts(mix(digit + content * ODD)[order])
    lead = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    again = order[(doc[lead] != doc[order]) | (start[lead] != start[order])]
    yield *joined_spans(doc[again], start[again], start[again] + count[again] - 1 + depth), REMOVE
    first = order[new]
    first = first[np.lexsort([content[first], digit[first]])]
    new = firsts(digit[first])
    outer = new | np.append(new[1:], True)
    inner = first[~outer]
    yield *joined_spans(doc[inner], start[inner], start[inner] + count[inner]), DEEPER
    first = first[outer]
    yield doc[first], start[first], start[first] + count[first], COMPARE, digit[first], content[first]


def deal(texts: DataFrame, digit: int, depth: int) -> DataFrame:
    """Runs of suffixes with their digit and content, from (doc, text, deeper); a null ``deeper`` means all."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for rows, data, offsets in text_slices(batch, limit=SLICE):
                ids, wanted, deeper = rows.column("doc").to_numpy(), None, rows.column("deeper")
                if deeper.null_count < len(deeper):
                    base = np.repeat(offsets[:-1], pc.fill_null(pc.list_value_length(deeper), 0).to_numpy(zero_copy_only=False))
                    spans = deeper.flatten()
                    wanted = marks(len(data), base + spans.field("start").to_numpy(), base + spans.field("end").to_numpy())
                row, *rest = runs(data, offsets, depth, digit, wanted)
                found.append((ids[row], *rest))
            if not found:
                continue
            for doc, start, end, ask, *keys in settle_block(*(np.concatenate(x) for x in zip(*found, strict=True)), depth):
                spread = mix(doc.astype(np.uint64) * ODD + start.astype(np.uint64))
                keys = [k.view(np.int64) for k in keys or (spread, spread)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, keys), pa.array(doc), pa.array(start.astype(np.int32)), pa.array((end - start).astype(np.int32)), pa.array(np.full(len(doc), ask, np.int32))], names=["digit", "content", "doc", "start", "count", "ask"])

    return texts.select("doc", "text", "deeper").mapInArrow(scan, DEALT)


def decide(dealt: DataFrame, depth: int) -> DataFrame:
    """(doc, remove, deeper): spans to take out, and windows that the next pass looks at."""
    group = Window.partitionBy("digit")
    copy = F.rank().over(Window.partitionBy("digit", "content").orderBy("doc", "start"))
    ranked = dealt.withColumn("copy", copy).withColumn("mixed", F.min("content").over(group) != F.max("content").over(group))
    compare = F.col("ask") == COMPARE
    ask = F.when(~compare, F.col("ask")).when(F.col("copy") > 1, REMOVE).when(F.col("mixed"), DEEPER)
    end = F.col("start") + F.col("count") + F.when(compare & (F.col("copy") > 1), depth - 1).otherwise(0)
    spans = ranked.select("doc", ask.alias("ask"), F.struct("start", end.alias("end")).alias("span")).where("ask is not null")
    of = lambda kind: F.collect_list(F.when(F.col("ask") == kind, F.col("span")))
    return spans.groupBy("doc").agg(of(REMOVE).alias("remove"), of(DEEPER).alias("more"))


def settle(texts: DataFrame, decided: DataFrame) -> DataFrame:
    """Add a pass's decisions to the texts.  Where none is left open, the text gives way to its digest."""
    span_list = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("text", "spans", "deeper", "n_bytes", "n_removed", "kept_sha256")}
            for row in batch.drop_columns(["doc"]).to_pylist():
                data = (row["text"] or "").encode()
                spans = [(s["start"], s["end"]) for name in ("spans", "remove") for s in row[name] or ()]
                gone = marks(len(data), *np.array(spans, np.int64).reshape(-1, 2).T)
                starts, ends = spans_in(gone)
                open_ = bool(row["more"])
                digest = None if open_ else hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()
                values = (row["text"] if open_ else None, [{"start": s, "end": e} for s, e in zip(starts.tolist(), ends.tolist(), strict=True)], row["more"] if open_ else None, len(data), int(gone.sum()), digest)
                for name, value in zip(out, values, strict=True):
                    out[name].append(value)
            kinds = (pa.string(), span_list, span_list, pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(v, k) for v, k in zip(out.values(), kinds, strict=True))], names=["doc", *out])

    return texts.select("doc", "text", "spans").join(decided, "doc", "left").mapInArrow(merge, SETTLED)


def numbered(texts: DataFrame) -> DataFrame:
    """Different texts that share an id become documents of their own, in the order of id and text.

    Adds ``id``, the id given, and ``rows``, how many rows hold that id and text.
    """
    counted = texts.groupBy("doc", "text").agg(F.count("*").alias("rows"))
    return with_positions(counted, ["doc", "text"]).withColumnsRenamed({"doc": "id", "pos": "doc"})


def find_repeats(docs: DataFrame, depth: int = DEPTH, digits: tuple[int, ...] = DIGITS) -> DataFrame:
    """(doc_id, spans, n_bytes, n_removed, kept_sha256) for every document.

    ``spans`` are the longest runs of UTF-8 bytes covered by strings of ``depth``
    bytes that also start earlier: in a document with a smaller id, or earlier in
    the same one, overlapping or not.  Strings never cross documents and are
    judged on the input, not on what is left.  ``kept_sha256`` is that of the
    remaining bytes.  A null text is empty.  A null id comes before all others.
    Repeated rows with one id are one document, not copies of each other; different
    texts with one id are documents of their own, in the order of the texts.
    """
    if digits[-1] != depth:
        raise ValueError("the last digit is the whole depth")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    content = F.xxhash64("text")
    if not texts.groupBy("doc").agg((F.min(content) != F.max(content)).alias("unlike")).where("unlike").isEmpty():
        own = written(numbered(texts), "numbered-texts")
        found = repeats_by_document(own.select("doc", "text"), depth, digits)
        rows = own.select("doc", "id", F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))))
        found = found.join(rows, "doc").drop("doc", "col").withColumnRenamed("id", "doc")
    else:
        found = repeats_by_document(texts, depth, digits)
    return found.select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "spans", "n_bytes", "n_removed", "kept_sha256")


def repeats_by_document(texts: DataFrame, depth: int, digits: tuple[int, ...]) -> DataFrame:
    """The passes over (doc, text), where a ``doc`` has one text."""
    texts = texts.select("doc", "text", F.lit(None).cast(SPANS).alias("spans"), F.lit(None).cast(SPANS).alias("deeper"))
    done = []
    for digit in digits:
        settled = written(settle(texts, written(decide(deal(texts, digit, depth), depth), "repeats")), "settled-texts")
        done.append(settled.where("text is null"))
        texts = settled.where("text is not null")
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found


def cut(text: str | None, spans: list) -> bytes:
    """What is left of a text without its repeated spans."""
    data, done, kept = (text or "").encode(), 0, []
    for start, end in spans:
        kept.append(data[done:start])
        done = end
    return b"".join([*kept, data[done:]])
