"""Packing documents into fixed-length training sequences at even cost.

Attention makes long documents dearer than their token count, so sequences with
equally many tokens can differ in work.  Documents are dealt in descending cost,
each to the cheapest sequence that still has room; what does not fit goes on in
the next cheapest.  Packing works on one block of rows at a time, where the
rows already are: no text moves between tasks, and memory depends on the block
alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tableferry.llm.textscan import text_slices
from tableferry.llm.word_tokens import TEXT_CHARS, tokenizer

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"
#: Cost of n tokens read together: n + QUADRATIC * n * n, for a model about 1,000 wide.
QUADRATIC = 1 / 6144
BLOCK_BYTES = 1 << 24


def sequence_sizes(total: int, capacity: int) -> list[int]:
    """Full sequences, then the powers of two that hold the rest without padding."""
    rest = total % capacity
    return [capacity] * (total // capacity) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def deal(lengths: np.ndarray, capacity: int, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) for each piece.

    Every sequence ends exactly full: sizes add up to the documents' tokens.
    Stretches of a document as long as a sequence fill one by themselves.
    """
    pieces, rests, own = [], [], 0
    for doc, length in enumerate(lengths.tolist()):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((doc, start, capacity, own, 0))
            own += 1
        if length % capacity:
            rests.append((length % capacity, doc, length - length % capacity))
    rests.sort(key=lambda x: (-x[0], x[1]))  # cost rises with length
    sizes = sequence_sizes(sum(x[0] for x in rests), capacity)
    used = [0] * len(sizes)
    cheapest = [(0.0, k) for k in range(len(sizes))]
    for length, doc, start in rests:
        while length:
            cost, k = cheapest[0]
            part = min(length, sizes[k] - used[k])
            pieces.append((doc, start, part, own + k, used[k]))
            used[k] += part
            if used[k] == sizes[k]:
                heapq.heappop(cheapest)
            else:
                heapq.heapreplace(cheapest, (cost + part + quadratic * part * part, k))
            start, length = start + part, length - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048, quadratic: float = QUADRATIC) -> DataFrame:
    """Cut and place every document's tokens in sequences of ``capacity``.

    Returns one row for each piece: where it starts in its document, its
    sequence and offset there, and its ids (little-endian, 32 bits).  Every
    token lies in exactly one piece.  A sequence is full, or as long as a power
    of two, so nothing is padded.  A null or empty text is the end id alone; a
    repeated row is packed again; an empty table gives no rows.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizer(tokenizer_file), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows, _, _ in text_slices(batch, limit=BLOCK_BYTES):
                # As Python strings, texts take several times their bytes, so only a part of a block becomes strings at a time.
                parts = (part.column("text").to_pylist() for part, _, _ in text_slices(rows, limit=TEXT_CHARS))
                ids = [x + end for texts in parts for x in encoder.ids([t or "" for t in texts])]
                lengths = np.array([len(x) // 4 for x in ids])
                doc, start, length, seq, offset = map(np.array, zip(*deal(lengths, capacity, quadratic), strict=True))
                cut = [ids[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(lengths[doc]), pa.array(seq + sequence), pa.array(offset), pa.array(cut, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
                sequence += int(seq.max()) + 1
            pa.default_memory_pool().release_unused()  # the worker process stays for later tasks

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(packed, PIECES)
