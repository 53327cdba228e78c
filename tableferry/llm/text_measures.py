"""Counts that describe a text's form: words, symbols, repetition, capitals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableferry.llm.textscan import firsts, mix, row_of, row_sums, text_slices, word_hashes, word_spans

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_chars", "n_capitals", "n_digits", "n_marks", "n_distinct_words", "n_stuttered")
ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_set(of: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(of)] = True
    return found


IS_SYMBOL, IS_DIGIT, IS_MARK = byte_set(SYMBOLS), byte_set(b"0123456789"), byte_set(b"!?")
IS_CAPITAL = byte_set(bytes(range(65, 91)))
#: Bytes that begin a character (not the later bytes of a longer one).
BEGINS = (np.arange(256) & 0xC0) != 0x80


def repeated_words(hashes: np.ndarray, bounds: np.ndarray, width: int = 3) -> np.ndarray:
    """Words of each row that lie in a window of ``width`` words found again in the same row."""
    row, n = row_of(bounds), len(hashes) - width + 1
    covered = np.zeros(len(hashes), bool)
    if n > 0:
        keys = row[:n].astype(np.uint64) * ODD
        for k in range(width):
            keys = mix(keys + hashes[k : k + n])
        at = np.flatnonzero(row[:n] == row[width - 1 :])
        at = at[np.argsort(keys[at])]
        new = firsts(keys[at])
        again = at[~(new & np.append(new[1:], True))]
        for k in range(width):
            covered[again + k] = True
    return row_sums(covered, bounds)


def distinct_in_rows(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of different values in each row's range."""
    row = row_of(bounds)
    keys = mix(hashes + row.astype(np.uint64) * ODD)
    order = np.argsort(keys)
    return np.bincount(row[order[firsts(keys[order])]], minlength=len(bounds) - 1)


def repeated_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each row, and how many of them equal an earlier one."""
    breaks = np.flatnonzero(data == 10)
    starts, ends = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([offsets[1:], breaks]))
    per_row = np.concatenate([[0], np.cumsum(row_sums(data == 10, offsets) + 1)])
    words = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data != 32) & ((data < 9) | (data > 13)), out=words[1:])
    used = words[ends] > words[starts]
    bounds = np.concatenate([[0], np.cumsum(used)])[per_row]
    lines = np.diff(bounds)
    return lines, lines - distinct_in_rows(word_hashes(data, starts[used], ends[used]), bounds)


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """All of ``MEASURES`` for each row of a slice."""
    starts, ends, bounds = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    begins = BEGINS[data]
    inside = begins & (data != 32) & ((data < 9) | (data > 13))
    lines, again = repeated_lines(data, offsets)
    capitals = IS_CAPITAL[data]
    capitals[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)  # À to Þ
    stuttered = np.zeros(len(hashes), bool)
    stuttered[1:] = hashes[1:] == hashes[:-1]
    stuttered[bounds[:-1][np.diff(bounds) > 0]] = False
    count = lambda flags: row_sums(flags, offsets)
    return dict(zip(MEASURES, (np.diff(bounds), count(inside), count(IS_SYMBOL[data]), again, repeated_words(hashes, bounds), lines, count(begins), count(capitals), count(IS_DIGIT[data]), count(IS_MARK[data]), distinct_in_rows(hashes, bounds), row_sums(stuttered, bounds)), strict=True))


def measure_texts(docs: DataFrame) -> DataFrame:
    """One row of measures for each row of (doc_id, text), without moving texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in measure(data, offsets).values())], names=["doc_id", *MEASURES])

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(scan, "doc_id bigint, " + ", ".join(f"{m} bigint" for m in MEASURES))
