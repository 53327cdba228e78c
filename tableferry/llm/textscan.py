"""Vectorised scans over Arrow text columns.

Words are runs of bytes other than the six ASCII white-space characters, the
same rule as ``bytes.split()``.  Hashes are 64 bits wide and depend only on a
word's bytes, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text scanned at a time: a scan holds dozens of times as much in arrays.
SLICE_BYTES = 1 << 20
SEGMENT_BYTES = 1 << 20
SPACES = b" \t\n\r\x0b\x0c"

IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACES)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LOWER_CODES = CODES.copy()
LOWER_CODES[65:91] = CODES[97:123]

BASE = 0x5851F42D4C957F2D
UNBASE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64; kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SEGMENT_BYTES), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each range, equal for equal contents."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(UNBASE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text.

    Yields the rows, the text bytes of all of them and the offsets of each row
    in these bytes.  A null text counts as empty; a text is never cut.
    """
    texts = pc.fill_null(batch.column(column), "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        stop = min(stop, len(texts))
        yield batch.slice(row, stop - row), data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run of bytes in ``letters``), and the range of words of each row."""
    n = len(data)
    inside = letters[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False, codes: np.ndarray = CODES) -> np.ndarray:
    """A hash for each word (or other span, in order); ``lower`` folds A-Z into a-z first."""
    codes, out, i = LOWER_CODES if lower else codes, np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SEGMENT_BYTES, "right")))
        low = starts[i]
        out[i:j] = range_hashes(codes[data[low : ends[j - 1]]], starts[i:j] - low, ends[i:j] - low)
        i = j
    return out


def row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each row's range."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The row of each item, from the rows' ranges."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def firsts(sorted_keys: np.ndarray) -> np.ndarray:
    """Marks each value's first place in a sorted array."""
    new = np.ones(len(sorted_keys), bool)
    new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return new


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with their summed counts."""
    order = np.argsort(keys)
    new = np.flatnonzero(firsts(keys[order]))
    return keys[order[new]], np.add.reduceat(counts[order], new) if len(new) else counts[:0]
