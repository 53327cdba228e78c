"""Suffixes of texts in runs that can be sorted together.

A suffix matters here only through its first ``depth`` bytes, its window.  The
leading digit of a window is the smallest hash among its strings of ``digit``
bytes, which equal windows share.  Neighbouring windows mostly have the same
smallest string in the same place, so they stay together as one run.
"""

from __future__ import annotations

import numpy as np

from tableferry.llm.textscan import BASE, CODES, UNBASE, mix, powers, word_hashes

U = np.uint64
OTHER_CODES = mix(CODES)


def slide(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def runs(data: np.ndarray, offsets: np.ndarray, depth: int, digit: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, leading digit and content hash of each run.

    Only windows that start at a place marked in ``wanted`` take part.  Runs
    never mix rows, and no two windows of one run are equal: equal windows hold
    their smallest string at the same distance, so it lies elsewhere.
    """
    n = len(data)
    lengths = np.maximum(np.diff(offsets) - depth + 1, 0)
    used = np.flatnonzero(lengths)
    row = np.repeat(used, lengths[used])
    window = np.arange(len(row)) + np.repeat(offsets[used] - (np.cumsum(lengths[used]) - lengths[used]), lengths[used])
    if wanted is not None:
        row, window = row[wanted[window]], window[wanted[window]]
    if not len(row):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(CODES[data] * powers(BASE, n), out=total[1:])
    strings = mix((total[digit:] - total[:-digit]) * powers(UNBASE, n)[: n - digit + 1])
    placed = strings & U(0xFFFFFFFF00000000) | np.arange(len(strings), dtype=np.uint64)
    at = (slide(placed, depth - digit + 1)[window] & U(0xFFFFFFFF)).astype(np.int64)  # leftmost smallest string
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0) | (np.diff(window, prepend=-2) != 1))
    start, count = window[new], np.diff(np.append(new, len(window)))
    return row[new], start - offsets[row[new]], count, strings[at[new]], word_hashes(data, start, start + count - 1 + depth, codes=OTHER_CODES)
