"""Periodic stretches of words, found with a dictionary of basic factors.

The factors of a text are its stretches of 1, 2, 4, 8 ... words.  Each place
gets a name for its factor of every such length, equal for equal factors; a
name is made from the names of the factor's two halves.  In a stretch that
repeats every q words, a factor comes back after q words.  So the places where
a factor of L words recurs within twice that length form progressions whose
steps are the only periods from L to 2L worth a look.  Each proposal is then
extended both ways, and equal results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableferry.llm.textscan import firsts, mix, row_of, text_slices, word_hashes, word_spans

ODD = np.uint64(0x9E3779B97F4A7C15)
#: Shortest stretch, in words, that counts as a run.
SHORTEST = 12
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def names_of(keys: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A name for each of ``size`` places, and the places whose key occurs again, ordered by name and place.

    Places that are not listed, or whose key is unique, get a negative name of their own.
    """
    names = -1 - np.arange(size, dtype=np.int32)
    order = np.argsort(keys, kind="stable")
    new = firsts(keys[order])
    again = ~(new & np.append(new[1:], True))
    names[places[order[again]]] = np.cumsum(new)[again]
    return names, places[order[again]]


def proposals(names: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods (``length`` to twice that) at which a factor comes back.

    Occurrences at most half a factor apart overlap in a progression with one
    step.  Every distance between members of two progressions is one from a
    member of the first to the start of the second, or from the start of the
    first to a member of the second.  As progressions lie more than half a
    factor apart, the third one after a place is the last within reach.
    """
    near = np.zeros(len(places), bool)
    near[1:] = (names[places[1:]] == names[places[:-1]]) & (2 * (places[1:] - places[:-1]) <= length)
    starts, of, found = places[~near], np.cumsum(~near) - 1, []
    for skip in (1, 2, 3):
        after, before = starts[np.minimum(of + skip, len(starts) - 1)], starts[np.maximum(of - skip, 0)]
        at, back = np.concatenate([places, before]), np.concatenate([after, places])
        step = back - at
        fits = np.flatnonzero((step >= length) & (step < 2 * length))
        fits = fits[names[at[fits]] == names[back[fits]]]
        found.append((at[fits], step[fits]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def periodic_runs(words: np.ndarray, bounds: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run; ``words`` holds numbers equal for equal words, ``bounds`` the rows."""
    size = len(words)
    length, levels, at, period = 1, [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    names, places = names_of(mix(words + row_of(bounds).astype(np.uint64) * ODD), np.arange(size), size)
    while len(places):
        levels.append(names)
        new_at, new_period = proposals(names, places, length)
        at, period = np.append(at, new_at), np.append(period, new_period)
        halves = np.sort(places[places < size - length])
        halves = halves[names[halves + length] >= 0]
        # A name belongs to one row, so a factor never crosses into the next row: its second half would have another row's name.
        halves = halves[np.searchsorted(bounds, halves, "right") == np.searchsorted(bounds, halves + length, "right")]
        names, places = names_of(names[halves].astype(np.int64) << 32 | names[halves + length], halves, size)
        length *= 2
    # Neighbouring places with one period extend to the same run.
    order = np.lexsort([at, period])
    at, period = at[order], period[order]
    apart = np.ones(len(at), bool)
    apart[1:] = (np.diff(at) > 1) | (np.diff(period) != 0)
    at, period = at[apart], period[apart]
    start, end = at.copy(), at + period
    for k in range(len(levels) - 1, -1, -1):
        step, names = 1 << k, levels[k]
        fits = np.flatnonzero(end + step <= size)
        fits = fits[names[end[fits]] == names[end[fits] - period[fits]]]
        end[fits] += step
        fits = np.flatnonzero(start >= step)
        fits = fits[names[start[fits] - step] == names[start[fits] - step + period[fits]]]
        start[fits] -= step
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    keep = np.ones(len(start), bool)
    keep[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    keep &= end - start >= np.maximum(shortest, 2 * period)
    return start[keep], end[keep], period[keep]


def find_word_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every document.

    A run is a longest stretch of words in which words ``period`` apart are the
    same, for its smallest such period, of at least two periods and ``shortest``
    words.  ``runs`` lists (start, length, period) in words, by start and then
    by period.  ``collapsed`` is the text with one space between its words and
    only the first period of each run.  A null or empty text has no words, no
    runs and an empty ``collapsed``.  Repeated rows and null ids are rows like
    any other.  A text is never cut: a worker needs about 150 bytes for each of
    its words, and 4 more for each doubling of its longest repeated stretch.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                starts, ends, bounds = word_spans(data, offsets)
                start, end, period = periodic_runs(word_hashes(data, starts, ends), bounds, shortest)
                order = np.lexsort([period, start])
                start, end, period = start[order], end[order], period[order]
                row = np.searchsorted(bounds, start, "right") - 1
                steps = np.zeros(len(starts) + 1, np.int64)
                np.add.at(steps, start + period, 1)
                np.add.at(steps, end, -1)
                kept = np.cumsum(steps)[:-1] == 0
                texts = []
                for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                    words, keep = data[a:b].tobytes().split(), kept[bounds[k] : bounds[k + 1]]
                    texts.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]))
                found = pa.StructArray.from_arrays([pa.array(x) for x in (start - bounds[row], end - start, period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(bounds))).astype(np.int32), found)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(bounds)), lists, pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(scan, f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed string")
