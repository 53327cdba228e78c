"""Prediction by partial matching over bytes, as lookup tables.

The model is a trie of byte contexts.  A byte is coded by the longest context
that the trie knows.  If that context never saw the byte, an escape is coded and
the next shorter context takes over, without the bytes that the longer one had
to offer (symbol exclusion).  All that depends on the trie alone is worked out
once: a table of costs for each (context, byte) seen, and for each context the
cost of leaving it and the correction that exclusion makes one context further.

A gram is a context and the byte after it in one integer, newest byte lowest.

All that a gram's cost depends on lies in contexts with the same last bytes, or
in contexts shorter than these.  So a trie can be cut by the last ``TAIL`` bytes
of its contexts: each part, with the counts of all short grams, gives the costs
that the whole trie would give.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tableferry.llm.textscan import firsts, mix, summed

#: UTF-8 never uses this byte: it stands before a text's start and for its end.
EDGE = 255
SYMBOLS = 256
U = np.uint64
PART = 1 << 20
#: Bytes of a tail. There are at most 2^24 grams of so many bytes, whatever the corpus.
TAIL = 3


class Table:
    """An open-addressing hash table from 64-bit keys to rows, read by whole arrays."""

    def __init__(self, keys: np.ndarray):
        self.mask = U((1 << max(4, int(2 * len(keys) + 1).bit_length())) - 1)
        self.slots = np.full(int(self.mask) + 1, -1, np.int32)
        self.keys = keys
        left, at = np.arange(len(keys), dtype=np.int32), (mix(keys) & self.mask).astype(np.int64)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            lost = self.slots[at] != left
            left, at = left[lost], (at[lost] + 1) & int(self.mask)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        at = (mix(keys) & self.mask).astype(np.int64)
        rows = self.slots[at]
        open_ = np.flatnonzero(rows >= 0)
        open_ = open_[self.keys[rows[open_]] != keys[open_]]
        while len(open_):
            at[open_] = (at[open_] + 1) & int(self.mask)
            rows[open_] = self.slots[at[open_]]
            open_ = open_[rows[open_] >= 0]
            open_ = open_[self.keys[rows[open_]] != keys[open_]]
        return rows


@dataclass
class Level:
    """Contexts of one length: costs are log10 probabilities."""

    grams: Table
    seen: np.ndarray  # of the byte, in its context
    contexts: Table
    leave: np.ndarray  # of an escape, if this context came first
    #: One context shorter, without the bytes seen here: log10 of the share left, and of an escape.
    rest: np.ndarray
    leave_next: np.ndarray


def grams_of(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """The gram at every byte and at every text's end, text by text."""
    n, rows = len(data), len(offsets) - 1
    # Each text is preceded by ``order`` edges and followed by one.
    shift = np.arange(rows) * (order + 1) + order
    framed = np.full(n + rows * (order + 1), EDGE, np.uint8)
    framed[np.arange(n) + np.repeat(shift, np.diff(offsets))] = data
    keys = np.zeros(len(framed) - order, np.uint64)
    for k in range(order + 1):
        keys = keys << U(8) | framed[k : k + len(keys)]
    keep = np.ones(len(keys), bool)
    ends = offsets[1:] + np.arange(rows) * (order + 1)
    for k in range(1, order + 1):
        keep[ends[:-1] + k] = False
    return keys[keep]


class ContextModel:
    """Costs of bytes under a trie of contexts up to ``order`` bytes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int, short: tuple[np.ndarray, np.ndarray] | None = None):
        """``grams`` and ``counts`` are of the full order; shorter contexts are sums of them.

        With ``short``, the grams are those of some tails only, and ``short``
        holds all grams of ``TAIL`` bytes with their counts.
        """
        self.order, self.levels, self.whole = order, [], short is None
        levels = [summed(grams.astype(np.uint64), counts.astype(np.float64))]
        for k in reversed(range(order)):
            keys, n = levels[-1] if self.whole or k != TAIL - 1 else (short[0].astype(np.uint64), short[1].astype(np.float64))
            levels.append(summed(keys & U((1 << 8 * (k + 1)) - 1), n))
        shorter = None
        for k, (keys, n) in enumerate(reversed(levels)):
            new = np.flatnonzero(firsts(keys >> U(8)))
            contexts = keys[new] >> U(8)
            sizes = np.diff(np.append(new, len(keys)))
            total = np.add.reduceat(n, new) if len(new) else n[:0]
            # A byte counts half an occurrence less than seen; the halves pay for escapes.
            seen = np.log10((n - 0.5) / np.repeat(total, sizes))
            if shorter is None:
                others, kinds, whole = np.full(len(new), SYMBOLS, float) - sizes, np.zeros(len(new)), SYMBOLS
            else:
                mask = U((1 << 8 * k) - 1)
                found = shorter["grams"].find(keys & mask)
                at = shorter["contexts"].find(contexts & U((1 << 8 * (k - 1)) - 1))
                whole = shorter["total"][at]
                others = whole - (np.add.reduceat(shorter["n"][found], new) if len(new) else 0)
                kinds = shorter["sizes"][at] - sizes
            with np.errstate(divide="ignore", invalid="ignore"):
                rest = np.where(others > 0, np.log10(whole / others), 0.0)
                leave_next = np.where(others > 0, np.log10(kinds / (2 * others)), 0.0)
            tables = Table(keys), Table(contexts)
            self.levels.append(Level(tables[0], seen.astype(np.float32), tables[1], np.log10(sizes / (2 * total)).astype(np.float32), rest.astype(np.float32), leave_next.astype(np.float32)))
            shorter = {"grams": tables[0], "contexts": tables[1], "total": total, "n": n, "sizes": sizes}

    def covers(self, grams: np.ndarray) -> np.ndarray:
        """Whether the model has all that each gram's cost depends on."""
        if self.whole:
            return np.ones(len(grams), bool)
        return self.levels[TAIL].contexts.find(grams >> U(8) & U((1 << 8 * TAIL) - 1)) >= 0

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte after the bytes before it."""
        parts = [self._costs(grams[k : k + PART]) for k in range(0, len(grams), PART)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def _costs(self, grams: np.ndarray) -> np.ndarray:
        out = np.zeros(len(grams))
        left = np.arange(len(grams))
        correction, entered = np.zeros(len(grams)), np.zeros(len(grams), bool)
        leave = np.zeros(len(grams))
        for k in reversed(range(self.order + 1)):
            level = self.levels[k]
            keys = grams[left] & U((1 << 8 * (k + 1)) - 1)
            rows = level.grams.find(keys)
            hit = rows >= 0
            out[left[hit]] += level.seen[rows[hit]] + correction[hit]
            left, keys, correction, entered, leave = (x[~hit] for x in (left, keys, correction, entered, leave))
            at = level.contexts.find(keys >> U(8))
            known = at >= 0
            out[left[known]] += np.where(entered[known], leave[known], level.leave[at[known]])
            correction[known], leave[known], entered[known] = level.rest[at[known]], level.leave_next[at[known]], True
        # Bytes never seen anywhere share what is left evenly.
        out[left] += correction - np.log10(SYMBOLS)
        return out
