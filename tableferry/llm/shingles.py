"""Word shingle sets of texts and their min-hash sketches."""

from __future__ import annotations

import numpy as np

from tableferry.llm.textscan import mix, word_hashes, word_spans

ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's runs of ``width`` words, A-Z folded into a-z.

    A row with fewer words has its whole sequence as its only shingle; a row
    without words has none.
    """
    starts, ends, bounds = word_spans(data, offsets)
    words = word_hashes(data, starts, ends, lower=True)
    n = max(0, len(words) - width + 1)
    runs = np.full(n, width, np.uint64)
    for k in range(width):
        runs = mix(runs * ODD + words[k : k + n])
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for word in words[a:b]:
                whole = mix(whole * ODD + word)
            sets.append(whole)
    return sets


def fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    """Two 64-bit numbers for each set, equal for equal sets."""
    return np.array([[mix(s).sum(dtype=np.uint64), mix(s ^ ODD).sum(dtype=np.uint64)] for s in sets], np.uint64).reshape(-1, 2)


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One-permutation min-hash sketches, a row for each non-empty set.

    One hash order is cut into bands * rows bins, and each bin keeps the set's
    smallest hash in it.  An empty bin copies another bin, found by a probing
    order of its own that is the same for all sets, so that copied bins also
    agree with a probability equal to the sets' similarity.
    """
    sketch, empty = np.zeros((len(sets), bins), np.uint64), np.ones((len(sets), bins), bool)
    for k, s in enumerate(sets):
        order = np.sort(mix(s))
        bin_ = ((order >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(bin_, prepend=-1))
        sketch[k, bin_[first]], empty[k, bin_[first]] = order[first], False
    own, attempt = ~empty, 0
    left = np.flatnonzero(empty.any(axis=1))
    while len(left):
        probe = (mix(np.arange(bins, dtype=np.uint64) * ODD + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        row, bin_ = np.nonzero(empty[left] & own[left][:, probe])
        row = left[row]
        sketch[row, bin_], empty[row, bin_] = sketch[row, probe[bin_]], False
        left, attempt = left[empty[left].any(axis=1)], attempt + 1
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """A hash of each band's bins; the same bins in another band give another hash."""
    rows = sketch.shape[1] // bands
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(sketch), 1))
    for k in range(rows):
        keys = mix(keys * ODD + sketch[:, k::rows])
    return keys


def sketch_bits(sketch: np.ndarray) -> np.ndarray:
    """One bit of each bin, packed into 64-bit words: two sets' bits agree in (1 + similarity) / 2 of the places."""
    bits = np.packbits((mix(sketch) & np.uint64(1)).astype(bool), axis=1)
    return np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view("<u8")
