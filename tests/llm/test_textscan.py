"""Memory of scans over text columns."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from tableferry.llm.byte_contexts import grams_of
from tableferry.llm.textscan import text_slices


def test_scans_hold_arrays_of_a_small_slice_only():
    batch = pa.RecordBatch.from_pydict({"text": ["some words " * 1000] * 600})
    tracemalloc.start()
    found = sum(len(grams_of(data, offsets, 5)) for _, data, offsets in text_slices(batch))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 600 * 11_001
    assert most < 50e6
