"""A test for membership in a table of keys, small enough for every task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter (16 MB), whatever the number of keys.
FILTER_BITS = 1 << 27


def key_filter(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that holds for every ``key`` in the table, and for few others: a bitmap of fixed size with a bit for each key.

    Keys are 64-bit hashes.  The test takes an array of them, inside functions
    that run in Python workers.
    """
    bit = F.pmod("key", F.lit(FILTER_BITS))
    parts = keys.select(F.floor(bit / 64).alias("at"), F.expr(f"shiftleft(1L, CAST(pmod(key, {FILTER_BITS}) % 64 AS INT))").alias("bits")).groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[parts["at"].to_numpy()] = parts["bits"].to_numpy()
    held = keys.sparkSession.sparkContext.broadcast(bitmap)

    def passes(key: np.ndarray) -> np.ndarray:
        bit = key % FILTER_BITS
        return (held.value[bit // 64] >> (bit % 64)) & 1 == 1

    return passes


def column_test(listed: Callable[[np.ndarray], np.ndarray]) -> Callable[[str], Column]:
    """A key filter as a condition on a column."""

    @F.pandas_udf("boolean")
    def passes(keys: pd.Series) -> pd.Series:
        return pd.Series(listed(keys.to_numpy()))

    return passes
