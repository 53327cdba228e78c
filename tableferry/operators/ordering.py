"""Exact global positions without a single-task window.

A window over a whole table (``row_number() OVER (ORDER BY …)``) runs in one
task.  Instead, rows are range-partitioned on all order columns, sorted and
stored; a row's position is then its place in its partition plus the rows of
the partitions before it, and only those few counts are added up together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut


def with_positions(df: DataFrame, order_cols: list[str], partition_cols: list[str] | None = None,
                   weight_col: str | None = None, out: str = "pos") -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order_cols`` order (ascending, NULLs last).

    With ``partition_cols`` positions restart per partition key.  With
    ``weight_col`` each row stands for that many equal rows and ``out`` is the
    position of the last of them (a cumulative count).  The order should be
    total for positions to be deterministic.
    """
    keys = partition_cols or []
    order = [F.col(c).asc_nulls_last() for c in [*keys, *order_cols]]
    stored = cut(df.repartitionByRange(*order).sortWithinPartitions(*order))
    # The id counts a partition's rows in its lower 33 bits.
    placed = stored.withColumn("_id", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_id", 33))
    group = ["_part", *keys]
    if weight_col:
        w = Window.partitionBy(*group).orderBy("_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        placed = placed.withColumn("_local", F.sum(weight_col).over(w))
        sizes = placed.groupBy(*group).agg(F.max("_local").alias("_n"), F.lit(0).cast("bigint").alias("_first"))
    else:
        placed = placed.withColumn("_local", F.col("_id"))
        sizes = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), (F.min("_id") - 1).alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("_part").alias("_p"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                           (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    same = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return placed.join(offsets, same).withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")) \
        .select(*df.columns, out)


def values_at_positions(values: DataFrame, col: str, positions: DataFrame) -> DataFrame:
    """For each target position ``p`` in ``positions(k, p)``, the value at 1-based ``p``.

    Equal values are first collapsed into ``(value, count)``, so a value held by
    a third of the rows is one row, and positions are cumulative counts.  The
    targets, one for each bound asked for, are sent to every task.
    """
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    ranked = with_positions(counts, [col], weight_col="_c", out="_cum")
    cond = (F.col("p") <= F.col("_cum")) & (F.col("p") > F.col("_cum") - F.col("_c"))
    return ranked.join(F.broadcast(positions), cond).select("k", "p", col)
