"""Range partitions with any bounds, and bounds taken from the data."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..sources.snapshot import Snapshot
from .layout import gathered
from .profile import USAGE, table_rows

Leaf = tuple[int, Any, Any]


def leaf_by_bounds(col: Column, leaves: list[Leaf], default: int = 0) -> Column:
    """The leaf whose ``[from, to)`` holds the value; ``default`` for gaps between leaves and for NULL.

    A search in the sorted bounds: a value is compared with few of them, however
    many leaves there are.  Empty leaves (``from`` equals ``to``) take nothing.
    """
    def search(part: list[Leaf]) -> Column:
        if len(part) == 1:
            label, low, high = part[0]
            return F.when((col >= F.lit(low)) & (col < F.lit(high)), label).otherwise(default)
        half = len(part) // 2
        return F.when(col < F.lit(part[half][1]), search(part[:half])).otherwise(search(part[half:]))

    used = sorted((leaf for leaf in leaves if leaf[1] < leaf[2]), key=lambda leaf: leaf[1])
    return F.when(col.isNull(), default).otherwise(search(used)) if used else F.lit(default)


def even_bounds(df: DataFrame, column: str, low: Any, high: Any, leaves: int, accuracy: int = 10_000) -> list[Leaf]:
    """Leaves 1, 2 ... over ``[low, high)`` that hold about equally many rows each.

    The inner bounds are quantiles, wrong by one row in ``accuracy`` at most;
    only a sketch of fixed size is moved to find them.
    """
    inside = df.where((F.col(column) >= F.lit(low)) & (F.col(column) < F.lit(high)))
    shares = [k / leaves for k in range(1, leaves)]
    inner = inside.agg(F.percentile_approx(column, shares, accuracy)).first()[0] or [high] * (leaves - 1)
    bounds = [low, *inner, high]
    return [(k, bounds[k - 1], bounds[k]) for k in range(1, leaves + 1)]


def rebalance_partitions(spark: SparkSession, folder: str, column: str = "recorded_at", low: datetime = datetime(2022, 1, 1),
                         high: datetime = datetime(2027, 1, 1), leaves: int = 24, root: str | None = None) -> DataFrame:
    """Rewrite usage under new range bounds, so that all leaves hold about equally many rows; the bounds and rows of each."""
    rows = session.cut(table_rows(Snapshot(spark, folder), USAGE, keep=(), strict=True))
    bounds = even_bounds(rows, column, low, high, leaves)
    path = f"{root or session.job_folder(spark, 'rebalance_partitions')}/usage"
    gathered(rows.withColumn("leaf", leaf_by_bounds(F.col(column), bounds)), ["leaf"]).write.partitionBy("leaf").parquet(path)
    stored = spark.read.schema(rows.schema.add("leaf", "integer")).parquet(path).groupBy("leaf").agg(F.count("*").alias("rows"))
    listed = spark.createDataFrame([(0, None, None), *bounds], "leaf int, bound_from timestamp_ntz, bound_to timestamp_ntz")
    return listed.join(stored, "leaf", "left").select("leaf", "bound_from", "bound_to", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
