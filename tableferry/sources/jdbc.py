"""Parallel unload from a database over JDBC, one read split per source segment.

Each split is a predicate on the segment number, so Spark opens one
connection per segment and reads every row exactly once, the way the source
cluster streams each segment separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def segment_predicates(segments, column: str = "gp_segment_id") -> list[str]:
    """One WHERE predicate per segment."""
    return [f"{column} = {int(s)}" for s in segments]


def read_by_segment(spark: SparkSession, url: str, table: str, segments, properties: dict | None = None,
                    column: str = "gp_segment_id") -> DataFrame:
    """Read ``table`` with one split per segment (``spark.read.jdbc`` with predicates)."""
    return spark.read.jdbc(url, table, predicates=segment_predicates(segments, column),
                           properties=dict(properties or {}))


def read_by_range(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                  partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of a numeric column."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))
