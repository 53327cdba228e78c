"""Small DataFrames built from catalog objects, for joining with record streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RELATION_SCHEMA = ("rel_id bigint, db_name string, schema_name string, rel_name string, rel_kind string, "
                   "parent_id bigint, part_level string")


def relation_frame(spark: SparkSession, rels) -> DataFrame:
    """One row per relation: ids and names, for joins against record aggregates."""
    rows = [(r.rel_id, r.db, r.schema, r.name, r.kind, r.parent_id, r.part_level) for r in rels]
    return spark.createDataFrame(rows, RELATION_SCHEMA)
