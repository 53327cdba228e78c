"""Storing tables in the order of a text column under that column's own collation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..sources.snapshot import Attribute, Snapshot
from .layout import cluster_by, stored_positions
from .profile import SUBSCRIBERS, table_rows

#: Collations that compare bytes.
BYTEWISE = ("C", "POSIX", "C.UTF-8", "ucs_basic")
TABLES = ((("billing", "public", "usage_1_prt_y2026_2_prt_q4"), "note"), (SUBSCRIBERS, "name"))


def in_collation(column: Attribute) -> Column:
    """A text column that compares as the database compares it.

    Without a collation of its own, a column follows the Unicode root order:
    letters first, then accents, then case, lower case first.
    """
    if column.collation in BYTEWISE:
        return F.col(f"`{column.name}`")
    if column.collation in (None, "default", "unicode", "und-x-icu"):
        return F.collate(F.col(f"`{column.name}`"), "UNICODE")
    raise ValueError(f"column {column.name} has an unknown collation: {column.collation}")


def store_by_text(rows: DataFrame, column: Attribute, path: str) -> DataFrame:
    """Write rows in the order of a text column, NULLs last; the stored rows with their position ``pos``."""
    cluster_by(rows, [in_collation(column)]).write.parquet(path)
    return stored_positions(rows.sparkSession, path)


def cluster_by_collation(spark: SparkSession, folder: str, tables=TABLES, root: str | None = None) -> DataFrame:
    """Store each table in the order of its text column; every stored row's position, id and text."""
    snap = Snapshot(spark, folder)
    root = root or session.job_folder(spark, "cluster_by_collation")
    parts = []
    for table, name in tables:
        column = next(c for c in snap.source.exported_columns(snap.source.by_name(*table).rel_id) if c.name == name)
        stored = store_by_text(table_rows(snap, table, keep=(), strict=True), column, f"{root}/{table[2]}")
        parts.append(stored.select(F.lit(table[2]).alias("table_name"), "pos", F.col("id").cast("bigint").alias("id"), F.col(f"`{name}`").alias("key_text")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
