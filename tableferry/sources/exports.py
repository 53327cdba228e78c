"""Exports: the database's CSV copy format and writable external tables.

Records are rendered with Spark built-ins (:func:`~tableferry.functions.records.join_record`)
and written with the text writer, so NULL (an empty unquoted field) and the
empty string (``""``) stay apart and embedded line breaks stay inside quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions.records import join_record, split_fields
from ..functions.rendering import render_value
from .large_files import read_records


def field_text(df: DataFrame, col: str):
    """A column's value in the database's own text form."""
    return render_value(F.col(f"`{col}`"), df.schema[col].dataType.simpleString())


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV in the copy format, one LF-ended record per row."""
    rec = join_record([field_text(df, c) for c in df.columns])
    df.select(rec.alias("value")).write.text(path)


def export_csv_copy_format(spark: SparkSession, folder: str, table: str = "documents",
                           root: str | None = None) -> DataFrame:
    """Export a table as copy-format CSV and read each record back from the files."""
    from .snapshot import Snapshot

    df = Snapshot(spark, folder).table(table)
    out = f"{root or session.job_folder(spark, 'export_csv_copy_format')}/{table}"
    export_csv(df, out)
    back = read_records(spark, out, f"{out}-read-back")
    first = df.columns[0]
    return back.select(split_fields(F.col("record"), 1)["f1"].cast("bigint").alias(first), "record")


def write_external(df: DataFrame, path: str, keys: list[str] | None, files: int | None = None) -> None:
    """Write through a writable external table: CSV files distributed by ``keys``.

    Rows are hash-partitioned by the distribution key, so every key value lands
    in exactly one file.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartition(n, *[F.col(k) for k in keys]) if keys else df.repartition(n)
    rec = join_record([field_text(placed, c) for c in placed.columns])
    placed.select(rec.alias("value")).write.text(path)


def write_external_table(spark: SparkSession, folder: str, table=("billing", "ext", "usage_out"),
                         source=("billing", "public", "usage"), root: str | None = None) -> DataFrame:
    """Write usage rows out through a writable external table; per key value: rows and files."""
    from ..operators.profile import table_rows
    from .snapshot import Snapshot

    snap = Snapshot(spark, folder)
    rel = snap.source.by_name(*table)
    cols = [a.name for a in snap.source.columns(rel.rel_id)]
    rows = table_rows(snap, source, keep=()).select(*cols)
    loc = (rel.ext or {}).get("locations", ["export"])[0].split("://", 1)[-1].strip("/")
    out = f"{root or session.job_folder(spark, 'write_external_table')}/{loc}"
    write_external(rows, out, list(rel.dist_keys or []))
    schema = ", ".join(f"`{c}` string" for c in cols)
    back = (spark.read.schema(schema).option("multiLine", True).option("quote", '"').option("escape", '"')
            .csv(out).select(F.col(cols[3]).cast("bigint").alias(cols[3]), F.col("_metadata.file_path").alias("f")))
    key = list(rel.dist_keys)[0]
    return back.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                 F.count_distinct("f").cast("int").alias("files"))
