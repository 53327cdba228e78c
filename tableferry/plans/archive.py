"""Moving databases through files, for clusters that cannot reach each other.

An archive describes itself.  ``data/rel_id=.../`` holds each table's records in
the export format, gzip-compressed and without a header; ``manifest/`` has one
JSON line for each table with its definition, row count and checksum.  Tables
are rebuilt from the archive alone.  Each is checked against the manifest by
what is read back from the rebuilt table, and only tables that pass are listed
in the index of rebuilt tables; so a damaged file costs its own table only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session
from ..functions.checksum import ZERO_XOR, md5_xor
from ..functions.records import join_record
from ..functions.rendering import render_column
from ..operators.verify import table_fingerprints
from ..sources.large_files import read_records
from ..sources.snapshot import Attribute, Relation, Snapshot, decode_records

MANIFEST = (
    "rel_id bigint, db_name string, schema_name string, table_name string, dist_policy string, dist_keys array<string>, storage string, "
    "columns array<struct<name: string, type_text: string, not_null: boolean, default_expr: string, generated_expr: string, collation: string, enum_labels: array<string>>>"
)
CHECKS = ", rows bigint, md5_xor string"
FIGURES = "rel_id bigint, found_rows bigint, null_fields bigint, empty_fields bigint, found_xor string"


def described(snap: Snapshot, rel: Relation) -> tuple:
    columns = [(a.name, a.type_text, a.not_null, a.default_expr, a.generated_expr, a.collation, a.enum_labels) for a in snap.source.definition_of(rel)]
    return rel.rel_id, *rel.full_name, rel.dist_policy, rel.dist_keys, rel.storage, columns


def export_archive(snap: Snapshot, tables: list[Relation], archive: str) -> None:
    """Write the tables' records in one job, then the manifest that describes and checks them."""
    ids = [t.rel_id for t in tables]
    records = snap.materialize("source", ids, f"{archive}-records").all()
    records.select("rel_id", "rec").write.partitionBy("rel_id").option("compression", "gzip").text(f"{archive}/data")
    definitions = snap.spark.createDataFrame([described(snap, t) for t in tables], MANIFEST)
    manifest = definitions.join(table_fingerprints(snap, "source", ids).withColumnRenamed("xor", "md5_xor"), "rel_id", "left")
    manifest.fillna({"rows": 0, "md5_xor": ZERO_XOR}).coalesce(1).write.json(f"{archive}/manifest")


def archived_records(spark: SparkSession, archive: str, root: str) -> DataFrame:
    """(rel_id, rec) of all files that can be read, stored by table."""
    data = f"{archive}/data"
    records = read_records(spark, data, f"{root}/cut", skip_damaged=True)
    # A short row for each file, which holds up to two million records.
    files = spark.read.format("binaryFile").load(data).select(F.xxhash64("_metadata.file_path").alias("file"), F.col("rel_id").cast("bigint").alias("rel_id"))
    stored = records.join(F.broadcast(files), "file").select("rel_id", F.col("record").alias("rec"))
    stored.write.partitionBy("rel_id").parquet(f"{root}/records")
    return spark.read.schema("rec string, rel_id bigint").parquet(f"{root}/records")


def figures(rows: DataFrame, columns: list[Attribute]) -> DataFrame:
    """Per table: rows, NULL and empty fields, and the checksum of the rows in the export format."""
    def total(test) -> F.Column:
        return F.sum(sum((test(F.col(f"`{a.name}`"), a).cast("bigint") for a in columns), F.lit(0)))

    empty = lambda c, a: F.coalesce(c == "", F.lit(False)) if a.ctype.spark_type == "string" else F.lit(False)
    text = join_record([render_column(a.name, a.ctype) for a in columns])
    return rows.groupBy("rel_id").agg(F.count("*").alias("found_rows"), total(lambda c, a: c.isNull()).alias("null_fields"), total(empty).alias("empty_fields"), md5_xor(text).alias("found_xor"))


def rebuild_archive(spark: SparkSession, archive: str, root: str) -> DataFrame:
    """Rebuild every table of the manifest; one row for each with its status and what was read back.

    Tables with the same columns are written in one job, a folder for each.  The
    returned table is stored as ``<root>/index``; ``path`` is null where a table
    failed.
    """
    manifest = spark.read.schema(MANIFEST + CHECKS).json(f"{archive}/manifest")
    by_columns: dict[tuple, list[int]] = {}
    # One row for each table of the catalog.
    for table in manifest.select("rel_id", "columns").collect():
        exported = tuple(Attribute(0, k, c["name"], c["type_text"], c["not_null"], enum_labels=tuple(c["enum_labels"]) if c["enum_labels"] else None)
                         for k, c in enumerate(table["columns"], start=1) if not c["generated_expr"])
        by_columns.setdefault(exported, []).append(table["rel_id"])
    records = archived_records(spark, archive, root)

    def rebuild(group: tuple[int, tuple[tuple, list[int]]]) -> DataFrame:
        number, (columns, ids) = group
        path = f"{root}/tables/{number}"
        rows = decode_records(records.where(F.col("rel_id").isin(ids)), list(columns), keep=("rel_id",))
        rows.write.partitionBy("rel_id").parquet(path)
        stored = T.StructType([*(f for f in rows.schema if f.name != "rel_id"), T.StructField("rel_id", T.LongType())])
        return figures(spark.read.schema(stored).parquet(path), list(columns)).withColumn("group", F.lit(number))

    found = spark.createDataFrame([], FIGURES + ", group int")
    for part in session.run_concurrently(rebuild, enumerate(by_columns.items())):
        found = found.unionByName(part)
    checked = manifest.join(found, "rel_id", "left").fillna({"found_rows": 0, "null_fields": 0, "empty_fields": 0, "found_xor": ZERO_XOR})
    reason = F.when(F.col("rows") != F.col("found_rows"), F.concat(F.lit("rows: "), "rows", F.lit(" exported, "), "found_rows", F.lit(" rebuilt"))).when(F.col("md5_xor") != F.col("found_xor"), "the checksum differs")
    path = F.when(reason.isNull() & F.col("group").isNotNull(), F.concat(F.lit(f"{root}/tables/"), "group", F.lit("/rel_id="), "rel_id"))
    index = checked.select("db_name", "schema_name", "table_name", F.when(reason.isNull(), "succeeded").otherwise("failed").alias("status"), reason.alias("reason"),
                           F.col("found_rows").alias("rows"), "null_fields", "empty_fields", F.col("found_xor").alias("md5_xor"), path.alias("path"))
    index.coalesce(1).write.parquet(f"{root}/index")
    return spark.read.parquet(f"{root}/index")


def migrate_through_files(spark: SparkSession, folder: str, databases=("billing", "crm", "postgres"), root: str | None = None) -> DataFrame:
    """Export all tables of the databases to an archive, rebuild them from it alone, and describe the rebuilt tables."""
    root = root or session.job_folder(spark, "migrate_through_files")
    snap = Snapshot(spark, folder)
    with session.small_reads(spark):
        export_archive(snap, snap.source.user_tables(databases), f"{root}/archive")
        index = rebuild_archive(spark, f"{root}/archive", f"{root}/rebuilt")
    return index.where("status = 'succeeded'").select("db_name", "schema_name", "table_name", "rows", "null_fields", "empty_fields", "md5_xor")
