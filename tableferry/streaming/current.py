"""A table that follows a landing folder: a rewritten file's rows replace those of its older versions.

The stream takes file arrivals in any order and cut.  Each batch stores, under
its own number, the rows of every file version newer than those seen before, the
rejected records, and the list of versions it took; a batch replayed after a
crash replaces its own output.  The table is read through that list: the rows
that the newest version of each path left, which may be none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.warehouse import FileSystem
from ..sources import files as landed

VERSIONS = "path string, modified_at timestamp, batch bigint"
REJECTS = "path string, line_no bigint, raw_line string, batch bigint"


def newest_by_path(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Per path the newest version taken so far and the batch that took it; with ``before``, by earlier batches only."""
    if not FileSystem(spark).exists(f"{out}/versions"):
        return spark.createDataFrame([], VERSIONS)
    versions = spark.read.schema(VERSIONS).parquet(f"{out}/versions")
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    return versions.groupBy("path").agg(F.max(F.struct("modified_at", "batch")).alias("newest")).select("path", "newest.*")


def newer_files(files: DataFrame, known: DataFrame) -> DataFrame:
    """The newest version of each path among ``files``, where it is newer than the known one.

    Versions are chosen by path and time; contents move only for the files taken.
    """
    newest = files.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    held = known.select("path", F.col("modified_at").alias("held"))
    taken = newest.join(held, "path", "left").where("held is null or modified_at > held").drop("held")
    return files.join(taken, ["path", "modified_at"], "left_semi").dropDuplicates(["path", "modified_at"])


def follow_files(arrivals: DataFrame, out: str, parse: Callable[[DataFrame], DataFrame]) -> None:
    """Take all files that have arrived since the last call, then stop; progress is kept in ``out``.

    ``parse`` turns files into records with ``path``, ``line_no``, ``rec``, their
    columns, and ``_ok``, false for those to reject.
    """
    def take(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        folder = lambda name: f"{out}/{name}/batch={number}"
        newer_files(batch, newest_by_path(spark, out, before=number)).write.mode("overwrite").parquet(folder("files"))
        files = spark.read.schema(batch.schema).parquet(folder("files"))
        records = parse(files)
        records.where("_ok").drop("line_no", "rec", "_ok").write.mode("overwrite").parquet(folder("rows"))
        records.where("not _ok").select("path", "line_no", F.col("rec").alias("raw_line")).write.mode("overwrite").parquet(folder("rejects"))
        # Last: from here on the versions count.
        files.select("path", "modified_at").write.mode("overwrite").parquet(folder("versions"))

    stream = arrivals.writeStream.foreachBatch(take).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    stream.awaitTermination()


def current_rows(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Rows of the newest version of every path; ``schema`` names the parsed columns."""
    rows = spark.read.schema(f"path string, {schema}, batch bigint").parquet(f"{out}/rows")
    return rows.join(newest_by_path(spark, out), ["path", "batch"], "left_semi").drop("batch")


def current_rejects(spark: SparkSession, out: str) -> DataFrame:
    """Rejected records of the newest version of every path."""
    return spark.read.schema(REJECTS).parquet(f"{out}/rejects").join(newest_by_path(spark, out), ["path", "batch"], "left_semi").drop("batch")


USAGE_ROWS = "id bigint, year int, month int, acct_id bigint, amount decimal(12,2), units double, status string, recorded_at timestamp_ntz, note string"


def follow_usage_files(arrivals: DataFrame, out: str) -> DataFrame:
    """Take newly arrived usage exports; the usage table as the folder now has it."""
    follow_files(arrivals, out, lambda files: landed.parse_export_csv(files, landed.USAGE_CSV_COLUMNS))
    return current_rows(arrivals.sparkSession, out, USAGE_ROWS)
