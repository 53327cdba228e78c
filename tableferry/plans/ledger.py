"""The run ledger: outcomes of copy runs, one line per table per run.

Lines may have been written twice (exact repeats count once), and a run that
died leaves no ``finished_at``.  These jobs read it with Spark: the latest
outcome per table is a ``max_by`` over ``run_id``, and tables to rerun are an
anti-join of the catalog's user tables against the latest successes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.snapshot import Snapshot

NAME_KEY = ["src_db", "src_schema", "src_name"]
LEDGER_SCHEMA = (
    "run_id bigint, started_at timestamp_ntz, mode string, src_db string, src_schema string, src_name string, "
    "dst_db string, dst_schema string, dst_name string, status string, reason string, rows_sent bigint, "
    "rows_loaded bigint, finished_at timestamp_ntz, src_mod_count bigint, src_last_ddl_at timestamp_ntz"
)


def append_lines(spark: SparkSession, root: str, lines: list[tuple]) -> None:
    """Add lines in ``LEDGER_SCHEMA`` order to the ledger of the warehouse at ``root``."""
    spark.createDataFrame(lines, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/ledger")


def ledger_lines(ledger: DataFrame) -> DataFrame:
    """Ledger lines with exact repeats removed."""
    return ledger.dropDuplicates()


def latest_outcomes(ledger: DataFrame) -> DataFrame:
    """Per table (by source names): the line with the greatest ``run_id``."""
    lines = ledger_lines(ledger)
    return lines.groupBy(*NAME_KEY).agg(F.max_by(F.struct(*lines.columns), "run_id").alias("l")).select("l.*")


def latest_successes(ledger: DataFrame) -> DataFrame:
    """Per table: the succeeded line with the greatest ``run_id``."""
    return latest_outcomes(ledger_lines(ledger).filter(F.col("status") == "succeeded"))


def user_table_names(spark: SparkSession, snap: Snapshot) -> DataFrame:
    rows = [(t.rel_id, t.db, t.schema, t.name, t.mod_count, t.last_ddl_at) for t in snap.source.user_tables()]
    return spark.createDataFrame(rows, "rel_id bigint, src_db string, src_schema string, src_name string, "
                                       "mod_count bigint, last_ddl_at timestamp_ntz")


def tables_to_rerun(spark: SparkSession, snap: Snapshot, ledger: DataFrame | None = None) -> DataFrame:
    """User tables whose latest outcome is not a success, or that never ran."""
    ledger = snap.table("run_ledger") if ledger is None else ledger
    latest = latest_outcomes(ledger).select(*NAME_KEY, F.col("status").alias("last_status"),
                                            F.col("run_id").alias("last_run_id"))
    scope = user_table_names(spark, snap)
    return (scope.join(latest, NAME_KEY, "left")
            .filter(F.col("last_status").isNull() | (F.col("last_status") != "succeeded")))


def run_summary_per_database(spark: SparkSession, folder: str) -> DataFrame:
    """Per (run, source database): distinct tables succeeded, skipped and failed."""
    snap = Snapshot(spark, folder)
    lines = ledger_lines(snap.table("run_ledger"))
    per_table = lines.groupBy("run_id", "src_db", "src_schema", "src_name").agg(
        F.max_by("status", F.struct(F.col("finished_at").isNotNull(), "finished_at")).alias("status"))
    tname = F.struct("src_schema", "src_name")

    def count(status):
        return F.count_distinct(F.when(F.col("status") == status, tname)).cast("bigint").alias(status)

    return per_table.groupBy("run_id", "src_db").agg(count("succeeded"), count("skipped"), count("failed"))


def detect_changes(spark: SparkSession, snap: Snapshot, ledger: DataFrame | None = None) -> DataFrame:
    """Per user table: ``new``, ``no_marker``, ``schema``, ``data`` or ``unchanged``.

    Compares the catalog's change markers with those saved by the table's last
    successful copy.
    """
    ledger = snap.table("run_ledger") if ledger is None else ledger
    last_ok = latest_successes(ledger).select(*NAME_KEY, F.lit(True).alias("copied"), "src_mod_count",
                                              "src_last_ddl_at")
    scope = user_table_names(spark, snap)
    j = scope.join(last_ok, NAME_KEY, "left")
    change = (F.when(F.col("copied").isNull(), "new")
              .when(F.col("mod_count").isNull(), "no_marker")
              .when(~F.col("last_ddl_at").eqNullSafe(F.col("src_last_ddl_at")), "schema")
              .when(~F.col("mod_count").eqNullSafe(F.col("src_mod_count")), "data")
              .otherwise("unchanged"))
    return j.select("rel_id", *NAME_KEY, change.alias("change"))


def detect_changed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Source tables and leaves changed since their last successful copy."""
    snap = Snapshot(spark, folder)
    return detect_changes(spark, snap).select(F.col("rel_id").cast("bigint"), "change")
