"""Repeatable appends of newly landed files with Structured Streaming.

The stream reads file arrivals (rows of ``path, modified_at, size_bytes,
content``) and runs with ``trigger(availableNow=True)`` on a checkpoint, so
each run takes whatever arrived since the last one and stops.

Exactly-once comes from ``foreachBatch`` writing idempotently:

* every batch writes its rows to ``rows/batch=<id>`` and the paths it took
  to ``taken/batch=<id>``, overwriting those folders, so a batch replayed
  after a crash replaces its own output instead of adding to it;
* a path is taken only in its first version: within a batch the earliest
  ``modified_at`` wins, and paths taken by earlier batches are anti-joined
  away (a later rewrite of a taken path is ignored; ``.retry.`` copies are
  new paths).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..sources import files as landed
from ..sources.snapshot import Snapshot

FILES_SCHEMA = "path string, modified_at timestamp, size_bytes bigint, content binary"


def file_arrivals(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """A stream of file arrivals from a Parquet table (a folder, or a glob of Parquet files)."""
    reader = spark.readStream.schema(FILES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def landed_source(folder: str) -> str:
    """The snapshot's landed-files table as a stream source path (a glob, so a single file works too)."""
    return f"{folder.rstrip('/')}/landed_files*.parquet"


def _taken_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    path = f"{out}/taken"
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not fs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(fs):
        return None
    return spark.read.schema("path string, batch long").parquet(path).filter(F.col("batch") < batch_id).select("path")


def new_files(spark: SparkSession, batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Files of a batch to take: first version per path, not taken by an earlier batch."""
    first = landed.first_versions(batch)
    before = _taken_before(spark, out, batch_id)
    return first if before is None else first.join(before, "path", "left_anti")


def append_stream(spark: SparkSession, arrivals: DataFrame, out: str, parse, checkpoint: str | None = None,
                  quarantine=None) -> None:
    """Run the append stream until the files that have arrived are all taken.

    ``parse(files_df) -> rows_df`` turns taken files into rows to append;
    ``quarantine(files_df) -> rejected_df``, when given, writes rejected lines
    to ``rejects/``.
    """
    checkpoint = checkpoint or f"{out}/_checkpoint"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        taken = new_files(spark, batch, out, batch_id).cache()
        parse(taken).write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        if quarantine is not None:
            quarantine(taken).write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")
        taken.select("path", "modified_at").write.mode("overwrite").parquet(f"{out}/taken/batch={batch_id}")
        taken.unpersist()

    q = (arrivals.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


USAGE_CSV_PREFIX = "file:///landing/usage_csv/"


def stream_append_files(spark: SparkSession, folder: str, prefix: str = USAGE_CSV_PREFIX,
                        out: str | None = None) -> DataFrame:
    """Append every newly landed export-format CSV file to a table exactly once."""
    out = out or session.job_folder(spark, "stream_append_files")
    arrivals = file_arrivals(spark, landed_source(folder))
    cols = [n for n, _ in landed.USAGE_CSV_COLUMNS]

    def parse(files: DataFrame) -> DataFrame:
        picked = landed.under(files, [prefix])
        return landed.parse_export_csv(picked, landed.USAGE_CSV_COLUMNS).filter("_ok").select(*cols)

    append_stream(spark, arrivals, out, parse)
    schema = ", ".join(f"{n} {t}" for n, t in zip(cols, ["bigint", "int", "int", "bigint", "decimal(12,2)", "double",
                                                          "string", "timestamp_ntz", "string"]))
    return spark.read.schema(schema + ", batch long").parquet(f"{out}/rows").select(*cols)


def stream_append_with_rejects(spark: SparkSession, folder: str, table=("billing", "ext", "tariff_feed"),
                               out: str | None = None) -> DataFrame:
    """Stream an external table's landed files in, quarantining malformed lines; counts per file."""
    snap = Snapshot(spark, folder)
    rel = snap.source.by_name(*table)
    spec = rel.ext
    cols = [(a.name, a.type_text) for a in snap.source.columns(rel.rel_id)]
    out = out or session.job_folder(spark, "stream_append_with_rejects")
    arrivals = file_arrivals(spark, landed_source(folder))
    quote = spec.get("quote") or '"'

    def parsed(files: DataFrame) -> DataFrame:
        picked = landed.decompressed(landed.matching(files, spec["locations"]))
        return landed.parse_export_csv(picked, cols, sep=spec.get("delimiter") or ",", quote=quote,
                                       escape=spec.get("escape") or quote, encoding=spec.get("encoding") or "UTF-8")

    def parse(files):
        return parsed(files).filter("_ok").select("path", *[n for n, _ in cols])

    def quarantine(files):
        return parsed(files).filter(~F.col("_ok")).select("path", "line_no", F.col("rec").alias("raw_line"))

    append_stream(spark, arrivals, out, parse, quarantine=quarantine)
    taken = spark.read.schema("path string, modified_at timestamp, batch long").parquet(f"{out}/taken")
    taken = landed.matching(taken, spec["locations"]).select("path")
    acc = spark.read.schema("path string, batch long").parquet(f"{out}/rows").groupBy("path").agg(
        F.count(F.lit(1)).alias("accepted"))
    rej = spark.read.schema("path string, line_no bigint, raw_line string, batch long").parquet(
        f"{out}/rejects").groupBy("path").agg(F.count(F.lit(1)).alias("rejected"))
    return taken.join(acc, "path", "left").join(rej, "path", "left").select(
        "path", F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"))
