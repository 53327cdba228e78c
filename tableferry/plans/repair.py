"""Repairing destination tables: only the parts that differ from the source are written.

Every table's records are dealt into parts by a hash of their text.  Equal texts
share a part, so a part holds the same texts equally often on both sides or is
unlike as a whole.  Parts are compared by row counts and sums of digests; texts
are read again and moved only for unlike parts.

The warehouse keeps a repaired part's records beside the destination's record
stream, and a list of the parts that they replace.  A part counts from the moment
it is listed: a run that dies before that leaves every table as it was.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions.checksum import md5_lanes
from ..operators.conform import count_unfit_rows
from ..sources.snapshot import RECORD_KEY, Relation, Snapshot, deal_by_table
from .copy import new_run_id, open_warehouse
from .ledger import append_lines
from .warehouse import Warehouse

PARTS = 1024
PART = ["rel_id", "part"]
REPAIRED = "run_id bigint, rel_id bigint, part int"
REPORT = "db_name string, schema_name string, table_name string, status string, inserted bigint, deleted bigint, rows_after bigint"


def part_of(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(PARTS)).cast("int")


def in_parts(records: DataFrame) -> DataFrame:
    return records.select(*RECORD_KEY, "rec", part_of(F.col("rec")).alias("part"))


def text_digest() -> list[Column]:
    """The text's MD5 digest as two bigints, ``high`` and ``low``: half the size of its four lanes."""
    a, b, c, d = md5_lanes(F.col("rec"))
    return [F.shiftleft(a, 32).bitwiseOR(b).alias("high"), F.shiftleft(c, 32).bitwiseOR(d).alias("low")]


def part_figures(lines: DataFrame, repeated: bool = True) -> DataFrame:
    """Rows and digest sums of each part that holds rows; texts are not moved.

    Repeated lines count once.  Without any (``repeated`` is false), no line is moved at all.
    """
    lanes = [lane for half in ("high", "low") for lane in (F.shiftrightunsigned(half, 32), F.col(half).bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = [F.sum(lane.cast("decimal(20,0)")) for lane in lanes]
    once = lines.select(*RECORD_KEY, "part", *text_digest())
    once = once.distinct() if repeated else once
    return once.groupBy(*PART).agg(F.struct(F.count("*").alias("rows"), *[s.alias(f"sum{k}") for k, s in enumerate(sums)]).alias("figures"))


def unlike_parts(source: DataFrame, dest: DataFrame) -> DataFrame:
    """Parts that do not hold the same texts equally often, with the source's figures (NULL: no rows there)."""
    there = part_figures(dest).withColumnRenamed("figures", "there")
    both = part_figures(source).join(there, PART, "full_outer")
    return both.where(~F.col("figures").eqNullSafe(F.col("there"))).drop("there")


def text_differences(source: DataFrame, dest: DataFrame) -> DataFrame:
    """Per table: copies of texts that the destination lacks, and copies that it has too many of."""
    signed = lambda lines, sign: lines.select(*RECORD_KEY, "part", *text_digest(), F.lit(sign).alias("n"))
    # Equal texts and repeated lines share a part, so their digests are moved once for both steps.
    copies = signed(source, 1).unionAll(signed(dest, -1)).repartition(*PART).distinct()
    surplus = copies.groupBy(*PART, "high", "low").agg(F.sum("n").alias("n"))
    return surplus.groupBy("rel_id").agg(F.sum(F.greatest("n", F.lit(0))).alias("inserted"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("deleted"))


class RepairedTables:
    """Destination tables as they stand: the destination's record stream and the parts that replace some of it."""

    def __init__(self, snap: Snapshot, wh: Warehouse):
        self.snap, self.wh = snap, wh
        self.records_path, self.parts_path = f"{wh.root}/repaired_records", f"{wh.root}/repaired_parts"

    def lines(self, ids: list[int]) -> DataFrame:
        held = in_parts(self.snap.raw_records("dest", ids))
        if not self.wh.fs.exists(self.parts_path):
            return held
        latest = self.snap.spark.read.schema(REPAIRED).parquet(self.parts_path).groupBy(*PART).agg(F.max("run_id").alias("run_id"))
        return held.join(latest, PART, "left_anti").select(*held.columns).unionByName(
            self.stored().where(F.col("rel_id").isin(ids)).join(latest, [*PART, "run_id"], "left_semi").select(*held.columns))

    def stored(self) -> DataFrame:
        return self.snap.spark.read.schema("seg_id int, line_no bigint, rec string, part int, run_id bigint, rel_id bigint").parquet(self.records_path)

    def store(self, run_id: int, lines: DataFrame, rows: dict[int, int]) -> DataFrame:
        """Write the records of replacing parts, ``rows`` of each table, and return them as read back; they do not count yet."""
        dealt = deal_by_table(lines.select(*RECORD_KEY, "rec", "part"), rows, ["seg_id", "line_no"]).distinct().drop("_task")
        dealt.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id", "rel_id").parquet(self.records_path)
        return self.stored().where(F.col("run_id") == run_id)

    def publish(self, run_id: int, parts: DataFrame) -> None:
        parts.select(F.lit(run_id).alias("run_id"), *PART).coalesce(1).write.mode("append").parquet(self.parts_path)


def repair_tables(snap: Snapshot, wh: Warehouse, pairs: list[tuple[Relation, Relation]]) -> DataFrame:
    """Bring each destination table to its source's records; what was done to each, in ``REPORT`` columns.

    A table with another number of columns, or with a differing record that the
    destination's columns cannot hold, fails alone and keeps its rows.
    """
    spark, run_id, started = snap.spark, new_run_id(), datetime.now(timezone.utc).replace(tzinfo=None)
    held = RepairedTables(snap, wh)
    columns = {d.rel_id: [c for c in snap.dest.definition_of(d) if not c.generated_expr] for _, d in pairs}
    reason = {d.rel_id: "other number of columns" for s, d in pairs if len(snap.source.exported_columns(s.rel_id)) != len(columns[d.rel_id])}
    open_ = [(s, d) for s, d in pairs if d.rel_id not in reason]
    ids = [d.rel_id for _, d in open_]
    # Source records take their destination's id, so that both sides meet by it.
    renamed = F.element_at(F.create_map(*[F.lit(i) for s, d in open_ for i in (s.rel_id, d.rel_id)]), F.col("rel_id")) if open_ else F.col("rel_id")
    source = in_parts(snap.raw_records("source", [s.rel_id for s, _ in open_]).withColumn("rel_id", renamed))
    dest = held.lines(ids)

    unlike = session.cut(unlike_parts(source, dest))
    of_unlike = lambda lines: lines.join(unlike.select(*PART), PART, "left_semi")
    changes = {r["rel_id"]: (r["inserted"], r["deleted"]) for r in text_differences(of_unlike(source), of_unlike(dest)).collect()}
    if changes:
        rows = unlike.groupBy("rel_id").agg(F.coalesce(F.sum("figures.rows"), F.lit(0)).alias("rows"))
        stored = held.store(run_id, of_unlike(source), {r["rel_id"]: r["rows"] for r in rows.collect()})
        unfit = count_unfit_rows(stored, {i: columns[i] for i in changes}).where("bad_rows > 0").collect()
        reason |= {r["rel_id"]: f"{r['bad_rows']} rows hold values that do not fit the destination columns" for r in unfit}
        read_back = part_figures(stored, repeated=False).withColumnRenamed("figures", "stored")
        wrong = unlike.join(read_back, PART, "full_outer").where(~F.col("figures").eqNullSafe(F.col("stored")))
        reason |= {r["rel_id"]: "records read back differ from the source" for r in wrong.select("rel_id").distinct().collect()}
        held.publish(run_id, unlike.where(~F.col("rel_id").isin(list(reason))) if reason else unlike)

    # Records of replacing parts keep the source's line numbers, which other parts may hold as well.
    after = held.lines([d.rel_id for _, d in pairs]).select(*RECORD_KEY, "part").distinct().groupBy("rel_id").count()
    rows_after = {r["rel_id"]: r["count"] for r in after.collect()}
    report, ledger = [], []
    for s, d in pairs:
        failed = reason.get(d.rel_id)
        status = "failed" if failed else "repaired" if d.rel_id in changes else "equal"
        inserted, deleted = (0, 0) if failed else changes.get(d.rel_id, (0, 0))
        report.append((*d.full_name, status, inserted, deleted, rows_after.get(d.rel_id, 0)))
        outcome = {"failed": "failed", "repaired": "succeeded", "equal": "skipped"}[status]
        ledger.append((run_id, started, "repair", *s.full_name, *d.full_name, outcome, failed or (status if status == "equal" else None), inserted, inserted,
                       datetime.now(timezone.utc).replace(tzinfo=None), s.mod_count, s.last_ddl_at))
    if ledger:
        append_lines(spark, wh.root, ledger)
    return spark.createDataFrame(report, REPORT)


def repair_destination_rows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Repair every source user table's destination; run again with the same ``root``, this changes nothing more."""
    snap = Snapshot(spark, folder)
    pairs = [(s, snap.dest.by_name(*s.full_name)) for s in snap.source.user_tables()]
    return repair_tables(snap, open_warehouse(spark, "repair_destination_rows", root), [(s, d) for s, d in pairs if d])
