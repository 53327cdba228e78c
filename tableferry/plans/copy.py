"""Copy jobs: move source tables into the destination and record the outcome.

A copy run resolves ``(source table, destination name)`` pairs from the
catalog on the driver, counts every source table's rows in one aggregation,
and loads tables with the same columns together, so the number of Spark jobs
depends on the different column lists and not on the tables.  Each table:

1. is skipped (``empty_source``) when the source has no rows; the
   destination keeps its rows;
2. fails when the destination is missing and may not be created (missing
   tables, empty ones too, are created before the first load together with the
   partitioned tables above them), or when the column counts differ;
3. is decoded by position into the destination's types, and written to
   staging, with rows that do not fit in a folder of their own;
4. is published only when nothing failed to convert and the staged row count,
   read back from storage, equals the rows sent.

A failure affects only its own table.  Every run returns its ledger rows and
appends them to the warehouse ledger.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session
from ..functions.checksum import ZERO_XOR, md5_xor, row_text
from ..sources.snapshot import Attribute, Relation, Snapshot, decode_records
from .destination import Destination, spark_schema, table_properties
from .ledger import NAME_KEY, append_lines, tables_to_rerun
from .warehouse import Staged, Warehouse

Key = tuple[str, str, str]
LEDGER_COLUMNS = ("src_db string, src_schema string, src_name string, dst_db string, dst_schema string, "
                  "dst_name string, status string, reason string, rows_sent bigint, rows_loaded bigint")
COPY_JOBS = 8
#: Folder names that keep the tables of one write apart, and the rows that do not fit from the others.
STAGED_TABLE, STAGED_FITS = "staged_table", "staged_fits"


@dataclass
class CopyTask:
    src: Relation
    dst: Key
    create_missing: bool = True
    skip_reason: str | None = None
    properties: dict = field(default_factory=dict)


@dataclass
class Outcome:
    task: CopyTask
    status: str
    reason: str | None
    rows_sent: int
    rows_loaded: int

    def row(self) -> tuple:
        s = self.task.src
        return (s.db, s.schema, s.name, *self.task.dst, self.status, self.reason, self.rows_sent, self.rows_loaded)


def new_run_id() -> int:
    """A fresh run id: milliseconds since the epoch, with random low digits."""
    return int(datetime.now(timezone.utc).timestamp() * 1000) * 100 + uuid.uuid4().int % 100


def failure(exc: Exception) -> str:
    return f"{type(exc).__name__}: {str(exc).splitlines()[0][:500]}"


def open_warehouse(spark: SparkSession, job: str, root: str | None = None) -> Warehouse:
    return Warehouse(spark, root or session.job_folder(spark, job))


class CopyRun:
    """One run of a copy job over a snapshot into a warehouse."""

    def __init__(self, spark: SparkSession, snap: Snapshot, warehouse: Warehouse, mode: str = "truncate",
                 run_id: int | None = None, jobs: int = COPY_JOBS, copy_empty: bool = False):
        if mode not in ("truncate", "append"):
            raise ValueError("mode must be truncate or append")
        self.spark = spark
        self.snap = snap
        self.wh = warehouse
        self.dest = Destination(snap, warehouse)
        self.mode = mode
        self.run_id = run_id if run_id is not None else new_run_id()
        self.jobs = jobs
        self.copy_empty = copy_empty  # whether an empty source empties its destination
        self.started_at = datetime.now(timezone.utc).replace(tzinfo=None)
        self.wh.recover(self.run_id)
        self.store = None

    # ---- counting -------------------------------------------------------
    def prepare(self, rels: list[Relation]) -> dict[int, int]:
        """Store the deduplicated records by table under the run's folder; return rows per table.

        Each table's copy then reads only its own partition, however many
        tables the run has.
        """
        ids = sorted({r.rel_id for r in rels})
        if not ids:
            return {}
        folder = f"{self.wh.root}/runs/{self.run_id}-{uuid.uuid4().hex[:8]}"
        self.store = self.snap.materialize("source", ids, folder)
        return self.store.counts()

    def source_records(self, rel_ids: list[int]) -> DataFrame:
        if self.store is not None:
            return self.store.table(rel_ids)
        return self.snap.records("source", rel_ids)

    # ---- one table ------------------------------------------------------
    def create_missing_tables(self, tasks: list[CopyTask]) -> None:
        """Define the destination tables that do not exist yet, as at the source.

        A partition copied under its own name also gets the partitioned tables
        above it, with their keys and bounds.
        """
        cat = self.snap.source
        wanted: dict[Key, tuple[Relation, dict]] = {}
        for t in tasks:
            if t.skip_reason or not t.create_missing:
                continue
            wanted.setdefault(t.dst, (t.src, t.properties))
            node = t.src
            while t.dst[2] == t.src.name and cat.is_partition(node):
                node = cat.relations[node.parent_id]
                wanted.setdefault((*t.dst[:2], node.name), (node, {}))

        def create(item):
            key, (src, properties) = item
            if self.dest.columns(key) is None:
                self.wh.create(key, spark_schema(cat.definition_of(src)),
                               properties=table_properties(cat, src) | properties)

        session.run_concurrently(create, wanted.items(), self.jobs)

    def settled(self, task: CopyTask, rows_sent: int, target: list[Attribute] | None) -> Outcome | None:
        """The outcome of a table that needs no load: skipped, or unlike its destination."""
        if task.skip_reason:
            return Outcome(task, "skipped", task.skip_reason, rows_sent, 0)
        if rows_sent == 0 and not self.copy_empty:
            return Outcome(task, "skipped", "empty_source", 0, 0)
        if target is None:
            return Outcome(task, "failed", "destination table does not exist", rows_sent, 0)
        src_cols = self.snap.source.exported_columns(task.src.rel_id) or \
            [c for c in self.snap.source.definition_of(task.src) if not c.generated_expr]
        if len(src_cols) != len(target):
            return Outcome(task, "failed", f"column count mismatch: source has {len(src_cols)} columns, "
                                           f"destination has {len(target)}", rows_sent, 0)
        return None

    def target_columns(self, task: CopyTask) -> list[Attribute] | None:
        cols = self.dest.columns(task.dst)
        return None if cols is None else [c for c in cols if not c.generated_expr]

    def load_together(self, tasks: list[CopyTask], target: list[Attribute], counts: dict[int, int]) -> list[Outcome]:
        """Load tables with the same columns in one write, a staging folder for each, and publish those that fit.

        Should the write itself fail, each table is loaded alone, so that only
        the table at fault fails.
        """
        try:
            staged = self.stage_conformed(tasks, target)
        except Exception as exc:
            if len(tasks) > 1:
                return [o for t in tasks for o in self.load_together([t], target, counts)]
            return [Outcome(tasks[0], "failed", failure(exc), counts.get(tasks[0].src.rel_id, 0), 0)]
        return session.run_concurrently(lambda t: self.publish_valid(t, counts.get(t.src.rel_id, 0), *staged[t.src.rel_id]), tasks)

    def stage_conformed(self, tasks: list[CopyTask], target: list[Attribute]) -> dict[int, tuple[Staged, int]]:
        """Per source table: its staged rows, counted as read back, and how many more do not fit."""
        ids = [t.src.rel_id for t in tasks]
        records = self.source_records(ids).withColumnRenamed("rel_id", STAGED_TABLE)
        decoded = decode_records(records, target, keep=(STAGED_TABLE,), with_fits=True, barrier=False)
        path = self.wh.stage_path(self.run_id, ("together", str(ids[0])))
        rows = decoded.select(STAGED_TABLE, F.col("_fits").alias(STAGED_FITS), *[F.col(f"`{c.name}`") for c in target])
        rows.write.partitionBy(STAGED_TABLE, STAGED_FITS).parquet(path)
        for i in ids:
            if self.wh.fs.exists(f"{path}/{STAGED_TABLE}={i}/{STAGED_FITS}=true"):
                continue
            rows.limit(0).drop(STAGED_TABLE, STAGED_FITS).write.parquet(f"{path}/{STAGED_TABLE}={i}/{STAGED_FITS}=true")
        schema = spark_schema(target).add(STAGED_TABLE, T.LongType()).add(STAGED_FITS, T.BooleanType())
        found = {(r[0], r[1]): r[2] for r in self.spark.read.schema(schema).parquet(path).groupBy(STAGED_TABLE, STAGED_FITS).count().collect()}
        return {t.src.rel_id: (Staged(t.dst, f"{path}/{STAGED_TABLE}={t.src.rel_id}/{STAGED_FITS}=true", found.get((t.src.rel_id, True), 0), {}),
                               found.get((t.src.rel_id, False), 0)) for t in tasks}

    def publish_valid(self, task: CopyTask, rows_sent: int, staged: Staged, bad: int) -> Outcome:
        if bad:
            return Outcome(task, "failed", f"{bad} rows hold values that do not fit the destination columns", rows_sent, 0)
        if staged.rows_written != rows_sent:
            return Outcome(task, "failed", f"row count mismatch: sent {rows_sent}, read back {staged.rows_written}", rows_sent, 0)
        try:
            if self.mode == "append":
                self.dest.adopt(self.run_id, task.dst)
            self.wh.publish(self.run_id, staged, mode="overwrite" if self.mode == "truncate" else "append")
        except Exception as exc:
            return Outcome(task, "failed", failure(exc), rows_sent, 0)
        return Outcome(task, "succeeded", None, rows_sent, staged.rows_written)

    # ---- many tables ----------------------------------------------------
    def run(self, tasks: list[CopyTask]) -> list[Outcome]:
        self.create_missing_tables(tasks)
        counts = self.prepare([t.src for t in tasks])
        targets = dict(zip(map(id, tasks), session.run_concurrently(self.target_columns, tasks, self.jobs), strict=True))
        by_task, together = {}, {}
        for t in tasks:
            done = self.settled(t, counts.get(t.src.rel_id, 0), targets[id(t)])
            if done:
                by_task[id(t)] = done
                continue
            columns = tuple((c.name, c.type_text, c.enum_labels, c.not_null) for c in targets[id(t)])
            # A source table copied twice goes into two groups.
            again = sum(t.src.rel_id in {x.src.rel_id for x in group} for (_, of), group in together.items() if of == columns)
            together.setdefault((again, columns), []).append(t)
        # Groups with most rows first, so the long copies start early.
        groups = sorted(together.values(), key=lambda group: -sum(counts.get(t.src.rel_id, 0) for t in group))
        with session.small_reads(self.spark):
            for outcomes in session.run_concurrently(lambda group: self.load_together(group, targets[id(group[0])], counts), groups, self.jobs):
                by_task.update((id(o.task), o) for o in outcomes)
        outcomes = [by_task[id(t)] for t in tasks]
        self.write_ledger(outcomes)
        return outcomes

    def write_ledger(self, outcomes: list[Outcome]) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        append_lines(self.spark, self.wh.root, [
            (self.run_id, self.started_at, self.mode, *o.row(), now, o.task.src.mod_count, o.task.src.last_ddl_at)
            for o in outcomes])

    def ledger_frame(self, outcomes: list[Outcome]) -> DataFrame:
        return self.spark.createDataFrame([o.row() for o in outcomes], LEDGER_COLUMNS)


# ---- table selection (catalog glue) --------------------------------------

def expand_names(cat, names) -> list[Relation]:
    """Resolve names; a partition root or intermediate stands for all its leaves; unknown names drop."""
    out: dict[int, Relation] = {}
    for name in names:
        rel = cat.by_name(*name)
        if rel is None:
            continue
        for leaf in cat.leaves(rel.rel_id):
            out[leaf.rel_id] = leaf
    return [out[k] for k in sorted(out)]


def same_name_tasks(rels, db_map=None, schema_map=None, create_missing=True) -> list[CopyTask]:
    db_map, schema_map = db_map or {}, schema_map or {}
    return [CopyTask(r, (db_map.get(r.db, r.db), schema_map.get(r.schema, r.schema), r.name),
                     create_missing=create_missing) for r in rels]


def create_schemas(cat, wh: Warehouse, databases, db_map=None) -> None:
    """Create the databases with all their schemas, also those without tables."""
    db_map = db_map or {}
    schemas = sorted({(r.db, r.schema) for r in cat.relations.values() if r.is_user_object and r.db in databases})
    for db in sorted(databases):
        wh.create_namespace((db_map.get(db, db),))
    for db, schema in schemas:
        wh.create_namespace((db_map.get(db, db), schema))


def run_copy(spark, folder, tasks_fn, mode="truncate", run_id=None, root=None, job="copy"):
    snap = Snapshot(spark, folder)
    wh = open_warehouse(spark, job, root)
    run = CopyRun(spark, snap, wh, mode=mode, run_id=run_id)
    tasks = tasks_fn(snap, run)
    outcomes = run.run(tasks)
    return run, outcomes


# ---- jobs -----------------------------------------------------------------

def copy_database_full(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Copy every user table of every source database, creating what is missing (truncate mode)."""

    def tasks(snap, run):
        tables = snap.source.user_tables()
        create_schemas(snap.source, run.wh, {r.db for r in tables})
        return same_name_tasks(tables)

    run, outcomes = run_copy(spark, folder, tasks, root=root, job="copy_database_full")
    return run.ledger_frame(outcomes)


def copy_databases_mapped(spark: SparkSession, folder: str, databases=("billing",),
                          mapping=None, root: str | None = None) -> DataFrame:
    """Copy the chosen databases into renamed destination databases (truncate mode)."""
    mapping = {"billing": "billing_v2"} if mapping is None else mapping

    def tasks(snap, run):
        known = {r.db for r in snap.source.relations.values()}
        missing = [d for d in databases if d not in known]
        if missing:
            raise ValueError(f"unknown source databases: {missing}")
        create_schemas(snap.source, run.wh, databases, mapping)
        return same_name_tasks(snap.source.user_tables(databases), db_map=mapping)

    run, outcomes = run_copy(spark, folder, tasks, root=root, job="copy_databases_mapped")
    return run.ledger_frame(outcomes)


def copy_schema_renamed(spark: SparkSession, folder: str, database: str = "billing", mapping=None,
                        root: str | None = None) -> DataFrame:
    """Copy whole schemas into renamed destination schemas (truncate mode)."""
    mapping = {"ops": "ops_v2", "Ops Archive": "ops_archive"} if mapping is None else mapping

    def tasks(snap, run):
        present = {r.schema for r in snap.source.relations.values() if r.db == database}
        missing = [s for s in mapping if s not in present]
        if missing:
            raise ValueError(f"unknown source schemas in {database}: {missing}")
        rels = [r for r in snap.source.user_tables([database]) if r.schema in mapping]
        for s in mapping.values():
            run.wh.create_namespace((database, s))
        return same_name_tasks(rels, schema_map=mapping)

    run, outcomes = run_copy(spark, folder, tasks, root=root, job="copy_schema_renamed")
    return run.ledger_frame(outcomes)


DEFAULT_INCLUDE = (("billing", "public", "usage"), ("billing", "public", "t_ints_b"),
                   ("billing", "public", "no_such_table"))
DEFAULT_EXCLUDE = (("billing", "public", "usage_1_prt_other"), ("billing", "public", "usage_1_prt_y2022_2_prt_q1"))


def copy_tables_include_exclude(spark: SparkSession, folder: str, include=DEFAULT_INCLUDE,
                                exclude=DEFAULT_EXCLUDE, root: str | None = None) -> DataFrame:
    """Copy an include list minus an exclude list, roots expanded to leaves on both lists."""

    def tasks(snap, run):
        inc = expand_names(snap.source, include)
        exc = {r.rel_id for r in expand_names(snap.source, exclude)}
        return same_name_tasks([r for r in inc if r.rel_id not in exc and r.kind == "r"])

    run, outcomes = run_copy(spark, folder, tasks, root=root, job="copy_tables_include_exclude")
    return run.ledger_frame(outcomes)


DEFAULT_PAIRS = (
    (("billing", "public", "t_ints_b"), ("billing", "public", "t_ints_a")),
    (("billing", "public", "t_ints_c"), ("billing", "public", "t_empty")),
    (("crm", "public", "tariff_codes"), ("crm", "public", "tariff_codes")),
)


def pair_tasks(snap: Snapshot, dest: Destination, sources, destinations) -> list[CopyTask]:
    """Pair tables by list position; refuse the whole list on any problem."""
    if len(sources) != len(destinations):
        raise ValueError("source and destination lists differ in length")
    tasks = []
    for s, d in zip(sources, destinations):
        rel = snap.source.by_name(*s)
        if rel is None:
            raise ValueError(f"unknown source table {s}")
        if rel.kind == "p":
            raise ValueError(f"source {s} is a partitioned table")
        drel = dest.relation(tuple(d))
        if not dest.exists(tuple(d)):
            raise ValueError(f"destination {d} does not exist")
        if drel is not None and drel.kind == "p":
            raise ValueError(f"destination {d} is a partitioned table")
        tasks.append(CopyTask(rel, tuple(d), create_missing=False))
    return tasks


def copy_into_renamed_pairs(spark: SparkSession, folder: str, pairs=DEFAULT_PAIRS,
                            root: str | None = None) -> DataFrame:
    """Load source tables into existing, differently named tables paired by position."""
    sources = [p[0] for p in pairs]
    destinations = [p[1] for p in pairs]
    run, outcomes = run_copy(spark, folder, lambda snap, r: pair_tasks(snap, r.dest, sources, destinations),
                             root=root, job="copy_into_renamed_pairs")
    return run.ledger_frame(outcomes)


def copy_data_only(spark: SparkSession, folder: str, dbs=("billing", "crm"), root: str | None = None) -> DataFrame:
    """Load data into destination tables that must already exist; create nothing."""
    run, outcomes = run_copy(
        spark, folder, lambda snap, r: same_name_tasks(snap.source.user_tables(dbs), create_missing=False),
        root=root, job="copy_data_only")
    return run.ledger_frame(outcomes)


def append_databases(spark: SparkSession, folder: str, databases=("billing", "crm"), run_id: int | None = None,
                     root: str | None = None) -> DataFrame:
    """Add every table's source rows to its destination's rows; the ledger with the rows there afterwards.

    Running again under the same ``run_id`` adds nothing; a new run appends again.
    """
    run, outcomes = run_copy(spark, folder, lambda snap, r: same_name_tasks(snap.source.user_tables(databases)),
                             mode="append", run_id=run_id, root=root, job="append_databases")
    after = run.dest.row_counts([o.task.dst for o in outcomes])
    return spark.createDataFrame([(*o.row(), n) for o, n in zip(outcomes, after)], LEDGER_COLUMNS + ", rows_after bigint")


def skip_reasons(snap: Snapshot, dest: Destination, tasks: list[CopyTask]) -> dict[int, str]:
    """Skip reason per source table whose destination exists (by name only).

    A leaf whose destination root exists skips the whole tree (``root_exists``);
    a destination leaf without its root is ``half_built_leaf``; any other
    existing table is ``exists``.  One reason each, in that priority order.
    """
    out = {}
    for t in tasks:
        r, reasons = t.src, set()
        leaf_exists = dest.exists(t.dst)
        if r.kind != "p" and snap.source.is_partition(r):
            root = snap.source.root_of(r.rel_id)
            root_exists = dest.exists((*t.dst[:2], root.name))
            if root_exists:
                reasons.add("root_exists")
            if leaf_exists and not root_exists:
                reasons.add("half_built_leaf")
        if leaf_exists:
            reasons.add("exists")
        for reason in ("half_built_leaf", "root_exists", "exists"):
            if reason in reasons:
                out[r.rel_id] = reason
                break
    return out


def skipping_existing(snap: Snapshot, run: CopyRun, tasks: list[CopyTask]) -> list[CopyTask]:
    """The tasks, those whose destination exists marked to be skipped."""
    reasons = skip_reasons(snap, run.dest, tasks)
    for t in tasks:
        t.skip_reason = reasons.get(t.src.rel_id)
    return tasks


def copy_skip_existing(spark: SparkSession, folder: str, dbs=("billing", "crm"), root: str | None = None) -> DataFrame:
    """Copy user tables but skip every destination that already exists, with one reason each."""
    run, outcomes = run_copy(
        spark, folder, lambda snap, r: skipping_existing(snap, r, same_name_tasks(snap.source.user_tables(dbs))),
        root=root, job="copy_skip_existing")
    return run.ledger_frame(outcomes)


TOP_UP_TABLES = (("billing", "public", "usage"), ("billing", "public", "t_ints_b"), ("billing", "public", "t_empty"),
                 ("billing", "ops", "audit_log"))


def top_up_missing_tables(spark: SparkSession, folder: str, schema=("billing", "public"), tables=TOP_UP_TABLES,
                          target: str = "ops_v2", root: str | None = None) -> DataFrame:
    """Fill a schema from a whole source schema, then from a table list, leaving tables that exist as they are."""
    snap = Snapshot(spark, folder)
    wh = open_warehouse(spark, "top_up_missing_tables", root)
    wh.create_namespace((schema[0], target))
    whole = [r for r in snap.source.user_tables([schema[0]]) if r.schema == schema[1]]
    listed = [r for r in expand_names(snap.source, tables) if r.is_user_table]
    rows = []
    for number, rels in enumerate((whole, listed), start=1):
        run = CopyRun(spark, snap, wh)
        tasks = same_name_tasks(rels, schema_map={r.schema: target for r in rels})
        rows += [(number, *o.row()) for o in run.run(skipping_existing(snap, run, tasks))]
    return spark.createDataFrame(rows, "run int, " + LEDGER_COLUMNS)


def _rows_of(dest: Destination, key: Key, columns) -> DataFrame:
    df = dest.rows(key)
    return df.select(*columns)


def copy_table_truncate(spark: SparkSession, folder: str,
                        tables=(("billing", "public", "t_ints_a"), ("billing", "public", "t_empty")),
                        root: str | None = None) -> DataFrame:
    """Replace destination rows with the source's (an empty source is skipped); return what they hold."""
    run, _ = run_copy(spark, folder, lambda snap, r: [CopyTask(snap.source.by_name(*t), tuple(t)) for t in tables],
                      root=root, job="copy_table_truncate")
    parts = [_rows_of(run.dest, tuple(t), [F.lit(t[2]).alias("dst_name"), F.col("i").cast("int")]) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def copy_table_append(spark: SparkSession, folder: str, table=("billing", "public", "t_ints_a"),
                      run_id: int = 1, root: str | None = None) -> DataFrame:
    """Append source rows to an existing destination; rerunning the same run id adds nothing twice."""
    run, _ = run_copy(spark, folder, lambda snap, r: [CopyTask(snap.source.by_name(*table), tuple(table),
                                                               create_missing=False)],
                      mode="append", run_id=run_id, root=root, job="copy_table_append")
    return _rows_of(run.dest, tuple(table), [F.col("i").cast("int")])


DEFAULT_STAGED = (("billing", "public", "t_ints_c"), ("billing", "public", "t_ints_a"), ("billing", "ops", "audit_log"))


def staged_write_validated(spark: SparkSession, folder: str, tables=DEFAULT_STAGED,
                           root: str | None = None) -> DataFrame:
    """Stage, validate and publish each table; a failed table keeps its previous rows."""
    run, outcomes = run_copy(spark, folder, lambda snap, r: [CopyTask(snap.source.by_name(*t), tuple(t))
                                                             for t in tables],
                             root=root, job="staged_write_validated")
    rows = []
    for o in outcomes:
        status = "published" if o.status == "succeeded" else "rolled_back"
        rows.append((o.task.dst[2], status, run.dest.row_count(o.task.dst)))
    return spark.createDataFrame(rows, "dst_name string, status string, dst_rows bigint")


def load_table_count(spark: SparkSession, folder: str,
                     tables=(("billing", "public", "t_ints_a"), ("billing", "public", "t_ints_b"),
                             ("billing", "public", "t_empty")),
                     root: str | None = None) -> DataFrame:
    """Load tables into fresh destinations: rows counted on the write and read back."""
    snap = Snapshot(spark, folder)
    wh = open_warehouse(spark, "load_table_count", root)
    run_id = new_run_id()
    out = []
    for t in tables:
        rel = snap.source.by_name(*t)
        cols = snap.source.exported_columns(rel.rel_id)
        wh.create(tuple(t), spark_schema(cols))
        df = decode_records(snap.records("source", [rel.rel_id]), cols, keep=(), strict=True)
        staged = wh.stage(run_id, tuple(t), df)
        wh.publish(run_id, staged)
        out.append((t[2], staged.rows_written, wh.read(tuple(t)).count()))
    return spark.createDataFrame(out, "dst_name string, rows_written bigint, rows_read_back bigint")


def resume_failed_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Copy all user tables but those whose latest outcome succeeded; the tables with that earlier outcome.

    Swaps that earlier runs left half done are finished first, so no other run
    may be working on the same warehouse.
    """
    snap = Snapshot(spark, folder)
    wh = open_warehouse(spark, "resume_failed_run", root)
    wh.recover()
    # One row per table of the catalog.
    found = tables_to_rerun(spark, snap).select("rel_id", *NAME_KEY, "last_status", "last_run_id").collect()
    CopyRun(spark, snap, wh).run(same_name_tasks([snap.source.relations[r["rel_id"]] for r in found]))
    return spark.createDataFrame([tuple(r)[1:] for r in found], "src_db string, src_schema string, src_name string, "
                                                                "last_status string, last_run_id bigint")


def retry_failed_until_done(spark: SparkSession, folder: str, attempts: int = 3, root: str | None = None) -> DataFrame:
    """Rerun what a resume would copy, retrying failures up to ``attempts`` times."""
    snap = Snapshot(spark, folder)
    wh = open_warehouse(spark, "retry_failed_until_done", root)
    start = tables_to_rerun(spark, snap).select("rel_id").collect()
    pending = [snap.source.relations[r["rel_id"]] for r in start]
    tries: dict[int, int] = {}
    final: dict[int, str] = {}
    for _ in range(attempts):
        if not pending:
            break
        run = CopyRun(spark, snap, wh, mode="truncate")
        outcomes = run.run(same_name_tasks(pending))
        pending = []
        for o in outcomes:
            rid = o.task.src.rel_id
            tries[rid] = tries.get(rid, 0) + 1
            final[rid] = o.status
            if o.status == "failed":
                pending.append(o.task.src)
    rows = [(snap.source.relations[rid].db, snap.source.relations[rid].schema, snap.source.relations[rid].name,
             tries[rid], final[rid]) for rid in sorted(tries)]
    return spark.createDataFrame(rows, "src_db string, src_schema string, src_name string, attempts int, "
                                       "final_status string")


def row_checksums(df: DataFrame, columns: list[str], by: str) -> DataFrame:
    """Per ``by`` value: rows and md5_xor over an unambiguous text of each row's typed values."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                              md5_xor(row_text(*[F.col(f"`{c}`") for c in columns])).alias("x"))


def verify_published_copy(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Copy every user table, then check the published rows value by value against the source.

    For each copied table the source records decoded into the destination's
    types and the rows read back from the published table are reduced to a
    row count and an order-independent checksum of typed values; ``intact``
    holds when both agree.  Skipped and failed tables are reported as such.

    The check is one lazy plan: source tables with the same destination
    columns are decoded together and grouped by table (one scan and one
    aggregate per column signature, not per table), and the published tables'
    checksums are unioned, so the checks of all tables run as a single job.
    """
    from functools import reduce

    snap = Snapshot(spark, folder)
    wh = open_warehouse(spark, "verify_published_copy", root)
    run = CopyRun(spark, snap, wh)
    outcomes = run.run(same_name_tasks(snap.source.user_tables()))
    done = [o for o in outcomes if o.status == "succeeded"]
    cols_of = {o.task.src.rel_id: [c for c in run.dest.columns(o.task.dst) if not c.generated_expr] for o in done}
    by_signature: dict[tuple, list[int]] = {}
    for rid, cols in cols_of.items():
        by_signature.setdefault(tuple((c.name, c.type_text) for c in cols), []).append(rid)
    src_parts = []
    for ids in by_signature.values():
        cols = cols_of[ids[0]]
        records = snap.records("source", ids).withColumnRenamed("rel_id", "_rel")
        decoded = decode_records(records, cols, keep=("_rel",))
        src_parts.append(row_checksums(decoded, [c.name for c in cols], "_rel"))
    dst_parts = []
    for o in done:
        names = [c.name for c in cols_of[o.task.src.rel_id]]
        rows = run.dest.rows(o.task.dst).select(*[f"`{c}`" for c in names]) \
            .withColumn("_rel", F.lit(o.task.src.rel_id).cast("bigint"))
        dst_parts.append(row_checksums(rows, names, "_rel"))
    empty = spark.createDataFrame([], "_rel bigint, n bigint, x string")
    src = reduce(DataFrame.unionByName, src_parts, empty).toDF("_rel", "src_rows", "src_checksum")
    dst = reduce(DataFrame.unionByName, dst_parts, empty).toDF("_rel", "published_rows", "published_checksum")
    report = spark.createDataFrame([(o.task.src.rel_id, *o.row()[:3], o.status) for o in outcomes],
                                   "_rel bigint, src_db string, src_schema string, src_name string, status string")
    out = report.join(src, "_rel", "left").join(dst, "_rel", "left")
    ok = F.col("status") == "succeeded"
    # A side without rows has no group: zero rows, the checksum of no rows.
    counts = [F.when(ok, F.coalesce(c, F.lit(0)).cast("bigint")) for c in (F.col("src_rows"), F.col("published_rows"))]
    sums = [F.when(ok, F.coalesce(c, F.lit(ZERO_XOR))) for c in (F.col("src_checksum"), F.col("published_checksum"))]
    return out.select("src_db", "src_schema", "src_name", "status",
                      counts[0].alias("src_rows"), counts[1].alias("published_rows"),
                      sums[0].alias("src_checksum"), sums[1].alias("published_checksum"),
                      F.when(ok, (counts[0] == counts[1]) & (sums[0] == sums[1])).alias("intact"))
