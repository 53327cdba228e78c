"""A migration snapshot: both clusters' catalogs and their record streams.

A snapshot folder holds Parquet tables:

* ``relations``, ``attributes``, ``constraints``, ``policies``: the catalogs of
  the ``source`` and ``dest`` clusters (small, one row per object);
* ``src_records`` / ``dst_records``: each cluster's table contents as export
  records ``(rel_id, seg_id, line_no, rec)``, which grow with the data;
* ``run_ledger``: outcomes of earlier copy runs;
* ``landed_files``: a landing folder's files ``(path, modified_at, size_bytes,
  content)``, the same shape as Spark's ``binaryFile`` source.

The catalogs are read to the driver once, as planning metadata; record streams
only ever move through Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.records import field_count, quotes_balanced, split_fields
from ..functions.types import ColumnType, column_type, convert

SYSTEM_DATABASES = ("template0", "template1")
SYSTEM_SCHEMAS = ("information_schema",)
RECORD_KEY = ["rel_id", "seg_id", "line_no"]
# Records that one task sorts out and writes, at most, when records are stored by table.
ROWS_PER_TASK, FEWEST_ROWS_PER_TASK = 250_000, 20_000


@dataclass(frozen=True)
class Attribute:
    rel_id: int
    attnum: int
    name: str
    type_text: str
    not_null: bool
    default_expr: str | None = None
    generated_expr: str | None = None
    collation: str | None = None
    enum_labels: tuple[str, ...] | None = None
    select_roles: tuple[str, ...] | None = None
    comment: str | None = None

    @property
    def ctype(self) -> ColumnType:
        return column_type(self.type_text, self.enum_labels)


@dataclass(frozen=True)
class Relation:
    rel_id: int
    cluster: str
    db: str
    schema: str
    name: str
    kind: str
    parent_id: int | None = None
    part_level: str | None = None
    part_strategy: str | None = None
    part_key: str | None = None
    bound_from: str | None = None
    bound_to: str | None = None
    bound_values: tuple[str, ...] | None = None
    is_default: bool | None = None
    dist_policy: str | None = None
    dist_keys: tuple[str, ...] | None = None
    storage: str | None = None
    compress_type: str | None = None
    compress_level: int | None = None
    tablespace: str | None = None
    est_rows: int | None = None
    mod_count: int | None = None
    last_ddl_at: object = None
    view_sql: str | None = None
    seq: dict | None = None
    ext: dict | None = None
    select_roles: tuple[str, ...] | None = None
    owner: str | None = None

    @property
    def full_name(self) -> tuple[str, str, str]:
        return (self.db, self.schema, self.name)

    @property
    def is_user_object(self) -> bool:
        return (
            self.db not in SYSTEM_DATABASES
            and self.schema not in SYSTEM_SCHEMAS
            and not self.schema.startswith("pg_")
        )

    @property
    def is_user_table(self) -> bool:
        return self.kind == "r" and self.is_user_object


def _tuple(x):
    return tuple(x) if x is not None else None


@dataclass
class Catalog:
    """One cluster's relations and columns, held on the driver for planning."""

    cluster: str
    relations: dict[int, Relation]
    attributes: dict[int, list[Attribute]] = field(default_factory=dict)

    def by_name(self, db: str, schema: str, name: str) -> Relation | None:
        return self._names.get((db, schema, name))

    @cached_property
    def _names(self) -> dict[tuple[str, str, str], Relation]:
        return {r.full_name: r for r in self.relations.values()}

    @cached_property
    def children(self) -> dict[int, list[Relation]]:
        out: dict[int, list[Relation]] = {}
        for r in self.relations.values():
            if r.parent_id is not None:
                out.setdefault(r.parent_id, []).append(r)
        for v in out.values():
            v.sort(key=lambda r: r.rel_id)
        return out

    def columns(self, rel_id: int) -> list[Attribute]:
        return self.attributes.get(rel_id, [])

    def exported_columns(self, rel_id: int) -> list[Attribute]:
        """Columns present in export records: all but stored generated ones."""
        return [a for a in self.columns(rel_id) if not a.generated_expr]

    def is_partition(self, rel: Relation) -> bool:
        """True for a partition (leaf or intermediate): its parent is a partitioned table.

        Decided by the parent's kind rather than ``part_level``, so a missing
        level does not cut a subtree off; an inheritance child's parent is a
        plain table.
        """
        parent = self.relations.get(rel.parent_id) if rel.parent_id is not None else None
        return parent is not None and parent.kind == "p"

    def leaves(self, rel_id: int) -> list[Relation]:
        """True partition leaves below a root or intermediate (or the leaf itself)."""
        rel = self.relations[rel_id]
        if rel.kind != "p":
            return [rel]
        out = []
        stack = [rel_id]
        while stack:
            for child in self.children.get(stack.pop(), []):
                if child.kind == "p":
                    stack.append(child.rel_id)
                else:
                    out.append(child)
        return sorted(out, key=lambda r: r.rel_id)

    def descendants(self, rel_id: int) -> list[Relation]:
        """Every relation below ``rel_id`` by parent links (inheritance included)."""
        out, stack = [], [rel_id]
        while stack:
            for child in self.children.get(stack.pop(), []):
                out.append(child)
                stack.append(child.rel_id)
        return out

    def root_of(self, rel_id: int) -> Relation:
        rel = self.relations[rel_id]
        while self.is_partition(rel):
            rel = self.relations[rel.parent_id]
        return rel

    def user_tables(self, dbs=None) -> list[Relation]:
        rels = [r for r in self.relations.values() if r.is_user_table]
        if dbs is not None:
            rels = [r for r in rels if r.db in set(dbs)]
        return sorted(rels, key=lambda r: r.rel_id)

    def definition_of(self, rel: Relation) -> list[Attribute]:
        """Columns of a relation, falling back to its partition root's."""
        cols = self.columns(rel.rel_id)
        if cols:
            return cols
        return self.columns(self.root_of(rel.rel_id).rel_id)


class Snapshot:
    """Reader for a snapshot folder (see module docstring)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    # ---- catalogs -------------------------------------------------------
    @cached_property
    def _relation_rows(self) -> list:
        return self.table("relations").collect()

    @cached_property
    def _attribute_rows(self) -> list:
        # Rows equal in (rel_id, attnum) are copies of one column.
        return self.table("attributes").dropDuplicates(["rel_id", "attnum"]).collect()

    def catalog(self, cluster: str = "source") -> Catalog:
        cache = self.__dict__.setdefault("_catalogs", {})
        if cluster in cache:
            return cache[cluster]
        rels = {}
        for r in self._relation_rows:
            if r["cluster"] != cluster:
                continue
            d = r.asDict(recursive=True)
            rels[d["rel_id"]] = Relation(
                rel_id=d["rel_id"], cluster=d["cluster"], db=d["db_name"], schema=d["schema_name"],
                name=d["rel_name"], kind=d["rel_kind"], parent_id=d["parent_id"], part_level=d["part_level"],
                part_strategy=d["part_strategy"], part_key=d["part_key"], bound_from=d["bound_from"],
                bound_to=d["bound_to"], bound_values=_tuple(d["bound_values"]), is_default=d["is_default"],
                dist_policy=d["dist_policy"], dist_keys=_tuple(d["dist_keys"]), storage=d["storage"],
                compress_type=d["compress_type"], compress_level=d["compress_level"], tablespace=d["tablespace"],
                est_rows=d["est_rows"], mod_count=d["mod_count"], last_ddl_at=d["last_ddl_at"],
                view_sql=d["view_sql"], seq=d["seq"], ext=d["ext"], select_roles=_tuple(d["select_roles"]),
                owner=d["owner"],
            )
        attrs: dict[int, list[Attribute]] = {}
        for a in self._attribute_rows:
            if a["rel_id"] not in rels:
                continue
            attrs.setdefault(a["rel_id"], []).append(Attribute(
                rel_id=a["rel_id"], attnum=a["attnum"], name=a["att_name"], type_text=a["type_text"],
                not_null=bool(a["not_null"]), default_expr=a["default_expr"], generated_expr=a["generated_expr"],
                collation=a["collation"], enum_labels=_tuple(a["enum_labels"]),
                select_roles=_tuple(a["select_roles"]), comment=a["att_comment"],
            ))
        for v in attrs.values():
            v.sort(key=lambda a: a.attnum)
        cat = Catalog(cluster, rels, attrs)
        cache[cluster] = cat
        return cat

    @property
    def source(self) -> Catalog:
        return self.catalog("source")

    @property
    def dest(self) -> Catalog:
        return self.catalog("dest")

    # ---- record streams -------------------------------------------------
    def raw_records(self, side: str = "source", rel_ids=None) -> DataFrame:
        name = "src_records" if side == "source" else "dst_records"
        df = self.table(name)
        if rel_ids is not None:
            df = df.filter(F.col("rel_id").isin([int(x) for x in rel_ids]))
        return df

    def records(self, side: str = "source", rel_ids=None) -> DataFrame:
        """Records of a cluster, one per distinct (rel_id, seg_id, line_no).

        Retried export blocks repeat lines exactly, so rows equal in the key are
        whole-row copies and ``distinct()`` keeps one of each: a hash aggregate
        with map-side combining (a key-only dedup would need ``first(rec)``,
        which Spark can only run as a sort aggregate).
        """
        return self.raw_records(side, rel_ids).select(*RECORD_KEY, "rec").distinct()

    def record_keys(self, side: str = "source", rel_ids=None) -> DataFrame:
        """The distinct record keys alone: enough to count rows, without moving any record text."""
        return self.raw_records(side, rel_ids).select(*RECORD_KEY).distinct()

    def materialize(self, side: str, rel_ids, folder: str) -> "RecordStore":
        """Deduplicate the records of ``rel_ids`` once and write them partitioned by ``rel_id``.

        Jobs that handle many tables one by one then read each table's own
        partition folder (partition pruning) instead of rescanning and
        deduplicating the whole stream per table.  The written table also cuts
        the lineage, so a retried task rereads it rather than the source.
        """
        path = f"{folder.rstrip('/')}/{side}_records"
        raw = self.raw_records(side, rel_ids).select(*RECORD_KEY, "rec")
        rows = {r["rel_id"]: r["count"] for r in raw.groupBy("rel_id").count().collect()}
        # Copies of a line share its task, so this one shuffle serves the dedup too.
        deal_by_table(raw, rows, ["seg_id", "line_no"]).distinct().drop("_task").write.partitionBy("rel_id").parquet(path)
        return RecordStore(self.spark, path)

    def records_source(self, side: str, rel_ids, folder: str | None = None):
        """A function ``ids -> records`` for jobs that read many tables separately.

        The records are deduplicated once into per-table partitions
        (:meth:`materialize`), and each call reads only its tables' partitions.
        """
        from ..session import job_folder

        ids = sorted({int(x) for x in rel_ids})
        return self.materialize(side, ids, folder or job_folder(self.spark, "records")).table

    def decoded(self, side: str, rel_ids, columns: list[Attribute], keep=("rel_id", "seg_id", "line_no"),
                with_fits: bool = False, strict: bool = False) -> DataFrame:
        """Records of ``rel_ids`` decoded by position into ``columns``' types."""
        return decode_records(self.records(side, rel_ids), columns, keep=keep, with_fits=with_fits, strict=strict)


def deal_by_table(records: DataFrame, rows: dict[int, int], together: list[str]) -> DataFrame:
    """Deal records to tasks of about equal size that hold few tables each; adds the column ``_task``.

    ``rows`` has the number of records of each table.  Tables are laid end to
    end and cut into tasks, so a large one is split over many and small ones
    share one: memory does not grow with the tables, and neither do their files
    get small.  Records of a table with equal ``together`` columns share a task.
    """
    spark, total = records.sparkSession, sum(rows.values())
    size = min(ROWS_PER_TASK, max(FEWEST_ROWS_PER_TASK, -(-total // spark.sparkContext.defaultParallelism)))
    places, before = [], 0
    for rel_id, n in sorted(rows.items()):
        places.append((rel_id, before, n))
        before += n
    places = F.broadcast(spark.createDataFrame(places, "rel_id bigint, _before bigint, _rows bigint"))
    share = F.pmod(F.xxhash64(*together), F.lit(1 << 30)) / (1 << 30)
    task = F.floor((F.col("_before") + share * F.col("_rows")) / size).cast("int")
    placed = records.join(places, "rel_id", "left").select(*records.columns, task.alias("_task"))
    return placed.repartitionById(max(1, -(-total // size)), "_task")


class RecordStore:
    """Deduplicated records written partitioned by ``rel_id`` (see :meth:`Snapshot.materialize`)."""

    SCHEMA = "seg_id int, line_no bigint, rec string, rel_id bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def all(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def table(self, rel_ids) -> DataFrame:
        ids = [int(rel_ids)] if isinstance(rel_ids, int) else [int(x) for x in rel_ids]
        return self.all().filter(F.col("rel_id").isin(ids))

    def counts(self) -> dict[int, int]:
        return {r["rel_id"]: r["count"] for r in self.all().groupBy("rel_id").count().collect()}


def decode_records(records: DataFrame, columns: list[Attribute], keep=("rel_id", "seg_id", "line_no"),
                   with_fits: bool = False, text: bool = False, barrier: bool = True,
                   strict: bool = False) -> DataFrame:
    """Split export records and convert field ``i`` to column ``i``'s type.

    ``text=True`` keeps the field texts as strings instead of converting them.
    ``barrier`` parses inside a generator so that later filters on decoded
    values are not pushed below the parse (which would parse once per field
    the filter mentions); jobs that never filter decoded rows can turn it off.
    ``with_fits`` adds ``_nfields`` (field count), ``_fits`` (all fields convert
    and the count matches) and ``_bad`` (names of failing columns).
    ``strict`` fails the job on a value that does not convert, so that no job
    stores NULL in its place.
    """
    n = len(columns)
    # The parse runs inside a generator: filters on decoded values cannot be
    # pushed below it, so each record is parsed once, not once per field a
    # filter mentions.
    kept = [F.col(k) for k in keep if k in records.columns]
    parts = [split_fields(F.col("rec"), n).alias("_f")]
    if with_fits:
        # Only the fit flags need the shape checks (two regex passes per record).
        parts += [field_count(F.col("rec")).alias("_nfields"), quotes_balanced(F.col("rec")).alias("_balanced")]
    parsed = records.select(*kept, F.inline(F.array(F.struct(*parts)))) if barrier else records.select(*kept, *parts)
    outs: list[Column] = []
    fit_flags: list[tuple[str, Column]] = []
    for i, a in enumerate(columns, start=1):
        v = parsed["_f"][f"f{i}"]
        if text:
            outs.append(v.alias(a.name))
            continue
        value, fits = convert(v, a.ctype)
        if strict:
            message = F.concat(F.lit(f"column {a.name} ({a.type_text}) cannot hold: "), F.substring(v, 1, 100))
            value = F.when(fits, value).otherwise(F.raise_error(message).cast(a.ctype.spark_type))
        outs.append(value.alias(a.name))
        fit_flags.append((a.name, fits))
    cols = [F.col(k) for k in keep if k in records.columns] + outs
    if with_fits:
        shape_ok = (F.col("_nfields") == n) & F.col("_balanced")
        bad = F.filter(F.array(*[F.when(~f, F.lit(nm)) for nm, f in fit_flags]), lambda x: x.isNotNull()) \
            if fit_flags else F.array().cast("array<string>")
        cols += [F.col("_nfields"), shape_ok.alias("_shape_ok"), bad.alias("_bad"),
                 (shape_ok & (F.size(bad) == 0)).alias("_fits")]
    return parsed.select(*cols)
