"""The destination cluster as it stands, plus what this run has published.

Existing destination tables are described by the destination catalog and hold
the rows of its record stream until a job publishes new rows for them into the
:class:`~tableferry.plans.warehouse.Warehouse`; from then on the warehouse
copy is the table.  Tables a job creates exist only in the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .. import session
from ..sources.snapshot import Attribute, Catalog, Relation, Snapshot, decode_records
from .warehouse import Warehouse

Key = tuple[str, str, str]


def spark_schema(columns: list[Attribute]) -> T.StructType:
    fields = []
    for a in columns:
        meta = {"type_text": a.type_text}
        if a.default_expr is not None:
            meta["default"] = a.default_expr
        if a.generated_expr is not None:
            meta["generated"] = a.generated_expr
        if a.comment is not None:
            meta["comment"] = a.comment
        if a.collation is not None:
            meta["collation"] = a.collation
        fields.append(T.StructField(a.name, T.DataType.fromDDL(a.ctype.spark_type), not a.not_null, meta))
    return T.StructType(fields)


def attributes_from_schema(schema_json: dict) -> list[Attribute]:
    out = []
    for i, f in enumerate(schema_json["fields"], start=1):
        m = f.get("metadata", {})
        out.append(Attribute(rel_id=-1, attnum=i, name=f["name"], type_text=m.get("type_text", "text"),
                             not_null=not f.get("nullable", True), default_expr=m.get("default"),
                             generated_expr=m.get("generated"), collation=m.get("collation"),
                             comment=m.get("comment")))
    return out


def table_properties(cat: Catalog, rel: Relation) -> dict:
    """What a definition keeps besides columns: kind, distribution, storage and place in a partition tree."""
    parent = cat.relations.get(rel.parent_id)
    return {"rel_kind": rel.kind, "dist_policy": rel.dist_policy, "dist_keys": rel.dist_keys, "storage": rel.storage,
            "tablespace": rel.tablespace, "parent_name": parent.name if parent else None,
            "part_strategy": rel.part_strategy, "part_key": rel.part_key, "bound_from": rel.bound_from,
            "bound_to": rel.bound_to, "bound_values": rel.bound_values, "is_default": rel.is_default}


class Destination:
    def __init__(self, snap: Snapshot, warehouse: Warehouse):
        self.snap = snap
        self.wh = warehouse
        self.catalog = snap.dest

    def relation(self, key: Key) -> Relation | None:
        return self.catalog.by_name(*key)

    def exists(self, key: Key) -> bool:
        return self.relation(key) is not None or self.wh.has_table(key)

    def columns(self, key: Key) -> list[Attribute] | None:
        if self.wh.has_table(key):
            d = self.wh.definition(key)
            if d is not None:
                return attributes_from_schema(d["schema"])
        rel = self.relation(key)
        if rel is not None:
            return self.catalog.definition_of(rel)
        return None

    def properties(self, key: Key) -> dict:
        d = self.wh.definition(key)
        if d is not None:
            return d.get("properties", {})
        rel = self.relation(key)
        if rel is None:
            return {}
        return table_properties(self.catalog, rel)

    def rows(self, key: Key) -> DataFrame | None:
        """Current rows of a destination table, typed by its definition; None when there is no such table."""
        cols = self.columns(key)
        if self.wh.has_data(key):
            schema = spark_schema([c for c in cols if not c.generated_expr]) if cols else None
            return self.wh.read(key, schema=schema)
        rel = self.relation(key)
        exported = [c for c in (cols or []) if not c.generated_expr]
        if rel is None:
            return None if cols is None else self.snap.spark.createDataFrame([], spark_schema(exported))
        ids = [leaf.rel_id for leaf in self.catalog.leaves(rel.rel_id)]
        return decode_records(self.snap.records("dest", ids), exported, keep=())

    def row_count(self, key: Key) -> int:
        df = self.rows(key)
        return 0 if df is None else df.count()

    def row_counts(self, keys: list[Key]) -> list[int]:
        """Rows of several destination tables: one aggregation for those still in the record stream."""
        leaves = {k: [x.rel_id for x in self.catalog.leaves(self.relation(k).rel_id)]
                  for k in keys if not self.wh.has_data(k) and self.relation(k) is not None}
        ids = sorted({i for v in leaves.values() for i in v})
        streamed = {r["rel_id"]: r["count"] for r in
                    self.snap.record_keys("dest", ids).groupBy("rel_id").count().collect()} if ids else {}
        return session.run_concurrently(
            lambda k: sum(streamed.get(i, 0) for i in leaves[k]) if k in leaves else self.row_count(k), keys)

    def adopt(self, run_id, key: Key) -> None:
        """Bring an existing table's current rows into the warehouse (before an append)."""
        if self.wh.has_data(key) or self.relation(key) is None:
            return
        cols = [c for c in self.columns(key) if not c.generated_expr]
        self.wh.create(key, spark_schema(cols), properties=self.properties(key))
        current = self.rows(key)
        staged = self.wh.stage(run_id, key, current)
        self.wh.publish(run_id, staged, mode="overwrite")
