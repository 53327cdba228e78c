"""Views over migrated tables: dependency order, rebuild, materialize.

A view's stored SQL names relations as ``schema.name``; those in the same
database are its dependencies.  Views are created in Spark's catalog, each after
what it reads, over the published files of the migrated tables; materialized
views are written as tables through staging with a validated count.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators.profile import table_rows
from ..sources.snapshot import SYSTEM_DATABASES, SYSTEM_SCHEMAS, Catalog, Relation, Snapshot
from .copy import CopyRun, create_schemas, open_warehouse, same_name_tasks
from .destination import spark_schema, table_properties
from .warehouse import Warehouse

_IDENT = r'(?:"((?:[^"]|"")+)"|([A-Za-z_][A-Za-z_0-9$]*))'
QUALIFIED_NAME = re.compile(_IDENT + r"\s*\.\s*" + _IDENT)


def _name(quoted, bare):
    return quoted.replace('""', '"') if quoted is not None else bare


def references(cat: Catalog, view: Relation) -> list[Relation]:
    """Relations of the same database that a view's SQL names as ``schema.name``."""
    out = []
    for m in QUALIFIED_NAME.finditer(view.view_sql or ""):
        rel = cat.by_name(view.db, _name(m.group(1), m.group(2)), _name(m.group(3), m.group(4)))
        if rel is not None and rel not in out:
            out.append(rel)
    return out


def user_views(relations: DataFrame) -> DataFrame:
    return relations.where(F.col("rel_kind").isin("v", "m") & ~F.col("db_name").isin(*SYSTEM_DATABASES)
                           & ~F.col("schema_name").isin(*SYSTEM_SCHEMAS) & ~F.startswith("schema_name", F.lit("pg_")))


def view_reads(relations: DataFrame) -> DataFrame:
    """``(rel_id, reads)``: each view with every other view of its database that its SQL names."""
    views = user_views(relations)
    named = views.select("rel_id", "db_name", F.explode(F.regexp_extract_all("view_sql", F.lit(QUALIFIED_NAME.pattern), 0)).alias("n"))

    def part(quoted):
        text, bare = (F.regexp_extract("n", QUALIFIED_NAME.pattern, i) for i in (quoted, quoted + 1))
        return F.when(bare != "", bare).otherwise(F.replace(text, F.lit('""'), F.lit('"')))

    names = named.select("rel_id", "db_name", part(1).alias("schema_name"), part(3).alias("rel_name"))
    read = views.select(F.col("rel_id").alias("reads"), "db_name", "schema_name", "rel_name")
    return names.join(read, ["db_name", "schema_name", "rel_name"]).select("rel_id", "reads").distinct()


def view_rebuild_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each view with its rebuild level: 0 when it reads no view, else one more than the highest it reads.

    Each pass raises the views that read one of the level before; a view above
    as many levels as there are views is part of a cycle.
    """
    relations = Snapshot(spark, folder).table("relations").where(F.col("cluster") == "source")
    return view_levels(user_views(relations).select("rel_id").distinct(), view_reads(relations))


def view_levels(views: DataFrame, reads: DataFrame) -> DataFrame:
    levels, reads = session.cut(views.withColumn("level", F.lit(0))), session.cut(reads)
    n_views, frontier, level = levels.count(), levels, 0
    while not frontier.isEmpty():
        level += 1
        if level > n_views:
            raise ValueError("views depend on each other in a cycle")
        below = frontier.select(F.col("rel_id").alias("reads"))
        frontier = session.cut(reads.join(below, "reads").select("rel_id").distinct().withColumn("level", F.lit(level)))
        levels = levels.unionByName(frontier)
    return levels.groupBy("rel_id").agg(F.max("level").alias("level"))


def spark_name(key) -> str:
    """A relation's name in Spark's catalog, which has two levels and few letters: database and schema share one."""
    db, schema, name = ("".join(c if c in ascii_lowercase + digits + "_" else f"_x{ord(c):x}" for c in part) for part in key)
    return f"{db}__{schema}.{name}"


def migrated_table_sql(wh: Warehouse, keys, columns) -> str:
    """SQL reading the published rows of one table, or of all leaves of a partitioned one."""
    names = ", ".join(f"`{c.name}`" for c in columns)
    parts = [f"SELECT {names} FROM parquet.`{wh.data_path(k)}`" for k in keys if wh.has_data(k)]
    nulls = ", ".join(f"CAST(NULL AS {c.ctype.spark_type}) AS `{c.name}`" for c in columns)
    return " UNION ALL ".join(parts) or f"SELECT {nulls} WHERE false"


def create_views(spark: SparkSession, cat: Catalog, targets: list[Relation], table_sql, rename=lambda key: key) -> dict[int, str]:
    """Create relations in Spark's catalog under their destination names, each after those it reads.

    ``table_sql(relation)`` gives the SQL that reads a migrated table.  Returns
    the catalog name of every relation created, by ``rel_id``.
    """
    created: dict[int, str] = {}
    open_views: set[int] = set()

    def create(rel: Relation) -> None:
        if rel.rel_id in created:
            return
        if rel.rel_id in open_views:
            raise ValueError(f"views depend on each other in a cycle: {rel.full_name}")
        open_views.add(rel.rel_id)
        for read in references(cat, rel):
            create(read)

        def renamed(m):
            read = cat.by_name(rel.db, _name(m.group(1), m.group(2)), _name(m.group(3), m.group(4)))
            return created[read.rel_id] if read is not None else m.group(0)

        name = spark_name(rename(rel.full_name))
        sql = QUALIFIED_NAME.sub(renamed, rel.view_sql) if rel.kind in ("v", "m") else table_sql(rel)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]} LOCATION '{session.job_folder(spark, 'catalog')}'")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
        created[rel.rel_id] = name

    for t in targets:
        create(t)
    return created


def rebuild(spark: SparkSession, snap: Snapshot, wh: Warehouse, view) -> DataFrame:
    """Migrate the tables that a view reads, create it and the views it reads, and evaluate it."""
    def table_sql(rel: Relation) -> str:
        wh.publish(1, wh.stage(1, rel.full_name, table_rows(snap, rel.full_name, keep=(), strict=True)))
        return migrated_table_sql(wh, [rel.full_name], snap.source.exported_columns(rel.rel_id))

    rel = snap.source.by_name(*view)
    return spark.table(create_views(spark, snap.source, [rel], table_sql)[rel.rel_id])


def rebuild_views(spark: SparkSession, folder: str, view=("billing", "public", "v_usage_monthly"),
                  root: str | None = None) -> DataFrame:
    """Recreate a view over the migrated tables and evaluate it."""
    df = rebuild(spark, Snapshot(spark, folder), open_warehouse(spark, "rebuild_views", root), view)
    return df.select(F.col("year").cast("int"), F.col("month").cast("int"), F.col("n_rows").cast("bigint"),
                     F.col("total").cast("decimal(22,2)"))


def rebuild_nested_views(spark: SparkSession, folder: str, view=("billing", "public", "v_usage_top_accts"),
                         root: str | None = None) -> DataFrame:
    """Recreate a view that reads another view, after its dependency, and evaluate it."""
    df = rebuild(spark, Snapshot(spark, folder), open_warehouse(spark, "rebuild_nested_views", root), view)
    return df.select(F.col("acct_id").cast("bigint"), F.col("n_rows").cast("bigint"))


def materialize_views(spark: SparkSession, folder: str, view=("billing", "public", "mv_disputed"),
                      root: str | None = None) -> DataFrame:
    """Fill a materialized view from its definition: stage, validate the count, publish, read back."""
    wh = open_warehouse(spark, "materialize_views", root)
    df = rebuild(spark, Snapshot(spark, folder), wh, view)
    staged = wh.stage(1, view, df)
    read_back = wh.count_staged(staged)
    if read_back != staged.rows_written:
        raise RuntimeError(f"materialized view {view}: wrote {staged.rows_written} rows, read back {read_back}")
    wh.publish(1, staged)
    return wh.read(view).select(F.col("id").cast("bigint"), F.col("acct_id").cast("bigint"),
                                F.col("amount").cast("decimal(12,2)"))


REPORTING = (("billing", "public", "v_usage_top_accts"), ("billing", "public", "usage"),
             ("billing", "public", "v_usage_monthly"), ("billing", "public", "v_usage_acct"))


def copy_tables_and_views(spark: SparkSession, folder: str, names=REPORTING, target: str = "reporting",
                          root: str | None = None) -> DataFrame:
    """Copy tables and the views over them into another schema, where the views read the copies; rows of each."""
    snap = Snapshot(spark, folder)
    cat, wh = snap.source, open_warehouse(spark, "copy_tables_and_views", root)
    listed = [cat.by_name(*n) for n in names]
    schemas = {r.schema: target for r in listed}
    for db in {r.db for r in listed}:
        wh.create_namespace((db, target))

    def rename(key):
        return key[0], schemas.get(key[1], key[1]), key[2]

    leaves = [leaf for r in listed if r.kind in ("r", "p") for leaf in cat.leaves(r.rel_id)]
    CopyRun(spark, snap, wh).run(same_name_tasks(leaves, schema_map=schemas))
    created = create_views(spark, cat, listed, lambda rel: migrated_table_sql(
        wh, [rename(leaf.full_name) for leaf in cat.leaves(rel.rel_id)], cat.exported_columns(rel.rel_id)), rename)
    rows = session.run_concurrently(lambda r: (r.name, r.kind, spark.table(created[r.rel_id]).count()), listed)
    return spark.createDataFrame(rows, "dst_name string, rel_kind string, rows bigint")


def create_database_structure(spark: SparkSession, folder: str, database: str = "billing", target: str = "billing_v3",
                              root: str | None = None) -> DataFrame:
    """Create a database without rows: schemas, tables, partition trees, views, sequences and external tables.

    Each definition keeps what the source's catalog says; the result is read
    back from the definitions written.
    """
    snap = Snapshot(spark, folder)
    cat, wh = snap.source, open_warehouse(spark, "create_database_structure", root)
    create_schemas(cat, wh, [database], {database: target})
    scope = sorted((r for r in cat.relations.values() if r.db == database and r.is_user_object), key=lambda r: r.rel_id)
    done: set[int] = set()

    def create(rel: Relation) -> None:
        if rel.rel_id in done:
            return
        done.add(rel.rel_id)
        for read in references(cat, rel):
            create(read)
        wh.create((target, rel.schema, rel.name), spark_schema(cat.columns(rel.rel_id)), properties=table_properties(cat, rel) | {
            "source_id": rel.rel_id, "view_sql": rel.view_sql, "sequence": rel.seq, "external": rel.ext})

    for rel in scope:
        create(rel)
    rows = []
    for rel in scope:
        definition = wh.definition((target, rel.schema, rel.name))
        p = definition["properties"]
        columns = None if p["rel_kind"] in ("v", "S") else len(definition["schema"]["fields"])
        rows.append((p["source_id"], *definition["name"][1:], *[p[k] for k in (
            "rel_kind", "parent_name", "part_strategy", "part_key", "bound_from", "bound_to", "bound_values", "is_default",
            "dist_policy", "dist_keys")], columns))
    return spark.createDataFrame(rows, "src_rel_id bigint, dst_schema string, dst_name string, rel_kind string, "
                                       "parent_name string, part_strategy string, part_key string, bound_from string, "
                                       "bound_to string, bound_values array<string>, is_default boolean, "
                                       "dist_policy string, dist_keys array<string>, n_columns int")
