"""A destination warehouse: tables as folders, loaded through staging.

Layout under a root folder (any Hadoop file system)::

    <root>/tables/<db>/<schema>/<table>/     published data (Parquet by default)
    <root>/staging/<run>/<db>/<schema>/<table>/
    <root>/trash/<run>/<id>/                  replaced data, moved aside (never deleted)
    <root>/intents/<run>-<n>.json             a swap in progress, for recovery

A load writes to staging while an :class:`~pyspark.sql.Observation` counts the
rows going in; the staged files are then counted again from storage, so the
validation compares two independent numbers.  Publishing replaces the table
folder by two renames recorded in an intent file, which :meth:`recover`
completes after a crash.  Appends move staged files in under names that carry
the run id, so rerunning the same run adds nothing twice.

Names may hold spaces, dots or other characters; each name part is escaped
into a safe folder name.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_SAFE = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_-")


def encode_name(part: str) -> str:
    """Escape a name part for use as a folder name (reversible, never hidden)."""
    out = []
    for i, ch in enumerate(part):
        if ch in _SAFE and not (i == 0 and ch == "_"):
            out.append(ch)
        else:
            out.append("".join(f"~{b:02x}" for b in ch.encode("utf-8")))
    return "".join(out) or "~"


class FileSystem:
    """The few Hadoop file-system calls the warehouse needs, through the JVM."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _p(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._p(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._p(path)
        fs.mkdirs(p)

    def rename(self, src: str, dst: str) -> None:
        fs, s = self._p(src)
        _, d = self._p(dst)
        parent = d.getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        if not fs.rename(s, d):
            raise OSError(f"rename failed: {src} -> {dst}")

    def write_text(self, path: str, text: str) -> None:
        fs, p = self._p(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        fs, p = self._p(path)
        stream = fs.open(p)
        try:
            data = self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        finally:
            stream.close()
        return bytes(data).decode("utf-8")

    def list(self, path: str) -> list[str]:
        fs, p = self._p(path)
        if not fs.exists(p):
            return []
        return [str(s.getPath().toString()) for s in fs.listStatus(p)]

    def data_files(self, path: str) -> list[str]:
        """Data files below ``path`` (recursive), skipping hidden and marker files."""
        fs, p = self._p(path)
        if not fs.exists(p):
            return []
        out = []
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            name = st.getPath().getName()
            rel = str(st.getPath().toString())[len(str(fs.makeQualified(p).toString())):]
            if any(seg.startswith(("_", ".")) for seg in rel.strip("/").split("/")):
                continue
            if name.startswith(("_", ".")):
                continue
            out.append(str(st.getPath().toString()))
        return sorted(out)


@dataclass
class Staged:
    """A load written to staging: where, and the rows counted on the write."""

    key: tuple[str, str, str]
    path: str
    rows_written: int
    metrics: dict


class Warehouse:
    """Destination tables under ``root`` with staged, validated publishing."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.fs = FileSystem(spark)

    # ---- paths ----------------------------------------------------------
    def _rel(self, key) -> str:
        return "/".join(encode_name(p) for p in key)

    def table_path(self, key) -> str:
        return f"{self.root}/tables/{self._rel(key)}"

    def data_path(self, key) -> str:
        return f"{self.table_path(key)}/data"

    def stage_path(self, run_id, key) -> str:
        return f"{self.root}/staging/{run_id}/{self._rel(key)}/{uuid.uuid4().hex[:12]}"

    def trash_path(self, run_id) -> str:
        return f"{self.root}/trash/{run_id}/{uuid.uuid4().hex[:12]}"

    # ---- definitions ----------------------------------------------------
    def create(self, key, schema, partition_by=(), properties=None, if_absent=True) -> None:
        """Record a table definition (Spark schema JSON plus layout properties)."""
        path = f"{self.table_path(key)}/_definition.json"
        if if_absent and self.fs.exists(path):
            return
        doc = {"name": list(key), "schema": json.loads(schema.json()), "partition_by": list(partition_by),
               "properties": properties or {}}
        self.fs.write_text(path, json.dumps(doc, sort_keys=True))

    def create_namespace(self, parts) -> None:
        """Record a database or schema (a folder with a marker file)."""
        path = f"{self.root}/tables/{self._rel(tuple(parts))}/_namespace.json"
        if not self.fs.exists(path):
            self.fs.write_text(path, json.dumps({"name": list(parts)}))

    def definition(self, key) -> dict | None:
        path = f"{self.table_path(key)}/_definition.json"
        if not self.fs.exists(path):
            return None
        return json.loads(self.fs.read_text(path))

    def has_table(self, key) -> bool:
        return self.fs.exists(f"{self.table_path(key)}/_definition.json") or self.fs.exists(self.data_path(key))

    def has_data(self, key) -> bool:
        return self.fs.exists(self.data_path(key))

    # ---- loading --------------------------------------------------------
    def stage(self, run_id, key, df: DataFrame, partition_by=(), compression=None, fmt=None,
              extra_metrics=(), repartition=None, coalesce=None, options=None, columns=None) -> Staged:
        """Write ``df`` to staging, counting rows (and ``extra_metrics``) on the write.

        ``columns`` selects what is written after the metrics are observed, so
        validation flags can be counted without being stored.
        """
        path = self.stage_path(run_id, key)
        obs = Observation(f"stage-{uuid.uuid4().hex}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra_metrics)
        if columns is not None:
            observed = observed.select(*columns)
        if repartition is not None:
            observed = observed.repartition(*repartition) if isinstance(repartition, (list, tuple)) \
                else observed.repartition(repartition)
        if coalesce is not None:
            observed = observed.coalesce(coalesce)
        w = observed.write.mode("overwrite").format(fmt or self.fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        if compression:
            w = w.option("compression", compression)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save(path)
        metrics = obs.get
        return Staged(key, path, int(metrics.get("rows", 0)), dict(metrics))

    def count_staged(self, staged: Staged, fmt=None, schema=None) -> int:
        """Rows in the staged files, counted from storage (not from the input)."""
        return self.read_path(staged.path, fmt=fmt, schema=schema).count()

    def read_path(self, path: str, fmt=None, schema=None) -> DataFrame:
        r = self.spark.read.format(fmt or self.fmt)
        if schema is not None:
            r = r.schema(schema)
        return r.load(path)

    def _intent(self, run_id, doc) -> str:
        path = f"{self.root}/intents/{run_id}-{uuid.uuid4().hex[:8]}.json"
        self.fs.write_text(path, json.dumps(doc))
        return path

    def publish(self, run_id, staged: Staged, mode: str = "overwrite", sub: str | None = None) -> None:
        """Make staged rows the table's rows (``overwrite``) or add them (``append``).

        ``sub`` narrows an overwrite to one sub-folder of the data, such as one
        partition ``leaf=name``.
        """
        data = self.data_path(staged.key)
        if mode == "append":
            self._publish_append(run_id, staged, data)
            return
        target = f"{data}/{sub}" if sub else data
        source = f"{staged.path}/{sub}" if sub else staged.path
        trash = self.trash_path(run_id)
        intent = self._intent(run_id, {"source": source, "target": target, "trash": trash})
        self._swap(source, target, trash)
        self.fs.rename(intent, intent.replace("/intents/", "/intents-done/"))

    def _swap(self, source: str, target: str, trash: str) -> None:
        """Move the current data aside, then the staged data in (resumable)."""
        if not self.fs.exists(source):
            return
        if self.fs.exists(target):
            self.fs.rename(target, trash if not self.fs.exists(trash) else self.trash_path("recovered"))
        self.fs.rename(source, target)

    def _publish_append(self, run_id, staged: Staged, data: str) -> None:
        marker = f"{self.table_path(staged.key)}/_appended/{run_id}"
        if self.fs.exists(marker):
            return
        prefix = f"run{run_id}-"
        # A half-finished earlier attempt of this run left files with our prefix:
        # move them aside before moving the new attempt's files in.
        leftovers = [f for f in self.fs.data_files(data) if f.rsplit("/", 1)[-1].startswith(prefix)]
        if leftovers:
            trash = self.trash_path(run_id)
            for i, f in enumerate(leftovers):
                self.fs.rename(f, f"{trash}/{i}-{f.rsplit('/', 1)[-1]}")
        base = self.fs._p(staged.path)[0].makeQualified(self.fs._p(staged.path)[1]).toString()
        for f in self.fs.data_files(staged.path):
            rel = f[len(str(base)):].strip("/")
            folder, _, name = rel.rpartition("/")
            dest = f"{data}/{folder}/{prefix}{name}" if folder else f"{data}/{prefix}{name}"
            self.fs.rename(f, dest)
        self.fs.write_text(marker, "")

    def recover(self, run_id=None) -> int:
        """Finish swaps that a crash interrupted; returns how many were finished.

        With ``run_id`` only that run's swaps: those of others may still be
        under way.  Without it, no run may be working on this warehouse.
        """
        done = 0
        for path in self.fs.list(f"{self.root}/intents"):
            if run_id is not None and not path.rsplit("/", 1)[-1].startswith(f"{run_id}-"):
                continue
            doc = json.loads(self.fs.read_text(path))
            self._swap(doc["source"], doc["target"], doc["trash"])
            self.fs.rename(path, path.replace("/intents/", "/intents-done/"))
            done += 1
        return done

    def read(self, key, schema=None) -> DataFrame:
        """A table's rows; without ``schema`` the recorded definition's is used when there is one."""
        if schema is None:
            schema = self.defined_schema(key)
        return self.read_path(self.data_path(key), schema=schema)

    def defined_schema(self, key):
        """The table's schema from its definition, partition columns (as strings) included."""
        from pyspark.sql import types as T

        d = self.definition(key)
        if d is None:
            return None
        schema = T.StructType.fromJson(d["schema"])
        for p in d.get("partition_by", []):
            if p not in schema.fieldNames():
                schema = schema.add(p, T.StringType())
        return schema

    def files(self, key) -> list[str]:
        return self.fs.data_files(self.data_path(key))
