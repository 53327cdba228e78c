"""Session settings and shared working folders.

Jobs that write take their working folder from the session's
``spark.checkpoint.dir``, which a cluster points at shared storage.  Only a
local session without that setting gets a fresh folder on local disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings jobs rely on: UTC session time, AQE with skew splitting."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When
    neither is set and the session runs in local mode, a fresh local folder is
    made and registered as the checkpoint dir; on a cluster it is an error.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="tableferry-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Change session settings for a while; not from several threads at once."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def small_reads(spark: SparkSession):
    """Let tasks read 32 MB of files at most, for writes into many folders: these sort all that a task reads."""
    return settings(spark, {"spark.sql.files.maxPartitionBytes": 32 << 20})


def run_concurrently(fn, items, jobs: int = 4) -> list:
    """Apply ``fn`` to each item from a small thread pool (one Spark job per item), keeping order.

    Spark schedules jobs submitted from several threads side by side, so many
    small per-table jobs overlap instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor

    items = list(items)
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(jobs, len(items)))) as pool:
        return list(pool.map(fn, items))


def cut(df):
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where several actions read the same reduced data: they then read the
    checkpoint instead of rescanning and reshuffling the source, and lost
    executors recompute nothing upstream of it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
