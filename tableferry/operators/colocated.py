"""Large tables stored by a common key, and joined as they are stored."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..sources.snapshot import Snapshot
from .layout import gathered
from .profile import SUBSCRIBERS, USAGE, table_rows

BUCKETS = 64


def store_by_key(df: DataFrame, key: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write ``df`` as a table bucketed and sorted by ``key``, and read it back.

    Aggregates and joins on the key of tables with as many buckets then need no
    shuffle.  Equal keys share a bucket; a frequent key makes a large one, which
    several tasks may write.
    """
    name = f"by_{key}_{uuid.uuid4().hex}"
    gathered(df, [key]).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def usage_by_subscriber(usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per account: its subscriber rows, usage rows and their amount; accounts of either side, NULL keys left out.

    Both sides are summed up before they meet, so repeated ids multiply nothing.
    """
    used = usage.where("acct_id IS NOT NULL").groupBy("acct_id").agg(F.count("*").alias("usage_rows"), F.sum("amount").alias("amount"))
    known = subscribers.where("id IS NOT NULL").groupBy(F.col("id").alias("acct_id")).agg(F.count("*").alias("subscribers"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return known.join(used, "acct_id", "full_outer").select("acct_id", zero("subscribers"), zero("usage_rows"), F.col("amount").cast("decimal(22,2)"))


def join_colocated_tables(spark: SparkSession, folder: str, root: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Store usage by account and subscribers by id, then match them without moving either again."""
    snap, root = Snapshot(spark, folder), root or session.job_folder(spark, "join_colocated_tables")
    usage = store_by_key(table_rows(snap, USAGE, keep=(), strict=True), "acct_id", f"{root}/usage", buckets)
    subscribers = store_by_key(table_rows(snap, SUBSCRIBERS, keep=(), strict=True), "id", f"{root}/subscribers", buckets)
    return usage_by_subscriber(usage, subscribers)
