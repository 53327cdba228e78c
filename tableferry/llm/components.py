"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.workspace import written


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); the component is its smallest id.

    Links are rewired towards the smallest neighbour until nothing changes: first
    each node's larger neighbours, then its smaller ones.  Both steps only need
    the minimum of a node's neighbours, so a node with very many links is summed
    up before it is shuffled.  The number of rounds grows with the logarithm of
    a component's size.
    """
    pairs, before = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links"), None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("of"), F.least("a", "b").alias("least"))
        large = both.join(least, F.col("a") == F.col("of")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = written(large.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "of")
        small = large.join(least, F.col("a") == F.col("of")).select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        pairs = written(small.union(least).where("a != b").distinct(), "links")
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
