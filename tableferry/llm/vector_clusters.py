"""Lloyd's clustering with vectors cut by dimension.

Each task holds a block of columns for some thousand vectors, and only the
matching slice of the centroids.  It gives exact partial distances; adding them
up over the column blocks gives whole distances, whose minimum is the cluster.
The labels go back to the column blocks, where each slice of the centroids is
updated by itself.  So vectors move once, before the first round, and no task
needs a whole vector or a whole centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.workspace import written

#: Columns of a block, and bytes of partial distances for one block of vectors.
COLUMNS, BLOCK_BYTES = 32, 1 << 19
#: Components are whole numbers of 1/1024, below 2 ** 27, so that every distance fits in 64 bits.
SCALE, LARGEST = 1024, 1 << 27
RESULT = "id bigint, cluster int, distance bigint"


def whole_numbers(vector: Column, width: int) -> Column:
    """The components as integers; null unless there are ``width`` of them, all usable."""
    scaled = F.transform(vector.cast("array<double>"), lambda x: F.floor(SCALE * F.when(F.abs(x) < LARGEST // SCALE, x)).cast("int"))
    return F.when((F.size(vector) == width) & F.forall(scaled, lambda x: x.isNotNull()), scaled)


def column_blocks(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """One row for up to ``rows`` vectors: their ids, and their values cut into blocks of columns."""
    cuts = [*range(0, width, COLUMNS), width]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                values = part.column("vector").flatten().to_numpy().reshape(-1, width)
                slices = [values[:, a:b].astype("<i4").tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array([part.column("id").cast(pa.int64()).to_pylist()], pa.list_(pa.int64())), pa.array([slices], pa.list_(pa.binary()))], names=["ids", "slices"])

    gathered = vectors.mapInArrow(gather, "ids array<bigint>, slices array<binary>")
    return written(gathered.withColumn("block", F.monotonically_increasing_id()), "column-blocks")


def partial_distances(values: bytes, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centroid within one block of columns."""
    x = np.frombuffer(values, "<i4").astype(np.int64).reshape(-1, centroids.shape[1])
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and distance of the nearest centroid; ties go to the smaller number."""
    label = distances.argmin(axis=1)
    return label.astype(np.int32), distances[np.arange(len(label)), label]


def members(values: bytes, label: np.ndarray, clusters: int) -> np.ndarray:
    """Sum of the rows of each cluster, and in the last column their number."""
    x = np.frombuffer(values, "<i4").astype(np.int64).reshape(len(label), -1)
    total = np.zeros((clusters, x.shape[1] + 1), np.int64)
    np.add.at(total, label, np.pad(x, ((0, 0), (0, 1)), constant_values=1))
    return total


def updated(centroids: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Means, rounded down; a centroid without members stays."""
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)


def cluster_vectors(vectors: DataFrame, width: int, clusters: int = 8, rounds: int = 10, seed: str = "0") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) for each vector of ``width`` usable components.

    ``vectors`` holds (id, vector).  Components count in whole 1/1024, rounded
    down, so results are exact and do not depend on the order of sums.  The
    first centroids are the vectors whose ids have the smallest hashes together
    with ``seed``.  Distances are squared and in those units, an inertia is
    their sum (null beyond 64 bits).  Vectors of another width, or with a null,
    infinite or NaN component, or one beyond 131,071, take no part.  Repeated
    rows are vectors of their own; a null id is never a first centroid.  With
    fewer vectors than ``clusters`` there are fewer clusters; an empty table
    gives no rows.
    """
    spark = vectors.sparkSession
    ready = vectors.select(F.col("id").cast("bigint"), whole_numbers(F.col("vector"), width).alias("vector")).where("vector is not null")
    named = ready.where("id is not null").withColumn("rank", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256))
    centroids = np.array([r["vector"] for r in named.orderBy("rank", "vector").limit(clusters).collect()], np.int64).reshape(-1, width)
    clusters = len(centroids)
    if not clusters:
        return spark.createDataFrame([], f"{RESULT}, cluster_inertia bigint, inertia bigint, centroid array<bigint>")

    blocks = column_blocks(ready, width, max(1, BLOCK_BYTES // (8 * clusters)))
    shards = -(-width // COLUMNS)
    tasks = max(min(spark.sparkContext.defaultParallelism, blocks.count() * shards), blocks.count() * shards // 64)
    held = blocks.select("block", "slices").rdd.flatMap(lambda r: [((r[0], k), bytes(values)) for k, values in enumerate(r[1])]).partitionBy(tasks)
    slices = dict(enumerate(np.split(centroids, range(COLUMNS, width, COLUMNS), axis=1)))

    def labels(slices: dict[int, np.ndarray]):
        parts = held.map(lambda b: (b[0][0], partial_distances(b[1], slices[b[0][1]])))
        return parts.reduceByKey(np.add, tasks).mapValues(nearest)

    for _ in range(rounds):
        sent = labels(slices).flatMap(lambda b: [((b[0], k), b[1][0]) for k in range(shards)]).partitionBy(tasks)
        totals = held.join(sent, tasks).map(lambda b: (b[0][1], members(*b[1], clusters))).reduceByKey(np.add, shards)
        slices = totals.map(lambda t, slices=slices: (t[0], updated(slices[t[0]], t[1]))).collectAsMap()

    final = spark.createDataFrame(labels(slices).map(lambda b: (b[0], b[1][0].tolist(), b[1][1].tolist())), "block bigint, cluster array<int>, distance array<bigint>")
    found = final.join(blocks.select("block", "ids"), "block").select(F.inline(F.arrays_zip("ids", "cluster", "distance"))).withColumnRenamed("ids", "id")
    found = written(found, "vector-clusters")
    sums = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    centroids = np.concatenate([slices[k] for k in range(shards)], axis=1)
    # One row for each cluster, whose number the caller sets.
    described = spark.createDataFrame([(k, c) for k, c in enumerate(centroids.tolist())], "cluster int, centroid array<bigint>").join(sums, "cluster")
    described = described.crossJoin(sums.agg(F.try_sum("cluster_inertia").alias("inertia")))
    return found.join(F.broadcast(described), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
