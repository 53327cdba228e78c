"""Nearest neighbours by cosine through low-dimensional stable projections.

Vectors of length one are projected onto a few Gaussian directions and kept in
a kd-tree.  Projected over true squared distance follows a chi-square
distribution, so once the next leaf lies far enough away in projection, a
closer vector beyond it is improbable and the search stops.  Every vector seen
before that is compared with the query in full.

The top of the tree is one for the whole table and deals its vectors into cells;
the rest is built where a cell is searched.  A query first searches the cell it
lies in, and is then sent only to the cells that the stopping test leaves open.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.workspace import written

DIRECTIONS = 8  # even, so that the chi-square distribution has a closed form
LEAF = 64
BLOCK = 8192
#: Probability with which a query's true neighbour is not cut off.
CERTAINTY = 0.995
SEED = 5
#: About how many vectors the cells are fitted on.
SAMPLE = 32_768
MOST_CELLS = 4096


def usable(vector: Column) -> Column:
    """Not null, every component finite, at least one not zero."""
    v = vector.cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & F.coalesce(finite, F.lit(False)) & F.coalesce(F.exists(v, lambda x: x != 0), F.lit(False))


def chi_square(x: np.ndarray, degrees: int = DIRECTIONS) -> np.ndarray:
    """Distribution function for an even number of degrees of freedom."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each kd-tree leaf: halve along the widest side until few are left."""
    open_, done = [np.arange(len(points))], []
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        axis = int(np.argmax(np.ptp(points[rows], axis=0)))
        rows = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
        open_ += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return done


@dataclass
class Cells:
    """The top of the kd-tree: where it halves, and the box and the share of the vectors of each cell."""

    nodes: np.ndarray  # axis, value, next node below the value, next node from it on; -1 - cell for a cell
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    @classmethod
    def fitted(cls, points: np.ndarray, wanted: int) -> Cells:
        """Halve along the widest side until there are about as many cells as wanted."""
        nodes, low, high, share = [], [], [], []

        def grow(rows: np.ndarray, box: np.ndarray, depth: int) -> int:
            spread = np.ptp(rows, axis=0) if len(rows) else np.zeros(DIRECTIONS)
            axis = int(np.argmax(spread))
            if not depth or not spread[axis]:
                low.append(box[0]), high.append(box[1]), share.append(len(rows) / max(len(points), 1))
                return -len(low)
            side = rows[:, axis]
            at = max(np.median(side), side[side > side.min()].min())
            at_node, below, above = len(nodes), box.copy(), box.copy()
            below[1, axis] = above[0, axis] = at
            nodes.append([axis, at, 0, 0])
            nodes[at_node][2:] = grow(rows[side < at], below, depth - 1), grow(rows[side >= at], above, depth - 1)
            return at_node

        grow(points, np.array([[-np.inf] * DIRECTIONS, [np.inf] * DIRECTIONS]), math.ceil(math.log2(max(wanted, 1))))
        return cls(np.array(nodes, float).reshape(-1, 4), np.array(low), np.array(high), np.array(share))

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell that each point lies in."""
        node = np.full(len(points), 0 if len(self.nodes) else -1)
        while (inner := np.flatnonzero(node >= 0)).size:
            axis, at, below, above = self.nodes[node[inner]].T
            node[inner] = np.where(points[inner, axis.astype(int)] < at, below, above)
        return -1 - node

    def open_to(self, points: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Which cells may hold a vector nearer to each point than the cosine it has found."""
        away = np.zeros((len(points), len(self.low)))
        for k in range(DIRECTIONS):
            at = points[:, k, None]
            away += np.maximum(np.maximum(self.low[:, k] - at, at - self.high[:, k]), 0) ** 2
        return chi_square(away / np.maximum(2 - 2 * least, 1e-12)[:, None]) <= CERTAINTY


class Block:
    """Vectors of one width, scaled by powers of two so that no norm overflows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.given = vectors
        vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        directions = np.random.default_rng(SEED).standard_normal((vectors.shape[1], DIRECTIONS))
        self.points = vectors / self.norms[:, None] @ directions

    def index(self) -> None:
        """Order the rows by leaf and keep each leaf's box."""
        rows = leaves(self.points)
        order = np.concatenate(rows)
        self.ids, self.vectors, self.norms, self.points = self.ids[order], self.vectors[order], self.norms[order], self.points[order]
        self.ends = np.cumsum([len(r) for r in rows])
        starts = self.ends - [len(r) for r in rows]
        self.low, self.high = np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts)

    def nearest(self, queries: Block, least: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id, and the ids and cosines of its nearest rows here.

        ``least`` is the cosine that each query's neighbours found elsewhere have, -1 for none.
        """
        starts = np.concatenate([[0], self.ends[:-1]])
        for q, vector, norm, point, found in zip(queries.ids.tolist(), queries.vectors, queries.norms, queries.points, least.tolist(), strict=True):
            away = (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)
            order, at, step = np.argsort(away), 0, 2
            ids, scores = np.zeros(0, np.int64), np.zeros(0)
            while at < len(order):
                if len(ids) == count or found > -1:
                    reach = max(2 - 2 * max(found, scores[-1] if len(ids) == count else -1), 1e-12)
                    if chi_square(away[order[at]] / reach) > CERTAINTY:
                        break
                rows = np.concatenate([np.arange(starts[k], self.ends[k]) for k in order[at : at + step]])
                rows = rows[self.ids[rows] != q]
                ids = np.concatenate([ids, self.ids[rows]])
                scores = np.concatenate([scores, (self.vectors[rows] * vector).sum(axis=1) / (self.norms[rows] * norm)])
                best = np.lexsort([ids, -scores])[:count]
                ids, scores, at, step = ids[best], scores[best], at + step, 2 * step
            yield q, ids, scores


def of_each_width(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, Block]]:
    """The vectors of a batch by width: the width, their rows in the batch, and the block of them."""
    ids = batch.column("id").to_numpy(zero_copy_only=False)
    values, widths = batch.column("vector").flatten().to_numpy(zero_copy_only=False), np.diff(batch.column("vector").offsets.to_numpy())
    starts = np.cumsum(widths) - widths
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        yield width, rows, Block(ids[rows], values[starts[rows][:, None] + np.arange(width)])


def fit_cells(vectors: DataFrame) -> dict[int, Cells]:
    """Cells for each width in a sample of the vectors, so many that a cell fills about one block."""
    total = vectors.count()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, _, block in of_each_width(batch):
                yield pa.RecordBatch.from_pydict({"width": pa.array(np.full(len(block.ids), width, np.int32)), "point": pa.array(list(block.points), pa.list_(pa.float64()))})

    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1, SAMPLE / max(total, 1)))
    sample = vectors.where(share).mapInArrow(project, "width int, point array<double>").toPandas()
    return {int(width): Cells.fitted(np.stack(points.to_numpy()), min(MOST_CELLS, math.ceil(total * len(points) / len(sample) / BLOCK))) for width, points in sample.groupby("width")["point"]}


PACKED = "width int, cell int, ids binary, vectors binary, least binary"
ONE_CELL = Cells.fitted(np.zeros((1, DIRECTIONS)), 1)


def packed(width: int, cell: int, block: Block, rows: np.ndarray, least: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of a block as output rows of up to 8,192 vectors."""
    for k in range(0, len(rows), BLOCK):
        part = rows[k : k + BLOCK]
        columns = {"ids": block.ids[part].astype("<i8"), "vectors": block.given[part].astype("<f8"), "least": least[part].astype("<f8")}
        yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "cell": pa.array([cell], pa.int32())} | {name: [v.tobytes()] for name, v in columns.items()})


def in_cells(vectors: DataFrame, cells: dict[int, Cells]) -> DataFrame:
    """Gather rows of (id, vector) by the cell they lie in."""
    total = vectors.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, part = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows, np.int32)
            for width, rows, block in of_each_width(batch):
                tree = cells.get(width, ONE_CELL)
                cell[rows] = tree.of(block.points)
                # A cell with much of the table is dealt over several tasks.
                part[rows] = block.ids % np.ceil(tree.share[cell[rows]] * total / BLOCK).clip(1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(cell), pa.array(part)], names=["id", "vector", "cell", "part"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch.column("cell").to_numpy()
            for width, rows, block in of_each_width(batch):
                for one in np.unique(cell[rows]).tolist():
                    yield from packed(width, one, block, np.flatnonzero(cell[rows] == one), np.full(len(rows), -1.0))

    placed = vectors.mapInArrow(place, "id bigint, vector array<double>, cell int, part int")
    return placed.repartition("cell", "part").sortWithinPartitions("cell", "part").mapInArrow(gather, PACKED)


def to_open_cells(queries: DataFrame, cells: dict[int, Cells]) -> DataFrame:
    """Send (id, vector, least) to every cell but its own that may hold a nearer vector; without ``least``, to all."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("least").to_numpy(zero_copy_only=False)
            for width, rows, block in of_each_width(batch):
                tree, least = cells.get(width, ONE_CELL), found[rows].astype(float)
                open_ = np.isnan(least)[:, None] | tree.open_to(block.points, np.nan_to_num(least, nan=-1.0))
                open_[np.arange(len(rows)), tree.of(block.points)] = False
                for cell in np.flatnonzero(open_.any(axis=0)).tolist():
                    yield from packed(width, cell, block, np.flatnonzero(open_[:, cell]), np.nan_to_num(least, nan=-1.0))

    return queries.mapInArrow(route, PACKED)


def search(held: DataFrame, asked: DataFrame, count: int) -> DataFrame:
    """(query_id, vec_id, score): the nearest rows of each held block for the queries sent to its cell."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["ids"] != last:
                    last, ids = row["ids"], np.frombuffer(row["ids"], "<i8")
                    block = Block(ids, np.frombuffer(row["vectors"], "<f8").reshape(len(ids), -1))
                    block.index()
                ids = np.frombuffer(row["query_ids"], "<i8")
                queries = Block(ids, np.frombuffer(row["query_vectors"], "<f8").reshape(len(ids), -1))
                found = list(block.nearest(queries, np.frombuffer(row["query_least"], "<f8"), count))
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])), pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))], names=["query_id", "vec_id", "score"])

    sent = asked.withColumnsRenamed({name: f"query_{name}" for name in ("ids", "vectors", "least")})
    return held.drop("least").join(sent, ["width", "cell"]).drop("width", "cell").mapInArrow(compare, "query_id bigint, vec_id bigint, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` for each row of ``queries``, by cosine.

    Both hold (id, vector).  Returns (query_id, rank, vec_id, score), nearest
    first, ties to the smaller id; a query's own id is never its neighbour.
    Unusable vectors (null, zero, not finite) take no part, and vectors are
    compared only with those of the same width.  A query with fewer candidates
    has fewer rows; empty tables give none.  Of several rows with one id, the
    one with the smallest vector counts.
    """
    usable_rows = lambda df: df.where(usable(F.col("vector")) & F.col("id").isNotNull()).select(F.col("id").cast("bigint"), F.col("vector").cast("array<double>").alias("vector"))
    ready = lambda df: usable_rows(df).groupBy("id").agg(F.min("vector").alias("vector"))
    # Of equal vectors, none but those with the smallest ids can be a neighbour; one more, as a query passes over itself.
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    found_first = ready(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).drop("copy")
    rows, asked = written(found_first, "vectors"), written(ready(queries), "queries")
    cells = fit_cells(rows)
    held = written(in_cells(rows, cells), "cells")

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    near = written(ranked(search(held, in_cells(asked, cells), count)), "near")
    least = near.where(F.col("rank") == count).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    far = search(held, to_open_cells(asked.join(least, "id", "left"), cells), count)
    return ranked(near.drop("rank").union(far)).select("query_id", "rank", "vec_id", "score")
