"""Records of CSV files too large for one task, cut by many.

A line break inside quotes does not end a record, and no block of a file can
tell by itself whether it begins inside quotes.  So two passes are made.  The
first counts lines and quotes per block; running sums over these counts, one
row for each block, give every block the state in which it begins and the
records and lines before it.  The second cuts all blocks side by side.  Only
the records that cross a block's edge are put together afterwards.

Files are read in place by Spark's text source.  Compressed files cannot be
entered in the middle; each is one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from .files import delimited_fields, typed

LARGEST_BLOCK, SMALLEST_BLOCK = 128 << 20, 64 << 10


def block_size(spark: SparkSession, paths) -> int:
    """Bytes per block: enough blocks for two waves of tasks, none above 128 MB."""
    total = spark.read.format("binaryFile").load(paths).agg(F.sum("length")).first()[0] or 0
    return int(min(LARGEST_BLOCK, max(SMALLEST_BLOCK, total // (2 * spark.sparkContext.defaultParallelism))))


def blocks_of(spark: SparkSession, size: int):
    """Let Spark cut files into blocks of ``size``, whatever its number of cores, so that two passes see the same blocks.

    Small files still share a task.
    """
    return session.settings(spark, {"spark.sql.files.maxPartitionBytes": size, "spark.sql.files.openCostInBytes": size // 16, "spark.sql.files.minPartitionNum": 1})


def block_lines(spark: SparkSession, paths, skip_damaged: bool = False) -> DataFrame:
    """(file, block, line): lines as bytes, in order within each block; ``file`` is a hash of the path."""
    lines = spark.read.option("lineSep", "\n").option("ignoreCorruptFiles", skip_damaged).text(paths)
    return lines.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line"))


def stretches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows from the same block."""
    file, block = (batch.column(name).to_numpy() for name in ("file", "block"))
    new = np.flatnonzero((np.diff(file) != 0) | (np.diff(block) != 0)) + 1
    for start, end in zip([0, *new], [*new, len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)


def inside_after(lines: pa.Array, quote: str, inside: int) -> np.ndarray:
    """Whether each line ends inside quotes (1) or outside (0), given the state before the first."""
    return (np.cumsum(pc.count_substring(lines, quote).to_numpy(zero_copy_only=False)) + inside) & 1


def count_blocks(lines: DataFrame, quote: str) -> DataFrame:
    """For each block: its lines, whether its quotes are odd, and the lines that end outside quotes if it begins outside, or inside."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], list[int]] = {}
        for batch in batches:
            for part in stretches(batch):
                total = found.setdefault((part.column("file")[0].as_py(), part.column("block")[0].as_py()), [0, 0, 0, 0])
                state = inside_after(part.column("line"), quote, total[1])
                total[:] = total[0] + len(part), int(state[-1]), total[2] + int((state == 0).sum()), total[3] + int(state.sum())
        rows = [(*key, *total) for key, total in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 6)], names=["file", "block", "lines", "odd", "outside", "inside"])

    return lines.mapInArrow(count, "file bigint, block bigint, lines bigint, odd bigint, outside bigint, inside bigint")


def place_blocks(blocks: DataFrame) -> DataFrame:
    """Add up the blocks before each one: the state in which it begins, and the lines and records before it."""
    order = Window.partitionBy("file").orderBy("block")
    before = lambda column: F.coalesce(F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = blocks.withColumn("begins_inside", before("odd") % 2).withColumn("lines_before", before("lines"))
    ends = F.when(F.col("begins_inside") == 0, F.col("outside")).otherwise(F.col("inside"))
    return placed.withColumn("ends", ends).withColumn("records_before", before("ends")).select("file", "block", "begins_inside", "lines_before", "records_before")


PIECES = "file bigint, record_no bigint, start_line bigint, record binary, whole boolean"


def cut_blocks(placed_lines: DataFrame, quote: str) -> DataFrame:
    """Records within blocks, and the parts of those that cross an edge (``whole`` is false)."""

    def pieces(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds, strict=True)], names=["file", "record_no", "start_line", "record", "whole"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, lines, records, inside = None, 0, 0, 0
        held: list[bytes] = []  # lines of the record that is open, where it began, and whether it began in this block
        start, own = 0, True
        for batch in batches:
            for part in stretches(batch):
                first = {name: part.column(name)[0].as_py() for name in part.schema.names if name != "line"}
                if key != (first["file"], first["block"]):
                    if held:
                        yield pieces([(key[0], records + 1, start, b"\n".join(held), False)])
                    key, lines, records, inside, held = (first["file"], first["block"]), first["lines_before"], first["records_before"], first["begins_inside"], []
                    own = not inside
                after = inside_after(part.column("line"), quote, inside)
                before = np.concatenate([[inside], after[:-1]])
                number = records + np.cumsum(after == 0) + (after != 0)
                single = np.flatnonzero((before == 0) & (after == 0))
                yield pa.RecordBatch.from_arrays([part.column("file").take(pa.array(single)), pa.array(number[single]), pa.array(lines + single + 1), part.column("line").take(pa.array(single)), pa.array(np.ones(len(single), bool))], names=["file", "record_no", "start_line", "record", "whole"])
                joined = []
                for k in np.flatnonzero((before != 0) | (after != 0)).tolist():
                    if not held:
                        start = lines + k + 1
                        own = own if k == 0 and before[0] else True
                    held.append(part.column("line")[k].as_py())
                    if not after[k]:
                        joined.append((key[0], int(number[k]), start, b"\n".join(held), own))
                        held, own = [], True
                if joined:
                    yield pieces(joined)
                lines, records, inside = lines + len(part), records + int((after == 0).sum()), int(after[-1])
        if held:
            yield pieces([(key[0], records + 1, start, b"\n".join(held), False)])

    return placed_lines.mapInArrow(cut, PIECES)


def read_records(spark: SparkSession, paths, root: str, quote: str = '"', encoding: str = "UTF-8", block_bytes: int | None = None, skip_damaged: bool = False) -> DataFrame:
    """(file, record_no, start_line, record) of CSV files, however large.

    Records end with LF or CRLF outside quotes and are numbered from 1 in each
    file, as are lines, where every LF counts.  A file that ends inside quotes
    gives all that follows the last open quote as its last record.  The cut
    records are stored under ``root``, so that later steps read them and not
    the files.  With ``skip_damaged``, a compressed file that breaks off gives
    what comes before the damage.
    """
    with blocks_of(spark, block_bytes or block_size(spark, paths)):
        lines = block_lines(spark, paths, skip_damaged)
        place_blocks(count_blocks(lines, quote)).write.parquet(f"{root}/blocks")
        # A short row for each block: 100 TB have less than a million blocks.
        blocks = F.broadcast(spark.read.parquet(f"{root}/blocks"))
        cut_blocks(lines.join(blocks, ["file", "block"]), quote).write.parquet(f"{root}/pieces")
    pieces = spark.read.parquet(f"{root}/pieces")
    parts = F.array_sort(F.collect_list(F.struct("start_line", F.col("record").cast("string").alias("text"))))
    joined = pieces.where(~F.col("whole")).groupBy("file", "record_no").agg(F.min("start_line").alias("start_line"), F.array_join(F.transform(parts, lambda p: p["text"]), "\n").cast("binary").alias("record"))
    records = pieces.where("whole").drop("whole").unionByName(joined)
    text = F.decode("record", {"LATIN1": "ISO-8859-1"}.get(encoding.upper(), encoding)) if encoding.upper() not in ("UTF-8", "UTF8") else F.col("record").cast("string")
    return records.withColumn("record", F.regexp_replace(text, "\r$", ""))


def load_large_file(spark: SparkSession, path: str, columns: list[tuple[str, str]], root: str | None = None, block_bytes: int | None = None) -> DataFrame:
    """(record_no, start_line, columns...) of one export file, typed by ``(name, type)`` pairs.

    Records that do not fit the types are kept apart, with their place in the
    file and their text: ``<root>/records/accepted=false``.
    """
    root = root or session.job_folder(spark, "large-file")
    records = read_records(spark, path, root, block_bytes=block_bytes)
    fields, count = delimited_fields(F.col("record"), len(columns), ",", '"', '"')
    values, fits = typed([fields[f"f{i}"] for i in range(1, len(columns) + 1)], columns)
    parsed = records.select("record_no", "start_line", "record", *values, ((count == len(columns)) & fits).alias("accepted"))
    rejected = F.when(~F.col("accepted"), F.col("record"))
    with session.small_reads(spark):
        parsed.withColumn("record", rejected).write.partitionBy("accepted").parquet(f"{root}/records")
    return spark.read.schema(parsed.schema).parquet(f"{root}/records").where("accepted").select("record_no", "start_line", *[name for name, _ in columns])
