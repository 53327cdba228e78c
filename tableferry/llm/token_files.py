"""Token files that give back single documents without reading the rest.

A file is a run of independent zstandard frames, one for each document, then a
frame with the document ids, then a skippable frame holding the seek table: for
every frame its compressed size, its plain size and the low 32 bits of the
XXH64 checksum of its plain bytes.  This is zstandard's public seekable layout,
so any zstandard reader can also decompress the file from end to end.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.textscan import text_slices
from tableferry.llm.word_tokens import tokenizer

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])
FILES = "shard int, path string, documents bigint, tokens bigint"
DOCUMENTS = "doc_id bigint, start bigint, tokens binary"
READ_ROWS = 2000


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
#: Stands for a null id in the files.
NO_ID = -(1 << 63)


class FrameWriter:
    """Appends frames to an open stream and ends it with their seek table."""

    def __init__(self, stream, level: int = 3):
        self.stream, self.packer, self.table = stream, zstandard.ZstdCompressor(level=level), []

    def add(self, data: bytes) -> None:
        frame = self.packer.compress(data)
        self.stream.write(frame)
        self.table.append((len(frame), len(data), checksum(data)))

    def finish(self) -> None:
        entries = np.array(self.table, ENTRY).tobytes()
        footer = np.array([len(self.table)], "<u4").tobytes() + b"\x80" + np.array([SEEKABLE], "<u4").tobytes()
        self.stream.write(np.array([SKIPPABLE, len(entries) + len(footer)], "<u4").tobytes() + entries + footer)


class FrameReader:
    """Reads single frames of a file through its seek table."""

    def __init__(self, file):
        self.file, size = file, file.size()
        count, magic = int.from_bytes(self._read(size - 9, 4), "little"), int.from_bytes(self._read(size - 4, 4), "little")
        if magic != SEEKABLE:
            raise ValueError("the file has no seek table")
        self.table = np.frombuffer(self._read(size - 9 - count * ENTRY.itemsize, count * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def _read(self, start: int, length: int) -> bytes:
        return self.file.read_at(length, start)

    def frame(self, k: int) -> bytes:
        return self.frames(k, k + 1)[0]

    def frames(self, low: int, high: int) -> list[bytes]:
        """Neighbouring frames with one read; each is checked against its checksum."""
        held, out = self._read(int(self.starts[low]), int(self.starts[high] - self.starts[low])), []
        for k in range(low, high):
            at = int(self.starts[k] - self.starts[low])
            data = self.unpacker.decompress(held[at : at + int(self.table["packed"][k])], max_output_size=max(1, int(self.table["plain"][k])))
            if checksum(data) != self.table["check"][k]:
                raise ValueError(f"frame {k} is damaged")
            out.append(data)
        return out


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path and its place there; Spark's names for S3 mean the same store."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every text and write the ids, ascending by ``doc_id`` over all files.

    Returns one row for each file with its place in that order.  A retried task
    writes a file of its own name; the returned rows name only files of tasks
    that succeeded.  A null or empty text is the end id alone; rows with equal
    ids stay together, those without an id first; an empty table gives no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizer(tokenizer_file), np.array([end_id], "<u4").tobytes()
        store, root = file_system(folder)
        shard = TaskContext.get().partitionId()
        name, writer, ids, tokens = f"tokens-{shard:06d}-{uuid.uuid4().hex}.zst", None, [], 0
        for batch in batches:
            for rows, _, _ in text_slices(batch, limit=1 << 22):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    writer = FrameWriter(store.open_output_stream(f"{root}/{name}", compression=None))
                ids.append(rows.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False))
                for data in encoder.ids([t or "" for t in rows.column("text").to_pylist()]):
                    writer.add(data + end)
                    tokens += len(data) // 4 + 1
        if writer is not None:
            writer.add(np.concatenate(ids).astype("<i8").tobytes())
            writer.finish()
            writer.stream.close()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [f"{folder}/{name}"], "documents": [len(writer.table) - 1], "tokens": [tokens]})

    return docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, FILES)


def read_token_files(files: DataFrame, wanted: set[int] | None = None) -> DataFrame:
    """Read documents back: id, number of ids in all documents before it, and its ids.

    With ``wanted``, only the frames of these documents are decompressed.
    """
    # One row for each file, so this order costs next to nothing.
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = file_system(row["path"])
                with store.open_input_file(path) as file:
                    reader = FrameReader(file)
                    last = len(reader.table) - 1
                    ids = np.frombuffer(reader.frame(last), "<i8")
                    starts = row["before"] + np.concatenate([[0], np.cumsum(reader.table["plain"][:last].astype(np.int64) // 4)])
                    if wanted is None:
                        parts = ((np.arange(k, min(k + READ_ROWS, last)), reader.frames(k, min(k + READ_ROWS, last))) for k in range(0, last, READ_ROWS))
                    else:
                        parts = ((np.array([k]), [reader.frame(k)]) for k in np.flatnonzero(np.isin(ids, list(wanted))).tolist())
                    for at, tokens in parts:
                        yield pa.RecordBatch.from_arrays([pa.array(ids[at], mask=ids[at] == NO_ID), pa.array(starts[at]), pa.array(tokens, pa.binary())], names=["doc_id", "start", "tokens"])

    return placed.repartition(max(1, files.count())).mapInArrow(read, DOCUMENTS)
