"""Token ids of a corpus as seekable binary files.

A file is a series of Zstandard frames, one per document, that hold the ids
as little-endian unsigned 32-bit numbers. They are followed by a skippable
frame with the document ids and by the seek table of the Zstandard seekable
format: each frame's compressed size, full size and checksum (the low half of
XXH64). A reader finds the table at the end of the file and decompresses only
the documents it wants; any Zstandard tool can unpack the whole file.

Files are written in ascending ``doc_id`` order (nulls first, stored as the
smallest 64-bit number). Null and empty texts hold only the end token, and
repeated rows are written once each. The list of files that
``write_token_files`` returns names only those of tasks that succeeded.

Texts are encoded and compressed where they are read. Only finished frames are
then put in order, so writing a file is nothing but joining them.
"""

from __future__ import annotations

import struct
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

from logweave.llm.tokens import shared_encoder
from logweave.llm.words import memory_returned, text_batches
from logweave.sources.workspace import materialize

FILE_BYTES = 128 << 20
NO_ID = -(1 << 63)
SKIPPABLE_IDS, SKIPPABLE_TABLE, TABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it of a path or URI."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class TokenFileWriter:
    """Writes one file, frame by frame."""

    def __init__(self, path: str):
        system, inner = located(path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        self.path, self.out = path, system.open_output_stream(inner, compression=None)
        self.entries, self.ids, self.written, self.tokens = [], [], 0, 0

    def add(self, doc_id: int | None, frame: bytes, size: int, check: int) -> None:
        """Append one document's frame, with the size and checksum of its content."""
        self.out.write(frame)
        self.entries.append((len(frame), size, check))
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.written += len(frame)
        self.tokens += size // 4

    def close(self) -> None:
        names = np.array(self.ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_IDS, len(names)) + names)
        # The table counts the frame of document ids as an entry without content.
        table = np.array([*self.entries, (8 + len(names), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], "<u4").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_TABLE, len(table) + 9) + table)
        self.out.write(struct.pack("<IBI", len(self.entries) + 1, 0x80, TABLE_MAGIC))
        self.out.close()


class TokenFileReader:
    """Reads single documents of one file by their place in it."""

    def __init__(self, path: str):
        system, inner = located(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        entries, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != TABLE_MAGIC or flags != 0x80:
            raise ValueError(f"{path} has no seek table")
        self.entries = np.frombuffer(self.file.read_at(12 * entries, size - 9 - 12 * entries), "<u4").reshape(-1, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.entries[:, 0], dtype=np.int64)])
        names = self.file.read_at(int(self.entries[-1, 0]) - 8, int(self.starts[-2]) + 8)
        self.doc_ids = np.frombuffer(names, "<i8")
        self.open_ids = zstandard.ZstdDecompressor()

    def ids(self, place: int) -> bytes:
        """The ids of the document at ``place``; only its frame is read and decompressed."""
        packed, size, check = (int(x) for x in self.entries[place])
        ids = self.open_ids.decompress(self.file.read_at(packed, int(self.starts[place])), max_output_size=size)
        if len(ids) != size or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != check:
            raise ValueError(f"document {place} is damaged")
        return ids

    def close(self) -> None:
        self.file.close()


def _frames(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The compressed ids of every document with their size and checksum."""

    @memory_returned
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, squeeze, end = shared_encoder(tokenizer), zstandard.ZstdCompressor(level=3), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first, last in text_batches(batch["text"], 1 << 19):
                part = batch.slice(first, last - first)
                ids = [i + end for i in encoder.ids([t or "" for t in part["text"].to_pylist()])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(map(squeeze.compress, ids), pa.binary()), pa.array(map(len, ids), pa.int64()),
                     pa.array((xxhash.xxh64_intdigest(i) & 0xFFFFFFFF for i in ids), pa.int64())],
                    ["doc_id", "frame", "size", "check"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, frame binary, size long, check long")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                      file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write all documents below ``folder``, which all executors must share, and return the files.

    One row per file: ``path``, ``task`` and ``part`` (its order), the number
    of ``documents`` and ``tokens``, and ``start``, the tokens in all files before it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, part, out = TaskContext.get().partitionId(), 0, None
        files = []

        def finish() -> None:
            out.close()
            files.append({"path": out.path, "task": task, "part": part, "documents": len(out.ids), "tokens": out.tokens})

        for batch in batches:
            for doc_id, frame, size, check in zip(*(batch[name] for name in ("doc_id", "frame", "size", "check"))):
                out = out or TokenFileWriter(f"{folder}/tokens-{task:06d}-{part:04d}-{uuid.uuid4().hex[:8]}.zst")
                out.add(doc_id.as_py(), frame.as_py(), size.as_py(), check.as_py())
                if out.written >= file_bytes:
                    finish()
                    out, part = None, part + 1
        if out:
            finish()
        yield pa.RecordBatch.from_pylist(files, schema=_FILE_SCHEMA)

    # The frames are written first, as ordering them by ranges of ids reads them twice.
    ordered = materialize(_frames(docs, tokenizer, end_id), "token-frames").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "check")
    files = materialize(ordered.mapInArrow(write, "path string, task long, part long, documents long, tokens long"), "token-files")
    earlier = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


_FILE_SCHEMA = pa.schema([("path", pa.string()), ("task", pa.int64()), ("part", pa.int64()),
                          ("documents", pa.int64()), ("tokens", pa.int64())])


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``, ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file, start = TokenFileReader(row["path"]), row["start"]
                for at in range(0, len(file.doc_ids), 512):
                    ids = [file.ids(k) for k in range(at, min(at + 512, len(file.doc_ids)))]
                    sizes = np.array([len(i) // 4 for i in ids])
                    names = file.doc_ids[at:at + 512]
                    starts = start + np.cumsum(sizes) - sizes
                    start += int(sizes.sum())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, mask=names == NO_ID), pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
                file.close()

    dealt = files.select("path", "start").repartitionByRange(max(1, files.count()), "start")
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
