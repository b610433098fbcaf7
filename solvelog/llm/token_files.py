"""Token ids in seekable Zstandard files: a reader decompresses only the documents it asks for.

A file holds one Zstandard frame per document (its ids as little-endian unsigned 32-bit integers),
one frame with the documents' ids (64-bit integers), and the seek table of the public seekable
format in a skippable frame: each frame's compressed size, size and checksum. Any Zstandard tool
can decompress such a file. Files follow each other in ascending doc_id order, as do the documents
in a file.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solvelog.llm.files import create, open_random
from solvelog.llm.packing import END_ID
from solvelog.llm.tables import releasing, run_folder, stored, tokenizer_file
from solvelog.llm.tokens import text_encoder
from solvelog.sources.tables import read_table

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Stands for a missing doc_id in a file.
NO_ID = -(1 << 63)


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes each item as a frame of its own, and the seek table at the end."""

    def __init__(self, sink, level: int = 3):
        self._sink, self._level = sink, zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, data: bytes) -> None:
        frame = self._level.compress(data)
        self._sink.write(frame)
        self._entries.append((len(frame), len(data), checksum(data)))

    def finish(self) -> None:
        table = np.array(self._entries, ENTRY).tobytes() + FOOTER.pack(len(self._entries), 0x80, SEEKABLE)
        self._sink.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class FrameReader:
    """Reads single frames of a seekable file and checks each against its checksum."""

    def __init__(self, source):
        self._source = source
        end = source.size()
        source.seek(end - FOOTER.size)
        count, flags, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError("not a seekable file with checksums")
        source.seek(end - FOOTER.size - count * ENTRY.itemsize)
        self.entries = np.frombuffer(source.read(count * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["stored"], dtype=np.int64)])

    def __len__(self) -> int:
        return len(self.entries)

    def __getitem__(self, k: int) -> bytes:
        self._source.seek(int(self.starts[k]))
        size = int(self.entries["size"][k])
        data = zstandard.ZstdDecompressor().decompress(self._source.read(int(self.entries["stored"][k])), size)
        if checksum(data) != self.entries["checksum"][k]:
            raise ValueError(f"frame {k} is damaged")
        return data


def read_documents(path: str, doc_ids: list[int]) -> dict[int, np.ndarray]:
    """The ids of the documents asked for, reading no other document's frame."""
    with open_random(path) as source:
        frames = FrameReader(source)
        held = np.frombuffer(frames[len(frames) - 1], "<i8")
        return {int(held[k]): np.frombuffer(frames[k], "<u4") for k in np.flatnonzero(np.isin(held, doc_ids))}


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """docs(doc_id, text) -> files in `folder`; returns them as (file_no, path, documents, tokens).

    A null or empty text is a document of the end token alone. Rows without a doc_id come first;
    repeated rows are written each; further columns are ignored. A file that a failed or doubled
    attempt leaves behind is not in the result.
    """

    @releasing
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer, end_id)
        number = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{number:06d}-{uuid.uuid4().hex}.zst"
        names: list[np.ndarray] = []
        tokens, sink = 0, None
        for batch in filter(len, batches):
            if sink is None:
                frames = FrameWriter(sink := create(path))
            names.append(batch.column(0).fill_null(NO_ID).to_numpy().astype("<i8"))
            for ids in encode(batch.column(1)):
                frames.add(ids)
                tokens += len(ids) // 4
        if sink is not None:
            held = np.concatenate(names)
            frames.add(held.tobytes())
            frames.finish()
            sink.close()
            yield pa.RecordBatch.from_pydict(
                {"file_no": [number], "path": [path], "documents": [len(held)], "tokens": [tokens]}
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "file_no long, path string, documents long, tokens long")


def read_token_files(files: DataFrame) -> DataFrame:
    """files(path, tokens, file_no) -> (doc_id, start, ids), start counting the ids of all documents
    before it. Tasks read whole files, a frame at a time."""

    @releasing
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_random(path) as source:
                    frames = FrameReader(source)
                    held = np.frombuffer(frames[len(frames) - 1], "<i8")
                    starts = start + np.cumsum(np.concatenate([[0], frames.entries["size"][:-2].astype(np.int64)])) // 4
                    for at in range(0, len(held), 1000):
                        names = held[at : at + 1000]
                        ids = [frames[k] for k in range(at, at + len(names))]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(names, mask=names == NO_ID), pa.array(starts[at : at + 1000]), pa.array(ids, pa.binary())],
                            ["doc_id", "start", "ids"],
                        )

    before = F.sum("tokens").over(Window.orderBy("file_no")) - F.col("tokens")  # one row per file
    placed = files.select("path", before.alias("start")).repartition(max(1, files.count()))
    return placed.mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files in doc_id order and read back: place, length and
    checksum of each one's ids."""
    folder = run_folder(spark, "token_files")
    files = write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file(), f"{folder}/data")
    read = read_token_files(stored(files, folder, "files"))
    n_tokens = F.expr("octet_length(ids) div 4")
    return read.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
