"""Token files: each document an independent zstandard frame, found through a table at the end.

A file holds the frames of its documents, then two skippable frames that any
zstandard reader passes over: the document ids, and the seek table of the
public seekable format with compressed size, decompressed size and checksum of
every frame.  A reader takes the table first and inflates only the documents
it is asked for.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewire.llm.storage import new_folder, open_store, saved
from pricewire.llm.tokens import encoder

SKIPPABLE, TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Table entries: compressed size, decompressed size, low half of the content's XXH64.
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
NO_ID = -(1 << 63)
TOGETHER = 2_000_000


def closing_frames(ids: Iterable[int | None], entries: list[tuple[int, int, int]]) -> bytes:
    """The two skippable frames that end a token file."""
    names = np.array([NO_ID if i is None else i for i in ids], "<i8").tobytes()
    table = np.array(entries, ENTRY).tobytes() + struct.pack("<IBI", len(entries), 0x80, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(names)) + names + struct.pack("<II", TABLE, len(table)) + table


def write_token_files(
    docs: DataFrame, file: str, folder: str, end_id: int, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode documents and write them in ascending id order, one file per task.

    Returns ``part, path, documents, tokens`` per file; files in order of
    ``part`` continue each other.  Null ids come first.  Rows that repeat an
    id are ordered by their text.  Only files of tasks that succeeded are
    returned.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    size = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(size, *order).sortWithinPartitions(*order)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        path, pack, out = f"{folder}/{uuid.uuid4().hex}.tokens.zst", zstandard.ZstdCompressor(1), None
        end, names, entries = struct.pack("<I", end_id), [], []
        store, at = open_store(path)
        for batch in batches:
            if out is None:
                store.create_dir(at.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(at, compression=None)
            names += [None if pd.isna(i) else int(i) for i in batch["id"]]
            for ids in _in_groups(batch["text"], file):
                content = ids + end
                frame = pack.compress(content)
                out.write(frame)
                entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        if out:
            out.write(closing_frames(names, entries))
            out.close()
            tokens = sum(e[1] for e in entries) // 4
            part = TaskContext.get().partitionId()
            yield pd.DataFrame({"part": [part], "path": [path], "documents": [len(entries)], "tokens": [tokens]})

    return saved(rows.mapInPandas(write, "part long, path string, documents long, tokens long"))


def _in_groups(texts: pd.Series, file: str) -> Iterator[bytes]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size > TOGETHER:
            yield from encoder(file).encode(group)
            group, size = [], 0
    yield from encoder(file).encode(group)


class TokenFile:
    """Reads single documents of a token file."""

    def __init__(self, path: str):
        store, at = open_store(path)
        self.source = store.open_input_file(at)
        self.source.seek(self.source.size() - 9)
        count, _, magic = struct.unpack("<IBI", self.source.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = 8 + count * ENTRY.itemsize + 9
        self.source.seek(self.source.size() - table - count * 8)
        self.ids = np.frombuffer(self.source.read(count * 8), "<i8")
        self.entries = np.frombuffer(self.source.read(table)[8:-9], ENTRY)
        self.offsets = np.concatenate(([0], np.cumsum(self.entries["packed"], dtype=np.int64)))

    def document(self, n: int) -> bytes:
        """The token ids of the ``n``-th document as little-endian unsigned 32-bit integers."""
        self.source.seek(int(self.offsets[n]))
        packed = self.source.read(int(self.entries["packed"][n]))
        content = zstandard.ZstdDecompressor().decompress(packed)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.entries["check"][n]:
            raise ValueError(f"document {n} does not match its checksum")
        return content


def read_token_files(files: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Read every document: ``doc_id, start, n_tokens, ids_crc32`` and, on demand, ``ids``.

    ``start`` counts the ids of all documents before it.  ``files`` has one
    row per file, over which the starting points are summed up.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, start in (x for b in batches for x in b[["path", "start"]].itertuples(index=False)):
            file = TokenFile(path)
            sizes = file.entries["size"].astype(np.int64) // 4
            starts = start + np.cumsum(sizes) - sizes
            for at in range(0, len(sizes), 1000):
                to = min(at + 1000, len(sizes))
                contents = [file.document(n) for n in range(at, to)]
                ids = pd.Series(file.ids[at:to]).astype("Int64")
                out = {"doc_id": ids.mask(ids == NO_ID), "start": starts[at:to], "n_tokens": sizes[at:to]}
                out["ids_crc32"] = [zlib.crc32(c) for c in contents]
                yield pd.DataFrame(out | ({"ids": contents} if keep_ids else {}))

    tasks = max(1, min(files.count(), files.sparkSession.sparkContext.defaultParallelism * 4))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * keep_ids
    return placed.repartition(tasks).mapInPandas(read, schema)


def tokenised(docs: DataFrame, file: str, end_id: int = 0, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all documents to token files in a new shared folder and read them back.

    A null text counts as empty and holds the end id alone.
    """
    folder = new_folder(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, file, folder, end_id, id, text))
