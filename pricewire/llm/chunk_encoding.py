"""BPE encoding that reuses content-defined chunks, and decoding.

A rolling hash over the bytes cuts texts at places that depend on the nearby
content only, so a passage shared by documents is cut alike in each of them.
Each chunk is encoded once per Python worker, up to a bound on what it keeps.
Ids next to a cut may differ from those of the whole text; there the text is
encoded anew between the nearest places on both sides where every encoding
starts a new piece, which gives the ids of the whole text exactly.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewire.llm.tokens import encoder

WINDOW = 16
#: One place in so many bytes is a cut.
CHUNK_BYTES = 1024
KEPT_CHUNKS = 32_768
#: Characters encoded together, which bounds what a batch of long texts needs.
TOGETHER = 2_000_000
#: Places where a byte-level tokenizer starts a new piece whatever stands around them.
SURE = re.compile(rb"(?<=[!-~]) ")


def cuts(data: bytes) -> list[int]:
    """Content-defined cut positions inside ``data``."""
    if len(data) <= WINDOW:
        return []
    rolled, factor, width = np.frombuffer(data, np.uint8).astype(np.uint32), np.uint32(0x9E3779B1), 1
    while width < WINDOW:
        rolled = rolled[:-width] * factor + rolled[width:]
        factor, width = np.uint32(int(factor) ** 2 & 0xFFFFFFFF), width * 2
    rolled ^= rolled >> 15
    return (np.flatnonzero(rolled % CHUNK_BYTES == 0) + WINDOW).tolist()


def pieces(data: bytes) -> list[tuple[bytes, bool]]:
    """Cut ``data`` into chunk bodies (true) and the joins between them (false).

    Every piece starts at a sure place.  A body reaches from the first to the
    last such place inside its chunk; the join is what lies between two bodies
    and grows over chunks that have no sure place.
    """
    out, done, start = [], 0, 0
    for end in [*cuts(data), len(data)]:
        first = SURE.search(data, start, end)
        last = data.rfind(b" ", start, end)
        while first and last > first.start() and not SURE.match(data, last):
            last = data.rfind(b" ", start, last)
        if first and last > first.start():
            out += [(data[done : first.start()], False), (data[first.start() : last], True)]
            done = last
        start = end
    return [*out, (data[done:], False)]


class ChunkEncoder:
    """Encodes texts piece by piece and keeps the ids of chunk bodies."""

    def __init__(self, file: str):
        self.words = encoder(file)
        self.chunks: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as those of the whole text."""
        cut = [pieces(t.encode()) for t in texts]
        bodies = list({p for text in cut for p, body in text if body and p not in self.chunks})
        joins = [p for text in cut for p, body in text if not body]
        ids = self.words.encode([p.decode() for p in bodies + joins])
        known = dict(zip(bodies, ids))
        repaired = iter(ids[len(bodies) :])
        out = [
            b"".join((known.get(p) or self.chunks[p]) if body else next(repaired) for p, body in text) for text in cut
        ]
        if len(self.chunks) > KEPT_CHUNKS:
            self.chunks = dict(islice(self.chunks.items(), KEPT_CHUNKS // 2, None))
        self.chunks.update(known)
        return out


@cache
def chunk_encoder(file: str) -> ChunkEncoder:
    """One encoder per file and Python worker."""
    return ChunkEncoder(file)


def encoded(docs: DataFrame, file: str, id: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns per row: the id, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers), ``decoded_sha256`` (of the decoded
    text in UTF-8) and, with ``keep_ids``, the ids themselves as ``ids``, in
    that binary form.  A null text counts as empty.
    """
    kinds = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids

    def digests(ids: bytes, words) -> tuple:
        decoded = hashlib.sha256(words.decode(ids).encode()).hexdigest()
        return (len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded, ids)[: 3 + keep_ids]

    @F.pandas_udf(kinds)
    def of(texts: pd.Series) -> pd.DataFrame:
        coder, rows, group, size = chunk_encoder(file), [], [], 0
        for text in [*texts.fillna(""), None]:
            if group and (text is None or size + len(text) > TOGETHER):
                rows += [digests(ids, coder.words) for ids in coder.encode(group)]
                group, size = [], 0
            if text is not None:
                group.append(text)
                size += len(text)
        return pd.DataFrame(rows, columns=[k.split()[0] for k in kinds.split(", ")])

    return docs.select(F.col(id), of(F.col(text)).alias("_")).select(id, "_.*")
