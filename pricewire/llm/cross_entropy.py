"""Score documents by how much better a target language model predicts them than a background model.

Both are models of words and of pairs of neighbours, and share their form and
smoothing, so the difference of their losses tells the texts apart and not the
models.  Every word and pair of the corpus has counts of its own, whatever
their number.  Documents are gathered in blocks.  A block sends each of its
distinct words and pairs once to the slice of all keys that sums it up, and
gets the sums back; so no task needs the whole table, and a word that is found
everywhere takes no more room than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewire.llm.examples import rated_ids
from pricewire.llm.storage import saved

#: Words in a block of documents, and for each slice of the keys; more text gives more blocks and slices.
BLOCK_WORDS = 2_000_000
SLICE_WORDS = 2_000_000
#: Weight of the pair model against the word model.
PAIR_WEIGHT = 0.5
#: Odd factors that join the hashes of two words to that of their pair.
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Numbers(dict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def blocks(docs: DataFrame) -> DataFrame:
    """Gather documents, given as id and text, in blocks of numbered words.

    Returns per block: its number, the ``ids``, the texts' ``sizes`` in words,
    the hashes of the block's distinct ``words``, the ``tokens`` of all texts
    as compressed numbers of these words, and how many there are (``n``).
    """
    kind = docs.schema[0].dataType
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("ids", T.ArrayType(kind))])
    for name in ("sizes", "words", "tokens"):
        schema = schema.add(name, T.BinaryType())
    schema = schema.add("n", T.LongType())

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, rows, words, size = count(TaskContext.get().partitionId() << 32), [], Numbers(), 0

        def block() -> pa.RecordBatch:
            ids, tokens = zip(*rows)
            sizes = np.array([len(t) for t in tokens], np.int64)
            columns = {
                "block": pa.array([next(numbers)], pa.int64()),
                "ids": pa.array([ids], pa.list_(id_type)),
                "sizes": [sizes.tobytes()],
                "words": [np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).tobytes()],
                "tokens": [packed(np.concatenate(tokens))],
                "n": pa.array([sizes.sum()], pa.int64()),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            id_type = batch.schema.types[0]
            for id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = (text or "").lower().encode().split()
                rows.append((id, np.fromiter(map(words.__getitem__, found), np.uint32, len(found))))
                size += len(found)
                if size >= BLOCK_WORDS:
                    yield block()
                    rows, words, size = [], Numbers(), 0
        if rows:
            yield block()

    return docs.mapInArrow(gather, schema)


def with_good(gathered: DataFrame, labels: DataFrame, id: str) -> DataFrame:
    """Add ``good`` to blocks: a bit for each of their documents, set by the labels of all documents."""

    @F.pandas_udf("binary")
    def bits(places: pd.Series) -> pd.Series:
        return places.map(lambda at: np.packbits(np.bincount(at) > 0).tobytes())

    good = rated_ids(labels, id).where("_good")
    places = (
        gathered.select(F.col("block").alias("_block"), F.posexplode("ids").alias("at", "id"))
        .join(good, F.col("id") == F.col("_labelled"))
        .groupBy("_block")
        .agg(F.collect_list("at").alias("at"))
    )
    flags = saved(places.select("_block", bits("at").alias("good")))
    return gathered.join(F.broadcast(flags), F.col("block") == F.col("_block"), "left").drop("_block")


def are_good(row: dict) -> np.ndarray:
    """Whether each document of a block is good."""
    good = np.zeros(len(row["sizes"]) // 8, bool)
    bits = np.unpackbits(np.frombuffer(row["good"] or b"", np.uint8))[: len(good)]
    good[: len(bits)] = bits
    return good


def packed(values: np.ndarray) -> bytes:
    """Compressed numbers, all their first bytes before all second ones, as the high bytes are mostly zero."""
    octets = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize)
    return pa.compress(octets.T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    """The ``n`` numbers that ``packed`` was given."""
    size = np.dtype(kind).itemsize
    octets = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8).reshape(size, n)
    return np.ascontiguousarray(octets.T).view(kind).ravel()


def keyed(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct keys of a block's words and pairs, and where they hold each word and pair of the texts.

    Also returns which words follow another one of their text; only these end
    a pair.  Keys of words are odd, those of pairs even.
    """
    sizes, hashes = np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["words"], np.uint64)
    n = int(sizes.sum())
    tokens = unpacked(row["tokens"], n, np.uint32)
    follows = np.ones(n, bool)
    follows[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
    second = np.flatnonzero(follows)
    pairs = hashes[tokens[second - 1]] * FIRST + hashes[tokens[second]] * SECOND
    one = np.uint64(1)
    keys, at = np.unique(np.concatenate((hashes | one, pairs & ~one)), return_inverse=True)
    return keys, at[: len(hashes)][tokens], at[len(hashes) :], follows


def counted(gathered: DataFrame, slices: int) -> DataFrame:
    """Count every word and pair in good documents and in all.

    Returns per block and slice of the keys: ``counts``, for the block's keys
    in that slice, and ``new_words``, which adds up to the number of distinct
    words.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            keys, words, pairs, follows = keyed(row)
            good = np.repeat(are_good(row), np.frombuffer(row["sizes"], np.int64))
            seen, wanted = np.concatenate((words, pairs)), np.concatenate((good, good[follows]))
            counts = np.stack([np.bincount(x, minlength=len(keys)).astype(np.uint32) for x in (seen[wanted], seen)])
            of = (keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
            full, starts = np.unique(of, return_index=True)
            parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]
            yield pa.RecordBatch.from_pydict(
                {
                    "slice": pa.array(full.astype(np.int64)),
                    "block": pa.array([row["block"]] * len(full), pa.int64()),
                    "n_keys": pa.array([p.stop - p.start for p in parts], pa.int64()),
                    "keys": pa.array([packed(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                    "counts": pa.array([packed(counts[:, p]) for p in parts], pa.binary()),
                }
            )

    def total(rows: pa.Table) -> pa.Table:
        sizes = rows["n_keys"].to_pylist()
        steps = [unpacked(k, n, np.uint64) for k, n in zip(rows["keys"].to_pylist(), sizes)]
        keys, at = np.unique(np.concatenate([np.cumsum(s, dtype=np.uint64) for s in steps]), return_inverse=True)
        counts = [unpacked(c, 2 * n, np.uint32).reshape(2, n) for c, n in zip(rows["counts"].to_pylist(), sizes)]
        sums = np.stack([np.bincount(at, c).astype(np.int64) for c in np.concatenate(counts, axis=1)])
        ends = np.cumsum(sizes).tolist()
        found = [packed(sums[:, at[b - n : b]]) for n, b in zip(sizes, ends)]
        new = [int((keys & np.uint64(1)).sum())] + [0] * (len(sizes) - 1)
        return pa.table(
            {
                "slice": rows["slice"],
                "block": rows["block"],
                "n_keys": rows["n_keys"],
                "counts": pa.array(found, pa.binary()),
                "new_words": pa.array(new, pa.int64()),
            }
        )

    sent = gathered.mapInArrow(send, "slice long, block long, n_keys long, keys binary, counts binary")
    return sent.groupBy("slice").applyInArrow(
        total, "slice long, block long, n_keys long, counts binary, new_words long"
    )


def losses(words: np.ndarray, pairs: np.ndarray, totals: np.ndarray, vocabulary: int) -> np.ndarray:
    """Mean negative log probability per word of a text under each model.

    ``words`` and ``pairs`` have a row per model with the counts of the text's
    words and of its pairs, ``totals`` the words that each model has seen.
    """
    chance = (words + 1) / (totals[:, None] + vocabulary)
    after = np.minimum(pairs / np.maximum(words[:, :-1], 1), 1)
    chance[:, 1:] = PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * chance[:, 1:]
    return -np.log(chance).mean(axis=1)


def scored(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document against good ones.

    Returns per row: the id, ``n_tokens``, ``target_loss``, ``background_loss``
    and ``score``, their difference per token: the lower, the closer to the
    target.  The background model counts all documents, the target model all
    that are labelled good; such a document is scored by the others, without
    its own words, as any other document is.  A text without words has null
    losses and score.
    """
    gathered = with_good(saved(blocks(docs.select(id, text))), labels, id)

    @F.pandas_udf("long")
    def good_words(sizes: pd.Series, good: pd.Series) -> pd.Series:
        return pd.Series(
            [int(np.frombuffer(s, np.int64)[are_good({"sizes": s, "good": g})].sum()) for s, g in zip(sizes, good)],
            dtype="int64",
        )

    seen = gathered.select(good_words("sizes", "good").alias("n_good"), "n").agg(F.sum("n_good"), F.sum("n")).first()
    totals = np.array([n or 0 for n in seen], np.int64)
    found = saved(counted(gathered, 1 + int(totals[1]) // SLICE_WORDS))
    vocabulary = found.agg(F.sum("new_words")).first()[0] or 0

    def score(block: pa.Table, sums: pa.Table) -> pa.Table:
        (row,) = block.to_pylist()
        keys, words, pairs, follows = keyed(row)
        parts = sorted(zip(*(sums[c].to_pylist() for c in ("slice", "n_keys", "counts"))))
        counts = np.concatenate(
            [np.zeros((2, 0), np.int64)]
            + [unpacked(c, 2 * n, np.int64).reshape(2, n) for _, n, c in parts],
            axis=1,
        )
        own, rows, start, pair = np.zeros(len(keys), np.int64), [], 0, 0
        for n, good in zip(np.frombuffer(row["sizes"], np.int64).tolist(), are_good(row).tolist()):
            if not n:
                rows.append((0, None, None, None))
                continue
            w, p = words[start : start + n], pairs[pair : pair + n - 1]
            start, pair = start + n, pair + n - 1
            of_words, of_pairs, whole = counts[:, w], counts[:, p], totals
            if good:
                np.add.at(own, w, 1)
                np.add.at(own, p, 1)
                of_words[0] -= own[w]
                of_pairs[0] -= own[p]
                own[w] = 0
                own[p] = 0
                whole = totals - (n, 0)
            target, background = losses(of_words, of_pairs, whole, vocabulary).tolist()
            rows.append((n, target, background, target - background))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.float64()] * 3))]
        ids = block["ids"].combine_chunks().flatten()
        return pa.table([ids, *columns], names=[id, "n_tokens", "target_loss", "background_loss", "score"])

    schema = T.StructType([T.StructField(id, docs.schema[id].dataType), T.StructField("n_tokens", T.LongType())])
    for name in ("target_loss", "background_loss", "score"):
        schema = schema.add(name, T.DoubleType())
    return gathered.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(score, schema)
