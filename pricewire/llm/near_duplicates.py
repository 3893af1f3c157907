"""Near-duplicate documents by 64-bit similarity fingerprints.

Fingerprints are eight bytes.  Two that differ in at most ``d`` bits share at
least ``8 - d`` bytes at the same positions, which an inverted index over
positional bytes can count.  A posting list for a single byte would hold a
256th of the corpus, so the index lists small sets of positions instead,
chosen so that any ``8 - d`` shared bytes contain one of the sets.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewire.llm.components import connected_components
from pricewire.llm.storage import free_name, placed, saved

#: Fingerprints under one posting that are still compared by a join; longer lists are compared in blocks.
SHORT_LIST = 64
BLOCK = 4096


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The signed 64-bit fingerprint of a text; without words it is zero.

    A bit is set when more than half of the text's shingle hashes set it.
    Shingles are runs of words joined by a space, with A-Z in lower case; a
    text with fewer words is a single shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[width - 1 :].tolist())), np.uint64, len(starts)
    )
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        octets = hashes[at : at + (1 << 15)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_column(text: str, shingle_words: int = 4) -> Column:
    """``fingerprint`` of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(F.col(text))


def position_sets(shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``shared`` of the eight positions contain one of them."""
    open_ = set(combinations(range(8), shared))
    sets = list(combinations(range(8), max(1, shared - 1)))
    chosen = []
    while open_:
        best = max(sets, key=lambda s: sum(set(s) <= set(o) for o in open_))
        chosen.append(best)
        open_ = {o for o in open_ if not set(best) <= set(o)}
    return chosen


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one column of distinct fingerprints.  Every pair within the
    distance is connected by the links returned, directly or through others:
    a crowded posting list yields a spanning forest, not all of its pairs.
    """
    (name,) = prints.columns
    shared = 8 - max_bits
    if shared < 1:
        raise ValueError("fingerprints that may differ in all eight bytes share no posting")
    masks = [sum(0xFF << 8 * p for p in s) for s in position_sets(shared)]
    postings = F.array(
        *(F.struct(F.lit(i).alias("set"), F.col(name).bitwiseAND(_signed(m)).alias("octets")) for i, m in enumerate(masks))
    )
    index = prints.select(F.col(name).alias("f"), F.explode(postings).alias("at")).select("f", "at.*")
    lengths = index.groupBy("set", "octets").agg(F.count("*").alias("n")).where("n > 1")
    listed = saved(index.join(lengths, ["set", "octets"]))

    short = listed.where(F.col("n") <= SHORT_LIST)
    a, b = short.select("set", "octets", F.col("f").alias("a")), short.select("set", "octets", F.col("f").alias("b"))
    apart = F.col("a").bitwiseXOR(F.col("b"))
    equal_octets = reduce(
        lambda x, y: x + y, ((apart.bitwiseAND(_signed(0xFF << 8 * p)) == 0).cast("int") for p in range(8))
    )
    pairs = (
        a.join(b, ["set", "octets"])
        .where((F.col("a") < F.col("b")) & (equal_octets >= shared) & (F.bit_count(apart) <= max_bits))
        .select("a", "b")
    )

    # A long list is cut into parts, and each two parts meet in one group of bounded size.
    parts = F.ceil(F.col("n") / BLOCK)
    part = F.pmod(F.xxhash64("f"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    crowded = (
        listed.where(F.col("n") > SHORT_LIST)
        .select("set", "octets", "f", part.alias("part"), other.alias("other"))
        .select("set", "octets", "f", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .groupBy("set", "octets", "low", "high")
        .applyInPandas(lambda rows: _forest(rows["f"].to_numpy(), shared, max_bits), "a long, b long")
    )
    return pairs.unionByName(crowded).distinct()


def _signed(mask: int):
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _forest(prints: np.ndarray, shared: int, max_bits: int) -> pd.DataFrame:
    """Links that span each component of one block, found breadth first."""
    rest, found = np.unique(prints), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            apart = rest ^ at
            likely = np.flatnonzero((apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= shared)
            near = np.zeros(len(rest), bool)
            near[likely] = np.bitwise_count(apart[likely].view(np.uint64)) <= max_bits
            found += [(at, x) for x in rest[near]]
            queue += list(rest[near])
            rest = rest[~near]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id in the group.  Null, empty
    and blank texts have fingerprint zero and are linked like any other.  Rows
    that repeat an id each keep their own row.  A null id never names a group
    that has another id.
    """
    prints = saved(docs.select(F.col(id).alias("id"), fingerprint_column(text, shingle_words).alias("f")))
    by_print = saved(prints.groupBy("f").agg(F.min("id").alias("least")))
    roots = connected_components(links(by_print.select("f"), max_bits))
    rooted = by_print.join(roots.withColumnRenamed("node", "f"), "f", "left").select(
        "f", "least", F.coalesce("root", "f").alias("root")
    )
    # Stored, so that both sides of the join are dealt out for it alone and a large group can be split.
    names = saved(rooted.groupBy("root").agg(F.min("least").alias("component_id")))
    named = saved(rooted.join(names, "root").select("f", "component_id"))
    return prints.join(named, "f").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, id: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id.

    Rows are told apart by their place in the stored table, so that of rows
    repeating an id just one stays.
    """
    place = free_name(docs, "place")
    rows = placed(docs, place)
    ranked = F.struct(F.col(id).isNull().alias("unnamed"), F.col(id).alias("id"), F.col(place).alias("place"))
    groups = near_duplicate_groups(rows.select(ranked.alias("key"), text), "key", text, **limits)
    kept = groups.where(F.col("key") == F.col("component_id")).select(F.col("key.place").alias(place))
    # Hashing the few bytes per kept document spares sorting whole documents.
    return rows.join(kept.hint("shuffle_hash"), place, "left_semi").drop(place)
