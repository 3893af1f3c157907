"""Hard negatives: vectors of another label that come close to an anchor, but not as close as its positives.

An anchor's positives each allow negatives up to a share of their own score.
These upper limits cut the scores into disjoint slots.  Every block of vectors
keeps its best few per slot, the blocks' slots are merged, and a positive's
negatives are the best of its slot and all lower ones: one pass from the lowest
slot to the highest answers all of an anchor's overlapping windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewire.llm.storage import saved

#: Vectors, and anchors, that meet in one task.
BLOCK = 16_384
#: Anchors whose scores are held at once.
TILE = 128


def whole(vectors: pd.Series, scale: int) -> np.ndarray:
    """Components scaled and floored: inner products of whole numbers do not depend on the order of adding."""
    return np.floor(np.stack(vectors).astype(np.float64) * scale)


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest type in which every inner product of rows of ``a`` and ``b`` is exact."""
    most = np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() * (1 + 1e-9)
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of every row; ties go to the smaller column."""
    least = -np.inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
    left = np.where(allowed, scores, least)
    edge = np.partition(left, -k, axis=1)[:, -k] if left.shape[1] > k else np.full(len(left), least)
    row, column = np.nonzero(allowed & (left >= edge[:, None]))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def usable(vectors: DataFrame, id: str, label: str, vector: str) -> DataFrame:
    """``id, label, vector, width, copy`` of the rows that take part; ``copy`` orders rows that repeat an id."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(
        F.col(id).cast("long").alias("id"),
        F.col(label).cast("string").alias("label"),
        F.col(vector).alias("vector"),
        F.size(vector).alias("width"),
        F.xxhash64(label, vector).alias("copy"),
    )
    return rows.where(vectors[id].isNotNull() & vectors[label].isNotNull() & finite & (F.size(vectors[vector]) > 0))


def met(rows: DataFrame, anchors: DataFrame, scale: int, choose: Callable, schema: str) -> DataFrame:
    """Score all anchors against all rows, block by block, and keep what ``choose`` takes from each tile of scores."""

    def numbered(side: DataFrame, name: str) -> tuple[DataFrame, int]:
        blocks = max(1, -(-side.count() // BLOCK))
        # New names for the columns: anchors are rows of the same table.
        columns = [F.col(c).alias(c) for c in side.columns]
        return side.select(*columns, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(name)), blocks

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    (rows, row_blocks), (anchors, anchor_blocks) = numbered(rows, "block"), numbered(anchors, "asked")
    rows, anchors = rows.withColumn("asked", every(anchor_blocks)), anchors.withColumn("block", every(row_blocks))

    def meet(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or anchors.empty:
            return pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")})
        rows, anchors = (s.sort_values(["id", "copy"]).drop_duplicates("id") for s in (rows, anchors))
        data, asked = whole(rows["vector"], scale), whole(anchors["vector"], scale)
        kind = exact_type(data, asked)
        data, asked = data.astype(kind).T, asked.astype(kind)
        labels = pd.factorize(pd.concat((rows["label"], anchors["label"])))[0]
        labels, wanted = labels[: len(rows)], labels[len(rows) :]
        ids, out = rows["id"].to_numpy(), []
        for start in range(0, len(asked), TILE):
            some = anchors.iloc[start : start + TILE]
            scores = asked[start : start + TILE] @ data
            same = wanted[start : start + TILE, None] == labels
            for row, column, extra in choose(scores, same, ids, some):
                found = {"anchor_id": some["id"].to_numpy()[row], "id": ids[column]}
                out.append(pd.DataFrame(found | {"score": scores[row, column].astype(np.int64)} | extra))
        return pd.concat(out)

    keys = ["width", "block", "asked"]
    return rows.groupBy(keys).cogroup(anchors.groupBy(keys)).applyInPandas(meet, schema)


def top(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` highest scores of each key, with their rank; ties go to the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def positives_of(rows: DataFrame, anchors: DataFrame, scale: int, k: int) -> DataFrame:
    """Each anchor's ``k`` best other vectors of its own label, best first: ``anchor_id, positives``."""

    def choose(scores, same, ids, some):
        yield *best(scores, same & (ids != some["id"].to_numpy()[:, None]), k), {}

    found = top(met(rows, anchors, scale, choose, "anchor_id long, id long, score long"), ["anchor_id"], k)
    listed = F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")
    return saved(found.groupBy("anchor_id").agg(listed))


def limits(positives: list[np.ndarray], k: int, low: int, high: int) -> np.ndarray:
    """Edges of each anchor's slots, highest first: slot i holds the scores above edge i + 1 and up to edge i."""
    edges = np.empty((len(positives), k + 1), np.int64)
    for row, scores in zip(edges, positives):
        scores = np.asarray(scores, np.int64)
        row[:] = (-(-low * scores // 100)).min() - 1
        row[: len(scores)] = high * scores // 100
    return edges


def slots_of(rows: DataFrame, anchors: DataFrame, scale: int, positives: int, k: int, low: int, high: int) -> DataFrame:
    """Each anchor's ``k`` best vectors of other labels per slot: ``anchor_id, slots`` (slot number to list)."""

    def choose(scores, same, ids, some):
        edges = limits(list(some["limits"]), positives, low, high)
        for slot in range(positives):
            within = (scores <= edges[:, slot, None]) & (scores > edges[:, slot + 1, None])
            yield *best(scores, within & ~same, k), {"slot": slot}

    kinds = "anchor_id long, id long, score long, slot int"
    found = top(met(rows, anchors, scale, choose, kinds), ["anchor_id", "slot"], k)
    per_slot = found.groupBy("anchor_id", "slot").agg(F.collect_list(F.struct((-F.col("score")).alias("lost"), "id")).alias("best"))
    return per_slot.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "best"))).alias("slots"))


def hard_negatives(
    vectors: DataFrame,
    every: int = 50,
    positives: int = 5,
    k: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """Mine the ``k`` hardest negatives for each anchor and positive.

    Anchors are the rows whose id is divisible by ``every``; an anchor's
    positives are the ``positives`` rows of its label that score highest.  A
    row's score is its inner product with the anchor, of components times
    ``scale``, floored; a hundred times it must fit 64 bits.  Negatives are rows of other
    labels that score from ``low`` to ``high`` percent of the positive's score.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without negatives has no row.  Ties go to the
    smaller id.  Rows with a null id or label, or whose vector is null, empty
    or has a null or non-finite component, take no part; vectors of different
    widths do not meet.  An id that is repeated takes part once, with one of
    its rows, the same each time.
    """
    rows = usable(vectors, id, label, vector)
    anchors = rows.where(F.col("id") % every == 0)
    chosen = positives_of(rows, anchors, scale, positives)
    limited = anchors.join(chosen.select(F.col("anchor_id").alias("id"), F.col("positives.score").alias("limits")), "id")
    slots = slots_of(rows, limited, scale, positives, k, low, high)

    kind = "array<struct<lost:bigint,id:bigint>>"
    none = F.array().cast(kind)

    def merge(answers: Column, slot: Column) -> Column:
        # The best of this slot and all lower ones, put before the answers of the lower ones.
        lower = F.coalesce(F.get(answers, 0), none)
        own = F.coalesce(F.try_element_at("slots", slot), none)
        return F.concat(F.array(F.slice(F.array_sort(F.concat(lower, own)), 1, k)), answers)

    lowest_first = F.sequence(F.size("positives") - 1, F.lit(0), F.lit(-1))
    answers = F.aggregate(lowest_first, F.array().cast(f"array<{kind}>"), merge)
    pairs = chosen.join(slots, "anchor_id").select(
        "anchor_id", F.explode(F.arrays_zip(F.col("positives").alias("positive"), answers.alias("negatives"))).alias("pair")
    )
    found = pairs.select("anchor_id", "pair.positive", F.posexplode("pair.negatives").alias("at", "negative"))
    return found.select(
        "anchor_id",
        F.col("positive.id").alias("positive_id"),
        (F.col("at") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        (-F.col("negative.lost")).alias("negative_score"),
    ).where(low * F.col("positive_score") <= 100 * F.col("negative_score"))
