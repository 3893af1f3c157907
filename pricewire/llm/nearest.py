"""Approximate nearest neighbours from randomly rotated one-bit codes.

Every vector, taken from its block's centre, scaled to length one and turned by
a random rotation, is reduced to the signs of its components.  With one
correction scalar per vector, the packed signs give an unbiased estimate of
its inner product with a query and a bound on the error.  Only vectors whose
distance could, within that bound, be among the nearest are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewire.llm.storage import saved

#: Vectors and queries that meet in one task.
BLOCK = 16_384
QUERIES = 1_024
#: Width of the error bound in standard deviations of the estimate.
DEVIATIONS = 3.0


def rotation(width: int, seed: int = 17) -> np.ndarray:
    """A random orthogonal matrix; the same for the same width and seed."""
    turned, upper = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    return turned * np.sign(np.diag(upper))


def codes(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance from the centre and correction scalar of each vector.

    The correction is the inner product of the unit vector with its own code,
    taken as a unit vector; a vector at the centre has 1.
    """
    moved = vectors - centre
    norms = np.linalg.norm(moved, axis=1)
    turned = (moved / np.maximum(norms, 1e-300)[:, None]) @ rotation(vectors.shape[1])
    own = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), norms, np.where(norms > 0, own, 1.0)


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def index(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Encode every usable vector.

    Returns ``width, block, id, vector, code, norm, correction, centre``; the
    centre of a block stands in one of its rows.  Blocks are of bounded size.
    """
    good = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    good = good.where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("width", F.size("vector"))
    blocks = max(1, -(-vectors.count() // BLOCK))
    placed = good.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int"))

    def encode(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.stack(rows["vector"])
        centre = data.mean(axis=0)
        bits, norms, corrections = codes(data, centre)
        centres = [centre, *[None] * (len(rows) - 1)]
        return rows.assign(code=[b.tobytes() for b in bits], norm=norms, correction=corrections, centre=centres)

    kinds = "id long, vector array<double>, width int, block int, code binary, norm double, correction double, "
    return saved(placed.groupBy("width", "block").applyInPandas(encode, kinds + "centre array<double>"))


def search(block: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of one block for each query, by exact Euclidean distance."""
    block = block.sort_values("id", kind="stable")
    data, ids = np.stack(block["vector"]), block["id"].to_numpy()
    centre = next(c for c in block["centre"] if c is not None)
    width = len(centre)
    packed = np.frombuffer(b"".join(block["code"]), np.uint8).reshape(len(block), -1)
    norm, correction = block["norm"].to_numpy(), block["correction"].to_numpy()
    spread = DEVIATIONS * np.sqrt(np.maximum(1 - correction**2, 0) / max(width - 1, 1)) / correction
    turn, out = rotation(width), []
    for query, vector in zip(queries["id"], queries["vector"]):
        moved = vector - centre
        length = np.linalg.norm(moved)
        # Sums of the query's components over each byte of signs, looked up for every vector.
        turned = np.pad((moved / max(length, 1e-300)) @ turn, (0, -width % 8)).reshape(-1, 8)
        tables = turned @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).T
        positive = sum(tables[i][packed[:, i]] for i in range(packed.shape[1]))
        product = (2 * positive - turned.sum()) / np.sqrt(width) / correction
        around = norm**2 + length**2
        least = around - 2 * norm * length * np.minimum(product + spread, 1)
        other = ids != query
        # Compare the most promising vectors first; their k-th distance rules out all whose bound lies beyond it.
        likely = np.where(other, around - 2 * norm * length * product, np.inf)
        first = np.argpartition(likely, k - 1)[:k] if len(ids) > k else np.arange(len(ids))
        enough = other[first].all() and len(np.unique(ids[first])) == k
        reach = ((data[first] - vector) ** 2).sum(axis=1).max() if enough else np.inf
        chosen = np.flatnonzero(other & (least <= reach * (1 + 1e-9) + 1e-12))
        exact = np.sqrt(((data[chosen] - vector) ** 2).sum(axis=1))
        best = np.lexsort((ids[chosen], exact))
        best = best[np.sort(np.unique(ids[chosen][best], return_index=True)[1])[:k]]
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[chosen][best], "score": exact[best]}))
    return pd.concat(out)


def nearest(
    vectors: DataFrame, every: int = 100, k: int = 10, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id, rank, vec_id, score``.

    Queries are the vectors whose id is divisible by ``every``.  The score is
    the Euclidean distance of the original vectors in double precision; ties
    go to the smaller id.  Null and zero vectors and those with null or
    non-finite components take no part; vectors of different widths do not
    meet.  An id that is repeated is answered, and found, once, by the nearest
    of its rows.
    """
    coded = index(vectors, id, vector)
    asked = coded.where(F.col("id") % every == 0).select("width", "id", "vector").distinct()
    groups = max(1, -(-asked.count() // QUERIES))
    blocks = coded.agg(F.max("block")).first()[0] or 0
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("asked")
    # Each block of vectors meets each group of queries once.
    asked = asked.select("width", F.explode(F.sequence(F.lit(0), F.lit(blocks))).alias("block"), group, "id", "vector")
    spread = coded.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    keys = ["width", "block", "asked"]

    def meet(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(rows, queries, k)

    found = spread.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(meet, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

