"""Select good documents by importance resampling over hashed n-grams.

Two generative models count hashed words and word pairs: one of the target
text, one of all raw text.  The logarithm of their ratio is a document's
importance weight, and adding Gumbel noise to it and taking the k largest
sums draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewire.llm.examples import LABELLED, with_examples
from pricewire.llm.storage import free_name, placed, saved

#: Words fill the first half of the buckets and pairs the other, so that the many pairs do not hide a word.
BUCKETS = 1 << 19
#: Words, and runs of other characters that are not white space.
TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+")
#: Occurrences, as many as in all documents alike, that a word and a pair are given on top of those counted.
PRIOR = 2.0, 100.0
#: Weights are those of a text of so many words, so that length does not decide; shorter texts than LEAST weigh less.
EVEN, LEAST = 1_000, 100
#: Cost of losing good documents against that of keeping bad ones.
GOOD_LOSS = 10.0


def features(text: str | None) -> np.ndarray:
    """Hash buckets of a text's tokens and of its pairs of neighbours."""
    tokens = TOKEN.findall((text or "").encode().lower())
    words = np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens))
    pairs = words[:-1] * np.uint32(0x9E3779B1) ^ words[1:]
    half = BUCKETS // 2
    return np.concatenate((words % half, half + (pairs ^ pairs >> 15) % half)).astype(np.int64)


def bucket_counts(rows: DataFrame, text: str) -> np.ndarray:
    """Features per bucket: a row for the good examples and one for all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for rows in batches:
            for value, good in zip(rows[text], rows["_good"]):
                buckets, n = np.unique(features(value), return_counts=True)
                raw[buckets] += n
                if good is True:
                    target[buckets] += n
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "raw": raw, "target": target})[raw > 0]

    counts = (
        rows.select(text, "_good")
        .mapInPandas(count, "bucket int, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    table = np.zeros((2, BUCKETS))
    table[:, counts["bucket"]] = counts[["target", "raw"]].to_numpy().T
    return table


def log_ratio(found: np.ndarray, counts: np.ndarray, totals: np.ndarray, good: bool) -> float:
    """Log probability of a text's features in good examples less that in all documents, for ``EVEN`` words.

    A good example is weighed by the others, without its own features, as any
    other document is.  Without good examples, all weights are zero.
    """
    target, raw = counts[0][found], counts[1][found]
    ratio, words = totals[0] / max(totals[1], 1), (len(found) + 1) // 2
    if good:
        _, where, n = np.unique(found, return_inverse=True, return_counts=True)
        target, raw = target - n[where], raw - n[where]
    if totals[0] <= good * len(found):
        return 0.0
    prior = np.where(np.arange(len(found)) < words, *PRIOR)
    return float(np.log((target + prior) / (raw * ratio + prior)).sum()) * EVEN / (words + LEAST)


def weighted(rows: DataFrame, counts: np.ndarray, text: str, seed: int) -> DataFrame:
    """Add ``log_weight`` and ``draw``, the weight with Gumbel noise that depends on the seed and text alone."""

    totals = counts.sum(axis=1)

    @F.pandas_udf("double")
    def weight(texts: pd.Series, good: pd.Series) -> pd.Series:
        return pd.Series([log_ratio(features(t), counts, totals, g is True) for t, g in zip(texts, good)], dtype=float)

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(text)), 11) + 0.5) / float(1 << 53)
    return rows.withColumn("log_weight", weight(F.col(text), F.col("_good"))).withColumn(
        "draw", F.col("log_weight") - F.log(-F.log(uniform))
    )


def threshold(rated: pd.DataFrame, good_loss: float = GOOD_LOSS) -> float:
    """The weight that parts good from bad examples at the least cost.

    Rejecting all good examples costs ``good_loss`` times as much as keeping
    all bad ones.  The threshold lies midway between the examples on both
    sides of it; where no bad example lies below the good ones, it is the
    smallest weight of an example.  Without examples of both kinds nothing is
    rejected.
    """
    rated = rated.sort_values("log_weight")
    good, weights = rated["good"].to_numpy(bool), rated["log_weight"].to_numpy()
    if not good.any() or good.all():
        return -np.inf
    lost, kept_bad = np.cumsum(good) - good, np.cumsum(~good[::-1])[::-1]
    at = int(np.argmin(good_loss * lost / good.sum() + kept_bad / max(1, (~good).sum())))
    return float((weights[max(at - 1, 0)] + weights[at]) / 2)


def drawn(rows: DataFrame, k: int) -> DataFrame:
    """Add ``kept``: whether a row is among the ``k`` largest draws; ties go to the smaller place.

    The rows are cut into ranges of the draw, and only the range that the k-th
    row falls into is numbered.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("draw").desc(), F.col("place")]
    ranged = saved(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))
    last, before, through = -1, 0, 0
    for part, n in sorted(map(tuple, ranged.groupBy("part").count().collect())):
        if through >= k:
            break
        last, before, through = part, through, through + n
    numbered = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    edge = ranged.where(F.col("part") == last).withColumn("kept", numbered <= k - before)
    rest = ranged.where(F.col("part") != last).withColumn("kept", F.col("part") < last)
    return rest.unionByName(edge).drop("part")


def sampled(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    labelled: int = LABELLED,
    seed: int = 7,
) -> DataFrame:
    """Weigh every document and draw as many as look like the target.

    Returns one row per row of ``docs``: ``place`` (of the row in a stored
    table), the id, ``log_weight``, ``draw`` and ``kept``.  The raw model
    counts all documents, the target model those of at most ``labelled``
    labelled ones that are good.  As many documents are drawn as have a weight
    beyond the ``threshold`` between good and bad examples.  A null or
    empty text has weight zero.
    """
    return _sampled(placed(docs.select(id, text), "place"), labels, id, text, labelled, seed)


def _sampled(rows, labels, id, text, labelled=LABELLED, seed=7) -> DataFrame:
    rows = with_examples(rows, labels, id, labelled)
    counts = bucket_counts(rows, text)
    rated = saved(weighted(rows, counts, text, seed).select("place", id, "log_weight", "draw", "_good"))
    examples = rated.where("_good is not null").select("log_weight", F.col("_good").alias("good"))
    cut, rated = threshold(examples.toPandas()), rated.drop("_good")
    return drawn(rated, rated.where(F.col("log_weight") >= F.lit(cut)).count())


def good_documents(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The drawn documents with the columns of ``docs``."""
    place = free_name(docs, "place")
    rows = placed(docs, place)
    drawn_rows = _sampled(rows.select(F.col(place).alias("place"), id, text), labels, id, text, **settings)
    kept = drawn_rows.where("kept").select(F.col("place").alias(place))
    # Hashing the few bytes per kept document spares sorting whole documents.
    return rows.join(kept.hint("shuffle_hash"), place, "left_semi").drop(place)
