"""Draw documents whose words are distributed as in a target text.

A pre-tokenizer splits lower-cased text into words with their offsets, and a
window over neighbouring offsets cuts out every run of words.  Runs are hashed
into buckets.  How much more often the target fills a bucket than the corpus is
the bucket's gain; a document's weight is the mean gain of its runs, and Gumbel
noise on the weights draws documents in proportion to them.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from pricewire.llm.storage import free_name, placed, saved

#: What is not a letter, a digit or beyond ASCII, once A-Z are lower-cased.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000


@cache
def splitter() -> Split:
    return Split(Regex(BETWEEN), "removed")


def runs(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words in a text, and the bucket of every run of 1 to ``longest`` consecutive words.

    For longer runs one space replaces what stands between words, so the slice
    from a run's first offset to its last is the run.
    """
    text = (text or "").encode().lower().decode()
    if longest > 1:
        text = re.sub(BETWEEN, " ", text)
    offsets = [place for _, place in splitter().pre_tokenize_str(text)]
    found = [
        zlib.crc32(text[first[0] : last[1]].encode())
        for n in range(longest)
        for first, last in zip(offsets, offsets[n:])
    ]
    return len(offsets), np.array(found, np.int64) % buckets


def with_runs(rows: DataFrame, text: str, longest: int, buckets: int) -> DataFrame:
    """Put ``n_words`` and ``runs`` (packed bucket numbers) in the text's place; stored, so each text is cut once."""
    kind = np.min_scalar_type(buckets - 1)

    @F.pandas_udf("n_words long, runs binary")
    def cut(texts: pd.Series) -> pd.DataFrame:
        found = [runs(t, longest, buckets) for t in texts]
        return pd.DataFrame({"n_words": [n for n, _ in found], "runs": [r.astype(kind).tobytes() for _, r in found]})

    kept = [c for c in rows.columns if c != text]
    return saved(rows.select(*kept, cut(F.col(text)).alias("cut")).select(*kept, "cut.*"))


def histogram(rows: DataFrame, buckets: int) -> np.ndarray:
    """Runs per bucket over all rows; each task adds up its own first."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for rows in batches:
            total += np.bincount(np.frombuffer(b"".join(rows["runs"]), kind), minlength=buckets)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total})[total > 0]

    counted = rows.select("runs").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and the corpus, floored."""
    of_corpus, of_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = [(t + 1) * of_corpus / ((s + 1) * of_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def ranked(rows: DataFrame, order: list) -> DataFrame:
    """Add ``rank``, 1 for the first row in ``order``, without bringing all rows into one task.

    The rows are cut into ordered ranges; a row's rank is its place in its
    range plus the sizes of the ranges before.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33) + 1
    ranged = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = saved(ranged.withColumn("part", part).withColumn("rank", place))
    before, starts = 0, []
    for number, n in sorted(map(tuple, ranged.groupBy("part").count().collect())):
        starts.append((number, before))
        before += n
    first = rows.sparkSession.createDataFrame(starts, "part int, before long")
    return ranged.join(F.broadcast(first), "part").withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before")


def resampled(
    docs: DataFrame,
    target: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """Weigh every document against the target texts and draw ``percent`` of those with ``least_words`` words.

    Returns one row per row of ``docs``: the id, ``n_features`` (its runs of
    words), ``weight`` (their mean gain, floored; 0 without any), ``score``
    (the weight with noise that depends on the seed and the id) and ``rank``
    (from 1 for the highest score drawn, null if not drawn).  Ties go to the
    smaller id.  A null text has no words; a null id counts as an empty one.
    Without any target text all documents are weighed against an even
    distribution.
    """
    return _resampled(docs.select(id, text), target, id, text, target_text, percent, least_words, longest, buckets, seed)


def _resampled(
    rows, target, id, text, target_text="text", percent=10, least_words=20, longest=1, buckets=BUCKETS, seed=2024
) -> DataFrame:
    rows, kind = with_runs(rows, text, longest, buckets), np.min_scalar_type(buckets - 1)
    target = with_runs(target.select(target_text), target_text, longest, buckets)
    gain = gains(histogram(rows, buckets), histogram(target, buckets))

    @F.pandas_udf("n_features long, weight long")
    def weigh(packed: pd.Series) -> pd.DataFrame:
        found = [np.frombuffer(p, kind) for p in packed]
        sizes = np.array([len(f) for f in found], np.int64)
        sums = np.array([gain[f].sum() for f in found], np.int64)
        return pd.DataFrame({"n_features": sizes, "weight": sums // np.maximum(sizes, 1)})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = rows.withColumn("found", weigh("runs")).select("*", "found.*").drop("found", "runs")
    weighed = weighed.withColumn("score", F.col("weight") + noise)
    fit = F.col("n_words") >= least_words
    order = [fit.desc(), F.col("score").desc(), F.col(id), F.col("n_features"), F.col("weight")]
    numbered = ranked(weighed, order)
    drawn = numbered.where(fit).count() * percent // 100
    return numbered.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("n_words")


def drawn_documents(docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The drawn documents with the columns of ``docs``."""
    place = free_name(docs, "place")
    rows = placed(docs, place)
    # Ids, places and texts go on under names that no other column of the operator has.
    known = rows.select(F.col(place).alias("_place"), F.col(id).alias("_id"), F.col(text).alias("_text"))
    kept = _resampled(known, target, "_id", "_text", **settings).where("rank is not null")
    return rows.join(kept.select(F.col("_place").alias(place)).hint("shuffle_hash"), place, "left_semi").drop(place)
