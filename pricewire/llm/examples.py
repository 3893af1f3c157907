"""Documents marked as good or bad by their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that models are fitted on, about 16 bytes each when sent to every task.
LABELLED = 50_000


def rated_ids(labels: DataFrame, id: str = "doc_id") -> DataFrame:
    """Every labelled id as ``_labelled`` with ``_good``: whether it is labelled good and not toxic.

    An id labelled twice is good only if it always is.
    """
    good = (F.min("quality") > 0) & (F.coalesce(F.max("toxic"), F.lit(0)) == 0)
    known = labels.where(F.col(id).isNotNull() & F.col("quality").isNotNull())
    return known.groupBy(F.col(id).alias("_labelled")).agg(good.alias("_good"))


def with_examples(docs: DataFrame, labels: DataFrame, id: str = "doc_id", most: int = LABELLED) -> DataFrame:
    """Add ``_good`` from a bounded sample of labels; null for all other documents.

    Of more than ``most`` labelled ids, those with the smallest hashes are
    used, an even sample that is the same each time.
    """
    rated = rated_ids(labels, id).orderBy(F.xxhash64("_labelled"), "_labelled").limit(most)
    return docs.join(F.broadcast(rated), F.col(id) == F.col("_labelled"), "left").drop("_labelled")
