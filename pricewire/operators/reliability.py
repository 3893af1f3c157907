"""How often news sources take back or reword what they published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewire.functions.columns import trim_ws
from pricewire.functions.text import SPACE, nfc

REMOVED = "[Removed]"


def plain(text: Column) -> Column:
    """Text as it compares: NFC, single spaces, none at the edges, null as empty."""
    return F.trim(F.regexp_replace(nfc(F.coalesce(text, F.lit(""))), SPACE, " "))


def restated_articles(articles: DataFrame, updates: DataFrame) -> DataFrame:
    """Ids of articles that an update sent again with another title or description."""
    sent = updates.where(F.col("title") != REMOVED).select(
        "article_id", F.col("title").alias("new_title"), F.col("description").alias("new_description")
    )
    # Only articles that have updates are normalized, and only their texts reach Python.
    both = sent.distinct().join(articles.select("article_id", "title", "description"), "article_id")
    reworded = (plain(F.col("new_title")) != plain(F.col("title"))) | (
        F.col("new_description").isNotNull() & (plain(F.col("new_description")) != plain(F.col("description")))
    )
    return both.where(reworded).select("article_id").distinct()


def source_reliability(articles: DataFrame, updates: DataFrame) -> DataFrame:
    """Per source: its articles, those removed at any time, those restated, and the share that was either."""
    once = articles.groupBy("article_id").agg(
        F.min(trim_ws(F.col("source_name"))).alias("source"), F.max(F.col("title") == REMOVED).alias("gone")
    )
    removed = updates.where(F.col("title") == REMOVED).select("article_id", F.lit(True).alias("taken_down")).distinct()
    restated = restated_articles(articles, updates).withColumn("restated", F.lit(True))
    marked = once.join(removed, "article_id", "left").join(restated, "article_id", "left")
    gone, reworded = F.col("gone") | F.coalesce("taken_down", F.lit(False)), F.coalesce("restated", F.lit(False))
    return marked.groupBy("source").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(gone).alias("removed"),
        F.count_if(reworded).alias("restated"),
        (F.count_if(gone | reworded) / F.count(F.lit(1))).alias("share"),
    )
