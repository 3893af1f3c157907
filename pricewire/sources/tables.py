"""Scan the stored input tables.

Each input is one parquet dataset per table name under a folder.  The readers
return the scan only; every operator selects the columns it needs, so column
pruning and filter pushdown reach the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "instruments",
    "daily_bars",
    "quote_pages",
    "news_responses",
    "news_articles",
    "article_updates",
    "lexicon",
    "word_rules",
    "watch_keywords",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table by name."""
    return spark.read.parquet(table_path(folder, name))
