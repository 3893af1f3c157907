"""pricewire: a Spark-native engine for studying market prices alongside the news.

The library turns stored quote pages, a daily bar feed, stored news search
responses and a crawled article corpus into typed daily series, keyword news
measures and gradient-boosted price models.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
optimizer sees one declarative plan from the parquet scan to the result.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
