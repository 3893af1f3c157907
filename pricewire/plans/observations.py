"""What stored pages and search responses say, kept so that feature tables need no second parsing.

Every row knows the day it was stored (``seen``).  With the oldest date above
it on its page, which is where a scan that stops early would have ended, that
gives the days on which a daily run would have used the row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewire.functions.columns import grouped_number, is_number, utc_date
from pricewire.functions.sentiment import Scorer
from pricewire.operators import news, quotes, responses
from pricewire.plans.model_data import MODEL_COLUMNS, NEWS_COLUMNS, fill_and_roll
from pricewire.sources import storage

PRICE_SCHEMA = "page_id bigint, row_pos int, seen date, date date, oldest date, series string, close double"
NEWS_SCHEMA = "seen date, date date, keyword string, n bigint, total double"
TABLE_SCHEMA = (
    ", ".join(f"{c} {'date' if c == 'date' else 'bigint' if c.endswith('_count') else 'double'}" for c in MODEL_COLUMNS)
    + ", run string, as_of date"
)


def price_rows(pages: DataFrame, stock: str, gold: str) -> DataFrame:
    """Every usable close of the two instruments' pages, as ``PRICE_SCHEMA``; ``series`` is its feature column."""
    dated = quotes.dated_rows(pages.where(F.col("symbol").isin(stock, gold)), None, None, "fetched_at")
    above = Window.partitionBy("page_id").orderBy("row_pos").rowsBetween(Window.unboundedPreceding, 0)
    rows = quotes.classify_ohlcv(dated.withColumn("oldest", F.min("date").over(above)))
    cells = F.col("cells")
    as_stock = F.when((F.col("symbol") == stock) & F.col("reason").isNull(), F.lit("amzn_close"))
    stated = (F.size(cells) >= quotes.CLOSE_CELLS) & is_number(F.get(cells, 4))
    as_gold = F.when((F.col("symbol") == gold) & stated, F.lit("gold_close"))
    return rows.select(
        "page_id", "row_pos", utc_date(F.col("fetched_at")).alias("seen"), "date", "oldest",
        F.explode(F.array_compact(F.array(as_stock, as_gold))).alias("series"), grouped_number(F.get(cells, 4)).alias("close"),
    )


def news_rows(resp: DataFrame, scorer: Scorer) -> DataFrame:
    """Number and summed scores of returned articles by day and keyword, as ``NEWS_SCHEMA``."""
    scored = news.article_sentiment(responses.news_response_ingest(resp), scorer).where(F.col("date").isNotNull())
    seen = resp.select("response_id", utc_date(F.col("requested_at")).alias("seen")).distinct()
    return scored.join(seen, "response_id").groupBy("seen", "date", "keyword").agg(
        F.count(F.lit(1)).alias("n"), F.sum("average_score").alias("total")
    )


def on_days(rows: DataFrame, start: Column, end: Column, days: list[_dt.date]) -> DataFrame:
    """Copy each row to all of ``days`` (in order) on which it holds, as ``as_of``."""
    lo, hi = F.greatest(start, F.lit(days[0])), F.least(end, F.lit(days[-1]))
    held = rows.withColumn("lo", lo).withColumn("hi", hi).where("lo <= hi")
    return held.withColumn("as_of", F.explode(F.sequence("lo", "hi"))).drop("lo", "hi").where(F.col("as_of").isin(days))


def feature_tables(prices: DataFrame, measures: DataFrame) -> DataFrame:
    """The daily feature table of every ``as_of`` from the rows that hold then."""

    def close(series: str) -> Column:
        newest = F.when(F.col("series") == series, F.struct("page_id", -F.col("row_pos")))
        return F.max_by("close", newest).alias(series)

    def of(keyword: str, column: str) -> Column:
        return F.sum(F.when(F.col("keyword") == keyword, F.col(column)))

    closes = prices.groupBy("as_of", "date").agg(close("amzn_close"), close("gold_close"))
    kws = news.MATRIX_KEYWORDS
    sentiments = [F.coalesce(of(k, "total") / of(k, "n"), F.lit(0.0)).alias(f"{k}_sentiment") for k in kws]
    counts = [F.coalesce(of(k, "n"), F.lit(0)).cast("bigint").alias(f"{k}_count") for k in kws]
    matrix = measures.groupBy("as_of", "date").agg(*sentiments, *counts).select("as_of", "date", *NEWS_COLUMNS)
    return fill_and_roll(closes.join(matrix, ["as_of", "date"], "full"), "as_of")


def known_so_far(pages, resp, scorer: Scorer, stock: str, gold: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Price and news rows of all inputs, of which only those not seen before are parsed and added to ``root``.

    A run's rows count once it is recorded, so a stopped one is done again whole.
    """
    spark = pages.sparkSession

    def stored(kind: str, schema: str) -> DataFrame:
        runs = sorted(set(storage.committed_parts(spark, root).values()))
        paths = [f"{root}/{run}/{kind}" for run in runs]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    pages = pages.where(F.col("symbol").isin(stock, gold))
    new_pages = pages.join(stored("pages", "page_id bigint"), "page_id", "left_anti")
    new_resp = resp.join(stored("responses", "response_id bigint"), "response_id", "left_anti")
    if not (new_pages.select("page_id").isEmpty() and new_resp.select("response_id").isEmpty()):
        run = storage.new_run()
        price_rows(new_pages, stock, gold).write.parquet(f"{root}/{run}/prices")
        news_rows(new_resp, scorer).write.parquet(f"{root}/{run}/news")
        new_pages.select("page_id").write.parquet(f"{root}/{run}/pages")
        new_resp.select("response_id").write.parquet(f"{root}/{run}/responses")
        storage.commit_run(spark, root, run, [run])
    return stored("prices", PRICE_SCHEMA), stored("news", NEWS_SCHEMA)
