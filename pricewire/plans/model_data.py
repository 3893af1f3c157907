"""The daily feature table: prices aligned with keyword news.

``model_data`` holds one row per day observed in the stock's quotes, the gold
quotes or the news, with gap-filled closes, partial 7- and 14-row means of the
stock close and six news columns.  For one stock it is a small table (about
one row per day of the look-back); ``multi_symbol_model_data`` builds the same
shape for every symbol of the bar feed at once, keyed by symbol.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewire.functions.sentiment import Scorer
from pricewire.operators import corpus, news, quotes, responses
from pricewire.operators.timeseries import gap_fill, partial_rolling_means
from pricewire.session import computed_once, to_utc

NEWS_COLUMNS = [f"{k}_sentiment" for k in news.MATRIX_KEYWORDS] + [f"{k}_count" for k in news.MATRIX_KEYWORDS]
MODEL_COLUMNS = ["date", "amzn_close", "gold_close", "amzn_7_day_avg", "amzn_14_day_avg"] + NEWS_COLUMNS


def news_window(as_of, days: int) -> tuple[_dt.date, _dt.date]:
    hi = to_utc(as_of).date()
    return hi - _dt.timedelta(days=days), hi


def response_news_matrix(resp: DataFrame, scorer: Scorer, lo=None, hi=None) -> DataFrame:
    """keyword_day_matrix from stored responses, optionally for days [lo, hi]."""
    rows = responses.news_response_ingest(resp)
    if lo is not None:
        rows = rows.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    summary = news.news_daily_summary(news.article_sentiment(rows, scorer))
    return news.keyword_day_matrix(summary)


def corpus_news_matrix(articles: DataFrame, watch: DataFrame, scorer: Scorer, lo, hi, k: int | None = 100) -> DataFrame:
    """keyword_day_matrix from the crawled corpus: match, select top k per
    watched keyword, score, summarize per day, then keep the matrix keywords.

    News days are the days with any selected article, so a day whose articles
    all fall under other watched keywords still gets a row (with zeros)."""
    matches = corpus.keyword_matches(articles, watch, lo, hi, "en")
    selection = computed_once(corpus.news_corpus_selection(matches, k))
    ids = selection.select("article_id").distinct()
    picked = articles.join(ids, "article_id", "left_semi")
    sentiment = news.text_sentiment(picked, scorer)
    summary = news.corpus_daily_summary(selection, sentiment)
    return news.keyword_day_matrix(summary)


def price_series(pages: DataFrame, stock: str, gold: str, as_of, days: int) -> tuple[DataFrame, DataFrame]:
    """(stock quotes, gold closes) parsed from the two instruments' pages."""
    s = quotes.stock_history_ingest(pages.where(F.col("symbol") == stock), as_of, days)
    g = quotes.close_history_ingest(pages.where(F.col("symbol") == gold), as_of, days)
    return s.select("date", F.col("close").alias("amzn_close")), g.select("date", F.col("close").alias("gold_close"))


def align(stock: DataFrame, gold: DataFrame, matrix: DataFrame) -> DataFrame:
    """Full outer joins on date: the calendar is every day of any input."""
    return stock.join(gold, "date", "full").join(matrix, "date", "full")


def fill_and_roll(combined: DataFrame, table: str | None = None) -> DataFrame:
    """Fill both closes (forward, then leading from the first) and add the
    partial 7- and 14-row means of the filled stock close.

    With ``table``, every value of that column is a feature table of its own.
    """
    one = combined if table else combined.withColumn("_series", F.lit(0))
    keys = (table or "_series",)
    out = gap_fill(one, "amzn_close", keys, "date", "_af", "amzn_close")
    out = gap_fill(out, "gold_close", keys, "date", "_gf", "gold_close")
    out = partial_rolling_means(out, "amzn_close", (7, 14), keys, "date", prefix="_m")
    return out.select(
        *([table] if table else []),
        "date",
        "amzn_close",
        "gold_close",
        F.col("_m7").alias("amzn_7_day_avg"),
        F.col("_m14").alias("amzn_14_day_avg"),
        *NEWS_COLUMNS,
    )


def model_data_build(pages, resp, scorer: Scorer, stock: str, gold: str, as_of, days: int = 30) -> DataFrame:
    """The stored daily feature table for one stock and gold."""
    s, g = price_series(pages, stock, gold, as_of, days)
    lo, hi = news_window(as_of, days)
    return fill_and_roll(align(s, g, response_news_matrix(resp, scorer, lo, hi)))


def corpus_model_data(pages, articles, watch, scorer: Scorer, stock: str, gold: str, as_of, days: int = 30, k: int = 100) -> DataFrame:
    """model_data with news measures from the crawled corpus."""
    s, g = price_series(pages, stock, gold, as_of, days)
    lo, hi = news_window(as_of, days)
    return fill_and_roll(align(s, g, corpus_news_matrix(articles, watch, scorer, lo, hi, k)))


def causal_features(combined: DataFrame) -> DataFrame:
    """Features that use only earlier days.

    Closes are carried forward only; the means cover up to 7 and 14 rows
    before the current one; news columns are the previous row's; the first
    row and rows whose previous filled closes are missing are dropped.
    """
    w = Window.partitionBy("_series").orderBy("date")
    out = combined.withColumn("_series", F.lit(0))
    out = out.withColumn("amzn_close", F.last("amzn_close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = out.withColumn("gold_close", F.last("gold_close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = out.withColumn("amzn_7_day_avg", F.avg("amzn_close").over(w.rowsBetween(-7, -1)))
    out = out.withColumn("amzn_14_day_avg", F.avg("amzn_close").over(w.rowsBetween(-14, -1)))
    for c in NEWS_COLUMNS:
        out = out.withColumn(c, F.lag(c, 1).over(w))
    out = out.withColumn("_pa", F.lag("amzn_close", 1).over(w)).withColumn("_pg", F.lag("gold_close", 1).over(w))
    return out.where(F.col("_pa").isNotNull() & F.col("_pg").isNotNull()).select(*MODEL_COLUMNS)


def model_data_causal(pages, resp, scorer: Scorer, stock: str, gold: str, as_of, days: int = 30) -> DataFrame:
    s, g = price_series(pages, stock, gold, as_of, days)
    lo, hi = news_window(as_of, days)
    return causal_features(align(s, g, response_news_matrix(resp, scorer, lo, hi)))


FEATURES = [
    "amzn_close_lag1",
    "gold_close_lag1",
    "amzn_7_day_avg",
    "amzn_14_day_avg",
] + NEWS_COLUMNS
TARGETS = ["amzn_close", "gold_close"]


def feature_report(model_data: DataFrame) -> DataFrame:
    """Date, ten features and both closes, before missing features are zeroed.

    A lag's first row takes the mean of the unlagged close over all rows.
    """
    one = model_data.withColumn("_series", F.lit(0))
    w = Window.partitionBy("_series").orderBy("date")
    whole = Window.partitionBy("_series")
    out = one
    for t in TARGETS:
        out = out.withColumn(f"{t}_lag1", F.coalesce(F.lag(t, 1).over(w), F.avg(t).over(whole)))
    return out.select("date", *FEATURES, *TARGETS)


def feature_matrix(report: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Ten features with NULLs as 0 (as doubles), targets with NULLs as their
    mean, and the unshuffled split: the last ceil(test_size * n) rows test."""
    one = report.withColumn("_series", F.lit(0))
    w = Window.partitionBy("_series").orderBy("date")
    whole = Window.partitionBy("_series")
    n = F.count(F.lit(1)).over(whole)
    cols = [F.col("date")]
    cols += [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES]
    cols += [F.coalesce(F.col(t), F.avg(t).over(whole)).alias(t) for t in TARGETS]
    cols += [(F.row_number().over(w) > n - F.ceil(F.lit(test_size) * n)).alias("is_test")]
    return one.select(*cols)


def multi_symbol_model_data(panel: DataFrame, matrix: DataFrame) -> DataFrame:
    """Every symbol's filled close and partial means on its own trade dates
    plus every news day, with the shared news columns.

    The news days are few (one row per day) and are counted before being
    broadcast; each symbol's calendar is built by copying the news days onto
    the symbol keys with a bucketed equi-join, so one symbol's trading never
    removes another's rows.
    """
    from pricewire.operators.sizing import pairs

    news_days = matrix.select("date")
    syms = panel.select("symbol").distinct()
    own = panel.select("symbol", F.col("trade_date").alias("date"), "close")
    extra = pairs(syms, news_days).select("symbol", "date", F.lit(None).cast("double").alias("close"))
    cal = own.unionByName(extra).groupBy("symbol", "date").agg(F.max("close").alias("close"))
    filled = gap_fill(cal, "close", ("symbol",), "date", "_ff", "close_filled")
    rolled = partial_rolling_means(filled, "close_filled", (7, 14), ("symbol",), "date")
    out = rolled.join(matrix, "date", "left")
    return out.select("symbol", "date", "close_filled", "mean_7", "mean_14", *NEWS_COLUMNS)
