"""News measures: article sentiment and daily keyword summaries.

Scoring is filtered first and scored once: search-response rows are scored
per row (the same article under two keywords scores equally), corpus articles
are scored only after selection, and whole-corpus reports score each distinct
article once before grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewire.functions.columns import published_day, trim_ws
from pricewire.functions.sentiment import Scorer, score_texts
from pricewire.functions.text import nfc, space_tokens
from pricewire.operators.corpus import DEFAULT_KEYWORDS
from pricewire.operators.sizing import pairs
from pricewire.session import computed_once

MATRIX_KEYWORDS = DEFAULT_KEYWORDS


def text_sentiment(articles: DataFrame, scorer: Scorer) -> DataFrame:
    """Title, description and mean score per distinct article."""
    scored = score_texts(
        articles.select("article_id", "title", "description"),
        scorer,
        {"title": "title_score", "description": "description_score"},
    )
    return scored.select(
        "article_id",
        "title_score",
        "description_score",
        ((F.col("title_score") + F.col("description_score")) / 2).alias("mean_score"),
    ).dropDuplicates(["article_id"])


def article_sentiment(rows: DataFrame, scorer: Scorer) -> DataFrame:
    """Scores for flattened response rows; null or empty text scores 0."""
    scored = score_texts(rows, scorer, {"title": "title_score", "description": "description_score"})
    return scored.select(
        "response_id",
        "position",
        "keyword",
        "date",
        "title_score",
        "description_score",
        ((F.col("title_score") + F.col("description_score")) / 2).alias("average_score"),
    )


def _keywords_df(spark, keywords) -> DataFrame:
    kws = sorted({k.strip().lower() for k in keywords})
    return spark.createDataFrame([(k,) for k in kws], "keyword string")


def daily_keyword_summary(rows: DataFrame, score_col: str, keywords=None, day_col: str = "date") -> DataFrame:
    """(day, keyword, sentiment, articles) on every day that has a row of any
    keyword, with 0 and 0 for a keyword absent that day.

    ``keywords=None`` keeps the keywords present in ``rows``.  The day x keyword
    grid is as large as (days with news) x (keywords).  A given keyword list
    becomes one array literal exploded per day; the keywords present are
    never collected: the grid is a bucketed equi-join of days and keywords.
    """
    r = rows.where(F.col(day_col).isNotNull()).select(F.col(day_col).alias("day"), "keyword", F.col(score_col).alias("s"))
    agg = r.groupBy("day", "keyword").agg(F.avg("s").alias("sentiment"), F.count(F.lit(1)).alias("articles"))
    days = r.select("day").distinct()
    if keywords is None:
        grid = pairs(days, r.select("keyword").where(F.col("keyword").isNotNull()).distinct())
    else:
        kws = sorted({k.strip().lower() for k in keywords})
        if not kws:
            return days.select("day", F.lit(None).cast("string").alias("keyword"), F.lit(0.0).alias("sentiment"), F.lit(0).cast("bigint").alias("articles")).where(F.lit(False))
        grid = days.select("day", F.explode(F.array(*[F.lit(k) for k in kws])).alias("keyword"))
    return grid.join(agg, ["day", "keyword"], "left").select(
        "day",
        "keyword",
        F.coalesce("sentiment", F.lit(0.0)).alias("sentiment"),
        F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"),
    )


def news_daily_summary(scored_rows: DataFrame, keywords=MATRIX_KEYWORDS) -> DataFrame:
    """Daily mean sentiment and counts per requested keyword from response rows."""
    return daily_keyword_summary(scored_rows, "average_score", keywords, "date")


def keyword_day_matrix(summary: DataFrame, keywords=MATRIX_KEYWORDS) -> DataFrame:
    """One row per news day with ``<kw>_sentiment`` and ``<kw>_count`` columns.

    The pivot is given its values, so the columns never depend on the data.
    """
    kws = list(keywords)
    wide = summary.where(F.col("keyword").isin(kws)).groupBy("day").pivot("keyword", kws).agg(
        F.first("sentiment").alias("sentiment"), F.first("articles").alias("count")
    )
    cols = [F.col("day").alias("date")]
    cols += [F.coalesce(F.col(f"{k}_sentiment"), F.lit(0.0)).alias(f"{k}_sentiment") for k in kws]
    cols += [F.coalesce(F.col(f"{k}_count"), F.lit(0)).cast("bigint").alias(f"{k}_count") for k in kws]
    return wide.select(*cols)


def corpus_daily_summary(selection: DataFrame, sentiment: DataFrame, keywords=None) -> DataFrame:
    """Daily sentiment and counts per keyword over the selected articles."""
    ids = selection.select("article_id").distinct()
    scores = sentiment.join(ids, "article_id", "left_semi").select("article_id", "mean_score")
    rows = computed_once(selection.join(scores, "article_id", "left"))
    return daily_keyword_summary(rows, "mean_score", keywords, "day")


def rolling_keyword_sentiment(summary: DataFrame, sizes=(7, 14)) -> DataFrame:
    """Per keyword, means over the last 7 and 14 news-day rows and the 7-row count."""
    w = Window.partitionBy("keyword").orderBy("day")
    out = summary
    for n in sizes:
        out = out.withColumn(f"sentiment_{n}", F.avg("sentiment").over(w.rowsBetween(1 - n, 0)))
    out = out.withColumn("articles_7", F.sum("articles").over(w.rowsBetween(-6, 0)).cast("bigint"))
    return out.select("day", "keyword", *[f"sentiment_{n}" for n in sizes], "articles_7")


def lexicon_token_usage(articles: DataFrame, lexicon: DataFrame, scorer: Scorer) -> DataFrame:
    """How often each lexicon entry occurs as a token in titles and descriptions."""
    def found(text: str):
        words = F.transform(space_tokens(nfc(F.col(text))), lambda x: F.lower(x))
        return F.coalesce(F.filter(words, lambda x: F.map_contains_key(scorer.valence, x)), F.array().cast("array<string>"))

    # Copies are dropped by what was found in them, so no text is shuffled.
    toks = articles.select("article_id", F.concat(found("title"), found("description")).alias("hits")).dropDuplicates(
        ["article_id"]
    )
    per = toks.select("article_id", F.explode("hits").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("article_id").alias("articles")
    )
    return lexicon.select("token").join(per, "token", "left").select(
        "token",
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
        F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"),
    )


def source_day_sentiment(articles: DataFrame, scorer: Scorer) -> DataFrame:
    """Per (trimmed source, publication day): articles, mean sentiment, removed."""
    base = articles.select(
        "article_id",
        trim_ws(F.col("source_name")).alias("source"),
        published_day(F.col("published_at")).alias("day"),
        "title",
        "description",
    ).where(F.col("day").isNotNull())
    scored = score_texts(base, scorer, {"title": "ts", "description": "ds"}).select(
        "article_id", "source", "day", ((F.col("ts") + F.col("ds")) / 2).alias("mean_score"), (F.col("title") == "[Removed]").alias("removed")
    ).dropDuplicates(["article_id"])
    return scored.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg("mean_score").alias("sentiment"),
        F.count_if("removed").alias("removed"),
    )


def approx_keyword_day_articles(matches: DataFrame) -> DataFrame:
    """Per (day, keyword): number of matched articles.

    ``matches`` has one row per article and keyword, so a plain count is exact
    and costs less than a sketch of the ids.
    """
    return matches.groupBy("day", "keyword").agg(F.count(F.lit(1)).cast("double").alias("approx_articles"))


def approx_sentiment_quantiles(matches: DataFrame, sentiment: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per keyword: exact match count, approximate median and 90th percentile."""
    pairs = matches.select("article_id", "keyword").distinct().join(
        sentiment.select("article_id", "mean_score"), "article_id"
    )
    return pairs.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("mean_score", [0.5, 0.9], accuracy).alias("q"),
    ).select("keyword", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
