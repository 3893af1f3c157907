"""Stored news search responses: flatten, report failures, resolve retries.

Each response row holds one JSON body.  A body is parsed once into
``articles: array<map<string,string>>``; the map keeps the difference between
a missing field (key absent, read as '') and an explicit null (NULL).  The
flattening is a narrow generator over the scan; repeated copies of a response
are removed afterwards on the small flattened rows, not on the raw bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewire.functions.columns import norm_keyword, published_day

ARTICLES_SCHEMA = "struct<articles: array<map<string, string>>>"


def _is_object(body: Column) -> Column:
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def _articles(body: Column) -> Column:
    return F.from_json(body, ARTICLES_SCHEMA)["articles"]


def readable(df: DataFrame) -> DataFrame:
    """Add ``ok`` (status 200 with a JSON object body), ``articles`` (the body's) and ``n_articles``.

    Responses that have been through here are not parsed again, so several
    reports can share one parsing.
    """
    if {"ok", "articles", "n_articles"} <= set(df.columns):
        return df
    ok = (F.col("status") == 200) & _is_object(F.col("body"))
    opened = df.withColumn("ok", ok).withColumn("articles", F.when(F.col("ok"), _articles(F.col("body"))))
    return opened.withColumn("n_articles", F.coalesce(F.array_size("articles"), F.lit(0)))


def _field(m: Column, name: str) -> Column:
    """Missing key gives '', explicit null stays NULL."""
    return F.when(F.map_contains_key(m, name), m[name]).otherwise(F.lit(""))


def news_response_ingest(responses: DataFrame, with_url: bool = False) -> DataFrame:
    """One row per returned article under its (trimmed, lower-cased) keyword."""
    flat = readable(responses).where("ok").select(
        "response_id",
        norm_keyword(F.col("keyword")).alias("keyword"),
        F.posexplode("articles").alias("position", "a"),
    )
    cols = [
        "response_id",
        F.col("position").cast("int").alias("position"),
        "keyword",
        published_day(F.col("a")["publishedAt"]).alias("date"),
        F.col("a")["publishedAt"].alias("published_at"),
        _field(F.col("a"), "title").alias("title"),
        _field(F.col("a"), "description").alias("description"),
    ]
    if with_url:
        cols.append(F.col("a")["url"].alias("url"))
    return flat.select(*cols).dropDuplicates(["response_id", "position"])


def unreadable_responses(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose body is null or not a JSON object (quarantine)."""
    return (
        readable(responses).where((F.col("status") == 200) & ~F.col("ok"))
        .select("response_id", norm_keyword(F.col("keyword")).alias("keyword"), "requested_at", "body")
        .dropDuplicates(["response_id"])
    )


def news_fetch_failures(responses: DataFrame) -> DataFrame:
    """Per keyword: calls, failed calls, unreadable bodies and articles received."""
    per = readable(responses).select(
        "response_id", norm_keyword(F.col("keyword")).alias("keyword"), "status", "ok", "n_articles"
    ).dropDuplicates(["response_id"])
    return per.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("status") != 200).alias("failed"),
        F.count_if((F.col("status") == 200) & ~F.col("ok")).alias("unreadable"),
        F.sum("n_articles").cast("bigint").alias("articles"),
    )


def latest_response_per_request(responses: DataFrame) -> DataFrame:
    """Per (keyword, language, from_date, to_date): the latest call's outcome."""
    per = readable(responses).select(
        "response_id",
        norm_keyword(F.col("keyword")).alias("keyword"),
        "language",
        "from_date",
        "to_date",
        "requested_at",
        "status",
        "ok",
        "n_articles",
    ).dropDuplicates(["response_id"])
    last = F.max_by(F.struct("response_id", "status", "n_articles"), F.struct("requested_at", "response_id"))
    return per.groupBy("keyword", "language", "from_date", "to_date").agg(
        F.count(F.lit(1)).alias("calls"),
        last.alias("l"),
        F.bool_or(F.col("ok")).alias("any_success"),
    ).select(
        "keyword",
        "language",
        "from_date",
        "to_date",
        "calls",
        F.col("l.response_id").alias("last_response_id"),
        F.col("l.status").alias("last_status"),
        F.col("l.n_articles").cast("bigint").alias("articles"),
        "any_success",
    )


def _url_rows(responses: DataFrame) -> DataFrame:
    rows = news_response_ingest(responses, with_url=True)
    url = F.regexp_replace(F.col("url"), r"(?U)^\s+|\s+$", "")
    return rows.withColumn("url", url).where(F.col("url").isNotNull() & (F.col("url") != ""))


def response_article_overlap(responses: DataFrame) -> DataFrame:
    """Per returned url: distinct responses and keywords, rows, first day."""
    return _url_rows(responses).groupBy("url").agg(
        F.count_distinct("response_id").alias("responses"),
        F.count_distinct("keyword").alias("keywords"),
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_day"),
    )


def approx_keyword_distinct_urls(responses: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per keyword: rows with a url and a HyperLogLog++ estimate of distinct urls.

    The sketch merges map-side, so a keyword holding most rows still sends one
    small register array per task to its reducer.
    """
    return _url_rows(responses).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("url", rsd).cast("double").alias("approx_urls"),
    )
