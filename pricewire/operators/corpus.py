"""The crawled article corpus: windows, keyword matching and selection.

Matching is a join, so a watch list may hold any number of keywords.  Every
keyword is found by its rarest word: each word of an article meets only the
keywords that it stands for, and the words around it are then compared with
the rest of the phrase.  A word carries no more of its text than the longest
keyword needs, so article texts are never shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewire.functions.columns import published_day, trim_ws
from pricewire.functions.text import nfc, normalize_keyword, word_tokens

DEFAULT_KEYWORDS = ("war", "election", "disaster")


def articles_with_day(articles: DataFrame, *cols: str) -> DataFrame:
    """Article rows with ``day`` from published_at (no time-zone conversion)."""
    return articles.select("article_id", published_day(F.col("published_at")).alias("day"), *cols)


def published_days(articles: DataFrame) -> DataFrame:
    """One (article_id, day) per distinct article."""
    return articles_with_day(articles).dropDuplicates(["article_id"])


def _published_between(articles: DataFrame, lo, hi, language: str) -> DataFrame:
    return (
        articles_with_day(articles, "lang", "title", "description")
        .where((F.col("lang") == language) & F.col("day").between(F.lit(lo), F.lit(hi)))
        .select("article_id", "day", "title", "description")
    )


def article_window(articles: DataFrame, lo, hi, language: str = "en") -> DataFrame:
    """Distinct articles in one language whose publication day is in [lo, hi]."""
    return _published_between(articles, lo, hi, language).dropDuplicates(["article_id"])


def watch_list_normalization(watch: DataFrame) -> DataFrame:
    """One normalized keyword per language with its variants."""
    norm = watch.select(
        "lang", normalize_keyword(F.col("keyword")).alias("keyword"), "keyword_id", "topic", "added_on"
    ).where(F.col("keyword") != "")
    return norm.groupBy("lang", "keyword").agg(
        F.min("keyword_id").alias("keyword_id"),
        F.min_by("topic", "keyword_id").alias("topic"),
        F.count(F.lit(1)).alias("variants"),
        F.min("added_on").alias("first_added"),
    )


def keyword_table(watch: DataFrame, language: str | None = "en") -> DataFrame:
    """Normalized keywords of a language (of all, if null) as matching needs them.

    Returns ``keyword, words, rarest, at``: its words, the one it is looked up
    by, and where that stands among them.  That is the word which the fewest
    keywords share, and of several the longest.
    """
    of_language = watch if language is None else watch.where(F.col("lang") == language)
    keywords = of_language.select(normalize_keyword(F.col("keyword")).alias("keyword")).distinct()
    each = keywords.withColumn("words", word_tokens(F.col("keyword"))).select("*", F.posexplode("words").alias("at", "rarest"))
    shared = F.count(F.lit(1)).over(Window.partitionBy("rarest"))
    rank = F.struct(shared.alias("shared"), (-F.length("rarest")).alias("size"), "at")
    picked = each.withColumn("rank", rank).groupBy("keyword", "words").agg(F.min_by(F.struct("rarest", "at"), "rank").alias("pick"))
    return picked.select("keyword", "words", "pick.rarest", "pick.at")


def match_keywords(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """(article_id, keyword, day, hits) for every keyword found as whole words
    in the title or the description.

    ``articles`` holds article_id, day, title and description, and
    ``keywords`` comes from ``keyword_table``.  Rows that repeat an article
    count once.
    """

    def tokens(name: str) -> Column:
        return word_tokens(nfc(F.coalesce(F.col(name), F.lit(""))))

    fields = F.array(tokens("title"), tokens("description"))
    texts = articles.select("article_id", "day", F.posexplode(fields).alias("field", "tokens"))
    longest = F.coalesce(keywords.agg(F.max(F.size("words"))).scalar(), F.lit(1))
    texts = texts.withColumn("longest", longest)
    words = texts.select("*", F.posexplode("tokens").alias("place", "rarest"))
    # The words that a phrase through this one can cover, and where they start.
    start = F.greatest(F.col("place") - F.col("longest") + 1, F.lit(0))
    near = words.select(
        "article_id", "day", "field", "place", "rarest", start.alias("start"),
        F.slice("tokens", start + 1, 2 * F.col("longest") - 1).alias("near"),
    )
    first = F.col("place") - F.col("at")
    found = near.join(keywords, "rarest").where(first >= F.col("start"))
    found = found.where(F.slice("near", first - F.col("start") + 1, F.size("words")) == F.col("words"))
    return found.groupBy("article_id", "keyword").agg(
        F.min("day").alias("day"), F.count_distinct("field", "place").alias("hits")
    )


def keyword_matches(articles: DataFrame, watch: DataFrame, lo, hi, language: str = "en") -> DataFrame:
    """Watched keywords found in each in-window article, with hit counts."""
    return match_keywords(_published_between(articles, lo, hi, language), keyword_table(watch, language))


def corpus_matches(articles: DataFrame, watch: DataFrame, language: str = "en") -> DataFrame:
    """Matches over the whole corpus in one language, with no date bounds;
    articles with a NULL publication day are dropped."""
    arts = articles_with_day(articles, "lang", "title", "description").where(
        (F.col("lang") == language) & F.col("day").isNotNull()
    )
    return match_keywords(arts, keyword_table(watch, language))


def news_corpus_selection(matches: DataFrame, k: int | None = 100) -> DataFrame:
    """Per keyword, the k most relevant matches: hits descending, then id.

    With a cap, ``row_number`` under a ``<= k`` filter plans as a window group
    limit that also runs before the shuffle, so at most k rows per keyword
    leave each task however many articles a keyword holds.  Without a cap
    every match is ranked by ``global_rank``, which splits a large keyword
    over many tasks.
    """
    if k is None:
        ranked = global_rank(matches, "keyword", [F.col("hits").desc(), F.col("article_id")])
    else:
        w = Window.partitionBy("keyword").orderBy(F.col("hits").desc(), F.col("article_id"))
        ranked = matches.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("keyword", "article_id", "day", "hits", F.col("rank").cast("int"))


def global_rank(df: DataFrame, key: str, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1, 2, ... within each ``key`` by ``order``) without
    putting a whole key into one task.

    Rows are range-partitioned on (key, order) and sorted within partitions,
    so each partition holds a contiguous, ordered slice and a large key spans
    many partitions.  Each row's position in its partition comes from
    ``monotonically_increasing_id`` (partition index in the high bits); a small
    table of per-(partition, key) counts gives every slice its offset.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(key)] + order
    ordered = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    pos = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    ).persist()
    slices = pos.groupBy("_pid", key).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_pid", key, "_first", "_off")
    out = pos.join(offsets, ["_pid", key])
    return out.withColumn("rank", F.col("_off") + F.col("_idx") - F.col("_first") + 1).drop("_pid", "_idx", "_first", "_off")


def multi_keyword_articles(matches: DataFrame) -> DataFrame:
    """Per day: matched articles, those under 2+ keywords, (article, keyword) rows."""
    per_article = matches.groupBy("day", "article_id").agg(F.count_distinct("keyword").alias("nk"), F.count(F.lit(1)).alias("rows"))
    return per_article.groupBy("day").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("nk") >= 2).alias("shared"),
        F.sum("rows").cast("bigint").alias("keyword_rows"),
    )


def late_news_arrivals(articles: DataFrame, delay_days: int = 2) -> DataFrame:
    """Per source: articles with a day, those fetched at or after the day's end
    plus the delay, and the largest whole-day lateness among late ones."""
    a = articles.select(
        "article_id",
        trim_ws(F.col("source_name")).alias("source"),
        published_day(F.col("published_at")).alias("day"),
        "fetched_at",
    ).where(F.col("day").isNotNull()).dropDuplicates(["article_id"])
    end_of_day = (F.unix_date(F.date_add("day", 1)).cast("bigint")) * 86400
    lag_s = F.unix_seconds("fetched_at") - end_of_day
    late = lag_s >= delay_days * 86400
    return a.groupBy("source").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, F.floor(lag_s / 86400))).cast("int").alias("max_delay_days"),
    )
