"""Words that may be worth watching: their share of the news goes with market moves.

A word is absent on most days, and an absent word adds nothing to the sums that
a correlation is made of.  So only the days a word appears on are stored, the
other days enter through their number, and no word-by-day grid is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewire.functions.text import nfc, word_tokens
from pricewire.operators.corpus import articles_with_day


def market_moves(panel: DataFrame) -> DataFrame:
    """Mean absolute relative move over all symbols around every calendar day: ``day, move``.

    A symbol's move around a day runs from its latest close up to that day to
    its first close after it, so each pair of neighbouring closes covers the
    days from the first up to the one before the second.
    """
    after = Window.partitionBy("symbol").orderBy("trade_date")
    spans = panel.where(F.col("close") > 0).select(
        F.col("trade_date").alias("first"),
        (F.lead("trade_date").over(after) - F.expr("interval 1 day")).cast("date").alias("last"),
        F.abs(F.lead("close").over(after) / F.col("close") - 1).alias("move"),
    )
    days = spans.where(F.col("last").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("day"), "move")
    return days.groupBy("day").agg(F.avg("move").alias("move"))


def watch_list_candidates(articles: DataFrame, watch: DataFrame, panel: DataFrame, language: str = "en") -> DataFrame:
    """Per unwatched word: how many articles hold it, and how its share of a day's articles goes with the market's move.

    ``corr`` is the Pearson correlation over all days that have an article and
    a market move, with share 0 where the word is absent; it is null when the
    share or the move never changes.
    """
    dated = articles_with_day(articles, "lang", "title", "description")
    dated = dated.where((F.col("lang") == language) & F.col("day").isNotNull())
    counts = dated.groupBy("day").agg(F.count_distinct("article_id").alias("all_articles"))
    moves = market_moves(panel)
    days = counts.join(moves, "day")
    over_days = days.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.avg("move").alias("mean"),
            F.var_pop("move").alias("variance"),
            (F.max("move") > F.min("move")).alias("differ"),
        )
    )

    def tokens(name: str):
        return word_tokens(nfc(F.coalesce(F.col(name), F.lit(""))))

    found = dated.dropDuplicates(["article_id"]).select(
        "day", F.explode(F.array_distinct(F.concat(tokens("title"), tokens("description")))).alias("word")
    )
    shares = found.groupBy("day", "word").agg(F.count(F.lit(1)).alias("articles")).join(days, "day")
    shares = shares.withColumn("share", F.col("articles") / F.col("all_articles"))
    per_word = shares.groupBy("word").agg(
        F.sum("articles").alias("articles"),
        F.sum("share").alias("s"),
        F.sum(F.col("share") * F.col("share")).alias("ss"),
        F.sum(F.col("share") * F.col("move")).alias("sm"),
        F.count(F.lit(1)).alias("present"),
        (F.max("share") > F.min("share")).alias("differ"),
    )
    watched = watch.select(word_tokens(nfc(F.col("keyword"))).alias("cut")).where(F.size("cut") == 1)
    new = per_word.join(watched.select(F.col("cut")[0].alias("word")).distinct(), "word", "left_anti")
    new = new.withColumn("moves", over_days.scalar())
    n, mean_share = F.col("moves.n"), F.col("s") / F.col("moves.n")
    changes = F.col("moves.differ") & (F.col("differ") | (F.col("present") < n))
    variance = F.col("ss") / n - mean_share**2
    corr = (F.col("sm") / n - mean_share * F.col("moves.mean")) / F.sqrt(variance * F.col("moves.variance"))
    return new.select("word", "articles", F.when(changes & (variance > 0), corr).alias("corr"))
