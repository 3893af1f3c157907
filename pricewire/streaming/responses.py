"""Search responses as a stream: flattened articles, quarantine, failures and
the daily keyword summary kept current."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewire.functions.sentiment import Scorer
from pricewire.operators import news, responses
from pricewire.streaming.batchlog import compact, read_log, totals_per_key, unchanged, write_batch


def start_response_ingest(stream: DataFrame, root: str, checkpoint: str, scorer: Scorer | None = None, **trigger) -> StreamingQuery:
    """Flatten each response id the first time it arrives.

    Logs per batch: ``articles`` (flattened rows), ``quarantine`` (status-200
    bodies that are not JSON objects), ``failures`` (per-keyword call counts)
    and, with a scorer, ``summary``: the days that the batch adds articles to,
    each with its new totals for every keyword.
    """
    first = stream.dropDuplicates(["response_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = responses.readable(batch).persist()
        rows = responses.news_response_ingest(batch).persist()
        write_batch(rows, f"{root}/articles", batch_id)
        write_batch(responses.unreadable_responses(batch), f"{root}/quarantine", batch_id)
        write_batch(responses.news_fetch_failures(batch), f"{root}/failures", batch_id)
        if scorer is not None:
            merge_summary(news.article_sentiment(rows, scorer), f"{root}/summary", batch_id)
        rows.unpersist()
        batch.unpersist()

    return (
        first.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        .foreachBatch(sink).trigger(**(trigger or {"availableNow": True})).start()
    )


def ingested_articles(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, f"{root}/articles").drop("batch")


def failure_report(spark: SparkSession, root: str) -> DataFrame:
    log = read_log(spark, f"{root}/failures")
    return log.groupBy("keyword").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("calls", "failed", "unreadable", "articles")])


def newest_days(log: DataFrame) -> DataFrame:
    """Of every day the rows that were stored last."""
    last = F.max("batch").over(Window.partitionBy("day"))
    return log.withColumn("last", last).where(F.col("batch") == F.col("last")).drop("last")


def merge_summary(scored: DataFrame, root: str, batch_id: int) -> None:
    """Store anew, with the batch's articles added, the days of the summary that they fall on.

    Files of all other days stay as they are.  A batch that runs again adds to
    what was stored before it, so nothing counts twice.
    """
    added = scored.where(F.col("date").isNotNull()).groupBy(F.col("date").alias("day"), "keyword").agg(
        F.count(F.lit(1)).alias("n"), F.sum("average_score").alias("total")
    )
    log = read_log(scored.sparkSession, root)
    if log is not None:
        before = newest_days(log.where(F.col("batch") < batch_id)).join(added.select("day").distinct(), "day", "left_semi")
        added = added.unionByName(before.select("day", "keyword", "n", "total"))
    write_batch(added.groupBy("day", "keyword").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), root, batch_id)


def summary_table(spark: SparkSession, root: str, keywords=news.MATRIX_KEYWORDS) -> DataFrame:
    """The stored daily summary of everything received, with every requested keyword on every day."""
    per = newest_days(read_log(spark, f"{root}/summary"))
    kws = sorted({k.strip().lower() for k in keywords})

    def of(column: str) -> Column:
        return F.sum(F.when(F.col("keyword") == F.col("asked"), F.col(column)))

    asked = per.withColumn("asked", F.explode(F.array(*[F.lit(k) for k in kws])))
    return asked.groupBy("day", F.col("asked").alias("keyword")).agg(
        F.coalesce(of("total") / of("n"), F.lit(0.0)).alias("sentiment"),
        F.coalesce(of("n"), F.lit(0)).cast("bigint").alias("articles"),
    )


def compact_response_logs(spark: SparkSession, root: str) -> None:
    """Fold the ingest logs into snapshots: flattened rows and quarantined
    bodies are rewritten as they are, failure counts are added up per keyword,
    and of the summary each day's newest rows are kept."""
    compact(spark, f"{root}/articles", unchanged)
    compact(spark, f"{root}/quarantine", unchanged)
    compact(spark, f"{root}/failures", totals_per_key(["keyword"], ["calls", "failed", "unreadable", "articles"]))
    compact(spark, f"{root}/summary", newest_days)
