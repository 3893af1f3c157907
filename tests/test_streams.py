"""Streams over small made-up feeds, batch by batch."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from pricewire.functions.sentiment import build_scorer
from pricewire.operators import news, responses
from pricewire.operators.corpus import keyword_table
from pricewire.streaming import responses as s_responses
from tests.compare import rows_of, same_rows

RESPONSE = "response_id bigint, keyword string, status int, requested_at timestamp, body string"
ARTICLE = "article_id bigint, published_at string, lang string, title string, description string, fetched_at timestamp"


def scorer(spark):
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double")
    return build_scorer(lexicon, spark.createDataFrame([("not", "negator", -0.74)], "token string, kind string, weight double"))


def response(i, keyword, *articles):
    body = json.dumps({"articles": [{"title": t, "description": "", "publishedAt": f"{d}T10:00:00Z"} for d, t in articles]})
    return i, keyword, 200, dt.datetime(2024, 3, 1) + dt.timedelta(hours=i), body


def files_of_day(root, day, spark):
    rows = spark.read.parquet(f"{root}/summary").where(F.col("day") == F.lit(day)).select(F.input_file_name()).distinct()
    return {r[0]: os.stat(r[0].removeprefix("file://")).st_mtime_ns for r in rows.collect()}


def test_summary_stores_only_changed_days_anew(spark, tmp_path):
    feed, root, ckpt = (str(tmp_path / n) for n in ("feed", "out", "ckpt"))
    first, second = "2024-03-01", "2024-03-02"
    batches = [
        [response(1, "war", (first, "good"), (second, "bad")), response(2, "Flood ", (first, "not good"))],
        [response(3, "war", (second, "good"), (second, "good")), response(1, "war", (first, "good"), (second, "bad"))],
        [response(4, "election", ("2024-03-05", "bad"))],
        [(5, "war", 500, dt.datetime(2024, 3, 9), None)],
    ]
    so_far, before = [], None
    for n, batch in enumerate(batches):
        so_far += batch
        spark.createDataFrame(batch, RESPONSE).coalesce(1).write.mode("append").parquet(feed)
        s_responses.start_response_ingest(spark.readStream.schema(RESPONSE).parquet(feed), root, ckpt, scorer(spark)).awaitTermination()
        everything = spark.createDataFrame(so_far, RESPONSE).dropDuplicates(["response_id"])
        want = news.news_daily_summary(news.article_sentiment(responses.news_response_ingest(everything), scorer(spark)))
        same_rows(rows_of(s_responses.summary_table(spark, root).collect()), rows_of(want.collect()))
        files = files_of_day(root, dt.date(2024, 3, 1), spark)
        assert before in (None, files)
        before = files
        if n == 1:
            s_responses.compact_response_logs(spark, root)
