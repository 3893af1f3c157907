"""The daily feature table and price models on hand-built inputs (made up for the tests)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pricewire.functions.sentiment import build_scorer
from pricewire.plans import model_data
from tests.test_quotes import page, pages_df, row

AS_OF = dt.datetime(2024, 3, 11)
NOW = dt.datetime(2024, 3, 10, 12)
RESP = "response_id bigint, keyword string, language string, from_date string, to_date string, sort_by string, page_size int, requested_at timestamp, status int, body string"


def scorer(spark):
    lex = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double")
    rules = spark.createDataFrame([("but", "contrast", 1.5)], "token string, kind string, weight double")
    return build_scorer(lex, rules)


def inputs(spark):
    stock = page(row("Mar 8, 2024", "1", "1", "1", "12", "12", "5"), row("Mar 6, 2024", "1", "1", "1", "10", "10", "5"))
    gold = page(row("Mar 7, 2024", "1", "1", "1", "100", "100", "-"), row("Mar 6, 2024", "1", "1", "1", "90", "90", "-"))
    pages = pages_df(spark, [(1, "STK", "u", NOW, 200, stock), (2, "GLD=F", "u", NOW, 200, gold)])
    body = json.dumps({"status": "ok", "articles": [
        {"title": "good", "description": None, "publishedAt": "2024-03-09T10:00:00Z"},
        {"title": "bad", "description": "bad", "publishedAt": "2024-03-09T11:00:00Z"},
    ]})
    body2 = json.dumps({"status": "ok", "articles": [{"title": "good", "description": "good", "publishedAt": "2024-03-09T10:00:00Z"}]})
    resp = spark.createDataFrame(
        [(1, "war", "en", "a", "b", "r", 100, NOW, 200, body), (2, "Election", "en", "a", "b", "r", 100, NOW, 200, body2)], RESP
    )
    return pages, resp


def test_model_data_build(spark):
    pages, resp = inputs(spark)
    md = model_data.model_data_build(pages, resp, scorer(spark), "STK", "GLD=F", AS_OF, 30)
    got = {r["date"]: r.asDict() for r in md.collect()}
    assert sorted(got) == [dt.date(2024, 3, 6), dt.date(2024, 3, 7), dt.date(2024, 3, 8), dt.date(2024, 3, 9)]
    assert [got[d]["amzn_close"] for d in sorted(got)] == [10.0, 10.0, 12.0, 12.0]
    assert [got[d]["gold_close"] for d in sorted(got)] == [90.0, 100.0, 100.0, 100.0]
    assert got[dt.date(2024, 3, 9)]["amzn_7_day_avg"] == pytest.approx(11.0)
    assert got[dt.date(2024, 3, 9)]["war_count"] == 2 and got[dt.date(2024, 3, 9)]["disaster_count"] == 0
    assert got[dt.date(2024, 3, 6)]["war_count"] is None
    s = 2 / (4 + 15) ** 0.5
    assert got[dt.date(2024, 3, 9)]["war_sentiment"] == pytest.approx(((round(s, 4) / 2) + (-round(s, 4))) / 2)
    causal = {r["date"]: r.asDict() for r in model_data.model_data_causal(pages, resp, scorer(spark), "STK", "GLD=F", AS_OF, 30).collect()}
    assert sorted(causal) == [dt.date(2024, 3, 7), dt.date(2024, 3, 8), dt.date(2024, 3, 9)]
    assert causal[dt.date(2024, 3, 9)]["war_count"] is None and causal[dt.date(2024, 3, 9)]["amzn_7_day_avg"] == pytest.approx(32 / 3)


def test_feature_matrix_split_and_fill(spark):
    pages, resp = inputs(spark)
    md = model_data.model_data_build(pages, resp, scorer(spark), "STK", "GLD=F", AS_OF, 30)
    fm = {r["date"]: r for r in model_data.feature_matrix(model_data.feature_report(md)).collect()}
    first = fm[dt.date(2024, 3, 6)]
    assert first["amzn_close_lag1"] == pytest.approx(11.0) and first["war_count"] == 0.0
    assert [fm[d]["is_test"] for d in sorted(fm)] == [False, False, False, True]


def planted(spark, n=40):
    rows = []
    for i in range(n):
        f = [float(i % 7), float(i % 5)] + [0.0] * 8
        rows.append((dt.date(2024, 1, 1) + dt.timedelta(days=i), *f, 10.0 * (i % 7), 3.0 * (i % 5) + 1, i >= n - 8))
    cols = ["date"] + model_data.FEATURES + model_data.TARGETS + ["is_test"]
    return spark.createDataFrame(rows, cols)
