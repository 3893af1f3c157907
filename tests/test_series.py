"""As-of alignment, next-day changes, multi-symbol calendars and plan shapes."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricewire import jobs
from pricewire.operators import timeseries
from pricewire.plans import model_data

D = dt.date


def panel(spark, rows):
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double")


def test_asof_close_backward(spark):
    p = panel(spark, [("A", D(2024, 1, 1), 1.0), ("A", D(2024, 1, 3), None), ("A", D(2024, 1, 5), 5.0), ("B", D(2024, 1, 4), 40.0)])
    m = spark.createDataFrame(
        [(1, "war", D(2024, 1, 3)), (2, "war", D(2024, 1, 5)), (2, "flood", D(2024, 1, 5)), (3, "war", D(2023, 12, 1))],
        "article_id bigint, keyword string, day date",
    )
    got = {(r["article_id"], r["keyword"], r["symbol"]): (r["close_date"], r["close"]) for r in timeseries.article_asof_close(m, p).collect()}
    assert got[(1, "war", "A")] == (D(2024, 1, 1), 1.0)
    assert got[(1, "war", "B")] == (None, None)
    assert got[(2, "flood", "A")] == (D(2024, 1, 5), 5.0)
    assert got[(2, "war", "B")] == (D(2024, 1, 4), 40.0)
    assert got[(3, "war", "A")] == (None, None)
    assert len(got) == 8


def test_asof_close_brute_force(spark, sf001):
    got = jobs.article_asof_close(spark, sf001).collect()
    bars = [r for r in jobs.daily_close_panel(spark, sf001).collect() if r["close"] is not None]
    for r in got[:200]:
        cands = [b for b in bars if b["symbol"] == r["symbol"] and b["trade_date"] <= r["day"]]
        best = max(cands, key=lambda b: b["trade_date"]) if cands else None
        assert (r["close_date"], r["close"]) == ((best["trade_date"], best["close"]) if best else (None, None))
    assert got


def test_next_change_and_correlation(spark):
    p = panel(spark, [("A", D(2024, 1, 1), 1.0), ("A", D(2024, 1, 2), 2.0), ("A", D(2024, 1, 4), 8.0), ("A", D(2024, 1, 5), 9.0)])
    days = spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 3),), (D(2024, 1, 5),)], "day date")
    ch = {r["day"]: r["change"] for r in timeseries.next_change(p, days).collect()}
    assert ch == {D(2024, 1, 1): 1.0, D(2024, 1, 3): 6.0, D(2024, 1, 5): None}
    s = spark.createDataFrame(
        [(D(2024, 1, 1), "war", 0.1, 3), (D(2024, 1, 3), "war", 0.5, 1), (D(2024, 1, 5), "war", 0.9, 2), (D(2024, 1, 1), "flood", 0.2, 1)],
        "day date, keyword string, sentiment double, articles bigint",
    )
    got = {r["keyword"]: (r["n"], r["corr"]) for r in timeseries.sentiment_close_correlation(s, p).collect()}
    assert got["war"][0] == 2 and got["war"][1] == pytest.approx(1.0)
    assert got["flood"] == (1, None)


def test_multi_symbol_calendar_keeps_each_symbol(spark):
    p = panel(spark, [("A", D(2024, 1, 1), 1.0), ("A", D(2024, 1, 2), 3.0), ("B", D(2024, 1, 2), None), ("B", D(2024, 1, 4), 7.0)])
    cols = model_data.NEWS_COLUMNS
    matrix = spark.createDataFrame([(D(2024, 1, 3), 0.5, 0.0, 0.0, 2, 0, 0)], ["date"] + cols)
    got = {(r["symbol"], r["date"]): r for r in model_data.multi_symbol_model_data(p, matrix).collect()}
    assert sorted(got) == [("A", D(2024, 1, 1)), ("A", D(2024, 1, 2)), ("A", D(2024, 1, 3)), ("B", D(2024, 1, 2)), ("B", D(2024, 1, 3)), ("B", D(2024, 1, 4))]
    assert got[("A", D(2024, 1, 3))]["close_filled"] == 3.0 and got[("A", D(2024, 1, 3))]["war_count"] == 2
    assert got[("B", D(2024, 1, 2))]["close_filled"] == 7.0 and got[("B", D(2024, 1, 2))]["war_count"] is None
    assert got[("A", D(2024, 1, 3))]["mean_7"] == pytest.approx(7 / 3)


@pytest.mark.parametrize("name", ["keyword_matches", "text_sentiment", "news_daily_summary", "article_asof_close", "missing_bar_days", "union_calendar_closes"])
def test_plans_have_no_cartesian_or_row_udf(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_keyword_event_moves_brute_force(spark, sf001):
    got = {(r["keyword"], r["symbol"]): r for r in jobs.keyword_event_moves(spark, sf001).collect()}
    bars = [r for r in jobs.daily_close_panel(spark, sf001).collect() if r["close"] is not None]
    days = {(r["day"], r["keyword"]) for r in jobs._corpus_matches(spark, sf001).collect()}
    syms = {b["symbol"] for b in bars}
    want = {}
    for day, kw in days:
        for s in syms:
            mine = sorted((b["trade_date"], b["close"]) for b in bars if b["symbol"] == s)
            before = [c for d, c in mine if d <= day]
            after = [c for d, c in mine if d > day]
            if before and after and before[-1] != 0:
                want.setdefault((kw, s), []).append(after[0] / before[-1] - 1)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k]["event_days"] == len(v)
        assert got[k]["mean_move"] == pytest.approx(sum(v) / len(v))


def test_a_busy_day_is_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(timeseries, "GROUP_ROWS", 20)
    p = panel(spark, [(s, D(2024, 1, 1), float(i)) for i, s in enumerate("ABCD")])
    m = spark.range(200).selectExpr("id as article_id", "'war' as keyword", "if(id = 0, null, date'2024-01-02') as day")
    found = timeseries.article_asof_close(m, p).withColumn("task", F.spark_partition_id()).persist()
    assert found.where("day is not null").groupBy("symbol").count().collect() and found.where("day is null").count() == 1
    assert {(r.article_id, r.symbol, r.close) for r in found.where("day is not null").collect()} == {
        (a, s, float(i)) for a in range(1, 200) for i, s in enumerate("ABCD")
    }
    assert found.groupBy("task").count().agg(F.max("count")).first()[0] < 200
