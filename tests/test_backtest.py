"""Walk-forward price models on made-up prices and news."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from pricewire import jobs
from pricewire.plans import backtest
from pricewire.plans.model_data import NEWS_COLUMNS
from pricewire.session import work_path
from pricewire.sources.storage import read_latest

D = dt.date


def prices(until, altered_from=None):
    """Closes of three symbols from spring 2023 on; from ``altered_from`` on they are others."""
    rows = []
    for symbol in "ABC":
        pick, close, day = random.Random(symbol), 100.0, D(2023, 5, 1)
        while day < until:
            close *= 1 + 0.02 * (pick.random() - 0.5)
            rows.append((symbol, day, close if altered_from is None or day < altered_from else 55 + 10 * pick.random()))
            day += dt.timedelta(pick.choice((1, 1, 3)))
    return rows


def news(spark, days):
    rows = [(d, *[float(i) for _ in range(3)], *[i] * 3) for i, d in enumerate(days, 1)]
    return spark.createDataFrame(rows, "date date, " + ", ".join(f"{c} {'double' if 'sent' in c else 'bigint'}" for c in NEWS_COLUMNS))


def panel(spark, rows):
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double")


def test_cases_know_only_the_day_before(spark):
    closes = prices(D(2023, 8, 1))
    days = [D(2023, 5, 20), D(2023, 6, 30), D(2023, 7, 10)]
    got = {(r["symbol"], r["trade_date"]): r for r in backtest.forecast_cases(panel(spark, closes + [("A", D(2023, 4, 1), 0.0)]), news(spark, days)).collect()}
    series = defaultdict(list)
    for symbol, day, close in closes:
        if series[symbol]:
            r, (before, last) = got.pop((symbol, day)), series[symbol][-1]
            past = [c for _, c in series[symbol]]
            assert r["period_start"] == D(2023, 1 if day.month < 7 else 7, 1)
            assert (r["previous_close"], r["change"]) == (last, pytest.approx(close / last - 1))
            assert r["mean_7"] == pytest.approx(sum(past[-7:]) / len(past[-7:]))
            assert r["mean_14"] == pytest.approx(sum(past[-14:]) / len(past[-14:]))
            assert r["war_count"] == r["war_sentiment"] == sum(d <= before for d in days)
        series[symbol].append((day, close))
    assert not got


def test_one_half_year_gives_no_report(spark, tmp_path):
    cases = backtest.forecast_cases(panel(spark, prices(D(2023, 6, 1))), news(spark, []))
    backtest.write_cases(cases, str(tmp_path / "one"))
    stored = spark.read.schema(cases.schema).parquet(str(tmp_path / "one"))
    assert backtest.news_value(stored, backtest.tested_cases(stored)).collect() == []


def test_stored_tables(spark, sf001):
    report = jobs.news_value_backtest(spark, sf001).collect()
    kept = read_latest(spark, work_path(spark, "tables", "news_value_predictions"))
    assert sum(r["n_test"] for r in report) == kept.where("news_prediction is not null and price_prediction is not null").count() > 0
