"""Stored runs, refreshes and backfills keep to the inputs and parameters they were asked for."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from pricewire import jobs
from pricewire.functions.columns import grouped_integer
from pricewire.functions.sentiment import build_scorer
from pricewire.operators import news, responses
from pricewire.plans import model_data, observations, refresh
from pricewire.session import work_path
from tests.compare import rows_of, same_rows


def _inputs(spark, folder):
    pages, resp, lexicon, rules = (
        spark.read.parquet(f"{folder}/{t}.parquet") for t in ("quote_pages", "news_responses", "lexicon", "word_rules")
    )
    return pages, resp, build_scorer(lexicon, rules), jobs.run_params(spark, folder)


def test_saved_forecast_uses_the_run_with_its_own_parameters(spark, sf001):
    as_of = jobs.run_params(spark, sf001).as_of
    fresh = jobs.next_day_forecast(spark, sf001).collect()
    earlier = jobs.next_day_forecast(spark, sf001, as_of=as_of - dt.timedelta(days=5)).collect()
    assert sorted(jobs.saved_model_forecast(spark, sf001).collect()) == sorted(fresh)
    assert sorted(jobs.saved_model_forecast(spark, sf001, as_of=as_of - dt.timedelta(days=5)).collect()) == sorted(earlier)


def test_refresh_rebuilds_for_other_parameters_and_without_responses(spark, sf001):
    pages, resp, scorer, p = _inputs(spark, sf001)
    root = work_path(spark, "refresh", uuid.uuid4().hex)
    run = lambda r, days: refresh.refresh_model_data(pages, r, scorer, p.stock, p.gold, p.as_of, root, days)
    assert run(resp.limit(0), 30) and run(resp, 30) and not run(resp, 30)
    before = refresh.stored_model_data(spark, root).count()
    assert run(resp, 60) and refresh.stored_model_data(spark, root).count() > before


def test_backfill_returns_the_asked_days_with_the_asked_look_back(spark, sf001):
    pages, resp, scorer, p = _inputs(spark, sf001)
    root, last = work_path(spark, "backfill", uuid.uuid4().hex), p.as_of.date()
    run = lambda first, days: refresh.as_of_backfill(pages, resp, scorer, p.stock, p.gold, first, last, root, days)
    both = run(last - dt.timedelta(days=1), 30)
    assert {r.as_of for r in both.select("as_of").distinct().collect()} == {last - dt.timedelta(days=1), last}
    short = run(last, 5)
    assert {r.as_of for r in short.select("as_of").distinct().collect()} == {last}
    assert short.count() < both.where(F.col("as_of") == last).count()


def _rows(table):
    return rows_of(table.select(*model_data.MODEL_COLUMNS).collect())


def test_backfill_equals_a_build_on_each_day(spark, sf001):
    pages, resp, scorer, p = _inputs(spark, sf001)
    root, last = work_path(spark, "backfill", uuid.uuid4().hex), p.as_of.date()
    days = [last - dt.timedelta(days=n) for n in (40, 12, 11, 3, 2, 1, 0)]
    run = lambda a, b: refresh.as_of_backfill(pages, resp, scorer, p.stock, p.gold, a, b, root, 20)
    run(days[2], days[2])
    found = run(days[0], last).persist()
    assert found.columns == ["as_of", *model_data.MODEL_COLUMNS]
    for day in days:
        midnight = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        seen = [t.where(F.col(c) < F.lit(midnight + dt.timedelta(days=1))) for t, c in ((pages, "fetched_at"), (resp, "requested_at"))]
        same_rows(_rows(found.where(F.col("as_of") == F.lit(day))), _rows(model_data.model_data_build(*seen, scorer, p.stock, p.gold, midnight, 20)))


def test_refresh_parses_only_what_is_new(spark, sf001, monkeypatch):
    pages, resp, scorer, p = _inputs(spark, sf001)
    root, parsed = work_path(spark, "refresh", uuid.uuid4().hex), []
    price_rows = observations.price_rows
    monkeypatch.setattr(observations, "price_rows", lambda new, *a: parsed.append(new.count()) or price_rows(new, *a))
    mine = pages.where(F.col("symbol").isin(p.stock, p.gold))
    cut = mine.agg(F.percentile("page_id", 0.5)).first()[0]
    parts = [(pages.where(F.col("page_id") > cut), resp.where("response_id % 2 = 0")), (pages, resp)]
    for some_pages, some_resp in parts:
        assert refresh.refresh_model_data(some_pages, some_resp, scorer, p.stock, p.gold, p.as_of, root, 60)
        want = model_data.model_data_build(some_pages, some_resp, scorer, p.stock, p.gold, p.as_of, 60)
        same_rows(_rows(refresh.stored_model_data(spark, root)), _rows(want))
    assert len(parsed) == 2 and min(parsed) > 0 and sum(parsed) == mine.count()


def test_empty_object_bodies_count_no_articles(spark):
    rows = spark.createDataFrame([(200, "{}"), (200, '{"articles": [{"title": "a"}]}'), (500, "{}")], "status int, body string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert [r.n_articles for r in responses.readable(rows).collect()] == [0, 1, 0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_whole_numbers_up_to_the_largest_bigint(spark):
    texts = ["9,223,372,036,854,775,807", "9223372036854775808", "1,000", "-", None, "1.5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(grouped_integer(F.col("t"))).collect()] == [2**63 - 1, None, 1000, None, None, None]


def test_keyword_day_articles_are_counted_exactly(spark):
    day = dt.date(2024, 1, 2)
    rows = [(i, day, "war") for i in range(4000)] + [(i, day, "rain") for i in range(3)]
    found = news.approx_keyword_day_articles(spark.createDataFrame(rows, "article_id long, day date, keyword string"))
    assert {r.keyword: r.approx_articles for r in found.collect()} == {"war": 4000.0, "rain": 3.0}
