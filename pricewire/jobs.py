"""Runnable jobs: each reads the stored tables from a folder and returns a
DataFrame; jobs that maintain a stored table write it under the session's
checkpoint folder and return what they wrote.

Time-dependent jobs take ``as_of`` (and look-back ``days``); when it is not
given, price jobs use the run defaults of ``plans.inputs.default_params``
(the stock and commodity with the most good pages, as of the day after the
stock's newest page) and corpus jobs end their window at the corpus's latest
publication day.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewire.functions.columns import published_day
from pricewire.functions.sentiment import build_scorer
from pricewire.operators import bars, candidates, companions, corpus, news, quotes, reliability, responses, returns, timeseries
from pricewire.operators.sizing import spread
from pricewire.plans import backtest, forecast, model_data, refresh
from pricewire.plans.inputs import RunParams, default_params
from pricewire.session import computed_once, work_path
from pricewire.sources import storage
from pricewire.sources.tables import load


def _t(spark, folder, name):
    return load(spark, folder, name)


def _articles(spark, folder):
    """The article scan, spread over all cores for jobs that score every
    article before any shuffle."""
    return spread(load(spark, folder, "news_articles"))


def _scorer(spark, folder):
    return build_scorer(_t(spark, folder, "lexicon"), _t(spark, folder, "word_rules"))


def run_params(spark: SparkSession, folder: str, **overrides) -> RunParams:
    p = default_params(_t(spark, folder, "quote_pages"), _t(spark, folder, "instruments"))
    return RunParams(**{**p.__dict__, **{k: v for k, v in overrides.items() if v is not None}})


def corpus_window(spark: SparkSession, folder: str, days: int = 30, lo=None, hi=None):
    """Default corpus window: the last ``days`` days up to the latest publication day."""
    if hi is None:
        hi = (
            _t(spark, folder, "news_articles")
            .select(F.max(published_day(F.col("published_at"))).alias("d"))
            .first()["d"]
        )
    if lo is None:
        lo = hi - _dt.timedelta(days=days)
    return lo, hi


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Replace the job's stored table by a new committed version and return
    that version read back, also when another job has replaced the table since;
    earlier versions stay until the owner prunes them."""
    root = work_path(df.sparkSession, "tables", name)
    return storage.read_version(df.sparkSession, root, storage.write_version(df, root))


# Quote pages ---------------------------------------------------------------

def quote_table_cells(spark, folder):
    return quotes.quote_table_cells(_t(spark, folder, "quote_pages"))


def stock_history_ingest(spark, folder, as_of=None, days=30):
    p = run_params(spark, folder, as_of=as_of)
    rows = computed_once(quotes.classify_ohlcv(quotes.dated_rows(_t(spark, folder, "quote_pages"), p.as_of, days)))
    _stored(quotes.rejected_rows(rows), "quote_rejects")
    return _stored(quotes.stock_quotes(rows), "quotes")


def quote_rejects(spark, folder, as_of=None, days=30):
    p = run_params(spark, folder, as_of=as_of)
    return quotes.quote_rejects(_t(spark, folder, "quote_pages"), p.as_of, days)


def close_history_ingest(spark, folder, as_of=None, days=30):
    p = run_params(spark, folder, as_of=as_of)
    return quotes.close_history_ingest(_t(spark, folder, "quote_pages"), p.as_of, days)


def stale_row_cutoff(spark, folder, as_of=None, days=30):
    p = run_params(spark, folder, as_of=as_of)
    return quotes.stale_row_cutoff(_t(spark, folder, "quote_pages"), p.as_of, days)


def quote_page_conflicts(spark, folder):
    return quotes.quote_page_conflicts(_t(spark, folder, "quote_pages"))


def page_fetch_report(spark, folder):
    return quotes.page_fetch_report(_t(spark, folder, "quote_pages"))


def total_return_history(spark, folder):
    """Total returns of every symbol over all stored pages; the parsed dividends are kept as a table."""
    days = _stored(returns.closes_and_dividends(_t(spark, folder, "quote_pages")), "closes_and_dividends")
    _stored(days.where("dividend is not null").select("symbol", "date", "dividend"), "dividends")
    return returns.total_returns(days)


# Bar feed ------------------------------------------------------------------

def _panel(spark, folder):
    return bars.daily_close_panel(_t(spark, folder, "daily_bars"))


def daily_close_panel(spark, folder):
    return _stored(_panel(spark, folder), "daily_close_panel")


def bar_rejects(spark, folder):
    return _stored(bars.bar_rejects(_t(spark, folder, "daily_bars")), "bar_quarantine")


def latest_rows(spark, folder):
    return bars.latest_rows(_panel(spark, folder))


def late_bar_deliveries(spark, folder, grace_days=1):
    return bars.late_bar_deliveries(_t(spark, folder, "daily_bars"), grace_days)


def missing_bar_days(spark, folder):
    return bars.missing_bar_days(_t(spark, folder, "daily_bars"), _t(spark, folder, "instruments"))


def strict_rolling_means(spark, folder):
    return timeseries.strict_rolling_means(_panel(spark, folder)).select("symbol", "trade_date", "close", "mean_7", "mean_14")


def partial_rolling_means(spark, folder):
    return timeseries.partial_rolling_means(_panel(spark, folder)).select("symbol", "trade_date", "mean_7", "mean_14")


def gap_filled_closes(spark, folder):
    return timeseries.gap_filled_closes(_panel(spark, folder))


def lagged_closes(spark, folder, n=1):
    return timeseries.add_lag(_panel(spark, folder), "close", n, "close_lag").select("symbol", "trade_date", "close_lag")


def mean_filled_lags(spark, folder):
    filled = timeseries.gap_fill(_panel(spark, folder))
    return timeseries.mean_filled_lag(filled).select("symbol", "trade_date", "close_lag1")


def chronological_split(spark, folder, test_size=0.2):
    return timeseries.chronological_split(_panel(spark, folder), test_size).select("symbol", "trade_date", "is_test")


def union_calendar_closes(spark, folder, symbols=None):
    return timeseries.union_calendar_closes(_panel(spark, folder), symbols)


def naive_forecast_errors(spark, folder, test_size=0.2):
    return timeseries.naive_forecast_errors(_panel(spark, folder), test_size)


def companion_instruments(spark, folder):
    return companions.companion_instruments(_panel(spark, folder), _t(spark, folder, "instruments"))


# Search responses ----------------------------------------------------------

def news_response_ingest(spark, folder):
    # Bodies that were read are not needed any more once their articles are.
    opened = responses.readable(_t(spark, folder, "news_responses"))
    resp = computed_once(opened.withColumn("body", F.when(~F.col("ok"), F.col("body"))))
    _stored(responses.unreadable_responses(resp), "response_quarantine")
    _stored(responses.news_fetch_failures(resp), "news_fetch_failures")
    return responses.news_response_ingest(resp)


def news_fetch_failures(spark, folder):
    return responses.news_fetch_failures(_t(spark, folder, "news_responses"))


def latest_response_per_request(spark, folder):
    return responses.latest_response_per_request(_t(spark, folder, "news_responses"))


def response_article_overlap(spark, folder):
    return responses.response_article_overlap(_t(spark, folder, "news_responses"))


def approx_keyword_distinct_urls(spark, folder):
    return responses.approx_keyword_distinct_urls(_t(spark, folder, "news_responses"))


def article_sentiment(spark, folder):
    rows = responses.news_response_ingest(_t(spark, folder, "news_responses"))
    return news.article_sentiment(rows, _scorer(spark, folder))


def news_daily_summary(spark, folder, keywords=news.MATRIX_KEYWORDS):
    return news.news_daily_summary(article_sentiment(spark, folder), keywords)


def keyword_day_matrix(spark, folder):
    return news.keyword_day_matrix(news_daily_summary(spark, folder))


# Article corpus ------------------------------------------------------------

def published_day_job(spark, folder):
    return corpus.published_days(_t(spark, folder, "news_articles"))


def article_window(spark, folder, lo=None, hi=None, language="en"):
    lo, hi = corpus_window(spark, folder, lo=lo, hi=hi)
    return corpus.article_window(_t(spark, folder, "news_articles"), lo, hi, language)


def keyword_matches(spark, folder, lo=None, hi=None, language="en"):
    lo, hi = corpus_window(spark, folder, lo=lo, hi=hi)
    return corpus.keyword_matches(_t(spark, folder, "news_articles"), _t(spark, folder, "watch_keywords"), lo, hi, language)


def news_corpus_selection(spark, folder, k=100, lo=None, hi=None, language="en"):
    return corpus.news_corpus_selection(keyword_matches(spark, folder, lo, hi, language), k)


def text_sentiment(spark, folder):
    return news.text_sentiment(_articles(spark, folder), _scorer(spark, folder))


def corpus_daily_summary(spark, folder, k=100, lo=None, hi=None, language="en"):
    arts = _t(spark, folder, "news_articles")
    selection = computed_once(news_corpus_selection(spark, folder, k, lo, hi, language))
    picked = arts.join(selection.select("article_id").distinct(), "article_id", "left_semi")
    return news.corpus_daily_summary(selection, news.text_sentiment(picked, _scorer(spark, folder)))


def multi_keyword_articles(spark, folder, lo=None, hi=None, language="en"):
    return corpus.multi_keyword_articles(keyword_matches(spark, folder, lo, hi, language))


def watch_list_normalization(spark, folder):
    return corpus.watch_list_normalization(_t(spark, folder, "watch_keywords"))


def lexicon_token_usage(spark, folder):
    return news.lexicon_token_usage(_t(spark, folder, "news_articles"), _t(spark, folder, "lexicon"), _scorer(spark, folder))


def source_day_sentiment(spark, folder):
    return news.source_day_sentiment(_articles(spark, folder), _scorer(spark, folder))


def rolling_keyword_sentiment(spark, folder, k=100, lo=None, hi=None, language="en"):
    return news.rolling_keyword_sentiment(corpus_daily_summary(spark, folder, k, lo, hi, language))


def _corpus_matches(spark, folder):
    return corpus.corpus_matches(_t(spark, folder, "news_articles"), _t(spark, folder, "watch_keywords"), "en")


def approx_keyword_day_articles(spark, folder):
    return news.approx_keyword_day_articles(_corpus_matches(spark, folder))


def approx_sentiment_quantiles(spark, folder):
    arts = _t(spark, folder, "news_articles")
    matches = computed_once(_corpus_matches(spark, folder))
    picked = arts.join(matches.select("article_id").distinct(), "article_id", "left_semi")
    return news.approx_sentiment_quantiles(matches, news.text_sentiment(picked, _scorer(spark, folder)))


def late_news_arrivals(spark, folder, delay_days=2):
    return corpus.late_news_arrivals(_t(spark, folder, "news_articles"), delay_days)


def article_asof_close(spark, folder, lo=None, hi=None, language="en", symbols=None):
    matches = computed_once(keyword_matches(spark, folder, lo, hi, language))
    return timeseries.article_asof_close(matches, _panel(spark, folder), symbols)


def keyword_event_moves(spark, folder):
    """Next-day relative close moves after each watched keyword's news days,
    over the whole English corpus and every symbol of the bar feed."""
    return timeseries.keyword_event_moves(_corpus_matches(spark, folder), _panel(spark, folder))


def sentiment_close_correlation(spark, folder, k=100, lo=None, hi=None, language="en"):
    return timeseries.sentiment_close_correlation(
        computed_once(corpus_daily_summary(spark, folder, k, lo, hi, language)), _panel(spark, folder)
    )


def watch_list_candidates(spark, folder):
    return candidates.watch_list_candidates(
        _t(spark, folder, "news_articles"), _t(spark, folder, "watch_keywords"), _panel(spark, folder)
    )


def source_reliability(spark, folder):
    return reliability.source_reliability(_t(spark, folder, "news_articles"), _t(spark, folder, "article_updates"))


# Feature table and models --------------------------------------------------

def _model_inputs(spark, folder, **kw):
    p = run_params(spark, folder, **kw)
    return p, _t(spark, folder, "quote_pages"), _t(spark, folder, "news_responses"), _scorer(spark, folder)


def _feature_table(inputs, days=30):
    p, pages, resp, sc = inputs
    return model_data.model_data_build(pages, resp, sc, p.stock, p.gold, p.as_of, days)


def model_data_build(spark, folder, stock=None, gold=None, as_of=None, days=30, store=True):
    table = _feature_table(_model_inputs(spark, folder, stock=stock, gold=gold, as_of=as_of), days)
    return _stored(table, "model_data") if store else table


def model_data_causal(spark, folder, stock=None, gold=None, as_of=None, days=30):
    p, pages, resp, sc = _model_inputs(spark, folder, stock=stock, gold=gold, as_of=as_of)
    return model_data.model_data_causal(pages, resp, sc, p.stock, p.gold, p.as_of, days)


def corpus_model_data(spark, folder, stock=None, gold=None, as_of=None, days=30, k=100):
    p = run_params(spark, folder, stock=stock, gold=gold, as_of=as_of)
    md = model_data.corpus_model_data(
        _t(spark, folder, "quote_pages"), _t(spark, folder, "news_articles"), _t(spark, folder, "watch_keywords"),
        _scorer(spark, folder), p.stock, p.gold, p.as_of, days, k,
    )
    return _stored(md, "corpus_model_data")


def feature_report(spark, folder, **kw):
    return model_data.feature_report(model_data_build(spark, folder, **kw))


def feature_matrix(spark, folder, **kw):
    return model_data.feature_matrix(feature_report(spark, folder, **kw))


def _runs_path(spark, folder, inputs, days):
    """Where fitting runs over these tables and parameters are stored."""
    p, pages, resp, sc = inputs
    made_of = f"{folder} {refresh.made_of(pages, resp, sc, p.stock, p.gold, p.as_of, days)}"
    return work_path(spark, "runs", hashlib.sha256(made_of.encode()).hexdigest()[:24])


def _fitted(spark, folder, inputs=None, days=30, **kw):
    """Store the feature table, fit both models on it, and store table and models together as one run.

    Returns the feature matrix and the models.  The run counts once its last write, the record, is there.
    """
    inputs = inputs or _model_inputs(spark, folder, **kw)
    table = _stored(_feature_table(inputs, days), "model_data")
    m = model_data.feature_matrix(_stored(model_data.feature_report(table), "feature_report"))
    models = forecast.fit_models(m)
    root = _runs_path(spark, folder, inputs, days)
    run = f"{root}/{uuid.uuid4().hex}"
    table.write.parquet(f"{run}/model_data")
    forecast.save_models(models, f"{run}/models")
    storage.write_version(spark.createDataFrame([(run,)], "run string"), root)
    return m, models


def test_predictions(spark, folder, **kw):
    m, models = _fitted(spark, folder, **kw)
    _stored(forecast.test_rows_with_features(m, models), "test_predictions")
    return forecast.test_predictions(m, models)


def next_day_forecast(spark, folder, **kw):
    return forecast.next_day_forecast(*_fitted(spark, folder, **kw))


def forecast_report(spark, folder, **kw):
    """Store model_data, read it back, fit once, and report metrics and forecasts."""
    m, models = _fitted(spark, folder, **kw)
    _stored(forecast.test_rows_with_features(m, models), "test_predictions")
    return forecast.forecast_report(m, models)


def saved_model_forecast(spark, folder, days=30, **kw):
    """Score the stored table's latest row with the saved models.

    Table and models are those of the latest run over the same tables and
    parameters; when there is none yet, one run stores them.
    """
    inputs = _model_inputs(spark, folder, **kw)
    root = _runs_path(spark, folder, inputs, days)
    if not storage.committed_versions(spark, root):
        _fitted(spark, folder, inputs, days)
    run = storage.read_latest(spark, root).first()["run"]
    return forecast.saved_model_forecast(
        storage.read_table(spark, f"{run}/model_data"), forecast.load_models(f"{run}/models")
    )


def daily_forecast_run(spark, folder, **kw):
    """The whole job once: parse, build and store model_data, fit, evaluate, forecast."""
    rep = forecast_report(spark, folder, **kw)
    return rep.select("target", "n_test", F.round("mae", 2).alias("mae"), F.round("rmse", 2).alias("rmse"), F.round("forecast", 2).alias("forecast"))


def multi_symbol_model_data(spark, folder):
    matrix = computed_once(keyword_day_matrix(spark, folder))
    return model_data.multi_symbol_model_data(_panel(spark, folder), matrix)


def per_symbol_forecast_report(spark, folder, test_size=0.2):
    msd = multi_symbol_model_data(spark, folder)
    return forecast.per_symbol_forecast_report(msd, test_size, lambda models: storage.write_version(models, work_path(spark, "tables", "symbol_models")))


def pooled_symbol_model(spark, folder, test_size=0.2):
    return forecast.pooled_symbol_model(multi_symbol_model_data(spark, folder), test_size)


def news_value_backtest(spark, folder):
    """Errors of price models with and without news on every half-year; each case's predictions are kept as a table."""
    cases = backtest.forecast_cases(_panel(spark, folder), keyword_day_matrix(spark, folder))
    path = work_path(spark, "runs", f"news-value-{uuid.uuid4().hex}")
    backtest.write_cases(cases, path)
    cases = storage.read_table(spark, path, cases.schema)
    return backtest.news_value(cases, _stored(backtest.tested_cases(cases), "news_value_predictions"))
