"""What the physical plans of corpus jobs send over the network."""

import contextlib
import io
import re

import pytest

from pricewire import jobs


def plan(rows) -> str:
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        rows.explain("formatted")
    return shown.getvalue()


@pytest.mark.parametrize("job", [jobs.keyword_matches, jobs.approx_keyword_day_articles, jobs.lexicon_token_usage])
def test_no_article_text_is_shuffled(spark, sf001, job):
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan(job(spark, sf001)))
    assert inputs and not any("title" in x or "description" in x for x in inputs)


@pytest.mark.parametrize(
    "job", [jobs.corpus_daily_summary, jobs.rolling_keyword_sentiment, jobs.sentiment_close_correlation, jobs.approx_sentiment_quantiles]
)
def test_summaries_start_from_stored_matches(spark, sf001, job):
    """Keywords are matched once, before the summary: what is left to run reads no keyword and no article twice."""
    shown = plan(job(spark, sf001))
    assert "watch_keywords.parquet" not in shown
    assert len(re.findall(r"Location: .*news_articles.parquet", shown)) <= 1
