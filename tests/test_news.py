"""Response flattening, keyword matching and daily summaries."""

import datetime as dt
import json
import random
import unicodedata
from collections import Counter

import regex

from pricewire import jobs
from pricewire.operators import corpus, news, responses

NOW = dt.datetime(2024, 3, 31, 12)
SCHEMA = "response_id bigint, keyword string, language string, from_date string, to_date string, sort_by string, page_size int, requested_at timestamp, status int, body string"


def resp(rid, kw, status, body):
    return (rid, kw, "en", "2024-03-01", "2024-03-31", "relevancy", 100, NOW, status, body)


def test_flatten_missing_versus_null(spark):
    # Made-up search responses, including broken bodies.
    ok = json.dumps({"status": "ok", "articles": [
        {"title": "A", "publishedAt": "2024-03-05T23:30:00-05:00"},
        {"title": None, "description": "d", "publishedAt": "2024-13-01T00:00:00Z"},
        {"description": None, "publishedAt": "2024-03-06 10:00:00"},
    ]})
    rows = [
        resp(1, " War ", 200, ok), resp(1, " War ", 200, ok),
        resp(2, "war", 200, '{"status":"ok","articles":[{"title":'),
        resp(3, "war", 504, None), resp(4, "war", 200, "{}"), resp(5, "Election", 429, "<html>slow</html>"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    flat = sorted(responses.news_response_ingest(df).collect(), key=lambda r: r["position"])
    assert [(r["keyword"], r["title"], r["description"]) for r in flat] == [("war", "A", ""), ("war", None, "d"), ("war", "", None)]
    assert [r["date"] for r in flat] == [dt.date(2024, 3, 5), None, None]
    fails = {r["keyword"]: r.asDict() for r in responses.news_fetch_failures(df).collect()}
    assert fails["war"] == {"keyword": "war", "calls": 4, "failed": 1, "unreadable": 1, "articles": 3}
    assert fails["election"]["failed"] == 1


def brute_matches(arts, kws):
    def toks(t):
        return regex.findall(r"[\p{L}\p{N}]+", unicodedata.normalize("NFC", t or "").lower())

    out = {}
    for a in arts:
        for k in kws:
            kt = toks(k)
            hits = 0
            for field in (a["title"], a["description"]):
                tt = toks(field)
                hits += sum(1 for i in range(len(tt) - len(kt) + 1) if tt[i:i + len(kt)] == kt)
            if hits:
                out[(a["article_id"], k)] = hits
    return out


def test_keyword_matches_brute_force(spark, sf001):
    arts = jobs.article_window(spark, sf001).collect()
    watch = jobs._t(spark, sf001, "watch_keywords")
    kws = [r["keyword"] for r in corpus.keyword_table(watch, "en").collect()]
    got = {(r["article_id"], r["keyword"]): r["hits"] for r in jobs.keyword_matches(spark, sf001).collect()}
    assert got == brute_matches(arts, kws)
    assert got


def test_keyword_forms(spark):
    # Made-up articles exercising case, accents and punctuation.
    arts = spark.createDataFrame(
        [(1, dt.date(2024, 3, 1), "WAR-torn town's war's end", "wars"), (2, dt.date(2024, 3, 1), "Coup d’état", "coup d'état"), (3, dt.date(2024, 3, 1), None, "rate  cut rate cut")],
        "article_id bigint, day date, title string, description string",
    )
    watch = spark.createDataFrame([(k, "en") for k in ("war", " Coup  d'état", "rate cut", "RATE CUT", "town s war s end", "...")], "keyword string, lang string")
    kws = corpus.keyword_table(watch)
    got = {(r["article_id"], r["keyword"]): r["hits"] for r in corpus.match_keywords(arts, kws).collect()}
    assert got == {(1, "war"): 2, (1, "town s war s end"): 1, (2, "coup d'état"): 2, (3, "rate cut"): 2}


def test_any_number_of_keywords(spark):
    """Phrases of a long made-up watch list, joined with and without a broadcast, equal searching the text for each."""
    pick = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    phrases = sorted({" ".join(pick.choices(words, k=pick.randrange(1, 5))) for _ in range(30_000)})
    texts = {i: [" ".join(pick.choices(words, k=pick.randrange(30))) for _ in range(2)] for i in range(60)}
    rows = [(i, dt.date(2024, 3, 1), *t) for i, t in texts.items()]
    arts = spark.createDataFrame(rows + rows[:9], "article_id bigint, day date, title string, description string")
    watch = spark.createDataFrame([(p, "en") for p in phrases], "keyword string, lang string")
    want, known = Counter(), set(phrases)
    for i, fields in texts.items():
        for tokens in map(str.split, fields):
            runs = (" ".join(tokens[a : a + n]) for n in range(1, 5) for a in range(len(tokens) - n + 1))
            want.update((i, r) for r in runs if r in known)
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for limit in (kept, "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        got = {(r["article_id"], r["keyword"]): r["hits"] for r in corpus.match_keywords(arts, corpus.keyword_table(watch)).collect()}
        assert got == want
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_summary_and_matrix_keep_every_keyword(spark):
    rows = spark.createDataFrame(
        [(1, 0, "war", dt.date(2024, 3, 1), 0.5), (1, 1, "war", dt.date(2024, 3, 1), -0.1), (2, 0, "flood", dt.date(2024, 3, 2), 0.2), (3, 0, "war", None, 0.9)],
        "response_id bigint, position int, keyword string, date date, average_score double",
    )
    s = {(r["day"], r["keyword"]): (r["sentiment"], r["articles"]) for r in news.news_daily_summary(rows).collect()}
    assert s[(dt.date(2024, 3, 1), "war")] == (0.2, 2)
    assert s[(dt.date(2024, 3, 2), "war")] == (0.0, 0)
    assert len(s) == 6
    m = {r["date"]: r.asDict() for r in news.keyword_day_matrix(news.news_daily_summary(rows)).collect()}
    assert m[dt.date(2024, 3, 2)]["disaster_count"] == 0 and m[dt.date(2024, 3, 1)]["war_count"] == 2


def test_selection_caps_per_keyword(spark):
    m = spark.createDataFrame([(i, "war", dt.date(2024, 3, 1), 1 + i % 3) for i in range(50)], "article_id bigint, keyword string, day date, hits bigint")
    sel = corpus.news_corpus_selection(m, 5).collect()
    assert [r["rank"] for r in sorted(sel, key=lambda r: r["rank"])] == [1, 2, 3, 4, 5]
    assert all(r["hits"] == 3 for r in sel)
    assert sorted(r["article_id"] for r in sel) == [2, 5, 8, 11, 14]


def test_uncapped_rank_equals_window_rank(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    m = jobs.keyword_matches(spark, sf001)
    extra = spark.createDataFrame([(10_000 + i, "war", dt.date(2024, 3, 1), 1 + i % 4) for i in range(500)], m.schema)
    m = m.unionByName(extra)
    got = {(r["keyword"], r["article_id"]): r["rank"] for r in corpus.news_corpus_selection(m, None).collect()}
    w = Window.partitionBy("keyword").orderBy(F.col("hits").desc(), "article_id")
    want = {(r["keyword"], r["article_id"]): r["r"] for r in m.withColumn("r", F.row_number().over(w)).collect()}
    assert got == want


def test_corpus_daily_summary_fills_every_present_keyword_on_every_news_day(spark):
    d1, d2, d3 = dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)
    selection = spark.createDataFrame(
        [
            ("war", 1, d1, 2, 1),
            ("war", 2, d1, 1, 2),
            ("election", 2, d1, 1, 1),  # one article under two keywords
            ("election", 3, d2, 3, 2),
            ("disaster", 4, d3, 1, 1),
            ("disaster", 5, d3, 1, 2),  # no score: counted, left out of the mean
            ("war", 6, None, 1, 3),  # no day: left out
        ],
        "keyword string, article_id bigint, day date, hits int, rank int",
    )
    sentiment = spark.createDataFrame([(1, 0.5), (2, -0.25), (3, 0.75), (4, 0.2), (6, 1.0)], "article_id bigint, mean_score double")
    got = news.corpus_daily_summary(selection, sentiment)

    sel = [r for r in selection.collect() if r.day is not None]
    score = {r.article_id: r.mean_score for r in sentiment.collect()}
    days = {r.day for r in sel}
    kws = {r.keyword for r in sel}
    want = []
    for day in days:
        for kw in kws:
            rows = [r for r in sel if r.day == day and r.keyword == kw]
            vals = [score[r.article_id] for r in rows if r.article_id in score]
            want.append((day, kw, sum(vals) / len(vals) if vals else 0.0, len(rows)))
    from tests.compare import rows_of, same_rows

    same_rows(rows_of(got.select("day", "keyword", "sentiment", "articles").collect()), rows_of(want))
    assert got.count() == len(days) * len(kws) == 9
