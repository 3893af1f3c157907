from pricewire.functions.sentiment import build_scorer
from pricewire.operators import news


def test_copies_count_once_and_null_texts_count_nothing(spark):
    lexicon = spark.createDataFrame([("good", 1.0), ("bad", -1.0), ("rare", 0.5)], "token string, valence double")
    rules = spark.createDataFrame([("not", "negator", -0.74)], "token string, kind string, weight double")
    rows = [(1, "Good day", "a good GOOD end"), (1, "Good day", "a good GOOD end"), (2, "bad good", None), (3, None, "")]
    articles = spark.createDataFrame(rows, "article_id long, title string, description string")
    found = news.lexicon_token_usage(articles, lexicon, build_scorer(lexicon, rules))
    assert {r.token: (r.occurrences, r.articles) for r in found.collect()} == {"good": (4, 2), "bad": (1, 1), "rare": (0, 0)}
