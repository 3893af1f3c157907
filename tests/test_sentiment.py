"""The sentiment expression against a plain Python scorer of the same rules."""

import math
import unicodedata

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewire.functions.sentiment import build_scorer, score_texts

LEX = {"good": 1.9, "bad": -2.5, "great": 3.1, "élan": 1.1, "win": 2.8, "loss": -1.3}
RULES = [
    ("not", "negator", -0.74), ("never", "negator", -0.74), ("very", "booster", 0.293),
    ("slightly", "dampener", -0.293), ("but", "contrast", 1.5), ("!", "emphasis", 0.292),
]


def brute(text):
    if text is None:
        return 0.0
    text = unicodedata.normalize("NFC", text)
    toks = [regex.sub(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "", t) for t in text.split()]
    toks = [t for t in toks if t]
    kinds = {t: (k, w) for t, k, w in RULES}
    has_lower = any(c.islower() for c in text)
    low = [t.lower() for t in toks]
    buts = [i for i, t in enumerate(low) if t == "but"]
    s = 0.0
    for i, t in enumerate(low):
        if t not in LEX:
            continue
        v = LEX[t]
        if toks[i].isupper() and has_lower:
            v += math.copysign(0.733, v)
        for d, scale in zip((1, 2, 3), (1.0, 0.95, 0.9)):
            if i - d >= 0 and kinds.get(low[i - d], ("", 0))[0] in ("booster", "dampener"):
                v += math.copysign(1, v) * kinds[low[i - d]][1] * scale
        for d in (1, 2, 3):
            if i - d >= 0 and kinds.get(low[i - d], ("", 0))[0] == "negator":
                v *= kinds[low[i - d]][1]
        if buts:
            v *= 0.5 if i < buts[0] else (1.5 if i > buts[0] else 1.0)
        s += v
    if s != 0:
        s += math.copysign(1, s) * 0.292 * min(text.count("!"), 4)
    return round(s / math.sqrt(s * s + 15), 4)


def scorer(spark):
    lex = spark.createDataFrame(list(LEX.items()), "token string, valence double")
    rules = spark.createDataFrame(RULES, "token string, kind string, weight double")
    return build_scorer(lex, rules)


CASES = [
    "This is GOOD but not very bad!!",
    "good", "GOOD news", "not good", "never very good", "slightly bad... but great!!!!!!",
    "Élan and élan", "¡good!", "  ", None, "bad bad bad win loss", "very very very good",
]


def test_cases_match_brute_force(spark):
    sc = scorer(spark)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(CASES)], "id int, t string")
    got = {r["id"]: r["s"] for r in score_texts(df, sc, {"t": "s"}).collect()}
    for i, t in enumerate(CASES):
        assert abs(got[i] - brute(t)) < 1e-9, (t, got[i], brute(t))


WORDS = st.sampled_from(["good", "bad", "GOOD", "great", "not", "never", "very", "slightly", "but", "win", "loss", "the", "x!", "élan", "Bad!"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(WORDS, max_size=12).map(" ".join), min_size=1, max_size=20))
def test_random_texts_match_brute_force(spark, texts):
    sc = scorer(spark)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    for r in score_texts(df, sc, {"t": "s"}).collect():
        assert abs(r["s"] - brute(texts[r["id"]])) < 1e-9
        assert -1 <= r["s"] <= 1
