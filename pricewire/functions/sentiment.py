"""Lexicon-and-rules sentiment as one native Spark expression per text.

A text is split on white space, each token's edge punctuation is stripped and
tokens are looked up in lower case.  Every lexicon token's valence is adjusted
by the rules below, the adjusted valences are summed, the sum is emphasized by
exclamation marks and normalized into [-1, 1] with s / sqrt(s^2 + alpha).
The rules are those of the VADER model (Hutto and Gilbert, ICWSM 2014):

1. an all-capitals sentiment word in text that also has lower-case letters
   gains ``CAPS_INCREMENT`` in magnitude;
2. each booster or dampener among the three previous tokens changes the
   magnitude by its weight, scaled by ``DISTANCE_SCALE`` by distance;
3. each negator among the three previous tokens multiplies the valence by its
   weight;
4. with a contrast word ('but'), valences before its first occurrence are
   multiplied by ``BEFORE_CONTRAST`` and those after it by the contrast weight;
5. a non-zero sum grows in magnitude by the emphasis weight per '!', counting
   at most ``MAX_EMPHASIS`` of them.

The lexicon and rule words come from tables.  They are counted, then turned
into map literals, so scoring is a single pass over each token array inside
the task: no explode, no shuffle and no Python per token.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewire.functions.text import space_tokens

# Constants of the scoring rules (VADER): caps boost, distance scaling of the
# three previous tokens, weight before a contrast word, cap on '!' and the
# normalization constant.
CAPS_INCREMENT = 0.733
DISTANCE_SCALE = (1.0, 0.95, 0.9)
BEFORE_CONTRAST = 0.5
MAX_EMPHASIS = 4
ALPHA = 15.0

# Largest lexicon or rule table turned into a map literal.
MAX_LEXICON_ENTRIES = 200_000


@dataclass(frozen=True)
class Scorer:
    """Map literals and rule weights for scoring texts."""

    valence: Column
    kind: Column
    weight: Column
    contrast: tuple[str, ...]
    contrast_weight: float
    emphasis_weight: float
    #: Identifies the lexicon and rules it was built from.
    digest: str = ""

    def score(self, text: Column) -> Column:
        """Sentiment of already NFC-normalized ``text``; NULL text scores 0."""
        return F.coalesce(_score(self, text), F.lit(0.0))


def _bounded_rows(df: DataFrame, what: str) -> list:
    # Never brings more than the bound plus one row to the driver.
    rows = df.limit(MAX_LEXICON_ENTRIES + 1).collect()
    if len(rows) > MAX_LEXICON_ENTRIES:
        raise ValueError(f"{what} has more than {MAX_LEXICON_ENTRIES} entries allowed in a map literal")
    return rows


def build_scorer(lexicon: DataFrame, word_rules: DataFrame) -> Scorer:
    """Read the lexicon (token, valence) and word rules (token, kind, weight)."""
    lex = {r["token"]: float(r["valence"]) for r in _bounded_rows(lexicon.select("token", "valence"), "lexicon")}
    rules = [(r["token"], r["kind"], float(r["weight"])) for r in _bounded_rows(word_rules.select("token", "kind", "weight"), "word_rules")]

    def as_map(pairs, value_type):
        # One JSON literal per map: the optimizer folds from_json over it into a
        # map constant, and building it costs a few calls however large it is.
        # A null token can never match a text token, so it is left out.
        body = json.dumps({k: v for k, v in pairs if k is not None})
        return F.from_json(F.lit(body), T.MapType(T.StringType(), value_type))

    scoring_rules = [(t, k, w) for t, k, w in rules if k in ("booster", "dampener", "negator")]
    contrast = tuple(t for t, k, _ in rules if k == "contrast")
    contrast_weight = next((w for _, k, w in rules if k == "contrast"), 1.0)
    emphasis_weight = next((w for _, k, w in rules if k == "emphasis"), 0.0)
    made_of = json.dumps([sorted(lex.items(), key=str), sorted(rules, key=str)])
    return Scorer(
        valence=as_map(sorted(lex.items()), T.DoubleType()),
        kind=as_map([(t, k) for t, k, _ in scoring_rules], T.StringType()),
        weight=as_map([(t, w) for t, _, w in scoring_rules], T.DoubleType()),
        contrast=contrast,
        contrast_weight=contrast_weight,
        emphasis_weight=emphasis_weight,
        digest=hashlib.sha256(made_of.encode()).hexdigest(),
    )


_STATE = T.StructType(
    [
        T.StructField("k1", T.StringType()),
        T.StructField("w1", T.DoubleType()),
        T.StructField("k2", T.StringType()),
        T.StructField("w2", T.DoubleType()),
        T.StructField("k3", T.StringType()),
        T.StructField("w3", T.DoubleType()),
        T.StructField("seen", T.BooleanType()),
        T.StructField("before", T.DoubleType()),
        T.StructField("after", T.DoubleType()),
        T.StructField("has_lower", T.BooleanType()),
    ]
)


def _score(sc: Scorer, text: Column) -> Column:
    init = F.struct(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in _STATE.fields[:6]],
        F.lit(False).alias("seen"),
        F.lit(0.0).alias("before"),
        F.lit(0.0).alias("after"),
        text.rlike(r"\p{Ll}").alias("has_lower"),
    )

    def step(acc: Column, tok: Column) -> Column:
        low = F.lower(tok)
        v = F.try_element_at(sc.valence, low)
        caps = (tok == F.upper(tok)) & (tok != low) & acc["has_lower"]
        v1 = v + F.when(caps, F.signum(v) * CAPS_INCREMENT).otherwise(0.0)
        boost = F.lit(0.0)
        negate = F.lit(1.0)
        for d, scale in zip((1, 2, 3), DISTANCE_SCALE):
            k, w = acc[f"k{d}"], acc[f"w{d}"]
            boost = boost + F.when(k.isin("booster", "dampener"), w * scale).otherwise(0.0)
            negate = negate * F.when(k == "negator", w).otherwise(1.0)
        val = (v1 + F.signum(v1) * boost) * negate
        add = F.coalesce(val, F.lit(0.0))
        is_contrast = low.isin(*sc.contrast) if sc.contrast else F.lit(False)
        return F.struct(
            F.try_element_at(sc.kind, low).alias("k1"),
            F.try_element_at(sc.weight, low).alias("w1"),
            acc["k1"].alias("k2"),
            acc["w1"].alias("w2"),
            acc["k2"].alias("k3"),
            acc["w2"].alias("w3"),
            (acc["seen"] | is_contrast).alias("seen"),
            F.when(acc["seen"], acc["before"]).otherwise(acc["before"] + add).alias("before"),
            F.when(acc["seen"], acc["after"] + add).otherwise(acc["after"]).alias("after"),
            acc["has_lower"].alias("has_lower"),
        )

    def finish(acc: Column) -> Column:
        s = F.when(acc["seen"], acc["before"] * BEFORE_CONTRAST + acc["after"] * sc.contrast_weight).otherwise(
            acc["before"]
        )
        bangs = F.least(F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))), F.lit(MAX_EMPHASIS))
        s2 = F.when(s != 0, s + F.signum(s) * sc.emphasis_weight * bangs).otherwise(s)
        return F.round(s2 / F.sqrt(s2 * s2 + ALPHA), 4)

    return F.aggregate(space_tokens(text), init, step, finish)


def score_texts(df: DataFrame, scorer: Scorer, fields: dict[str, str]) -> DataFrame:
    """Add one score column per text column: ``{text_col: score_col}``.

    Text is NFC-normalized first, in one Arrow-batched step for all fields.
    """
    from pricewire.functions.text import nfc

    out = df
    for src in fields:
        out = out.withColumn(f"_nfc_{src}", nfc(F.col(src)))
    for src, dst in fields.items():
        out = out.withColumn(dst, scorer.score(F.col(f"_nfc_{src}")))
    return out.drop(*[f"_nfc_{src}" for src in fields])
