import random

import numpy as np
import pytest

from pricewire.llm import language_id as lang
from pricewire.llm.queries import document_languages
from tests.llm.rows import by_repr, odd_texts, table

#: Syllables of two languages made up for the test.
SYLLABLES = {"aa": "ka lo mi tu ra ne so".split(), "bb": "scht örk vrin glob würt zap ünd".split()}


def invented(code, seed, n=40):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[code], k=pick.randrange(1, 4))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, c, 0.5, "x") for i, t, c in texts], "doc_id long, text string, lang string, score double, shares string")


def test_gradient_equals_slope_of_the_loss():
    draw = np.random.default_rng(1)
    windows, truth = draw.integers(0, 256, (9, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    lengths = np.array([9, 4, 9, 1, 7])
    network = tuple(lang.Reader(*(w.astype(np.float64) for w in r)) for r in lang.untrained(3, 4, 2))
    _, slopes = lang.loss_gradient(network, windows, lengths, truth)
    for reader, found in zip(network, slopes):
        for weights, slope in zip(reader, found):
            for place in zip(*(draw.integers(0, n, 12) for n in weights.shape)):
                kept = weights[place]
                losses = []
                for moved in (kept + 1e-3, kept - 1e-3):
                    weights[place] = moved
                    losses.append(lang.loss_gradient(network, windows, lengths, truth)[0])
                weights[place] = kept
                assert slope[place] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=2e-2, abs=2e-5)


def test_reading_in_place_equals_reading_by_steps():
    network = lang.untrained(3, lang.HIDDEN, 4)
    windows = np.random.default_rng(1).integers(0, 256, (20, 6)).astype(np.uint8)
    state, found = np.zeros((lang.HIDDEN, 6), np.float32), []
    for column in windows:
        state = lang.step(network[0], column, state)[-1]
        found.append(network[0].labels @ state)
    assert np.allclose(lang.logits(network[0], windows), found, atol=1e-5)


def test_pooling_covers_every_byte_of_whole_texts():
    network = lang.untrained(3, lang.HIDDEN, 4)
    texts = [invented("aa", 1, n).encode() for n in (1, 30, 900)] + [b"", b"x" * lang.WINDOW]
    for text, found in zip(texts, lang.pooled(network, texts)):
        parts = [text[i : i + lang.WINDOW] for i in range(0, len(text), lang.WINDOW)]
        padded = [np.frombuffer(p.ljust(lang.WINDOW, b"\0"), np.uint8)[:, None] for p in parts]
        sums = sum((lang.position_labels(network, w)[: len(p), :, 0].sum(axis=0) for w, p in zip(padded, parts)), np.zeros(3))
        assert np.allclose(found, sums / max(1, len(text)), atol=1e-5)


def test_new_texts_are_told_apart(spark):
    learned = documents(spark, [(i, invented(c, f"{c}{i}"), c) for i in range(150) for c in SYLLABLES])
    mixed = invented("aa", 7, 300) + invented("bb", 7, 100)
    asked = [(i, invented("ab"[i % 2] * 2, i + 1000), None) for i in range(100)] + [(100, mixed, None)]
    found = {r.doc_id: r for r in lang.languages(documents(spark, asked), learned).collect()}
    assert sum(found[i].lang_pred == "ab"[i % 2] * 2 for i in range(100)) >= 98
    assert found[100].lang_pred == "aa" and 0.1 < found[100].shares["bb"] < 0.5
    assert all(r.score == pytest.approx(r.shares[r.lang_pred]) and sum(r.shares.values()) == pytest.approx(1, abs=1e-4) for r in found.values())


def test_odd_rows(spark):
    rows = table(spark, odd_texts())
    for examples in (rows, rows.limit(0), documents(spark, [(1, None, "aa"), (2, "...", "aa"), (3, "word", None)])):
        found = lang.languages(rows, examples).collect()
        want = [(i, "en" if examples is rows and any(map(str.isalpha, t or "")) else "und") for i, t in odd_texts()]
        assert by_repr((r.doc_id, r.lang_pred) for r in found) == by_repr(want)
        assert all((r.score == 0) == (r.lang_pred == "und") == (r.shares is None) for r in found)
    assert lang.languages(rows.limit(0), rows).collect() == []


def test_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    judged = document_languages(spark, sf001).join(known, "doc_id").where("held_out and lang_pred <> 'und'").collect()
    assert len(judged) > 200 and sum(r.lang == r.lang_pred for r in judged) >= 0.97 * len(judged)
