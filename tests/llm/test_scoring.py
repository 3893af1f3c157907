import math
import random
from collections import Counter

import pytest

from pricewire.llm import cross_entropy, importance
from tests.llm.rows import WORDS, odd_texts, stored, table

JUNK = "buy now cheap pills casino bonus win cash click offer".split()


def two_kinds(n=400):
    """Texts of two vocabularies, made up for the test; ids below n/2 are good."""
    pick = random.Random(1)
    return [(i, " ".join(pick.choice(WORDS if i < n // 2 else JUNK) for _ in range(60))) for i in range(n)]


def labels(spark, ids, n=400):
    return spark.createDataFrame([(i, int(i < n // 2), 0, "x") for i in ids], "doc_id long, quality int, toxic int, text string")


def test_held_out_documents_are_told_apart(spark, tmp_path):
    docs = stored(table(spark, two_kinds()), tmp_path / "docs")
    known = labels(spark, range(0, 400, 5))
    scores = {r.doc_id: r.score for r in cross_entropy.scored(docs, known).collect() if r.doc_id % 5}
    assert max(s for i, s in scores.items() if i < 200) < min(s for i, s in scores.items() if i >= 200)
    kept = importance.good_documents(docs, known)
    assert kept.columns == docs.columns
    found = {r.doc_id for r in kept.collect() if r.doc_id % 5}
    right = sum((i in found) == (i < 200) for i in scores)
    assert right >= 0.97 * len(scores)


def test_every_word_and_pair_is_counted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cross_entropy, "SLICE_WORDS", 20_000)
    pick = random.Random(3)
    texts = [(i, " ".join(f"w{int(50_000 * pick.random() ** 1.5)}" for _ in range(400))) for i in range(300)]
    good = range(0, 300, 2)
    split = {i: t.split() for i, t in texts}
    assert len({w for ws in split.values() for w in ws}) > 30_000

    def counts(ids):
        return Counter(w for i in ids for w in split[i]), Counter(p for i in ids for p in zip(split[i], split[i][1:]))

    everything, target = counts(split), counts(good)

    def loss(ws, model, less=(Counter(), Counter())):
        (one, two), (own, own_two) = model, less
        n = one.total() - own.total() + len(everything[0])
        total = 0
        for at, w in enumerate(ws):
            chance = (one[w] - own[w] + 1) / n
            if at:
                v = ws[at - 1]
                chance = (chance + min(1, (two[v, w] - own_two[v, w]) / max(1, one[v] - own[v]))) / 2
            total -= math.log(chance)
        return total / len(ws)

    docs = stored(table(spark, texts), tmp_path / "docs")
    known = spark.createDataFrame([(i, 1, 0) for i in good], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in cross_entropy.scored(docs, known).collect()}
    assert found.keys() == split.keys()
    for i in range(0, 300, 29):
        assert found[i].background_loss == pytest.approx(loss(split[i], everything))
        assert found[i].target_loss == pytest.approx(loss(split[i], target, counts([i]) if i in good else (Counter(), Counter())))


def test_stored_labels_held_out(spark, sf001):
    docs, known = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = known.where("doc_id % 2 = 1")
    sample = importance.sampled(docs, known.where("doc_id % 2 = 0")).where("kept").select("doc_id")
    good = held.where("quality = 1 and toxic = 0")
    share = good.join(sample, "doc_id").count() / good.count()
    bad = held.where("quality = 0")
    assert share > 0.9 and bad.join(sample, "doc_id").count() / bad.count() < 0.5


def test_toxic_documents_are_rejected(spark, sf001):
    larger = sf001.replace("sf0.01", "sf0.1")
    docs, known = (spark.read.parquet(f"{larger}/{t}.parquet") for t in ("documents", "labels"))
    sample = importance.sampled(docs, known.where("doc_id % 2 = 0")).where("kept").select("doc_id").persist()
    held = known.where("doc_id % 2 = 1")
    good, toxic = held.where("quality = 1 and toxic = 0"), held.where("toxic = 1")
    assert good.join(sample, "doc_id").count() > 0.9 * good.count()
    assert toxic.join(sample, "doc_id").count() < 0.4 * toxic.count()


def test_draw_takes_the_largest_and_keeps_ties_apart(spark):
    rows = spark.createDataFrame([(i, float(i // 3)) for i in range(60)], "place long, draw double")
    for k in (0, 1, 20, 59, 60, 90):
        kept = {r.place for r in importance.drawn(rows, k).where("kept").collect()}
        order = sorted(range(60), key=lambda i: (-(i // 3), i))
        assert kept == set(order[:k])


def test_odd_rows(spark, tmp_path):
    docs = stored(table(spark, odd_texts()), tmp_path / "docs")
    for known in (labels(spark, [1, 16, 17, 300]), labels(spark, []), labels(spark, [7])):
        scored = cross_entropy.scored(docs, known).collect()
        assert sorted(repr(r.doc_id) for r in scored) == sorted(repr(i) for i, _ in odd_texts())
        assert all((r.score is None) == (r.n_tokens == 0) for r in scored)
        assert importance.sampled(docs, known).count() == len(odd_texts())
    empty = stored(table(spark, []), tmp_path / "empty")
    assert cross_entropy.scored(empty, known).collect() == []
    assert importance.good_documents(empty, known).collect() == []
