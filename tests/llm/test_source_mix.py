from collections import Counter, defaultdict

import pytest

from pricewire.llm import source_mix
from tests.llm.rows import odd_texts, prose, stored, table, words


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share out by weight again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    open_, total, out = set(order), share * sum(sizes.values()), {}
    while open_:
        level = (total - sum(out.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not over:
            return out | {s: weight[s] * level for s in open_}
        out |= {s: most * sizes[s] for s in over}
        open_ -= over
    return out


def checked(rows, found):
    sizes, longest, taken = defaultdict(int), defaultdict(int), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
        longest[source] = max(longest[source], len(words(text)))
    want = targets(sizes)
    assert len(found) == len(rows)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.taken <= 2 * r.size and r.taken == r.copies * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= longest[s] / 2 + 1e-6 for s in sizes)


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = source_mix.mixed(docs).collect()
    checked([(r.doc_id, r.text, r.source) for r in docs.collect()], found)
    assert sorted(found) == sorted(source_mix.mixed(docs.repartition(7)).collect())


def test_odd_rows_and_the_documents_themselves(spark, tmp_path):
    docs = stored(table(spark, [*odd_texts(), *((100 + i, prose(i, 50)) for i in range(80))]), tmp_path / "docs")
    found = source_mix.mixed(docs).collect()
    checked([(r.doc_id, r.text, r.source) for r in docs.collect()], found)
    taken = source_mix.mixed_documents(docs)
    assert taken.columns == docs.columns
    want = Counter()
    for r in found:
        want[r.doc_id] += r.copies
    assert Counter(r.doc_id for r in taken.collect()) == +want


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_without_words(spark, texts):
    found = source_mix.mixed(table(spark, texts)).collect()
    assert [r.taken for r in found] == [0] * len(texts)


def test_heavier_documents_come_first(spark):
    from pyspark.sql import functions as F

    docs = table(spark, [(i, prose(i, 20)) for i in range(3000)], ["a"])
    heavy = F.when(F.col("doc_id") < 1500, 3.0).otherwise(1.0)
    found = source_mix.mixed(docs, share=0.4, quality=heavy).where("copies > 0").collect()
    share = sum(r.doc_id < 1500 for r in found) / len(found)
    assert 0.62 < share < 0.74
