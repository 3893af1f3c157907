import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from pricewire.llm import target_resampling
from tests.llm.rows import by_repr, lower, odd_texts, prose, stored, table


def brute(docs, target, longest=1, percent=10, least=20):
    def found(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(found(text)[1])
    for text in target:
        wanted.update(found(text)[1])
    s, t = corpus.total() + 10000, wanted.total() + 10000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(10000)}
    rows = []
    for i, text in docs:
        n, buckets = found(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((n >= least, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), i, len(buckets), weight))
    order = sorted((r for r in rows if r[0]), key=lambda r: (-r[1], r[2] is not None, r[2], r[3], r[4]))
    drawn = order[: len(order) * percent // 100]
    left = Counter(drawn)
    ranks = {r: n for n, r in enumerate(drawn, 1)}
    out = []
    for r in rows:
        rank = ranks[r] if left[r] > 0 else None
        left[r] -= 1
        out.append((r[2], r[3], r[4], r[1], rank))
    return out


def benchmark(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "item_id long, text string, score string")


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_counting_everything_by_hand(spark, tmp_path, longest):
    docs = [(i, prose(i, 5 + i % 60)) for i in range(400)] + [(900, "Élan--vital, x_1 A.B " * 9)]
    target = [prose(1000 + i, 30) + " quiet river" * 20 for i in range(20)] + [None, ""]
    rows = stored(table(spark, docs), tmp_path / "docs")
    found = target_resampling.resampled(rows, benchmark(spark, target), longest=longest, percent=40)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert by_repr(found.collect()) == by_repr(brute(docs, target, longest, 40))


def test_drawn_documents_are_like_the_target(spark, tmp_path):
    docs = [(i, " ".join(f"{'good' if i % 4 == 0 else 'other'}{(i * 7 + n) % 50}" for n in range(40))) for i in range(2000)]
    rows = stored(table(spark, docs), tmp_path / "docs")
    drawn = target_resampling.drawn_documents(rows, benchmark(spark, [t for i, t in docs if i % 4 == 0][:50]))
    assert drawn.columns == rows.columns
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == len(set(ids)) == 200 and sum(i % 4 == 0 for i in ids) > 180


def test_odd_rows(spark, tmp_path):
    docs = stored(table(spark, odd_texts()), tmp_path / "docs")
    for target in ([], ["river stone"]):
        found = target_resampling.resampled(docs, benchmark(spark, target), percent=100)
        assert by_repr(r[:4] for r in found.collect()) == by_repr(r[:4] for r in brute(odd_texts(), target, percent=100))
        ranks = sorted(r.rank for r in found.collect() if r.rank)
        assert ranks == list(range(1, len(ranks) + 1))
        assert target_resampling.drawn_documents(docs, benchmark(spark, target), percent=100).count() == len(ranks)
    empty = stored(table(spark, []), tmp_path / "empty")
    assert target_resampling.resampled(empty, benchmark(spark, ["a"])).collect() == []
