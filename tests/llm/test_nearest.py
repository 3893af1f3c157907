import numpy as np

from pricewire.llm import nearest


def brute(rows, k=10):
    good = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    out = []
    for q, v in good:
        if q % 100 == 0:
            near = sorted((float(np.sqrt(((w - v) ** 2).sum())), i) for i, w in good if i != q)[:k]
            out += [(q, n, i, s) for n, (s, i) in enumerate(near, 1)]
    return out


def test_recall_and_scores_on_stored_vectors(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet")
    want = brute([(r.vec_id, r.embedding) for r in rows.collect()])
    found = [tuple(r) for r in nearest.nearest(rows).collect()]
    assert len(found) == len(want)
    assert len({(q, i) for q, _, i, _ in found} & {(q, i) for q, _, i, _ in want}) >= 0.98 * len(want)


def test_many_blocks_ties_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 100)
    monkeypatch.setattr(nearest, "QUERIES", 2)
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(16).tolist()) for i in range(600)]
    rows += [(i, rows[0][1]) for i in range(700, 730)]  # ties at distance zero
    rows += [(800, None), (900, [0.0] * 16), (1000, [1.0] * 15 + [None]), (1100, [float("nan")] * 16), (1201, [float("inf")] * 16)]
    table = spark.createDataFrame([(i, v, 1, 2.0) for i, v in rows], "vec_id long, embedding array<double>, id int, width double")
    found = sorted(map(tuple, nearest.nearest(table).collect()))
    want = brute(rows)
    assert [r[:2] for r in found] == [r[:2] for r in want]
    assert len(set(r[:3] for r in found) & set(r[:3] for r in want)) >= 0.95 * len(want)
    assert [r for r in found if r[0] == 0] == [r for r in want if r[0] == 0]


def test_few_or_no_candidates(spark):
    kinds = "vec_id long, embedding array<float>"
    assert nearest.nearest(spark.createDataFrame([], kinds)).collect() == []
    assert nearest.nearest(spark.createDataFrame([(0, [1.0, 2.0])], kinds)).collect() == []
    two = nearest.nearest(spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 5.0])], kinds)).collect()
    assert [tuple(r) for r in two] == [(0, 1, 1, 3.0)]
