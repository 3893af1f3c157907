import numpy as np
import pytest

from pricewire.llm import hard_negatives as hard

KINDS = "vec_id long, embedding array<double>, label int, id string, score double, width int"


def brute(rows, every=50, positives=5, k=3):
    good = [
        (i, np.floor(256 * np.array(v, float)).astype(int), c)
        for i, v, c in rows
        if i is not None and c is not None and v and None not in v and np.isfinite(v).all()
    ]
    out = []
    for a, x, c in good:
        if a % every == 0:
            others = sorted((-int(x @ y), i, d) for i, y, d in good if i != a and len(y) == len(x))
            for lost, p, _ in [o for o in others if o[2] == c][:positives]:
                near = [o for o in others if o[2] != c and 50 * -lost <= 100 * -o[0] <= 95 * -lost]
                out += [(a, p, n, i, -lost, -s) for n, (s, i, _) in enumerate(near[:k], 1)]
    return sorted(out)


def mined(spark, rows, **settings):
    table = spark.createDataFrame([(i, v, c, "x", 1.0, 2) for i, v, c in rows], KINDS)
    return sorted(tuple(r) for r in hard.hard_negatives(table, **settings).collect())


def some_vectors(n, width=12, seed=3):
    """Clustered vectors, many of which score alike."""
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((6, width))
    return [(i, np.round(centres[i % 6] + draw.standard_normal(width) * 0.7, 1).tolist(), int(draw.integers(4))) for i in range(n)]


@pytest.mark.parametrize("block, tile", [(100, 3), (16_384, 128)])
def test_equals_comparing_all_pairs(spark, monkeypatch, block, tile):
    monkeypatch.setattr(hard, "BLOCK", block)
    monkeypatch.setattr(hard, "TILE", tile)
    rows = some_vectors(700)
    rows += [(1000 + i, rows[50][1], i % 2) for i in range(40)]  # ties
    want = brute(rows)
    assert len(want) > 100 and mined(spark, rows) == want


def test_stored_vectors(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    want = brute([(r.vec_id, r.embedding, r.label) for r in table.collect()])
    assert want and sorted(tuple(r) for r in hard.hard_negatives(table).collect()) == want


def test_odd_rows(spark):
    rows = some_vectors(120)
    odd = [
        (150, None, 1), (200, [], 1), (250, [1.0] * 11 + [None], 1), (300, [float("nan")] * 12, 1), (350, [float("inf")] * 12, 1),
        (None, [1.0] * 12, 1), (400, [1.0] * 12, None), (450, [0.0] * 12, 1), (500, [1.0, 2.0], 1), (501, [1.0, 2.0], 1), (502, [0.9, 1.5], 2),
    ]
    assert mined(spark, rows + odd) == brute(rows + odd)
    assert mined(spark, []) == [] and mined(spark, rows[:1]) == []
    # A repeated row changes nothing, and one id with two vectors takes part once.
    assert mined(spark, rows + rows) == brute(rows)
    twice = mined(spark, [*rows, (50, rows[7][1], 0)])
    assert twice in (brute(rows), brute([r for r in rows if r[0] != 50] + [(50, rows[7][1], 0)]))


def test_products_beyond_single_and_double_precision(spark):
    for factor in (1e3, 1e5):
        rows = [(i, [x * factor for x in v], c) for i, v, c in some_vectors(160)]
        assert mined(spark, rows) == brute(rows)
