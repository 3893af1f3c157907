"""Gradient-boosted regression trees for one small series inside a task.

Used by ``applyInPandas`` when every symbol gets its own model: Spark groups
the rows by symbol and each group (a few hundred daily rows) is fitted where
it lands.  Squared loss, exact greedy splits, fixed depth and learning rate,
and a deterministic start (the mean), so a fit is reproducible.
"""

from __future__ import annotations

import numpy as np


def _best_split(x: np.ndarray, r: np.ndarray, min_leaf: int):
    # Every feature at once: sort each column, prefix-sum the residuals and
    # score each cut; then the first feature whose best cut beats the others.
    n = len(r)
    total = r.sum()
    order = np.argsort(x, axis=0, kind="mergesort")
    xs = np.take_along_axis(x, order, axis=0)
    csum = np.cumsum(r[order], axis=0)[:-1]
    left_n = np.arange(1, n)[:, None]
    right_n = n - left_n
    gain = csum**2 / left_n + (total - csum) ** 2 / right_n - total**2 / n
    valid = (xs[1:] > xs[:-1]) & (left_n >= min_leaf) & (right_n >= min_leaf)
    gain = np.where(valid, gain, -np.inf)
    at = np.argmax(gain, axis=0)
    top = gain[at, np.arange(x.shape[1])]
    best = (0.0, -1, 0.0)
    for j in range(x.shape[1]):
        if top[j] > best[0] + 1e-12:
            best = (float(top[j]), j, float(xs[at[j], j]))
    return best


def _grow(x, r, depth, max_depth, min_leaf):
    if depth >= max_depth or len(r) < 2 * min_leaf:
        return float(r.mean())
    gain, j, thr = _best_split(x, r, min_leaf)
    if j < 0:
        return float(r.mean())
    mask = x[:, j] <= thr
    return (j, thr, _grow(x[mask], r[mask], depth + 1, max_depth, min_leaf), _grow(x[~mask], r[~mask], depth + 1, max_depth, min_leaf))


def _predict_tree(node, x):
    out = np.empty(len(x))
    stack = [(node, np.arange(len(x)))]
    while stack:
        nd, idx = stack.pop()
        if not isinstance(nd, tuple):
            out[idx] = nd
            continue
        j, thr, left, right = nd
        m = x[idx, j] <= thr
        stack.append((left, idx[m]))
        stack.append((right, idx[~m]))
    return out


class BoostedTrees:
    """Squared-loss boosting: ``trees`` trees of depth ``max_depth``."""

    def __init__(self, trees: int = 100, learning_rate: float = 0.1, max_depth: int = 5, min_leaf: int = 1):
        self.trees, self.rate, self.max_depth, self.min_leaf = trees, learning_rate, max_depth, min_leaf

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        self.base = float(np.mean(y))
        pred = np.full(len(y), self.base)
        self.nodes = []
        for _ in range(self.trees):
            tree = _grow(x, y - pred, 0, self.max_depth, self.min_leaf)
            self.nodes.append(tree)
            pred = pred + self.rate * _predict_tree(tree, x)
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        pred = np.full(len(x), self.base)
        for tree in self.nodes:
            pred = pred + self.rate * _predict_tree(tree, x)
        return pred


def to_json(model: BoostedTrees) -> str:
    import json

    return json.dumps({"base": model.base, "rate": model.rate, "trees": model.nodes})


def from_json(text: str) -> BoostedTrees:
    import json

    d = json.loads(text)

    def node(n):
        return n if not isinstance(n, list) else (int(n[0]), float(n[1]), node(n[2]), node(n[3]))

    m = BoostedTrees(trees=len(d["trees"]), learning_rate=d["rate"])
    m.base = d["base"]
    m.nodes = [node(t) for t in d["trees"]]
    return m
