"""Language of a text from a bidirectional gated recurrent network over its bytes.

The network reads a text's UTF-8 bytes in windows, once forwards and once
backwards, and gives every byte a probability for each language.  A text's
probabilities are the means over all its bytes.  Training is plain NumPy:
backpropagation through time over a bounded sample of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes that the network reads before its states start anew.
WINDOW = 128
HIDDEN = 8
#: Windows of each language that the network learns from, one from a text.
EXAMPLES = 1_500
#: Windows that are read side by side.
TOGETHER = 1_024
UNDETERMINED = "und"


class Reader(NamedTuple):
    """Weights of one reading direction: rows are update gates, reset gates and candidates."""

    bytes: np.ndarray  # 3 * HIDDEN x 256
    states: np.ndarray  # 3 * HIDDEN x HIDDEN
    labels: np.ndarray  # languages x HIDDEN


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def step(reader: Reader, column: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """Read one byte of every window: gates, candidate, what the reset gate scaled, and the new state."""
    h = len(state)
    given, kept = reader.bytes.take(column, axis=1), reader.states @ state
    gates = sigmoid(given[: 2 * h] + kept[: 2 * h])
    candidate = np.tanh(given[2 * h :] + gates[h:] * kept[2 * h :])
    return gates, candidate, kept[2 * h :], candidate + gates[:h] * (state - candidate)


def logits(reader: Reader, windows: np.ndarray) -> np.ndarray:
    """Evidence of one direction for each language at every position: positions x languages x windows.

    The same arithmetic as in ``step``, done in place: this runs over every byte of the corpus.
    """
    h = reader.states.shape[1]
    half = np.repeat(np.array([0.5, 1.0], np.float32), [2 * h, h])[:, None]
    given, kept = reader.bytes * half, reader.states * half
    state = np.zeros((h, windows.shape[1]), np.float32)
    out = np.empty((len(windows), len(reader.labels), windows.shape[1]), np.float32)
    for at, column in enumerate(windows.astype(np.intp)):
        read, held = given.take(column, axis=1, mode="clip"), kept @ state
        gates, candidate = read[: 2 * h], held[2 * h :]
        gates += held[: 2 * h]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate *= gates[h:]
        candidate += read[2 * h :]
        np.tanh(candidate, out=candidate)
        state -= candidate
        state *= gates[:h]
        state += candidate
        np.matmul(reader.labels, state, out=out[at])
    return out


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def position_labels(network: tuple[Reader, Reader], windows: np.ndarray) -> np.ndarray:
    """Probability of each language at every position of ``windows`` (positions x windows of bytes)."""
    forward, backward = network
    return softmax(logits(forward, windows) + logits(backward, windows[::-1])[::-1])


def gradient(reader: Reader, windows: np.ndarray, steps: list, wrong: np.ndarray) -> Reader:
    """Backpropagation through time for one direction, given the loss's slope at each position's evidence."""
    h = reader.states.shape[1]
    by_state, by_label = np.zeros_like(reader.states), np.zeros_like(reader.labels)
    by_input = np.empty((len(windows), 3 * h, windows.shape[1]), np.float32)
    slope = np.zeros((h, windows.shape[1]), np.float32)
    for at in range(len(windows) - 1, -1, -1):
        gates, candidate, scaled, state = steps[at]
        before = steps[at - 1][-1] if at else np.zeros_like(state)
        update, reset = gates[:h], gates[h:]
        by_label += wrong[at] @ state.T
        slope = slope + reader.labels.T @ wrong[at]
        inner = slope * (1 - update) * (1 - candidate**2)
        by_input[at, :h] = slope * (before - candidate) * update * (1 - update)
        by_input[at, h : 2 * h] = inner * scaled * reset * (1 - reset)
        by_input[at, 2 * h :] = inner
        through = np.concatenate((by_input[at, : 2 * h], inner * reset))
        by_state += through @ before.T
        slope = slope * update + reader.states.T @ through
    flat = by_input.transpose(1, 0, 2).reshape(3 * h, -1)
    by_byte = np.stack([np.bincount(windows.ravel(), row, 256) for row in flat])
    return Reader(by_byte.astype(np.float32), by_state, by_label)


def loss_gradient(network: tuple[Reader, Reader], windows: np.ndarray, lengths: np.ndarray, truth: np.ndarray):
    """Mean cross-entropy over all positions within the windows' lengths, and its gradient for both directions."""
    sides, steps = (windows, windows[::-1]), ([], [])
    evidence = []
    for reader, side, kept in zip(network, sides, steps):
        state = np.zeros((reader.states.shape[1], windows.shape[1]), np.float32)
        for column in side:
            kept.append(step(reader, column, state))
            state = kept[-1][-1]
        evidence.append(np.stack([reader.labels @ s[-1] for s in kept]))
    chances = softmax(evidence[0] + evidence[1][::-1])
    inside = (np.arange(len(windows))[:, None] < lengths).astype(np.float32)
    right = chances[:, truth, np.arange(len(truth))]
    loss = float(-(np.log(np.maximum(right, 1e-30)) * inside).sum() / inside.sum())
    chances[:, truth, np.arange(len(truth))] -= 1
    wrong = chances * (inside / inside.sum())[:, None]
    slopes = (wrong, wrong[::-1])
    return loss, tuple(gradient(r, side, kept, w) for r, side, kept, w in zip(network, sides, steps, slopes))


def untrained(languages: int, hidden: int, seed: int) -> tuple[Reader, Reader]:
    draw = np.random.default_rng(seed)
    shapes = ((3 * hidden, 256), (3 * hidden, hidden), (languages, hidden))
    return tuple(Reader(*((draw.standard_normal(s) * 0.3).astype(np.float32) for s in shapes)) for _ in range(2))


def trained(
    windows: np.ndarray, lengths: np.ndarray, truth: np.ndarray, hidden: int = HIDDEN, passes: int = 6, seed: int = 5
) -> tuple[Reader, Reader]:
    """Fit a network to labelled windows (positions x windows) with Adam; at least 200 steps are taken."""
    network = untrained(int(truth.max()) + 1, hidden, seed)
    weights = [w for reader in network for w in reader]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    draw, batch, taken = np.random.default_rng(seed), 128, 0
    planned = max(200, passes * -(-len(truth) // batch))
    while taken < planned:
        order = draw.permutation(len(truth))
        for start in range(0, len(order), batch):
            some, taken = order[start : start + batch], taken + 1
            _, slopes = loss_gradient(network, windows[:, some], lengths[some], truth[some])
            rate = 0.02 * max(0.05, 1 - taken / planned)
            for w, g, m, s in zip(weights, (g for reader in slopes for g in reader), means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**taken)) / (np.sqrt(s / (1 - 0.99**taken)) + 1e-6)
    return network


def cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut whole texts into windows: their bytes, padded with zeros, their lengths, and the text each belongs to."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // WINDOW)
    ends = np.cumsum(counts)
    data = np.zeros((int(ends[-1]) if len(ends) else 0, WINDOW), np.uint8)
    flat = data.reshape(-1)
    for text, first in zip(texts, (ends - counts) * WINDOW):
        flat[first : first + len(text)] = np.frombuffer(text, np.uint8)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(data)) - (ends - counts)[owner]
    return data, np.minimum(sizes[owner] - place * WINDOW, WINDOW), owner


def pooled(network: tuple[Reader, Reader], texts: list[bytes]) -> np.ndarray:
    """Mean probabilities over all bytes of each text: texts x languages; zero for empty texts."""
    data, lengths, owner = cut(texts)
    sums = np.zeros((len(texts), len(network[0].labels)))
    for start in range(0, len(data), TOGETHER):
        some = slice(start, start + TOGETHER)
        chances = position_labels(network, np.ascontiguousarray(data[some].T))
        inside = (np.arange(WINDOW)[:, None] < lengths[some]).astype(np.float32)
        np.add.at(sums, owner[some], np.einsum("pkw,pw->wk", chances, inside))
    return sums / np.maximum([len(t) for t in texts], 1)[:, None]


def sample(examples: DataFrame, text: str, lang: str, most: int) -> pd.DataFrame:
    """At most ``most`` different windows of each language, from places that the texts' hashes choose."""
    hashed = F.xxhash64(text)
    start = F.pmod(hashed, F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1).cast("int") + 1
    found = (
        examples.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
        .select(F.col(lang).alias("lang"), F.substring(F.col(text), start, F.lit(WINDOW)).alias("window"))
        .distinct()
    )
    even = Window.partitionBy("lang").orderBy(F.xxhash64("window"), "window")
    ranked = found.withColumn("n", F.row_number().over(even)).where(F.col("n") <= most)
    return ranked.select("lang", "window").toPandas().sort_values(["lang", "window"])


def languages(
    docs: DataFrame,
    examples: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    most: int = EXAMPLES,
) -> DataFrame:
    """Predict the language of every whole text, from its bytes alone.

    The network learns from ``text`` and ``lang`` of ``examples``: at most
    ``most`` windows of each language, all different, are fitted.  Returns one
    row per row of ``docs``: the id, ``lang_pred``, ``score`` (the mean
    probability of that language over the text's bytes) and ``shares`` (the
    same for all languages).  A text that is null, empty or has no letter is
    ``und`` with score 0 and null shares, and so is every text where nothing
    could be learned.  Ties go to the language that sorts first.
    """
    known = sample(examples, text, lang, most)
    names = sorted(known["lang"].unique())
    kind = "struct<lang_pred:string,score:double,shares:map<string,double>>"
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).alias("shares"))
    found = nothing.cast(kind)
    if names:
        data, lengths, owner = cut([t.encode()[:WINDOW] for t in known["window"]])
        truth = np.searchsorted(names, known["lang"])[owner]
        network = trained(np.ascontiguousarray(data.T), lengths, truth)

        @F.pandas_udf(kind)
        def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                chances = pooled(network, [(t or "").encode() for t in texts])
                best = chances.argmax(axis=1)
                yield pd.DataFrame(
                    {
                        "lang_pred": np.array(names, object)[best],
                        "score": np.minimum(chances.max(axis=1), 1.0),
                        "shares": [dict(zip(names, row)) for row in chances.tolist()],
                    }
                )

        lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
        found = F.when(lettered, read(F.col(text))).otherwise(found)
    return docs.select(F.col(id), found.alias("found")).select(id, "found.*")
