"""Document quality from a line-labelling conditional random field.

A linear-chain conditional random field labels every line of a text good or
bad. A line's own score comes from the make-up of its characters and of the
lines before and after it; one transition weight ties the labels of adjoining
lines. Forward-backward messages give each line's probability of being good,
and the length-weighted mean over the lines, calibrated once, is the document's
quality between 0 and 1.

Training collects at most ``sample_rows`` labelled documents to the driver (the
model has a few hundred weights, so more rows change little); scoring is a
map-only pass over whole texts. A null text counts as an empty one: a single
empty line.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_CHARS = 2_000_000
SLICE_LINES = 50_000

# Character classes of UTF-8 bytes: line break, white space, lower case, upper case,
# digit, punctuation of prose, other ASCII signs, bytes of non-ASCII letters.
N_CLASSES = 8
CLASS = np.full(256, 6, np.uint8)
CLASS[10] = 0
CLASS[[9, 11, 12, 13, 32]] = 1
CLASS[ord("a"):ord("z") + 1] = 2
CLASS[ord("A"):ord("Z") + 1] = 3
CLASS[ord("0"):ord("9") + 1] = 4
CLASS[list(b".,;:'\"?-()")] = 5
CLASS[128:] = 7
N_FEATURES = N_CLASSES * N_CLASSES + 3


class QualityModel(NamedTuple):
    """Weights for (previous, own, next) line features, bias, transition weight, calibration."""

    weights: np.ndarray
    bias: float
    tie: float
    slope: float
    intercept: float


class Lines(NamedTuple):
    """Lines of several texts; text i owns lines first[i] to first[i] + count[i]."""

    length: np.ndarray
    first: np.ndarray
    count: np.ndarray


def split_lines(texts: list[str]) -> tuple[bytes, Lines]:
    """The texts' bytes, each line with its line break, and where the lines belong."""
    data = "\n".join(texts).encode() + b"\n"
    width = np.diff(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), prepend=-1)
    count = np.array([t.count("\n") + 1 for t in texts])
    return data, Lines(width.astype(float), np.cumsum(count) - count, count)


def line_features(data: bytes) -> np.ndarray:
    """Shares of adjoining character-class pairs and of words repeated at once, log length, emptiness, for every line."""
    joined = np.frombuffer(data, np.uint8)
    kind = CLASS[joined]
    width = np.diff(np.flatnonzero(joined == 10), prepend=-1)
    n = len(width)
    before = np.concatenate(([np.uint8(0)], kind[:-1]))
    code = np.repeat(np.arange(n) * N_CLASSES**2, width) + before * np.int64(N_CLASSES) + kind
    pairs = np.bincount(code, minlength=n * N_CLASSES**2).reshape(n, -1)
    features = np.empty((n, N_FEATURES), np.float32)
    features[:, :-3] = pairs / width[:, None]
    words = (line.split() for line in data[:-1].split(b"\n"))
    features[:, -3] = [sum(map(eq, w, w[1:])) / len(w) if w else 0 for w in words]
    features[:, -2] = np.log1p(width) / 5
    features[:, -1] = width == 1
    return features


def _effects(data: bytes, lines: Lines, weights: np.ndarray) -> np.ndarray:
    """What each line adds to the score of the next line, its own and the line before, one row each.

    Features are made for ``SLICE_LINES`` lines at a time, so a text of line breaks needs no more memory than prose.
    """
    ends = np.concatenate(([0], np.cumsum(lines.length.astype(np.int64))))
    cuts = ends[[*range(0, len(ends) - 1, SLICE_LINES), -1]]
    return np.hstack([weights @ line_features(data[a:b]).T for a, b in zip(cuts, cuts[1:])])


def _line_scores(effects: np.ndarray, lines: Lines, bias: float) -> np.ndarray:
    """Each line's own log-odds of being good, from its features and its neighbours'."""
    before, own, after = effects
    score = own + bias
    inner = np.ones(len(score), bool)
    inner[lines.first] = False
    at = np.flatnonzero(inner)
    score[at] += before[at - 1]
    score[at - 1] += after[at]
    return score


def _pass_on(x: np.ndarray, tie: float) -> np.ndarray:
    """Message to the adjoining line: log-odds after one transition that favours equal labels."""
    return np.logaddexp(x + tie, 0) - np.logaddexp(x, tie)


def _messages(score: np.ndarray, lines: Lines, tie: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds, all texts in step, longest first."""
    order = np.argsort(-lines.count, kind="stable")
    first, count = lines.first[order], lines.count[order]
    forward, backward = score.copy(), np.zeros_like(score)
    steps = int(count[0]) if len(count) else 0
    alive = np.searchsorted(-count, -np.arange(steps), side="left")  # texts with more than t lines
    for t in range(1, steps):
        at = first[: alive[t]] + t
        forward[at] += _pass_on(forward[at - 1], tie)
    for t in range(steps - 1, 0, -1):
        at = first[: alive[t]] + t
        backward[at - 1] = _pass_on(score[at] + backward[at], tie)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def good_share(texts: list[str], model: QualityModel) -> np.ndarray:
    """Length-weighted mean of the lines' marginal probabilities of being good, per text."""
    data, lines = split_lines(texts)
    forward, backward = _messages(_line_scores(_effects(data, lines, model.weights), lines, model.bias), lines, model.tie)
    good = _sigmoid(forward + backward)
    return np.add.reduceat(good * lines.length, lines.first) / np.add.reduceat(lines.length, lines.first)


def _calibrated(share: np.ndarray, model: QualityModel) -> np.ndarray:
    p = np.clip(share, 1e-4, 1 - 1e-4)
    return _sigmoid(model.slope * np.log(p / (1 - p)) + model.intercept)


def _adam(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return x


def train(texts: list[str], good: np.ndarray, steps: int = 100, decay: float = 1e-4) -> QualityModel:
    """Fit the field by likelihood; a line's label in training is its document's."""
    data, lines = split_lines(texts)
    features = line_features(data)
    target = np.repeat(good.astype(float), lines.count)
    n, k = len(target), N_FEATURES
    inner = np.ones(n, bool)
    inner[lines.first] = False
    later = np.flatnonzero(inner)

    def gradient(x: np.ndarray) -> np.ndarray:
        weights, bias, tie = x[:-2].reshape(3, k), x[-2], x[-1]
        score = _line_scores(np.stack([features @ w for w in weights]), lines, bias)
        forward, backward = _messages(score, lines, tie)
        off = _sigmoid(forward + backward) - target
        a, b = forward[later - 1], score[later] + backward[later]
        equal = np.logaddexp(a + b + tie, tie)
        same = np.exp(equal - np.logaddexp(equal, np.logaddexp(a, b)))
        before, after = np.zeros(n), np.zeros(n)
        before[later - 1], after[later] = off[later], off[later - 1]
        grad = np.stack([features.T @ before, features.T @ off, features.T @ after])
        return np.concatenate([grad.ravel(), [off.sum(), (same - 1).sum()]]) / n + decay * x

    x = _adam(gradient, np.zeros(3 * k + 2), steps, 0.1)
    model = QualityModel(x[:-2].reshape(3, k).astype(np.float32), float(x[-2]), float(x[-1]), 1.0, 0.0)
    p = np.clip(good_share(texts, model), 1e-4, 1 - 1e-4)
    odds = np.log(p / (1 - p))

    def calibration(y: np.ndarray) -> np.ndarray:
        off = _sigmoid(y[0] * odds + y[1]) - good
        return np.array([off @ odds, off.sum()]) / len(good) + 1e-3 * (y - [1, 0])

    slope, intercept = _adam(calibration, np.array([1.0, 0.0]), 300, 0.05)
    return model._replace(slope=float(slope), intercept=float(intercept))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
        text: str = "text", sample_rows: int = 4000) -> QualityModel:
    """Train on up to ``sample_rows`` labelled documents, drawn by a hash of their key.

    ``labels`` holds ``key`` and ``label`` (1 good, 0 bad); null labels and keys
    are left out; rows that share a key count as one. Without any labelled
    document every text scores 0.5.
    """
    chosen = (
        labels.select(F.col(key), F.col(label).cast("int").alias("_label")).dropna()
        .orderBy(F.xxhash64(key), key, "_label").limit(sample_rows)
    )
    rows = (
        docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text"))
        .join(F.broadcast(chosen), key).groupBy(key, "_label").agg(F.min("_text").alias("_text")).toPandas()
        .sort_values([key, "_label"])
    )
    if rows.empty:
        return QualityModel(np.zeros((3, N_FEATURES), np.float32), 0.0, 0.0, 1.0, 0.0)
    return train(rows["_text"].tolist(), rows["_label"].to_numpy())


def in_slices(texts: list[str], limit: int = SLICE_CHARS):
    """Consecutive runs of texts of about ``limit`` characters, so work arrays stay small."""
    part, size = [], 0
    for t in texts:
        if part and size + len(t) > limit:
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t)
    if part:
        yield part


def score(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "quality_score") -> DataFrame:
    """``docs`` with the probability of being a good document in column ``into`` (replaced if there)."""

    @F.pandas_udf("double")
    def quality(column: pd.Series) -> pd.Series:
        texts = column.fillna("").tolist()
        found = [_calibrated(good_share(part, model), model) for part in in_slices(texts)]
        return pd.Series(np.concatenate(found) if found else [], dtype=float)

    return docs.withColumn(into, quality(F.col(text)))
