"""Principal components and whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Entries are first rounded down to multiples of 1/``scale``, so that counts and
sums are whole numbers and exact. The model is fitted on each distinct rounded
vector once. With X as the centred vectors, one below the other, the method
builds orthonormal u and v step by step so that X v = u B with B bidiagonal.
Only v and B, which have the size of one vector, stay on Spark's driver. A column u
has a value for every row of X; it is kept as the weights w with u = X w, and
every task works it out for its own rows. Both products of a step, X v and
its product with X transposed, share one scan of the rows.

All new columns are made orthogonal to all earlier ones. The steps end when
the wanted components are settled and the variance not yet seen is too small to
hold a larger one, or when every dimension is used. The singular values of B are
the deviations along the components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonelytics.llm.shared import stored

#: Rows of X that a task holds at once.
BLOCK = 4096
#: Relative size below which a length counts as zero, and error at which a component is settled.
NOTHING = 1e-13


@dataclass
class Whitening:
    """A fitted model: ``axes`` has one unit vector a column, by falling ``deviations``.

    ``n`` vectors with sums ``total`` were fitted. ``explained`` holds each
    component's share of the whole variance.
    """

    n: int
    total: np.ndarray
    axes: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    scale: int

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.total / self.n) @ self.axes / self.deviations


def _whole(vector: Column, scale: int) -> Column:
    """Entries as whole multiples of 1/scale; null where an entry is null, NaN or infinite."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(blocks: DataFrame, size: int, kind: str, measure) -> np.ndarray:
    """The sum over all rows of ``measure``, which turns a matrix of rows into a few numbers."""

    def add(batches):
        total = None
        for batch in batches:
            for block in batch.column(0):
                found = measure(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    parts = blocks.select("rows").mapInArrow(add, f"at long, value {kind}")
    found = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")
    return found["value"].to_numpy()


def _blocks(distinct: DataFrame, size: int) -> DataFrame:
    """Rows of whole numbers, many to a row of the table, as little-endian 64-bit integers."""

    def join(batches):
        for batch in batches:
            x = _matrix(batch.column(0), size)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i:i + BLOCK].astype("<i8").tobytes() for i in range(0, len(x), BLOCK)], pa.binary())], ["rows"])

    return distinct.select("x").mapInArrow(join, "rows binary")


class _Bidiagonal:
    """The growing factorisation X V = U B, with U = X W."""

    def __init__(self, blocks: DataFrame, size: int, mean: np.ndarray):
        self.blocks, self.size, self.mean = blocks, size, mean
        self.v, self.w, self.back = (np.zeros((size, 0)) for _ in range(3))  # back: X transposed times U
        self.alpha, self.beta = [], []
        self.random = np.random.default_rng(size)

    def _products(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """For p = X v: X transposed times p, U transposed times p, and p's squared length, in one scan."""
        mean, w = self.mean, self.w

        def measure(rows):
            x = rows - mean
            p = x @ v
            return np.concatenate([p @ x, p @ (x @ w), [p @ p]])

        found = _summed(self.blocks, self.size, "double", measure)
        return found[:self.size], found[self.size:-1], found[-1]

    def _orthogonal(self, v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - self.v @ (self.v.T @ v)
        return v

    def step(self, v: np.ndarray, longest: float) -> np.ndarray:
        """Add ``v`` and its u; return what is left of X transposed times u, orthogonal to every v."""
        w = v
        while True:
            back, along, squared = self._products(w)
            w, back = w - self.w @ along, back - self.back @ along
            rest = squared - along @ along
            if rest > 0.01 * squared or squared <= (NOTHING * longest) ** 2:
                break  # else too many digits were lost: take the product of what is left
        alpha = np.sqrt(rest) if squared > (NOTHING * longest) ** 2 else 0.0
        scale = 1 / alpha if alpha else 0.0
        self.v = np.column_stack([self.v, v])
        self.w, self.back = np.column_stack([self.w, w * scale]), np.column_stack([self.back, back * scale])
        self.alpha.append(alpha)
        return self._orthogonal(self.back[:, -1])

    def fresh(self) -> np.ndarray:
        """A random direction orthogonal to all before."""
        v = self._orthogonal(self.random.normal(size=self.size))
        return v / np.linalg.norm(v)

    def run(self, wanted: int, variance: float) -> tuple[np.ndarray, np.ndarray]:
        """(axes, singular values), at most ``wanted``; ``variance`` is the squared length of all X."""
        v, longest = self.fresh(), np.sqrt(variance)
        while True:
            rest = self.step(v, longest)
            k = len(self.alpha)
            left, values, right = np.linalg.svd(np.diag(self.alpha) + np.diag(self.beta, 1))
            if k == self.size:
                break
            length = np.linalg.norm(rest)
            unseen = variance - values @ values
            if k >= wanted and length * np.abs(left[-1, :wanted]).max() <= NOTHING * longest and (
                    unseen <= values[wanted - 1] ** 2):
                break
            again = length <= NOTHING * longest
            self.beta.append(0.0 if again else length)
            v = self.fresh() if again else rest / length
        kept = values[:wanted] > 1e-10 * longest
        return self.v @ right[:wanted][kept].T, values[:wanted][kept]


def _fit_list(vectors: DataFrame, vector: str, scale: int) -> tuple[DataFrame, int]:
    """(x, distinct and stored; its size). Of several sizes the most frequent one counts, then the largest."""
    distinct = stored(vectors.select(_whole(F.col(vector), scale).alias("x")).where(F.size("x") > 0).distinct(), "whole-vectors")
    size = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return distinct.where(F.size("x") == (size["size"] if size else 0)), size["size"] if size else 0


def fit(vectors: DataFrame, vector: str = "embedding", components: int = 4, scale: int = 256) -> tuple[Whitening | None, float]:
    """The model and the largest error of its whitened covariance against the identity.

    Null vectors, empty ones and those with null, NaN or infinite entries are
    left out, as are vectors of another size than most. There are fewer
    components where the distinct vectors span fewer dimensions, and no model
    without two distinct vectors.
    """
    distinct, size = _fit_list(vectors, vector, scale)
    if not size:
        return None, 0.0
    blocks = stored(_blocks(distinct, size), "vector-blocks")
    sums = _summed(blocks, size, "long", lambda x: np.append(x.sum(axis=0), len(x)))
    n, total = int(sums[-1]), sums[:-1]
    mean = total / n
    variance = _summed(blocks, size, "double", lambda x: np.array([np.square(x - mean).sum()]))[0]
    if not variance:
        return None, 0.0
    axes, values = _Bidiagonal(blocks, size, mean).run(min(components, size), variance)
    model = Whitening(n, total, axes, values / np.sqrt(n), values**2 / variance, scale)

    def products(x: np.ndarray) -> np.ndarray:
        white = model.project(x)
        return (white.T @ white).ravel()

    covariance = _summed(blocks, size, "double", products).reshape(len(values), -1) / n
    return model, float(np.abs(covariance - np.eye(len(values))).max())


def whiten(vectors: DataFrame, model: Whitening | None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(``key``, deviation, whitened) for every vector that the model can place, repeated ones included.

    ``whitened`` has one value for each component. ``deviation`` is the exact
    squared distance from the mean in units of 1/(n scale); one beyond 64 bits
    is an error.
    """
    schema = T.StructType([T.StructField(key, vectors.schema[key].dataType), T.StructField("deviation", T.LongType()),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = len(model.total)

    def place(batches):
        for batch in batches:
            x = _matrix(batch.column(1), size)
            if (np.square(model.n * x.astype(float) - model.total).sum(axis=1) >= 2.0**63).any():
                raise OverflowError("a squared distance does not fit 64 bits")
            away, white = model.n * x - model.total, model.project(x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32()), white.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.square(away).sum(axis=1)), lists], schema.names)

    return vectors.select(key, _whole(F.col(vector), model.scale).alias("_x")).where(F.size("_x") == size).mapInArrow(place, schema)
