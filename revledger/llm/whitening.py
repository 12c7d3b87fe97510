"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Sums and products over all vectors are formed in the tasks and added up by
Spark, so the session only receives matrices as wide as a vector. There the
covariance is decomposed in mixed precision: single-precision eigenvectors are
corrected in double precision by the iterations of Ogita and Aishima, which
consist of matrix products and double the number of right digits each time. They
cannot part eigenvalues that lie closer together than the error of the start.
The vectors of such a cluster span the right space, though, so the matrix is
reduced to that space, shifted by the cluster's mean and decomposed anew: in this
smaller and finer problem the eigenvalues lie apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegralType, StructField, StructType

EPSILON = float(np.finfo(np.float64).eps)


def _corrected(a: np.ndarray, x: np.ndarray, solved: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One iteration: eigenvalues, better eigenvectors, the error bound of the given ones, and the correction's size.

    ``solved`` marks the pairs of vectors that a solution of their own has parted.
    """
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ (a @ x)
    s = (s + s.T) / 2
    values = np.diag(s) / (1 - np.diag(r))
    bound = 2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r))
    gaps = values - values[:, None]
    # Vectors of eigenvalues closer than the error only become orthogonal.
    near = solved | (np.abs(gaps) <= bound)
    e = np.where(near, r / 2, (s + values * r) / np.where(near, 1, gaps))
    return values, x + x @ e, bound, float(np.abs(e).max())


def _clusters(values: np.ndarray, bound: float) -> list[np.ndarray]:
    """Places of eigenvalues whose neighbours lie within ``bound``, two or more to a cluster."""
    order = np.argsort(values)
    return [c for c in np.split(order, np.flatnonzero(np.diff(values[order]) > bound) + 1) if len(c) > 1]


def eigenvectors(a: np.ndarray, noise: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns.

    Entries up to ``noise`` are rounding errors: below it any basis will do.
    """
    a = (a + a.T) / 2
    scale = float(np.abs(a).max(initial=0))
    if scale <= noise or len(a) < 2:
        return np.diag(a).copy(), np.eye(len(a))
    noise = max(noise, len(a) * EPSILON * scale)
    _, start = np.linalg.eigh((a / scale).astype(np.float32))
    x = start.astype(np.float64)

    solved = np.zeros(a.shape, bool)

    def refined(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        for _ in range(6):
            values, x, bound, change = _corrected(a, x, solved)
            if change < 16 * EPSILON:
                break
        return values, x, bound

    values, x, bound = refined(x)
    clusters = _clusters(values, bound) if bound > 4 * noise else []
    for places in clusters:
        inside, _ = np.linalg.qr(x[:, places])
        shift = values[places].mean()
        _, turn = eigenvectors(inside.T @ (a @ inside - shift * inside), noise)
        x[:, places] = inside @ turn
        solved[np.ix_(places, places)] = True
    if clusters:
        values, x, _ = refined(x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


@dataclass
class Whitening:
    """Mean and leading components of a set of vectors."""

    n: int
    sums: list[int] | list[float]
    mean: np.ndarray
    components: np.ndarray
    """Unit eigenvectors as columns."""
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0
    """How far the covariance of the whitened vectors is from the identity, at most."""

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.components / np.sqrt(self.variances)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of vectors of the numbers that ``of`` gives for a block."""

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch.column(0))).reshape(-1)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    parts = vectors.mapInArrow(partial_sums, f"part array<{kind}>")
    sums = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total")).toArrow()
    return sums.sort_by("pos").column("total").to_numpy()


def _covariance(vectors: DataFrame, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def products(x: np.ndarray) -> np.ndarray:
        c = centred(x)
        return c.T @ c

    total = _summed(vectors, products, "double") / n
    return total.reshape(round(len(total) ** 0.5), -1)


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has entries, all of them neither null nor infinite nor NaN."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def fit_whitening(vectors: DataFrame, column: str = "embedding", most: int = 8) -> dict[int, Whitening]:
    """The whitening of the usable vectors, by their number of entries (one, as a rule).

    At most ``most`` components are kept. Directions in which the vectors do not
    vary give none, so equal vectors, or a single one, have no component.
    Repeated rows count each time. The sums of whole numbers are exact.
    """
    rows = usable(vectors, column).select(column)
    counts = {r["width"]: r["count"] for r in rows.groupBy(F.size(column).alias("width")).count().collect()}
    element = vectors.schema[column].dataType
    whole = isinstance(element, ArrayType) and isinstance(element.elementType, IntegralType)
    return {width: _fitted(rows.where(F.size(column) == width), n, whole, most) for width, n in sorted(counts.items())}


def _fitted(rows: DataFrame, n: int, whole: bool, most: int) -> Whitening:
    number = np.int64 if whole else np.float64
    sums = _summed(rows, lambda x: x.sum(0, dtype=number), "bigint" if whole else "double").tolist()
    mean = np.array([s / n for s in sums])
    covariance = _covariance(rows, n, lambda x: x - mean)
    values, components = eigenvectors(covariance)
    varying = values > 4 * len(values) * EPSILON * max(values[0], np.square(mean).max() * EPSILON)
    values, components = values[varying][:most], components[:, varying][:, :most]
    # The same sign in every run.
    strongest = np.abs(components).argmax(0)
    components = components * np.sign(components[strongest, np.arange(len(values))])
    model = Whitening(n, sums, mean, components, values, float(np.trace(covariance)))
    if len(values):
        model.identity_error = float(np.abs(_covariance(rows, n, model.apply) - np.eye(len(values))).max())
    return model


def whitened(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``id_column, column, whitened`` of the usable vectors that have as many entries as the model's."""
    rows = usable(vectors, column).where(F.size(column) == len(model.mean)).select(id_column, column)

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = model.apply(_matrix(batch.column(1))) if batch.num_rows else np.zeros((0, 1))
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * out.shape[1]
            values = pa.ListArray.from_arrays(ends, pa.array(out.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [id_column, column, "whitened"])

    out = StructField("whitened", ArrayType(DoubleType()))
    return rows.mapInArrow(applied, StructType([*rows.schema.fields, out]))
