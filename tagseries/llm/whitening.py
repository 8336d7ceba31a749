"""Whitened embeddings: principal components of unit variance.

The leading components come from subspace iteration. Each pass over the vectors
multiplies a block of directions by their covariance, as XᵀXQ of the centred
vectors. A Chebyshev polynomial of such passes damps the directions outside of the
block. A QR factorisation and a Rayleigh-Ritz step then part the components, until
their residuals certify them. Only sums of the size of the block reach the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagseries.llm.tables import written

# Vectors become whole numbers of STEPS to a unit, so that their sums are exact.
STEPS = 256
LARGEST = 2.0**52
# Directions in a block, passes of each polynomial, and turns before a block is doubled.
COMPONENTS, BLOCK, DEGREE, TURNS = 4, 32, 8, 8
# Residual at which components are certified, as a share of the largest variance.
# Rounding can keep it higher, but not above ROUNDING.
RESIDUAL, ROUNDING = 1e-14, 1e-12


@dataclass(frozen=True)
class Components:
    """``n`` different vectors with ``sums`` for each dimension; unit ``axes``
    (columns) by falling ``variances``, the ``total`` variance, and
    ``identity_error``, how far the whitened vectors' covariance is off."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as packed 64-bit whole numbers."""
    for batch in batches:
        vectors = batch["vector"]
        offsets = vectors.offsets.to_numpy().astype(np.int64)
        inner = vectors.values.cast(pa.float64())
        with np.errstate(invalid="ignore", over="ignore"):
            x = np.floor(inner.fill_null(np.nan).to_numpy(zero_copy_only=False) * STEPS)
            wrong = np.concatenate([[0], np.cumsum(~(np.abs(x) < LARGEST))])
            x = np.where(np.abs(x) < LARGEST, x, 0).astype(np.int64)
        usable = (np.diff(wrong[offsets]) == 0) & (np.diff(offsets) > 0) & vectors.is_valid().to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(usable)
        packed = pa.array([x[offsets[i] : offsets[i + 1]].tobytes() for i in rows], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows)), packed], ["id", "x"])


def _matrices(batches: Iterator[pa.RecordBatch], dims: int, rows: int = 4096) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of each batch with their vectors as a matrix of whole numbers."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            piece = batch.slice(start, rows)
            packed = piece["x"].cast(pa.large_binary())
            _, offsets, data = packed.buffers()
            first = np.frombuffer(offsets, np.int64)[packed.offset]
            yield piece, np.frombuffer(data, np.int64, piece.num_rows * dims, first).reshape(-1, dims)


def _summed(vectors: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all vectors of ``part``, which maps a matrix of vectors to an
    array. Each task adds up its own, so few numbers are shuffled."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(x) for _, x in _matrices(batches, dims))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    found = vectors.select("x").mapInArrow(sums, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sorted(found.collect())])


def _filtered(q: np.ndarray, vq: np.ndarray, values: np.ndarray, times_covariance: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``q``. It stays small from
    zero to the least of ``values``, the block's variances, and grows fast above."""
    middle = values[-1] / 2
    if middle <= RESIDUAL * values[0]:
        return vq  # the block holds all directions in which the vectors differ
    first = scale = middle / (values[0] - middle)
    before, now = q, (vq - middle * q) * (scale / middle)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times_covariance(now) - middle * now) * (2 * following / middle) - scale * following * before
        scale = following
    return now


def fit_components(vectors: DataFrame, dims: int, k: int = COMPONENTS) -> Components:
    """The leading ``k`` components of packed ``vectors`` (column ``x``, all of
    ``dims`` numbers). Those without variance are given the variance 0.

    A block that converges slowly is doubled; once it is as wide as the vectors,
    the result is exact."""
    n = vectors.count()
    sums = _summed(vectors, dims, lambda x: x.sum(axis=0), "long")
    mean = sums / n
    total = float(_summed(vectors, dims, lambda x: ((x - mean) ** 2).sum(axis=0)).sum()) / n

    def times_covariance(q: np.ndarray) -> np.ndarray:
        return _summed(vectors, dims, lambda x: (x - mean).T @ ((x - mean) @ q)).reshape(q.shape) / n

    rng = np.random.default_rng(0)
    q = np.linalg.qr(rng.standard_normal((dims, min(dims, max(BLOCK, 2 * k)))))[0]
    least, stalled = np.inf, 0
    for turn in itertools.count(1):
        vq = times_covariance(q)
        values, mix = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        values, q, vq = values[::-1], q @ mix[:, ::-1], vq @ mix[:, ::-1]
        residual = np.linalg.norm(vq[:, :k] - q[:, :k] * values[:k], axis=0).max()
        if residual < least:
            least, stalled, best = residual, 0, (values[:k], q[:, :k], vq[:, :k])
        elif least <= ROUNDING * values[0]:
            stalled += 1
        if q.shape[1] == dims or least <= RESIDUAL * values[0] or stalled == 2:
            break
        q = _filtered(q, vq, values, times_covariance)
        if turn % TURNS == 0:
            q = np.hstack([q / np.linalg.norm(q, axis=0).clip(1e-300), rng.standard_normal((dims, min(dims - q.shape[1], q.shape[1])))])
        q = np.linalg.qr(q)[0]
    values, axes, vq = best
    values = np.where(values > ROUNDING * total, values, 0)
    some = values > 0
    scales = np.sqrt(values[some])
    covariance = (axes[:, some].T @ vq[:, some]) / np.outer(scales, scales)
    error = float(np.abs(covariance - np.eye(len(scales))).max(initial=0))
    return Components(n, sums, axes, values, total, error)


def whiten_vectors(docs: DataFrame, k: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component, up to ``k`` (or as many as the
    vectors have dimensions).

    Columns: ``id_col``, ``component`` (from 1, by falling variance), ``n``
    (different vectors), ``deviation`` (n² times the squared distance from their
    mean, exact, NULL beyond a long), ``whitened`` (the vector's coordinate in units
    of its standard deviation), ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the whitened vectors' covariance is
    from the identity).

    Repeated vectors count once in the fit, and every row is whitened. Left out are
    NULL and empty vectors, those with NULL, non-finite or huge entries (2⁴⁴ and
    more), and those of another length than most. Where all vectors are alike,
    ``whitened`` is NULL. An empty table gives no rows. Ids may be NULL or
    repeated; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    packed = written(rows.mapInArrow(_whole_numbers, f"id {id_type}, x binary"), "packed-vectors")
    out = f"{id_col} {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = packed.groupBy(F.length("x").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    if lengths is None:
        return spark.createDataFrame([], out)
    dims = lengths["bytes"] // 8
    packed = packed.where(F.length("x") == lengths["bytes"])
    fit = fit_components(written(packed.select("x").distinct(), "different-vectors"), dims, k)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.variances)
        mean = fit.sums / fit.n
        with np.errstate(divide="ignore"):
            axes = fit.axes / np.sqrt(fit.variances)
        for piece, x in _matrices(batches, dims):
            each = np.repeat(np.arange(len(x)), k)
            exact = ((fit.n * x - fit.sums) ** 2).sum(axis=1)
            rough = ((fit.n * x.astype(float) - fit.sums) ** 2).sum(axis=1)
            values = np.where(fit.variances > 0, (x - mean) @ np.where(fit.variances > 0, axes, 0), np.nan).ravel()
            columns = [
                piece["id"].take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), fit.n)),
                pa.array(exact[each], mask=(rough >= 2.0**62.999)[each]),
                pa.array(values, mask=np.isnan(values)),
                pa.array(np.tile(fit.variances / fit.total if fit.total else np.zeros(k), len(x))),
                pa.array(np.full(len(each), fit.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return packed.mapInArrow(whitened, out)
