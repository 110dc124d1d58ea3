"""Whiten vectors: rotate them onto their principal components and scale each to variance 1.

Tasks add up sums and products of the centred vectors, a number per pair of dimensions.
The covariance is split into components by :mod:`brickyard.llm.polar`, and the resulting
matrix, whose size depends on the dimensions alone, is broadcast to all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from brickyard.llm.polar import symmetric_components
from brickyard.llm.vectors import is_complete, matrix, usual_length
from brickyard.session import checkpoint_root


@dataclass
class Whitening:
    """What :func:`fit_whitening` found; components come by falling variance."""

    n: int                    # different vectors
    sums: list                # per dimension, exact for whole numbers
    base: np.ndarray          # whole numbers near the means
    rest: np.ndarray          # means less ``base``
    variance: np.ndarray      # per component
    total_variance: float     # of all dimensions
    turn: np.ndarray          # dimensions x components: whitened = centred @ turn
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less their means; large whole numbers lose nothing."""
        return (rows - self.base.astype(rows.dtype)).astype(np.float64) - self.rest


def _totals(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> np.ndarray:
    """Sum the table ``of(rows)`` over all rows; every task adds up its own, then lines are added by number."""
    def lines(line: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(total) + 1, dtype=np.int32) * total.shape[1]), pa.array(total.ravel()))
        return pa.RecordBatch.from_arrays([pa.array(line.astype(np.int32)), values], names=["line", "total"])

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = np.atleast_2d(of(matrix(batch["embedding"])))
                total = part if total is None else total + part
        if total is not None:
            yield lines(np.arange(len(total)), total)

    def by_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, values in zip(batch["line"].to_pylist(), matrix(batch["total"]) if batch.num_rows else ()):
                totals[line] = totals[line] + values if line in totals else values
        if totals:
            yield lines(np.array(list(totals)), np.stack(list(totals.values())))

    schema = f"line int, total array<{'long' if whole else 'double'}>"
    summed = vectors.mapInArrow(in_task, schema).repartition("line").mapInArrow(by_line, schema).toArrow()
    return matrix(summed["total"])[np.argsort(summed["line"].to_numpy())]


def _covariance(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    def products(rows: np.ndarray) -> np.ndarray:
        rows = centred(rows)
        return rows.T @ rows
    return _totals(vectors, products) / n


def fit_whitening(vectors: DataFrame, most: int | None = None) -> Whitening:
    """Fit on ``embedding``, an array of whole or floating-point numbers; ``most`` bounds the components.

    Every different vector counts once, however many rows hold it. Vectors that are null
    or hold a null or non-finite component are passed over, as are those of another length
    than most have. Directions without variance are no components. ``identity_error`` is
    measured on the whitened vectors: the largest entry by which their covariance differs
    from the identity.
    """
    checkpoint_root(vectors.sparkSession)
    different = vectors.select("embedding").where(is_complete(F.col("embedding"))).distinct().checkpoint()
    dims, n = usual_length(different)
    if not n:
        return Whitening(0, [], np.empty(0), np.empty(0), np.empty(0), 0.0, np.empty((0, 0)))
    different = different.where(F.size("embedding") == dims)
    whole = isinstance(vectors.schema["embedding"].dataType.elementType, T.IntegralType)
    wide = np.int64 if whole else np.float64
    sums = _totals(different, lambda rows: rows.sum(axis=0, dtype=wide), whole)[0].tolist()
    base = np.array([round(s / n) for s in sums])
    rest = np.array([(s - n * int(b)) / n for s, b in zip(sums, base)])
    fitted = Whitening(n, sums, base, rest, np.empty(0), 0.0, np.empty((dims, 0)))
    covariance = _covariance(different, fitted.centred, n)
    variance, components = symmetric_components((covariance + covariance.T) / 2)
    real = (variance > 1e-12 * max(variance.max(), 0)) & (np.arange(dims) < (most or dims))
    fitted.variance, fitted.total_variance = variance[real], float(np.trace(covariance))
    fitted.turn = components[:, real] / np.sqrt(variance[real])
    if k := int(real.sum()):
        turned = lambda rows: fitted.centred(rows) @ fitted.turn
        mean = _totals(different, lambda rows: turned(rows).sum(axis=0))[0] / n
        after = _covariance(different, lambda rows: turned(rows) - mean, n)
        fitted.identity_error = float(np.abs(after - np.eye(k)).max())
    return fitted


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Add ``whitened``, one number per component; a column of that name is replaced.

    Null where the vector is null, holds a null or non-finite component or has another
    length than the fitted ones, and everywhere after a fit on nothing.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def turn(rows: pa.Array) -> pa.Array:
        model, good = shared.value, rows.is_valid().to_numpy(False)
        out = np.zeros((len(rows), model.turn.shape[1]))
        if good.any():
            # A product for each row: in one product of many rows, rounding depends on their number.
            centred = model.centred(matrix(rows.filter(pa.array(good))))
            out[good] = (centred[:, None, :] @ model.turn)[:, 0]
        at = np.arange(len(rows) + 1, dtype=np.int32) * out.shape[1]
        return pa.ListArray.from_arrays(pa.array(at), pa.array(out.ravel()), mask=pa.array(~good))

    fits = is_complete(F.col("embedding")) & (F.size("embedding") == len(fitted.base)) & F.lit(fitted.n > 0)
    return vectors.withColumn("whitened", turn(F.when(fits, F.col("embedding"))))
