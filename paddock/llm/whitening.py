"""Whitening embeddings along their leading principal components.

The components come from Chebyshev-filtered subspace iteration.  A small block of
vectors is multiplied by the covariance in passes over all rows; between two
Rayleigh-Ritz steps a Chebyshev recurrence damps the part of the spectrum below the
block's smallest Ritz value.  It ends when the residuals certify the components.  Only
matrices of the embedding's width times the block's size reach the driver.

Vectors are taken in steps of 1/256, so that counts, sums and distances are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import materialize

#: Vectors in the block beyond the components asked for; more of them mean fewer passes.
SPARE = 20
#: Largest residual of a certified component, as a share of the largest eigenvalue.
TOLERANCE = 1e-12
#: One filter amplifies the first component by so much at most, lest rounding drown the others.
MOST_GAIN = 1e4
#: Components with a smaller share of the first one's variance are rounding errors.
LEAST_SHARE = 1e-12


def in_steps(vector: Column) -> Column:
    """A vector's entries as whole steps of 1/256, rounded down."""
    return F.transform(vector, lambda c: F.floor(F.lit(256.0) * c.cast("double")).cast("long"))


def _table(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(fit: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of `part`, which turns a table of rows into one of `width` rows."""
    n_columns = part(np.zeros((0, width), np.int64)).shape[1]
    names = [f"c{i}" for i in range(n_columns)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_table(b.column(0), width)) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), *map(pa.array, total.T)], ["at", *names])

    parts = fit.select("x").mapInArrow(partial, "at int, " + ", ".join(f"{c} {kind}" for c in names))
    sums = np.zeros((width, n_columns), object if kind == "long" else float)
    for row in parts.groupBy("at").agg(*[F.sum(c).alias(c) for c in names]).collect():
        sums[row["at"]] = [row[c] for c in names]
    return sums


def leading_components(times: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors as columns.

    `times` multiplies a block of columns by a positive semidefinite matrix.
    """
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, count + SPARE))))[0]
    while True:
        product = times(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)[:count]
        if residuals.max(initial=0) <= TOLERANCE * values[0]:
            return values[:count], block[:, :count]
        middle = max(values[-1], LEAST_SHARE * values[0]) / 2  # of the interval from 0 that is damped
        degree = max(1, min(10, int(math.acosh(MOST_GAIN) / math.acosh(max(values[0] / middle - 1, 1.01)))))
        before, block = block, product / middle - block
        for _ in range(degree - 1):
            before, block = block, 2 * (times(block) / middle - block) - before
        block = np.linalg.qr(block)[0]


def whiten(rows: DataFrame, column: str = "embedding", components: int = 4) -> DataFrame:
    """`rows` as struct `row`, with `n`, `deviation`, `whitened`, `explained` and `identity_error`.

    Rows are left out if their vector is null or has a null, NaN or infinite entry; a
    vector shorter than the longest one ends in zeros.  The covariance is that of the
    `n` distinct vectors, so copies do not weigh more.  `whitened` is the vector along
    each component in units of its standard deviation; `explained` is each component's share
    of all variance; `identity_error` is how far the covariance of `whitened` is from
    the identity.  `deviation` is the exact sum of `(n * x - sum of x) ** 2`, or null if
    it exceeds a long.  Fewer components come back if no more have any variance.
    """
    vector = F.col(f"row.`{column}`")
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    good = rows.select(F.struct("*").alias("row")).where(vector.isNotNull() & ~F.coalesce(broken, F.lit(False)))
    width = good.agg(F.max(F.size(vector))).first()[0] or 1
    good = good.withColumn("x", F.concat(in_steps(vector), F.array_repeat(F.lit(0).cast("long"), width - F.size(vector))))
    fit = materialize(good.select("x").distinct(), "distinct_vectors")
    n = fit.count()
    # High and low halves, for sums of any longs.
    halves = _summed(fit, width, lambda x: np.stack([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)], axis=1), "long")
    sums = [int(high) * (1 << 32) + int(low) for high, low in halves]
    mean = np.array([s / max(n, 1) for s in sums])

    def times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)
        return _summed(fit, width, part, "double") / n

    variance = float(_summed(fit, width, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None], "double").sum()) / max(n, 1)
    values, vectors = leading_components(times, width, min(components, width)) if variance else (np.zeros(0), np.zeros((width, 0)))
    kept = values > LEAST_SHARE * values.max(initial=0)
    values, vectors = values[kept], vectors[:, kept]
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ times(scaled) - np.eye(len(values))).max()) if len(values) else None
    total = np.array(sums, float)

    @F.pandas_udf("deviation long, whitened array<double>")
    def measured(xs: pd.Series) -> pd.DataFrame:
        x = np.stack(xs.to_numpy()) if len(xs) else np.zeros((0, width), np.int64)
        fits = ((n * x.astype(float) - total) ** 2).sum(axis=1) < 9.2e18
        exact = np.zeros(len(x), np.int64)
        exact[fits] = ((n * x[fits] - np.array([int(s) for s in sums] if fits.any() else 0, np.int64)) ** 2).sum(axis=1)
        # Summed row by row: a matrix product may round equal vectors differently by their place in the batch.
        along = np.array([((x - mean) * component).sum(axis=1) for component in scaled.T]).reshape(len(values), len(x))
        return pd.DataFrame({"deviation": pd.Series(exact, dtype="Int64").where(fits), "whitened": list(along.T)})

    found = good.select("row", measured("x").alias("m"))
    return found.select("row", F.lit(n).cast("long").alias("n"), "m.deviation", "m.whitened",
                        F.array(*[F.lit(float(v / variance)) for v in values]).cast("array<double>").alias("explained"), F.lit(error).cast("double").alias("identity_error"))
