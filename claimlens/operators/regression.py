"""Ordinary least squares over a distributed table via the normal equations.

One aggregate computes ``X'X`` and ``X'y`` (one partial sum per term, so the
pass is a map-side combine); only the resulting small matrix, whose size is
set by the number of features, reaches the driver to be solved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normal_equations(df: DataFrame, features: Sequence[Column], target: Column) -> tuple[np.ndarray, np.ndarray, int]:
    """``(X'X, X'y, n)`` with an intercept column prepended to ``features``."""
    xs = [F.lit(1.0)] + [f.cast("double") for f in features]
    y = target.cast("double")
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(xs[i] * y).alias(f"xy_{i}"))
    row = df.agg(*aggs).first()
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    return xtx, xty, int(row["n"])


def least_squares(xtx: np.ndarray, xty: np.ndarray, rtol: float = 1e-10) -> list[float | None]:
    """Coefficients minimizing squared error; ``None`` for those the data cannot identify.

    A coefficient is identifiable when its unit vector is orthogonal to the
    null space of ``X'X``; those take the (unique) minimum-norm solution's value.
    """
    vals, vecs = np.linalg.eigh(xtx)
    scale = max(float(np.max(np.abs(vals))), 1.0)
    null = vecs[:, np.abs(vals) <= rtol * scale]
    beta = np.linalg.pinv(xtx, rcond=rtol, hermitian=True) @ xty
    out: list[float | None] = []
    for j in range(len(beta)):
        free = null.shape[1] > 0 and np.max(np.abs(null[j, :])) > 1e-8
        out.append(None if free else float(beta[j]))
    return out
