"""Savitzky-Golay smoothing and derivative filters along fixed-length arrays.

A Savitzky-Golay filter fits a polynomial of a given order by least squares to a
window of points around each position and reports the fitted value or one of its
derivatives there (Savitzky and Golay, Analytical Chemistry 36, 1964). Near the
ends, where a centred window would run off the array, the polynomial fitted to
the first (or last) full window is evaluated at the position instead, so no
padding is needed. For a fixed length this is one linear map, an n x n matrix
built once on the driver from the window, order and derivative alone.

For window 17, cubic fit and second derivative, each output is
    out[i] = sum over k = -8..8 of y[c+k] * (6(k^2 - 24) + (i - c)(k^3 - 43k)) / 23256
with c = min(max(i, 8), n - 9), which is what `savgol_matrix(n, 17, 3, 2)` yields.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@lru_cache(maxsize=32)
def _savgol_matrix_cached(n: int, window: int, order: int, deriv: int, delta: float) -> bytes:
    return savgol_matrix_uncached(n, window, order, deriv, delta).tobytes()


def savgol_matrix_uncached(n: int, window: int, order: int, deriv: int, delta: float = 1.0) -> np.ndarray:
    if window % 2 != 1 or window < 1:
        raise ValueError("window must be a positive odd number")
    if order >= window:
        raise ValueError("order must be less than window")
    if n < window:
        raise ValueError("array length must be at least the window")
    half = window // 2
    offsets = np.arange(-half, half + 1, dtype=np.float64)
    # Least-squares fit of the window: coefficients = pinv(V) @ y, with V the
    # Vandermonde matrix of the window offsets.
    vander = np.vander(offsets, order + 1, increasing=True)
    fit = np.linalg.pinv(vander)  # (order+1) x window
    out = np.zeros((n, n), dtype=np.float64)
    for i in range(n):
        c = min(max(i, half), n - 1 - half)
        x = float(i - c)
        # d^deriv/dx^deriv of sum_p a_p x^p evaluated at x.
        basis = np.zeros(order + 1)
        for p in range(deriv, order + 1):
            basis[p] = math.perm(p, deriv) * x ** (p - deriv)
        out[i, c - half:c + half + 1] = basis @ fit / delta**deriv
    return out


def savgol_matrix(n: int, window: int = 17, order: int = 3, deriv: int = 2, delta: float = 1.0) -> np.ndarray:
    """The n x n matrix M with filtered = M @ y for the given filter parameters."""
    raw = _savgol_matrix_cached(n, window, order, deriv, float(delta))
    return np.frombuffer(raw, dtype=np.float64).reshape(n, n)


def to_matrix(batch) -> np.ndarray:
    """An Arrow-delivered batch (DataFrame of columns, or Series of arrays) as float64 rows."""
    if isinstance(batch, pd.DataFrame):
        return batch.to_numpy(dtype=np.float64, na_value=np.nan)
    if len(batch) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in batch])


def savgol_udf(n: int, window: int = 17, order: int = 3, deriv: int = 2):
    """A vectorised UDF: struct of n doubles -> filtered array<double>.

    Each Arrow batch becomes one (rows x n) matrix and one matrix product with the
    filter matrix, which every Python worker builds once from the parameters.
    Null inputs propagate as NaN into the positions whose window contains them.
    """
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def savgol(batch: pd.DataFrame) -> pd.Series:
        y = to_matrix(batch)
        if len(y) == 0:
            return pd.Series([], dtype=object)
        return pd.Series(list(y @ savgol_matrix(n, window, order, deriv).T))

    return savgol
