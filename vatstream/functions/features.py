"""Model features as column expressions.

All of these are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vatstream.schemas import MODEL_INPUT_COLUMNS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a non-null, non-NaN, finite double; never null."""
    x = _col(c).cast("double")
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.coalesce(finite, F.lit(False))


def select_features(columns: Sequence[str] = MODEL_INPUT_COLUMNS) -> Column:
    """Pack the model inputs into one array in the given order; nulls stay null elements."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def valid_features(columns: Sequence[str] = MODEL_INPUT_COLUMNS) -> Column:
    """True when every input is a finite number; false (never null) otherwise."""
    cond = is_finite(columns[0])
    for c in columns[1:]:
        cond = cond & is_finite(c)
    return cond


def arrange_features(columns: Sequence[str] = MODEL_INPUT_COLUMNS) -> Column:
    """The process network's input from (Fs, Fw, S, T, DO2, V, pH).

    The feed rate is multiplied by the substrate concentration, substrate itself is
    removed, and temperature is appended once more at the end:
    [Fs*S, Fw, T, DO2, V, pH, T].
    """
    fs, fw, s, t, do2, v, ph = [F.col(c).cast("double") for c in columns]
    return F.array(fs * s, fw, t, do2, v, ph, t)


def scale_array(values: Column, offsets: Sequence[float], scales: Sequence[float]) -> Column:
    """Element-wise (x - offset) / scale with fixed parameters; null and NaN propagate."""
    offs = F.array(*[F.lit(float(o)) for o in offsets])
    scs = F.array(*[F.lit(float(s)) for s in scales])
    shifted = F.zip_with(values, offs, lambda x, o: x - o)
    return F.zip_with(shifted, scs, lambda x, s: x / s)


def slice_band(channels: Column, start_index: int, length: int) -> Column:
    """Elements [start_index, start_index + length) of an array (0-based start)."""
    return F.slice(channels, start_index + 1, length)
