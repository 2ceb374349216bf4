"""Property tests: filter laws, decode round trips, and scores independent of batching."""

from __future__ import annotations

import json
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vatstream.functions.decode import decode_spectrum_value
from vatstream.functions.savgol import savgol_matrix
from vatstream.operators import scoring
from vatstream.plans import scoring as plans
from vatstream.schemas import BAND_COLUMNS, CHANNEL_KEYS
from vatstream.session import read_table

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=50, deadline=None)
@given(n=st.integers(min_value=17, max_value=300), a=finite, b=finite, c=finite, d=finite)
def test_second_derivative_exact_on_cubics(n, a, b, c, d):
    m = savgol_matrix(n, 17, 3, 2)
    i = np.arange(n, dtype=float)
    y = a + b * i + c * i**2 + d * i**3
    expected = 2 * c + 6 * d * i
    scale = max(1.0, abs(a), abs(b) * n, abs(c) * n**2, abs(d) * n**3)
    np.testing.assert_allclose(m @ y, expected, atol=1e-9 * scale)


@settings(max_examples=50, deadline=None)
@given(x=st.lists(finite, min_size=40, max_size=40), y=st.lists(finite, min_size=40, max_size=40),
       k=st.floats(min_value=-100, max_value=100, allow_nan=False))
def test_filter_is_linear(x, y, k):
    m = savgol_matrix(40, 17, 3, 2)
    x, y = np.array(x), np.array(y)
    scale = 1.0 + np.abs(x).max() + abs(k) * np.abs(y).max()
    np.testing.assert_allclose(m @ (x + k * y), m @ x + k * (m @ y), atol=1e-9 * scale)


channel_value = st.one_of(st.none(), finite, st.integers(min_value=0, max_value=10**6),
                          st.just(float("nan")), st.text(max_size=3))


@settings(max_examples=40, deadline=None)
@given(values=st.lists(channel_value, min_size=5, max_size=5),
       batch=st.one_of(st.integers(min_value=-5, max_value=10**6), st.floats(allow_nan=False, allow_infinity=False),
                       st.text(max_size=3), st.none()),
       drop=st.integers(min_value=0, max_value=4))
def test_spectrum_decode_round_trip(values, batch, drop):
    keys = CHANNEL_KEYS[:5]
    # A made-up Raman message: five channels of mixed types, one key possibly missing.
    obj = {"Cust": "C1", "BatchID": batch, "Time stream": "2024-03-04 05:06:07"}
    for j, (k, v) in enumerate(zip(keys, values)):
        if j != drop:
            obj[k] = v
    d = decode_spectrum_value(json.dumps(obj).encode(), keys)
    assert d["is_object"] and d["Cust"] == "C1" and d["time_text"] == "2024-03-04 05:06:07"
    assert d["BatchID"] == (batch if type(batch) is int else None)
    for j, got in enumerate(d["channels"]):
        v = None if j == drop else values[j]
        if type(v) in (int, float):
            assert (math.isnan(got) and math.isnan(v)) or got == float(v)
        else:
            assert got is None
    assert d["channels_present"] == 4


def test_scores_do_not_depend_on_arrow_batch_size(spark, sf001):
    model = plans.spectrum_model(spark, sf001)
    df = read_table(spark, sf001, "spectrum_results")
    cols = [F.col(c) for c in BAND_COLUMNS]
    key = ["Time_stream", "Cust", "BatchID", "Scan", "prediction", "score_ok"]
    base = sorted(map(str, scoring.score_spectrum(df, cols, model).select(*key).collect()))
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        small = sorted(map(str, scoring.score_spectrum(df.repartition(5), cols, model).select(*key).collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert base == small
