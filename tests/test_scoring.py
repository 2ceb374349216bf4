"""Features, scalers and model scores against brute-force NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from vatstream.functions import features as feat
from vatstream.functions.decode import MESSAGES_AT_ONCE
from vatstream.operators import scoring
from vatstream.operators.models import load_process_network, load_spectrum_model
from vatstream.plans import scoring as plans
from vatstream.schemas import BAND_COLUMNS, MODEL_INPUT_COLUMNS
from vatstream.session import read_table
from vatstream.streaming.jobs import score_spectrum_records

SAMPLE = [80.0, 253.0, 53.0, 296.0, 13.87591373591667, 73408.0, 5.142756158733616]


def _inputs_df(spark, rows):
    schema = ", ".join(f"{c} double" for c in MODEL_INPUT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_arrange_sample_reading(spark):
    got = _inputs_df(spark, [tuple(SAMPLE)]).select(feat.arrange_features().alias("x")).first().x
    assert got == [4240.0, 253.0, 296.0, 13.87591373591667, 73408.0, 5.142756158733616, 296.0]


def test_unusable_inputs_fall_back(spark, sf001):
    net = plans.process_network(spark, sf001)
    bad = [tuple(SAMPLE[:3] + [v] + SAMPLE[4:]) for v in (None, float("nan"), float("inf"))]
    rows = scoring.score_process_network(_inputs_df(spark, [tuple(SAMPLE)] + bad), net).collect()
    assert rows[0].score_ok and rows[0].prediction != 0.0
    for r in rows[1:]:
        assert r.prediction == 0.0 and r.score_ok is False
    kept_null = scoring.score_process_network(_inputs_df(spark, bad), net, fallback=None).collect()
    assert all(r.prediction is None for r in kept_null)


def _network_brute_force(net, x):
    z = [(x[i] - net.offset[i]) / net.scale[i] for i in range(7)]
    out = net.b1
    for j in range(net.hidden):
        pre = net.b0[j] + sum(net.w0[j, i] * z[i] for i in range(7))
        out += net.w1[j] * max(0.0, pre)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_network_scores_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    net = load_process_network(read_table(spark, base, "model_weights"))
    df = read_table(spark, base, "process_results")
    scored = scoring.score_process_network(df.select(*MODEL_INPUT_COLUMNS), net).collect()
    for r in scored:
        fs, fw, s, t, do2, v, ph = (r[c] for c in MODEL_INPUT_COLUMNS)
        vals = [fs, fw, s, t, do2, v, ph]
        if any(x is None or not math.isfinite(x) for x in vals):
            assert r.prediction == 0.0 and r.score_ok is False
            continue
        expected = np.float32(_network_brute_force(net, [fs * s, fw, t, do2, v, ph, t]))
        assert r.score_ok is True
        assert math.isclose(r.prediction, float(expected), rel_tol=1e-6, abs_tol=1e-5)


def test_scores_do_not_depend_on_partitioning(spark, sf001):
    a = plans.score_process_network(spark, sf001)
    net = plans.process_network(spark, sf001)
    b = scoring.score_process_network(read_table(spark, sf001, "process_results").repartition(7), net)
    key = ["Cust", "Project_ID", "BatchID", "Time_stream", "Scan", "prediction", "score_ok"]
    assert sorted(map(str, a.select(*key).collect())) == sorted(map(str, b.select(*key).collect()))


def test_scoring_plan_is_narrow_and_jvm_only(spark, sf001):
    plan = plans.score_process_network(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scale_features_brute_force(spark, sf001):
    net = plans.process_network(spark, sf001)
    for r in plans.scale_features(spark, sf001).join(
        plans.arrange_features(spark, sf001), ["Cust", "Project_ID", "BatchID", "Time_stream", "Scan"]
    ).limit(50).collect():
        for i, (x, z) in enumerate(zip(r.model_input, r.scaled)):
            if x is None:
                assert z is None
            elif math.isnan(x):
                assert math.isnan(z)
            else:
                assert math.isclose(z, (x - net.offset[i]) / net.scale[i], rel_tol=1e-12, abs_tol=1e-12)


def test_valid_features_never_null(spark, odd):
    rows = plans.valid_features(spark, odd).collect()
    assert all(r.valid in (True, False) for r in rows)


def _closed_form_derivative(y):
    n = len(y)
    out = []
    for i in range(n):
        c = min(max(i, 8), n - 9)
        out.append(sum(y[c + k] * (6 * (k * k - 24) + (i - c) * (k ** 3 - 43 * k)) / 23256 for k in range(-8, 9)))
    return out


def _band_df(spark, spectra):
    schema = ", ".join(f"{c} double" for c in BAND_COLUMNS)
    return spark.createDataFrame([tuple(float(v) for v in s) for s in spectra], schema)


def test_derivative_laws(spark):
    i = np.arange(250, dtype=float)
    df = _band_df(spark, [3 * i + 5, i ** 2, i ** 3])
    rows = df.select(scoring.spectrum_derivative([F.col(c) for c in BAND_COLUMNS]).alias("d")).collect()
    np.testing.assert_allclose(rows[0].d, 0.0, atol=1e-8)
    np.testing.assert_allclose(rows[1].d, 2.0, atol=1e-8)
    np.testing.assert_allclose(rows[2].d, 6 * i, rtol=1e-9, atol=1e-6)


def test_stored_derivative_matches_closed_form(spark, sf001):
    rows = plans.spectral_second_derivative(spark, sf001).collect()
    stored = read_table(spark, sf001, "spectrum_results").collect()
    assert len(rows) == len(stored)
    by_key = {}
    for s in stored:
        by_key.setdefault((s.Time_stream, s.Cust, s.Project_ID, s.BatchID, s.Scan), []).append(
            _closed_form_derivative([s[c] for c in BAND_COLUMNS]))
    for r in rows:
        expected = by_key[(r.Time_stream, r.Cust, r.Project_ID, r.BatchID, r.Scan)]
        assert any(np.allclose(r.deriv, e, rtol=1e-9, atol=1e-7) for e in expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tree_scores_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    model = load_spectrum_model(read_table(spark, base, "model_weights"), read_table(spark, base, "tree_nodes"))
    df = read_table(spark, base, "spectrum_results")
    stored = df.collect()
    scored = scoring.score_spectrum(df, [F.col(c) for c in BAND_COLUMNS], model).collect()
    for s, r in zip(stored, scored):
        y = [0.0 if (s[c] is None or math.isnan(s[c])) else s[c] for c in BAND_COLUMNS]
        if any(math.isinf(v) for v in y):
            assert r.prediction == 0.0 and not r.score_ok
            continue
        d = _closed_form_derivative(y)
        z = np.array([[(d[i] - model.offset[i]) / model.scale[i] for i in range(250)]])
        expected = np.float32(model.predict(z)[0])
        assert r.score_ok and math.isclose(r.prediction, float(expected), rel_tol=1e-6, abs_tol=1e-5)


def test_spectrum_fallback_on_infinity(spark, sf001):
    model = plans.spectrum_model(spark, sf001)
    flat = [0.0] * 250
    with_inf = [1.0] * 250
    with_inf[17] = float("inf")
    with_null = [None] * 250
    schema = ", ".join(f"{c} double" for c in BAND_COLUMNS)
    df = spark.createDataFrame([tuple(flat), tuple(with_inf), tuple(with_null)], schema)
    rows = scoring.score_spectrum(df, [F.col(c) for c in BAND_COLUMNS], model).collect()
    assert rows[0].score_ok and rows[2].score_ok and rows[0].prediction == rows[2].prediction
    assert rows[1].prediction == 0.0 and rows[1].score_ok is False


def test_flat_stored_spectra(spark, odd):
    rows = plans.flat_stored_spectra(spark, odd).collect()
    con = duck(odd)
    cond = " AND ".join(f"{c} = 0.0" for c in BAND_COLUMNS)
    (expected,) = con.execute(f"SELECT count(*) FROM spectrum_results WHERE {cond}").fetchone()
    assert len(rows) == expected


def test_fit_process_scaler_brute_force(spark, sf001):
    con = duck(sf001)
    conds = " AND ".join(f"{c} IS NOT NULL AND isfinite({c})" for c in MODEL_INPUT_COLUMNS)
    data = np.array(con.execute(
        "SELECT Sugar_feed_rate*Substrate_concentration, Water_for_injection_dilution, Temperature, "
        f"Dissolved_oxygen_concentration, Vessel_Volume, pH, Temperature FROM process_results WHERE {conds}"
    ).fetchall())
    rows = {r.position: r for r in plans.fit_process_scaler(spark, sf001).collect()}
    for i in range(7):
        sd = data[:, i].std()
        assert math.isclose(rows[i].offset, data[:, i].mean(), rel_tol=1e-9)
        assert math.isclose(rows[i].scale, sd if sd != 0 else 1.0, rel_tol=1e-9)


def test_fit_spectrum_scaler_brute_force(spark, sf001):
    stored = read_table(spark, sf001, "spectrum_results").collect()
    d = np.array([_closed_form_derivative([s[c] for c in BAND_COLUMNS]) for s in stored])
    rows = {r.position: r for r in plans.fit_spectrum_scaler(spark, sf001).collect()}
    assert len(rows) == 250
    for i in (0, 8, 125, 241, 249):
        sd = d[:, i].std()
        assert math.isclose(rows[i].offset, d[:, i].mean(), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(rows[i].scale, sd if sd != 0 else 1.0, rel_tol=1e-7)


def test_remote_scoring_matches_network_and_survives_failures(spark, sf001):
    remote = {(r.Cust, r.BatchID, r.Scan, str(r.Time_stream)): r for r in plans.remote_model_scoring(spark, sf001).collect()}
    local = plans.score_process_network(spark, sf001).collect()
    for r in local:
        got = remote[(r.Cust, r.BatchID, r.Scan, str(r.Time_stream))]
        assert got.score_ok == r.score_ok
        assert math.isclose(got.prediction, r.prediction, rel_tol=1e-5, abs_tol=1e-4)

    def failing():
        def predict(x):
            raise ConnectionError("model service unreachable")

        return predict

    rows = plans.remote_model_scoring(spark, sf001, make_predictor=failing).collect()
    assert all(r.prediction == 0.0 and r.score_ok is False for r in rows)


def test_spectrum_messages_are_scored_a_few_at_a_time(spark, sf001):
    keys = [str(c) for c in range(1300, 1050, -1)]
    score = scoring.spectrum_message_udf(plans.spectrum_model(spark, sf001), keys, fallback=None).func
    values = pa.array([b'{"1300": 2.5, "Scan": 3}', None, b'{"1299": Infinity}'] * 100)
    pieces = list(score(iter([values])))
    assert max(map(len, pieces)) <= MESSAGES_AT_ONCE
    rows = [x for p in pieces for x in p.to_pylist()]
    assert rows == rows[:3] * 100
    assert [(x["is_object"], x["Scan"], x["band"][0], x["score_ok"]) for x in rows[:3]] == [
        (True, 3, 2.5, True), (False, 0, 0.0, True), (True, 0, 0.0, False)]
    assert rows[0]["prediction"] is not None and rows[2]["prediction"] is None


def test_filters_on_scored_messages_do_not_score_them_again(spark, sf001):
    scored = score_spectrum_records(read_table(spark, sf001, "spectrum_messages"), plans.spectrum_model(spark, sf001))
    kept = scored.where("BatchID <> 0 and Time_stream is not null").select("offset", "BatchID", "prediction")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
