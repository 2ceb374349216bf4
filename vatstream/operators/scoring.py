"""Model scoring on the executors.

The process network is compiled into Spark expressions: a few dozen multiply-adds
and a `greatest(0, .)` per hidden unit, run in generated JVM code with no Python
worker. The spectrum model (a 250-point Savitzky-Golay derivative, an affine
scaler and tens of trees) would outgrow the JVM's generated-method limits as
expressions, so it runs as one Arrow-batched pandas UDF: a matrix product and a
vectorised walk of all trees per batch. Both are narrow: no shuffle.

For models that are not plain parameters (a remote service, an arbitrary Python
predictor), `score_with` sends feature rows to a caller-supplied predictor, with a time
limit on every request.

Unusable input never fails a query: the score falls back (0.0 by default) and
`score_ok` says which rows were really scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatstream.functions.features import is_finite, valid_features
from vatstream.operators.models import ProcessNetwork, SpectrumModel, Tree
from vatstream.operators.requests import Predictor, TimedPredictor, ask_in_parts
from vatstream.schemas import MODEL_INPUT_COLUMNS


def _sum(terms: Sequence[Column]) -> Column:
    expr = terms[0]
    for t in terms[1:]:
        expr = expr + t
    return expr


def arranged_inputs(columns: Sequence[str] = MODEL_INPUT_COLUMNS) -> list[Column]:
    """[Fs*S, Fw, T, DO2, V, pH, T] as separate double columns."""
    fs, fw, s, t, do2, v, ph = [F.col(c).cast("double") for c in columns]
    return [fs * s, fw, t, do2, v, ph, t]


def network_output(inputs: Sequence[Column], net: ProcessNetwork) -> Column:
    """The network's output as a double expression over arranged inputs."""
    z = [(x - F.lit(float(o))) / F.lit(float(s)) for x, o, s in zip(inputs, net.offset, net.scale)]
    hidden = []
    for j in range(net.hidden):
        pre = _sum([F.lit(float(net.b0[j]))] + [F.lit(float(net.w0[j, i])) * z[i] for i in range(len(z))])
        hidden.append(F.greatest(F.lit(0.0), pre))
    return _sum([F.lit(float(net.b1))] + [F.lit(float(net.w1[j])) * hidden[j] for j in range(net.hidden)])


def score_process_network(df: DataFrame, net: ProcessNetwork, fallback: float | None = 0.0,
                          columns: Sequence[str] = MODEL_INPUT_COLUMNS,
                          prediction: str = "prediction") -> DataFrame:
    """Add a float `prediction` and a boolean `score_ok` to process readings.

    A row whose seven inputs are not all finite numbers gets `fallback` (0.0 unless
    given, None keeps it null) and `score_ok = false`; other rows are unaffected.
    """
    ok = valid_features(columns)
    scored = network_output(arranged_inputs(columns), net)
    fb = F.lit(None).cast("double") if fallback is None else F.lit(float(fallback))
    return df.withColumns({
        prediction: F.when(ok, scored).otherwise(fb).cast("float"),
        "score_ok": ok,
    })


def spectrum_model_udf(model: SpectrumModel, window: int = 17, order: int = 3, deriv: int = 2,
                       fallback: float | None = 0.0):
    """A vectorised UDF scoring a struct of band intensities; returns (prediction, score_ok).

    Per Arrow batch: nulls and NaN become 0, rows holding an infinity fall back,
    the Savitzky-Golay derivative is one matrix product, the scaler is a broadcast
    subtract-and-divide, and all trees are walked together level by level with
    integer indexing, so the work is a handful of NumPy operations per batch.
    """
    from vatstream.functions.savgol import savgol_matrix, to_matrix

    tables = _flatten_trees(model.trees)
    offset = np.asarray(model.offset, dtype=np.float64)
    scale = np.asarray(model.scale, dtype=np.float64)
    base = float(model.base_score)
    fb = np.nan if fallback is None else float(fallback)
    schema = "prediction double, score_ok boolean"

    @F.pandas_udf(schema)
    def score(batch: pd.DataFrame) -> pd.DataFrame:
        y = to_matrix(batch)
        if len(y) == 0:
            return pd.DataFrame({"prediction": np.zeros(0), "score_ok": np.zeros(0, dtype=bool)})
        y = np.where(np.isnan(y), 0.0, y)
        ok = np.isfinite(y).all(axis=1)
        y = np.where(ok[:, None], y, 0.0)
        z = (y @ savgol_matrix(y.shape[1], window, order, deriv).T - offset) / scale
        pred = base + _walk_trees(tables, z)
        pred = np.where(ok, pred, fb)
        return pd.DataFrame({"prediction": pred, "score_ok": ok})

    return score


def _flatten_trees(trees: Sequence[Tree]) -> dict[str, np.ndarray]:
    """All trees as flat node arrays; child indices point into the flat arrays.

    Each tree gets one extra zero-valued leaf that stands for unknown or dangling
    children; an unknown split condition gets threshold -inf, so it goes right.
    """
    feature, threshold, left, right, leaf, is_leaf, roots, steps = [], [], [], [], [], [], [], 0
    base = 0
    for t in trees:
        nodes = t.nodes()
        pos = {node: base + i for i, node in enumerate(nodes)}
        missing = base + len(nodes)
        roots.append(pos.get(0, missing))
        for node in nodes:
            if node in t.leaf:
                feature.append(0); threshold.append(0.0); left.append(pos[node]); right.append(pos[node])
                leaf.append(t.leaf[node]); is_leaf.append(True)
            else:
                f, thr = t.feature[node], t.threshold[node]
                known = f is not None and thr is not None and f >= 0
                feature.append(f if known else 0)
                threshold.append(thr if known else -np.inf)
                left.append(pos.get(t.left[node], missing))
                right.append(pos.get(t.right[node], missing))
                leaf.append(0.0); is_leaf.append(False)
        feature.append(0); threshold.append(0.0); left.append(missing); right.append(missing)
        leaf.append(0.0); is_leaf.append(True)
        base = missing + 1
        steps = max(steps, len(nodes) + 1)
    return {
        "feature": np.asarray(feature, dtype=np.int64), "threshold": np.asarray(threshold, dtype=np.float64),
        "left": np.asarray(left, dtype=np.int64), "right": np.asarray(right, dtype=np.int64),
        "leaf": np.asarray(leaf, dtype=np.float64), "is_leaf": np.asarray(is_leaf, dtype=bool),
        "roots": np.asarray(roots, dtype=np.int64), "steps": np.asarray([steps], dtype=np.int64),
    }


def _walk_trees(tables: dict[str, np.ndarray], z: np.ndarray) -> np.ndarray:
    """Sum of the leaf values reached in every tree, for every row of z.

    All rows and trees advance one level per step; a walk still inside the tree
    after as many steps as the tree has nodes (a cycle) contributes nothing.
    """
    n = z.shape[0]
    if n == 0 or len(tables["roots"]) == 0:
        return np.zeros(n)
    n_features = z.shape[1]
    node = np.broadcast_to(tables["roots"], (n, len(tables["roots"]))).copy()
    rows = np.arange(n)[:, None]
    for _ in range(int(tables["steps"][0])):
        leaf_now = tables["is_leaf"][node]
        if leaf_now.all():
            break
        raw_f = tables["feature"][node]
        f = np.clip(raw_f, 0, n_features - 1)
        go_left = (raw_f < n_features) & (z[rows, f] < tables["threshold"][node])
        nxt = np.where(go_left, tables["left"][node], tables["right"][node])
        node = np.where(leaf_now, node, nxt)
    done = tables["is_leaf"][node]
    return np.where(done, tables["leaf"][node], 0.0).sum(axis=1)


MESSAGE_SCORE_SCHEMA = (
    "is_object boolean, time_text string, Cust string, Project_ID string, BatchID bigint, Scan bigint, "
    "band array<double>, prediction double, score_ok boolean"
)


def spectrum_message_udf(model: SpectrumModel, keys: Sequence[str], window: int = 17, order: int = 3,
                         deriv: int = 2, fallback: float | None = 0.0):
    """One Arrow UDF from raw Raman message bytes to decoded identity, band and score.

    Decoding, zero-filling (batch and scan 0 when missing, band values 0 when null or
    NaN) and scoring happen in a single pass, a few messages at a time, so each message
    crosses into Python once and each task runs one Python worker of steady size. The UDF
    is marked as nondeterministic because Spark would otherwise copy it into later filters
    on its result, and score every message again there.
    """
    from vatstream.functions.decode import decode_spectrum_value, message_slices
    from vatstream.functions.savgol import savgol_matrix

    band_keys = list(keys)
    tables = _flatten_trees(model.trees)
    offset = np.asarray(model.offset, dtype=np.float64)
    scale = np.asarray(model.scale, dtype=np.float64)
    base = float(model.base_score)
    fb = np.nan if fallback is None else float(fallback)
    n = len(band_keys)

    @F.arrow_udf(MESSAGE_SCORE_SCHEMA)
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        derivative = savgol_matrix(n, window, order, deriv).T
        for values in message_slices(columns):
            rows = [decode_spectrum_value(v, band_keys) for v in values]
            y = np.zeros((len(rows), n))
            for r_i, r in enumerate(rows):
                if r["channels"] is not None:
                    y[r_i] = np.array([np.nan if v is None else v for v in r["channels"]], dtype=np.float64)
            y = np.where(np.isnan(y), 0.0, y)
            ok = np.isfinite(y).all(axis=1)
            z = (np.where(ok[:, None], y, 0.0) @ derivative - offset) / scale
            pred = np.where(ok, base + _walk_trees(tables, z), fb)
            yield pa.StructArray.from_arrays([
                pa.array([r["is_object"] for r in rows], pa.bool_()),
                *[pa.array([r[c] for r in rows], pa.string()) for c in ("time_text", "Cust", "Project_ID")],
                *[pa.array([r[c] or 0 for r in rows], pa.int64()) for c in ("BatchID", "Scan")],
                pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * n, y.ravel()),
                pa.array(pred, mask=np.isnan(pred)),
                pa.array(ok),
            ], ["is_object", "time_text", "Cust", "Project_ID", "BatchID", "Scan", "band", "prediction", "score_ok"])

    return score.asNondeterministic()


def spectrum_derivative(band: Sequence[Column], window: int = 17, order: int = 3, deriv: int = 2) -> Column:
    """Savitzky-Golay derivative of a band given as one column per channel, as an array."""
    from vatstream.functions.savgol import savgol_udf

    return savgol_udf(len(band), window, order, deriv)(F.struct(*[c.cast("double") for c in band]))


def score_spectrum(df: DataFrame, band: Sequence[Column], model: SpectrumModel,
                   fallback: float | None = 0.0, window: int = 17, order: int = 3,
                   deriv: int = 2, prediction: str = "prediction") -> DataFrame:
    """Derivative, scaler and tree ensemble over a spectrum band; adds prediction, score_ok.

    `band` lists the band's intensity columns (or array elements) in channel order.
    Nulls and NaN count as zero; a band holding an infinity falls back.
    """
    udf = spectrum_model_udf(model, window, order, deriv, fallback)
    packed = F.struct(*[c.cast("double").alias(f"y{i}") for i, c in enumerate(band)])
    staged = df.withColumn("_s", udf(packed))
    return staged.withColumns({
        prediction: F.col("_s.prediction").cast("float"),
        "score_ok": F.col("_s.score_ok"),
    }).drop("_s")


def score_with(df: DataFrame, features: Column, make_predictor: Callable[[], Predictor], batch_size: int = 1024,
               fallback: float | None = 0.0, valid: Column | None = None, prediction: str = "prediction",
               time_limit: float = 5.0, at_once: int = 64) -> DataFrame:
    """Score an array feature column with a caller-supplied predictor, such as a remote service.

    `make_predictor` returns a function from an (n, k) float64 matrix to n predictions. Each
    Python worker sends requests of up to `batch_size` rows, `at_once` side by side, and waits
    `time_limit` seconds for each. If one fails or stays without an answer, its halves are sent
    again, down to single rows. Adds the float `prediction` and text `outcome`: "ok",
    "unusable" (fails `valid`; never sent), "failed" (an error, or no number as the answer) or
    "timeout". Rows that aren't "ok" get `fallback`, and `score_ok` is false for them.
    """
    @F.pandas_udf("answer double, outcome string")
    def ask(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with TimedPredictor(make_predictor, time_limit, at_once) as predictor:
            for column in columns:
                sent = column.notna().to_numpy()
                answers, outcomes = np.full(len(column), np.nan), np.full(len(column), "unusable", dtype=object)
                if sent.any():
                    rows = np.stack(column[sent].to_list()).astype(np.float64)
                    answers[sent], outcomes[sent] = ask_in_parts(predictor, rows, batch_size)
                yield pd.DataFrame({"answer": answers, "outcome": outcomes})

    ok = valid if valid is not None else F.coalesce(F.forall(features, lambda x: is_finite(x)), F.lit(False))
    fb = F.lit(None).cast("double") if fallback is None else F.lit(float(fallback))
    staged = df.withColumn("_asked", ask(F.when(ok, features)))
    good = F.col("_asked.outcome") == "ok"
    return staged.withColumns({
        prediction: F.when(good, F.col("_asked.answer")).otherwise(fb).cast("float"),
        "outcome": F.col("_asked.outcome"),
        "score_ok": good,
    }).drop("_asked")
