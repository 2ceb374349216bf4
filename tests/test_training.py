"""Training jobs: held-out accuracy and round trip of the saved parameters."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vatstream.operators.models import load_process_network, load_spectrum_model
from vatstream.plans import training
from vatstream.session import new_work_dir, read_table


def _rmse(pairs):
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


def test_process_network_beats_mean_on_held_out_batches(spark, sf001):
    out = new_work_dir(spark, "test-train-process")
    test_rows = training.train_process_network(spark, sf001, out=out).collect()
    assert test_rows and all(r.BatchID[-1] in "38" for r in test_rows)
    df = read_table(spark, sf001, "process_results")
    from vatstream.functions.features import valid_features

    train = df.where(valid_features() & F.col(training.PENICILLIN).isNotNull() & ~training.held_out(F.col("BatchID")))
    mean = train.agg(F.avg(training.PENICILLIN)).first()[0]
    model_rmse = _rmse([(r.label, r.prediction) for r in test_rows])
    base_rmse = _rmse([(r.label, mean) for r in test_rows])
    assert model_rmse <= 0.9 * base_rmse
    net = load_process_network(spark.read.parquet(f"{out}/model_weights"))
    assert net.w0.shape == (8, 7) and net.w1.shape == (8,)


def test_spectrum_trees_round_trip(spark, sf001):
    out = new_work_dir(spark, "test-train-spectrum")
    rows = training.train_spectrum_trees(spark, sf001, out=out, max_iter=5).collect()
    model = load_spectrum_model(spark.read.parquet(f"{out}/model_weights"), spark.read.parquet(f"{out}/tree_nodes"))
    assert len(model.trees) == 5 and len(model.offset) == 250
    assert all(r.prediction is not None for r in rows)


def test_exported_trees_reproduce_spark_predictions(spark):
    import numpy as np
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.regression import GBTRegressor

    from vatstream.operators.training import export_gbt

    rng = np.random.default_rng(3)
    # Made-up regression data: 3 features, some values repeated so splits land on them.
    x = np.round(rng.normal(size=(200, 3)), 1)
    y = 2 * x[:, 0] - x[:, 1] ** 2 + (x[:, 2] > 0)
    df = spark.createDataFrame([(Vectors.dense(r.tolist()), float(t)) for r, t in zip(x, y)], ["features", "label"])
    fitted = GBTRegressor(maxDepth=3, maxIter=6, seed=1).fit(df)
    model = export_gbt(fitted, np.zeros(3), np.ones(3))
    spark_pred = np.array([r.prediction for r in fitted.transform(df).select("prediction").collect()])
    ours = model.predict(x)
    np.testing.assert_allclose(ours, spark_pred, rtol=1e-12, atol=1e-12)
