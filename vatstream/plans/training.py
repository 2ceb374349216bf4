"""Training jobs: fit the process network and the spectrum trees from stored results.

Both hold out the batches whose ID ends in 3 or 8 for testing, fit every scaler on
training rows only, save the fitted parameters in the layouts the scorers read
(`model_weights`, `tree_nodes`) and return the held-out rows with label and
prediction.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatstream.functions import features as feat
from vatstream.operators import scoring, training
from vatstream.plans.scoring import SPECTRUM_IDENTITY, band_columns, fit_standard_scaler
from vatstream.session import new_work_dir, read_table

WEIGHT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

NODE_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("leaf", T.DoubleType()),
])

PENICILLIN = "Offline_Penicillin_concentration"


def held_out(batch_id) -> F.Column:
    """Test rows: batch IDs whose text ends in 3 or 8."""
    return F.coalesce(batch_id.cast("string").rlike("[38]$"), F.lit(False))


def _scaler_params(fitted: DataFrame, size: int) -> tuple[list[float], list[float]]:
    rows = {r["position"]: r for r in fitted.collect()}
    if len(rows) != size:
        raise ValueError(f"scaler fit produced {len(rows)} positions, expected {size}")
    return [rows[i]["offset"] for i in range(size)], [rows[i]["scale"] for i in range(size)]


def train_process_network(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fit the 7-8-1 network to offline penicillin; return held-out rows with predictions.

    The fitted parameters are written in the `model_weights` layout to
    `<out>/model_weights` (a fresh folder under the checkpoint root by default).
    """
    df = read_table(spark, base, "process_results")
    labelled = df.where(feat.valid_features() & F.col(PENICILLIN).isNotNull()).withColumn(
        "_test", held_out(F.col("BatchID"))
    )
    train = labelled.where(~F.col("_test"))
    offset, scale = _scaler_params(fit_standard_scaler(train.select(feat.arrange_features().alias("x")), "x"), 7)
    inputs = scoring.arranged_inputs()
    net = training.fit_process_network(train, inputs, F.col(PENICILLIN), offset, scale)
    target = out or new_work_dir(spark, "train-process")
    spark.createDataFrame(net.to_rows(), WEIGHT_SCHEMA).coalesce(1).write.parquet(
        f"{target}/model_weights"
    )
    test = labelled.where(F.col("_test"))
    return test.select(
        "Cust", "Project_ID", "BatchID", "Scan",
        F.col(PENICILLIN).alias("label"),
        scoring.network_output(inputs, net).alias("prediction"),
    )


def train_spectrum_trees(spark: SparkSession, base: str, out: str | None = None, max_iter: int = 20,
                         max_depth: int = 4, seed: int = 7) -> DataFrame:
    """Fit boosted trees on scaled band derivatives; return held-out rows with predictions.

    The stored table carries no laboratory penicillin for spectra, so the label is
    the stored model prediction of each real spectrum (flat, zero-filled rows from
    corrupt messages are left out): the job refits the ensemble to reproduce the
    scores on record. Parameters are written as `<out>/model_weights` and
    `<out>/tree_nodes`, and held-out rows are scored through the exported model.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import GBTRegressor

    df = read_table(spark, base, "spectrum_results")
    not_flat = ~reduce(and_, [F.col(c) == F.lit(0.0) for c in band_columns_names()])
    labelled = df.where(not_flat & F.col("prediction").isNotNull()).withColumn("_test", held_out(F.col("BatchID")))
    with_deriv = labelled.withColumn("_d", scoring.spectrum_derivative(band_columns()))
    train = with_deriv.where(~F.col("_test"))
    offset, scale = _scaler_params(fit_standard_scaler(train.select("_d"), "_d"), len(band_columns_names()))
    features = train.select(
        array_to_vector(feat.scale_array(F.col("_d"), offset, scale)).alias("features"),
        F.col("prediction").cast("double").alias("label"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        gbt = GBTRegressor(maxDepth=max_depth, maxIter=max_iter, seed=seed, stepSize=0.1)
        fitted = gbt.fit(features)
    finally:
        features.unpersist()
    model = training.export_gbt(fitted, offset, scale)
    target = out or new_work_dir(spark, "train-spectrum")
    weights = spark.createDataFrame(training.spectrum_weight_rows(model), WEIGHT_SCHEMA)
    weights.coalesce(1).write.parquet(f"{target}/model_weights")
    nodes = spark.createDataFrame(training.tree_rows(model), NODE_SCHEMA)
    nodes.coalesce(1).write.parquet(f"{target}/tree_nodes")
    test = labelled.where(F.col("_test")).withColumnRenamed("prediction", "label")
    scored = scoring.score_spectrum(test, band_columns(), model)
    return scored.select(*SPECTRUM_IDENTITY, F.col("label").cast("double").alias("label"),
                         F.col("prediction").cast("double").alias("prediction"))


def band_columns_names() -> list[str]:
    from vatstream.schemas import BAND_COLUMNS

    return list(BAND_COLUMNS)
