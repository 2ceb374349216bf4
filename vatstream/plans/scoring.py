"""Feature, scaler and scoring jobs over the stored result tables.

Scoring is narrow: each job reads a table, adds columns computed from that row
alone and returns the same number of rows, with no shuffle. Scaler fits are one
aggregation pass whose partial state per task is a few numbers per feature.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.functions import features as feat
from vatstream.operators import scoring
from vatstream.operators.models import (
    ProcessNetwork,
    SpectrumModel,
    load_process_network,
    load_spectrum_model,
)
from vatstream.schemas import BAND_COLUMNS, IDENTITY_COLUMNS
from vatstream.session import read_table

SPECTRUM_IDENTITY = ["Time_stream", "Cust", "Project_ID", "BatchID", "Scan"]


def _process(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "process_results")


def _spectrum(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "spectrum_results")


def process_network(spark: SparkSession, base: str) -> ProcessNetwork:
    return load_process_network(read_table(spark, base, "model_weights"))


def spectrum_model(spark: SparkSession, base: str) -> SpectrumModel:
    return load_spectrum_model(read_table(spark, base, "model_weights"), read_table(spark, base, "tree_nodes"))


def select_features(spark: SparkSession, base: str) -> DataFrame:
    """Each stored reading's seven model inputs packed as one array, in request order."""
    return _process(spark, base).select(*IDENTITY_COLUMNS, feat.select_features().alias("features"))


def valid_features(spark: SparkSession, base: str) -> DataFrame:
    """Whether each stored reading's seven model inputs are all finite numbers."""
    return _process(spark, base).select(*IDENTITY_COLUMNS, feat.valid_features().alias("valid"))


def arrange_features(spark: SparkSession, base: str) -> DataFrame:
    """The network input [Fs*S, Fw, T, DO2, V, pH, T] of each stored reading."""
    return _process(spark, base).select(*IDENTITY_COLUMNS, feat.arrange_features().alias("model_input"))


def scale_features(spark: SparkSession, base: str) -> DataFrame:
    """Network inputs scaled with the fitted offsets and scales."""
    net = process_network(spark, base)
    return _process(spark, base).select(
        *IDENTITY_COLUMNS, feat.scale_array(feat.arrange_features(), net.offset, net.scale).alias("scaled")
    )


def score_process_network(spark: SparkSession, base: str) -> DataFrame:
    """Score every stored reading with the fixed network, 0.0 when inputs are unusable."""
    net = process_network(spark, base)
    scored = scoring.score_process_network(_process(spark, base).drop("prediction"), net)
    return scored.select(*IDENTITY_COLUMNS, "prediction", "score_ok")


def score_report(spark: SparkSession, base: str) -> DataFrame:
    """The seven untransformed inputs of each stored reading beside the network's score."""
    net = process_network(spark, base)
    scored = scoring.score_process_network(_process(spark, base).drop("prediction"), net, prediction="Predict")
    return scored.select(
        "Sugar_feed_rate",
        F.col("Water_for_injection_dilution").alias("Water_for_injection"),
        "Substrate_concentration",
        "Temperature",
        "Dissolved_oxygen_concentration",
        "Vessel_Volume",
        "pH",
        "Predict",
    )


def rescore_stored_process(spark: SparkSession, base: str) -> DataFrame:
    """Each stored process prediction beside the current network's score."""
    net = process_network(spark, base)
    stored = _process(spark, base).withColumnRenamed("prediction", "stored")
    scored = scoring.score_process_network(stored, net, prediction="current")
    return scored.select(
        *IDENTITY_COLUMNS, "stored", "current", "score_ok",
        (F.col("current").cast("double") - F.col("stored").cast("double")).alias("difference"),
    )


def band_columns() -> list:
    """The stored band's channel columns, ch_1300 down to ch_1051."""
    return [F.col(c) for c in BAND_COLUMNS]


def spectral_second_derivative(spark: SparkSession, base: str) -> DataFrame:
    """Savitzky-Golay second derivative (window 17, cubic) along each stored band."""
    return _spectrum(spark, base).select(
        *SPECTRUM_IDENTITY, scoring.spectrum_derivative(band_columns()).alias("deriv")
    )


def score_spectrum_trees(spark: SparkSession, base: str) -> DataFrame:
    """Score every stored spectrum with derivative, scaler and trees; 0.0 on unusable input."""
    model = spectrum_model(spark, base)
    scored = scoring.score_spectrum(_spectrum(spark, base).drop("prediction"), band_columns(), model)
    return scored.select(*SPECTRUM_IDENTITY, "prediction", "score_ok")


def rescore_stored_spectra(spark: SparkSession, base: str) -> DataFrame:
    """Each stored spectrum prediction beside the current tree model's score."""
    model = spectrum_model(spark, base)
    stored = _spectrum(spark, base).withColumnRenamed("prediction", "stored")
    scored = scoring.score_spectrum(stored, band_columns(), model, prediction="current")
    return scored.select(
        *SPECTRUM_IDENTITY, "stored", "current", "score_ok",
        (F.col("current").cast("double") - F.col("stored").cast("double")).alias("difference"),
    )


def flat_stored_spectra(spark: SparkSession, base: str) -> DataFrame:
    """Stored spectra whose band is all zeros: zero-filled corrupt messages that still got a score."""
    df = _spectrum(spark, base)
    all_zero = reduce(and_, [F.col(c) == F.lit(0.0) for c in BAND_COLUMNS])
    return df.where(all_zero).select(*SPECTRUM_IDENTITY, "prediction")


def fit_standard_scaler(values: DataFrame, column: str) -> DataFrame:
    """Mean and population standard deviation of each position of an array column.

    Positions are exploded and grouped; partial aggregation keeps one
    (count, mean, m2) buffer per position in each task, so the shuffle carries a
    few hundred rows per task whatever the input size. A zero deviation gives
    scale 1.0. Returns (position, offset, scale); an empty input gives no rows.
    """
    exploded = values.select(F.posexplode(column).alias("position", "x"))
    fitted = exploded.groupBy("position").agg(F.avg("x").alias("offset"), F.stddev_pop("x").alias("sd"))
    return fitted.select(
        F.col("position").cast("int").alias("position"), "offset",
        F.when(F.col("sd") == 0.0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"),
    )


def fit_process_scaler(spark: SparkSession, base: str) -> DataFrame:
    """Standard scaler of the seven arranged inputs over readings with valid inputs."""
    df = _process(spark, base).where(feat.valid_features()).select(feat.arrange_features().alias("x"))
    return fit_standard_scaler(df, "x")


def fit_spectrum_scaler(spark: SparkSession, base: str) -> DataFrame:
    """Standard scaler of the 250 band second derivatives over all stored spectra."""
    df = _spectrum(spark, base).select(scoring.spectrum_derivative(band_columns()).alias("d"))
    return fit_standard_scaler(df, "d")


def network_predictor(net: ProcessNetwork) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A predictor factory for `score_with` that evaluates the network in NumPy."""

    def make():
        return net.predict

    return make


def remote_model_scoring(spark: SparkSession, base: str, make_predictor=None, batch_size: int = 512) -> DataFrame:
    """Send arranged process inputs in batches to a predictor and attach its answers.

    `make_predictor` builds the client once per Python worker (a remote service
    client, for example); by default the fitted network is evaluated in NumPy, which
    makes the path testable offline.
    """
    factory = make_predictor or network_predictor(process_network(spark, base))
    df = _process(spark, base)
    return scoring.score_with(
        df, feat.arrange_features(), factory, batch_size=batch_size, valid=feat.valid_features(),
    ).select(*IDENTITY_COLUMNS, "prediction", "score_ok")


def message_prediction_mean(spark: SparkSession, base: str) -> DataFrame:
    """Score the recorded process topic and report the mean prediction per UTC instant,
    customer and project: decode, drop redeliveries, validate, score, aggregate.

    This is the batch form of the live process dashboard, computed straight from
    the topic records rather than from a stored result table.
    """
    from vatstream.operators import metrics
    from vatstream.streaming.jobs import score_process_records
    from vatstream.sources.topics import dedupe_positions

    records = read_table(spark, base, "process_messages")
    scored = dedupe_positions(score_process_records(records, process_network(spark, base)))
    return metrics.prediction_mean(scored.select("Time_stream", "Cust", "Project_ID", "prediction"))
