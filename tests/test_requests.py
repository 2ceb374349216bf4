"""Predictors that fail, hang or die; all of them made up for the tests."""

from __future__ import annotations

import os
import time

import numpy as np
from pyspark.sql import functions as F

from vatstream.operators.requests import TimedPredictor, ask_in_parts
from vatstream.operators.scoring import score_with


def _unreliable():
    def make():
        def predict(rows: np.ndarray) -> np.ndarray:
            if (rows == 13).any():
                time.sleep(1000)
            if (rows == 7).any():
                raise ValueError("no sevens")
            return rows.sum(axis=1)

        return predict

    return make


def test_a_hanging_row_falls_back_in_time_and_others_keep_their_scores(spark):
    rows = spark.range(40).select("id", F.array(F.col("id").cast("double"), F.lit(0.5)).alias("x")).coalesce(1)
    rows = rows.withColumn("x", F.when(F.col("id") != 3, F.col("x")))
    start = time.monotonic()
    got = {r.id: (r.prediction, r.outcome, r.score_ok)
           for r in score_with(rows, F.col("x"), _unreliable(), batch_size=8, time_limit=0.5).collect()}
    assert time.monotonic() - start < 30
    special = {13: "timeout", 7: "failed", 3: "unusable"}
    assert got == {i: (0.0, special[i], False) if i in special else (i + 0.5, "ok", True) for i in range(40)}


def test_many_hanging_requests_end_together():
    rows = np.array([[13.0]] * 50 + [[1.0]])
    start = time.monotonic()
    with TimedPredictor(_unreliable(), time_limit=0.5, at_once=100) as predictor:
        for _ in range(3):
            answers, outcomes = ask_in_parts(predictor, rows, 1)
            assert outcomes.tolist() == ["timeout"] * 50 + ["ok"] and answers[-1] == 1.0
    assert time.monotonic() - start < 10


def test_waiting_for_a_turn_is_not_part_of_the_time_limit():
    def slow():
        return lambda rows: time.sleep(0.1) or rows[:, 0]

    with TimedPredictor(slow, time_limit=0.5, at_once=2) as predictor:
        assert ask_in_parts(predictor, np.arange(20.0)[:, None], 1)[1].tolist() == ["ok"] * 20


def test_a_dying_or_unmakable_predictor_fails_its_rows():
    def deadly():
        return lambda rows: os._exit(1)

    def unmakable():
        raise OSError("no such service")

    for make in (deadly, unmakable):
        with TimedPredictor(make, time_limit=2, at_once=4) as predictor:
            assert ask_in_parts(predictor, np.ones((3, 1)), 1)[1].tolist() == ["failed"] * 3
            assert ask_in_parts(predictor, np.ones((0, 1)), 1)[1].tolist() == []
