"""Result tables, plan shape of the spectrum scorer, and the job runner."""

from __future__ import annotations

from pyspark.sql import functions as F

from vatstream.__main__ import available_jobs
from vatstream.plans import scoring, upkeep
from vatstream.schemas import process_result_schema, spectrum_result_schema
from vatstream.session import new_work_dir, read_table
from vatstream.sources.tables import conform, result_tables


def test_created_tables_replace_those_of_an_earlier_run(spark, odd):
    location = new_work_dir(spark, "test-tables")
    assert result_tables(spark, location) == {}
    for _ in range(2):
        back = upkeep.result_table_round_trip(spark, odd, location)
        assert back.schema == process_result_schema()
        assert sorted(map(str, back.collect())) == sorted(map(str, read_table(spark, odd, "process_results").collect()))
    spectra = spark.read.parquet(result_tables(spark, location)["spectrum_results"])
    assert spectra.schema == spectrum_result_schema()
    assert sorted(map(str, spectra.collect())) == sorted(map(str, read_table(spark, odd, "spectrum_results").collect()))


def test_conform_casts_and_fills(spark):
    df = spark.createDataFrame([("A", "3")], "Cust string, Scan string")
    row = conform(df, process_result_schema()).first()
    assert row.Cust == "A" and row.Scan == 3.0 and row.prediction is None


def test_spectrum_scoring_is_narrow(spark, sf001):
    plan = scoring.score_spectrum_trees(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" in plan


def test_job_runner_lists_plan_jobs():
    jobs = available_jobs()
    for name in ("process_prediction_mean", "decode_process_messages", "history_scan", "score_spectrum_trees"):
        assert name in jobs


def test_prediction_mean_from_messages(spark, sf001):
    df = scoring.message_prediction_mean(spark, sf001)
    assert df.columns == ["time", "Cust", "Project_ID", "Predict"]
    assert df.where(F.col("Predict").isNull()).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_takes_per_partition(spark, sf001):
    from vatstream.plans import dashboard

    plan = _plan(dashboard.newest_process_values_top_k(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_panel_aggregates_partially_before_shuffle(spark, sf001):
    from vatstream.plans import dashboard

    df = dashboard.process_prediction_mean(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_avg" in plan
    assert "ReadSchema: struct<Cust:string,Project_ID:string,Time_stream:timestamp_ntz,prediction:float>" in plan
