"""Batch reports and table upkeep against plain SQL and small readings made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, rows_equal
from vatstream.plans import batches, upkeep
from vatstream.schemas import MEASUREMENT_COLUMNS, POSITION_COLUMNS, PROCESS_COLUMNS, process_result_schema
from vatstream.session import new_work_dir, read_table
from vatstream.sources.tables import conform

START = dt.datetime(2024, 3, 9, 22)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [(batches.fault_episodes, batches.FAULT_EPISODES_SQL),
                                      (batches.model_accuracy_report, batches.MODEL_ACCURACY_SQL)])
def test_report_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    rows_equal(job(spark, base).collect(), duck(base).execute(sql).fetchall())


def test_episodes_go_on_past_midnight_unless_interrupted(spark):
    flags = {0: 1, 1: 0, 2: 1, 3: 1, 30: 1, 31: 0, 32: 1, 33: 0, 55: 0, 80: 1, 81: math.nan, 82: 1}
    rows = [("a", "p", "b", START + dt.timedelta(hours=h), float(f)) for h, f in flags.items()]
    found = batches.find_episodes(spark.createDataFrame(
        [*rows, rows[0], ("a", "p", None, START, 1.0)],
        "Cust string, Project_ID string, BatchID string, Time_stream timestamp_ntz, Fault_flag double"))
    hours = sorted(((r.start_time - START).total_seconds() / 3600, (r.end_time - START).total_seconds() / 3600, r.times)
                   for r in found.collect())
    assert hours == [(0, 0, 1), (2, 30, 3), (32, 32, 1), (80, 82, 2)]


def test_assays_carry_over_days(spark):
    kind = "Cust string, Project_ID string, BatchID string, Time_stream timestamp_ntz, "
    at = [START + dt.timedelta(hours=h) for h in (0, 1, 60, 61)]
    assays = spark.createDataFrame([("a", "p", "7", at[1], 2.0), ("a", "p", "7", at[1], 4.0), ("a", "p", "7", at[3], 9.0)],
                                   kind + "assay double")
    spectra = spark.createDataFrame([("a", "p", "7", t, 1.0) for t in at], kind + "prediction double")
    got = {r.Time_stream: r.assay for r in batches.latest_assays(spectra, assays).collect()}
    assert got == {at[1]: 3.0, at[2]: 3.0, at[3]: 9.0}


def test_deviation_counts_recorded_spreads(spark):
    recorded = spark.createDataFrame([(0.2, 1.0, 5.0), (0.9, 3.0, 5.0), (1.1, math.nan, None)],
                                     "time_h double, Temperature double, pH double")
    stored = spark.createDataFrame(
        [("a", "p", "b", START, 4.0, 6.0), ("a", "p", "b", START + dt.timedelta(minutes=59), 6.0, None),
         ("a", "p", "b", START + dt.timedelta(minutes=60), 7.0, math.nan)],
        "Cust string, Project_ID string, BatchID string, Time_stream timestamp_ntz, Temperature double, pH double")
    recorded = recorded.withColumns({c: F.lit(None).cast("double") for c in MEASUREMENT_COLUMNS
                                     if c not in recorded.columns})
    got = batches.profile_deviation(conform(stored, process_result_schema()), recorded)
    rows = {(r.hour, r.measurement): (r.actual, r.expected, r.deviation) for r in got.collect()}
    assert rows == {(0, "Temperature"): (5.0, 2.0, 3.0), (0, "pH"): (6.0, 5.0, None), (1, "Temperature"): (7.0, None, None)}


def test_round_trip_keeps_every_row(spark, odd):
    want = read_table(spark, odd, "process_results")
    got = upkeep.result_table_round_trip(spark, odd)
    assert got.schema == want.schema
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repair_is_final_and_keeps_good_rows(spark, request, folder):
    base = request.getfixturevalue(folder)
    root = new_work_dir(spark, "test-repair")
    repaired = upkeep.process_table_repair_job(spark, base, root)
    stored = read_table(spark, base, "process_results")
    readings, corrupt = upkeep.split_corrupt(stored)
    assert spark.read.schema(stored.schema).parquet(f"{root}/corrupt").count() == corrupt.count()
    assert repaired.count() == repaired.distinct().count()
    assert readings.select(*PROCESS_COLUMNS).exceptAll(repaired.select(*PROCESS_COLUMNS)).subtract(
        repaired.select(*PROCESS_COLUMNS)).isEmpty()
    good = readings.where("prediction <> 0 and not isnan(prediction)")
    assert good.subtract(repaired).isEmpty()
    again = new_work_dir(spark, "test-repair-again")
    repaired.write.parquet(f"{again}/process_results.parquet")
    read_table(spark, base, "model_weights").write.parquet(f"{again}/model_weights.parquet")
    twice = upkeep.process_table_repair_job(spark, again)
    assert twice.count() == repaired.count() and twice.subtract(repaired).isEmpty()


def test_catch_up_leaves_nothing_missing(spark, odd):
    base = new_work_dir(spark, "test-catch-up")
    table = f"{base}/process_results.parquet"
    for name in ("process_results", "process_messages", "model_weights"):
        read_table(spark, odd, name).write.parquet(f"{base}/{name}.parquet")
    before = spark.read.parquet(table).count()
    stored = {tuple(r) for r in spark.read.parquet(table).select(*upkeep.READING).collect()}
    missing = upkeep.process_catchup_job(spark, base, table)
    rows = missing.select(*upkeep.READING).collect()
    assert rows and not any(tuple(r) in stored for r in rows)
    assert missing.select(*POSITION_COLUMNS).distinct().count() == len(rows)
    assert spark.read.parquet(table).count() == before + len(rows)
    assert upkeep.process_catchup_job(spark, base, table).isEmpty()
