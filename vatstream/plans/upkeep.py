"""Upkeep of the stored result tables: create, repair, and catch up after an outage.

Every job writes to new tables; tables that it reads stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.operators import scoring
from vatstream.plans.scoring import process_network
from vatstream.schemas import PROCESS_COLUMNS
from vatstream.session import new_work_dir, read_table
from vatstream.sources.tables import append_results, create_result_tables, result_tables
from vatstream.sources.topics import dedupe_positions
from vatstream.streaming import jobs

READING = ["Cust", "Project_ID", "BatchID", "Scan"]


def result_table_round_trip(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Fill newly created result tables from the stored rows and read the process rows back.

    Tables that an earlier run left at `location` (a new folder by default) are replaced. Rows
    lost or added on the way, in either table, are an error.
    """
    location = location or new_work_dir(spark, "result-tables")
    for table, path in create_result_tables(spark, location).items():
        append_results(read_table(spark, base, table), path, table)
    stored = {table: spark.read.parquet(path) for table, path in result_tables(spark, location).items()}
    for table, rows in stored.items():
        if rows.count() != read_table(spark, base, table).count():
            raise RuntimeError(f"{table} came back with another number of rows")
    return stored["process_results"]


def split_corrupt(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that hold a reading, and those that are null or NaN in every column but prediction."""
    kinds = dict(results.dtypes)
    blank = F.lit(True)
    for name in PROCESS_COLUMNS:
        empty = F.col(name).isNull()
        blank &= (empty | F.isnan(name)) if kinds[name] == "double" else empty
    return results.where(~blank), results.where(blank)


def process_table_repair_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Score fallback predictions again, drop rows written twice and set corrupt rows aside.

    Writes the tables `repaired` and `corrupt` under `out` (a new folder by default) and returns
    the repaired one. Repairing it again changes nothing.
    """
    target = (out or new_work_dir(spark, "repaired-results")).rstrip("/")
    results = read_table(spark, base, "process_results")
    readings, corrupt = split_corrupt(results)
    corrupt.write.parquet(f"{target}/corrupt")
    scored = scoring.score_process_network(readings.withColumnRenamed("prediction", "stored"),
                                           process_network(spark, base), prediction="current")
    missing = F.col("stored").isNull() | F.isnan("stored") | (F.col("stored") == 0)
    prediction = F.when(missing & F.col("score_ok"), F.col("current")).otherwise(F.col("stored")).cast("float")
    repaired = scored.select(*PROCESS_COLUMNS, prediction.alias("prediction")).distinct()
    repaired.write.parquet(f"{target}/repaired")
    return spark.read.schema(repaired.schema).parquet(f"{target}/repaired")


def process_catchup_job(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Score the topic's readings that no stored row has, and append them to a result table.

    Readings are compared by customer, project, batch and scan; one without any of them can't be
    matched and is left out. `table` is the Parquet table to append to, a new one by default.
    Returns the appended rows with their topic positions.
    """
    scored = jobs.score_process_records(read_table(spark, base, "process_messages"), process_network(spark, base))
    known = ~F.isnan("Scan")
    for name in READING:
        known &= F.col(name).isNotNull()
    stored = read_table(spark, base, "process_results").select(*READING)
    missing = dedupe_positions(scored.where(known).select(*jobs.PROCESS_OUTPUT)).join(stored, READING, "left_anti")
    path = new_work_dir(spark, "missing-readings")
    missing.select(*jobs.PROCESS_OUTPUT).write.parquet(path)
    missing = spark.read.parquet(path)
    append_results(missing, table or new_work_dir(spark, "caught-up-results"))
    return missing
