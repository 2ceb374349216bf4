"""Jobs over recorded batch runs and message encoding.

Recorded CSV runs are parsed, numbered and stamped as a batch, scored, merged with
the live feed, or backfilled into the process topic as keyed JSON records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.functions.encode import encode_messages
from vatstream.functions.time import stamp_time
from vatstream.operators import scoring
from vatstream.plans.messages import decoded_process
from vatstream.plans.scoring import process_network
from vatstream.schemas import (
    MEASUREMENT_COLUMNS,
    MEASUREMENT_KEYS,
    PROCESS_COLUMNS,
    PROCESS_TOPIC,
)
from vatstream.session import new_work_dir, read_table
from vatstream.sources import history, topics

HISTORY_CUST = "HIS"
HISTORY_PROJECT = "HIS-01"
HISTORY_START = "2024-05-01 00:00:00"
HISTORY_STEP_SECONDS = 5


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "history_lines")


def history_scan(spark: SparkSession, base: str) -> DataFrame:
    """Recorded batch CSV files parsed into typed rows, one per data line, in file order."""
    return history.parse_history(_lines(spark, base))


def number_scans(rows: DataFrame, start: str, step_seconds: int) -> DataFrame:
    """Scan = the file's data-row number; Time_stream = start + (Scan - 1) * step seconds."""
    scan = F.col("row_no").cast("long")
    return rows.withColumns({"Scan": scan, "Time_stream": stamp_time(scan, start, step_seconds)})


def number_history_scans(spark: SparkSession, base: str, start: str = HISTORY_START,
                         step_seconds: int = HISTORY_STEP_SECONDS) -> DataFrame:
    """Each recorded file's data rows numbered from 1 and stamped with a local time."""
    rows = number_scans(history_scan(spark, base), start, step_seconds)
    return rows.select("file_name", "Scan", "Time_stream")


def first_scans(spark: SparkSession, base: str, n: int = 101, start: str = HISTORY_START,
                step_seconds: int = HISTORY_STEP_SECONDS) -> DataFrame:
    """The first n data rows of each recorded file (101 by default)."""
    return number_history_scans(spark, base, start, step_seconds).where(F.col("Scan") <= F.lit(n))


def tag_history(rows: DataFrame, cust: str, project: str) -> DataFrame:
    """History rows as process readings: constant customer and project, BatchID = file name."""
    return rows.select(
        F.lit(cust).alias("Cust"),
        F.lit(project).alias("Project_ID"),
        F.col("file_name").alias("BatchID"),
        F.lit(None).cast("timestamp_ntz").alias("Time_stream"),
        F.col("row_no").cast("double").alias("Scan"),
        *MEASUREMENT_COLUMNS,
    )


def merge_process_feeds(spark: SparkSession, base: str) -> DataFrame:
    """The decoded live process feed and the tagged recorded history as one table, duplicates kept."""
    live = decoded_process(read_table(spark, base, "process_messages")).select(*PROCESS_COLUMNS)
    recorded = tag_history(history_scan(spark, base), HISTORY_CUST, HISTORY_PROJECT)
    return live.unionByName(recorded)


def score_recorded_history(spark: SparkSession, base: str) -> DataFrame:
    """Every recorded history row scored with the process network, numbered per file."""
    net = process_network(spark, base)
    scored = scoring.score_process_network(history_scan(spark, base), net)
    return scored.select("file_name", F.col("row_no").cast("long").alias("Scan"), "prediction", "score_ok")


def backfill_messages(rows: DataFrame, cust: str, project: str, start: str, step_seconds: int) -> DataFrame:
    """History rows as keyed process-topic records: tagged, numbered, time-stamped JSON."""
    numbered = number_scans(rows, start, step_seconds)
    body = numbered.select(
        F.col("Time_stream"),
        F.col("Scan"),
        F.lit(cust).alias("Cust"),
        F.lit(project).alias("Project_ID"),
        F.col("file_name").alias("BatchID"),
        *MEASUREMENT_COLUMNS,
    )
    names = {"Time_stream": "Time stream", **dict(zip(MEASUREMENT_COLUMNS, MEASUREMENT_KEYS))}
    return topics.to_envelopes(encode_messages(body, "Scan", names), PROCESS_TOPIC)


def history_backfill_job(spark: SparkSession, base: str, cust: str = HISTORY_CUST,
                         project: str = HISTORY_PROJECT, start: str = HISTORY_START,
                         step_seconds: int = HISTORY_STEP_SECONDS, servers: str | None = None,
                         out: str | None = None) -> DataFrame:
    """Turn recorded CSV runs into process-topic records and publish them.

    With `servers` the records go to Kafka; otherwise they are written as envelope
    files to `out` (a fresh folder under the checkpoint root by default), and the
    written records are read back and returned.
    """
    records = backfill_messages(history_scan(spark, base), cust, project, start, step_seconds)
    if servers:
        topics.publish(records, servers=servers)
        return records
    target = out or new_work_dir(spark, "backfill")
    topics.publish(records, path=target)
    return spark.read.parquet(target).select("key", "value", "topic")


def encode_process_messages(spark: SparkSession, base: str) -> DataFrame:
    """Stored process readings as keyed JSON messages; null keys kept, NaN written as null."""
    return encode_messages(read_table(spark, base, "process_results"), "Scan")
