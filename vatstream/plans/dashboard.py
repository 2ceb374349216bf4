"""Dashboard panels as table jobs over the stored result tables.

Each function takes a session and the folder that holds the tables and returns a
DataFrame; nothing is collected. The SQL constants beside them state the same
result in plain SQL over tables registered under their own names, and the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.operators import metrics
from vatstream.schemas import IDENTITY_COLUMNS
from vatstream.session import read_table


def _process(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "process_results")


def _spectrum(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "spectrum_results")


def spectrum_prediction_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean stored spectrum prediction per UTC instant, customer and project."""
    return metrics.prediction_mean(_spectrum(spark, base).select("Time_stream", "Cust", "Project_ID", "prediction"))


def process_prediction_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean stored process prediction per UTC instant, customer and project."""
    return metrics.prediction_mean(_process(spark, base).select("Time_stream", "Cust", "Project_ID", "prediction"))


def temperature_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean vessel temperature per UTC instant and customer, across projects."""
    return metrics.temperature_mean(_process(spark, base).select("Time_stream", "Cust", "Temperature"))


def process_prediction_count(spark: SparkSession, base: str) -> DataFrame:
    """Non-null stored process predictions per customer and project; zeros count."""
    return metrics.prediction_count(_process(spark, base))


def spectrum_prediction_count(spark: SparkSession, base: str) -> DataFrame:
    """Non-null stored spectrum predictions per customer and project; zeros count."""
    return metrics.prediction_count(_spectrum(spark, base))


def process_batch_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows with a batch ID per customer and project, with each group's share."""
    counts = metrics.batch_rows(_process(spark, base))
    return metrics.share_of_total(counts, "Number of BatchID")


def spectrum_batch_rows(spark: SparkSession, base: str) -> DataFrame:
    """Spectrum rows with a batch ID per customer and project, with each group's share."""
    counts = metrics.batch_rows(_spectrum(spark, base))
    return metrics.share_of_total(counts, "Number of BatchID")


def last_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Latest non-null mean temperature of each customer's series."""
    series = metrics.temperature_series(_process(spark, base).select("Time_stream", "Cust", "Temperature"))
    return metrics.last_not_null(series, ["Cust"], "time", "Temperature")


def temperature_series_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer mean temperature series side by side: one column per customer."""
    series = metrics.temperature_series(_process(spark, base).select("Time_stream", "Cust", "Temperature"))
    return metrics.series_pivot(series, "time", "Cust", "Temperature")


def spectrum_prediction_series(spark: SparkSession, base: str) -> DataFrame:
    """Every stored spectrum prediction with its UTC time, oldest first."""
    return metrics.prediction_series(_spectrum(spark, base))


def newest_process_values(spark: SparkSession, base: str) -> DataFrame:
    """Every stored process prediction with identity and UTC time, newest first."""
    return metrics.newest_values(_process(spark, base))


def newest_process_values_top_k(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k newest stored process predictions, ties broken by identity."""
    return metrics.newest_values_top_k(_process(spark, base), k)


def scan_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean scan number per customer over the stored process rows."""
    return metrics.scan_mean(_process(spark, base))


def newest_values_column_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total of the newest-values panel's numeric column over all stored rows."""
    return metrics.column_totals(_process(spark, base), ["prediction"])


def local_to_utc(spark: SparkSession, base: str) -> DataFrame:
    """Stored local plant times beside their UTC instants."""
    return metrics.with_utc_time(_process(spark, base).select(*IDENTITY_COLUMNS))


def time_range_filter(spark: SparkSession, base: str, start: str | None = "2024-03-10 00:00:00",
                      end: str | None = "2024-03-17 00:00:00") -> DataFrame:
    """Stored process rows whose UTC time lies in [start, end)."""
    return metrics.time_range_filter(_process(spark, base), start, end)


def score_fallback_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per customer and project: all rows, 0.0-fallback rows and null predictions."""
    return metrics.fallback_summary(_process(spark, base))


def stored_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the stored process table written more than once, with copy counts."""
    return metrics.stored_duplicate_rows(_process(spark, base), IDENTITY_COLUMNS)


def approx_distinct_batches(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct batches per customer."""
    return metrics.approx_distinct_batches(_process(spark, base))


def approx_temperature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of temperature per customer."""
    return metrics.approx_quantiles(
        _process(spark, base), ["Cust"], "Temperature", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_prediction_median(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median stored process prediction per customer and project."""
    return metrics.approx_quantiles(_process(spark, base), ["Cust", "Project_ID"], "prediction", {"median": 0.5})


def scan_mean_share(spark: SparkSession, base: str) -> DataFrame:
    """Mean scan per customer (the panels' builder default) with each row's share."""
    return metrics.share_of_total(metrics.scan_mean(_process(spark, base)), "Scan")


def process_prediction_window_mean(spark: SparkSession, base: str, minutes: int = 5) -> DataFrame:
    """Mean stored process prediction per 5-minute UTC bucket, customer and project."""
    cols = _process(spark, base).select("Time_stream", "Cust", "Project_ID", "prediction")
    return metrics.bucketed_prediction_mean(cols, minutes)


def latest_batch_reading(spark: SparkSession, base: str) -> DataFrame:
    """The newest stored reading of every process batch."""
    cols = _process(spark, base).select("Cust", "Project_ID", "BatchID", "Time_stream", "Scan", "Temperature",
                                        "prediction")
    return metrics.latest_batch_reading(cols)


def spectrum_prediction_window_mean(spark: SparkSession, base: str, minutes: int = 5) -> DataFrame:
    """Mean stored spectrum prediction per 5-minute UTC bucket, customer and project."""
    cols = _spectrum(spark, base).select("Time_stream", "Cust", "Project_ID", "prediction")
    return metrics.bucketed_prediction_mean(cols, minutes)


PANELS = {
    "spectrum_prediction_mean": spectrum_prediction_mean,
    "spectrum_batch_rows": spectrum_batch_rows,
    "process_batch_rows": process_batch_rows,
    "process_prediction_mean": process_prediction_mean,
    "temperature_mean": temperature_mean,
    "last_temperature": last_temperature,
    "process_prediction_count": process_prediction_count,
    "spectrum_prediction_count": spectrum_prediction_count,
    "newest_process_values": newest_process_values_top_k,
    "newest_values_column_totals": newest_values_column_totals,
    "spectrum_prediction_series": spectrum_prediction_window_mean,
}


def dashboard_refresh_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One refresh of every monitoring panel: recompute each over the stored tables and
    write it under a new `refresh-<id>` folder in `out` (a fresh folder under the
    checkpoint root by default). Earlier refreshes are left in place for readers
    still using them; nothing is overwritten.

    Returns one row per panel with its path and the number of rows it holds. Panels
    read only the columns they need. A refresh stores aggregates and the newest values, never
    a copy of a whole table; the full listings are queries of their own.
    """
    import uuid

    from vatstream.session import new_work_dir

    target = f"{(out or new_work_dir(spark, 'dashboard')).rstrip('/')}/refresh-{uuid.uuid4().hex}"
    summary = None
    for name, panel in PANELS.items():
        path = f"{target}/{name}"
        panel(spark, base).write.parquet(path)
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("panel"), F.lit(path).alias("path"), "rows"
        )
        summary = counted if summary is None else summary.unionByName(counted)
    return summary


# The same panels as plain SQL, one statement each, over tables registered under their names.

PREDICTION_MEAN_SQL = """
SELECT Time_stream - INTERVAL 7 HOUR AS time, Cust, Project_ID, avg(CAST(prediction AS DOUBLE)) AS Predict
FROM {table} GROUP BY ALL ORDER BY time ASC NULLS LAST
"""
PROCESS_PREDICTION_MEAN_SQL = PREDICTION_MEAN_SQL.format(table="process_results")
SPECTRUM_PREDICTION_MEAN_SQL = PREDICTION_MEAN_SQL.format(table="spectrum_results")

TEMPERATURE_MEAN_SQL = """
SELECT Time_stream - INTERVAL 7 HOUR AS time, Cust, avg(Temperature) AS Temperature
FROM process_results GROUP BY ALL ORDER BY time ASC NULLS LAST
"""

PREDICTION_COUNT_SQL = """
SELECT Cust, Project_ID, count(prediction) AS Predict
FROM {table} GROUP BY ALL ORDER BY Cust ASC NULLS LAST
"""
PROCESS_PREDICTION_COUNT_SQL = PREDICTION_COUNT_SQL.format(table="process_results")
SPECTRUM_PREDICTION_COUNT_SQL = PREDICTION_COUNT_SQL.format(table="spectrum_results")

LAST_TEMPERATURE_SQL = """
WITH s AS (
  SELECT Time_stream - INTERVAL 7 HOUR AS time, Cust, avg(Temperature) AS Temperature
  FROM process_results GROUP BY ALL
)
SELECT Cust, max(time) AS time, arg_max(Temperature, time) AS Temperature
FROM s WHERE time IS NOT NULL AND Temperature IS NOT NULL GROUP BY Cust
"""

SPECTRUM_PREDICTION_SERIES_SQL = """
SELECT Time_stream - INTERVAL 7 HOUR AS time, prediction
FROM spectrum_results ORDER BY time ASC NULLS LAST
"""

NEWEST_PROCESS_VALUES_SQL = """
SELECT Time_stream - INTERVAL 7 HOUR AS time, Cust, Project_ID, BatchID, prediction
FROM process_results ORDER BY time DESC NULLS FIRST
"""

NEWEST_PROCESS_VALUES_TOP_K_SQL = """
SELECT Time_stream - INTERVAL 7 HOUR AS time, Cust, Project_ID, BatchID, prediction
FROM process_results
ORDER BY time DESC NULLS FIRST, Cust ASC NULLS LAST, Project_ID ASC NULLS LAST,
         BatchID ASC NULLS LAST, Scan DESC NULLS LAST
LIMIT 100
"""

SCAN_MEAN_SQL = "SELECT Cust, avg(Scan) AS Scan FROM process_results GROUP BY Cust"

NEWEST_VALUES_COLUMN_TOTALS_SQL = (
    "SELECT sum(CAST(prediction AS DOUBLE)) AS prediction FROM process_results"
)

LOCAL_TO_UTC_SQL = """
SELECT Cust, Project_ID, BatchID, Time_stream, Scan, Time_stream - INTERVAL 7 HOUR AS time
FROM process_results
"""

TIME_RANGE_FILTER_SQL = """
SELECT * FROM process_results
WHERE Time_stream - INTERVAL 7 HOUR >= TIMESTAMP '2024-03-10 00:00:00'
  AND Time_stream - INTERVAL 7 HOUR < TIMESTAMP '2024-03-17 00:00:00'
"""

SCORE_FALLBACK_SUMMARY_SQL = """
SELECT Cust, Project_ID, count(*) AS rows,
       count(*) FILTER (WHERE prediction = 0.0) AS zero_predictions,
       count(*) FILTER (WHERE prediction IS NULL) AS null_predictions
FROM process_results GROUP BY ALL
"""

STORED_DUPLICATE_ROWS_SQL = """
SELECT Cust, Project_ID, BatchID, Time_stream, Scan, copies FROM (
  SELECT *, count(*) AS copies FROM process_results GROUP BY ALL
) WHERE copies > 1
"""

PROCESS_PREDICTION_WINDOW_MEAN_SQL = """
WITH t AS (SELECT Time_stream - INTERVAL 7 HOUR AS time, Cust, Project_ID, prediction FROM process_results)
SELECT time_bucket(INTERVAL 5 MINUTE, time, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 5 MINUTE, time, TIMESTAMP '1970-01-01') + INTERVAL 5 MINUTE AS window_end,
       Cust, Project_ID, avg(CAST(prediction AS DOUBLE)) AS Predict, count(prediction) AS readings
FROM t WHERE time IS NOT NULL GROUP BY ALL ORDER BY window_start
"""

LATEST_BATCH_READING_KEYS_SQL = """
SELECT Cust, Project_ID, BatchID, max(Time_stream - INTERVAL 7 HOUR) AS time
FROM process_results WHERE BatchID IS NOT NULL AND Time_stream IS NOT NULL GROUP BY ALL
"""
