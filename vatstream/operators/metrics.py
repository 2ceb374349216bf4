"""Monitoring metrics over the stored result tables.

These are the dashboard panels: prediction means and counts by customer and project,
temperature series, newest values, shares and last values. Every metric is a grouped
aggregation with map-side partial aggregation, so a hot customer or batch is
combined inside each task before the shuffle and never lands whole in one task.
Groups compare text exactly (case and spaces matter) and null keys form their own
group, as Spark's `groupBy` does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatstream.functions.time import local_to_utc


def with_utc_time(df: DataFrame, source: str = "Time_stream", name: str = "time") -> DataFrame:
    """Add the UTC instant of the stored local time."""
    return df.withColumn(name, local_to_utc(source))


def prediction_mean(results: DataFrame) -> DataFrame:
    """Mean prediction per UTC instant, customer and project, ordered by time (nulls last).

    Fallback zeros are values like any other; null predictions are skipped.
    """
    return (
        with_utc_time(results)
        .groupBy("time", "Cust", "Project_ID")
        .agg(F.avg(F.col("prediction").cast("double")).alias("Predict"))
        .orderBy(F.asc_nulls_last("time"))
    )


def temperature_series(process: DataFrame) -> DataFrame:
    """Mean vessel temperature per UTC instant and customer, across projects, unordered.

    NaN propagates into the mean, as in SQL `avg`; nulls are skipped. Metrics built
    on the series (last values, pivots) start here, so they pay for no sort.
    """
    return with_utc_time(process).groupBy("time", "Cust").agg(F.avg("Temperature").alias("Temperature"))


def temperature_mean(process: DataFrame) -> DataFrame:
    """The temperature series as a panel: ordered by time, nulls last."""
    return temperature_series(process).orderBy(F.asc_nulls_last("time"))


def prediction_count(results: DataFrame) -> DataFrame:
    """Non-null predictions per customer and project, ordered by customer (nulls last)."""
    return (
        results.groupBy("Cust", "Project_ID")
        .agg(F.count("prediction").alias("Predict"))
        .orderBy(F.asc_nulls_last("Cust"))
    )


def batch_rows(results: DataFrame) -> DataFrame:
    """Rows that carry a batch ID per customer and project.

    This counts rows, not distinct batches; `approx_distinct_batches` counts batches.
    """
    return results.groupBy("Cust", "Project_ID").agg(F.count("BatchID").alias("Number of BatchID"))


def share_of_total(counts: DataFrame, value: str, name: str = "percent") -> DataFrame:
    """Each row's percentage of the column total.

    The total is a scalar subquery over the aggregated rows, so no row is paired
    with another and nothing is funnelled through one partition.
    """
    total = counts.agg(F.sum(F.col(value).cast("double"))).scalar()
    return counts.withColumn(
        name, F.lit(100.0) * F.try_divide(F.col(value).cast("double"), total)
    )


def last_not_null(series: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    """Latest row with a non-null time and value per key, as (keys, time, value).

    A series ending in 5.0 then null yields 5.0: rows with a null value are
    removed before the arg-max, which a bare `max_by` would not do.
    """
    kept = series.where(F.col(time).isNotNull() & F.col(value).isNotNull())
    return kept.groupBy(*keys).agg(
        F.max(time).alias(time), F.max_by(F.col(value), F.col(time)).alias(value)
    )


def series_pivot(series: DataFrame, time: str, label: str, value: str,
                 labels: list[str | None] | None = None) -> DataFrame:
    """One row per instant, one column per label value, gaps null.

    Columns are named for their exact label (`null` for a missing one). Storage formats ignore
    case, so a name that an earlier column has in another case gets the suffix `_2`, `_3` and so
    on. Pass `labels` when they are known to skip the extra job that finds them.
    """
    if labels is None:
        labels = [r[0] for r in series.select(label).distinct().orderBy(F.asc_nulls_last(label)).collect()]
    used, columns = {time.lower()}, []
    for found in labels:
        name, n = str(found) if found is not None else "null", 1
        while (free := name if n == 1 else f"{name}_{n}").lower() in used:
            n += 1
        used.add(free.lower())
        columns.append(F.first(F.when(F.col(label).eqNullSafe(F.lit(found)), F.col(value)), ignorenulls=True).alias(free))
    rows = series.groupBy(time)
    pivoted = rows.agg(*columns) if columns else series.select(time).distinct()
    return pivoted.orderBy(F.asc_nulls_last(time))


def prediction_series(results: DataFrame) -> DataFrame:
    """Every prediction with its UTC time, oldest first, null times last."""
    return with_utc_time(results).select("time", "prediction").orderBy(F.asc_nulls_last("time"))


NEWEST_COLUMNS = ["time", "Cust", "Project_ID", "BatchID", "prediction"]


def newest_values(results: DataFrame) -> DataFrame:
    """Every prediction with identity and UTC time, newest first, null times first."""
    return with_utc_time(results).select(*NEWEST_COLUMNS).orderBy(F.desc_nulls_first("time"))


def newest_values_top_k(results: DataFrame, k: int) -> DataFrame:
    """The k newest predictions with a total tie order.

    `orderBy(...).limit(k)` plans as a per-partition top-k followed by a merge of k
    rows per partition, so the table is never fully sorted or shuffled.
    """
    order: list[Column] = [
        F.desc_nulls_first("time"),
        F.asc_nulls_last("Cust"),
        F.asc_nulls_last("Project_ID"),
        F.asc_nulls_last("BatchID"),
        F.desc_nulls_last("Scan"),
    ]
    return with_utc_time(results).orderBy(*order).limit(k).select(*NEWEST_COLUMNS)


def scan_mean(results: DataFrame) -> DataFrame:
    """Mean scan number per customer."""
    return results.groupBy("Cust").agg(F.avg("Scan").alias("Scan"))


def column_totals(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the sum of each numeric column as double (null when all null)."""
    return df.agg(*[F.sum(F.col(c).cast("double")).alias(c) for c in columns])


def fallback_summary(results: DataFrame) -> DataFrame:
    """Rows, 0.0-fallback predictions and null predictions per customer and project."""
    return results.groupBy("Cust", "Project_ID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("prediction") == 0.0, True)).alias("zero_predictions"),
        F.count(F.when(F.col("prediction").isNull(), True)).alias("null_predictions"),
    )


def time_range_filter(results: DataFrame, start: str | None = None, end: str | None = None,
                      source: str = "Time_stream") -> DataFrame:
    """Keep rows whose UTC time lies in [start, end); no bounds keeps every row.

    The bounds are shifted to local time once, on the driver side of the plan, so
    the comparison runs on the stored column itself and pushes down to the scan.
    """
    from vatstream.functions.time import utc_to_local

    cond = None
    if start is not None:
        cond = F.col(source) >= utc_to_local(F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        upper = F.col(source) < utc_to_local(F.lit(end).cast("timestamp_ntz"))
        cond = upper if cond is None else cond & upper
    return results if cond is None else results.where(cond)


def approx_distinct_batches(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null batch IDs per customer."""
    return results.groupBy("Cust").agg(
        F.approx_count_distinct("BatchID", rsd).cast("double").alias("batches")
    )


def approx_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of `value` per group; NaN and null values are ignored.

    `percentile_approx` keeps a bounded sketch per group with rank error about
    1/accuracy of the group size, merged partially before the shuffle.
    """
    v = F.col(value).cast("double")
    clean = F.when(~F.isnan(v), v)
    probs = list(quantiles.values())
    sketch = F.percentile_approx(clean, probs, accuracy).alias("_q")
    out = df.groupBy(*keys).agg(sketch)
    return out.select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def stored_duplicate_rows(results: DataFrame, identity: list[str]) -> DataFrame:
    """Groups of rows equal in every column (null matching null) that occur twice or more.

    Grouping on all columns combines copies map-side, so a block repeated by a
    retried write is counted without moving every copy through the shuffle.
    """
    counted = results.groupBy(*results.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(*identity, "copies")



def bucketed_prediction_mean(results: DataFrame, minutes: int = 5) -> DataFrame:
    """Mean prediction per UTC time bucket of `minutes`, customer and project.

    Exact-second groups hold one reading each, so this is the series a monitoring
    view can plot. Buckets align to the epoch; rows without a time belong to no
    bucket and are left out. Ordered by bucket start.
    """
    bucket = F.window(local_to_utc("Time_stream"), f"{minutes} minutes")
    staged = results.select(bucket.alias("_w"), "Cust", "Project_ID", "prediction")
    return (
        staged.groupBy("_w", "Cust", "Project_ID")
        .agg(F.avg(F.col("prediction").cast("double")).alias("Predict"), F.count("prediction").alias("readings"))
        .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                "Cust", "Project_ID", "Predict", "readings")
        .orderBy("window_start")
    )


def latest_batch_reading(results: DataFrame) -> DataFrame:
    """The newest reading of every batch: its UTC time, scan, temperature and prediction.

    Rows without a batch ID or a time are skipped. The newest is the latest time,
    then the highest scan. An arg-max per batch combines map-side, so a hot batch
    leaves one candidate per task before the shuffle.
    """
    staged = with_utc_time(results).where(F.col("BatchID").isNotNull() & F.col("time").isNotNull())
    order = F.struct(F.col("time"), F.coalesce(F.col("Scan"), F.lit(float("-inf"))))
    latest = staged.groupBy("Cust", "Project_ID", "BatchID").agg(
        F.max_by(F.struct("time", "Scan", "Temperature", "prediction"), order).alias("_r")
    )
    return latest.select("Cust", "Project_ID", "BatchID", "_r.time", "_r.Scan", "_r.Temperature", "_r.prediction")
