"""Reports on production batches: faulty stretches, model accuracy and drift from recorded runs.

A batch may hold a large share of all readings, so no window runs over a whole batch's
readings. Windows run within one day of a batch; what passes from day to day is first
reduced to a row or two a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatstream.functions.time import ntz_epoch_micros
from vatstream.plans.history import history_scan
from vatstream.schemas import MEASUREMENT_COLUMNS
from vatstream.session import read_table

BATCH = ["Cust", "Project_ID", "BatchID"]


def _known(*columns: str) -> Column:
    """Whether none of the columns is null."""
    return F.expr(" and ".join(f"{c} is not null" for c in columns))


def _number(column: str) -> Column:
    """The column's value as double, null for NaN."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def fault_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Each batch's unbroken stretches of faulty readings."""
    return find_episodes(read_table(spark, base, "process_results"))


def find_episodes(results: DataFrame) -> DataFrame:
    """Longest runs of faulty times per batch: start_time, end_time and the number of times.

    A time is faulty if any reading at it is. Readings without a batch, time or flag are skipped.
    """
    times = (results.where(_known(*BATCH, "Time_stream") & _number("Fault_flag").isNotNull())
             .groupBy(*BATCH, "Time_stream").agg(F.max(F.col("Fault_flag") != 0).alias("faulty"))
             .withColumn("day", F.to_date("Time_stream")))
    in_day = Window.partitionBy(*BATCH, "day").orderBy("Time_stream")
    before = F.lag("faulty").over(in_day)
    times = times.select("*", before.isNull().alias("first"), F.lead("faulty").over(in_day).isNull().alias("last"),
                         F.coalesce(before != F.col("faulty"), F.lit(False)).cast("int").alias("turn"))
    runs = (times.withColumn("run", F.sum("turn").over(in_day)).groupBy(*BATCH, "day", "run")
            .agg(F.max("faulty").alias("faulty"), F.min("Time_stream").alias("start_time"),
                 F.max("Time_stream").alias("end_time"), F.count("*").alias("times"),
                 F.max("first").alias("first"), F.max("last").alias("last")))
    # Only a day's first and last run can go on in another day; the others stay apart by day.
    runs = runs.withColumn("day", F.when(~(F.col("first") | F.col("last")), F.col("day")))
    in_order = Window.partitionBy(*BATCH, "day").orderBy("start_time")
    goes_on = F.col("faulty") & F.col("first") & F.lag(F.col("faulty") & F.col("last"), 1, False).over(in_order)
    runs = runs.withColumn("starts", (~goes_on).cast("int")).withColumn("episode", F.sum("starts").over(in_order))
    return (runs.where("faulty").groupBy(*BATCH, "day", "episode")
            .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                 F.sum("times").alias("times")).drop("day", "episode"))


FAULT_EPISODES_SQL = """
WITH times AS (
  SELECT Cust, Project_ID, BatchID, Time_stream, bool_or(Fault_flag <> 0) AS faulty
  FROM process_results
  WHERE Cust IS NOT NULL AND Project_ID IS NOT NULL AND BatchID IS NOT NULL AND Time_stream IS NOT NULL
    AND Fault_flag IS NOT NULL AND NOT isnan(Fault_flag)
  GROUP BY ALL
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY Cust, Project_ID, BatchID ORDER BY Time_stream)
          - row_number() OVER (PARTITION BY Cust, Project_ID, BatchID, faulty ORDER BY Time_stream) AS run
  FROM times
)
SELECT Cust, Project_ID, BatchID, min(Time_stream) AS start_time, max(Time_stream) AS end_time, count(*) AS times
FROM runs WHERE faulty GROUP BY Cust, Project_ID, BatchID, run
"""


def latest_assays(spectra: DataFrame, assays: DataFrame) -> DataFrame:
    """Spectra with the latest assay of their batch that isn't after them; without one they are left out.

    Both have the batch columns and Time_stream; assays of the same time are averaged.
    """
    assays = assays.groupBy(*BATCH, "Time_stream").agg(F.avg("assay").alias("assay"))
    events = (spectra.unionByName(assays, allowMissingColumns=True).where(_known(*BATCH, "Time_stream"))
              .withColumn("day", F.to_date("Time_stream")))
    days = events.groupBy(*BATCH, "day").agg(
        F.max_by("assay", F.when(F.col("assay").isNotNull(), F.col("Time_stream"))).alias("newest"))
    earlier = Window.partitionBy(*BATCH).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*BATCH, "day", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    same_day = F.last("assay", ignorenulls=True).over(Window.partitionBy(*BATCH, "day").orderBy("Time_stream"))
    return (events.withColumn("assay", same_day).where(F.col("prediction").isNotNull()).join(days, [*BATCH, "day"])
            .withColumn("assay", F.coalesce("assay", "carried")).where(F.col("assay").isNotNull())
            .drop("day", "carried"))


def model_accuracy_report(spark: SparkSession, base: str) -> DataFrame:
    """Bias and root mean squared error of both models' stored predictions against penicillin assays."""
    process = read_table(spark, base, "process_results").select(
        *BATCH, "Time_stream", _number("prediction").alias("prediction"),
        _number("Offline_Penicillin_concentration").alias("assay")).where(_known(*BATCH, "assay"))
    spectra = read_table(spark, base, "spectrum_results").select(
        "Cust", "Project_ID", F.col("BatchID").cast("string").alias("BatchID"), "Time_stream",
        _number("prediction").alias("prediction")).where(_known("prediction"))
    pairs = process.withColumn("model", F.lit("process")).unionByName(
        latest_assays(spectra, process.drop("prediction")).withColumn("model", F.lit("spectrum")))
    error = F.col("prediction") - F.col("assay")
    return pairs.where(_known("prediction")).groupBy("model", *BATCH).agg(
        F.count("*").alias("pairs"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse"))


MODEL_ACCURACY_SQL = """
WITH assays AS (
  SELECT Cust, Project_ID, BatchID, Time_stream, prediction, Offline_Penicillin_concentration AS assay
  FROM process_results
  WHERE Offline_Penicillin_concentration IS NOT NULL AND NOT isnan(Offline_Penicillin_concentration)
), at_time AS (
  SELECT Cust, Project_ID, BatchID, Time_stream, avg(assay) AS assay
  FROM assays WHERE Time_stream IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT 'process' AS model, Cust, Project_ID, BatchID, CAST(prediction AS DOUBLE) AS prediction, assay FROM assays
  UNION ALL
  SELECT 'spectrum', s.Cust, s.Project_ID, a.BatchID, CAST(s.prediction AS DOUBLE), a.assay
  FROM spectrum_results s ASOF JOIN at_time a
    ON s.Cust = a.Cust AND s.Project_ID = a.Project_ID AND CAST(s.BatchID AS VARCHAR) = a.BatchID
   AND s.Time_stream >= a.Time_stream
)
SELECT model, Cust, Project_ID, BatchID, count(*) AS pairs, avg(prediction - assay) AS bias,
       sqrt(avg((prediction - assay) * (prediction - assay))) AS rmse
FROM pairs
WHERE prediction IS NOT NULL AND NOT isnan(prediction)
  AND Cust IS NOT NULL AND Project_ID IS NOT NULL AND BatchID IS NOT NULL
GROUP BY ALL
"""


def _by_measurement(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per measurement from one struct column for each."""
    entries = F.array(*[F.struct(F.lit(c).alias("measurement"), F.col(c).alias("v")) for c in MEASUREMENT_COLUMNS])
    return df.select(*keys, F.explode(entries).alias("e")).select(*keys, "e.measurement", "e.v.*")


def profile_deviation(results: DataFrame, recorded: DataFrame) -> DataFrame:
    """Each batch's hourly means beside the mean course of recorded runs.

    deviation counts standard deviations of the recorded values; it is null where they are all
    equal or there are none. Hours run from a batch's first reading. Null and NaN are ignored.
    """
    hour = F.floor("time_h").cast("long").alias("hour")
    profile = _by_measurement(recorded.groupBy(hour).agg(*[F.struct(
        F.avg(_number(c)).alias("expected"), F.stddev_pop(_number(c)).alias("spread"),
        (F.min(_number(c)) < F.max(_number(c))).alias("varies")).alias(c) for c in MEASUREMENT_COLUMNS]), ["hour"])
    stored = results.where(_known(*BATCH, "Time_stream")).select(*BATCH, "Time_stream", *MEASUREMENT_COLUMNS)
    starts = stored.groupBy(*BATCH).agg(F.min("Time_stream").alias("start"))
    passed = F.floor((ntz_epoch_micros("Time_stream") - ntz_epoch_micros("start")) / F.lit(3_600_000_000))
    hourly = stored.join(starts, BATCH).groupBy(*BATCH, passed.cast("long").alias("hour")).agg(
        *[F.struct(F.avg(_number(c)).alias("actual")).alias(c) for c in MEASUREMENT_COLUMNS])
    actual = _by_measurement(hourly, [*BATCH, "hour"]).where(_known("actual"))
    deviation = F.when(F.col("varies"), F.round((F.col("actual") - F.col("expected")) / F.col("spread"), 6))
    return actual.join(profile, ["hour", "measurement"], "left").select(
        *BATCH, "hour", "measurement", "actual", "expected", deviation.alias("deviation"))


def batch_profile_deviation(spark: SparkSession, base: str) -> DataFrame:
    """Stored batches that drift from the course of recorded runs, hour by hour."""
    return profile_deviation(read_table(spark, base, "process_results"), history_scan(spark, base))
