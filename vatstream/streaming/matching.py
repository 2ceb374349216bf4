"""Match the two live streams: each scored spectrum with the newest process reading of its batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatstream.functions.time import ntz_epoch_micros
from vatstream.schemas import POSITION_COLUMNS

SPECTRUM_COLUMNS = [*POSITION_COLUMNS, "Time_stream", "Cust", "Project_ID", "BatchID", "Scan", "prediction"]
MATCH_COLUMNS = [*SPECTRUM_COLUMNS, "reading_time", "process_prediction"]
_BATCH = ["Cust", "Project_ID", "batch"]


def _instant(column: str) -> Column:
    """The local time as an instant that a watermark can follow; only differences matter."""
    return F.timestamp_micros(ntz_epoch_micros(column))


def spectrum_matches(spectra: DataFrame, readings: DataFrame, max_age: int = 12 * 3600,
                     lateness: str | None = None) -> DataFrame:
    """Every spectrum, alone and with each reading of its batch at most `max_age` seconds older.

    Both are streams (or tables) of scored rows. The rows are meant for `merge_matches`, which
    keeps the newest reading of each spectrum. Time is cut into stretches of `max_age`, and a
    reading is sent to its own and the next one, so a batch that runs for long is spread over
    many tasks. By default both streams' state is kept, so messages may come in any order; with
    `lateness`, a watermark drops what can only meet messages later than that.
    """
    stretch = F.floor(F.unix_seconds("instant") / max_age)
    alone = spectra.select(*SPECTRUM_COLUMNS)
    left = alone.where("BatchID <> 0 and Time_stream is not null").select(
        "*", F.col("BatchID").cast("string").alias("batch"), _instant("Time_stream").alias("instant"))
    right = readings.where("Time_stream is not null").select(
        *[F.col(c).alias(f"reading_{c}") for c in ("partition", "offset", "Cust", "Project_ID")],
        F.col("BatchID").alias("reading_batch"), F.col("Time_stream").alias("reading_time"),
        F.col("prediction").alias("process_prediction"), _instant("Time_stream").alias("reading_instant"))
    if lateness:
        left, right = left.withWatermark("instant", lateness), right.withWatermark("reading_instant", lateness)
    own = F.floor(F.unix_seconds("reading_instant") / max_age)
    left = left.withColumn("stretch", stretch)
    right = right.withColumn("reading_stretch", F.explode(F.array(own, own + 1)))
    same = [F.col(c) == F.col(f"reading_{c}") for c in (*_BATCH, "stretch")]
    age = F.expr(f"reading_instant <= instant and reading_instant >= instant - interval {max_age} seconds")
    pairs = left.join(right, [*same, age]).select(*MATCH_COLUMNS, "reading_partition", "reading_offset")
    return alone.unionByName(pairs, allowMissingColumns=True)


def merge_matches(rows: DataFrame) -> DataFrame:
    """The row of each spectrum with the newest reading; of readings at one time, the last in the topic."""
    order = F.struct("reading_time", "reading_partition", "reading_offset")  # null, for no reading, is the least
    values = [c for c in rows.columns if c not in POSITION_COLUMNS]
    best = rows.groupBy(*POSITION_COLUMNS).agg(F.max_by(F.struct(*values), order).alias("best"))
    return best.select(*[c if c in POSITION_COLUMNS else F.col(f"best.{c}").alias(c) for c in rows.columns])
