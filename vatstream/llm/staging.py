"""Written intermediate tables and fixed-size membership bitmaps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.session import new_work_dir

BITMAP_BITS = 1 << 26
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    The stored copy cuts the lineage: a lost executor costs no more than the tasks it ran,
    and later jobs see the same rows. It also makes the shuffle files behind it useless, so Spark
    deletes them at once; by default they stay until the driver's JVM happens to collect garbage.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, purpose)
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def keep_batches_small(spark: SparkSession, megabytes: int = 8) -> None:
    """Hand rows to Python in batches of at most so many MB from now on in this session.

    By default up to 64 MB go at once. Every task of an executor holds a batch several times, in
    the JVM's buffers and in Python, and neither gives such memory back to the machine.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{megabytes}m")


def membership_bitmap(keys: DataFrame, key: Column, bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap with the cell of every 64-bit key set, for filtering rows before a join.

    Its size is fixed (8 MB by default) however many keys there are, so tasks can hold it. A
    set bit means "perhaps": the join that follows stays exact, and a full bitmap only filters
    less. At most `bits / 64` combined rows reach the driver.
    """
    cell = F.shiftrightunsigned(key, 64 - (bits.bit_length() - 1))
    words = (keys.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("mask"))
             .toArrow())
    bitmap = np.zeros(bits // 64, dtype=np.int64)
    bitmap[words["word"].to_numpy()] = words["mask"].to_numpy()
    return bitmap.view(np.uint64)


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit keys may be members."""
    cell = keys >> np.uint64(64 - (len(bitmap) * 64).bit_length() + 1)
    return (bitmap[(cell >> np.uint64(6)).astype(np.int64)] >> (cell & np.uint64(63))) & np.uint64(1) == 1
