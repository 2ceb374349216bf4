"""Exact running counts within groups, without putting a whole group in one task.

Numbering a group's rows 1..n in order with `row_number()` over a window sorts the
entire group inside a single task. When one group (a recorded file, a hot batch)
holds a large share of the rows, that task holds all of them. Here the order key is
cut into fixed-size blocks: a window counts within each (group, block) and a small
prefix sum over per-block totals supplies the count of all earlier blocks. Every
window partition is bounded by the block size, whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def running_count(df: DataFrame, keys: list[str], order: str, counted: Column, name: str,
                  block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add `name`: per group of `keys`, how many rows up to and including this one
    (by the integral, unique-per-group `order` column) satisfy `counted`.
    """
    block = F.floor(F.col(order) / F.lit(block_size)).cast("long")
    staged = df.withColumns({"_block": block, "_hit": F.when(counted, 1).otherwise(0)})
    within = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_in_block", F.sum("_hit").over(within))

    totals = staged.groupBy(*keys, "_block").agg(F.sum("_hit").alias("_block_hits"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_before", F.coalesce(F.sum("_block_hits").over(earlier), F.lit(0))).drop(
        "_block_hits"
    )
    joined = staged.join(offsets, on=[*keys, "_block"], how="inner")
    return joined.withColumn(name, (F.col("_before") + F.col("_in_block")).cast("long")).drop(
        "_block", "_hit", "_in_block", "_before"
    )
