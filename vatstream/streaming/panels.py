"""Monitoring panels that stay cheap to refresh while the result tables grow.

A refresh reads only the batches stored since the last one. Their rows become sums and counts
per panel and group, which are merged into those of earlier batches; a late reading adds to its
old group like any other.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatstream.operators.metrics import with_utc_time
from vatstream.schemas import POSITION_COLUMNS
from vatstream.streaming.merged import MergedTable, Ranges, add_to_ranges
from vatstream.streaming.sinks import IdempotentAppend

PANEL_KEYS = ["panel", "time", "Cust", "Project_ID"]
MEANS = ["spectrum_prediction_mean", "process_prediction_mean", "temperature_mean"]


def _row(panel: str, total: Column | None, n: str, time: bool = True, project: bool = True) -> Column:
    """One panel's share of a group: keys that the panel doesn't group by are null."""
    return F.struct(
        F.lit(panel).alias("panel"),
        (F.col("time") if time else F.lit(None).cast("timestamp_ntz")).alias("time"),
        F.col("Cust"),
        (F.col("Project_ID") if project else F.lit(None).cast("string")).alias("Project_ID"),
        (F.lit(None).cast("double") if total is None else total).alias("total"),
        F.col(n).alias("n"),
    )


def panel_sums(results: DataFrame, table: str) -> DataFrame:
    """Sums and counts of every panel over rows of a result table: panel, its keys, total and n.

    The rows are grouped once, by time, customer and project; all panels follow from that.
    """
    kind = table.split("_")[0]
    value = F.col("prediction").cast("double")
    sums = {"total": F.sum(value), "n": F.count(value), "batches": F.count("BatchID")}
    if kind == "process":
        sums |= {"warmth": F.sum("Temperature"), "warm": F.count("Temperature")}
    groups = with_utc_time(results).groupBy("time", "Cust", "Project_ID").agg(*[e.alias(n) for n, e in sums.items()])
    rows = [_row(f"{kind}_prediction_mean", F.col("total"), "n"), _row(f"{kind}_prediction_count", None, "n", time=False),
            _row(f"{kind}_batch_rows", None, "batches", time=False)]
    if kind == "process":
        rows.append(_row("temperature_mean", F.col("warmth"), "warm", project=False))
    return groups.select(F.inline(F.array(*rows)))


def merge_sums(sums: DataFrame) -> DataFrame:
    """Add up the sums of equal groups; sorted, so a reader of one panel skips the others' blocks."""
    return (sums.groupBy(*PANEL_KEYS).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            .sortWithinPartitions("panel", "time"))


class LivePanels:
    """The panels over two growing result tables, `process_results` and `spectrum_results`."""

    def __init__(self, path: str, tables: dict[str, IdempotentAppend]) -> None:
        self.tables = tables
        self.sums = MergedTable(path, merge_sums)

    def refresh(self, spark: SparkSession) -> dict[str, list[int]]:
        """Take in what was stored since the last refresh; returns the batch ids read, by table."""
        known = self.sums.state(spark)["batches"]
        fresh = {name: table.batches_besides(spark, known.get(name, [])) for name, table in self.tables.items()}
        fresh = {name: ids for name, ids in fresh.items() if ids}
        added = None
        for name, ids in fresh.items():
            part = panel_sums(self.tables[name].read(spark, batches=add_to_ranges([], ids)), name)
            added = part if added is None else added.unionByName(part)
        if added is not None:
            self.sums.add(added, fresh)
        return fresh

    def read(self, spark: SparkSession) -> DataFrame:
        """All panels: panel, time, Cust, Project_ID and value, a mean (null without values) or a count."""
        mean = F.try_divide("total", F.col("n").cast("double"))
        value = F.when(F.col("panel").isin(MEANS), mean).otherwise(F.col("n").cast("double"))
        return self.sums.read(spark).select(*PANEL_KEYS, value.alias("value"))


def _offset_ranges(positions: DataFrame) -> dict[str, Ranges]:
    """The unbroken runs of offsets in every topic partition, as text keys and ranges.

    A micro-batch's offsets of one partition are sorted in one task, as the topic itself keeps them.
    """
    order = F.row_number().over(Window.partitionBy("topic", "partition").orderBy("offset"))
    runs = (positions.select(*POSITION_COLUMNS).distinct().withColumn("run", F.col("offset") - order)
            .groupBy("topic", "partition", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")))
    found: dict[str, Ranges] = {}
    for row in runs.collect():
        found.setdefault(json.dumps([row.topic, row.partition]), []).append([row.first, row.last])
    return found


class LiveSums:
    """Sum and count of a value per group of a topic's rows, current with every micro-batch.

    Each topic position counts once, however often and late it is delivered. Known positions are
    kept as ranges of offsets beside the sums; a range grows with the topic, so what is kept only
    grows with groups and with gaps in the offsets. No group is ever closed: a late reading adds
    to its old group, which needs no watermark and no streaming state.
    """

    def __init__(self, path: str, keys: list[str], value: str) -> None:
        self.keys = keys
        self.value = value
        self.sums = MergedTable(path, lambda rows: rows.groupBy(*keys).agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.sums.holds(spark, "stream", batch_id):
            return
        known = self.sums.state(spark)["notes"].get("positions", {})
        ranges = [(*json.loads(key), first, last) for key, runs in known.items() for first, last in runs]
        seen = spark.createDataFrame(ranges, "topic string, partition int, first long, last long")
        same = [batch[c] == seen[c] for c in ("topic", "partition")]
        fresh = batch.join(seen, [*same, batch["offset"].between(seen["first"], seen["last"])], "left_anti")
        value, value_count = F.col(self.value).cast("double"), F.col("total").isNotNull().cast("long")
        rows = fresh.select(*POSITION_COLUMNS, *self.keys, value.alias("total")).distinct().select(
            *self.keys, "total", value_count.alias("n"))
        positions = {key: add_to_ranges(known.get(key, []), runs) for key, runs in _offset_ranges(batch).items()}
        self.sums.add(rows, {"stream": [batch_id]}, {"positions": known | positions})

    def read(self, spark: SparkSession) -> DataFrame:
        """The groups' keys, `mean` (null without values) and `n`, the number of values."""
        mean = F.try_divide("total", F.col("n").cast("double"))
        return self.sums.read(spark).select(*self.keys, mean.alias("mean"), "n")


def merge_last_readings(readings: DataFrame) -> DataFrame:
    """The readings at each customer's latest time, each topic position once.

    `readings` has the position, time, Cust and Temperature, none without a time or temperature.
    What stays doesn't grow with the number of readings, only with customers and with readings
    taken at one and the same instant.
    """
    latest = F.rank().over(Window.partitionBy("Cust").orderBy(F.desc("time")))
    return readings.withColumn("place", latest).where("place = 1").drop("place").distinct()


def last_temperatures(readings: DataFrame) -> DataFrame:
    """Cust, time and mean Temperature of merged last readings."""
    return readings.groupBy("Cust", "time").agg(F.avg("Temperature").alias("Temperature"))


NEWEST_COLUMNS = ["topic", "partition", "offset", "time", "Cust", "Project_ID", "BatchID", "prediction"]


def merge_newest(k: int) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps the k newest predictions in a total order, each topic position once."""
    order = [F.desc_nulls_first("time"), F.asc_nulls_last("Cust"), F.asc_nulls_last("Project_ID"),
             F.asc_nulls_last("BatchID"), F.desc_nulls_last("Scan"), F.asc("partition"), F.asc("offset"), F.asc("topic")]
    return lambda rows: rows.select(*NEWEST_COLUMNS, "Scan").distinct().orderBy(*order).limit(k)
