"""Exactly-once micro-batch sinks for Structured Streaming `foreachBatch`.

Spark replays a micro-batch whose commit it did not record (after a crash or a lost
executor), handing `foreachBatch` the same batch id and the same rows again. A plain
append would then store them twice. These sinks make the write idempotent without
ever deleting anything:

* `IdempotentAppend` writes each delivery of a batch into a fresh
  `batch_id=<id>/attempt=<uuid>` folder and then records the batch id with that
  attempt (and counters) in a ledger table. Readers keep only the recorded attempt
  of each batch, so a delivery that crashed before its ledger row is simply never
  read, and a batch id already in the ledger is skipped outright.
* `AppendWithQuarantine` also writes unreadable messages to their own table.

All tables live under a caller-given folder, normally on the shared storage that
also holds the query checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatstream.streaming.merged import Ranges, in_ranges

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("counters", T.MapType(T.StringType(), T.LongType())),
    T.StructField("columns", T.StringType()),  # the batch's schema as JSON
])


def _path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class IdempotentAppend:
    """A `foreachBatch` writer that stores each micro-batch exactly once.

    `counters` maps counter names to aggregate expressions evaluated over the batch
    while it is written (through an `Observation`, so the batch is scanned once);
    they are stored in the ledger and summed by `totals`.
    """

    def __init__(self, path: str, counters: dict | None = None, partition_column: str = "batch_id"):
        self.path = path.rstrip("/")
        self.table = f"{self.path}/data"
        self.ledger = f"{self.path}/_ledger"
        self.counters = counters or {}
        self.partition_column = partition_column
        self._newest: int | None = None

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether the ledger records this batch id.

        Batch ids grow, so only one up to the newest recorded id needs a look into the ledger.
        This writer is the only one that appends to it.
        """
        if self._newest is None:
            newest = self._ledger(spark).agg(F.max("batch_id")).first()[0]
            self._newest = -1 if newest is None else newest
        return batch_id <= self._newest and not self._ledger(spark).where(F.col("batch_id") == batch_id).isEmpty()

    def _write_attempt(self, df: DataFrame, target: str, batch_id: int | Column, attempt: str) -> None:
        df.withColumns({
            self.partition_column: F.lit(batch_id).cast("long"),
            "attempt": F.lit(attempt),
        }).write.mode("append").partitionBy(self.partition_column, "attempt").parquet(target)

    def _record(self, batch: DataFrame, batch_id: int, attempt: str, rows: int, counts: dict) -> None:
        spark = batch.sparkSession
        row = [(int(batch_id), attempt, int(rows), dt.datetime.now(dt.timezone.utc), counts, batch.schema.json())]
        spark.createDataFrame(row, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.ledger)
        self._newest = max(int(batch_id), -1 if self._newest is None else self._newest)

    def write_batch(self, batch: DataFrame, batch_id: int, attempt: str) -> None:
        """Write one delivery under `attempt`, then record it in the ledger."""
        obs = Observation(f"batch_{batch_id}_{attempt}")
        exprs = [F.count(F.lit(1)).alias("_rows")] + [e.alias(n) for n, e in self.counters.items()]
        self._write_attempt(batch.observe(obs, *exprs), self.table, batch_id, attempt)
        metrics = obs.get
        counts = {n: int(metrics.get(n) or 0) for n in self.counters}
        self._record(batch, batch_id, attempt, int(metrics.get("_rows") or 0), counts)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.committed(batch.sparkSession, batch_id):
            return
        self.write_batch(batch, batch_id, uuid.uuid4().hex)

    def append_many(self, rows: DataFrame, batch: str) -> None:
        """Store many micro-batches at once, such as a backlog; column `batch` has each row's batch id.

        Each is stored and recorded under its own id, and ids in the ledger are skipped, as if they
        came one by one. But the number of Spark jobs is the same however many there are.
        """
        spark, attempt = rows.sparkSession, uuid.uuid4().hex
        schema = rows.drop(batch).schema
        known = self._ledger(spark).select(F.col("batch_id").alias(self.partition_column)).distinct()
        fresh = rows.withColumnRenamed(batch, self.partition_column).join(known, self.partition_column, "left_anti")
        self._write_many(fresh.hint("rebalance", self.partition_column), attempt)
        stored = spark.read.schema(self._stored_schema(schema)).parquet(self.table).where(F.col("attempt") == attempt)
        counts = [x for n, e in self.counters.items() for x in (F.lit(n), F.coalesce(e.cast("long"), F.lit(0)))]
        (stored.groupBy(F.col(self.partition_column).alias("batch_id"), "attempt")
         .agg(F.count(F.lit(1)).alias("rows"), F.create_map(*counts).cast("map<string,bigint>").alias("counters"))
         .withColumns({"committed_at": F.current_timestamp(), "columns": F.lit(schema.json())})
         .select(*LEDGER_SCHEMA.names).repartition(1).write.mode("append").parquet(self.ledger))
        self._newest = None

    def _write_many(self, rows: DataFrame, attempt: str) -> None:
        self._write_attempt(rows, self.table, F.col(self.partition_column), attempt)

    def _stored_schema(self, schema: T.StructType) -> T.StructType:
        return T.StructType([*schema.fields, T.StructField(self.partition_column, T.LongType()),
                             T.StructField("attempt", T.StringType())])

    def _ledger(self, spark: SparkSession) -> DataFrame:
        """The ledger table; empty when no batch has been committed yet."""
        if not _path_exists(spark, self.ledger):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        return spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger)

    def _committed_attempts(self, spark: SparkSession) -> DataFrame:
        """The first recorded attempt of every committed batch."""
        ledger = self._ledger(spark)
        first = ledger.groupBy("batch_id").agg(F.min_by("attempt", "committed_at").alias("attempt"))
        return first.withColumnRenamed("batch_id", self.partition_column)

    def _read_committed(self, spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
        """Rows of committed attempts only; attempts without a ledger row are ignored.

        The ledger holds one row per micro-batch, so the semi join's small side grows
        with the number of batches, not with the data; adaptive execution broadcasts
        it while it is small. A table that never received a row reads as empty with
        `schema`.
        """
        if schema is not None:
            full = self._stored_schema(schema)
            if not _path_exists(spark, target):
                return spark.createDataFrame([], full)
            df = spark.read.schema(full).parquet(target)
        else:
            df = spark.read.parquet(target)
        return df.join(self._committed_attempts(spark), [self.partition_column, "attempt"], "left_semi")

    def batches_besides(self, spark: SparkSession, known: Ranges) -> list[int]:
        """Committed batch ids outside the known ranges."""
        fresh = self._ledger(spark).select("batch_id").where(~in_ranges(F.col("batch_id"), known)).distinct()
        return sorted(r.batch_id for r in fresh.collect())

    def read(self, spark: SparkSession, keep_batch_id: bool = False, batches: Ranges | None = None) -> DataFrame:
        """The stored table: every committed batch's rows, none if all batches were empty.

        With `batches`, only the folders of batch ids in these ranges are read.
        """
        columns = self._ledger(spark).select(F.max_by("columns", "committed_at")).first()[0]
        schema = T.StructType.fromJson(json.loads(columns)) if columns else None
        df = self._read_committed(spark, self.table, schema).drop("attempt")
        if batches is not None:
            df = df.where(in_ranges(F.col(self.partition_column), batches))
        return df if keep_batch_id else df.drop(self.partition_column)

    def totals(self, spark: SparkSession) -> DataFrame:
        """One row with each counter summed over committed batches (0 when none)."""
        ledger = self._ledger(spark)
        first = ledger.groupBy("batch_id").agg(
            F.min_by(F.struct("rows", "counters"), "committed_at").alias("_c")
        )
        return first.agg(
            F.coalesce(F.sum("_c.rows"), F.lit(0)).cast("long").alias("rows"),
            *[F.coalesce(F.sum(F.col("_c.counters")[n]), F.lit(0)).cast("long").alias(n) for n in self.counters],
        )


class AppendWithQuarantine(IdempotentAppend):
    """An exactly-once sink that also writes unreadable messages to their own table.

    Rows where `flag` is false go to `<path>/quarantine` (topic position, raw text,
    reason) under the same batch and attempt; all rows still go to the main table,
    where they carry the fallback score. The batch is persisted for the two writes
    so decoding and scoring run once.
    """

    def __init__(self, path: str, quarantine_columns: list[str], flag: str = "is_object",
                 counters: dict | None = None, quarantine_schema: T.StructType | None = None):
        super().__init__(path, counters=counters)
        self.quarantine = f"{self.path}/quarantine"
        self.quarantine_columns = quarantine_columns
        self.quarantine_schema = quarantine_schema
        self.flag = flag

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.committed(batch.sparkSession, batch_id):
            return
        attempt = uuid.uuid4().hex
        batch = batch.persist()
        try:
            bad = batch.where(~F.col(self.flag)).select(*self.quarantine_columns)
            self._write_attempt(bad, self.quarantine, batch_id, attempt)
            self.write_batch(batch, batch_id, attempt)
        finally:
            batch.unpersist()

    def _write_many(self, rows: DataFrame, attempt: str) -> None:
        rows = rows.persist()
        try:
            bad = rows.where(~F.col(self.flag)).select(*self.quarantine_columns, self.partition_column)
            self._write_attempt(bad, self.quarantine, F.col(self.partition_column), attempt)
            super()._write_many(rows, attempt)
        finally:
            rows.unpersist()

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        """The quarantined messages of every committed batch."""
        df = self._read_committed(spark, self.quarantine, self.quarantine_schema)
        return df.drop(self.partition_column, "attempt")
