"""Result tables: typed Parquet tables, and JDBC databases for dashboards that need SQL.

The stored tables keep the job output's true schema: mixed-case column names, a
`timestamp_ntz` local time and a float prediction. `conform` selects and casts any
DataFrame to that schema before a write, so a table never drifts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatstream.schemas import process_result_schema, spectrum_result_schema
from vatstream.sources.versions import VersionLog

RESULT_SCHEMAS = {
    "process_results": process_result_schema,
    "spectrum_results": spectrum_result_schema,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types; missing columns become null."""
    cols = []
    for f in schema.fields:
        src = F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def create_result_tables(spark: SparkSession, location: str, partition_by: str | None = None) -> dict[str, str]:
    """Create the empty process and spectrum result tables under `location`; returns each one's path.

    Tables created there before are replaced: `result_tables` names the new ones from then on,
    all at once. The old ones' files stay for those still reading them. With `partition_by` (for
    example a date column the caller adds), later appends can be pruned by it.
    """
    location, made, paths = location.rstrip("/"), uuid.uuid4().hex, {}
    for name, schema_fn in RESULT_SCHEMAS.items():
        schema = schema_fn()
        if partition_by and partition_by not in schema.names:
            schema = schema.add(partition_by, T.DateType())
        writer = spark.createDataFrame([], schema).write
        if partition_by:
            writer = writer.partitionBy(partition_by)
        paths[name] = f"{location}/{name}/{made}"
        writer.parquet(paths[name])
    log = VersionLog(f"{location}/versions")
    before = log.latest(spark)
    log.commit(spark, before["version"] + 1 if before else 0, {"tables": paths})
    return paths


def result_tables(spark: SparkSession, location: str) -> dict[str, str]:
    """The paths of the result tables in force under `location`, none before any are created."""
    return (VersionLog(f"{location.rstrip('/')}/versions").latest(spark) or {"tables": {}})["tables"]


def append_results(df: DataFrame, path: str, table: str = "process_results") -> None:
    """Append rows to a Parquet result table after conforming them to its schema."""
    conform(df, RESULT_SCHEMAS[table]()).write.mode("append").parquet(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                max_connections: int = 8, batch_size: int = 10000) -> None:
    """Append rows to a database table over JDBC, with at most `max_connections` writers.

    A plain JDBC append is at-least-once: use it behind
    `vatstream.streaming.sinks.IdempotentAppend` semantics (stage by batch id, then
    commit) when micro-batches may be replayed.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.coalesce(max_connections).write.mode("append").jdbc(url, table, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table over JDBC, split into `partitions` range reads when a numeric
    partition column and its bounds are given (otherwise a single read)."""
    props = dict(properties or {})
    if partition_column is not None and lower is not None and upper is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
