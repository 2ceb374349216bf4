"""Topic records: reading, replaying, deduplicating and publishing.

A topic record has the Kafka source's columns: key, value, topic, partition,
offset, timestamp, timestampType. `(topic, partition, offset)` names one message;
a record seen twice at the same position is a redelivered copy.

Live jobs read Kafka with `readStream.format("kafka")`. The same jobs run offline
over envelope files (Parquet with the same columns), which is also how a recorded
topic is replayed and how backfills are written when no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.schemas import ENVELOPE_SCHEMA, POSITION_COLUMNS

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of envelope files (Parquet with the Kafka source's columns)."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               ending: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of a whole Kafka topic range, earliest offset first by default."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def topic_stream(spark: SparkSession, *, servers: str | None = None, topic: str | None = None,
                 path: str | None = None, max_per_trigger: int | None = None,
                 starting: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """A streaming DataFrame of topic records, from Kafka or from a folder of envelope files.

    With `servers` and `topic` it subscribes to Kafka from `starting`, limiting each
    micro-batch to `max_per_trigger` offsets. With `path` it watches a folder of
    envelope Parquet files, `max_per_trigger` files per micro-batch. Progress is kept
    in the query's checkpoint, so a restart resumes where the last one committed.
    """
    if servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .option("failOnDataLoss", "true")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
    elif path:
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    else:
        raise ValueError("give either servers and topic, or path")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load() if servers else reader.load(path)


def dedupe_positions(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies at a position are whole-row copies, so dropping equal rows is the same as
    keeping one row per position. `distinct()` plans as a hash aggregation whose
    map-side pass removes copies before the shuffle; `dropDuplicates` on the position
    alone would carry every other column through `first()`, a sort-based
    aggregation that measured slower here. The shuffle hashes whole rows that
    include the position, so no hot customer or batch can skew it. Streams use
    `vatstream.streaming.jobs.drop_redeliveries`, which keeps positions in state.
    """
    return df.distinct()


def replay_text(df: DataFrame) -> DataFrame:
    """Each distinct message's key and value as UTF-8 text, with its broker time."""
    return dedupe_positions(df.select(*POSITION_COLUMNS, "key", "value", "timestamp")).select(
        *POSITION_COLUMNS,
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
        "timestamp",
    )


def partition_end_offsets(*topics: DataFrame) -> DataFrame:
    """Per (topic, partition): one past the largest offset, and the distinct offsets seen.

    The distinct count groups by (topic, partition, offset) first, so a hot partition
    is spread over its offsets instead of counted in one task.
    """
    positions = None
    for df in topics:
        p = df.select(*POSITION_COLUMNS)
        positions = p if positions is None else positions.unionByName(p)
    return positions.groupBy("topic", "partition").agg(
        (F.max("offset") + F.lit(1)).alias("end_offset"),
        F.count_distinct("offset").alias("messages"),
    )


def to_envelopes(df: DataFrame, topic: str, key: str = "key", value: str = "value") -> DataFrame:
    """Shape keyed values as topic records for `publish` (key and value as UTF-8 bytes)."""
    return df.select(
        F.col(key).cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(df: DataFrame, *, servers: str | None = None, path: str | None = None) -> None:
    """Append topic records to Kafka, or to a folder of envelope files when offline."""
    if servers:
        df.select("key", "value", "topic").write.format("kafka").option(
            "kafka.bootstrap.servers", servers
        ).save()
    elif path:
        df.write.mode("append").parquet(path)
    else:
        raise ValueError("give either servers or path")
