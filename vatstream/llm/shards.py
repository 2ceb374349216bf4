"""Random sharding by a two-pass external shuffle.

Pass one scatters the records uniformly over buckets by a seeded hash; a bucket fits in a
task's memory. Pass two permutes each bucket with a seeded Fisher-Yates shuffle and writes it.
The buckets one after another are then a random order of the whole corpus, which is cut into
shards of equal row counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatstream.llm.staging import stage
from vatstream.session import read_table

BUCKET_BYTES = 32 << 20


def _fisher_yates(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if not table:
            return
        bucket = table[0]["bucket"][0].as_py()
        rows = pa.Table.from_batches(table)
        table.clear()
        # The hash order makes the permutation independent of the order in which a shuffle
        # delivers its blocks, so a task that runs again writes the same rows.
        rows = rows.take(pa.array(np.argsort(rows["place"].to_numpy(), kind="stable")))
        order = np.arange(rows.num_rows)
        np.random.default_rng([seed, bucket]).shuffle(order)
        for at in range(0, len(order), 1000):
            part = rows.take(pa.array(order[at:at + 1000]))
            position = pa.array(np.arange(at, at + part.num_rows, dtype=np.int64))
            yield from part.drop_columns(["place"]).append_column("position", position).combine_chunks().to_batches()

    return run


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 17,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Put all rows in random order and cut it into `shards` of equal row counts.

    Returns the input's columns in a struct `record`, with `shard` (0-based) and `slot` (the
    row's place in its shard, gapless from 0). Shards differ by one row at most. The shuffled
    rows are stored once; each stored file belongs to one bucket. `docs` should be a stored
    table: its rows are numbered in the order they are read. Rows may repeat and hold nulls in
    any column; a record keeps its columns apart from the added ones, so names cannot clash.
    Texts longer than a bucket are kept whole. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    total = docs.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(total // bucket_bytes + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Hashing the row number, not its content, spreads rows that are repeated many times.
    place = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"),
                             place.alias("place"))
                 .withColumn("bucket", F.pmod("place", F.lit(buckets)).cast("int"))
                 .repartitionById(buckets, F.col("bucket")))
    schema = scattered.drop("place").schema.add("position", "long")
    stored = stage(scattered.mapInArrow(_fisher_yates(seed), schema), "shuffled-buckets")

    counts = stored.groupBy("bucket").agg(F.count("*").alias("rows"))
    ahead = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # a row per bucket
    starts = stage(counts.select("bucket", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("start")),
                   "bucket-starts")
    rows = stored.count()
    # Shard s holds the places from ceil(s * rows / shards) up to the next shard's first.
    at = F.col("start") + F.col("position")
    return (stored.join(starts, "bucket")
            .select("record", at.alias("at"))
            .withColumn("shard", F.expr(f"cast(at * {shards}L div {max(rows, 1)}L as int)"))
            .withColumn("slot", F.expr(f"at - (shard * {max(rows, 1)}L + {shards - 1}L) div {shards}L"))
            .drop("at"))


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Random shards of equal row counts over all documents, with each row's place and checksum."""
    text = F.col("record.text")
    return shuffle_into_shards(read_table(spark, base, "documents")).select(
        "record.doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
