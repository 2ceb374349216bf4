"""Find benchmark items in documents with a prefix-filtered set join.

A benchmark item occurs where a window of it, 13 neighbouring words, occurs word for word. Of
a window's short shingles only the rarest in the corpus is joined: a document without it
cannot hold the window. Where it does occur, its position in the window says where the window
would have to begin; if that fits into the document, all words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.llm.staging import in_bitmap, membership_bitmap, stage
from vatstream.llm.text import ALPHANUMERIC, Words, shingles, text_blocks
from vatstream.session import read_table

WINDOW = 13
SHINGLE = 3  # words; a window of fewer is a shingle itself


def _row_shingles(block: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles that stay in one text, and the word each begins at."""
    grams = shingles(block.hashes(), size)
    row_end = np.repeat(block.first[1:], block.counts)[:len(grams)]
    at = np.flatnonzero(np.arange(len(grams)) + size <= row_end)
    return grams[at], at


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Every window of every item: item_id, its words, their number and its shingles' hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["item_id"].to_pylist()
            rows = []
            for a, _, block in text_blocks(batch["text"], ALPHANUMERIC):
                hashes = block.hashes()
                for i, (first, end) in enumerate(zip(block.first[:-1], block.first[1:])):
                    length = min(window, end - first)
                    if not length:
                        continue
                    size = min(SHINGLE, length)
                    grams = shingles(hashes[first:end], size).view(np.int64)
                    rows += [(ids[a + i], block.joined(at, at + length), length, size,
                              grams[at - first:at - first + length - size + 1].tolist())
                             for at in range(first, end - length + 1)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, kinds)], ["item_id", "words", "length", "size", "keys"])

    kinds = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
    return (items.select(F.col("item_id").cast("string").alias("item_id"), "text")
            .mapInArrow(run, "item_id string, words string, length int, size int, keys array<long>").distinct())


def _occurrences(docs: DataFrame, sizes: list[int], bitmap: np.ndarray) -> DataFrame:
    """How often the marked shingles occur in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, dtype=np.uint64)]
            for _, _, block in text_blocks(batch["text"], ALPHANUMERIC):
                for size in sizes:
                    grams, _ = _row_shingles(block, size)
                    found.append(grams[in_bitmap(shared.value, grams)])
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _candidates(docs: DataFrame, sizes: list[int], bitmap: np.ndarray, window: int) -> DataFrame:
    """Per document its number of words, and the words around every marked shingle."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    kind = pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int32()), ("from", pa.int32()), ("words", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, block in text_blocks(batch["text"], ALPHANUMERIC):
                near: list[list[dict]] = [[] for _ in range(b - a)]
                for size in sizes:
                    grams, at = _row_shingles(block, size)
                    hit = np.flatnonzero(in_bitmap(shared.value, grams))
                    rows = np.searchsorted(block.first, at[hit], side="right") - 1
                    for key, word, row in zip(grams[hit].view(np.int64).tolist(), at[hit].tolist(), rows.tolist()):
                        first = int(block.first[row])
                        low = max(first, word - window + 1)
                        high = min(int(block.first[row + 1]), word + window)
                        near[row].append({"key": key, "at": word - first, "from": low - first,
                                          "words": block.joined(low, high)})
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(block.counts, pa.int64()), pa.array(near, kind)],
                    ["doc_id", "n_words", "near"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, near array<struct<key:long,at:int,from:int,words:string>>")


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of every document is covered by windows of benchmark items.

    A window is `window` neighbouring words of an item, or all of a shorter one. Returns a row
    per row of `docs`: doc_id, n_words, n_hit (words inside any window that occurs), items (ids
    of the items with such windows, sorted as text). Null and wordless texts have no words and
    no items; items that repeat or share an item_id count once. Rows that repeat a doc_id are
    judged by their own text. Other columns of either table are not read.
    """
    windows = stage(item_windows(items, window), "item-windows")
    keys = windows.select(F.posexplode("keys").alias("offset", "key"), "item_id", "words", "length")
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())  # 1 to SHINGLE
    seen = stage(_occurrences(docs, sizes, membership_bitmap(keys, F.col("key"))), "shingle-counts")
    # A window with a shingle that never occurs needs no further look.
    rarest = (keys.join(seen, "key", "left")
              .groupBy("item_id", "words", "length")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "offset")).alias("rarest"))
              .filter("rarest.n > 0")
              .select("item_id", F.col("words").alias("window"), "length", "rarest.key", "rarest.offset"))
    rarest = stage(rarest, "rarest-shingles")
    found = stage(_candidates(docs, sizes, membership_bitmap(rarest, F.col("key")), window)
                  .withColumn("row", F.monotonically_increasing_id()), "window-candidates")

    begin = F.col("near.at") - F.col("offset")
    same = F.array_join(F.slice(F.split("near.words", " "), begin - F.col("near.from") + 1, F.col("length")), " ")
    hits = (found.select("row", "n_words", F.explode("near").alias("near")).withColumn("key", F.col("near.key"))
            .join(rarest, "key")
            .filter((begin >= 0) & (begin + F.col("length") <= F.col("n_words")))
            .filter(F.when(begin >= F.col("near.from"), same) == F.col("window"))
            .select("row", "item_id", begin.alias("begin"), "length"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.begin, s.begin + s.length - 1))))
    by_row = (hits.groupBy("row")
              .agg(F.collect_set(F.struct("begin", "length")).alias("spans"), F.collect_set("item_id").alias("items"))
              .select("row", F.size(covered).cast("long").alias("n_hit"), F.sort_array("items").alias("items")))
    return (found.select("row", "doc_id", "n_words").join(by_row, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contaminated(found: DataFrame) -> DataFrame:
    """Mark documents of which at least a twentieth are words of benchmark items."""
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def decontaminate_documents(spark: SparkSession, base: str) -> DataFrame:
    """How far each document repeats benchmark items, and whether that makes it unfit."""
    found = find_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return contaminated(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
