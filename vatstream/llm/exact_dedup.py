"""Exact deduplication with merged fingerprint counts and byte verification.

Every partition counts its texts' 64-bit fingerprints. The high bits name a block; each block
is a sorted array of fingerprints with a count each. Blocks of different partitions merge like
those of a counting quotient filter, by merging sorted arrays, so nothing is lost and a text
copied a million times is one counter per partition. Only texts whose fingerprint was counted
more than once are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.llm.staging import BITMAP_BITS, in_bitmap, membership_bitmap, stage
from vatstream.session import read_table

BLOCK_FINGERPRINTS = 1 << 16


def _normalised(texts: pa.ChunkedArray | pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes with A-Z lower-cased; null counts as empty."""
    for text in texts.cast(pa.binary()).to_pylist():
        yield (text or b"").lower()  # bytes.lower changes ASCII letters only


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, 64-bit fingerprint and SHA-256 of every normalised text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, digests = [], []
            for text in _normalised(batch["text"]):
                prints.append(xxhash.xxh3_64_intdigest(text))
                digests.append(hashlib.sha256(text).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(prints, dtype=np.uint64).view(np.int64)),
                 pa.array(digests, pa.string())], ["doc_id", "fingerprint", "text_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, fingerprint long, text_sha256 string")


def _filter_blocks(block_bits: int):
    """Per partition: one counting quotient filter, cut into blocks of sorted remainders."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b["fingerprint"].to_numpy().view(np.uint64) for b in batches]
        if not parts:
            return
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        block = (values >> np.uint64(64 - block_bits)).astype(np.int64) if block_bits else np.zeros(
            len(values), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(block, prepend=-1))
        ends = np.append(cuts[1:], len(values))
        yield pa.RecordBatch.from_arrays(
            [pa.array(block[cuts]),
             pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
             pa.array([counts[a:b].astype(np.int64).tobytes() for a, b in zip(cuts, ends)], pa.binary())],
            ["block", "remainders", "counts"])

    return run


def _merge_blocks(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted remainders of one block; keep those counted more than once."""
    remainders, counts = [], []
    for batch in batches:
        remainders += [np.frombuffer(x, dtype=np.uint64) for x in batch["remainders"].to_pylist()]
        counts += [np.frombuffer(x, dtype=np.int64) for x in batch["counts"].to_pylist()]
    merged, count = np.concatenate(remainders), np.concatenate(counts)
    order = np.argsort(merged, kind="stable")  # a merge of runs that are sorted already
    merged, count = merged[order], count[order]
    cuts = np.flatnonzero(np.diff(merged) != 0) + 1 if len(merged) else []
    starts = np.concatenate([[0], cuts]).astype(np.int64)
    total = np.add.reduceat(count, starts)
    yield pa.RecordBatch.from_arrays([pa.array(merged[starts][total > 1].view(np.int64))], ["fingerprint"])


def repeated_fingerprints(prints: DataFrame, rows: int) -> DataFrame:
    """Fingerprints that more than one row has, from merged counting quotient filters.

    The number of blocks follows the number of rows, so that a merged block stays small.
    """
    block_bits = max(0, (rows // BLOCK_FINGERPRINTS).bit_length())
    filters = prints.select("fingerprint").mapInArrow(
        _filter_blocks(block_bits), "block long, remainders binary, counts binary")
    return filters.groupBy("block").applyInArrow(_merge_blocks, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z, byte for byte.

    Returns one row per input row: doc_id, keep_id (the largest doc_id of its group, which
    stays), group_size, kept, text_sha256. A null text counts as an empty one. Rows that repeat
    the doc_id that stays are all marked kept; a null doc_id sorts below every other, and a group
    that has no other keeps null. Columns of `docs` other than doc_id and text are not read. An
    empty table gives an empty result.
    """
    prints = stage(fingerprints(docs), "fingerprints")
    repeated = stage(repeated_fingerprints(prints, prints.count()), "repeated-fingerprints")
    suspects = docs.sparkSession.sparkContext.broadcast(
        membership_bitmap(repeated, F.col("fingerprint"), BITMAP_BITS))

    def suspected_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(_normalised(batch["text"]))
            found = np.array([xxhash.xxh3_64_intdigest(t) for t in texts], dtype=np.uint64)
            at = np.flatnonzero(in_bitmap(suspects.value, found))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at)), pa.array([texts[i] for i in at], pa.binary())],
                ["doc_id", "content"])

    same = (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(suspected_texts, "doc_id long, content binary")
            .groupBy("content")  # compares the bytes; copies are combined before the shuffle
            .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .filter("group_size > 1")
            .select(F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"))
    groups = stage(same, "equal-texts")
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (prints.join(groups, "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"), size.alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def deduplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which documents repeat another's text exactly, and which copy of each stays."""
    return exact_duplicates(read_table(spark, base, "documents"))
