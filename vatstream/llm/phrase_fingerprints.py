"""Fingerprint documents by the phrases that a Lempel-Ziv parse finds in them.

The parse cuts a text into the shortest phrases it hasn't met before, as a compressor builds
its dictionary. Texts that would help to compress each other have many phrases in common. A
fingerprint holds the smallest hashes of the phrase set, so two fingerprints tell how alike
two sets are without either text.

To compare every document with the one after it, documents are dealt into ranges of doc_id
and sorted there. The first of a range is also sent to the range before, so no order over all
documents is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.llm.text import mix
from vatstream.session import read_table

HASHES = 64
RANGE_CHARS = 64_000_000  # characters in a range of documents

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_LAST = (1 << 63) - 1


class PhraseParser:
    """The parse of one text, which can be continued in several ways from a place in it."""

    def __init__(self) -> None:
        self.known: set[str] = set()
        self.begun = ""

    def phrases(self, text: str) -> list[str]:
        """Read on; returns the new phrases. One that the text's end cuts short doesn't count."""
        known, phrase = self.known, self.begun
        found: list[str] = []
        for character in text:
            phrase += character
            if phrase not in known:
                known.add(phrase)
                found.append(phrase)
                phrase = ""
        self.begun = phrase
        return found

    def attempt(self, text: str) -> list[str]:
        """As `phrases`, but forget what was read."""
        begun = self.begun
        found = self.phrases(text)
        self.begun = begun
        self.known.difference_update(found)
        return found


def phrase_hashes(phrases: list[str]) -> np.ndarray:
    """A 32-bit hash of every phrase: a polynomial over its characters, from one running sum."""
    codes = np.frombuffer("".join(phrases).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    length = np.fromiter(map(len, phrases), dtype=np.int64, count=len(phrases))
    end = np.cumsum(length)
    up, down = (np.multiply.accumulate(np.full(len(codes) + 1, base, dtype=np.uint64)) for base in (_BASE, _INVERSE))
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes + np.uint64(1)) * up[:-1], out=total[1:])
    return (mix((total[end] - total[end - length]) * down[end - length]) >> np.uint64(32)).astype(np.uint32)


def _smallest(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]][:HASHES]


def fingerprints(text: str, other: str) -> tuple[np.ndarray, np.ndarray, str]:
    """Fingerprints of a text and of its edited form, and that form.

    The last quarter of the edited text is the beginning of `other`. Both share the parse of
    what comes before.
    """
    cut = len(text) - len(text) // 4
    edited = text[:cut] + other[:len(text) // 4]
    parser = PhraseParser()
    shared = _smallest(phrase_hashes(parser.phrases(text[:cut])))
    own, changed = (_smallest(np.append(shared, phrase_hashes(parser.attempt(whole[cut:])))) for whole in (text, edited))
    return own, changed, edited


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of the smallest hashes of both sets together that are in each; 1 for two empty sets."""
    both = np.sort(np.concatenate([a, b]))
    again = np.append(both[1:] == both[:-1], False)
    repeated = np.append(False, again[:-1])[:len(both)]
    least = again[:len(both)][~repeated][:HASHES]
    return float(least.mean()) if len(least) else 1.0


def written(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u4").tobytes().hex()


def read_fingerprint(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), dtype=">u4").astype(np.uint32)


def _dealt_by_range(docs: DataFrame) -> DataFrame:
    """Documents sorted within ranges of doc_id; each range ends with the first row of the next one."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("place"))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                 (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // RANGE_CHARS)
    # Quantiles are doc_ids that exist, so every range begins with a document.
    shares = [i / ranges for i in range(ranges)]
    found = docs.agg(F.percentile_approx("place", shares, 100 * ranges).alias("q"), F.min("place").alias("least")).first()
    starts = np.unique(np.array([*(found.q or [0]), found.least or 0], dtype=np.int64))

    @F.pandas_udf("array<int>")
    def ranges_of(places: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, places.to_numpy(), side="right") - 1
        first = starts[own] == places.to_numpy()
        return pd.Series([[i, (i - 1) % len(starts)] if f else [i] for i, f in zip(own.tolist(), first.tolist())])

    return (docs.select("doc_id", "text", "place", F.posexplode(ranges_of("place")).alias("copy", "range"))
            .repartition(ranges, "range").sortWithinPartitions("range", "copy", "place", "text")
            .select("range", "copy", "doc_id", "text"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, which ends with the start of the next document.

    Documents follow each other by doc_id; after the last comes the first. Rows that share a
    doc_id are in order of their text, and those without one come last. Null texts count as
    empty; an empty text has an empty fingerprint, like another empty one and unlike all else.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hashes in hex) and
    near_edited, near_next, the likeness to the edited text and to the next document. An empty
    table gives no rows. Other columns are not read.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the last document, waiting for the next one's text
        waiting = None  # its result so far, waiting for the next one's fingerprint
        ended = None  # the range whose following document has come
        for batch in batches:
            done = []
            for number, copy, doc_id, text in zip(*(batch[c].to_pylist() for c in ("range", "copy", "doc_id", "text"))):
                if number == ended:
                    continue  # more rows with the following document's doc_id
                if before is not None:
                    own, changed, edited = fingerprints(before[1], text)
                    if waiting is not None:
                        done.append((*waiting[0], likeness(waiting[1], own)))
                    waiting = ((before[0], len(before[1]), hashlib.sha256(edited.encode()).hexdigest(), written(own),
                                written(changed), likeness(own, changed)), own)
                before = (doc_id, text)
                if copy:
                    done.append((*waiting[0], likeness(waiting[1], fingerprints(text, "")[0])))
                    before, waiting, ended = None, None, number
            columns = zip(*done) if done else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds)], names)

    return _dealt_by_range(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def fingerprint_documents(spark: SparkSession, base: str) -> DataFrame:
    """How alike every document is to an edited form of itself and to the next document."""
    return compare_with_next(read_table(spark, base, "documents"))
