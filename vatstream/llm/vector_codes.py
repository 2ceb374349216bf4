"""Compress vectors to short codes: one codebook entry per part, found through value dictionaries.

Components are integers in steps of 1/4096. A block of vectors keeps a dictionary of the
distinct integers of every dimension, and each vector as places in these dictionaries. To
compare all parts with a codebook, only the dictionaries are: the squared difference of every
distinct integer to every entry is tabulated once, and a part's distances are rows of these
tables added up. Sums for new entries come from counting dictionary places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.llm.staging import stage
from vatstream.session import read_table

STEPS = 4096  # integer steps per unit
LARGEST = 1 << 27  # in steps; keeps squared distances within 64 bits
PARTS = 8
ENTRIES = 16
ROUNDS = 6
BLOCK = 1 << 14  # vectors; places in a dictionary then fit 16 bits

BLOCK_SCHEMA = "ids binary, labels binary, labelled binary, dims int, sizes binary, dictionary binary, places binary"


def _integers(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The usable rows and their integer components, by vector length."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.asarray(vectors.value_lengths().fill_null(0)).astype(np.int64)
    flat = vectors.flatten()
    values = flat.to_numpy(zero_copy_only=False).astype(np.float64)  # null components become NaN
    first = np.cumsum(lengths) - lengths
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    usable = (bad[first + lengths] == bad[first]) & ~np.asarray(vectors.is_null())
    steps = np.clip(np.floor(np.where(np.isfinite(values), values, 0.0) * STEPS), -LARGEST, LARGEST).astype(np.int64)
    rows = {}
    for length in np.unique(lengths[usable]).tolist():
        at = np.flatnonzero(usable & (lengths == length))
        rows[length] = (at, steps[first[at][:, None] + np.arange(length)])
    return rows


def _block(ids: np.ndarray, labels: np.ndarray, labelled: np.ndarray, steps: np.ndarray) -> dict:
    """Some vectors as a dictionary per dimension and the place of every component in it."""
    columns = [np.unique(column, return_inverse=True) for column in steps.T]
    return {
        "ids": ids.tobytes(), "labels": labels.tobytes(), "labelled": labelled.tobytes(), "dims": steps.shape[1],
        "sizes": np.array([len(d) for d, _ in columns], dtype=np.int64).tobytes(),
        "dictionary": b"".join(d.tobytes() for d, _ in columns),
        "places": b"".join(p.astype(np.uint16).tobytes() for _, p in columns),
    }


def encode_blocks(vectors: DataFrame) -> DataFrame:
    """The usable vectors (`vec_id`, `embedding`, `label`) in blocks with value dictionaries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}
        for batch in batches:
            ids, labels = (np.asarray(batch[c].fill_null(0)) for c in ("vec_id", "label"))
            labelled = np.asarray(batch["label"].is_valid())
            for length, (at, steps) in _integers(batch["embedding"]).items():
                held.setdefault(length, []).append((ids[at], labels[at], labelled[at], steps))
                if sum(len(h[0]) for h in held[length]) >= BLOCK:
                    yield from blocks(held.pop(length))
        for rows in held.values():
            yield from blocks(rows)

    def blocks(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(c) for c in zip(*rows)]
        for a in range(0, len(columns[0]), BLOCK):
            yield pa.RecordBatch.from_pylist([_block(*(c[a:a + BLOCK] for c in columns))], schema=kinds)

    binary = pa.binary()
    kinds = pa.schema([("ids", binary), ("labels", binary), ("labelled", binary), ("dims", pa.int32()),
                       ("sizes", binary), ("dictionary", binary), ("places", binary)])
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                          F.col("label").cast("long")).mapInArrow(run, BLOCK_SCHEMA)


def _opened(row: dict) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """A block's vec_ids, its dictionaries and the places (dimension by vector)."""
    ids = np.frombuffer(row["ids"], dtype=np.int64)
    cuts = np.cumsum(np.frombuffer(row["sizes"], dtype=np.int64))[:-1]
    places = np.frombuffer(row["places"], dtype=np.uint16).reshape(row["dims"], len(ids))
    return ids, np.split(np.frombuffer(row["dictionary"], dtype=np.int64), cuts), places


def _nearest(dictionaries: list[np.ndarray], places: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part and its squared distance (part by vector), ties to the lower entry.

    `codebooks` is entry by dimension: a part's codebook is its columns.
    """
    width = len(dictionaries) // PARTS
    entry = np.empty((PARTS, places.shape[1]), dtype=np.int64)
    distance = np.empty_like(entry)
    for part in range(PARTS):
        total = np.zeros((places.shape[1], len(codebooks)), dtype=np.int64)
        for d in range(part * width, (part + 1) * width):
            table = (dictionaries[d][:, None] - codebooks[:, d]) ** 2
            total += table[places[d]]
        entry[part] = total.argmin(axis=1)
        distance[part] = total[np.arange(len(total)), entry[part]]
    return entry, distance


def _first_vectors(blocks: DataFrame) -> np.ndarray:
    """The vectors with the smallest vec_ids, as many as a codebook has entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, dictionaries, places = _opened(row)
                at = np.argsort(ids, kind="stable")[:ENTRIES]
                steps = np.stack([d[p[at]] for d, p in zip(dictionaries, places)], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(steps.tolist(), pa.list_(pa.int64()))],
                                                 ["vec_id", "steps"])

    first = blocks.mapInArrow(run, "vec_id long, steps array<long>").orderBy("vec_id", "steps").limit(ENTRIES)
    return np.array([r.steps for r in first.collect()], dtype=np.int64)


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry as the rounded-down mean of the parts nearest to it; one without parts stays."""
    entries, dims = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((entries, dims), dtype=np.int64)
        counts = np.zeros((entries, PARTS), dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                _, dictionaries, places = _opened(row)
                entry, _ = _nearest(dictionaries, places, codebooks)
                for part in range(PARTS):
                    counts[:, part] += np.bincount(entry[part], minlength=entries)
                for d, values in enumerate(dictionaries):
                    pair = entry[d * PARTS // dims] * len(values) + places[d]
                    held = np.bincount(pair, minlength=entries * len(values)).reshape(entries, -1)
                    sums[:, d] += held @ values
        at, d = (i.ravel() for i in np.indices(sums.shape))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(d), pa.array(sums.ravel()),
                                          pa.array(counts[at, d * PARTS // dims])], ["entry", "dim", "total", "n"])

    moved = codebooks.copy()
    parts = blocks.mapInArrow(run, "entry long, dim long, total long, n long").groupBy("entry", "dim").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"))
    for row in parts.filter("n > 0").collect():  # entries times dimensions
        moved[row.entry, row.dim] = row.total // row.n
    return moved


def fit_codebooks(blocks: DataFrame) -> np.ndarray:
    """Codebooks after all rounds, entry by dimension; fewer entries than usual if there are fewer vectors."""
    codebooks = _first_vectors(blocks)
    for _ in range(ROUNDS if len(codebooks) else 0):
        codebooks = _moved(blocks, codebooks)
    return codebooks


def assign_codes(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code (an entry's index per part) and error, the squared distance to what the code stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, dictionaries, places = _opened(row)
                entry, distance = _nearest(dictionaries, places, codebooks)
                labels = pa.array(np.frombuffer(row["labels"], dtype=np.int64),
                                  mask=~np.frombuffer(row["labelled"], dtype=bool))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), labels, pa.array(entry.T.tolist(), pa.list_(pa.int32())),
                     pa.array(distance.sum(axis=0))], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(run, "vec_id long, label long, code array<int>, error long")


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks.

    Vectors that are null or hold null, NaN or infinite components are left out; repeated rows
    all count. Components are rounded down to 1/4096 and end at 32,768 either way. All usable
    vectors need the same length, a multiple of the number of parts; others are an error. An
    empty table gives no rows and codebooks without entries. Other columns are not read.
    """
    blocks = stage(encode_blocks(vectors), "vector-blocks")
    lengths = [r.dims for r in blocks.select("dims").distinct().limit(2).collect()]
    if len(lengths) > 1 or any(n % PARTS or not n for n in lengths):
        raise ValueError(f"vectors need one length that {PARTS} divides; found {lengths}")
    codebooks = fit_codebooks(blocks)
    return assign_codes(blocks, codebooks), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position, joined by commas."""
    parts = np.split(codebooks, PARTS, axis=1) if len(codebooks) else []
    return hashlib.sha256(",".join(str(x) for part in parts for x in part.ravel().tolist()).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's code as hex digits, its error, and the error of all with its label."""
    codes, codebooks = compress_vectors(read_table(spark, base, "embeddings"))
    codes = stage(codes, "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "")
    return (codes.alias("c").join(by_label.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label")))
            .select("vec_id", code.alias("code"), "error", "label_error",
                    F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
