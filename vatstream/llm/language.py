"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and normalised. Each
language is described by a few centroids, found by clustering its labelled texts, because
one language is written in several registers. A text gets the language of the centroid with
the highest cosine, or none if even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.llm.staging import stage
from vatstream.llm.text import ALPHANUMERIC, Words, text_blocks
from vatstream.session import read_table

CELLS = 4096
CENTROIDS = 4
SAMPLE_ROWS = 4000
UNKNOWN = "und"
FULL_TRIGRAMS = 64  # texts of fewer are farther from every centroid
MARGIN = 0.7  # texts that weren't sampled may lie farther away than any that was

_LETTERS = ALPHANUMERIC.copy()
_LETTERS[0x30:0x3A] = False


def trigram_counts(block: Words) -> np.ndarray:
    """Hashed letter trigrams per text; what lies between words counts as a space."""
    rows = len(block.offsets) - 1
    data = np.where(_LETTERS[block.data], block.data, np.uint8(0x20)).astype(np.uint32)
    if len(data) < 3:
        return np.zeros((rows, CELLS), dtype=np.float32)
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    cell = (code * np.uint32(2654435761)) >> np.uint32(20)
    row = np.repeat(np.arange(rows, dtype=np.int64), np.diff(block.offsets))[:-2]
    # A trigram belongs to the text it begins in; two spaces in a row say nothing.
    kept = (data[1:-1] != 0x20) | ((data[:-2] != 0x20) & (data[2:] != 0x20))
    counts = np.bincount(row[kept] * CELLS + cell[kept], minlength=rows * CELLS)
    return counts.reshape(rows, CELLS).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    """The rows of `x`, scaled in place to length 1."""
    x /= np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-12)[:, None]
    return x


@dataclass
class LanguageModel:
    """Centroids (rows), the language of each, the weight of each cell, and the limit of each
    centroid: the cosine below which a text of some length isn't in its language."""

    languages: list[str]
    owner: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    limits: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        found = np.log1p(counts)
        found *= self.idf
        return _unit(found)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text: the centroid's index and the cosine."""
        cosine = vectors @ self.centroids.T
        best = cosine.argmax(axis=1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)


def _fullness(counts: np.ndarray) -> np.ndarray:
    """How near a text can be to a centroid, by its length: 1 for all but short ones."""
    return np.sqrt(np.clip(counts.sum(axis=1), 1, FULL_TRIGRAMS) / FULL_TRIGRAMS)


def _clusters(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; starts from texts that are far from those chosen before."""
    chosen = [0]
    near = x @ x[0]
    for _ in range(min(k, len(x)) - 1):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, x @ x[chosen[-1]])
    centres = x[chosen]
    for _ in range(rounds):
        of = (x @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([x[of == c].sum(axis=0) if (of == c).any() else centres[c]
                                  for c in range(len(centres))]))
    return centres


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn centroids from (text, lang) rows; rows without a language or text are left out.

    Reads about `sample_rows` different texts, as many of each language, chosen by a hash of the
    text; copies count once, and only their trigram counts reach the driver.
    """
    rows = labelled.select("text", "lang").filter("lang is not null and text is not null")
    sizes = stage(rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")), "language-sizes")
    languages = max(sizes.count(), 1)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(3), "text"), 11) / F.lit(float(1 << 53))
    sample = rows.join(sizes, "lang").filter(chance * F.col("texts") < sample_rows / languages)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, block in text_blocks(pc.utf8_lower(batch["text"]), ALPHANUMERIC):
                counts = np.minimum(trigram_counts(block), 65535).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].slice(a, b - a), pa.array([x.tobytes() for x in counts], pa.binary())],
                    ["lang", "counts"])

    found = (sample.select("lang", "text").distinct().mapInArrow(count, "lang string, counts binary")
             .limit(2 * sample_rows).toArrow())
    names = np.array(found["lang"].to_pylist(), dtype=object)
    raw = found["counts"].to_pylist()
    del found  # every copy of the counts takes tens of megabytes
    order = sorted(range(len(raw)), key=lambda i: (names[i], raw[i]))  # independent of task order
    names = names[order]
    counts = np.array([np.frombuffer(raw[i], dtype=np.uint16) for i in order], dtype=np.float32).reshape(-1, CELLS)
    del raw
    fullness, lettered = _fullness(counts), counts.any(axis=1)
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    model = LanguageModel(sorted(set(names)), np.zeros(0, dtype=np.int64), np.zeros((0, CELLS), np.float32), idf,
                          np.zeros(0))
    vectors = model.vectors(counts)
    del counts
    parts = [_clusters(vectors[names == name], CENTROIDS) for name in model.languages]
    if parts:
        model.centroids = np.concatenate(parts)
        model.owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        best, cosine = model.nearest(vectors)
        own = (np.array(model.languages, dtype=object)[model.owner[best]] == names) & lettered
        lowest = np.ones(len(model.owner))
        np.minimum.at(lowest, best[own], (cosine / fullness)[own])
        # A centroid that no text is nearest to has the limit of the strictest other one.
        model.limits = MARGIN * np.where(lowest < 1, lowest, lowest[lowest < 1].max(initial=0))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, reject: bool = False) -> DataFrame:
    """Add `lang_pred` and `score` (cosine, 0 to 1) to `docs`, given back in a struct `record`.

    The language is `und` for a null text, one without letters, with `reject` also for one that is
    too far from its nearest centroid, and for every text if the model knows no language. Every text is read
    whole; only the text is looked at. Columns of `docs` cannot clash with the added ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(record.alias("record"))

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for column in texts:
            best = np.full(len(column), len(model.languages))
            score = np.zeros(len(column))
            for a, b, block in text_blocks(pc.utf8_lower(column), ALPHANUMERIC):
                if len(model.centroids):
                    counts = trigram_counts(block)
                    at, cosine = model.nearest(model.vectors(counts))
                    letters = np.add.reduceat(_LETTERS[block.data], block.offsets[:-1], dtype=np.int64) > 0
                    for i in np.flatnonzero(letters):  # bytes beyond ASCII may be no letters
                        text = block.data[block.offsets[i]:block.offsets[i + 1]]
                        if not ((text >= 0x61) & (text <= 0x7A)).any():
                            letters[i] = any(map(str.isalpha, text.tobytes().decode("utf-8", "replace")))
                    known = letters & (cosine >= model.limits[at] * _fullness(counts)) if reject else letters
                    best[a:b] = np.where(known, model.owner[at], len(model.languages))
                    score[a:b] = np.where(known, cosine, 0)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    found = F.arrow_udf(predict, "lang string, score double")
    return (rows.withColumn("found", found("record.text"))
            .select("record", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from; null belongs to none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base, "documents")
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"), 4, 2)))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "record.doc_id", held_out(F.col("record.doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")
