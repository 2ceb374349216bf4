"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is the bag of its character n-grams. Every n-gram has an embedding, a bag the average
of its n-grams' embeddings, and a linear softmax turns the average into a probability.
Embeddings and softmax are trained together. A misspelt or inflected insult that was never
seen shares most n-grams with those that were. A document's evidence adds up over its different
words, so several mildly toxic ones count as much as a plain insult. Words with weak log-odds,
which are nearly all of a long text, are left out of the sum: averaged in, they would hide the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.llm.language import held_out
from vatstream.llm.staging import stage
from vatstream.llm.text import ALPHANUMERIC, Words, text_blocks
from vatstream.session import read_table

NGRAMS = (3, 4, 5)
CELL_BITS = 18
WIDTH = 4
SAMPLE_ROWS = 4000
THRESHOLD = 0.7
DECAY = 1.0
FOLDS = 3
LEAST_ODDS = (1.0, 1.5, 2.0, 3.0)  # from which a word may count as evidence; taught by few texts, weak ones are noise


def _gram_cells(data: np.ndarray, size: int) -> np.ndarray:
    """The embedding row of the n-gram that begins at each byte."""
    n = max(len(data) - size + 1, 0)
    code = np.full(n, size, dtype=np.uint32)
    for k in range(size):
        code *= np.uint32(16777619)
        code ^= data[k:k + n]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - CELL_BITS)


def _padded(block: Words) -> np.ndarray:
    """The block's bytes after one space, with all that isn't part of a word as a space.

    Word i then spans start[i] to end[i] + 2, its boundaries included.
    """
    data = np.full(len(block.data) + 1, 0x20, dtype=np.uint8)
    data[1:] = np.where(ALPHANUMERIC[block.data], block.data, np.uint8(0x20))
    return data


def word_scores(block: Words, gram_scores: np.ndarray) -> np.ndarray:
    """The average score of every word's n-grams."""
    data = _padded(block)
    total = np.zeros(len(block))
    count = np.zeros(len(block), dtype=np.int64)
    for size in NGRAMS:
        running = np.zeros(len(data) + 1)
        cells = _gram_cells(data, size)
        np.cumsum(gram_scores[cells], out=running[1:len(cells) + 1])
        last = np.maximum(block.end + 3 - size, block.start)
        total += running[last] - running[block.start]
        count += last - block.start
    return total / np.maximum(count, 1)


@dataclass
class ToxicityModel:
    """The softmax's log-odds for every n-gram, and the calibration of a document's evidence."""

    gram_scores: np.ndarray
    bias: float
    least: float = LEAST_ODDS[0]
    slope: float = 1.0
    length_slope: float = 0.0
    shift: float = 0.0

    def evidence(self, block: Words) -> np.ndarray:
        """Per text: the log-odds beyond `least`, added up over its different words, and the
        number of these words, both on a logarithmic scale."""
        texts = len(block.offsets) - 1
        row = np.repeat(np.arange(texts), block.counts)
        _, once = np.unique(block.hashes() ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
        strong = np.maximum(word_scores(block, self.gram_scores)[once] + self.bias - self.least, 0)
        return np.log1p(np.stack([np.bincount(row[once], weights=strong, minlength=texts),
                                  np.bincount(row[once], minlength=texts)], axis=1))

    def probability(self, block: Words) -> np.ndarray:
        odds = self.evidence(block) @ np.array([self.slope, self.length_slope]) + self.shift
        return np.where(block.counts > 0, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 0.0)


def _fit_bags(cells: np.ndarray, starts: np.ndarray, toxic: np.ndarray, clean: np.ndarray,
              epochs: int = 10, batches: int = 16, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Train embeddings and softmax on bags with counts of both classes; returns log-odds.

    Minibatch Adam. Only the n-grams that occur get an embedding. Weight decay keeps n-grams
    that few texts hold near zero, whatever the label of those texts.
    """
    used, at = np.unique(cells, return_inverse=True)
    rng = np.random.default_rng(5)
    size = np.diff(np.append(starts, len(cells)))
    part = rng.integers(0, batches, len(starts))
    total = (toxic + clean).astype(np.float32)
    decay = DECAY / total.sum()
    parts = []
    for k in range(batches):
        own = np.flatnonzero(part == k)
        if len(own):
            grams = at[np.repeat(part == k, size)]
            parts.append((own, grams, np.cumsum(size[own]) - size[own], (1.0 / size[own]).astype(np.float32)))
    values = [rng.normal(0, 0.1, (WIDTH, len(used))).astype(np.float32),
              rng.normal(0, 0.5, WIDTH).astype(np.float32), np.zeros(1, np.float32)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, epochs * len(parts) + 1):
        own, grams, first_gram, weight = parts[step % len(parts)]
        embeddings, softmax, bias = values
        mean = np.stack([np.add.reduceat(e[grams], first_gram) * weight for e in embeddings])
        odds = softmax @ mean + bias
        error = (total[own] / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic[own]) * (len(parts) / total.sum())
        by_gram = np.bincount(grams, weights=np.repeat(error * weight, size[own]),
                              minlength=len(used)).astype(np.float32)
        slopes = [np.outer(softmax, by_gram) + decay * embeddings, mean @ error + decay * softmax,
                  error.sum(keepdims=True)]
        for value, slope, (first, second) in zip(values, slopes, moments):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            value -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    embeddings, softmax, bias = values
    scores = np.zeros(1 << CELL_BITS, dtype=np.float32)
    scores[used] = softmax @ embeddings
    return scores, float(bias[0])


def _word_types(blocks: list[Words], labels: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """n-gram cells of every distinct word and how many toxic and clean texts hold it."""
    hashes, toxic, place, cells = [], [], [], []
    for number, (block, label) in enumerate(zip(blocks, labels)):
        row = np.repeat(np.arange(len(label)), block.counts)
        _, once = np.unique(block.hashes() ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
        hashes.append(block.hashes()[once])
        toxic.append(label[row[once]])
        place.append(np.stack([np.full(len(once), number), once]))
    hashes, toxic, place = np.concatenate(hashes), np.concatenate(toxic), np.concatenate(place, axis=1)
    _, example, of = np.unique(hashes, return_index=True, return_inverse=True)
    positive = np.bincount(of, weights=toxic, minlength=len(example))
    negative = np.bincount(of, weights=1 - toxic, minlength=len(example))
    for number, block in enumerate(blocks):
        data = _padded(block)
        grams = [_gram_cells(data, size) for size in NGRAMS]
        at = example[place[0, example] == number]
        for word in place[1, at]:
            a, b = block.start[word], block.end[word]
            cells.append(np.concatenate([g[a:max(b + 3 - n, a)] for n, g in zip(NGRAMS, grams)]))
    order = np.argsort(place[0, example], kind="stable")
    return cells, positive[order], negative[order]


def _fit_words(blocks: list[Words], marks: list[np.ndarray]) -> ToxicityModel:
    """Train on all words of the texts; both classes of texts count alike."""
    share = np.concatenate(marks).mean()
    cells, toxic, clean = _word_types(blocks, marks)
    full = [i for i, c in enumerate(cells) if len(c)]
    cells, toxic, clean = [cells[i] for i in full], toxic[full], clean[full]
    starts = np.cumsum([0, *map(len, cells[:-1])])
    scores, bias = _fit_bags(np.concatenate(cells), starts, toxic * 0.5 / share, clean * 0.5 / (1 - share))
    return ToxicityModel(scores, bias)


def fit_toxicity(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Train on texts marked 1 (toxic) or 0.

    Probabilities are calibrated on texts that the words' model had not seen: each of FOLDS
    parts is scored by a model of the others. Without texts of both classes in every part, all
    texts score like the one class there is.
    """
    fold = np.zeros(len(labels), dtype=int)
    for mark in (0, 1):  # either class is dealt out evenly
        fold[labels == mark] = np.arange((labels == mark).sum()) % FOLDS
    parts = []
    for k in range(FOLDS):
        found = [(w, labels[fold == k][a:b].astype(float)) for a, b, w in
                 text_blocks(pc.utf8_lower(texts.filter(pa.array(fold == k))), ALPHANUMERIC) if len(w)]
        parts.append(found)
    marks = [np.concatenate([m for _, m in p]) if p else np.zeros(0) for p in parts]
    if any(len(set(m)) < 2 for m in marks):
        odds = 30.0 if len(labels) and labels.mean() == 1 else -30.0
        return ToxicityModel(np.zeros(1 << CELL_BITS, dtype=np.float32), 0.0, slope=0.0, shift=odds)
    evidence: dict[float, list[np.ndarray]] = {least: [] for least in LEAST_ODDS}
    for k in range(FOLDS):
        others = [x for j in range(FOLDS) if j != k for x in parts[j]]
        model = _fit_words([w for w, _ in others], [m for _, m in others])
        for model.least, found in evidence.items():
            found += [model.evidence(w) for w, _ in parts[k]]
    everything = [x for part in parts for x in part]
    model = _fit_words([w for w, _ in everything], [m for _, m in everything])
    fits = {least: _calibrate(np.concatenate(found), np.concatenate(marks)) for least, found in evidence.items()}
    model.least = min(fits, key=lambda least: fits[least][1])
    model.slope, model.length_slope, model.shift = fits[model.least][0]
    return model


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic fit of the label to columns of `x`, by Newton's method: their slopes,
    then the shift. Also returns how badly it fits."""
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    features = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    w = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        hessian = (features.T * (p * (1 - p))) @ features + 1e-3 * np.eye(len(w))
        w += np.linalg.solve(hessian, features.T @ (y - p) - 1e-3 * w)
    slopes = w[:-1] / scale
    loss = np.logaddexp(0, np.where(y > 0, -1, 1) * (features @ w)).mean()
    return np.append(slopes, w[-1] - slopes @ centre), float(loss)


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> pa.Table:
    """About `sample_rows` texts with their toxic label, as many of either class if there are.

    Labels are chosen by a hash of doc_id before any text is read.
    """
    known = stage(labels.select("doc_id", "toxic").filter("toxic in (0, 1) and doc_id is not null")
                  .groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "known-labels")
    sizes = known.groupBy("toxic").agg(F.count("*").alias("rows"))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id"), 11) / F.lit(float(1 << 53))
    chosen = stage(known.join(F.broadcast(sizes), "toxic")  # two rows
                   .filter(chance * F.col("rows") < sample_rows / 2).select("doc_id", "toxic"), "label-sample")
    return (docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic")
            .limit(2 * sample_rows).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1, higher is more toxic) to `docs`, given back in a struct `record`.

    Every word of every text is scored. A text that is null or has no words scores 0. Columns
    of `docs` cannot clash with the added one, and only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns])

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            out = np.zeros(len(column))
            for a, b, block in text_blocks(pc.utf8_lower(column), ALPHANUMERIC):
                out[a:b] = shared.value.probability(block)
            yield pa.array(out)

    return docs.select(record.alias("record")).withColumn("score", F.arrow_udf(score, "double")("record.text"))


def score_document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labelled ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").filter(~held_out(F.col("doc_id"), 3, 1))
    sample = labelled_sample(docs, labels)
    model = fit_toxicity(sample["text"].combine_chunks(), sample["toxic"].to_numpy())
    return score_toxicity(docs, model).select(
        "record.doc_id", held_out(F.col("record.doc_id"), 3, 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
