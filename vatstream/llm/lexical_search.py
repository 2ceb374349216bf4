"""Rank all documents for every item of a query set, by words in common.

Tasks build the posting lists of the items' terms over a segment of documents: which documents
hold a term, and its impact, what it adds to their score. A sparse table gives the greatest
impact of any stretch of a list at once. For an interval of documents, the greatest impacts of
all terms add up to a bound on every score in it. The search takes the intervals with the
highest bounds, scores the document where the strongest term has its greatest impact, and splits
the interval there. It ends when no interval's bound reaches the scores already found.

A segment's documents are ordered by their rarest term, so that those it occurs in lie side by
side and most intervals have low bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatstream.llm.staging import in_bitmap, membership_bitmap, stage
from vatstream.llm.text import ALPHANUMERIC, text_blocks
from vatstream.session import read_table

TOP = 20
SEGMENT_POSTINGS = 2_000_000
ITEM_BLOCK_TERMS = 1_000_000  # terms of the items that a task holds at once
AT_ONCE = 256  # intervals split together
SALTS = 64


def item_terms(items: DataFrame) -> DataFrame:
    """The terms of every item: item (a number), item_id, term (a hash) and how often the item has it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = [], []
            for _, _, block in text_blocks(batch["text"], ALPHANUMERIC):
                hashes = block.hashes()
                for first, end in zip(block.first[:-1], block.first[1:]):
                    found, n = np.unique(hashes[first:end], return_counts=True)
                    terms.append(found.view(np.int64))
                    counts.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"], pa.array(terms, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
                ["item_id", "terms", "counts"])

    kind = dict(items.dtypes)["item_id"]
    found = (items.select("item_id", "text").distinct()
             .mapInArrow(run, f"item_id {kind}, terms array<long>, counts array<long>")
             .filter(F.size("terms") > 0).withColumn("item", F.monotonically_increasing_id()))
    return stage(found, "item-terms")


def corpus_counts(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """Per marked term the number of documents that hold it; in the row without a term, all
    documents with terms and (as `words`) all their terms."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = words = 0
        for batch in batches:
            for _, _, block in text_blocks(batch["text"], ALPHANUMERIC):
                held += int((block.counts > 0).sum())
                words += len(block)
                hashes = block.hashes()
                at = np.flatnonzero(in_bitmap(shared.value, hashes))
                row = np.repeat(np.arange(len(block.counts)), block.counts)[at]
                _, hashes = _distinct_pairs(row, hashes[at])
                terms, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n),
                                                  pa.array(np.zeros(len(n), dtype=np.int64))], names)
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([held]), pa.array([words])], names)

    names = ["term", "n", "words"]
    return (docs.select("text").mapInArrow(run, "term long, n long, words long")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum("words").alias("words")))


def _distinct_pairs(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.append(True, (row[1:] != row[:-1]) | (key[1:] != key[:-1]))[:len(row)]
    return row[new], key[new]


class Segment:
    """Posting lists over some documents, one after the other, with their sparse table."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, ids: np.ndarray, terms: int) -> None:
        """Postings as (doc, term, impact); `ids` names the documents, `terms` is the number of lists."""
        # Of documents with equal postings, those after the first TOP in order never rank.
        code = (term.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)) * (
            impact.astype(np.uint64) * np.uint64(0xC4CEB9FE1A85EC53) + np.uint64(7))
        code ^= code >> np.uint64(31)
        like = np.zeros(len(ids), dtype=np.uint64)
        np.add.at(like, doc, code * code)
        df = np.bincount(term, minlength=terms)
        rarest = np.full(len(ids), terms * (len(ids) + 1), dtype=np.int64)
        np.minimum.at(rarest, doc, df[term] * terms + term)
        order = np.lexsort((ids, like, rarest))
        new = np.append(True, like[order][1:] != like[order][:-1])[:len(order)]
        place = np.arange(len(order))
        order = order[place - np.maximum.accumulate(np.where(new, place, 0)) < TOP]
        position = np.full(len(ids), -1)
        position[order] = np.arange(len(order))
        kept = position[doc] >= 0
        doc, term, impact = position[doc[kept]], term[kept], impact[kept]
        key = term * len(order) + doc
        by_key = np.argsort(key)
        self.ids = ids[order]
        self.impact = impact[by_key]
        self.key = key[by_key]  # lists in order of their terms, each in order of its documents
        self.first = np.searchsorted(self.key, np.arange(terms + 1) * len(order))
        # Row i of the sparse table: where the greatest impact among the next 2**i postings is.
        levels = max(1, int(np.diff(self.first).max(initial=1)).bit_length())
        self.greatest = np.tile(np.arange(len(self.key), dtype=np.int32), (levels, 1))
        for level in range(1, levels):
            half = 2 ** (level - 1)
            x, y = self.greatest[level - 1][:-half], self.greatest[level - 1][half:]
            self.greatest[level][:len(x)] = np.where(self.impact[x] >= self.impact[y], x, y)

    def _strongest(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the greatest impact of postings a to b - 1 is, and that impact (0 for no postings)."""
        size = b - a
        level = np.frexp(np.maximum(size, 1).astype(np.float64))[1] - 1
        x = self.greatest[level, np.minimum(a, len(self.key) - 1)]
        y = self.greatest[level, np.maximum(b - (1 << level), 0)]
        at = np.where(self.impact[x] >= self.impact[y], x, y)
        return at, np.where(size > 0, self.impact[at], 0)

    def search(self, terms: np.ndarray, counts: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest scores and their documents, `scores` and `ids` of earlier segments included."""
        docs = len(self.ids)
        a, b = self.first[terms][None, :], self.first[terms + 1][None, :]
        at, value = self._strongest(a, b)
        bound = (value * counts).sum(axis=1)
        while True:
            least = scores[-1] if len(scores) == TOP else 1
            open_ = np.flatnonzero(bound >= least)
            if not len(open_):
                return scores, ids
            order = np.argsort(-bound[open_], kind="stable")
            now, later = open_[order[:AT_ONCE]], open_[order[AT_ONCE:]]
            lead = (value[now] * counts).argmax(axis=1)
            doc = self.key[at[now, lead]] - terms[lead] * docs
            # Each term's posting of that document, if it has one, parts the term's list.
            cut = np.searchsorted(self.key, terms[None, :] * docs + doc[:, None])
            inside = cut < b[now]
            held = inside & (self.key[np.where(inside, cut, 0)] == terms[None, :] * docs + doc[:, None])
            score = (np.where(held, self.impact[np.where(held, cut, 0)], 0) * counts).sum(axis=1)
            scores, ids = _best(np.append(scores, score), np.append(ids, self.ids[doc]))
            left, right = (a[now], cut), (cut + held, b[now])
            halves = [np.concatenate(c) for c in zip(left, right)]
            new_at, new_value = self._strongest(*halves)
            a, b, at, value = (np.concatenate([old[later], new]) for old, new in
                               zip((a, b, at, value), (*halves, new_at, new_value)))
            bound = np.concatenate([bound[later], (new_value * counts).sum(axis=1)])


def _best(scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:TOP]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def _search_block(docs: DataFrame, items: list, weights: dict[int, int], held: int, words: int) -> DataFrame:
    """The best documents that every task finds for every item of a block: item, doc_id, score."""
    vocabulary = np.array(sorted(weights, key=lambda t: t % 2 ** 64), dtype=np.int64).view(np.uint64)
    weight = np.array([weights[t] for t in vocabulary.view(np.int64).tolist()], dtype=np.int64)
    queries = [(r.item, np.searchsorted(vocabulary, np.array(r.terms, dtype=np.int64).view(np.uint64)), np.array(r.counts))
               for r in items]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weight, queries))
    nowhere = (1 << 63) - 1  # stands for a null doc_id, last among equals

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weight, queries = shared.value
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(queries)
        for segment in segments(batches, vocabulary, weight):
            best = [segment.search(terms, counts, *found) for (_, terms, counts), found in zip(queries, best)]
        for (item, _, _), (scores, ids) in zip(queries, best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids, mask=ids == nowhere),
                                              pa.array(scores)], ["item", "doc_id", "score"])

    def segments(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray, weight: np.ndarray) -> Iterator[Segment]:
        parts, docs_held, size = [], 0, 0
        for batch in batches:
            ids = np.asarray(batch["doc_id"].fill_null(nowhere))
            for first, end, block in text_blocks(batch["text"], ALPHANUMERIC):
                hashes = block.hashes()
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = np.flatnonzero(vocabulary[at] == hashes)
                row = np.repeat(np.arange(end - first), block.counts)[hit]
                pair, tf = np.unique(row * len(vocabulary) + at[hit], return_counts=True)
                doc, term = np.divmod(pair, len(vocabulary))
                length = 75 + 25 * block.counts.astype(np.int64) * held // words
                impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[doc]))
                parts.append((doc + docs_held, term, impact, ids[first:end]))
                docs_held, size = docs_held + end - first, size + len(doc)
                if size >= SEGMENT_POSTINGS:
                    yield Segment(*(np.concatenate(c) for c in zip(*parts)), len(vocabulary))
                    parts, docs_held, size = [], 0, 0
        if size:
            yield Segment(*(np.concatenate(c) for c in zip(*parts)), len(vocabulary))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "item long, doc_id long, score long")


def _ranked(found: DataFrame, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP)


def search_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The 20 documents that fit every item best: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased,
    and are told apart by 64-bit hashes. A term counts more the fewer documents hold it, and less
    the longer the document; a score is the sum over the item's terms, repeats included. Only
    scores above 0 rank, equal ones by doc_id with null last. Items equal in id and text count
    once; different texts with one item_id are ranked each on their own. Null texts, items
    without terms and empty tables give no rows. Other columns are not read.
    """
    queries = item_terms(items)
    size = queries.agg(F.sum(F.size("terms"))).first()[0] or 0
    terms = queries.select(F.explode("terms").alias("term"))
    counts = stage(corpus_counts(docs, membership_bitmap(terms, F.col("term"))), "term-counts")
    total = counts.filter("term is null").first()
    if not size or total is None or not total.words:
        return queries.selectExpr("item_id", "0 as rank", "0L as doc_id", "0L as score").limit(0)
    # ln in doubles, as the weights are defined.
    weight = F.floor(1000 * F.log(F.lit(2.0 * total.n + 2) / (2 * F.col("n") + 1))).alias("weight")
    weights = stage(terms.distinct().join(counts.filter("term is not null"), "term", "left")
                    .withColumn("n", F.coalesce("n", F.lit(0))).select("term", weight), "term-weights")

    # Items in blocks whose terms have a bounded size; each block is searched in one pass.
    blocks = -(-size // ITEM_BLOCK_TERMS)
    found = []
    for block in range(blocks):
        some = queries.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        own = weights.join(some.select(F.explode("terms").alias("term")), "term", "left_semi")
        if rows := some.collect():
            found.append(stage(_search_block(docs, rows, {r.term: r.weight for r in own.collect()}, total.n, total.words),
                               "found-documents"))
    results = reduce(DataFrame.union, found)
    # Every task has found up to 20 for an item, so an item's rows are first cut down in parts.
    results = _ranked(results.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))), "item", "salt").drop("salt")
    return (_ranked(results, "item").join(queries.select("item", "item_id"), "item")
            .select("item_id", "rank", "doc_id", "score"))


def search_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """The documents closest to every benchmark item."""
    return search_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
