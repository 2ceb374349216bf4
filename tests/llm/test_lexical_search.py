"""Ranked search against scoring every document for every item, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from vatstream.llm import lexical_search
from vatstream.session import new_work_dir

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text: str | None) -> Counter:
    return Counter(TERMS.findall((text or "").translate(LOWER)))


def _direct(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    counted = [(doc_id, _terms(text)) for doc_id, text, *_ in docs]
    held = sum(1 for _, c in counted if c)
    words = sum(sum(c.values()) for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    out = []
    for item_id, text in {(i, t) for i, t, *_ in items}:
        scores = []
        for doc_id, c in counted:
            m = 100 - 25 + 25 * sum(c.values()) * held // words if c else 0
            score = sum(n * math.floor(1000 * math.log((2 * held + 2) / (2 * df[t] + 1))) * (
                1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t, n in _terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:20], 1)]
    return sorted(out, key=str)


def _searched(spark, docs: list[tuple], items: list[tuple]) -> list[tuple]:
    base = new_work_dir(spark, "test-search")
    spark.createDataFrame(docs, "doc_id long, text string, score int, rank int, term string").repartition(3).write.parquet(
        f"{base}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string, doc_id int").write.parquet(f"{base}/benchmark.parquet")
    return sorted((tuple(r) for r in lexical_search.search_benchmark_items(spark, base).collect()), key=str)


@pytest.fixture(scope="module")
def words() -> list[str]:
    rng = random.Random(2)
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(words) -> list[tuple]:
    """Texts with few and many terms, copies, repeated rows, nulls, missing ids and one long text."""
    rng = random.Random(5)
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(1, 80))) for _ in range(400)]
    texts += [texts[3]] * 60 + [texts[4].upper()] * 30 + [None, "", "?!", " ".join(rng.choices(words, k=20_000))]
    rows = [(1000 - i, t, 1, 2, "x") for i, t in enumerate(texts)]
    return [*rows, rows[9], rows[9], (None, texts[3], None, None, None), (None, texts[8], None, None, None)]


@pytest.fixture(scope="module")
def items(words, docs) -> list[tuple]:
    rng = random.Random(6)
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(25)]
    texts += [docs[3][1], docs[4][1] + " " + docs[4][1], None, "", "-", "unseen words only", texts[0]]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    return [*rows, rows[2], (2, "another text with the same id a b c", 1)]


def test_ranks_equal_scoring_all_documents(spark, docs, items):
    assert _searched(spark, docs, items) == _direct(docs, items)


def test_segments_and_item_blocks_change_nothing(spark, docs, items, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK_TERMS", 100)
    monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", 500)
    monkeypatch.setattr(lexical_search, "AT_ONCE", 3)
    assert _searched(spark, docs, items) == _direct(docs, items)


def test_empty_tables_give_no_ranks(spark, docs, items):
    assert _searched(spark, [], items) == _searched(spark, docs, []) == _searched(spark, [(1, None, 1, 1, "")], items) == []
