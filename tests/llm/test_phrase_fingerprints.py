"""Phrase fingerprints against a plain parse of every whole text, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from vatstream.llm import phrase_fingerprints
from vatstream.session import new_work_dir

SCHEMA = "doc_id long, text string, n_chars int, fingerprint int, range string"


def _phrases(text: str) -> set[str]:
    known, begin = set(), 0
    for end in range(1, len(text) + 1):
        if text[begin:end] not in known:
            known.add(text[begin:end])
            begin = end
    return known


def _fingerprint(text: str) -> list[int]:
    hashes = phrase_fingerprints.phrase_hashes(sorted(_phrases(text)))
    return sorted(set(hashes.tolist()))[:phrase_fingerprints.HASHES]


def _likeness(a: list[int], b: list[int]) -> float:
    least = sorted({*a, *b})[:phrase_fingerprints.HASHES]
    return sum(h in a and h in b for h in least) / len(least) if least else 1.0


def _written(hashes: list[int]) -> str:
    return "".join(f"{h:08x}" for h in hashes)


def _direct(rows: list[tuple]) -> list[tuple]:
    texts = [(i, t or "") for i, t, *_ in rows]
    texts.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1].encode()))
    out = []
    for (doc_id, text), (_, other) in zip(texts, texts[1:] + texts[:1]):
        edited = text[:len(text) - len(text) // 4] + other[:len(text) // 4]
        own, changed, following = map(_fingerprint, (text, edited, other))
        out.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), _written(own), _written(changed),
                    _likeness(own, changed), _likeness(own, following)))
    return out


def _compared(spark, rows: list[tuple]) -> list[tuple]:
    base = new_work_dir(spark, "test-fingerprints")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{base}/documents.parquet")
    return sorted((tuple(r) for r in phrase_fingerprints.fingerprint_documents(spark, base).collect()), key=str)


@pytest.mark.parametrize("size", [0, 1, 2, 150])
def test_fingerprints_equal_a_plain_parse(spark, size):
    rng = random.Random(size)
    words = ["ab", "Über", "cde", "1", "日本", "😀", "fgh", "\n"]
    rows = [(7 * i - 40, " ".join(rng.choices(words, k=rng.randint(0, 90))), 1, 2, "x") for i in range(size)]
    if size > 2:  # null and empty texts, a long and a monotonous one, shared and missing doc_ids
        rows += [(100_000, None, None, None, None), (100_001, "", 1, 2, "x"), (100_002, "a" * 9_000, 1, 2, "x"),
                 (100_003, " ".join(rng.choices(words, k=20_000)), 1, 2, "x"), (-40, "same id", 1, 2, "x"),
                 (-40, "another", 1, 2, "x"), (None, "b", 1, 2, "x"), (None, "a", 1, 2, "x"), rows[5], rows[5]]
    assert _compared(spark, rows) == sorted(_direct(rows), key=str)


def test_likeness_tells_edits_from_other_texts():
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(300)) for _ in range(20)]
    for text, other in zip(texts, texts[1:]):
        own, edited, _ = phrase_fingerprints.fingerprints(text, other)
        unlike, _, _ = phrase_fingerprints.fingerprints(other, text)
        assert phrase_fingerprints.likeness(own, edited) > phrase_fingerprints.likeness(own, unlike)


def test_written_fingerprints_can_be_read():
    own, _, _ = phrase_fingerprints.fingerprints("to be or not to be", "")
    assert phrase_fingerprints.read_fingerprint(phrase_fingerprints.written(own)).tolist() == own.tolist()
