"""Vector codes against direct clustering of every part, on small vectors made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from vatstream.llm import vector_codes
from vatstream.session import new_work_dir

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def _direct(rows: list[tuple]) -> list[tuple]:
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])),
                  key=lambda r: r[0])
    if not kept:
        return []
    steps = np.floor(np.array([np.float32(r[1]) for r in kept], dtype=np.float64) * 4096).astype(np.int64)
    parts = steps.reshape(len(kept), 8, -1)
    entries = parts[:16].copy()
    for turn in range(7):
        distance = ((parts[:, None] - entries[None]) ** 2).sum(-1)
        nearest = distance.argmin(axis=1)
        for part, entry in np.ndindex(8, len(entries)) if turn < 6 else ():
            mine = parts[nearest[:, part] == entry, part]
            if len(mine):
                entries[entry, part] = mine.sum(axis=0) // len(mine)
    errors = distance.min(axis=1).sum(axis=1).tolist()
    components = ",".join(str(x) for part in range(8) for x in entries[:, part].ravel())
    digest = hashlib.sha256(components.encode()).hexdigest()
    by_label: dict = {}
    for row, error in zip(kept, errors):
        by_label[row[2]] = by_label.get(row[2], 0) + error
    return [(r[0], "".join(f"{i:02x}" for i in n), e, by_label[r[2]], digest) for r, n, e in zip(kept, nearest, errors)]


def _codes(spark, rows: list[tuple]) -> list[tuple]:
    base = new_work_dir(spark, "test-vectors")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{base}/embeddings.parquet")
    return sorted(tuple(r) for r in vector_codes.compress_embeddings(spark, base).collect())


@pytest.mark.parametrize("size", [0, 1, 9, 200])
def test_codes_equal_direct_clustering(spark, size):
    rng = random.Random(size)
    rows = [(3 * i - 50, [rng.gauss(i % 5, 1) for _ in range(16)], rng.choice([None, 1, 2]), "x", 1) for i in range(size)]
    if size > 9:  # ties, copies and unusable vectors
        rows += [(10_000 + i, rows[7][1], 1, None, None) for i in range(40)]
        rows += [(-999, None, 1, "x", 1), (-998, [None] + [0.0] * 15, 1, "x", 1), (-997, [float("nan")] * 16, 2, "x", 1),
                 (-996, [float("inf")] + [0.0] * 15, None, "x", 1)]
    assert _codes(spark, rows) == sorted(_direct(rows))


def test_blocks_of_any_size_give_the_same_codes(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(i, [rng.random() for _ in range(8)], i % 3, "x", 1) for i in range(90)]
    monkeypatch.setattr(vector_codes, "BLOCK", 7)
    assert _codes(spark, rows) == sorted(_direct(rows))


def test_vectors_of_several_lengths_are_an_error(spark):
    with pytest.raises(ValueError):
        _codes(spark, [(1, [0.0] * 8, 1, "x", 1), (2, [0.0] * 16, 1, "x", 1)])
