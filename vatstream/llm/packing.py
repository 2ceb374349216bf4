"""Token ids packed into rows of equal length.

Texts become token ids. Documents longer than a row are split without loss; what is left is
packed best fit first, longest pieces first. A segment tree over the free space of the open
rows finds the tightest one that a piece fits into.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.session import read_table

ROW_TOKENS = 2048
GROUP_TOKENS = 8_000_000  # packed together by a task; bounds its memory
# How the vocabulary's authors split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACKED = ("input_ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
          "doc_ids array<long>, doc_offsets array<long>")


class FreeSpace:
    """A segment tree over amounts of free space: which amounts have an open row."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _count(self, space: int, change: int) -> None:
        node = self.leaves + space
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._count(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least free space that holds `size`, and its space."""
        node = self.leaves + size
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        space = node - self.leaves
        self._count(space, -1)
        return self.rows[space].pop(), space


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Indices of the pieces in each row; no piece may exceed `capacity`."""
    free, rows = FreeSpace(capacity), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        row, space = free.take(size) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        free.add(row, space - size)
    return rows


def read_ranks(path: str) -> dict[bytes, int]:
    """A byte-pair vocabulary: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _packed_rows(pieces: list[tuple[int | None, int, np.ndarray]], row_tokens: int, pad: int) -> pa.RecordBatch:
    rows = best_fit_decreasing(np.array([len(ids) for _, _, ids in pieces]), row_tokens)
    matrix = np.full((len(rows), row_tokens), pad, dtype=pieces[0][2].dtype)
    ends, docs, offsets = [], [], []
    for line, row in zip(matrix, rows):
        end = np.cumsum([0, *(len(pieces[i][2]) for i in row)])
        for i, a, b in zip(row, end, end[1:]):
            line[a:b] = pieces[i][2]
        ends.append(end.astype(np.int32))
        docs.append([pieces[i][0] for i in row])
        offsets.append([pieces[i][1] for i in row])
    return pa.RecordBatch.from_arrays(
        [pa.array([x.tobytes() for x in matrix], pa.binary()), pa.array([e[-1] for e in ends], pa.int32()),
         pa.array(ends, pa.list_(pa.int32())), pa.array([e[:-1] for e in ends], pa.list_(pa.int32())),
         pa.array(docs, pa.list_(pa.int64())), pa.array(offsets, pa.list_(pa.int64()))],
        ["input_ids", "n_tokens", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets"])


def pack_tokens(docs: DataFrame, vocabulary: str, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Encode all texts and pack them into rows of `row_tokens` ids.

    Returns a row per packed row: input_ids (little-endian, 2 bytes per id up to 65,536 ids, else
    4), n_tokens (what follows is padding), cu_seqlens (where segments begin and the last ends),
    position_resets (columns at which positions start again at 0), doc_ids and doc_offsets (a
    segment's document and its first token's place there). Every document ends with the id after
    the vocabulary's last, so null and empty texts have one token. Rows that repeat a doc_id are
    packed each on its own. A task packs what it reads, so nothing is shuffled.
    """
    ranks = read_ranks(vocabulary)
    end_of_text = max(ranks.values()) + 1
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = np.dtype("<u2" if end_of_text < 1 << 16 else "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        pieces, held = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encoding.encode_ordinary(text.as_py() or ""), end_of_text], dtype=kind)
                pieces += [(doc, at, ids[at:at + row_tokens]) for at in range(0, len(ids), row_tokens)]
                held += len(ids)
                if held >= GROUP_TOKENS:
                    yield from _slices(_packed_rows(pieces, row_tokens, end_of_text))
                    pieces, held = [], 0
        if pieces:
            yield from _slices(_packed_rows(pieces, row_tokens, end_of_text))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PACKED)


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def default_vocabulary() -> str:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack_tokens(read_table(spark, base, "documents"), vocabulary or default_vocabulary())
