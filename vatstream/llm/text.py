"""Vectorised word splitting and hashing over Arrow text columns.

Tasks receive texts as Arrow batches. Everything here works on the UTF-8 bytes of many
texts at once: A-Z is lower-cased by a lookup table, words are runs of word bytes, and
every word gets a 64-bit hash from one running sum. No function looks at a prefix only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Words are runs of anything but space and the control characters tab to carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Words are runs of ASCII letters, digits and every character beyond ASCII. All bytes of
# such a character are 0x80 or more, so bytes decide as code points would.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BLOCK_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = np.full(n, _BASE, dtype=np.uint64)
    inverse = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


class Words:
    """The words of a run of texts: `first[i]:first[i + 1]` are those of text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> None:
        """`data` holds lower-cased bytes, with a space after every text; `offsets` where each
        text begins and the last ends."""
        self.data = data
        self.offsets = offsets
        inside = word_bytes[data]
        edge = np.diff(inside.view(np.int8), prepend=np.int8(0))
        self.start = np.flatnonzero(edge == 1)
        self.end = np.flatnonzero(edge == -1)
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        n = len(self.data)
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        up, down = _powers(max(_BLOCK_BYTES, 1 << (n - 1).bit_length()))
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up[:n], out=total[1:])
        return mix((total[self.end] - total[self.start]) * down[self.start])

    def joined(self, i: int, j: int) -> str:
        """Words i to j - 1, lower-cased, separated by one space."""
        data = self.data
        return b" ".join(data[a:b].tobytes() for a, b in zip(self.start[i:j], self.end[i:j])).decode(
            "utf-8", "replace")


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of `size` neighbouring words; entry i begins at word i."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return mix(total)


def text_blocks(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """Split a column of texts into runs of about 1 MB; yields (first row, end row, words).

    A null text counts as empty. A text is never cut, however long it is.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), empty), empty, space)
    n = len(texts)
    if not n:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _BLOCK_BYTES, side="right")) - 1)
        end = min(end, n)
        a, b = offsets[row], offsets[end]
        yield row, end, Words(_LOWER[data[a:b]], offsets[row:end + 1] - a, word_bytes)
        row = end
