"""Words of whole texts as 64-bit hashes, an Arrow batch at a time.

A word is a run of bytes other than space and U+0009 to U+000D. All functions
work on NumPy arrays over many texts at once; nothing loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone and whole.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Hashes of all words, at bytes `start` to `end` of `data`.

    Text i begins at byte `offsets[i]` and has words `first[i]` to `first[i + 1]`.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row (NULL: none) and where each begins."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0] : offsets[-1]] if buffer else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of every text; `lower` reads A-Z as a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = data + (((data >= 65) & (data <= 90)).astype(np.uint8) << np.uint8(5))
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    body = inside[1:-1]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    start, end = np.flatnonzero(body & ~before), np.flatnonzero(body & ~after) + 1
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE_INVERSE, len(data)), out=total[1:])
    hashes = mix((total[end] - total[start]) * _power_table(_BASE, len(data) + 1)[start])
    return Words(hashes, np.searchsorted(start, offsets), start, end, data, offsets)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of `length` consecutive words, runs across two texts included."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + hashes[i : i + n]
    return mix(total)
