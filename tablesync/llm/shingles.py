"""Word and shingle hashes of many texts at once, straight from Arrow's string buffers.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return.  A shingle is five words in a row; a text of one to four words has one shingle, all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE = 5
#: Texts are worked on together up to so many bytes; a longer text is worked on alone.
BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    out, have = x, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of strings or bytes and where each text starts, with the end of the last."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def pack(texts: pa.Array) -> pa.Array:
    """Each text compressed on its own, after its length: half of what shuffles make of plain texts."""
    data, starts = text_bytes(texts)
    codec = pa.Codec("zstd", 3)
    return pa.array([int(b - a).to_bytes(8, "little") + codec.compress(data[a:b].tobytes(), asbytes=True) for a, b in zip(starts[:-1], starts[1:])], pa.binary())


def unpack(packed: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    plain = [codec.decompress(x[8:], int.from_bytes(x[:8], "little"), asbytes=True) for x in packed.to_pylist()]
    return pa.array(plain, pa.large_binary())


def slices(batch: pa.RecordBatch, column: str, limit: int = BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have about ``limit`` bytes together."""
    _, starts = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + limit, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


@dataclass
class Words:
    """Words of several texts in order: the text each is in, its place in the bytes, and a hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    texts: int


def find_words(texts: pa.Array) -> Words:
    data, starts = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = starts[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] |= inside[1:-1][edge]
    ends[edge - 1] |= inside[1:-1][edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=total[1:])
    found = (total[end] - total[start]) * powers(_INVERSE, len(data))[start] if len(start) else np.zeros(0, np.uint64)
    return Words(np.searchsorted(starts, start, side="right") - 1, start, end, mix(found), len(starts) - 1)


def find_shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, hash) of each shingle, in order."""
    count = np.bincount(words.row, minlength=words.texts)
    first = np.concatenate([[0], np.cumsum(count)])[words.row] if len(words.row) else np.zeros(0, int)
    place = np.arange(len(words.row)) - first
    left = count[words.row] - place
    at = np.flatnonzero((left >= size) | (place == 0))
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = left[at] > k
        total = total * _BASE + np.where(there, words.hash[np.minimum(at + k, len(words.row) - 1)], np.uint64(0))
    return words.row[at], at, mix(total)
