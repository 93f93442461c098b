"""Vectorised words of many texts: positions and 64-bit hashes from the raw UTF-8 bytes.

Operators that compare word sequences (near duplicates, license phrases, benchmark
passages) only need each word's hash, its place and its document. Both kinds of word used
here are bounded by ASCII bytes, so words are found in the UTF-8 bytes directly, without
building a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# A byte belongs to a word unless it is white space: [^\x20\x09-\x0D]
SPACED = np.ones(256, dtype=bool)
SPACED[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = False
# Letters, digits and everything outside ASCII: [^\x00-\x2F\x3A-\x60\x7B-\x7F] once lower-cased
PLAIN = np.zeros(256, dtype=bool)
PLAIN[0x30:0x3A] = PLAIN[0x41:0x5B] = PLAIN[0x61:0x7B] = PLAIN[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += 32
_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at once; bounds the working arrays, which hold 8 bytes for each byte of text.
BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(_LOWER + np.uint64(1))
_POWERS = np.array([pow(_BASE, i, 1 << 64) for i in range(64)], dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base, grown by doubling."""
    global _POWERS
    while len(_POWERS) < n:
        step = np.uint64(pow(_BASE, len(_POWERS), 1 << 64))
        _POWERS = np.concatenate([_POWERS, _POWERS * step])
    return _POWERS


@dataclass
class Words:
    """Words of a batch of texts, in order; ``bounds[d]:bounds[d + 1]`` are those of text d.

    Starts and ends are places in ``data``, the bytes of all texts.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and the last ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _hash_block(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    inside = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
    place = inside - np.repeat(starts, lengths)
    values = _BYTE_VALUE[data[inside]] * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, np.concatenate([[0], np.cumsum(lengths)[:-1]])))


def hash_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of these pieces of the bytes, which are in order and not empty."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, side="right")))
        hashes[at:to] = _hash_block(data, starts[at:to], ends[at:to])
        at = to
    return hashes


def hash_words(texts: pa.Array, kind: np.ndarray = SPACED) -> Words:
    """Hashes of the words of every text, A-Z taken as a-z."""
    data, offsets = text_bytes(texts)
    inside = kind[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]  # a text that follows another without white space
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64), starts, starts, data)
    stops = np.flatnonzero(~inside)
    ends = np.append(starts[1:], len(data))
    after = np.searchsorted(stops, starts)
    ends = np.minimum(ends, np.append(stops, len(data))[after])
    return Words(hash_pieces(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data)


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """An order-sensitive hash of every run of ``n`` consecutive words."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[: len(hashes) - n + 1].copy()
    for i in range(1, n):
        out = mix(out * np.uint64(_BASE) + hashes[i : len(hashes) - n + 1 + i])
    return out


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few megabytes of text, a single longer text alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + 4 * BLOCK, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
