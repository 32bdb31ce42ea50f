"""Words and word shingles of many texts at once, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Words are hashed straight from the Arrow
buffers, so no Python string is made for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
SPACES = b" \t\n\x0b\x0c\r"

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[list(SPACES)] = 0
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


class Words(NamedTuple):
    """Hashes of all words of a run of texts; text ``i`` has those from ``ends[i - 1]`` to ``ends[i]``."""

    hashes: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (UTF-8), or binary values, end to end, and where each ends; a null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or ends[-1] == ends[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts), dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends[1:] - ends[0]


def word_hashes(texts: pa.Array) -> Words:
    """Hash every word of every text."""
    data, text_ends = text_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, dtype=np.uint64), text_ends)
    begins = ~_IS_SPACE[data]
    after_space = np.empty_like(begins)
    after_space[0] = True
    np.logical_not(begins[:-1], out=after_space[1:])
    text_starts = np.concatenate(([0], text_ends[:-1]))
    after_space[text_starts[text_starts < len(data)]] = True
    starts = np.flatnonzero(begins & after_space)
    if not len(starts):
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(text_ends), dtype=np.int64))
    # A word's hash is the sum of byte value times prime ** position; dividing by
    # prime ** start makes it independent of where the word stands.
    powers = np.full(len(data), _PRIME, dtype=np.uint64)
    np.cumprod(powers, out=powers)
    powers *= _BYTES[data]
    sums = np.add.reduceat(powers, starts)
    del powers
    undo = np.full(len(data), _INVERSE, dtype=np.uint64)
    np.cumprod(undo, out=undo)
    return Words(mix(sums * undo[starts]), np.searchsorted(starts, text_ends))


def shingles(words: Words, size: int) -> Words:
    """Hash every run of ``size`` words; a text with fewer words, but at least one, has one shingle of all of them."""
    counts = words.counts()
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    ends = np.cumsum(n)
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(text)) + (words.ends - counts - ends + n)[text]
    last = words.ends[text]
    out = np.zeros(len(text), dtype=np.uint64)
    for k in range(size):
        inside = at + k < last
        part = words.hashes[np.minimum(at + k, max(len(words.hashes) - 1, 0))] if len(at) else out
        out = out * np.uint64(0xD6E8FEB86659FD93) + np.where(inside, part, np.uint64(0))
    return Words(mix(out), ends)


def give_back_memory() -> None:
    """Return freed memory to the system.

    Spark keeps a Python worker for later tasks; what it does not return is missing
    to the executor beside it.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def in_chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece have about ``size`` bytes, or are a single longer text.

    After the last piece, memory that is no longer used goes back to the system.
    """
    batch = None
    for batch in batches:
        _, ends = text_bytes(batch.column(column))
        start, done = 0, 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])
    del batch
    give_back_memory()
