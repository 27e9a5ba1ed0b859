"""Vectorised word hashing for Arrow text columns.

A batch of texts is handled as one array of bytes: table lookups mark the words,
and prefix sums of a polynomial give every word's 64-bit hash without a Python
loop over words. Long batches are taken in slices of whole documents, so memory
stays bounded by the slice size and the longest single document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=1)
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    return _power_table(_BASE, SLICE_BYTES), _power_table(_INVERSE, SLICE_BYTES)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the polynomial's base and of its inverse, modulo 2**64."""
    if n <= SLICE_BYTES:
        return _slice_powers()
    return _power_table(_BASE, n), _power_table(_INVERSE, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def lower_ascii() -> np.ndarray:
    """Byte table that turns A-Z into a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def char_classes(spaces: bytes, marks: bytes = b"") -> np.ndarray:
    """Byte classes: 0 between words, 2 for ``marks``, 1 for all other bytes.

    A word is a run of bytes of one class other than 0.
    """
    table = np.ones(256, np.uint8)
    table[list(spaces)] = 0
    if marks:
        table[list(marks)] = 2
    return table


WHITESPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = bytes([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


@dataclass
class Words:
    """The words of consecutive documents: hashes and each document's first word."""

    first_doc: int
    hashes: np.ndarray
    bounds: np.ndarray  # len(docs) + 1 offsets into ``hashes``
    stems: list[np.ndarray]  # for each asked length, hashes of the words' first bytes

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (len + 1) and UTF-8 bytes of a text column; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def doc_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents of about ``size`` bytes each."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), n)
        yield start, end
        start = end


def words_of(texts: pa.Array, classes: np.ndarray, stems: tuple[int, ...] = (), size: int = SLICE_BYTES) -> Iterator[Words]:
    """Hash the words of a text column, and their first ``stems`` bytes, case-folding A-Z only.

    Callers that keep much data for each word ask for slices of a smaller ``size``.
    """
    offsets, data = text_buffers(texts)
    fold = _BYTE_VALUES[lower_ascii()]
    for first, last in doc_slices(offsets, size):
        part = data[offsets[first]:offsets[last]]
        bounds = offsets[first:last + 1] - offsets[first]
        n = len(part)
        if not n:
            yield Words(first, np.zeros(0, np.uint64), np.zeros(last - first + 1, np.int64),
                        [np.zeros(0, np.uint64) for _ in stems])
            continue
        kind = classes[part]
        edge = np.empty(n + 1, bool)
        edge[0] = edge[n] = True
        np.not_equal(kind[1:], kind[:-1], out=edge[1:n])
        edge[bounds] = True
        edges = np.flatnonzero(edge)
        starts, ends = edges[:-1], edges[1:]
        real = kind[starts] != 0
        starts, ends = starts[real], ends[real]
        powers, inverse = _powers(n)
        sums = np.empty(n + 1, np.uint64)
        sums[0] = 0
        np.cumsum(fold[part] * powers[:n], out=sums[1:])
        # Dividing by the power at its start makes a word's hash independent of its place.
        hashes, *first_bytes = (
            mix((sums[upto] - sums[starts]) * inverse[starts] + (upto - starts).astype(np.uint64))
            for upto in [ends, *(np.minimum(ends, starts + k) for k in stems)])
        yield Words(first, hashes, np.searchsorted(starts, bounds), first_bytes)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n consecutive words from each place on, and whether they stay in one document."""
    size = len(words.hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    value = words.hashes[:size].copy()
    for k in range(1, n):
        value *= _BASE
        value += words.hashes[k:size + k]
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))[:size]
    return mix(value), np.arange(size) + n <= ends
