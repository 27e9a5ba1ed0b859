"""Windows of bytes grouped by a shared anchor, for finding repeated strings.

The anchor of a window is its part with the smallest hash. It depends on the window's
bytes alone, so equal windows have equal anchors wherever they stand. Neighbouring
windows mostly share their anchor and form one run, which keeps the number of
positions to compare far below the number of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerlens.llm.words import _BASE, _BYTE_VALUES, _INVERSE, _power_table, doc_slices, mix

WINDOW = 50
ANCHOR = 25


class RollingHash:
    """Hashes of any substring of an array of bytes."""

    def __init__(self, data: np.ndarray):
        self.inverse = _power_table(_INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data) + 1)[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        """Hashes of the substrings at ``starts``; equal strings have equal hashes."""
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts])


@dataclass
class Runs:
    """Runs of windows of consecutive documents: document, first window, windows and anchor hash."""

    first_doc: int
    docs: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    hashes: RollingHash
    base: np.ndarray  # where each run's document starts in the slice


def window_runs(offsets: np.ndarray, data: np.ndarray) -> Iterator[Runs]:
    """The runs of all windows that lie inside one document, slice by slice."""
    width = WINDOW - ANCHOR + 1
    for first, last in doc_slices(offsets, 1 << 20):
        part = data[offsets[first]:offsets[last]]
        if len(part) < WINDOW:
            continue
        bounds = offsets[first:last + 1] - offsets[first]
        hashes = RollingHash(part)
        places = np.arange(len(part) - ANCHOR + 1)
        # The place in the low bits settles ties for the first of equal parts.
        ranks = (hashes.of(places, ANCHOR) >> np.uint64(24) << np.uint64(24)) | (places & 0xFFFFFF).astype(np.uint64)
        least, span = ranks, 1
        while span * 2 <= width:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        rest = width - span
        if rest:
            least = np.minimum(least[:-rest], least[rest:])
        doc = np.repeat(np.arange(last - first), np.diff(bounds))[:len(least)]
        inside = np.arange(len(least)) + WINDOW <= bounds[1:][doc]
        change = np.ones(len(least), bool)
        change[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
        begins = np.flatnonzero(change & inside)
        ends = np.flatnonzero(inside & np.append(change[1:] | ~inside[1:], True))
        yield Runs(first, doc[begins], begins - bounds[doc[begins]], ends - begins + 1,
                   mix(least[begins] >> np.uint64(24)), hashes, bounds[doc[begins]])
