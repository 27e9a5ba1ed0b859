"""Removal of byte strings that repeat across documents, by anchor hashing.

Each window of 50 bytes is represented by its anchor, the 25-byte part with the smallest
hash. Windows whose anchor occurs nowhere else are unique and leave after the first
round; the others are hashed whole. A run of neighbouring windows with one anchor is
handled as a whole where its bytes repeat as a whole.

Documents travel in slices of a few megabytes. Each round sends a slice's distinct
prefixes to the tasks that own their hash range and gets one byte per prefix back, so a
string that fills a large part of the corpus costs one entry per slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_runs import WINDOW, Runs, window_runs
from ledgerlens.llm.storage import saved
from ledgerlens.llm.words import text_buffers
from ledgerlens.session import table_path

SLICE_BYTES = 8 << 20
#: Expected prefixes of one hash range.
RANGE_PREFIXES = 1 << 19
#: Documents without an id come after all others.
LAST = np.iinfo(np.int64).max

KEPT, REPEATED, UNSETTLED = 0, 1, 2

_SLICE_TYPE = "slice bigint, doc_ids array<bigint>, ends array<bigint>, texts binary"
_SLICE = pa.schema([("slice", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                    ("texts", pa.binary())])
_PREFIX_TYPE = "slice bigint, part bigint, anchors binary, prefixes binary, docs binary"
_PREFIX = pa.schema([("slice", pa.int64()), ("part", pa.int64()), ("anchors", pa.binary()),
                     ("prefixes", pa.binary()), ("docs", pa.binary())])
_RESULT_TYPE = ("doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                     ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])


@dataclass
class Prefixes:
    """Distinct (anchor, prefix) pairs in sorted order, each with the smallest document that has it."""

    anchors: np.ndarray
    prefixes: np.ndarray
    docs: np.ndarray
    place: np.ndarray  # of every original entry among the distinct pairs


def distinct_prefixes(anchors: np.ndarray, prefixes: np.ndarray, docs: np.ndarray) -> Prefixes:
    order = np.lexsort((docs, prefixes, anchors))
    a, p = anchors[order], prefixes[order]
    first = np.ones(len(order), bool)
    first[1:] = (a[1:] != a[:-1]) | (p[1:] != p[:-1])
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(first) - 1
    return Prefixes(a[first], p[first], docs[order][first], place)


def rank_states(anchors: np.ndarray, prefixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """State of each entry: repeated after a smaller document, unsettled if its anchor has other prefixes."""
    found = distinct_prefixes(anchors, prefixes, docs)
    _, group, sizes = np.unique(found.anchors, return_inverse=True, return_counts=True)
    state = np.where(sizes[group] > 1, UNSETTLED, KEPT)[found.place]
    return np.where(docs > found.docs[found.place], REPEATED, state).astype(np.uint8)


@dataclass
class Slice:
    """Documents of a slice: ids for comparison, bounds and bytes."""

    doc_ids: list[int | None]
    bounds: np.ndarray
    data: np.ndarray

    @classmethod
    def from_row(cls, row: dict) -> Slice:
        bounds = np.array([0, *row["ends"]], np.int64)
        raw = pa.decompress(row["texts"], int(bounds[-1]), "zstd") if bounds[-1] else b""
        return cls(row["doc_ids"], bounds, np.frombuffer(raw, np.uint8))

    def runs(self) -> tuple[list[Runs], Prefixes]:
        """The slice's runs of windows, and their distinct anchors and whole strings."""
        order = np.array([LAST if d is None else d for d in self.doc_ids], np.int64)
        runs = list(window_runs(self.bounds, self.data))
        none = [np.zeros(0, np.uint64)]
        return runs, distinct_prefixes(
            np.concatenate(none + [r.anchors for r in runs]),
            np.concatenate(none + [r.hashes.of(r.base + r.starts, r.counts + WINDOW - 1) for r in runs]),
            np.concatenate([np.zeros(0, np.int64)] + [order[r.first_doc + r.docs] for r in runs]))

    def windows(self, runs: list[Runs], states: np.ndarray) -> tuple[np.ndarray, np.ndarray, Prefixes]:
        """All windows of the unsettled runs: document, first byte in the slice, and distinct hashes."""
        order = np.array([LAST if d is None else d for d in self.doc_ids], np.int64)
        docs, places, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
        for r in runs:
            own = np.flatnonzero(states[at:at + len(r.docs)] == UNSETTLED)
            at += len(r.docs)
            counts = r.counts[own]
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = np.repeat(r.base[own] + r.starts[own], counts) + within
            docs.append(np.repeat(r.first_doc + r.docs[own], counts))
            places.append(starts + self.bounds[r.first_doc])
            hashes.append(r.hashes.of(starts, WINDOW))
        docs, places, hashes = map(np.concatenate, (docs, places, hashes))
        return docs, places, distinct_prefixes(hashes, hashes, order[docs])


def _slices(docs: DataFrame, slice_bytes: int) -> DataFrame:
    """Documents gathered into compressed slices, in the order of the input."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
            packed = pa.compress(b"".join(texts), "zstd", asbytes=True)
            values = [number, ids, ends, packed]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _SLICE.types, strict=True)],
                                              schema=_SLICE)

        for batch in batches:
            offsets, data = text_buffers(batch["text"])
            for doc_id, start, end in zip(batch["doc_id"].to_pylist(), offsets[:-1], offsets[1:], strict=True):
                ids.append(doc_id)
                texts.append(data[start:end].tobytes())
                size += int(end - start)
                if size >= slice_bytes:
                    yield row()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield row()

    return saved(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                 .mapInArrow(gather, _SLICE_TYPE), "slices")


def _exchange(slices: DataFrame, prefixes_of: Callable[[dict], Prefixes], parts: int, name: str) -> DataFrame:
    """Compare every slice's prefixes with those of all others: slice and its states, one byte each."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = prefixes_of(row)
                # Ranges of the anchors' high bits; sorted anchors keep each range together.
                cuts = np.searchsorted((found.anchors >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32),
                                       np.arange(parts + 1))
                ranges = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
                columns = [[row["slice"]] * len(ranges), [k for k, _ in ranges],
                           *[[values[s].tobytes() for _, s in ranges]
                             for values in (found.anchors, found.prefixes, found.docs)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PREFIX.types, strict=True)],
                                                 schema=_PREFIX)

    def compare(group: pa.Table) -> pa.Table:
        anchors, prefixes, docs = (np.frombuffer(b"".join(group[name].to_pylist()), kind) for name, kind in
                                   (("anchors", np.uint64), ("prefixes", np.uint64), ("docs", np.int64)))
        states = rank_states(anchors, prefixes, docs)
        ends = np.cumsum([len(x.as_buffer()) // 8 for x in group["docs"]])
        return pa.table({"slice": group["slice"], "part": group["part"],
                         "states": pa.array([x.tobytes() for x in np.split(states, ends[:-1])], pa.binary())})

    states = (slices.mapInArrow(send, _PREFIX_TYPE).groupBy("part")
              .applyInArrow(compare, "slice bigint, part bigint, states binary"))
    return saved(states.groupBy("slice").agg(F.array_sort(F.collect_list(F.struct("part", "states"))).alias(name)), name)


def _joined_states(parts: list[dict] | None) -> np.ndarray:
    return np.frombuffer(b"".join(p["states"] for p in parts or []), np.uint8)


def remove_repeats(docs: DataFrame, slice_bytes: int = SLICE_BYTES, range_prefixes: int = RANGE_PREFIXES) -> DataFrame:
    """Every document without the bytes that repeat a 50-byte string of a smaller doc_id.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs of removed
    bytes), kept_sha256 and kept, the remaining bytes. Null texts are empty. Rows that share
    a doc_id never remove each other's bytes; rows without one come last.
    """
    slices = _slices(docs, slice_bytes)
    size = slices.agg(F.coalesce(F.sum(F.element_at("ends", -1)), F.lit(0))).first()[0]
    # About one run per 13 bytes.
    parts = max(1, size // (13 * range_prefixes))
    first = _exchange(slices, lambda row: Slice.from_row(row).runs()[1], parts, "first")

    def unsettled(row: dict) -> Prefixes:
        part = Slice.from_row(row)
        runs, found = part.runs()
        return part.windows(runs, _joined_states(row["first"])[found.place])[2]

    second = _exchange(slices.join(first, "slice"), unsettled, parts, "second")

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _result(row)

    return slices.join(first, "slice", "left").join(second, "slice", "left").mapInArrow(remaining, _RESULT_TYPE)


def _result(row: dict) -> pa.RecordBatch:
    part = Slice.from_row(row)
    runs, found = part.runs()
    order = np.array([LAST if d is None else d for d in part.doc_ids], np.int64)
    states = _joined_states(row["first"])[found.place]
    owners = np.concatenate([np.zeros(0, np.int64)] + [r.first_doc + r.docs for r in runs])
    states = np.where(order[owners] > found.docs[found.place], REPEATED, states)
    docs, places, windows = part.windows(runs, states)
    again = (_joined_states(row["second"])[windows.place] == REPEATED) | (order[docs] > windows.docs[windows.place])
    marks = np.zeros(len(part.data) + 1, np.int64)
    starts = np.concatenate([np.zeros(0, np.int64)] + [r.base + r.starts + part.bounds[r.first_doc] for r in runs])
    counts = np.concatenate([np.zeros(0, np.int64)] + [r.counts for r in runs])
    whole = states == REPEATED
    np.add.at(marks, starts[whole], 1)
    np.add.at(marks, starts[whole] + counts[whole] + WINDOW - 1, -1)
    np.add.at(marks, places[again], 1)
    np.add.at(marks, places[again] + WINDOW, -1)
    removed = np.cumsum(marks[:-1]) > 0
    rows = []
    for doc_id, a, b in zip(part.doc_ids, part.bounds[:-1], part.bounds[1:], strict=True):
        gone = removed[a:b]
        kept = part.data[a:b][~gone].tobytes()
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        rows.append((doc_id, int(b - a), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _RESULT.types, strict=True)],
                                      schema=_RESULT)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every row of ``documents`` once repeated strings are removed."""
    return remove_repeats(spark.read.parquet(table_path(data_dir, "documents"))).drop("kept")
