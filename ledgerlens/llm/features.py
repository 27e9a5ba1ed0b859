"""Hashed word n-gram features and bounded labelled samples for text classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import PUNCTUATION, WHITESPACE, char_classes, mix, ngrams, words_of

_CLASSES = char_classes(WHITESPACE, PUNCTUATION)
#: Texts of a training sample have at most so many bytes together.
MAX_SAMPLE_BYTES = 64 << 20
_REPEAT = np.uint64(0xA5A5A5A5A5A5A5A5)


@dataclass
class Features:
    """Sparse rows: buckets and values of consecutive documents."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Sparse dot product of every row with ``weights``."""
        sums = np.concatenate([[0.0], np.cumsum(weights[self.buckets] * self.values, dtype=np.float64)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for a, b in zip(self.bounds[:-1], self.bounds[1:], strict=True):
            yield self.buckets[a:b], self.values[a:b]


def hashed_features(texts: pa.Array, bits: int, order: int, unit_length: bool,
                    stems: tuple[int, ...] = ()) -> Iterator[Features]:
    """Word 1..order-gram features of a text column in ``2**bits`` buckets.

    Runs of punctuation are words of their own. A word equal to the one before it
    makes one shared repeat feature instead of a bigram, so loops of any word look
    alike. The first ``stems`` bytes of a word are features too, so inflected forms share
    weight. A value is 1, or for ``unit_length`` 1 + log(count) divided by the row's length.
    An empty or null text has no features.
    """
    top = np.uint64(64 - bits)
    for words in words_of(texts, _CLASSES, stems):
        doc = words.doc_of_word().astype(np.uint64) << np.uint64(bits)
        keys = [doc | (words.hashes >> top)]
        keys += [doc | (mix(stem + np.uint64(k)) >> top) for k, stem in zip(stems, words.stems, strict=True)]
        for n in range(2, order + 1):
            grams, inside = ngrams(words, n)
            if n == 2:
                grams = np.where(words.hashes[1:] == words.hashes[:-1], mix(np.array([_REPEAT]))[0], grams)
            keys.append((doc[:len(grams)] | (grams >> top))[inside])
        found, counts = np.unique(np.concatenate(keys), return_counts=True)
        bounds = np.searchsorted(found, np.arange(len(words) + 1, dtype=np.uint64) << np.uint64(bits))
        values = np.ones(len(found))
        if unit_length:
            values = 1 + np.log(counts)
            squares = np.concatenate([[0.0], np.cumsum(values * values)])
            norms = np.sqrt(squares[bounds[1:]] - squares[bounds[:-1]])
            values = values / np.repeat(norms, np.diff(bounds))
        yield Features(bounds, (found & np.uint64((1 << bits) - 1)).astype(np.int32), values.astype(np.float32))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_docs: int) -> pa.Table:
    """Text and label (``__label``) of at most ``max_docs`` labelled documents, sorted by doc_id.

    Documents are taken in order of a hash of their id. One with several labels takes the
    smallest; null ids and labels are left out. See :func:`sample_texts` for the limit in bytes.
    """
    return sample_texts(docs, labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
                        .groupBy("doc_id").agg(F.min(label).cast("int").alias("__label")), max_docs)


def sample_texts(docs: DataFrame, ids: DataFrame, max_docs: int, max_bytes: int = MAX_SAMPLE_BYTES) -> pa.Table:
    """Texts of at most ``max_docs`` documents of ``ids`` and ``max_bytes`` in all, sorted by doc_id.

    ``ids`` has doc_id and a column ``__label``. A text that no longer fits is passed over. Of rows
    that repeat an id, the smallest text counts. The chosen ids are few enough to broadcast, so
    no text is shuffled to find them, and texts beyond the limit never reach the driver.
    """
    chosen = ids.withColumn("__order", F.xxhash64("doc_id")).orderBy("__order", "doc_id").limit(max_docs)
    sizes = (docs.select("doc_id", F.octet_length("text").alias("size")).join(F.broadcast(chosen), "doc_id")
             .groupBy("doc_id", "__label", "__order").agg(F.max("size").alias("size")).collect())
    picked, free = [], max_bytes
    for row in sorted(sizes, key=lambda r: (r["__order"], r["doc_id"])):
        if (row["size"] or 0) <= free:
            free -= row["size"] or 0
            picked.append((row["doc_id"], row["__label"]))
    few = docs.sparkSession.createDataFrame(picked, "doc_id bigint, __label int")
    return (docs.select("doc_id", "text").join(F.broadcast(few), "doc_id")
            .groupBy("doc_id", "__label").agg(F.min("text").alias("text")).toArrow().sort_by("doc_id"))
