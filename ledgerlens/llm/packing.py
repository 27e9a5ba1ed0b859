"""Packing documents into token sequences of bounded length.

Sum-of-squares packing: a piece goes to the fill level that leaves the smallest sum
of squared counts of partly filled sequences, which keeps many different gaps open.
An array counts the open sequences of each level. What is still open at the end of a
task is cut to fill the gaps, so padding does not grow with the number of documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import default_tokenizer, encoder
from ledgerlens.session import limit_batches, table_path

SEQUENCE_TOKENS = 2048
#: Open sequences are closed by cutting when a task holds so many.
MAX_OPEN = 4096
#: Open sequences share a worker's memory with the encoder, which so keeps fewer chunks than it could.
MAX_CHUNKS = 300_000
#: Pieces per batch of results.
BATCH_PIECES = 2000

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
                "sequence_id bigint, offset bigint")
_ARROW_PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                          ("token_ids", pa.binary()), ("doc_tokens", pa.int64()),
                          ("sequence_id", pa.int64()), ("offset", pa.int64())])


@dataclass
class Piece:
    """Consecutive token ids of one document."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """Its first ``n`` ids and the rest."""
        return (Piece(self.doc_id, self.start, self.ids[:n], self.doc_tokens),
                Piece(self.doc_id, self.start + n, self.ids[n:], self.doc_tokens))


@dataclass
class Packer:
    """Online packing of one task's documents; finished sequences are lists of pieces."""

    size: int = SEQUENCE_TOKENS
    counts: np.ndarray = field(init=False)
    open: dict[int, list[list[Piece]]] = field(default_factory=lambda: defaultdict(list))

    def __post_init__(self) -> None:
        # counts[0] stays 0: a new sequence can always be opened.
        self.counts = np.zeros(self.size + 1, np.int64)

    def best_level(self, n: int) -> int:
        """The level to add ``n`` ids to, 0 for a new sequence; the fullest of equals."""
        before = self.counts[:self.size - n + 1]
        after = self.counts[n:]
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1
        change[-1] = 1 - 2 * before[-1] if n < self.size else 0
        usable = before > 0
        usable[0] = True
        levels = np.flatnonzero(usable)
        costs = change[levels]
        return int(levels[len(costs) - 1 - np.argmin(costs[::-1])])

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place one document; yields the sequences that it fills."""
        rest = Piece(doc_id, 0, ids, len(ids))
        while len(rest.ids) >= self.size:
            full, rest = rest.cut(self.size)
            yield [full]
        n = len(rest.ids)
        if not n:
            return
        level = self.best_level(n)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
        pieces.append(rest)
        if level + n == self.size:
            yield pieces
            return
        self.open[level + n].append(pieces)
        self.counts[level + n] += 1
        if self.counts.sum() >= MAX_OPEN:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """End all open sequences: the emptiest are cut to fill the others.

        The last one is cut into lengths that are powers of two, which need no padding.
        """
        waiting = [pieces for level in sorted(self.open) for pieces in self.open[level]]
        self.open.clear()
        self.counts[:] = 0
        loose: list[Piece] = []
        while waiting:
            pieces = waiting.pop()
            room = self.size - sum(len(p.ids) for p in pieces)
            while room and (loose or waiting):
                if not loose:
                    loose = waiting.pop(0)
                piece = loose.pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    loose.append(rest)
                pieces.append(piece)
                room -= len(piece.ids)
            if not room:
                yield pieces
                continue
            loose = pieces
        while loose:
            left = sum(len(p.ids) for p in loose)
            room, pieces = min(self.size, 1 << (left.bit_length() - 1)), []
            while room:
                piece = loose.pop(0)
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    loose.insert(0, rest)
                pieces.append(piece)
                room -= len(piece.ids)
            yield pieces


def _batch(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in sequences:
        offset = 0
        for p in pieces:
            rows.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence_id, offset))
            offset += len(p.ids)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _ARROW_PIECE.types,
                                                                      strict=True)], schema=_ARROW_PIECE)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode every text, end it with ``end_id`` and pack all ids into sequences.

    Returns one row per piece of a document, with its place in a sequence. Every row of
    ``docs`` is packed, repeated or null ids included; a null text is empty. Each task
    packs its own documents, so nothing is shuffled.
    """
    limit_batches(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, packer = encoder(tokenizer, MAX_CHUNKS).encode_all, Packer(size)
        first_id = TaskContext.get().partitionId() << 40

        def finished() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode_all(batch["text"]), strict=True):
                    yield from packer.add(doc_id, np.frombuffer(ids + end, "<u4"))
            yield from packer.close()

        waiting, pieces = [], 0
        for number, sequence in enumerate(finished()):
            waiting.append((first_id + number, sequence))
            pieces += len(sequence)
            if pieces >= BATCH_PIECES:
                yield _batch(waiting)
                waiting, pieces = [], 0
        if waiting:
            yield _batch(waiting)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every row of ``documents`` lies in the packed sequences."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(docs, tokenizer or default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
