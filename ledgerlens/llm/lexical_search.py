"""Ranked search of all documents for a set of query texts, by hashed max-sketches.

A term's impact on a document grows with its share of the text, and a document scores the
weighted impacts of the query's terms. Every document's impacts are folded into a short
array, each place keeping the greatest impact of the terms hashed to it. Looking up a
query's terms there bounds the score from above, so only documents whose bound reaches the
scores already found are scored exactly, those with the greatest bounds first.

Each task returns its own best documents of every query, and the best of those are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import saved
from ledgerlens.llm.words import Words, char_classes, mix, words_of
from ledgerlens.session import table_path

#: Places of a sketch, as a power of two, and documents sketched at a time.
SKETCH_BITS = 12
SKETCH_DOCS = 1024
#: One pass over the documents searches for queries of about so many terms.
PASS_TERMS = 1 << 17
#: Bounds are looked up for so many terms times documents at a time.
LOOKUP_CELLS = 1 << 22
#: Parts of each query's results that are narrowed down before they meet.
PARTS = 64

#: Terms are runs of ASCII letters and digits and of all other characters.
_CLASSES = char_classes(bytes(b for b in range(128) if not chr(b).isalnum()))
_DOC_STEP = np.uint64(0xD1342543DE82EF95)
_NO_ID = np.iinfo(np.int64).max
_FOUND = "query int, doc_id bigint, score bigint"


@dataclass
class Queries:
    """The distinct terms of consecutive queries."""

    ids: list[int | None]
    bounds: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, ids: list[int | None], texts: list[list[str]]) -> Queries:
        terms = [np.unique(np.concatenate([w.hashes for w in words_of(pa.array(t, pa.string()), _CLASSES)])) for t in texts]
        return cls(ids, np.cumsum([0, *map(len, terms)]), np.concatenate(terms))


def query_blocks(items: DataFrame) -> Iterator[Queries]:
    """Queries in blocks of bounded size; rows that share an item_id are one query."""
    ids, texts, size = [], [], 0
    rows = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).orderBy("item_id")
    for item_id, text in rows.toLocalIterator():
        if ids and ids[-1] == item_id:
            texts[-1].append(text)
        else:
            if size >= PASS_TERMS:
                yield Queries.of(ids, texts)
                ids, texts, size = [], [], 0
            ids.append(item_id)
            texts.append([text])
        size += len(text) // 4
    if ids:
        yield Queries.of(ids, texts)


def _count_terms(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each of ``terms``."""
    n_terms = len(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, totals = np.zeros(n_terms + 2, np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for words in words_of(batch["text"], _CLASSES):
                totals += np.count_nonzero(np.diff(words.bounds)), len(words.hashes)
                places = np.searchsorted(terms, words.hashes)
                places[places == n_terms] = 0
                known = terms[places] == words.hashes
                pairs = np.unique(words.doc_of_word()[known] * n_terms + places[known])
                holding[:n_terms] += np.bincount(pairs % n_terms, minlength=n_terms)
        holding[n_terms:] = totals
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(holding[some])], ["term", "n"])

    counts = np.zeros(n_terms + 2, np.int64)
    for term, n in docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def _parts(words: Words) -> Iterator[tuple[int, int]]:
    """Ranges of documents to sketch together."""
    for start in range(0, len(words), SKETCH_DOCS):
        yield start, min(start + SKETCH_DOCS, len(words))


def _keys(docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
    return mix(terms + docs.astype(np.uint64) * _DOC_STEP)


class Sketched:
    """Max-sketches of some documents, with all their terms for exact scores."""

    def __init__(self, words: Words, start: int, end: int, n_docs: int, n_words: int):
        hashes = words.hashes[words.bounds[start]:words.bounds[end]]
        sizes = np.diff(words.bounds[start:end + 1])
        docs = np.repeat(np.arange(end - start), sizes)
        self.lengths = 10 + 90 * sizes * n_docs // n_words
        self.keys, first, counts = np.unique(_keys(docs, hashes), return_index=True, return_counts=True)
        docs, places = docs[first], (hashes[first] >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
        self.impacts = 10**9 * counts // (1000 * counts + 8 * self.lengths[docs])
        self.maxima = np.zeros((1 << SKETCH_BITS, end - start), np.int64)
        np.maximum.at(self.maxima, (places, docs), self.impacts)

    def bounds(self, terms: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Upper bounds of the scores, one row per query; ``starts`` are the queries' first terms."""
        rows = self.maxima[(terms >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
        return np.add.reduceat(rows * weights[:, None], starts, axis=0)

    def scores(self, queries: np.ndarray, docs: np.ndarray, own: Queries, weights: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of a query and a document."""
        sizes = np.diff(own.bounds)[queries]
        ends = np.cumsum(sizes)
        terms = np.arange(ends[-1]) + np.repeat(own.bounds[queries] - ends + sizes, sizes)
        wanted = _keys(np.repeat(docs, sizes), own.terms[terms])
        places = np.searchsorted(self.keys, wanted)
        places[places == len(self.keys)] = 0
        parts = np.where(self.keys[places] == wanted, self.impacts[places], 0) * weights[terms]
        return np.add.reduceat(parts, ends - sizes)


class Best:
    """The best documents of every query so far; equal scores go to the smaller id."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.queries, self.docs, self.scores = (np.zeros(0, np.int64) for _ in range(3))
        #: The score that a document must reach.
        self.least = np.ones(n_queries, np.int64)

    def add(self, queries: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        some = scores >= self.least[queries]
        queries, docs, scores = (np.concatenate([old, new[some]]) for old, new in
                                 ((self.queries, queries), (self.docs, docs), (self.scores, scores)))
        order = np.lexsort((docs, -scores, queries))
        queries, docs, scores = queries[order], docs[order], scores[order]
        rank = _rank_in_run(queries)
        last = rank == self.k - 1
        self.least[queries[last]] = scores[last]
        self.queries, self.docs, self.scores = (x[rank < self.k] for x in (queries, docs, scores))


def _rank_in_run(values: np.ndarray) -> np.ndarray:
    """Place of each element within its run of equal neighbours."""
    first = np.flatnonzero(np.diff(values, prepend=-1))
    return np.arange(len(values)) - np.repeat(first, np.diff(first, append=len(values)))


def _search_part(part: Sketched, ids: np.ndarray, own: Queries, weights: np.ndarray, best: Best) -> None:
    """Update ``best`` with the documents of one sketched part."""
    step = max(1, LOOKUP_CELLS // max(1, len(ids)))
    filled = np.flatnonzero(np.diff(own.bounds))
    while len(filled):
        upto = max(1, int(np.searchsorted(own.bounds[filled + 1], own.bounds[filled[0]] + step, "right")))
        block, filled = filled[:upto], filled[upto:]
        start, end = own.bounds[block[0]], own.bounds[block[-1] + 1]
        bounds = part.bounds(own.terms[start:end], weights[start:end], own.bounds[block] - start)
        rows, docs = np.nonzero(bounds >= best.least[block][:, None])
        bound, queries = bounds[rows, docs], block[rows]
        order = np.lexsort((-bound, queries))
        queries, docs, bound = queries[order], docs[order], bound[order]
        turn = best.k
        while len(queries):
            now = _rank_in_run(queries) < turn
            best.add(queries[now], ids[docs[now]], part.scores(queries[now], docs[now], own, weights))
            rest = ~now & (bound >= best.least[queries])
            queries, docs, bound = queries[rest], docs[rest], bound[rest]
            turn *= 4


def best_documents(batches: Iterator[pa.RecordBatch], own: Queries, weights: np.ndarray,
                   n_docs: int, n_words: int, k: int) -> pa.RecordBatch:
    """The ``k`` best of the given documents for every query; ``weights`` belong to ``own.terms``."""
    best = Best(len(own.ids), k)
    for batch in batches:
        ids = batch["doc_id"].fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        for words in words_of(batch["text"], _CLASSES):
            for start, end in _parts(words):
                if words.bounds[start] < words.bounds[end]:
                    part = Sketched(words, start, end, n_docs, n_words)
                    _search_part(part, ids[words.first_doc + start:words.first_doc + end], own, weights, best)
    return pa.RecordBatch.from_arrays(
        [pa.array(best.queries, pa.int32()), pa.array(best.docs, mask=best.docs == _NO_ID), pa.array(best.scores)],
        ["query", "doc_id", "score"])


def term_weights(own: Queries, terms: np.ndarray, holding: np.ndarray, n_docs: int) -> np.ndarray:
    """Weight of every query term; ``holding`` counts the documents that hold each of ``terms``."""
    rarity = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()]
    return np.array(rarity, np.int64)[np.searchsorted(terms, own.terms)]


def _search_block(docs: DataFrame, own: Queries, k: int) -> DataFrame | None:
    """Best documents of every task for a block of queries."""
    if not len(own.terms):
        return None
    terms = np.unique(own.terms)
    n_docs, n_words, holding = _count_terms(docs, terms)
    if not n_words:
        return None
    weights = term_weights(own, terms, holding, n_docs)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield best_documents(batches, own, weights, n_docs, n_words, k)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(found, _FOUND)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item, best first.

    Returns item_id, rank (from 1), doc_id and score; equal scores are in order of doc_id,
    null ids last. Items that share an id are one query with the terms of all of them. Every
    row of ``docs`` is a document, also when it repeats an id; null texts have no terms.
    """
    spark = docs.sparkSession
    result = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    best_first = [F.desc("score"), F.col("doc_id").asc_nulls_last()]
    for own in query_blocks(items):
        found = _search_block(docs, own, k)
        if found is None:
            continue
        ids = spark.createDataFrame(list(enumerate(own.ids)), "query int, item_id bigint")
        in_part = Window.partitionBy("query", "part").orderBy(*best_first)
        ranked = (found.withColumn("part", F.spark_partition_id() % PARTS)
                  .withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= k)
                  .withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*best_first)))
                  .where(F.col("rank") <= k))
        # A block is done before the next one is read.
        result = result.union(saved(ranked.join(ids, "query").select("item_id", "rank", "doc_id", "score"), "ranked"))
    return result


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    docs, items = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return search(docs, items)
