"""Ranked search equals scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerlens.llm import lexical_search
from ledgerlens.llm.lexical_search import Queries, benchmark_documents, best_documents, search, term_weights

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, items, k=10):
    """Scores of all documents, term by term."""
    texts = [(i, Counter(TERM.findall((t or "").translate(FOLD)))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in texts)
    n_words = sum(c.total() for _, c in texts)
    holding = Counter(term for _, c in texts for term in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(TERM.findall((text or "").translate(FOLD)))
    rows = []
    for item, terms in queries.items():
        scored = []
        for doc, counts in texts:
            score = 0
            for term in terms & counts.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                length = 10 + 90 * counts.total() * n_docs // n_words
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * length))
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        rows += [(item, rank, None if none else doc, -score)
                 for rank, (score, none, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def pairs_of(spark, folder, table, key):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(key, "text").collect()]


def test_report(spark, sf0001, odd):
    for folder in (sf0001, odd):
        expected = brute_force(pairs_of(spark, folder, "documents", "doc_id"), pairs_of(spark, folder, "benchmark", "item_id"))
        assert rows_of(benchmark_documents(spark, folder)) == expected


def odd_corpus(odd_rows):
    docs = odd_rows + [(100 - i, "Copies of one text, é1 again") for i in range(40)] + [(i, "text " * i) for i in range(200, 230)]
    items = [(1, "one TEXT"), (2, None), (3, ""), (3, "again"), (None, "copies: É1 é1"), (4, odd_rows[0][1]),
             (5, "absent"), (6, "x" * 100_000)]
    return docs, items


def test_odd_rows_copies_and_several_passes(spark, make_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 10)
    docs, items = odd_corpus(odd_rows)
    found = search(make_docs(docs), spark.createDataFrame(items, "item_id bigint, text string"), 5)
    assert rows_of(found) == brute_force(docs, items, 5)


def test_crowded_sketches_lose_nothing(odd_rows, monkeypatch):
    for name, value in (("SKETCH_DOCS", 7), ("SKETCH_BITS", 2), ("LOOKUP_CELLS", 50)):
        monkeypatch.setattr(lexical_search, name, value)
    docs, items = odd_corpus(odd_rows)
    texts = [Counter(TERM.findall((t or "").translate(FOLD))) for _, t in docs]
    n_docs, n_words = sum(bool(c) for c in texts), sum(c.total() for c in texts)
    own = Queries.of([i for i, _ in items], [[t or ""] for _, t in items])
    terms = np.unique(own.terms)
    holding = Counter(h for _, t in docs for h in Queries.of([0], [[t or ""]]).terms.tolist())
    weights = term_weights(own, terms, np.array([holding[h] for h in terms.tolist()]), n_docs)
    table = pa.table({"doc_id": pa.array([i for i, _ in docs], pa.int64()), "text": pa.array([t for _, t in docs], pa.string())})
    found = best_documents(iter(table.to_batches()), own, weights, n_docs, n_words, 5).to_pylist()
    for query, (_, text) in enumerate(items):
        expected = [(d, s) for _, _, d, s in sorted(brute_force(docs, [(0, text)], 5), key=lambda r: r[1])]
        assert [(r["doc_id"], r["score"]) for r in found if r["query"] == query] == expected


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search(make_docs([]), items).count() == 0
    assert search(make_docs([(1, "a")]), items.limit(0)).count() == 0
