"""Benchmark passages in documents, found by latent semantic retrieval.

Texts are cut into short passages of TF-IDF weighted words. A randomised decomposition
of all passages gives a small space in which a passage and its paraphrase lie close
together. Windows of each document are compared with the benchmark by cosine in that
space, and each candidate is then checked word by word: the longest common subsequence
must cover most of the item, its last part (the answer) included.

A few changed words can turn a short window's vector away, so places that hold enough of
an item's rarest words are checked too. A match leaves out few of the item's words and
so cannot do without those: none whose words stand close together is missed. Very short
items must be there word for word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import free_name, saved
from ledgerlens.llm.words import PUNCTUATION, WHITESPACE, Words, char_classes, words_of
from ledgerlens.session import limit_batches, table_path

TERM_BITS = 14
DIMENSIONS = 32
PASSAGE_WORDS = 32
#: Every word takes a row of DIMENSIONS numbers, so documents are taken in slices of about so many bytes.
SLICE_BYTES = 1 << 18
#: Documents are read in steps of so many words; windows take 3 or 6 steps.
STEP = 4
SHORT_STEPS, LONG_STEPS = 3, 6
#: Windows are compared with the benchmark in parts of about so many cosines.
COSINES = 1 << 20
#: Least cosine of a candidate in the reduced space.
MIN_COSINE = 0.7
#: Least share of a window's weight (or of the item's, if smaller) in words that the item has.
MIN_SHARED = 0.6
#: Least share of an item's words, and of those of its last quarter, in the common subsequence.
MIN_COVER, MIN_ANSWER = 0.7, 0.5
#: Words stand close together in a stretch of up to so many times the item's length.
STRETCH = 1.5
#: Items of fewer words are everyday phrases and are only looked for in the latent space.
MIN_ITEM_WORDS = 3
#: Parts of items of fewer words turn up by chance, so such an item's rare words only lead to all of it.
MIN_PART_WORDS = 8
#: A place is checked if it has so many of an item's rarest words, as a share of the item's length.
RARE_SHARE = 0.15
#: Benchmark items are looked for in blocks, and one pass over the documents takes so many blocks.
BLOCK_ITEMS, PASS_BLOCKS = 5_000, 4

_CLASSES = char_classes(WHITESPACE + PUNCTUATION)
_SHIFT = np.uint64(64 - TERM_BITS)


def _terms(words: Words) -> np.ndarray:
    return (words.hashes >> _SHIFT).astype(np.int64)


def _passages(words: Words) -> np.ndarray:
    """Number of the passage of every word; passages never cross documents."""
    sizes = np.diff(words.bounds)
    counts = -(-sizes // PASSAGE_WORDS)
    within = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], sizes)
    return np.repeat(np.cumsum(counts) - counts, sizes) + within // PASSAGE_WORDS


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Weight of every term bucket: the logarithm of its inverse share of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << TERM_BITS, np.int64)
        for batch in batches:
            for words in words_of(batch["text"], _CLASSES):
                found += np.bincount(_terms(words), minlength=1 << TERM_BITS)
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int32()), pa.array(found[terms])], names=["term", "words"])

    # At most one row per bucket reaches the driver.
    rows = (docs.select("text").mapInArrow(count, "term int, words bigint").groupBy("term")
            .agg(F.sum("words").alias("words")).toArrow())
    seen = np.zeros(1 << TERM_BITS)
    seen[rows["term"].to_numpy()] = rows["words"].to_numpy()
    # Terms have passages of PASSAGE_WORDS words to appear in.
    return np.log((1 + seen.sum() / PASSAGE_WORDS) / (1 + np.minimum(seen, seen.sum() / PASSAGE_WORDS))) + 0.1


def latent_space(docs: DataFrame, idf: np.ndarray, seed: int = 11) -> np.ndarray:
    """Leading right singular vectors of all passages (terms x dimensions), divided by their singular values.

    All directions then vary alike, so words that every passage has do not make texts similar.
    One pass multiplies the passage matrix and its transpose with a random matrix; the
    small product is decomposed on the driver.
    """
    start = np.random.default_rng(seed).standard_normal((1 << TERM_BITS, DIMENSIONS))
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One dimension at a time: its values of all terms stay in the processor's cache.
        weighted = np.ascontiguousarray((start * idf[:, None]).T)
        product = np.zeros((DIMENSIONS, 1 << TERM_BITS))
        for batch in batches:
            for words in words_of(batch["text"], _CLASSES, size=SLICE_BYTES):
                if not len(words.hashes):
                    continue
                terms, passage = _terms(words), _passages(words)
                firsts = np.flatnonzero(np.diff(passage, prepend=-1))
                size = np.add.reduceat(idf[terms] ** 2, firsts)
                for values, sums in zip(weighted, product, strict=True):
                    image = np.add.reduceat(values[terms], firsts) / size
                    sums += np.bincount(terms, image[passage], 1 << TERM_BITS)
        used = np.flatnonzero(np.abs(product).sum(axis=0))
        columns = [pa.array(used, pa.int32()), *(pa.array(sums[used] * idf[used]) for sums in product)]
        yield pa.RecordBatch.from_arrays(columns, names=["term", *names])

    sums = (docs.select("text").mapInArrow(multiply, "term int, " + ", ".join(f"{n} double" for n in names))
            .groupBy("term").agg(*[F.sum(n).alias(n) for n in names]).toArrow())
    product = np.zeros((1 << TERM_BITS, DIMENSIONS))
    product[sums["term"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], axis=1)
    basis, sizes, _ = np.linalg.svd(product, full_matrices=False)
    # The product holds squared singular values.
    return np.where(sizes > 1e-9 * max(sizes[0], 1e-300), basis / np.sqrt(np.maximum(sizes, 1e-300)), 0.0)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each place of ``a``, whether a longest common subsequence with ``b`` uses it."""
    lengths = np.zeros((len(a) + 1, len(b) + 1), np.int32)
    for i, word in enumerate(a):
        np.maximum(lengths[i, 1:], lengths[i, :-1] + (b == word), out=lengths[i + 1, 1:])
        np.maximum.accumulate(lengths[i + 1], out=lengths[i + 1])
    used, i, j = np.zeros(len(a), bool), len(a), len(b)
    while i and j:
        if lengths[i, j] == lengths[i - 1, j]:
            i -= 1
        elif lengths[i, j] == lengths[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            used[i] = True
    return used


@dataclass
class RareWords:
    """The rarest words of all items, and how many of them a match has at least.

    A match lacks at most n - needed of an item's n words, so of the n - needed + k rarest
    it has k or more.
    """

    words: np.ndarray  # sorted hashes
    maybe: np.ndarray  # by a hash's first bits: whether a word may be among them
    firsts: np.ndarray  # by word: its part of ``owners``
    owners: np.ndarray
    least: np.ndarray  # by item: k
    share: np.ndarray  # by item: needed / n
    stretch: np.ndarray  # by item: words that a match may span

    @classmethod
    def of(cls, items: list[np.ndarray], idf: np.ndarray) -> RareWords:
        least, stretch = np.ones(len(items), np.int64), np.zeros(len(items), np.int64)
        share = np.ones(len(items))
        words, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for number, item in enumerate(items):
            if len(item) < MIN_ITEM_WORDS:
                continue
            part = len(item) >= MIN_PART_WORDS
            needed = math.ceil(MIN_COVER * len(item) - 1e-9) if part else len(item)
            share[number] = needed / len(item)
            least[number] = max(1, int(RARE_SHARE * len(item)))
            stretch[number] = math.ceil(STRETCH * len(item)) if part else len(item)
            by_rarity = np.argsort(-idf[(item >> _SHIFT).astype(np.int64)], kind="stable")
            words.append(np.unique(item[by_rarity[:len(item) - needed + least[number]]]))
            owners.append(np.full(len(words[-1]), number))
        found, owner = np.concatenate(words), np.concatenate(owners)
        order = np.argsort(found, kind="stable")
        unique, firsts = np.unique(found[order], return_index=True)
        maybe = np.zeros(1 << 20, bool)
        maybe[unique >> np.uint64(44)] = True
        return cls(unique, maybe, np.append(firsts, len(found)), owner[order], least, share, stretch)

    def places(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Document, item and range of words of every place that may hold a match."""
        at = np.flatnonzero(self.maybe[words.hashes >> np.uint64(44)])
        if not len(at) or not len(self.words):
            return
        word = np.minimum(np.searchsorted(self.words, words.hashes[at]), len(self.words) - 1)
        real = self.words[word] == words.hashes[at]
        at, word = at[real], word[real]
        uses = self.firsts[word + 1] - self.firsts[word]
        ends = np.cumsum(uses)
        owner = self.owners[np.arange(uses.sum()) + np.repeat(self.firsts[word] - ends + uses, uses)]
        at = np.repeat(at, uses)
        order = np.argsort(owner, kind="stable")
        owner, at = owner[order], at[order]
        last = np.arange(len(at)) + self.least[owner] - 1
        first = np.flatnonzero(last < len(at))
        last = last[first]
        close = (owner[last] == owner[first]) & (at[last] - at[first] < self.stretch[owner[first]])
        first, last = first[close], last[close]
        doc = np.searchsorted(words.bounds, at[first], "right") - 1
        stretch = self.stretch[owner[first]]
        low = np.maximum(at[last] - stretch + 1, words.bounds[doc])
        high = np.minimum(at[first] + stretch, words.bounds[doc + 1])
        inside = at[last] < high
        yield from zip(*(x[inside].tolist() for x in (doc, owner[first], low, high)), strict=True)


@dataclass
class Benchmark:
    """Items as word hashes, and the vectors of their windows in the latent space."""

    ids: list
    items: list[np.ndarray]
    vectors: dict[int, np.ndarray]  # by steps of a window
    owners: dict[int, np.ndarray]
    terms: np.ndarray  # items x terms, a bit for every term that an item has
    item_weights: np.ndarray  # inverse frequencies of all words of each item
    idf: np.ndarray
    space: np.ndarray  # dimensions x terms
    rare: RareWords

    @classmethod
    def of(cls, ids: list, texts: pa.Array, idf: np.ndarray, basis: np.ndarray) -> Benchmark:
        space = np.ascontiguousarray((basis * idf[:, None]).T, np.float32)
        items = [w.hashes[a:b] for w in words_of(texts, _CLASSES) for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)]
        has = np.zeros((len(items), 1 << TERM_BITS >> 3), np.uint8)
        vectors, owners = {SHORT_STEPS: [], LONG_STEPS: []}, {SHORT_STEPS: [], LONG_STEPS: []}
        for number, item in enumerate(items):
            terms = (item >> _SHIFT).astype(np.int64)
            np.bitwise_or.at(has[number], terms >> 3, np.uint8(1) << (terms & 7).astype(np.uint8))
            steps = LONG_STEPS if len(item) >= LONG_STEPS * STEP else SHORT_STEPS
            size = steps * STEP
            last = max(len(item) - size, 0)
            for at in sorted({*range(0, last, size // 3), last}) if len(item) else ():
                vectors[steps].append(space[:, terms[at:at + size]].sum(axis=1))
                owners[steps].append(number)
        shaped = {k: _unit(np.array(v, np.float32).reshape(-1, DIMENSIONS)) for k, v in vectors.items()}
        return cls(ids, items, shaped, {k: np.array(v, np.int64) for k, v in owners.items()},
                   has, np.array([idf[(x >> _SHIFT).astype(np.int64)].sum() for x in items]), idf, space, RareWords.of(items, idf))

    def candidates(self, words: Words) -> Iterator[tuple[int, int]]:
        """Places of windows (in words of the slice) and the items that they may hold."""
        terms = _terms(words)
        padded = np.concatenate([terms, np.zeros(-len(terms) % STEP + LONG_STEPS * STEP, np.int64)])
        steps = np.empty((DIMENSIONS, len(padded) // STEP), np.float32)
        for values, sums in zip(self.space, steps, strict=True):
            found = values[padded]
            found[len(terms):] = 0
            np.add(found[::STEP], found[1::STEP], out=sums)
            for k in range(2, STEP):
                sums += found[k::STEP]
        idf = self.idf[padded]
        idf[len(terms):] = 0
        weight = np.concatenate([[0.0], np.cumsum(idf)])
        for size, vectors in self.vectors.items():
            if not len(vectors):
                continue
            count = steps.shape[1] - LONG_STEPS
            windows = steps[:, :count:size // 3].copy()
            for k in range(1, size):
                windows += steps[:, k:k + count:size // 3]
            windows /= np.maximum(np.sqrt((windows * windows).sum(axis=0)), 1e-12)
            width = max(COSINES // len(vectors), 64)
            for first in range(0, windows.shape[1], width):
                cosines = vectors @ windows[:, first:first + width]
                vector, close = np.divmod(np.flatnonzero(cosines >= MIN_COSINE), cosines.shape[1])
                at, owner = (close + first) * STEP * (size // 3), self.owners[size][vector]
                own = weight[at + size * STEP] - weight[at]
                # What a window may have in words that the item lacks; most exceed it within a few words.
                spare = own - MIN_SHARED * np.minimum(own, self.item_weights[owner]) + 1e-9
                for k in range(size * STEP):
                    term = padded[at + k]
                    spare -= np.where(self.terms[owner, term >> 3] >> (term & 7).astype(np.uint8) & 1, 0, idf[at + k])
                    if k % STEP == STEP - 1:
                        good = spare >= 0
                        at, owner, spare = at[good], owner[good], spare[good]
                yield from zip(at.tolist(), owner.tolist(), strict=True)

    def overlap(self, item: int, span: np.ndarray) -> float:
        """Share of the item's words that a span of words has in order; 0 where it is no match."""
        wanted = self.items[item]
        there = set(span.tolist())
        if sum(word in there for word in wanted.tolist()) < MIN_COVER * len(wanted):
            return 0.0
        used = common_subsequence(wanted, span)
        answer = used[-max(len(used) // 4, 1):]
        return float(used.mean()) if used.mean() >= MIN_COVER and answer.mean() >= MIN_ANSWER else 0.0

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Document number, item number and the share of the item's words found in order."""
        for words in words_of(texts, _CLASSES, size=SLICE_BYTES):
            best: dict[tuple[int, int], float] = {}
            tried = set()
            for at, item in self.candidates(words):
                size = len(self.items[item])
                # A window may lie across documents; each that it touches is searched on its own.
                end = min(at + LONG_STEPS * STEP, len(words.hashes)) - 1
                for doc in {int(np.searchsorted(words.bounds, x, "right")) - 1 for x in (min(at, end), end)}:
                    place = at // max(size, 1)
                    if best.get((doc, item), 0) >= 1 or (doc, item, place) in tried:
                        continue
                    tried.add((doc, item, place))
                    low = max(words.bounds[doc], (place - 1) * size - STEP)
                    high = min(words.bounds[doc + 1], (place + 2) * size + LONG_STEPS * STEP)
                    best[doc, item] = max(best.get((doc, item), 0), self.overlap(item, words.hashes[low:high]))
            for doc, item, low, high in self.rare.places(words):
                if best.get((doc, item), 0) < 1:
                    share = self.overlap(item, words.hashes[low:high])
                    if share >= self.rare.share[item]:
                        best[doc, item] = max(best.get((doc, item), 0), share)
            yield from ((words.first_doc + doc, item, share) for (doc, item), share in best.items() if share)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-12)


def _item_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """The benchmark's items in blocks that each fit in memory."""
    items = benchmark.select("item_id", "text").distinct()
    blocks = -(-items.count() // BLOCK_ITEMS)
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().sort_by("item_id")


def _finder(wanted: Benchmark, kind: pa.DataType) -> Callable[[pa.Array], pa.Array]:
    def find(texts: pa.Array) -> pa.Array:
        found = [[] for _ in range(len(texts))]
        for doc, item, share in wanted.leaks(texts):
            found[doc].append({"item_id": wanted.ids[item], "overlap": share})
        return pa.array(found, kind)

    return find


def leaked_items(docs: DataFrame, benchmark: DataFrame, column: str = "leaks") -> DataFrame:
    """Every row of ``docs`` with its leaked items in a new ``column``, an array of (item_id, overlap).

    A column that already has this name is replaced. Null and empty texts and items leak
    nothing. Items without an id are searched like all others.
    """
    item_type = dict(benchmark.dtypes)["item_id"]
    leaks_type = f"array<struct<item_id: {item_type}, overlap: double>>"
    idf = basis = None
    texts, found = docs, docs.withColumn(column, F.array().cast(leaks_type))
    for number, block in enumerate(_item_blocks(benchmark)):
        if idf is None:
            idf = inverse_frequencies(texts)
            basis = latent_space(texts, idf)
        elif number % PASS_BLOCKS == 0:
            # The items of earlier passes need not stay in memory.
            found = saved(found, "leaks")
        wanted = Benchmark.of(block["item_id"].to_pylist(), block["text"].combine_chunks(), idf, basis)
        kind = pa.list_(pa.struct([("item_id", block.schema.field("item_id").type), ("overlap", pa.float64())]))
        own = F.arrow_udf(_finder(wanted, kind), leaks_type)("text")
        found = found.withColumn(column, F.concat(F.col(f"`{column}`"), own))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged, whatever their names."""
    limit_batches(docs.sparkSession)
    column = free_name(docs, "leaks")
    return leaked_items(docs, benchmark, column).where(F.size(column) == 0).drop(column)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document row and benchmark item found in it: doc_id, item_id and overlap."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = leaked_items(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.overlap")
