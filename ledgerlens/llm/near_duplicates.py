"""Near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles. Under each permutation a signature
keeps the smallest and the greatest value, so one evaluation gives two samples of
the set. Documents that agree in a whole band of values are candidates, and a link
needs the exact similarity of the full sets.

No group is compared pair by pair. Exact copies are one member of a band's bucket, and every
member is compared with the bucket's pivot only. That also gives the shingles in which
it differs from the pivot. If two members are similar enough for a link, then either both are
linked to the pivot or they differ from it in some of the same shingles, and by how much says
in how many. So the members that are still apart are joined on their rarest differences:
copies that each have edits of their own never meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.storage import free_name, having_keys, saved, without_keys
from ledgerlens.llm.words import WHITESPACE, char_classes, mix, ngrams, words_of
from ledgerlens.session import limit_batches, table_path

SHINGLE_WORDS = 5
#: Documents are linked when 100 * shared shingles >= percent * all shingles of both.
REPORT_PERCENT, CORPUS_PERCENT = 85, 80
#: Bands and values per band: 28 of 6 miss a pair of similarity 0.85 about twice in a million times.
BANDS = (28, 6)
#: For links below 85 percent: 34 of 5 miss a pair of similarity 0.8 about as rarely.
WIDE_BANDS = (34, 5)
#: Differences are counted by hash in a table of this many places (as a power of two).
COUNT_BITS = 20
#: Texts are hashed in slices of about so many bytes, and the shingles of so many rows are held in memory together.
SLICE_BYTES, SLICE_ROWS = 1 << 18, 500
#: Stand-ins for null ids start here, above every real id.
NO_ID = 1 << 62

SKETCH_TYPE = "n_shingles bigint, set_id binary, bands array<bigint>"

_CLASSES = char_classes(WHITESPACE)
_FACTORS = (mix(np.arange(1, max(n * k for n, k in (BANDS, WIDE_BANDS)) // 2 + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text of fewer than five words is one shingle, and one without words has none.
    """
    for words in words_of(texts, _CLASSES, size=SLICE_BYTES):
        grams, _ = ngrams(words, SHINGLE_WORDS)
        for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(grams[start:end - SHINGLE_WORDS + 1])
            elif end > start:
                whole = np.uint64(end - start)
                for word in words.hashes[start:end]:
                    whole = mix(np.array([whole ^ word]))[0]
                yield np.array([whole])
            else:
                yield np.zeros(0, np.uint64)


def band_hashes(sets: list[np.ndarray], shape: tuple[int, int] = BANDS) -> np.ndarray:
    """One row of band hashes per non-empty set; ``shape`` gives the bands and the values of each."""
    n_bands, band_values = shape
    permutations = n_bands * band_values // 2
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    items = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    least = np.empty((permutations, len(sets)), np.uint32)
    greatest = np.empty_like(least)
    for i, factor in enumerate(_FACTORS[:permutations]):
        values = items * factor
        least[i] = np.minimum.reduceat(values, starts)
        greatest[i] = np.maximum.reduceat(values, starts)
    # A permutation's two values go to different bands.
    values = np.concatenate([least, np.roll(greatest, 1, axis=0)]).astype(np.uint64)
    bands = np.repeat(np.arange(1, n_bands + 1, dtype=np.uint64)[:, None], len(sets), axis=1)
    for k in range(band_values):
        bands = mix(bands ^ (values[k * n_bands:(k + 1) * n_bands] + np.uint64(k << 32)))
    return bands.T.copy().view(np.int64)


def sketch(texts: pa.Array, shape: tuple[int, int] = BANDS) -> pa.Array:
    """Size, digest and band hashes of each text's shingle set."""
    sizes, digests, bands, waiting = [], [], [np.zeros((0, shape[0]), np.int64)], []
    for items in shingle_sets(texts):
        sizes.append(len(items))
        digests.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
        if len(items):
            waiting.append(items)
        if len(waiting) == 500:
            bands.append(band_hashes(waiting, shape))
            waiting = []
    if waiting:
        bands.append(band_hashes(waiting, shape))
    ends = np.cumsum([0, *(shape[0] * (n > 0) for n in sizes)])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(bands).reshape(-1)))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists],
                                      ["n_shingles", "set_id", "bands"])


def listed_sets(texts: pa.Array) -> pa.Array:
    """Each text's shingle set as a list of 64-bit integers."""
    parts, sets = [], shingle_sets(texts)
    while some := list(islice(sets, SLICE_ROWS)):
        ends = np.cumsum([0, *map(len, some)])
        parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(some).view(np.int64))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the shingle sets of node pairs (a, b): whether they are ``linked``, and their ``differences``.

    ``pivot`` identifies b's set, as a node has several if its id is repeated.
    """
    a, b = (sets.select(F.col("node").alias(x), F.col("items").alias(f"{x}_items"), F.size("items").cast("bigint").alias(f"{x}_n"))
            for x in "ab")
    differences = F.concat(F.array_except("a_items", "b_items"), F.array_except("b_items", "a_items"))
    # Both sets together have shared * 2 + differences elements.
    shared = (F.col("a_n") + F.col("b_n") - F.size("differences")) / 2
    return (pairs.join(a, "a").join(b, "b")
            .select("a", "b", "a_n", "b_n", F.xxhash64("b_items").alias("pivot"), differences.alias("differences"))
            .withColumn("linked", 100 * shared >= percent * (shared + F.size("differences"))))


def _keys(pivots: np.ndarray, differences: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and join keys of the differences of several rows."""
    row = np.repeat(np.arange(len(differences)), np.diff(differences.offsets.to_numpy()))
    return row, mix(differences.flatten().to_numpy().view(np.uint64) ^ mix(pivots.view(np.uint64))[row])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shorter batches, as each row brings hundreds of shingles."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _place(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def difference_counts(members: DataFrame) -> np.ndarray:
    """How many members of a pivot have each difference, by hash in a table of fixed size.

    The counts only decide which differences are rare, so shared places of the table lose no link.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in _slices(batches):
            _, keys = _keys(batch["pivot"].to_numpy(), batch["differences"])
            table += np.bincount(_place(keys), minlength=len(table))
        some = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(table[some])], ["place", "n"])

    table = np.zeros(1 << COUNT_BITS, np.uint32)
    found = members.select("pivot", "differences").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    for batch in found.toArrow().to_batches():
        table[batch["place"].to_numpy()] = np.minimum(batch["n"].to_numpy(), 2**32 - 1)
    return table


def rarest_differences(members: pa.RecordBatch, counts: np.ndarray, percent: int) -> Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]:
    """Differences by which members find each other: (partner apart, row, key, differences left).

    Sets a and b of a link have at most t * (|a| + |b|) unequal shingles, t = (100 - percent) / (100 +
    percent). With A and B for their differences from the pivot, the two must have
    (|A| + |B| - t * (|a| + |b|)) / 2 differences in common. A member that is not linked to the
    pivot p has |A| - t * |a| > t * |p|; ``least`` is the smallest such value among the others.
    """
    size, pivot_size, least = (members[name].to_numpy(zero_copy_only=False) for name in ("a_n", "b_n", "least"))
    apart = members["apart"].to_numpy(zero_copy_only=False)
    share = (100 - percent) / (100 + percent)
    row, keys = _keys(members["pivot"].to_numpy(), members["differences"])
    order = np.lexsort((keys, counts[_place(keys)], row))
    keys, many = keys[order], np.bincount(row, minlength=len(size))
    place = np.arange(len(row)) - (np.cumsum(many) - many)[row]
    own = many - share * size
    for partner_apart, others in ((True, share * pivot_size), (False, least)):
        common = np.maximum(np.ceil((own + others) / 2 - 1e-6), 1)
        # Members linked to the pivot only look for members that are not.
        kept = (place <= (many - common)[row]) & (apart | partner_apart)[row]
        yield partner_apart, row[kept], keys[kept], (many[row] - place)[kept]


def _index(members: DataFrame, counts: np.ndarray, percent: int, searching: bool) -> DataFrame:
    """Members by their rarest differences; those ``searching`` are apart from their pivot."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            apart = batch["apart"].to_numpy(zero_copy_only=False)
            for partner_apart, row, keys, left in rarest_differences(batch, counts, percent):
                # A key also says whether the found member is apart from the pivot.
                kept = apart[row] if searching else np.full(len(row), partner_apart)
                found_apart = np.full(len(row), partner_apart) if searching else apart[row]
                keys = mix(keys + found_apart)[kept].view(np.int64)
                row, left = row[kept], left[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), *(batch[name].take(pa.array(row)) for name in ("a", "root", "a_n")),
                     pa.array(np.diff(batch["differences"].offsets.to_numpy()).astype(np.int64)[row]),
                     pa.array(left)], ["key", "node", "root", "n", "many", "left"])

    return members.mapInArrow(index, "key bigint, node bigint, root bigint, n bigint, many bigint, left bigint")


def _apart_pairs(compared: DataFrame, roots: DataFrame, percent: int) -> DataFrame | None:
    """Pairs of different components that may still be linked, given all comparisons with pivots."""
    share = (100 - percent) / (100 + percent)
    members = (compared.join(roots.select(F.col("node").alias("a"), "root"), "a", "left")
               .join(roots.select(F.col("node").alias("b"), F.col("root").alias("b_root")), "b", "left")
               .withColumn("root", F.coalesce("root", "a"))
               .withColumn("apart", F.col("root") != F.coalesce("b_root", "b")))
    own = F.size("differences") - F.col("a_n") * share
    mixed = (members.groupBy("pivot").agg(F.max("apart").alias("some"), F.min(F.when(~F.col("apart"), own)).alias("least"))
             .where("some").select("pivot", F.coalesce("least", F.lit(float("inf"))).alias("least")))
    members = saved(members.join(mixed, "pivot").select("pivot", "a", "root", "a_n", "b_n", "apart", "least", "differences"), "members")
    if members.isEmpty():
        return None
    counts = difference_counts(members)
    left, right = (_index(members, counts, percent, searching).select("key", *(F.col(c).alias(f"{x}_{c}") for c in ("node", "root", "n", "many", "left")))
                   for x, searching in (("a", True), ("b", False)))
    # From the first difference two members share on, both have at least as many left as they must share.
    enough = 2 * F.least("a_left", "b_left") + 1e-6 >= F.col("a_many") + F.col("b_many") - share * (F.col("a_n") + F.col("b_n"))
    return (left.join(right, "key").where("a_root != b_root").where(enough)
            .where(F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent)
            .select(F.greatest("a_node", "b_node").alias("a"), F.least("a_node", "b_node").alias("b")).distinct())


def _doc_key() -> Column:
    """The document's id; for a null one a stand-in from the text."""
    stand_in = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(NO_ID - 1) + NO_ID
    return F.coalesce(F.col("doc_id").cast("bigint"), stand_in)


def duplicate_groups(docs: DataFrame, percent: int) -> DataFrame:
    """Every row's doc_id with the number of its shingles and the group it belongs to.

    Documents are linked from a similarity of ``percent`` in a hundred on.

    Returns doc_key (doc_id, or a stand-in from the text where it is null), n_shingles and
    root, the smallest doc_key that links reach. Rows that share a doc_id are one document
    with the links of all their texts. Texts without words are linked with nothing.
    """
    shape = BANDS if percent >= 85 else WIDE_BANDS

    def sketched(texts: pa.Array) -> pa.Array:
        return sketch(texts, shape)

    keyed = docs.select(_doc_key().alias("doc_key"), "text")
    sketches = saved(keyed.select("doc_key", F.arrow_udf(sketched, SKETCH_TYPE)("text").alias("s")).select("doc_key", "s.*"), "sketches")

    # Exact copies are one node, named by the smallest of their documents.
    some = sketches.where("n_shingles > 0")
    classes = saved(some.groupBy("set_id").agg(F.min("doc_key").alias("node"), F.max("doc_key").alias("last"), F.first("bands").alias("bands")), "classes")
    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last").drop("last")
    pairs = saved(buckets.join(shared, "bucket").where("node != b").select(F.col("node").alias("a"), "b").distinct(), "pairs")

    needed = saved(pairs.select(F.col("a").alias("doc_key")).union(pairs.select("b")).distinct(), "nodes")
    sets = saved(having_keys(keyed, needed, "doc_key")
                 .select(F.col("doc_key").alias("node"), F.arrow_udf(listed_sets, "array<bigint>")("text").alias("items"))
                 .distinct(), "shingles").where(F.size("items") > 0)
    compared = saved(_compared(pairs, sets, percent), "compared")

    # Rows that share an id are one document, which links the sets of all its texts.
    several = (some.groupBy("doc_key").agg(F.min(F.xxhash64("set_id")).alias("lo"), F.max(F.xxhash64("set_id")).alias("hi"))
               .where("lo != hi").select("doc_key"))
    same_id = some.join(several, "doc_key").join(classes, "set_id").select(F.col("doc_key").alias("a"), F.col("node").alias("b"))
    roots = components(compared.where("linked").select("a", "b").union(same_id))
    apart = _apart_pairs(compared, roots, percent)
    if apart is not None:
        links = saved(_compared(saved(apart, "pairs"), sets, percent).where("linked").select("a", "b"), "links")
        if not links.isEmpty():
            # The components found so far are the nodes of a second, much smaller graph.
            ends = [roots.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab"]
            merged = components(links.join(ends[0], "a", "left").join(ends[1], "b", "left")
                                .select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b")))
            merged = merged.select(F.col("node").alias("old"), F.col("root").alias("new"))
            roots = (roots.join(merged, roots["root"] == merged["old"], "full")
                     .select(F.coalesce("node", "old").alias("node"), F.coalesce("new", "root").alias("root")))

    named = (classes.join(roots, "node", "left").select("set_id", F.coalesce("root", "node").alias("root"), "node", "last")
             .where("root < last").select("set_id", "root"))
    return (sketches.join(named, "set_id", "left").select(
        "doc_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "doc_key")).otherwise(F.col("doc_key")).alias("root")))


def _real_id(key: str) -> Column:
    return F.when(F.col(key) < NO_ID, F.col(key))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with its columns unchanged.

    Of rows that repeat the kept doc_id or, without an id, the kept text, one stays.
    Documents without words all stay. Further columns may have any names.
    """
    limit_batches(docs.sparkSession)
    key = free_name(docs, "doc_key")
    groups = duplicate_groups(docs, CORPUS_PERCENT).where("n_shingles > 0").withColumnRenamed("doc_key", key)
    groups = saved(groups, "groups")
    dropped = groups.where(F.col(key) != F.col("root")).select(key).distinct()
    repeated = groups.where(F.col(key) == F.col("root")).groupBy(key).count().where("count > 1").select(key)
    keyed = docs.withColumn(key, _doc_key())
    gone = saved(dropped.union(repeated), "dropped")
    single = without_keys(keyed, gone, key)
    if not repeated.isEmpty():
        single = single.unionByName(keyed.join(repeated, key).dropDuplicates([key]))
    return single.select(*(F.col(f"`{c}`") for c in docs.columns))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every row of ``documents``: its shingles, its group's smallest doc_id, and whether it stays."""
    groups = duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")), REPORT_PERCENT)
    return groups.select(_real_id("doc_key").alias("doc_id"), "n_shingles", _real_id("root").alias("component_id"),
                         (F.col("doc_key") == F.col("root")).alias("kept"))
