"""Approximate nearest neighbours by cosine, with one navigable graph per shard.

Vectors are spread over shards of bounded size by a hash. Each shard's graph is one
row of flat arrays in an index table, and each block of queries is searched in every
shard. The shards' results are ranked by exact cosines in double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.hnsw import Graph, build_graph
from ledgerlens.llm.storage import saved
from ledgerlens.session import table_path

#: Expected vectors of a shard, and queries of a block. Work grows with queries times shards, and
#: within a shard only with the logarithm of its size, so a shard takes what a task can hold.
SHARD_VECTORS = 65_536
BLOCK_QUERIES = 4096
#: Nodes that a search keeps; more find more of the true neighbours.
SEARCH_WIDTH = 192

_INDEX_TYPE = "shard bigint, dims int, vectors binary, nodes binary, sizes array<int>, links binary, ids array<array<bigint>>"
_INDEX = pa.schema([("shard", pa.int64()), ("dims", pa.int32()), ("vectors", pa.binary()), ("nodes", pa.binary()),
                    ("sizes", pa.list_(pa.int32())), ("links", pa.binary()), ("ids", pa.list_(pa.list_(pa.int64())))])
_FOUND_TYPE = "query_id bigint, vec_id bigint, score double"
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding) rows whose vector is finite and not zero; floats become doubles."""
    values = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                            F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return values.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad
                        & F.exists("embedding", lambda x: x != 0)).distinct()


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps huge and tiny vectors finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _scaled(vectors: pa.Array) -> pa.Array:
    """Vectors divided by a power of two, which changes no cosine, so that their largest component is below 1."""
    sizes, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy(zero_copy_only=False)
    if not len(sizes):
        return vectors
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), np.cumsum(sizes) - sizes))
    # In two steps, as the power itself may be out of range.
    half = np.repeat(exponents // 2, sizes)
    values = np.ldexp(np.ldexp(values, -half), half - np.repeat(exponents, sizes))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def build_index(vectors: DataFrame, keep: int) -> DataFrame:
    """One row per shard: its graph, its vectors and, per vector, its smallest ``keep`` ids.

    Vectors that are equal but for a power of two are one node; no search that returns fewer than
    ``keep`` rows needs more of their ids. Vectors of different lengths never share a shard.
    """
    vectors = vectors.withColumn("embedding", F.arrow_udf(_scaled, "array<double>")("embedding"))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (vectors.withColumn("place", F.row_number().over(same)).where(F.col("place") <= keep)
             .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    nodes = saved(nodes.withColumn("dims", F.size("embedding")), "vectors")
    shards = -(-max(nodes.count(), 1) // SHARD_VECTORS)
    shard = F.col("dims").cast("bigint") * shards + F.pmod(F.xxhash64("embedding"), F.lit(shards))

    def graph_row(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("first_id", "ascending")])
        dims = group["dims"][0].as_py()
        vectors = _matrix(group["embedding"].combine_chunks(), dims)
        graph = build_graph(_unit(vectors).astype(np.float32))
        row = [group["shard"][0].as_py(), dims, vectors.tobytes(), graph.order.astype(np.int32).tobytes(),
               [len(x) for x in graph.levels], b"".join(x.astype(np.int32).tobytes() for x in graph.levels),
               group["ids"].to_pylist()]
        return pa.Table.from_arrays([pa.array([v], t) for v, t in zip(row, _INDEX.types, strict=True)], schema=_INDEX)

    return saved(nodes.withColumn("shard", shard).withColumn("first_id", F.col("ids")[0])
                 .groupBy("shard").applyInArrow(graph_row, _INDEX_TYPE), "vector-index")


def _stored_graph(row: dict, vectors: np.ndarray) -> Graph:
    order = np.frombuffer(row["nodes"], np.int32).astype(np.int64)
    flat, levels = np.frombuffer(row["links"], np.int32), []
    widths = [16] * (len(row["sizes"]) - 1) + [32]
    for size, width in zip(row["sizes"], widths, strict=True):
        levels.append(flat[:size * width].reshape(size, width).astype(np.int64))
        flat = flat[size * width:]
    return Graph(_unit(vectors[order]).astype(np.float32), order, levels)


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors found per query row, other ids only: query_id, rank, vec_id, score."""
    blocks = (queries.withColumn("dims", F.size("embedding"))
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(-(-max(queries.count(), 1) // BLOCK_QUERIES))))
              .groupBy("dims", "block")
              .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries")))
    # Every block meets every shard of its vector length. The list of shards is one number per
    # SHARD_VECTORS vectors, small enough to send to every task.
    work = (blocks.join(F.broadcast(index.select("dims", "shard")), "dims").join(index.drop("dims"), "shard")
            .select("dims", "vectors", "nodes", "sizes", "links", "ids", "queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch[n][i].as_py() for n in batch.schema.names if n != "queries"}
                asked = batch["queries"][i].values
                vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dims"])
                wanted = _unit(_matrix(asked.field("embedding"), row["dims"]))
                query_ids = asked.field("vec_id").to_pylist()
                near = _stored_graph(row, vectors).search(wanted.astype(np.float32), SEARCH_WIDTH)
                found = []
                for query_id, query, nodes in zip(query_ids, wanted, near, strict=True):
                    nodes = nodes[nodes >= 0]
                    # Exact scores of all nodes found; only the k best ids of this shard can be in the result.
                    own = [(-score, other) for node, score in zip(nodes, (_unit(vectors[nodes]) * query).sum(axis=1).tolist(), strict=True)
                           for other in row["ids"][node] if other != query_id]
                    found += [(query_id, other, -score) for score, other in heapq.nsmallest(k, own)]
                columns = zip(*found, strict=True) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _FOUND.types, strict=True)],
                                                 schema=_FOUND)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (work.mapInArrow(search, _FOUND_TYPE).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of ``embeddings`` for every row whose id ``every`` divides.

    Null, zero and non-finite vectors take no part, nor do rows without an id. Equal
    cosines rank by the smaller id; rows that repeat an id and its vector count once.
    """
    vectors = saved(usable_vectors(spark.read.parquet(table_path(data_dir, "embeddings"))), "vectors")
    index = build_index(vectors, k + 1)
    return search_index(index, vectors.where(F.col("vec_id") % every == 0), k)
