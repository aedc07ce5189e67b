"""Approximate nearest neighbour search by cosine similarity, merging results from one HNSW graph per shard.

Input rows have an integer `vec_id` and an `embedding`. Rows are ignored if the id is null, or if the
vector is null, all zeros or has a null or non-finite component. Duplicate ids are deduplicated by keeping
the lexicographically smallest vector. Only vectors of the same dimension are compared.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fallow.llm.hnsw import NO_NODE, WAVE, Graph
from fallow.operators.skew import first_per_group
from fallow.storage.scratch import materialize, materialize_and_count
from fallow.storage.shipping import ship_library

# Identical vectors share a node. The ids of node i are `vec_ids[id_bounds[i]:id_bounds[i + 1]]`.
_INDEX_COLUMNS = """
    shard int, dimensions int, degree int, layer_sizes array<int>, neighbours array<int>,
    vectors {vector_type}, id_bounds array<int>, vec_ids array<long>"""

_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a graph, a batch of queries and a beam width, and returns candidate nodes for exact rescoring.
SearchFunction = Callable[[Graph, np.ndarray, int], np.ndarray]


def build_index(
    vectors: DataFrame, shard_size: int = 8192, degree: int = 16, beam: int = 64
) -> DataFrame:
    """Build a sharded HNSW index, with one row of flat arrays per shard. It can be persisted and reused.

    Args:
        vectors: The vectors to index.
        shard_size: Approximate number of vectors per task. Shards are hash-partitioned by id, so clusters of
            similar vectors cause no skew. Every query searches every shard, so larger shards reduce search cost.
        degree: Number of edges added for a new node in each layer.
        beam: Number of candidates kept while searching for a new node's neighbours.
    """
    ship_library(vectors.sparkSession)
    sharded = _filter_valid_vectors(vectors).withColumn(
        "shard", _hash_partition_id(ceil(vectors.count() / shard_size))
    )
    schema = StructType.fromDDL(
        _INDEX_COLUMNS.format(vector_type=dict(sharded.dtypes)["embedding"])
    )
    arrow_schema = to_arrow_schema(schema)
    return materialize(
        sharded.groupBy("shard", "dimensions").applyInArrow(
            lambda table: pa.Table.from_pylist(
                [_index_shard(table, degree, beam)], arrow_schema
            ),
            schema,
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 192,
    block_size: int = 16_384,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query, excluding the query's own id.

    Args:
        index: The result of `build_index`. An empty index gives an empty result.
        queries: Any number of query vectors.
        k: Number of neighbours to return per query.
        beam: Number of candidates kept while searching each shard. A wider beam gives better recall.
        block_size: Approximate number of queries that one task runs against one shard.

    Returns:
        `query_id`, `rank` (1-based, with ties broken by the smaller id), `vec_id` and `score` (the cosine
        similarity of the original vectors, in double precision).
    """
    return _search_top_k(index, queries, Graph.search, k, beam, block_size)


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 192,
    block_size: int = 16_384,
) -> float | None:
    """Return the recall@k of `search`, or None if the queries have no neighbours.

    Ground truth comes from a brute-force scan of every shard for each query, so pass a sample of queries.
    A result that ties with the last true neighbour counts as a hit.
    """
    ground_truth = _search_top_k(index, queries, Graph.scan, k, beam, block_size)
    thresholds = materialize(
        ground_truth.groupBy("query_id").agg(
            F.min("score").alias("bar"), count("*").alias("wanted")
        )
    )
    if not (num_expected := thresholds.agg(F.sum("wanted")).first()[0]):
        return None
    results = search(index, queries, k, beam, block_size).join(thresholds, "query_id")
    return results.where(col("score") >= col("bar")).count() / num_expected


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    search_fn: SearchFunction,
    k: int,
    beam: int,
    block_size: int,
) -> DataFrame:
    ship_library(index.sparkSession)
    valid_queries, num_queries = materialize_and_count(_filter_valid_vectors(queries))
    num_blocks = max(1, ceil(num_queries / block_size))
    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    group_keys = ("shard", "block", "dimensions")
    grouped_index = index.withColumn(
        "block", _explode_partition_ids(num_blocks)
    ).groupBy(*group_keys)
    grouped_queries = (
        valid_queries.withColumn("block", _hash_partition_id(num_blocks))
        .withColumn("shard", _explode_partition_ids(num_shards))
        .groupBy(*group_keys)
    )
    shard_results = grouped_index.cogroup(grouped_queries).applyInArrow(
        lambda shard, query_block: _search_shard(
            shard, query_block, search_fn, k, max(beam, k + 1)
        ),
        "query_id long, vec_id long, score double",
    )
    top_k = first_per_group(
        shard_results, "query_id", [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by id. Single precision is preserved to halve shuffle and storage size."""
    vector_type = (
        "array<float>"
        if dict(vectors.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(vector_type)
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        typed.where(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(max(1, num_partitions))).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), _flatten_column(table, "embedding").reshape(
        len(table), -1
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, so squaring cannot overflow. Cosine similarity is unchanged."""
    return np.ldexp(
        vectors.astype(float), -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )


def _l2_normalize(scaled_vectors: np.ndarray) -> np.ndarray:
    return (
        scaled_vectors / np.linalg.norm(scaled_vectors, axis=1, keepdims=True)
    ).astype(np.float32)


def _index_shard(table: pa.Table, degree: int, beam: int) -> dict:
    ids, vectors = _extract_ids_and_vectors(table)
    unique_vectors, inverse_indices = np.unique(vectors, axis=0, return_inverse=True)
    permutation = np.random.default_rng(len(unique_vectors)).permutation(
        len(unique_vectors)
    )
    unique_vectors = unique_vectors[permutation]
    row_to_node = np.argsort(permutation)[inverse_indices]
    graph = Graph.build(_l2_normalize(_rescale_vectors(unique_vectors)), degree, beam)
    return {
        "shard": table["shard"][0].as_py(),
        "dimensions": unique_vectors.shape[1],
        "degree": degree,
        "layer_sizes": graph.layer_sizes.astype(np.int32),
        "neighbours": graph.neighbours,
        "vectors": unique_vectors.ravel(),
        "id_bounds": np.append(0, np.cumsum(np.bincount(row_to_node))).astype(np.int32),
        "vec_ids": ids[np.argsort(row_to_node, kind="stable")],
    }


def _search_shard(
    shard: pa.Table, query_block: pa.Table, search_fn: SearchFunction, k: int, beam: int
) -> pa.Table:
    if not len(shard) or not len(query_block):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    query_ids, queries = _extract_ids_and_vectors(query_block)
    queries, vectors = _rescale_vectors(queries), _rescale_vectors(
        _flatten_column(shard, "vectors").reshape(-1, queries.shape[1])
    )
    norms = np.linalg.norm(vectors, axis=1)
    id_bounds = _flatten_column(shard, "id_bounds")
    ids = _flatten_column(shard, "vec_ids")
    graph = Graph(
        _l2_normalize(vectors),
        shard["degree"][0].as_py(),
        _flatten_column(shard, "layer_sizes"),
        _flatten_column(shard, "neighbours"),
    )
    candidates = (
        row
        for start in range(0, len(queries), WAVE)
        for row in search_fn(graph, _l2_normalize(queries[start:][:WAVE]), beam)
    )

    results = []
    for query_id, query, nodes in zip(query_ids, queries, candidates, strict=True):
        nodes = nodes[nodes != NO_NODE]
        scores = (vectors[nodes] * query).sum(axis=1) / (
            norms[nodes] * np.linalg.norm(query)
        )
        nearest = sorted(
            (-scores[idx], vec_id)
            for idx in np.lexsort((ids[id_bounds[nodes]], -scores))[: k + 1]
            for vec_id in ids[id_bounds[nodes[idx]] : id_bounds[nodes[idx] + 1]][
                : k + 1
            ]
            if vec_id != query_id
        )
        results += [
            {"query_id": query_id, "vec_id": vec_id, "score": -neg_score}
            for neg_score, vec_id in nearest[:k]
        ]
    return pa.Table.from_pylist(results, _SEARCH_RESULT_SCHEMA)
