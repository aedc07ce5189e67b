"""Tests for nearest-neighbour search, validated against brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from fallow.llm import jobs
from fallow.llm.hnsw import NO_NODE, Graph
from fallow.llm.neighbours import build_index, measure_recall, search
from tests.support import rows


def create_embeddings_df(spark, records):
    return spark.createDataFrame(records, "vec_id long, embedding array<double>")


def validate_and_compute_recall(neighbours_df, ids, vectors, stride) -> float:
    """Validate the neighbour count, scores and ordering for each query, and return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results = np.array(rows(neighbours_df)).reshape(-1, 5, 4)
    hits = 0
    assert results[:, 0, 0].tolist() == [
        vec_id for vec_id in ids if vec_id % stride == 0
    ]
    for result in results:
        query_idx = ids.index(result[0, 0])
        neighbour_indices = list(map(ids.index, result[:, 2]))
        similarities = unit_vectors @ unit_vectors[query_idx]
        similarities[query_idx] = -np.inf
        assert len(set(neighbour_indices)) == 5 and result[:, 3] == pytest.approx(
            np.sort(similarities[neighbour_indices])[::-1], abs=1e-12
        )
        hits += (
            similarities[neighbour_indices] >= np.sort(similarities)[-5] - 1e-12
        ).sum()
    return hits / (5 * len(results))


def test_hnsw_layers_link_only_to_distinct_nodes_in_same_layer():
    points = np.random.default_rng(0).normal(size=(900, 8)).astype(np.float32)
    graph = Graph.build(
        points / np.linalg.norm(points, axis=1, keepdims=True), degree=4, beam=16
    )
    assert len(graph.layer_sizes) >= 3
    for level, size in enumerate(graph.layer_sizes):
        for node, links in enumerate(graph.layer(level)):
            valid_links = links[links != NO_NODE]
            assert (
                len({*valid_links, node}) == len(valid_links) + 1
                and (valid_links < size).all()
                and (len(valid_links) or size == 1)
            )


def test_recall_on_sample_data(spark, large_sample_tables):
    ids, vectors = zip(
        *rows(
            jobs.read_table(spark, large_sample_tables, "embeddings"),
            "vec_id",
            "embedding",
        )
    )
    assert (
        validate_and_compute_recall(
            jobs.neighbour_report(spark, large_sample_tables),
            ids,
            np.array(vectors),
            50,
        )
        >= 0.95
    )


def test_recall_across_shards_and_blocks_with_dense_cluster(spark):
    vectors = np.random.default_rng(1).normal(size=(4_500, 32))
    vectors[::3] = vectors[0] + 0.02 * vectors[::3]
    vectors[::9] = vectors[0]
    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index_df = build_index(embeddings_df, shard_size=1_500)
    assert index_df.select(explode("vec_ids")).distinct().count() == len(vectors)
    neighbours_df = search(
        index_df, embeddings_df.filter("vec_id % 20 = 0"), 5, beam=48, block_size=100
    )
    assert (
        validate_and_compute_recall(neighbours_df, range(len(vectors)), vectors, 20)
        >= 0.95
    )


def test_measured_recall_matches_brute_force_for_low_quality_index(spark):
    vectors = np.random.default_rng(2).normal(size=(1_200, 32))
    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index_df = build_index(embeddings_df, shard_size=600, degree=3, beam=6)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    expected = validate_and_compute_recall(
        search(index_df, queries_df, 5, beam=6), range(len(vectors)), vectors, 20
    )
    assert measure_recall(index_df, queries_df, 5, beam=6) == expected < 0.9
    assert measure_recall(index_df, queries_df.limit(0), 5) is None


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0, 0.0, 0.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1.0, 0.0]),
        (1, [0.0, 2.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, valid_vector_rows + list(enumerate(invalid_vectors, 10))
    ).withColumn("shard", lit("mine"))
    neighbours_df = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10"),
        5,
    )
    assert rows(neighbours_df) == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, 0.0)]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(0, [1.0])])
    assert (
        rows(search(build_index(empty_df), single_row_df, 5))
        == rows(search(build_index(single_row_df), empty_df, 5))
        == []
    )
