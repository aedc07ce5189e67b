"""Test SimHash fingerprints and near-duplicate groups against brute-force references. All texts are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fallow.llm import jobs
from fallow.llm.simhash import deduplicate_by_group, find_near_duplicate_groups
from fallow.llm.vantage import Metric, Tree, find_component_roots
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import rows, values


def reference_fingerprint(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(points, max_distance) -> set:
    left_indices, right_indices = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    return set(zip(points[left_indices].tolist(), points[right_indices].tolist()))


def generate_clustered_points(count: int) -> np.ndarray:
    rng = Random(3)
    points = [rng.getrandbits(64) for _ in range(count // 3)]
    while len(points) < count:
        points.append(
            rng.choice(points)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_every_pair_within_distance_shares_a_leaf(distance):
    points = generate_clustered_points(3_000)
    leaves = [
        leaf for _, leaf in Tree.grow(points[::3], Metric(distance), 30).route(points)
    ]
    assert set().union(
        *(find_pairs_within_distance(leaf, distance) for leaf in leaves)
    ) == find_pairs_within_distance(points, distance)


@pytest.mark.parametrize("bits", [64, 32], ids=["spread out", "agreeing on a half"])
def test_tree_bounds_leaf_size_and_prunes_most_comparisons(bits):
    points = np.unique(
        np.random.default_rng(0).integers(0, 2**bits, 100_000, np.uint64)
    )
    sizes = np.array(
        [len(leaf) for _, leaf in Tree.grow(points, Metric(3), 400).route(points)]
    )
    assert sizes.max() <= 400 and (sizes**2).sum() < 0.1 * len(points) ** 2


def test_dense_cluster_forms_one_connected_component():
    assert not find_component_roots(np.arange(2**11, dtype=np.uint64), Metric(3)).any()


def test_groups_across_shards_match_brute_force(spark):
    rng = Random(5)
    texts = [generate_text(seed, 300) for seed in range(150)]
    while len(texts) < 450:
        words = rng.choice(texts[-200:]).split()
        words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    corpus = [
        *EDGE_CASE_ROWS[:7],
        *zip(rng.sample(range(100, 1_000), len(texts)), texts),
    ]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in corpus}
    group_by_doc_id = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ):
        group_by_doc_id |= dict.fromkeys(
            merged := group_by_doc_id[left_id] | group_by_doc_id[right_id], merged
        )

    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, corpus), shard_size=40
    )
    actual = rows(groups_df, "doc_id", "fingerprint", "component_id")
    expected = sorted(
        (doc_id, fingerprints[doc_id], min(group_by_doc_id[doc_id]))
        for doc_id, _ in corpus
    )
    assert [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ] == expected
    assert (
        len({component for *_, component in expected})
        < len(set(fingerprints.values())) - 50
    )


def test_deduplication_keeps_one_row_per_group_for_edge_case_rows(spark):
    docs_df = create_edge_case_documents_df(spark)
    deduplicated_df = deduplicate_by_group(docs_df, find_near_duplicate_groups(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [None, 1, 4, 6, 6, 7, 8]


def test_handles_long_text_and_empty_input(spark, tmp_path):
    create_documents_df(spark, [EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[-2]]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    long_text_fingerprint = f"{reference_fingerprint(EDGE_CASE_ROWS[-2][1]):016x}"
    assert rows(jobs.near_duplicate_report(spark, str(tmp_path))) == [
        (1, "0" * 16, 1),
        (7, long_text_fingerprint, 7),
    ]
    empty_df = create_documents_df(spark, [])
    assert deduplicate_by_group(
        empty_df, find_near_duplicate_groups(empty_df)
    ).isEmpty()
