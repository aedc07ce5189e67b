"""Test that shards have balanced byte sizes and contiguous slots regardless of skew. All texts are synthetic."""

import re
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from fallow.llm import jobs
from fallow.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    assert_preserves_extra_columns,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import get_executed_plan, rows, session_settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed corpus in which a third of the documents have identical text."""
    return create_documents_df(
        spark,
        [
            (n, "copy " * 9 if n % 3 == 0 else "é" * (n % 40) + str(n))
            for n in range(30_000)
        ],
    )


def assert_contiguous_positions(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(assignments, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shard_sizes_are_balanced_despite_skew(skewed):
    assignments = assign_shards(skewed, 8).toArrow()
    bytes_by_shard = Counter()
    for shard, size in rows(assignments, "shard", "size"):
        bytes_by_shard[shard] += size
    assert [bytes_by_shard[shard] for shard in range(8)] == pytest.approx(
        [bytes_by_shard.total() / 8] * 8, rel=0.002
    )
    assert_contiguous_positions(assignments)


def test_duplicate_rows_are_distributed_across_shards_and_partitions(spark):
    docs_df = create_documents_df(
        spark,
        [
            (None, "copy " * 9) if n % 3 == 0 else (n, f"text {n}")
            for n in range(30_000)
        ],
    )
    assignments = (
        assign_shards(docs_df, 8).withColumn("task", spark_partition_id()).toArrow()
    )
    bytes_by_shard = Counter()
    for shard, size in rows(assignments, "shard", "size"):
        bytes_by_shard[shard] += size
    assert [bytes_by_shard[shard] for shard in range(8)] == pytest.approx(
        [bytes_by_shard.total() / 8] * 8, rel=0.02
    )
    duplicate_counts = Counter(
        partition_id
        for doc_id, partition_id in rows(assignments, "doc_id", "task")
        if doc_id is None
    )
    assert (
        len(assignments) == 30_000
        and duplicate_counts.total() == 10_000
        and max(duplicate_counts.values()) < 2_500
    )
    assert_contiguous_positions(assignments)


def test_small_duplicate_groups_stay_in_one_shard(spark):
    sharded_df = assign_shards(
        create_documents_df(spark, [(n, f"text {n % 997}") for n in range(5_000)]), 8
    )
    assert len(set(rows(sharded_df, "text", "shard"))) == 997


def test_shard_assignment_is_independent_of_partitioning(spark, skewed):
    expected = rows(assign_shards(skewed, 3), "doc_id", "shard", "slot")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "29"}):
        assert (
            rows(assign_shards(skewed.repartition(5), 3), "doc_id", "shard", "slot")
            == expected
        )


@pytest.mark.parametrize("shards", [1, 50])
def test_handles_edge_case_rows_and_empty_input(spark, shards):
    sharded_df = assign_shards(create_edge_case_documents_df(spark), shards)
    assert_preserves_extra_columns(sharded_df, replaced=["size"])
    assert_contiguous_positions(sharded_df)
    assert all(0 <= shard < shards for (shard,) in rows(sharded_df, "shard"))
    assert rows(sharded_df.filter("doc_id < 3"), "size") == [(1,), (1,)]
    assert assign_shards(create_documents_df(spark, []), shards).isEmpty()


def test_shard_files_are_sorted_by_slot(skewed, tmp_path):
    write_shards(skewed, str(tmp_path / "shards"), 2)
    files = sorted(Path(tmp_path, "shards", "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_manifest_uses_one_exchange_and_no_python_udfs(spark, sample_tables):
    manifest_df = jobs.shard_manifest(spark, sample_tables)
    plan = get_executed_plan(manifest_df).partition("Initial Plan")[0]
    assert plan.count("Exchange ") == 1 and not re.search("Python|Arrow", plan)
    texts = rows(jobs.read_table(spark, sample_tables, "documents"), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode())) for doc_id, text in texts
    ]
    assert rows(manifest_df, "doc_id", "size", "text_crc32") == expected
