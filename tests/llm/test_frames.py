"""Test the join, sampling and batching helpers shared by the corpus operators."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, repeat

from fallow.llm import frames
from fallow.llm.batches import tokenize_lowercase, apply_text_udf
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df
from tests.support import get_executed_plan, rows, session_settings, values


@pytest.mark.parametrize(
    ("bound", "join"), [(100, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_row_limit(spark, monkeypatch, bound, join):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", bound)
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS[:9])
    excluded_keys_df = docs_df.filter("text IS NULL OR text LIKE 'a%'").select(
        frames.document_key()
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = frames.filter_documents_by_keys(
            docs_df, excluded_keys_df, "left_anti"
        )
        assert join in get_executed_plan(filtered_df) and values(
            filtered_df, "doc_id"
        ) == [2, 3, 4, 4, 5, 6]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    labelled_df = spark.range(20_000).select(
        col("id").alias("doc_id"), (col("id") % 50 == 0).alias("rare")
    )
    sample = rows(frames.balanced_sample(labelled_df, "rare", 200))
    assert len(sample) == 200 and 70 <= sum(is_rare for _, is_rare in sample) <= 130
    assert (
        rows(frames.balanced_sample(labelled_df.repartition(7), "rare", 200)) == sample
    )


def test_tokens_do_not_cross_document_boundaries():
    tokens = tokenize_lowercase(
        pa.array(["skipped", "Ab", "ÇD—é1,,x", "", "- ", "y"])[1:], marks=","
    )
    assert tokens.values.to_pylist() == ["ab", "çd", "é1", ",", ",", "x", "y"]
    assert tokens.bounds.tolist() == [0, 1, 6, 6, 6, 7]


def test_text_udf_receives_whole_texts_in_size_limited_batches(spark):
    docs_df = spark.range(40, numPartitions=1).select(
        repeat(col("id").cast("string")[0:1], 300_000).alias("text")
    )
    batch_sizes_df = docs_df.select(
        apply_text_udf(lambda texts: [texts.nbytes] * len(texts), "long").alias("bytes")
    )
    assert all(300_000 <= size < 2**21 for size in values(batch_sizes_df, "bytes"))
