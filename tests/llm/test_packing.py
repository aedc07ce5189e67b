"""Test token IDs against the tokenizers library and sequence packing against its lower bound. All texts are synthetic."""

import os
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from fallow.llm import jobs
from fallow.llm.complements import PackingPattern, plan_sequences
from fallow.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from fallow.llm.tokenizer import DEFAULT_FILE, Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    collect_as_dicts,
)
from tests.support import rows, session_settings, values

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85 　aZé漢😀1٣'.\0",
    "'s",
    "'LL",
    " the",
    "ing",
    "<|endoftext|>",
    "́",
]


def load_encoder_and_reference(filename: str):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    return (
        Encoder(tokenizer_json),
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )


@pytest.fixture(scope="module")
def encoders():
    return load_encoder_and_reference(DEFAULT_FILE)


def validate_and_get_sequence_sizes(packed) -> list[int]:
    """Assert that the chunks in each sequence are contiguous, and return the token count per sequence."""
    sequence_sizes = Counter()
    for sequence_id, offset, length in rows(packed, "sequence_id", "offset", "length"):
        assert offset == sequence_sizes[sequence_id]
        sequence_sizes[sequence_id] += length
    return list(sequence_sizes.values())


@settings(max_examples=500, deadline=None, database=None)
@given(parts=st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_token_ids_match_reference_tokenizer(encoders, parts):
    encoder, reference_encode = encoders
    assert encoder("".join(parts)).tolist() == reference_encode("".join(parts))


@settings(max_examples=1000, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, *(f" {part}" for part in TEXT_FRAGMENTS)])
        ).map("".join)
    )
)
def test_batch_encoding_matches_reference_when_texts_share_words(encoders, texts):
    encoder, reference_encode = encoders
    sliced_batch = pa.array(["before ", *texts, "after"])[1:-1]
    assert [ids.tolist() for ids in encoder.encode_batch(sliced_batch)] == list(
        map(reference_encode, texts)
    )


def test_token_ids_match_reference_on_sample_data_for_both_tokenizers(
    spark, samples, encoders
):
    texts = values(
        jobs.read_table(spark, str(samples / "sf0.001"), "documents"), "text"
    )
    for (encoder, reference_encode), batch in (
        (encoders, texts),
        (load_encoder_and_reference("word_bpe_49k.json"), texts[:3]),
    ):
        assert all(encoder(text).tolist() == reference_encode(text) for text in batch)
        assert [ids.tolist() for ids in encoder.encode_batch(pa.array(batch))] == list(
            map(reference_encode, batch)
        )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 30), st.one_of(st.integers(1, 5), st.integers(1, 10**12))
    )
)
def test_packing_plan_uses_each_chunk_exactly_once(length_counts):
    planned_counts = Counter()
    for lengths, repeats in plan_sequences(length_counts, 30):
        assert sum(lengths) <= 30 and repeats > 0
        for length in lengths:
            planned_counts[length] += repeats
    assert planned_counts == length_counts


def test_exact_complement_packing_uses_fewer_sequences_than_best_fit():
    assert plan_sequences({4: 2, 3: 4}, 10) == [PackingPattern((4, 3, 3), 2)]
    assert plan_sequences({5: 2, 3: 6}, 14) == [PackingPattern((5, 3, 3, 3), 2)]
    assert plan_sequences({4: 2, 3: 1}, 10) == [
        PackingPattern((4, 4), 1),
        PackingPattern((3,), 1),
    ]


def test_edge_case_documents_round_trip_through_packing(spark, encoders):
    chunks_df = chunk_documents(
        create_edge_case_documents_df(spark), 64, end_id=2
    ).withColumns({"rank": lit("mine"), "count": lit("mine")})
    packed_df = pack_pieces(chunks_df, 64)
    assert max(validate_and_get_sequence_sizes(packed_df)) <= 64 and set(
        rows(packed_df, "rank", "count")
    ) == {("mine", "mine")}

    actual = defaultdict(list)
    expected = defaultdict(list)
    for sequence in collect_as_dicts(assemble_sequences(packed_df)):
        ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        for segment in sequence["segments"]:
            actual[segment["doc_id"], segment["piece"]].append(
                ids[segment["offset"] :][: segment["length"]]
            )
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*encoders[1](text or ""), 2]
        for chunk_idx, end in enumerate(
            range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        ):
            expected[doc_id, chunk_idx].append(ids[max(0, end - 64) : end])
    assert {key: sorted(ids) for key, ids in actual.items()} == {
        key: sorted(ids) for key, ids in expected.items()
    }


def test_chunks_with_same_doc_id_are_ranked_across_partitions(spark):
    chunks_df = spark.range(6_000).selectExpr(
        "CAST(NULL AS long) AS doc_id", "0 AS piece", "4L AS length"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed = (
            pack_pieces(chunks_df, 8).withColumn("task", spark_partition_id()).toArrow()
        )
    assert validate_and_get_sequence_sizes(packed) == [8] * 3_000
    assert max(Counter(rows(packed, "task")).values()) < 1_500


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(
        chunk_documents(create_documents_df(spark, []), 8, end_id=2), 8
    ).isEmpty()
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="length from 1 to 8"):
            pack_pieces(
                spark.createDataFrame(
                    [(1, 0, length)], "doc_id long, piece int, length long"
                ),
                8,
            )


def test_sample_data_packs_within_one_percent_of_lower_bound(spark, sample_tables):
    sizes = validate_and_get_sequence_sizes(jobs.packing_manifest(spark, sample_tables))
    assert max(sizes) <= 1024 and len(sizes) <= 1.01 * ceil(sum(sizes) / 1024)
