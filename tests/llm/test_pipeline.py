"""Test each pipeline stage on a synthetic corpus seeded with one example of each data quality issue."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from fallow.storage.scratch import materialize
from tests.llm.support import (
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import rows, values

BENCHMARK_ITEM = generate_text(50, 30)
CORPUS = [
    (1, generate_text(1, 900)),
    (2, generate_text(1, 900).upper()),
    (3, generate_text(1, 900) + " more"),
    (4, generate_text(4, 900) + ". You are an idiot."),
    (5, generate_text(4, 900) + "."),
    (6, generate_text(6, 100) + " " + BENCHMARK_ITEM),
    (7, generate_text(7, 900) + " " + BENCHMARK_ITEM),
    (8, "write to ann@example.org"),
]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = create_documents_df(spark, CORPUS).withColumn(
        "n_chars", length("text").cast("long")
    )
    doc_ids_by_stage = []
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == expected_dtypes
        doc_ids_by_stage.append(values(docs_df, "doc_id"))
    assert doc_ids_by_stage == [
        [1, 2, 3, 5, 6, 7, 8],
        [1, 5, 6, 7, 8],
        [1, 5, 7, 8],
        [1, 5, 7, 8],
    ]
    assert set(rows(docs_df, "doc_id", "text")) - set(CORPUS) == {
        (8, "write to [EMAIL]")
    }
    assert docs_df.filter("n_chars != length(text)").isEmpty()


def test_edge_case_rows_are_packed_into_sequences(spark, folder):
    create_edge_case_documents_df(spark).write.parquet(f"{folder}/documents.parquet")
    assert values(
        corpus_pipeline.run_pipeline(spark, folder).filter("piece = 0"), "doc_id"
    ) == [None, 1, 4, 6, 6, 7, 8]


def test_empty_corpus_produces_no_sequences(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).isEmpty()
