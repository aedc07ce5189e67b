"""Test language identification: codewords, decoding and held-out accuracy. The toy languages are synthetic."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from fallow.llm import jobs
from fallow.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    make_codewords,
)
from tests.llm.support import (
    assert_preserves_extra_columns,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import rows, values

ALPHABETS = {"aa": "abcde", "bb": "fghij", "cc": "κλμνξ"}


def generate_language_text(language: str, seed: int, words: int = 30) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=5)) for _ in range(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 10
    texts = [
        generate_language_text(language, seed)
        for seed, language in enumerate(languages)
    ] + [None, "123", "abc"]
    labelled_df = create_documents_df(
        spark, list(enumerate(texts)), lang=[*languages, "dd", "dd", None]
    )
    return fit_language_model(labelled_df, max_documents=60)


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (20, 16), (100, 64)]
)
def test_codewords_have_expected_minimum_hamming_distance(languages, distance):
    assert (
        min((a != b).sum() for a, b in combinations(make_codewords(languages), 2))
        == distance
    )


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = make_codewords(4)
    uniform_model = LanguageModel(
        tuple("abcd"), codewords, np.zeros(0), np.full(codewords.shape, 1 / 7)
    )
    for flip_mask in 1 - 2 * np.eye(7):
        assert uniform_model.decode(3 * codewords[2] * flip_mask).argmax() == 2

    corrupted_codeword = np.where(
        np.cumsum(codewords[2] != codewords[0]) <= 3, codewords[0], codewords[2]
    )
    reliability = uniform_model.reliability.copy()
    reliability[2] = (corrupted_codeword == codewords[2]) / 4
    assert uniform_model.decode(3 * corrupted_codeword).argmax() == 0
    assert (
        LanguageModel(
            uniform_model.languages, codewords, uniform_model.weights, reliability
        )
        .decode(3 * corrupted_codeword)
        .argmax()
        == 2
    )


def test_small_sample_includes_rare_language_and_prediction_uses_full_text(
    spark, model
):
    assert model.languages == ("aa", "bb", "cc")
    mixed_text = (
        generate_language_text("aa", 1, 2_000)
        + " "
        + generate_language_text("cc", 2, 20_000)
    )
    predictions_df = identify_languages(
        create_documents_df(
            spark, [(1, generate_language_text("bb", 999).upper()), (2, mixed_text)]
        ),
        model,
    )
    assert rows(predictions_df, "doc_id", "lang_pred", "ambiguous") == [
        (1, "bb", False),
        (2, "cc", False),
    ]


def test_unseen_script_is_flagged_as_ambiguous(spark, model):
    assert values(
        identify_languages(create_documents_df(spark, [(1, "漢字かな")]), model),
        "ambiguous",
    ) == [True]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    predictions_df = identify_languages(create_edge_case_documents_df(spark), model)
    assert_preserves_extra_columns(predictions_df, replaced=["score"])
    assert rows(predictions_df.filter("lang_pred = 'und'"), "doc_id", "score") == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("languages", "answer"), [([], ("und", 0)), (["aa"], ("aa", 1))]
)
def test_handles_fewer_than_two_languages(spark, languages, answer):
    model = fit_language_model(
        create_documents_df(spark, [(1, "abc")] * len(languages), lang=languages)
    )
    assert rows(
        identify_languages(create_documents_df(spark, [(1, "xyz")]), model),
        "lang_pred",
        "score",
    ) == [answer]


def test_held_out_accuracy_without_label_leakage(spark, sample_tables, tmp_path):
    docs_df = jobs.read_table(spark, sample_tables, "documents")
    masked_label = when(
        crc32(col("doc_id").cast("string")) % 4 == 2, "hidden"
    ).otherwise(col("lang"))
    docs_df.withColumn("lang", masked_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = jobs.language_report(spark, str(tmp_path))
    held_out = rows(
        report_df.join(docs_df, "doc_id").filter("held_out"), "lang", "lang_pred"
    )
    assert len(held_out) > 200
    assert np.mean([label == prediction for label, prediction in held_out]) >= 0.98
