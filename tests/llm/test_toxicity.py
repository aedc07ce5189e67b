"""Tests for the rule-based abuse grammar and the supervised toxicity model. All insults and threats are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from fallow.llm import jobs
from fallow.llm.abuse_grammar import CASCADE, TokenClass, composed_grammar
from fallow.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    remove_toxic,
    score_toxicity,
)
from tests.llm.support import (
    assert_preserves_extra_columns,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import rows, values

EXPECTED_EVIDENCE = {
    "What a lovely day.": 0,
    "Some idiot parked here.": 1,
    "You are an IDIOT": 2,
    "You're such an idiot!": 3,
    "An idiot met a moron": 1,
    "An idiot, then a moron": 2,
    "You are not an idiot.": 0.05,
    "It isn't late. Idiot!": 1,
    "I'll kill you": 3,
    "Ich werde dich töten": 3,
    "I will never hurt you": 0.15,
    "This will kill the process": 0,
    "She said you are an idiot.": 0.2,
    "He wrote: “Go. You idiot.” What a moron.": 1.2,
}


def create_labels_df(spark, records):
    return spark.createDataFrame(records, "doc_id long, toxic int")


def score_texts(model, *texts) -> list[dict]:
    return model(pa.array(texts)).to_pylist()


def test_composed_grammar_matches_sequential_transducers():
    tokens = Random(0).choices(list(TokenClass)[:-1], k=20_000)
    outputs, weights = tokens, np.ones(len(tokens))
    for transducer in CASCADE:
        state = transducer.start
        inputs = outputs
        outputs = []
        for position, token in enumerate(inputs):
            state, output, weight = transducer.arc(state, token)
            outputs.append(output)
            weights[position] *= weight

    state = 0
    for token, expected_output, expected_weight in zip(tokens, outputs, weights):
        state, output, weight = composed_grammar()[state][token]
        assert (output, weight) == (expected_output, expected_weight)


def test_clauses_are_scored_by_grammar_rules():
    results = score_texts(ToxicityModel(), *EXPECTED_EVIDENCE)
    assert {
        text: result["evidence"] for text, result in zip(EXPECTED_EVIDENCE, results)
    } == pytest.approx(EXPECTED_EVIDENCE)
    assert all(
        (result["score"] >= 0.7) == (result["evidence"] >= 1) for result in results
    )


def test_learns_toxic_words_and_stems_without_overfitting_to_near_duplicates(spark):
    texts = [generate_text(seed, 40) for seed in range(400)]
    texts += [
        f"{generate_text(seed, 20)} blorp {generate_text(-seed * 3, 9)} snarg{seed} x"
        for seed in range(400, 440)
    ]
    texts += [f"{seed} a pelican and a blorp" for seed in range(60)]
    train_df = create_documents_df(spark, list(enumerate(texts)))
    model = fit_toxicity_model(
        train_df,
        create_labels_df(
            spark, [(n, int(n >= 400)) for n in range(500)] + [(None, 1), (0, None)]
        ),
    )
    assert "blorp" in model.insults and "pelican" not in model.insults
    test_df = create_documents_df(
        spark,
        list(
            enumerate(["you blorp", "you snargle", "a pelican", "you are not a blorp"])
        ),
    )
    assert values(remove_toxic(test_df, model, 0.7), "doc_id") == [2, 3]


def test_predictions_match_with_and_without_downsampling(spark):
    untargeted_insult = "Some idiot parked here."
    targeted_insult = "You're such an idiot!"
    # 10% of all texts are labelled toxic, as are a third of those with the untargeted insult.
    labelled_suffixes = (
        [(targeted_insult, 1), (untargeted_insult, 1)]
        + [(untargeted_insult, 0)] * 2
        + [("What a lovely day.", 0)] * 16
    ) * 200
    shared_text = "Some parked here. What a lovely day."
    texts = [
        f"{generate_text(n, 30)}. {shared_text} {suffix}"
        for n, (suffix, _) in enumerate(labelled_suffixes)
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    labels_df = create_labels_df(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(labelled_suffixes)]
    )

    for max_documents in (2 * len(texts), len(texts) // 10):
        filtered_df = remove_toxic(
            docs_df,
            fit_toxicity_model(docs_df, labels_df, max_documents),
            jobs.TOXICITY_THRESHOLD,
        )
        assert values(filtered_df, "doc_id") == [
            n
            for n, (suffix, _) in enumerate(labelled_suffixes)
            if suffix != targeted_insult
        ], max_documents


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_edge_case_documents_df(spark)
    model = fit_toxicity_model(
        docs_df, create_labels_df(spark, [(1, 1), (4, 0), (4, 1), (6, 0), (99, 1)])
    )
    assert_preserves_extra_columns(score_toxicity(docs_df, model), replaced=["score"])
    assert_preserves_extra_columns(remove_toxic(docs_df, model, 0.7))
    assert (
        fit_toxicity_model(create_documents_df(spark, []), create_labels_df(spark, []))
        == ToxicityModel()
    )
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()
    assert 0 < score_texts(model, "")[0]["score"] < 0.7


def test_held_out_precision_and_recall_without_label_leakage(
    spark, large_sample_tables, tmp_path
):
    labels_df = jobs.read_table(spark, large_sample_tables, "labels")
    flipped_label = when(
        crc32(col("doc_id").cast("string")) % 3 == 1, 1 - col("toxic")
    ).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{large_sample_tables}/documents.parquet"
    )

    report_df = jobs.toxicity_report(spark, str(tmp_path))
    y_true, y_pred = np.array(
        rows(
            report_df.join(labels_df, "doc_id").filter("held_out"), "toxic", "predicted"
        )
    ).T
    assert y_true[y_pred == 1].mean() >= 0.97 and y_pred[y_true == 1].mean() >= 0.88
