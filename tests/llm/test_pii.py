"""Tests for the PII regexes, CRF and tagger. All names, numbers and credentials are synthetic."""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fallow.llm import jobs, pii
from fallow.llm.crf import Chains, negative_log_likelihood, viterbi
from fallow.llm.pii_examples import generate_labelled_examples
from tests.llm.support import (
    assert_preserves_extra_columns,
    create_documents_df,
    create_edge_case_documents_df,
    collect_as_dicts,
)
from tests.support import rows, values

TEXT_FRAGMENTS = [
    *"a_@.+-( \né٣",
    "0",
    "255.",
    "256.",
    "001.",
    "1.2.3.4",
    "4242 4242",
    "x@y.z",
    "+1 555",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted_digits = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        12 <= len(weighted_digits) <= 19
        and sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_tagger(generate_labelled_examples(spark))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_linear_time_patterns_match_reference_patterns(parts):
    text = "".join(parts)
    assert sorted(
        span for span, is_valid in pii.find_pattern_matches(text) if is_valid
    ) == sorted(reference_spans(text))


def test_viterbi_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    starts = np.array([0, 1, 5, 7])
    emissions = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(4, 3))
    tags = rng.integers(3, size=10)

    def score_path(start, path):
        return (
            emissions[start + np.arange(len(path)), path].sum()
            + transitions[[-1, *path[:-1]], path].sum()
        )

    expected_tags, expected_loss = [], 0.0
    for start, end in zip(starts, [*starts[1:], 10]):
        scores = {
            path: score_path(start, list(path))
            for path in product(range(3), repeat=end - start)
        }
        expected_tags += max(scores, key=scores.get)
        expected_loss += (
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(tags[start:end])]
        )

    chains = Chains(starts, 10)
    assert viterbi(chains, emissions, transitions).tolist() == expected_tags
    loss, emission_grad, transition_grad = negative_log_likelihood(
        chains, emissions, transitions, tags
    )
    assert loss == pytest.approx(expected_loss)
    perturbations = 1e-6 * rng.normal(size=(10, 3)), 1e-6 * rng.normal(size=(4, 3))
    perturbed_loss, *_ = negative_log_likelihood(
        chains, emissions + perturbations[0], transitions + perturbations[1], tags
    )
    expected_delta = np.vdot(emission_grad, perturbations[0]) + np.vdot(
        transition_grad, perturbations[1]
    )
    assert perturbed_loss - loss == pytest.approx(expected_delta, rel=1e-3)


def test_exact_span_precision_and_recall_on_held_out_examples(spark, tagger):
    held_out = collect_as_dicts(generate_labelled_examples(spark, count=600, seed=1))
    expected = {
        (row_idx, *span.values())
        for row_idx, example in enumerate(held_out)
        for span in example["spans"]
    }
    predictions = tagger.tag([example["text"] for example in held_out])
    fields = list(next(span for example in held_out for span in example["spans"]))
    actual = {
        (row_idx, *(getattr(span, name) for name in fields))
        for row_idx, spans in enumerate(predictions)
        for span in spans
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_tagger_extends_regex_matches_and_respects_validators(spark, tagger):
    expected_redactions = {
        "😀 mail ann.lee@example.org, or ann [at] example [dot] org today": "😀 mail [EMAIL], or [EMAIL] today",
        "ask Dr. Quill Marlow or call (555) 555-0100 soon": "ask Dr. [NAME] or call [PHONE] soon",
        'set token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" first': 'set token = "[SECRET]" first',
        "paid with 4242 4242 4242 4242 from 192.0.2.17.": "paid with [CARD] from [IP].",
        "dial +4242 4242 4242 now": "dial [PHONE] now",
    }
    clean_texts = [
        "lot 4242424242424241 is at 999.12.13.14",
        "Version 2.0 came out on 2024-06-30.",
        "at " * 50,
        "Is. A. Bo.",
    ]
    expected = [*expected_redactions.values(), *clean_texts]
    docs_df = create_documents_df(
        spark, list(enumerate([*expected_redactions, *clean_texts]))
    )
    assert rows(pii.redact_personal_data(docs_df, tagger)) == list(enumerate(expected))


def test_texts_in_batch_are_tagged_independently(tagger):
    texts = ["please ask Dr.", "Quill Marlow", "", "password:", "hunter2222"]
    assert tagger.tag(texts) == [tagger.tag([text])[0] for text in texts]


def test_handles_edge_case_rows_long_digit_runs_and_empty_input(spark, tagger):
    tagged_df = pii.find_personal_data(create_edge_case_documents_df(spark), tagger)
    assert_preserves_extra_columns(tagged_df, replaced=["spans"])
    assert not any(values(tagged_df, "spans"))
    assert rows(
        pii.redact_personal_data(create_edge_case_documents_df(spark), tagger)
    ) == rows(create_edge_case_documents_df(spark))
    assert pii.find_personal_data(create_documents_df(spark, []), tagger).isEmpty()

    untrained_tagger = pii.fit_tagger(
        generate_labelled_examples(spark, count=20).limit(0)
    )
    adversarial_text = "7" * 200_000 + ".1.1.1 @ " + "7" * 200_000 + " a@b.c"
    redacted_df = pii.redact_personal_data(
        create_documents_df(spark, [(1, adversarial_text)]), untrained_tagger
    )
    assert values(redacted_df, "text") == [adversarial_text[:-5] + "[EMAIL]"]


def test_report_includes_all_regex_spans_and_ignores_plain_prose(spark, sample_tables):
    texts = dict(
        rows(jobs.read_table(spark, sample_tables, "documents"), "doc_id", "text")
    )
    for row in collect_as_dicts(jobs.personal_data_report(spark, sample_tables)):
        expected = [
            ":".join(map(str, span)) for span in reference_spans(texts[row["doc_id"]])
        ]
        assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest()
        assert all(
            row[f"n_{pii_type}"] == sum(span.startswith(pii_type) for span in expected)
            for pii_type in REFERENCE_PATTERNS
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("secret")
        ] == expected
