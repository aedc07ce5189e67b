"""Test licence family detection on held-out and hand-written paragraphs. The surrounding documents are synthetic."""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from fallow.llm import jobs
from fallow.llm.batches import tokenize_lowercase
from fallow.llm.licence_texts import TEMPLATES, generate_labelled_paragraphs
from fallow.llm.licences import fit_licence_model, scan_licences
from tests.llm.support import (
    assert_preserves_extra_columns,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
    collect_as_dicts,
)
from tests.support import rows, values

WRAPPED_HEADER = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public License
# as published by the Free Software Foundation."""


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(generate_labelled_paragraphs(spark))


def test_held_out_paragraphs_are_classified_with_calibrated_confidence(spark, model):
    texts, families = zip(
        *rows(
            generate_labelled_paragraphs(spark, per_template=6, seed=1),
            "text",
            "family",
        )
    )
    probabilities = model.probabilities(tokenize_lowercase(pa.array(texts)))
    accuracy = np.mean(
        np.array(model.families)[probabilities.argmax(axis=1)] == families
    )
    assert accuracy >= 0.98 and probabilities.max(axis=1).mean() == pytest.approx(
        accuracy, abs=0.02
    )


def test_detects_paraphrased_notices_and_ignores_incidental_mentions(spark, model):
    expected = {
        "Our code is made available under the MIT license.": ["MIT"],
        "© 2020 Made-up Ltd. ALL RIGHTS RESERVED": ["proprietary"],
        "Photos are shared under CC BY-SA 4.0\nText: licensed under CC BY 4.0": [
            "CC-BY",
            "CC-BY-SA",
        ],
        WRAPPED_HEADER: ["LGPL"],
        generate_text(1, 50_000) + ".\nSPDX-License-Identifier: Apache-2.0": ["Apache"],
        "He left MIT to get a pilot's license.": [],
        "Licensed under the Made-up Community Terms.": [],
        "The rights of all were reserved for later.": [],
    }
    result_df = scan_licences(
        create_documents_df(spark, list(enumerate(expected))), model
    )
    assert rows(result_df, "doc_id", "licences") == list(enumerate(expected.values()))


def test_detects_all_notices_in_paragraph_without_matching_similar_families(
    spark, model
):
    expected = {
        "All rights reserved. Licensed under the Apache License, Version 2.0.": [
            "Apache",
            "proprietary",
        ],
        "Licensed under the Apache License, Version 2.0 or the MIT license, at your option.": [
            "Apache",
            "MIT",
        ],
        "Licensed under the MIT License, the ISC License or the BSD License": [
            "BSD",
            "ISC",
            "MIT",
        ],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "SPDX-License-Identifier: (GPL-2.0 OR MIT)": ["GPL", "MIT"],
        "Photos are shared under CC BY-SA 4.0 and the text is licensed under CC BY 4.0": [
            "CC-BY",
            "CC-BY-SA",
        ],
        WRAPPED_HEADER + " All rights reserved.": ["LGPL", "proprietary"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL"],
        "Licensed under the Mozilla Public License, version 2.0.": ["MPL"],
        "Licensed under the Apache License, Version 2.0. Written at the MIT.": [
            "Apache"
        ],
    }
    result_df = scan_licences(
        create_documents_df(spark, list(enumerate(expected))), model
    )
    assert rows(result_df, "doc_id", "licences") == list(enumerate(expected.values()))


def test_detects_every_family_pair_in_one_paragraph(spark, model):
    pairs = list(permutations(TEMPLATES, 2))
    texts = [
        f"{TEMPLATES[first][0]} {TEMPLATES[second][-1]}" for first, second in pairs
    ]
    result_df = scan_licences(create_documents_df(spark, list(enumerate(texts))), model)
    assert rows(result_df, "doc_id", "licences") == list(enumerate(map(sorted, pairs)))


def test_licence_is_unknown_below_template_similarity_threshold(spark, model):
    docs_df = create_documents_df(
        spark, [(1, "First line.\nReleased under the MIT License.")]
    )
    [row] = collect_as_dicts(scan_licences(docs_df, model, min_similarity=0.9))
    assert (row["licence"], row["licences"]) == ("unknown", [])
    assert [(n["paragraph"], n["family"], n["similarity"]) for n in row["notices"]] == [
        (1, "MIT", 0.75)
    ]


def test_handles_edge_case_rows_and_empty_inputs(spark, model):
    result_df = scan_licences(create_edge_case_documents_df(spark), model)
    assert_preserves_extra_columns(result_df)
    assert set(values(result_df, "licence")) == {"unknown"}
    assert values(
        scan_licences(create_documents_df(spark, [(1, None)]), model), "notices"
    ) == [[]]
    assert scan_licences(create_documents_df(spark, []), model).isEmpty()
    untrained_model = fit_licence_model(
        generate_labelled_paragraphs(spark, per_template=1).limit(0)
    )
    assert values(
        scan_licences(
            create_documents_df(spark, [(1, "All rights reserved.")]), untrained_model
        ),
        "licence",
    ) == ["unknown"]


def test_report_detects_sample_licences_without_false_positives(spark, sample_tables):
    family_by_keyword = {
        "apache": "Apache",
        "by-nc": "CC-BY-NC",
        " gnu ": "GPL",
        "mit license": "MIT",
        "reserved": "proprietary",
    }
    expected = [
        (
            doc_id,
            ",".join(
                family
                for keyword, family in family_by_keyword.items()
                if keyword in text.lower()
            ),
        )
        for doc_id, text in rows(
            jobs.read_table(spark, sample_tables, "documents"), "doc_id", "text"
        )
    ]
    assert (
        rows(jobs.licence_report(spark, sample_tables), "doc_id", "licences")
        == expected
    )
