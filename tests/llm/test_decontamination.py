"""Test decontamination against a brute-force n-gram reference implementation. All texts are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest

from fallow.llm import jobs
from fallow.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import get_executed_plan, rows, values

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def items(spark, records):
    return spark.createDataFrame(records, "item_id long, text string")


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text, benchmark):
    ngram_index = {}
    for item_id, item_text in benchmark:
        words = split_words(item_text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids - {None}
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids)),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 12_000], ids=["one pass", "several passes"]
)
def test_finds_all_occurrences_of_long_and_short_benchmark_items(
    spark, broadcast_bytes
):
    rng = Random(1)
    benchmark = [
        (i, generate_text(100 + i, rng.choice([2, 5, 12, 13, 14, 40])))
        for i in range(14)
    ]
    benchmark += [
        (20, benchmark[0][1]),
        (20, "ONE short"),
        (None, "same id"),
        (21, None),
        (22, "?!"),
        (23, "İ"),
    ]
    corpus = [*EDGE_CASE_ROWS]
    for i in range(10, 70):
        passages = [
            rng.choice(benchmark[:14])[1].upper().split()[rng.randrange(2) :]
            for _ in range(i % 3)
        ]
        corpus.append(
            (
                i,
                " ".join(
                    [generate_text(i, rng.randrange(300)), *map(", ".join, passages)]
                ),
            )
        )

    findings_df = find_contamination(
        create_documents_df(spark, corpus),
        items(spark, benchmark),
        broadcast_bytes=broadcast_bytes,
    )
    expected = [
        (doc_id, *reference_contamination(text, benchmark))
        for doc_id, text in set(corpus)
    ]
    assert sorted(rows(findings_df, *COLUMNS), key=str) == sorted(expected, key=str)


def test_word_splitting_and_lowercasing_are_ascii_only(spark):
    characters = map(chr, [*range(256), 0x2003, 0x212A, 0x3000, 0x1F600])
    corpus = [
        (doc_id, f"{char}red{char}fox{char * 2} {char}")
        for doc_id, char in enumerate(characters)
    ]
    benchmark = [(1, "red fox"), (2, "k"), (3, "é")]
    findings_df = find_contamination(
        create_documents_df(spark, corpus), items(spark, benchmark)
    )
    assert rows(findings_df, *COLUMNS) == [
        (doc_id, *reference_contamination(text, benchmark)) for doc_id, text in corpus
    ]


def test_removes_documents_with_at_least_five_percent_contaminated_words(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "leak" + " x" * 19),
            (2, "leak" + " x" * 20),
            (None, "leak"),
            (2, "Leak!"),
        ],
    )
    filtered_df = remove_contaminated_documents(
        docs_df, find_contamination(docs_df, items(spark, [(1, "leak")]))
    )
    assert rows(filtered_df) == [(2, "leak" + " x" * 20)]


def test_removes_spans_and_preserves_remaining_text(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "  Keep, RED fox; ran far.\nKeep too: red fox"),
            (2, "red hen"),
            (3, None),
        ],
    )
    findings_df = find_contamination(
        docs_df, items(spark, [(1, "red fox"), (2, "fox ran far")])
    )
    assert values(findings_df.filter("doc_id = 1"), "spans") == [
        [{"start": 1, "end": 5}, {"start": 7, "end": 9}]
    ]
    assert rows(remove_contaminated_spans(docs_df, findings_df)) == [
        (1, "  Keep, Keep too: "),
        (2, "red hen"),
        (3, None),
    ]


def test_handles_empty_inputs_and_conflicting_column_names(spark):
    docs_df = create_edge_case_documents_df(spark)
    findings_df = find_contamination(docs_df, items(spark, []))
    assert_preserves_extra_columns(remove_contaminated_documents(docs_df, findings_df))
    assert_preserves_extra_columns(remove_contaminated_spans(docs_df, findings_df))
    assert find_contamination(
        create_documents_df(spark, []), items(spark, [(1, "leak")])
    ).isEmpty()


def test_report_matches_reference_without_python_udfs_or_expensive_joins(
    spark, samples
):
    data_dir = str(samples / "sf0.001")
    report_df = jobs.contamination_report(spark, data_dir)
    assert not re.search(
        "Python|Arrow|SortMergeJoin|NestedLoop", get_executed_plan(report_df)
    )

    benchmark = rows(jobs.read_table(spark, data_dir, "benchmark"))
    expected = []
    for doc_id, text in rows(
        jobs.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        n_words, n_hit, item_ids, contaminated = reference_contamination(
            text, benchmark
        )
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                sha256(",".join(item_ids).encode()).hexdigest(),
                contaminated,
            )
        )
    assert rows(report_df) == expected
