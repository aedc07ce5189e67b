"""Helpers for building small synthetic test corpora."""

from random import Random

import pyarrow as pa

from fallow.llm import made_up

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "key part salt rank run fields document words pieces spans size score changed toxicity count a.b".split()


def generate_text(seed: int, words: int) -> str:
    """Generate deterministic synthetic text from `seed`."""
    return " ".join(made_up.generate_prose(Random(seed), words))


# Nulls, blanks, ties, a duplicate row, two texts sharing an ID, a very long document and a very long single word.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One short text."),
    (4, "One short text."),
    (5, "One short text."),
    (6, "Ünïcödé İ 😀 — ΣΑΣ x\0y"),
    (6, "another text under the same id"),
    (None, "a text without an id"),
    (7, generate_text(7, 40_000)),
    (8, "a" * 100_000),
]


def create_documents_df(spark, records, **extra):
    """Create a DataFrame from (doc_id, text) pairs, with any extra string columns passed as lists."""
    ids, texts = zip(*records) if records else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(
        pa.table(
            columns | {name: pa.array(v, pa.string()) for name, v in extra.items()}
        )
    )


def create_edge_case_documents_df(spark):
    """Create a DataFrame of the edge-case rows, with extra columns whose names conflict with operator columns."""
    return create_documents_df(
        spark,
        EDGE_CASE_ROWS,
        **dict.fromkeys(CONFLICTING_COLUMNS, ["mine"] * len(EDGE_CASE_ROWS)),
    )


def collect_as_dicts(df) -> list[dict]:
    """Collect the rows of a DataFrame as dicts."""
    return df.toArrow().to_pylist()


def assert_preserves_extra_columns(df, replaced=()) -> None:
    """Assert that the edge-case row count and extra columns (except `replaced`) are intact and column names are unique."""
    records = collect_as_dicts(df)
    assert len(records) == len(EDGE_CASE_ROWS) and len(set(df.columns)) == len(
        df.columns
    )
    assert {
        row[name]
        for row in records
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    } == {"mine"}
