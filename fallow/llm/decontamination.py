"""Detect benchmark passages in a corpus and remove either the passages or the documents containing them.

Text is split into words on ASCII punctuation, space and control characters, and A-Z is lowercased.
A window is an n-gram of `window_words` words from an item, or the entire item if it is shorter.
Only built-in SQL functions are used. Texts are scanned map-side, and only hits are shuffled.
"""

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from fallow.llm.frames import (
    document_key,
    filter_documents_by_keys,
    get_unique_column_name,
)
from fallow.storage.scratch import materialize

SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# All non-separator characters, for use inside a regex character class.
_WORD_CHARS = r"a-zA-Z0-9\x80-\x{10FFFF}"

# Per-row overhead of a broadcast hash table, excluding string data.
_ROW_OVERHEAD_BYTES = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    broadcast_bytes: int = 2**28,
) -> DataFrame:
    """Find the words in each document that are covered by a matching benchmark window.

    Null or empty text has no words in either table. Duplicate rows count as one document, while different
    texts with the same id are evaluated separately. Items with a null id produce hits but are not listed.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        benchmark: DataFrame with `item_id` and `text` columns. An empty benchmark produces no hits.
        window_words: Number of consecutive words that must match.
        min_hit_percent: Percentage of matched words at which a document is contaminated. Requires at least one hit.
        broadcast_bytes: Size budget per broadcast. Larger benchmarks are matched in multiple passes.

    Returns:
        A DataFrame with `document` (the key), `doc_id`, `n_words`, `n_hit`, `item_ids` (sorted strings),
        `contaminated` and `spans`: runs of matched words, from word index `start` to `end` (exclusive).
    """
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    row_bytes = (
        2 * octet_length("window")
        + octet_length(to_json("item_ids"))
        + _ROW_OVERHEAD_BYTES
    )
    total_bytes, min_length = windows.agg(F.sum(row_bytes), F.min("length")).first()
    n_passes = ceil((total_bytes or 1) / broadcast_bytes)
    pass_id = pmod(xxhash64("window"), lit(n_passes))
    scans = [
        _scan(docs, windows.filter(pass_id == i), min_length or window_words)
        for i in range(n_passes)
    ]
    # Materialize all but the last pass so that only one broadcast is in use at a time.
    hits = reduce(DataFrame.unionByName, [*map(materialize, scans[:-1]), scans[-1]])

    per_document = hits.groupBy("document").agg(
        F.max("n_words").cast("long").alias("n_words"),
        _sorted_union("positions").alias("positions"),
        _sorted_union("item_ids").alias("item_ids"),
    )
    n_hit = size("positions").cast("long")
    return per_document.select(
        "document",
        "document.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "item_ids",
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
        _runs(col("positions")).alias("spans"),
    )


def remove_contaminated_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the documents that `find_contamination` flagged as contaminated, leaving other rows unchanged."""
    return filter_documents_by_keys(
        docs, findings.filter("contaminated").select("document"), "left_anti"
    )


def remove_contaminated_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from `text`, keeping every row of `docs`."""
    key, spans, tokens = (
        get_unique_column_name(docs, name) for name in ("document", "spans", "pieces")
    )
    hits = materialize(
        findings.filter("n_hit > 0").select(
            col("document").alias(key), col("spans").alias(spans)
        )
    )
    has_hits = col(spans).isNotNull()
    tokenized = docs.join(hits, document_key() == col(key), "left").withColumn(
        tokens,
        when(
            has_hits,
            regexp_extract_all("text", lit(f"[{_WORD_CHARS}]+[^{_WORD_CHARS}]*"), 0),
        ),
    )
    clean_segments = zip_with(
        array_prepend(col(spans)["end"], 0),
        array_append(col(spans)["start"], size(tokens)),
        lambda start, end: array_join(F.slice(tokens, start + 1, end - start), ""),
    )
    cleaned = concat(
        regexp_extract("text", f"^[^{_WORD_CHARS}]*", 0), array_join(clean_segments, "")
    )
    return tokenized.withColumn(
        "text", when(has_hits, cleaned).otherwise(col("text"))
    ).drop(key, spans, tokens)


def _split_words() -> Column:
    """Split `text` into words, mapping separators to spaces as that is much faster than matching a regex class."""
    text = coalesce("text", lit(""))
    normalized = translate(
        text, ascii_uppercase + SEPARATORS, ascii_lowercase + " " * len(SEPARATORS)
    )
    return array_remove(split(normalized, " "), "").alias("words")


def _explode_words(df: DataFrame) -> DataFrame:
    # An inner explode would make the optimizer add a filter that splits each text a second time.
    return df.select("*", posexplode_outer("words").alias("start", "word"))


def _slice_words(count: Column | int) -> Column:
    return F.slice("words", col("start") + 1, count)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    length = least(size("words"), lit(window_words))
    return (
        _explode_words(benchmark.select(col("item_id").cast("string"), _split_words()))
        .filter(coalesce(col("start") + length <= size("words"), lit(False)))
        .groupBy(
            array_join(_slice_words(length), " ").alias("window"),
            length.alias("length"),
        )
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _scan(docs: DataFrame, windows: DataFrame, prefix_words: int) -> DataFrame:
    """Return a row per verified match, plus a row for the start of each document to carry its word count.

    Each position needs only one lookup in a hash set of window prefixes, regardless of window length.
    """
    prefix_hash = xxhash64(F.slice(split("window", " "), 1, prefix_words))
    prefixes = broadcast(
        windows.select(prefix_hash.alias("opening"), "length").distinct()
    )
    candidates = (
        _explode_words(docs.select(document_key().alias("document"), _split_words()))
        .join(prefixes, xxhash64(_slice_words(prefix_words)) == col("opening"), "left")
        .withColumn(
            "length", when(col("start") + col("length") <= size("words"), col("length"))
        )
        .filter(col("length").isNotNull() | (zeroifnull("start") == 0))
    )
    passage = array_join(_slice_words(col("length")), " ")
    verified = candidates.join(
        broadcast(windows.drop("length")), passage == col("window"), "left"
    )
    positions = when(
        col("window").isNotNull(), sequence("start", col("start") + col("length") - 1)
    )
    return verified.select(
        "document",
        size("words").alias("n_words"),
        positions.alias("positions"),
        "item_ids",
    )


def _sorted_union(array_col: str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(array_col))))


def _runs(positions: Column) -> Column:
    next_positions = transform(positions, lambda position: position + 1)
    return zip_with(
        array_except(positions, next_positions),
        array_except(next_positions, positions),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
