"""Join and sampling helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    create_map,
    lit,
    pmod,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from fallow.storage.scratch import materialize_and_count

# Half a million rows with a few numeric columns fit in a broadcast of under 64 MB.
MAX_BROADCAST_ROWS = 500_000

MAX_CLASSES = 1000


def document_key() -> Column:
    """Build a composite document key from `doc_id` and the hash of `text`.

    Duplicate rows share a key, different texts with the same id do not, and joins on the key are null-safe.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def get_unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def array_literal(values: list, element_type: str) -> Column:
    """Build an array of numbers or comma-free strings from one literal, so its length does not slow query planning."""
    string_array = split(lit(",".join(map(str, values))), ",") if values else array()
    return string_array.cast(f"array<{element_type}>")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize fixed-width rows for a broadcast join if the row count allows, or a shuffle join otherwise."""
    materialized, count = materialize_and_count(df)
    return broadcast(materialized) if count <= MAX_BROADCAST_ROWS else materialized


def filter_documents_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a semi or anti join against a single column of `document_key` values."""
    key_col = get_unique_column_name(docs, "document")
    return docs.join(
        materialize_for_join(keys.toDF(key_col)), document_key() == col(key_col), how
    )


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join materialized `rows` to a `table` with one row per key, salting the join key to avoid skew.

    The table is replicated only for the (key, salt) pairs that occur, so its row count never exceeds that of `rows`.
    """
    salt = get_unique_column_name(rows, "salt")
    salted = rows.withColumn(
        salt, pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows)))
    )
    replicated = salted.select(key, salt).distinct().join(table, key)
    return salted.join(replicated, [key, salt], "left").drop(salt)


def balanced_sample(rows: DataFrame, label: str, size: int) -> DataFrame:
    """Sample about `size` labelled rows (or all, if fewer), balanced across classes as far as their sizes allow.

    Rows are selected by the hash of `doc_id`, so sampling is deterministic and does not read the text.
    The sample exceeds `size` only if the last sampled id is duplicated.
    """
    labelled = rows.filter(col(label).isNotNull())
    class_counts = labelled.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} different values")
    if sum(count for _, count in class_counts) <= size:
        return labelled
    class_size = create_map(*(lit(value) for pair in class_counts for value in pair))[
        col(label)
    ]
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 1).cast("double") * class_size
    smallest_keys = (
        labelled.select(sample_key.alias("draw")).orderBy("draw").limit(size)
    )
    return labelled.filter(sample_key <= smallest_keys.agg(F.max("draw")).first()[0])
