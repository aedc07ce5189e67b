"""Partition documents into size-balanced shards using histogram sort (Kalé and Krishnan, ICPP 1993).

Documents are sorted by text hash and then by id hash, which interleaves all sources and keeps
duplicates adjacent. Each histogram pass scans only keys and sizes, counting the exact bytes below
candidate boundaries to refine them; the full documents are shuffled once. All row-level processing
uses built-in SQL functions.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    get,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from fallow.llm.frames import (
    array_literal,
    get_shuffle_partitions,
    get_unique_column_name,
)
from fallow.storage.scratch import materialize

KEY_SPACE = 2**128
KEYS_PER_TEXT = 2**64

# Each pass divides this probe budget among the unresolved boundaries, subject to a per-boundary minimum.
PROBES_PER_PASS = 1024
MIN_PROBES_PER_BOUNDARY = 8

# Tolerance multiplier applied when it keeps duplicates of a text in the same partition.
DUPLICATE_SLACK = 10

# The range partitions used for sorting only need to be roughly balanced.
RANGE_TOLERANCE = 0.1


class Bucket(NamedTuple):
    """Key range, byte size and row count of the rows between two adjacent probes."""

    first_key: int
    last_key: int
    size: int
    rows: int

    def is_worth_cutting(self, error_bytes: float, tolerance_bytes: float) -> bool:
        """Return whether to split this bucket, given that its nearest edge is `error_bytes` from the target."""
        is_single_text = (
            self.first_key // KEYS_PER_TEXT == self.last_key // KEYS_PER_TEXT
        )
        return self.rows > 1 and error_bytes > tolerance_bytes * (
            DUPLICATE_SLACK if is_single_text else 1
        )


class Splitter(NamedTuple):
    """A partition's inclusive lower-bound key and the number of rows with a smaller key."""

    key: int
    rows_below: int


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add `size` (UTF-8 bytes plus one), `shard` and `slot` (contiguous index within the shard) columns.

    Each boundary is within `tolerance` (a fraction of the shard size) of its target, or as close as document
    sizes allow. Duplicate texts are split across shards only to avoid an error of ten times that. Each shard
    is sorted by multiple tasks, and the result is independent of both the task count and the input order.

    Null text has size one, and a null id is treated as a regular id. Rows with the same id and text get
    consecutive slots, unless there are so many that a boundary must split them; only then can the input
    layout shift that boundary, within its tolerance. With fewer documents than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col = get_unique_column_name(docs, "key")
    partition_col = get_unique_column_name(docs, "part")
    sort_key = concat(_hex_hash("text"), _hex_hash("doc_id"))
    keyed_df = docs.withColumns(
        {key_col: sort_key, "size": zeroifnull(octet_length("text")).cast("long") + 1}
    )
    while True:
        sizes_df = materialize(keyed_df.select(col(key_col).alias("key"), "size"))
        shard_splitters, shard_tied_keys = find_splitters(
            sizes_df, num_shards, tolerance
        )
        range_splitters, range_tied_keys = find_splitters(
            sizes_df, get_shuffle_partitions(docs), RANGE_TOLERANCE
        )
        if not (tied_keys := shard_tied_keys | range_tied_keys):
            break
        keyed_df = _salt_tied_keys(keyed_df, key_col, sorted(tied_keys))

    shard_starts = [Splitter(0, 0), *shard_splitters]
    ranges = sorted({*shard_starts, *range_splitters})
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in ranges]
    slot_offsets = [
        start.rows_below - shard_starts[shard_id].rows_below
        for start, shard_id in zip(ranges, shard_ids)
    ]

    partitioned_df = _with_rank(
        keyed_df, key_col, [start.key for start in ranges[1:]], partition_col
    ).repartitionById(len(ranges), partition_col)
    index_in_range = (
        row_number().over(Window.partitionBy(partition_col).orderBy(key_col)) - 1
    )
    return partitioned_df.withColumns(
        {
            "shard": array_literal(shard_ids, "int")[col(partition_col)],
            "slot": array_literal(slot_offsets, "long")[col(partition_col)]
            + index_in_range,
        }
    ).drop(key_col, partition_col)


def write_shards(
    docs: DataFrame, path: str, num_shards: int, tolerance: float = 0.001
) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = assign_shards(docs, num_shards, tolerance).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def find_splitters(
    sizes_df: DataFrame, num_partitions: int, tolerance: float
) -> tuple[list[Splitter], set[int]]:
    """Find boundaries that split rows of `key` (32 hex digits) and `size` into size-balanced partitions.

    Also return the tied keys, at most one per boundary, shared by too many rows to meet the tolerance.
    """
    probes = _generate_probes(
        0, KEY_SPACE - 1, max(PROBES_PER_PASS, MIN_PROBES_PER_BOUNDARY * num_partitions)
    )
    while buckets := _compute_histogram(sizes_df, sorted(probes)):
        bytes_below = [0, *accumulate(bucket.size for bucket in buckets)]
        rows_below = [0, *accumulate(bucket.rows for bucket in buckets)]
        keys = [*(bucket.first_key for bucket in buckets), KEY_SPACE - 1]
        partition_bytes = bytes_below[-1] / num_partitions

        splitters, probes, unresolved = [], set(), Counter()
        for target in (partition_bytes * i for i in range(1, num_partitions)):
            bucket_idx = bisect_right(bytes_below, target) - 1
            error_bytes, edge = min(
                (abs(bytes_below[edge] - target), edge)
                for edge in (bucket_idx, bucket_idx + 1)
            )
            splitters.append(Splitter(keys[edge], rows_below[edge]))
            probes.update(keys[bucket_idx : bucket_idx + 2])
            if buckets[bucket_idx].is_worth_cutting(
                error_bytes, tolerance * partition_bytes
            ):
                unresolved[buckets[bucket_idx]] += 1
        if all(bucket.first_key == bucket.last_key for bucket in unresolved):
            return splitters, {bucket.first_key for bucket in unresolved}
        probes_per_boundary = max(
            MIN_PROBES_PER_BOUNDARY, PROBES_PER_PASS // unresolved.total()
        )
        for bucket, num_boundaries in unresolved.items():
            probes |= _generate_probes(
                bucket.first_key, bucket.last_key, probes_per_boundary * num_boundaries
            )
    return [], set()


def _hex_hash(*columns: Column | str) -> Column:
    return lpad(F.hex(xxhash64(*columns)), 16, "0")


def _to_hex_array(keys: Sequence[int]) -> Column:
    return array_literal([f"{key:032X}" for key in keys], "string")


def _salt_tied_keys(df: DataFrame, key_col: str, tied_keys: Sequence[int]) -> DataFrame:
    """Salt tied keys per row, preserving the text hash prefix. Salted rows are materialized to keep their keys stable."""
    is_tied = array_contains(_to_hex_array(tied_keys), col(key_col))
    salted_key = concat(
        substring(key_col, 1, 16), _hex_hash(key_col, monotonically_increasing_id())
    )
    return df.filter(~is_tied).union(
        materialize(df.filter(is_tied).withColumn(key_col, salted_key))
    )


def _generate_probes(first_key: int, last_key: int, count: int) -> set[int]:
    """Return evenly spaced keys, aligned to text hash boundaries unless the range covers a single text."""
    alignment = (
        KEYS_PER_TEXT if first_key // KEYS_PER_TEXT < last_key // KEYS_PER_TEXT else 1
    )
    return {
        (first_key + (last_key - first_key) * i // count) // alignment * alignment
        for i in range(1, count + 1)
    }


def _compute_histogram(sizes_df: DataFrame, probes: Sequence[int]) -> list[Bucket]:
    """Return the non-empty buckets in key order. There are at most `len(probes) + 1`."""
    histogram_df = (
        _with_rank(sizes_df, "key", probes, "bucket")
        .groupBy("bucket")
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    )
    return sorted(
        Bucket(int(first, 16), int(last, 16), size, rows)
        for _, first, last, size, rows in histogram_df.collect()
    )


def _with_rank(
    df: DataFrame, key_col: str, boundaries: Sequence[int], rank_col: str
) -> DataFrame:
    """Add the number of sorted boundaries at or below the key, using a binary search with one projection per step."""
    bounds = _to_hex_array(boundaries)
    df = df.withColumn(rank_col, lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate = col(rank_col) + 2**bit
        df = df.withColumn(
            rank_col,
            when(get(bounds, candidate - 1) <= col(key_col), candidate).otherwise(
                col(rank_col)
            ),
        )
    return df
