"""Skew-resistant joins and window operations for data with hot keys.

A single integration account can produce a third of an audit log, so no job may send all rows of
an email, a workspace or a cohort to one task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from fallow.functions.clock import time_bucket
from fallow.storage.scratch import materialize

# Gives about 50,000 buckets per year: enough to spread out even the busiest account's events,
# yet few enough for a single task to process one row per bucket.
TIME_BUCKET_SECONDS = 600

# Number of rows sampled as bucket split points. Even a burst is split into sub-buckets of about 0.1% of all rows.
NUM_SPLIT_POINTS = 1024

# Maximum rows (two longs each) in a Bloom filter, regardless of the number of keys. Must be a power of two.
BLOOM_FILTER_WORDS = 2**20

# An aggregate function (F.sum, F.min or F.max) and its input column.
AggregateSpec = tuple[Callable[[str], Column], str]

_COMBINE = {
    F.sum: lambda left, right: zeroifnull(left) + zeroifnull(right),
    F.min: least,
    F.max: greatest,
}


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a `lookup` table with one or a few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle
    and no downstream step relies on the join's partitioning. A join next to an aggregation on the same
    key meets neither condition. Adding the key's hash to the join keys forces dedicated shuffles, so
    skewed partitions can always be split. Spark still broadcasts `lookup` if it is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Cast first: equal values produce the same hash only if they have the same type.
    key_hash = xxhash64(
        *(col(key).try_cast(dtype) for key, dtype in rows.dtypes if key in keys)
    ).alias("_key_hash")
    joined = rows.select("*", key_hash).join(
        lookup.select("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def mark(rows: DataFrame, members: DataFrame, on: str, flag: str) -> DataFrame:
    """Add a boolean column `flag` indicating whether the row's key is in `members`, which may contain duplicates."""
    joined = skew_safe_join(
        rows, members.select(on).distinct().withColumn(flag, lit(True)), on
    )
    return joined.withColumn(flag, col(flag).isNotNull())


def apply_bloom_filter(
    rows: DataFrame,
    wanted: DataFrame,
    *key: Column | str,
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return all rows whose key is in `wanted`, plus some false positives, without shuffling `rows`.

    Each key sets three bits in one 64-bit word of the Bloom filter. The filter's size is bounded, so it
    is always safe to broadcast. The false positive rate is about 5% at ten million keys; far more keys
    only make the filter less selective. The key must have the same type on both sides.
    """
    probe_cols, bloom_filter = _build_bloom_filter(wanted, key, words)
    all_set = col("_set").bitwiseAND(col("_bits")) == col("_bits")
    return (
        rows.select("*", *probe_cols)
        .join(bloom_filter, "_word")
        .filter(all_set)
        .select(*rows.columns)
    )


def sifted(
    rows: DataFrame,
    wanted: DataFrame,
    *key: Column | str,
    words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that pass `apply_bloom_filter` and those whose key is definitely not in `wanted`."""
    probed = mark_possible(rows, wanted, *key, flag="_passes", words=words)
    passes = col("_passes")
    return probed.filter(passes).select(*rows.columns), probed.filter(~passes).select(
        *rows.columns
    )


def mark_possible(
    rows: DataFrame,
    wanted: DataFrame,
    *key: Column | str,
    flag: str,
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add a boolean column `flag` indicating whether each row passes `apply_bloom_filter`, in a single scan."""
    probe_cols, bloom_filter = _build_bloom_filter(wanted, key, words)
    all_set = zeroifnull("_set").bitwiseAND(col("_bits")) == col("_bits")
    return (
        rows.select("*", *probe_cols)
        .join(bloom_filter, "_word", "left")
        .select(*rows.columns, all_set.alias(flag))
    )


def _build_bloom_filter(
    wanted: DataFrame, key: Sequence[Column | str], words: int
) -> tuple[Sequence[Column], DataFrame]:
    """Return the probe columns (`_word`, `_bits`) and a broadcast filter of `wanted` with a `_set` bitmask per word."""
    key_hash = xxhash64(*key)
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", one, position) for position in positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    probe_cols = key_hash.bitwiseAND(words - 1).alias("_word"), bitmask.alias("_bits")
    return probe_cols, broadcast(
        wanted.select(*probe_cols).groupBy("_word").agg(bit_or("_bits").alias("_set"))
    )


def bloom_filtered_join(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Run an inner `skew_safe_join`, applying a Bloom filter to `rows` before the shuffle. Use when few rows match."""
    return skew_safe_join(
        apply_bloom_filter(rows, lookup, *keys), lookup, keys, "inner"
    )


def first_per_group(
    rows: DataFrame, key: str, order: Sequence[Column | str], count: int, rank: str
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based row number in the column `rank`.

    Spark pushes the row number limit down to each task before the shuffle, so no task has to
    collect an entire group.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= count)


def stretch_of(timestamp: Column | str) -> Column:
    """Return the time bucket to pass as `bucket` to the window operations below when ordering by time."""
    return time_bucket(timestamp, TIME_BUCKET_SECONDS)


def with_lag(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    value_col: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add `output_col` with the previous row's `value_col` for the same key. `value_col` must not contain nulls.

    `bucket` must divide the sort order into contiguous ranges; large buckets are split further. The lag is computed
    within each sub-bucket, and only its first and last rows go through a window partitioned by `key` alone.
    """
    sort_cols = [desc(column) if descending else asc(column) for column in order]
    bucket_window = Window.partitionBy(key, bucket, "_part").orderBy(*sort_cols)
    key_window = Window.partitionBy(key).orderBy(*sort_cols)
    bucketed = with_sub_bucket(rows, key, order, bucket, "_part")
    lagged = bucketed.withColumns(
        {
            output_col: lag(value_col).over(bucket_window),
            "_last": lead(value_col).over(bucket_window).isNull(),
        }
    )
    is_first_in_bucket = col(output_col).isNull()
    first_rows = (
        lagged.filter(is_first_in_bucket | col("_last"))
        .withColumn("_carried", lag(value_col).over(key_window))
        .filter(is_first_in_bucket)
        .select(*rows.columns, col("_carried").alias(output_col))
    )
    return (
        lagged.filter(~is_first_in_bucket)
        .drop("_part", "_last")
        .unionByName(first_rows)
    )


def with_sub_bucket(
    rows: DataFrame, key: str, order: Sequence[str], bucket: Column, output_col: str
) -> DataFrame:
    """Add a sub-bucket id as `output_col`, splitting each key's buckets into contiguous ranges of the sort order.

    A fixed number of rows are sampled as split points, so buckets are split in proportion to their size and
    the split points are always small enough to broadcast. Sampling only affects balance: every row gets an id.
    """
    materialized = materialize(rows)
    sort_key = struct(*order)
    bucket_key = struct(key, bucket.alias("bucket"))
    row_keys = materialized.select(bucket_key.alias("_home"), sort_key.alias("_from"))
    bucket_window = Window.partitionBy("_home").orderBy("_from")
    split_points = (
        row_keys.orderBy(xxhash64("_home", "_from"))
        .limit(NUM_SPLIT_POINTS)
        .withColumns(
            {
                output_col: F.row_number().over(bucket_window),
                "_until": lead("_from").over(bucket_window),
            }
        )
    )
    in_range = (
        (bucket_key == col("_home"))
        & (sort_key >= col("_from"))
        & coalesce(sort_key < col("_until"), lit(True))
    )
    joined = materialized.join(broadcast(materialize(split_points)), in_range, "left")
    return joined.select(*rows.columns, zeroifnull(output_col).alias(output_col))


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    bucket: Column,
    up_to: Mapping[str, AggregateSpec],
    beyond: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Add running aggregates per key: `up_to` over the preceding and current rows, `beyond` over the following rows.

    Keys must be non-null, `position` unique within a key, and `bucket` non-decreasing in `position`. Each
    bucket is aggregated independently and then offset by the subtotals of the key's other buckets, so only
    one row per bucket goes through a window partitioned by `keys` alone.
    """
    specs = [(name, spec, asc, Window.currentRow) for name, spec in up_to.items()]
    specs += [(name, spec, desc, -1) for name, spec in (beyond or {}).items()]

    subtotals, offsets, results = [], [], []
    for name, (agg_func, column), direction, frame_end in specs:
        key_window = Window.partitionBy(*keys).orderBy(direction("_bucket"))
        bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(
            direction(position)
        )
        offset = agg_func(name).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        local_total = agg_func(column).over(
            bucket_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        subtotals.append(agg_func(column).alias(name))
        offsets.append(offset.alias(f"_{name}"))
        results.append(_COMBINE[agg_func](local_total, col(f"_{name}")).alias(name))

    bucketed = rows.withColumn("_bucket", bucket)
    bucket_offsets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*subtotals)
        .select(*keys, "_bucket", *offsets)
    )
    return bucketed.join(bucket_offsets, [*keys, "_bucket"]).select(
        *rows.columns, *results
    )
