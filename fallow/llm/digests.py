"""Streaming SHA-256 digests of texts split across rows, without loading a whole text into memory."""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from fallow.llm.batches import map_partitions


def compute_ordered_digests(
    parts: DataFrame,
    key: str,
    order_by: Sequence[str],
    flag_col: str,
    text_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Aggregate by key, returning the hex digest of each concatenated text column and the total of each sum column.

    Keys whose parts are contiguous and ordered are hashed within their partition. All other keys must have
    `flag_col` set on every row, and only their texts are shuffled. SHA-256 cannot be parallelized, so each such
    key streams through a single task in batches. The key may be null; `text_cols` and `sum_cols` values may not.
    """

    def aggregate_group(rows: Iterator[dict]) -> dict:
        digests = {name: sha256() for name in text_cols}
        sums = dict.fromkeys(sum_cols, 0)
        for row in rows:
            for name in text_cols:
                digests[name].update(row[name].encode())
            for name in sum_cols:
                sums[name] += row[name]
        return (
            row | sums | {name: digest.hexdigest() for name, digest in digests.items()}
        )

    def aggregate_by_flag(df: DataFrame, needs_shuffle: bool) -> DataFrame:
        def aggregate_partition(rows: Iterator[dict]) -> Iterator[dict]:
            for (_, flag), group in groupby(rows, itemgetter(key, flag_col)):
                yield from [aggregate_group(group)] if flag == needs_shuffle else group

        return map_partitions(df, aggregate_partition, parts.schema)

    shuffled = (
        aggregate_by_flag(parts, needs_shuffle=False)
        .repartition(key)
        .sortWithinPartitions(key, *order_by)
    )
    return aggregate_by_flag(shuffled, needs_shuffle=True).drop(flag_col, *order_by)
