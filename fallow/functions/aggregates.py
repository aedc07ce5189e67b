"""Conditional and string aggregates that have no single built-in Spark equivalent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_set,
    count,
    count_if,
    when,
    xxhash64,
    zeroifnull,
)


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum a column over the rows matching the condition, returning 0 if none match."""
    return zeroifnull(F.sum(when(condition, col(value_col))))


def earliest_if(condition: Column, timestamp_col: str = "event_time") -> Column:
    """Return the earliest timestamp among the rows matching the condition."""
    return F.min(when(condition, col(timestamp_col)))


def latest_if(condition: Column, timestamp_col: str = "event_time") -> Column:
    """Return the latest timestamp among the rows matching the condition."""
    return F.max(when(condition, col(timestamp_col)))


def fraction_if(condition: Column) -> Column:
    """Return the fraction of rows matching the condition."""
    return count_if(condition) / count("*")


def concat_distinct(column: Column | str) -> Column:
    """Return the sorted distinct values, comma-separated. Intended for low-cardinality columns such as actions."""
    return array_join(array_sort(collect_set(column)), ",")


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum for change detection. Scans the rows once without shuffling them."""
    return "{}:{}".format(
        *df.agg(count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38)"))).first()
    )
