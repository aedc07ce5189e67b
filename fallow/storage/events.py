"""A date-partitioned event table, deduplicated by event ID regardless of how late or how often an event arrives."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, nullif, unix_date
from pyspark.sql.types import StructType

from fallow.operators.skew import apply_bloom_filter, sifted
from fallow.storage.folder import SharedFolder
from fallow.storage.runs import Runs, any_of, build_key_range_filter, get_slot_ranges
from fallow.storage.scratch import materialize_and_count
from fallow.storage.warehouse import Warehouse, repartition_for_write


class EventTable:
    """An event table that deduplicates inserts against a separate, sorted index of event IDs.

    A duplicate may have a different timestamp, so lookups always use the index rather than the event data.
    If a load was interrupted between the table write and the index write, the index is rebuilt on initialization.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType) -> None:
        self._warehouse = warehouse
        self._name = name
        self._columns = schema.names
        self._index = Runs.sorted_by(
            "event_id", warehouse, f"{name}_ids", "event_id string"
        )
        self._loads_begun = SharedFolder(
            warehouse.spark, f"{warehouse.location}/_loads/{name}"
        )
        existing_df = warehouse.declare(name, schema, partition_by="event_date")
        index_may_be_stale = not self._index.steps_done or self._loads_begun.holds(
            str(self._index.steps_done)
        )
        if index_may_be_stale and warehouse.has_partitions(name):
            self._index.add(existing_df, replace=True)

    def insert_new(
        self,
        df: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame],
        counted: DataFrame | None = None,
    ) -> int:
        """Append the events that are not yet in the table and return their count.

        New events are identified using only the ID and date. Rows with a new, unique ID are shuffled only by date
        for the write. Rows that the Bloom filter cannot confirm as new and unique first go through `deduplicate`
        and an exact join against the new IDs.

        If the source can gain rows between Spark queries, pass `counted` with the `rows` count per `event_date`
        taken before this call. IDs that arrive after the ID aggregation are then deferred to the next load.
        """
        df = df.filter(col("event_id").isNotNull())
        id_stats, new_count = materialize_and_count(self._tally(df), ~col("stored"))
        if new_count:
            new_ids = id_stats.filter(~col("stored"))
            ids_to_check = id_stats.filter(col("stored") | col("repeated")).select(
                "event_id"
            )
            if counted is not None:
                ids_to_check = ids_to_check.union(_get_ids_on_growing_days(df, counted))
            new_ids_to_check, _ = sifted(
                new_ids.select("event_id"), ids_to_check, "event_id"
            )
            possible_duplicates_df, unique_df = sifted(df, ids_to_check, "event_id")
            # Pre-filtering existing events costs extra passes over the IDs, so skip it when the table is empty.
            if self._index.steps_done:
                day_filter = _build_day_filter(new_ids)
                possible_duplicates_df = apply_bloom_filter(
                    possible_duplicates_df.filter(day_filter),
                    new_ids_to_check,
                    "event_id",
                )
                unique_df = unique_df.filter(day_filter)
            deduplicated_df = deduplicate(possible_duplicates_df).join(
                new_ids_to_check, "event_id", "left_semi"
            )
            new_events = deduplicated_df.select(self._columns).union(
                unique_df.select(self._columns)
            )
            self._loads_begun.mark(str(self._index.steps_done))
            self._warehouse.append(
                self._name, repartition_for_write(new_events, "event_date")
            )
            self._index.add(new_ids)
        return new_count

    def _tally(self, df: DataFrame) -> DataFrame:
        """Return each ID's first day, last day (null if the same), and `repeated` and `stored` flags."""
        day = unix_date("event_date")
        id_stats = df.groupBy("event_id").agg(
            F.min(day).alias("first_day"),
            nullif(F.max(day), F.min(day)).alias("last_day"),
            (count("*") > 1).alias("repeated"),
        )
        if not self._index.steps_done:
            return id_stats.withColumn("stored", lit(False))
        existing_ids = apply_bloom_filter(
            self._index.read().filter(build_key_range_filter(df, "event_id")),
            df,
            "event_id",
        )
        joined_df = id_stats.join(
            existing_ids.withColumn("stored", lit(True)), "event_id", "left"
        )
        return joined_df.withColumn("stored", col("stored").isNotNull())


def _get_ids_on_growing_days(df: DataFrame, counted: DataFrame) -> DataFrame:
    """Return the event IDs of days whose row count at read time differs from `counted`, as in a live table."""
    daily_counts = df.groupBy("event_date").agg(count("*").alias("rows"))
    changed_days = daily_counts.join(counted, daily_counts.columns, "left_anti")
    return df.join(broadcast(changed_days), "event_date", "left_semi").select(
        "event_id"
    )


def _build_day_filter(id_stats: DataFrame) -> Column:
    """Build a date predicate that covers every row of the IDs in `id_stats`."""
    multi_day_range = (
        id_stats.filter(col("last_day").isNotNull())
        .agg(F.min("first_day"), F.max("last_day"))
        .dropna()
    )
    day_ranges = [
        *get_slot_ranges(id_stats, col("first_day")),
        *multi_day_range.collect(),
    ]
    return any_of(
        unix_date("event_date").between(*day_range) for day_range in day_ranges
    )
