"""Deduplicate streaming events, regardless of how late a duplicate arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds

from fallow.functions.clock import HOUR, time_bucket
from fallow.operators.skew import apply_bloom_filter
from fallow.storage.runs import Runs, any_of, get_slot_ranges
from fallow.storage.scratch import materialize
from fallow.storage.warehouse import Warehouse


def get_event_time_ranges(events: DataFrame) -> list[tuple[int, int]]:
    """Return hour-aligned (start, end) ranges, in epoch seconds, that cover all event times."""
    hour_ranges = get_slot_ranges(events, time_bucket("event_time", HOUR))
    return [
        (first_hour * HOUR, (last_hour + 1) * HOUR)
        for first_hour, last_hour in hour_ranges
    ]


def deduplicate_across_batches(
    events: DataFrame,
    batch_id: int,
    table: str,
    output: Warehouse,
    time_ranges: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Return the batch's distinct events that were not seen in earlier batches. Must be called for every batch.

    Without a watermark, `dropDuplicates` would keep every ID in executor state indefinitely. Instead, IDs are
    stored sorted by event time. Duplicates share the same event time, so each batch reads only the hours that
    it covers. A batch that is replayed after a restart adds no IDs and returns the same result.
    Callers that already have the result of `get_event_time_ranges` can pass it as `time_ranges` to save a scan.
    """
    seen_index = Runs.sorted_by(
        "second", output, table, "event_id string, second bigint"
    )
    events_with_epoch = events.withColumn("second", unix_seconds("event_time"))
    time_ranges = get_event_time_ranges(events) if time_ranges is None else time_ranges
    time_filter = any_of(
        col("second").between(*time_range) for time_range in time_ranges
    )
    seen_ids = apply_bloom_filter(
        seen_index.read(steps=batch_id).filter(time_filter),
        events_with_epoch,
        "event_id",
    )
    new_events = materialize(
        events_with_epoch.dropDuplicates(["event_id"]).join(
            seen_ids, "event_id", "left_anti"
        )
    )
    if seen_index.steps_done == batch_id:
        seen_index.add(new_events)
    return new_events.select(*events.columns)
