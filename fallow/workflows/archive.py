"""Ingest delivered audit files and archive events beyond the audit table's retention period."""

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from fallow.operators.log_health import count_rows_by_day
from fallow.operators.skew import (
    first_per_group,
    skew_safe_join,
    mark,
    mark_possible,
    apply_bloom_filter,
)
from fallow.sources.delivery import distinct_events, parse_lines, get_rejected_lines
from fallow.storage.events import EventTable
from fallow.storage.merge import MergeTable
from fallow.storage.scratch import materialize, materialize_and_count
from fallow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

DELIVERED_EVENTS = "delivered_events"
QUARANTINE = "rejected_lines"
ARCHIVE = "audit_archive"
ARCHIVED_DAYS = "archived_log_days"


@dataclass(frozen=True)
class LoadReport:
    """Counts of inserted, duplicate and rejected lines for one load. Every line is counted exactly once."""

    kept: int
    repeated: int
    rejected: int


def store_parsed_lines(parsed: DataFrame, output: Warehouse) -> int:
    """Quarantine newly rejected lines, insert new events, and return the number of events inserted.

    `parsed` is read several times, so it must be materialized and must not change between reads.
    """
    rejected = get_rejected_lines(parsed)
    quarantined = apply_bloom_filter(
        output.declare(QUARANTINE, rejected.schema).select("line_id"),
        rejected,
        "line_id",
    )
    output.append(
        QUARANTINE,
        skew_safe_join(rejected, quarantined.distinct(), "line_id", "left_anti"),
    )
    event_table = EventTable(output, DELIVERED_EVENTS, distinct_events(parsed).schema)
    return event_table.insert_new(
        parsed.filter(col("reason").isNull()), distinct_events
    )


def ingest_lines(lines: DataFrame, output: Warehouse) -> LoadReport:
    """Ingest delivered lines. Events already in the table are counted as duplicates (`repeated`)."""
    parsed, rejected_count = _parse_and_materialize(lines)
    inserted_count = store_parsed_lines(parsed, output)
    report = LoadReport(
        inserted_count,
        repeated=parsed.count() - rejected_count - inserted_count,
        rejected=rejected_count,
    )
    log.info(
        "%d lines kept, %d repeated, %d rejected",
        report.kept,
        report.repeated,
        report.rejected,
    )
    return report


def build_full_history(audit: DataFrame, lines: DataFrame) -> DataFrame:
    """Union the audit log with the delivered events missing from it. The log takes precedence on duplicate ids."""
    parsed, rejected_count = _parse_and_materialize(lines)
    log.info("%d delivered lines are rejected", rejected_count)
    missing_events = materialize(_exclude_stored_events(audit, distinct_events(parsed)))
    return audit.unionByName(missing_events, allowMissingColumns=True)


def backfill_archive(
    audit: DataFrame, lines: DataFrame, output: Warehouse
) -> DataFrame:
    """Archive new audit log events, then new delivered events, and return a daily summary of the archive.

    The archive is append-only, so files for days without new events are untouched. The `origin`
    column records which source supplied each event first.
    """

    def align_to_archive_schema(events: DataFrame) -> DataFrame:
        return (
            audit.limit(0)
            .unionByName(events, allowMissingColumns=True)
            .withColumn("origin", lit("delivery"))
        )

    delivered = materialize(parse_lines(lines).filter(col("reason").isNull()))
    log_events = audit.withColumn("origin", lit("log"))
    archive = EventTable(output, ARCHIVE, log_events.schema)
    _archive_changed_days(log_events, archive, output)
    archive.insert_new(
        align_to_archive_schema(delivered),
        lambda df: align_to_archive_schema(distinct_events(df)),
    )
    return _summarize_archive_by_day(output.read(ARCHIVE), delivered)


def _summarize_archive_by_day(archived: DataFrame, delivered: DataFrame) -> DataFrame:
    """Aggregate the archive by day in a single scan.

    The subtotals retain ids only for log events that may also appear in `delivered`.
    """
    is_from_log = col("origin") == "log"
    subtotals = materialize(
        mark_possible(archived, delivered, "event_id", flag="maybe_delivered")
        .groupBy(
            "event_date",
            when(is_from_log & col("maybe_delivered"), col("event_id")).alias(
                "event_id"
            ),
        )
        .agg(
            count("*").alias("events"),
            count_if(~is_from_log).alias("inserted"),
            F.min("event_time").alias("earliest"),
            F.max("event_time").alias("latest"),
        )
    )
    totals = subtotals.groupBy("event_date").agg(
        F.sum("events").alias("events"),
        F.sum("inserted").alias("inserted"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )
    matched_counts = (
        mark(
            subtotals.filter(col("event_id").isNotNull()),
            delivered,
            "event_id",
            "was_delivered",
        )
        .groupBy("event_date")
        .agg(count_if("was_delivered").alias("matched"))
    )
    return totals.join(matched_counts, "event_date", "left").select(
        "event_date",
        "events",
        "inserted",
        zeroifnull("matched").alias("matched"),
        "earliest",
        "latest",
    )


def _archive_changed_days(
    log_events: DataFrame, archive: EventTable, output: Warehouse
) -> None:
    """Archive the days whose row count has changed since they were last archived.

    The log is append-only, so an unchanged count means the day has no new events.
    """
    archived_days = MergeTable(output, ARCHIVED_DAYS, "event_date date, rows bigint")
    old_counts = dict(archived_days.read().collect())
    new_counts = count_rows_by_day(log_events)
    if changed_days := [
        day for day, row_count in new_counts.items() if old_counts.get(day) != row_count
    ]:
        to_archive = log_events.filter(col("event_date").isin(changed_days))
        counts_df = output.spark.createDataFrame(
            pa.table(
                {"event_date": list(new_counts), "rows": list(new_counts.values())}
            )
        )
        archive.insert_new(
            to_archive,
            lambda df: first_per_group(df, "event_id", ["event_time"], 1, rank="copy"),
            counted=counts_df,
        )
        archived_days.rewrite(archived_days.steps_done, counts_df.coalesce(1))


def _exclude_stored_events(stored: DataFrame, events: DataFrame) -> DataFrame:
    existing_ids = apply_bloom_filter(
        stored.select("event_id"), events, "event_id"
    ).distinct()
    return events.join(existing_ids, "event_id", "left_anti")


def _parse_and_materialize(lines: DataFrame) -> tuple[DataFrame, int]:
    return materialize_and_count(parse_lines(lines), col("reason").isNotNull())
