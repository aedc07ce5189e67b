"""Incrementally maintain a per-user table of login and onboarding timestamps."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, trunc, unix_micros

from fallow.functions.clock import start_of_day, utc_day
from fallow.operators.signals import (
    MERGE_SIGNAL_HISTORY_SQL,
    SIGNAL_HISTORY_SCHEMA,
    build_signal_history,
)
from fallow.policy import Policy
from fallow.storage.runs import AggregateTable
from fallow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SIGNALS = "activity_signals"


def open_signal_table(warehouse: Warehouse, policy: Policy) -> AggregateTable:
    """Open the signal table, which starts empty and is pinned to the action lists it was created with."""
    warehouse.pin(SIGNALS, policy.action_terms)
    return AggregateTable(
        warehouse, SIGNALS, SIGNAL_HISTORY_SCHEMA, MERGE_SIGNAL_HISTORY_SQL
    )


def merge_pending_batches(
    audit_df: DataFrame, policy: Policy, warehouse: Warehouse, period: str = "quarter"
) -> DataFrame:
    """Merge the audit log in one batch per `ingested_at` period, oldest first, and return the signal table.

    Each batch's ID (period start and row count) is committed together with its data. The last merged period is
    merged again if it has received new rows. Earlier periods are treated as complete and excluded from the scan.
    """
    signal_table = open_signal_table(warehouse, policy)
    if last_batch_id := signal_table.note:
        audit_df = audit_df.filter(
            col("ingested_at")
            >= start_of_day(date.fromisoformat(last_batch_id.rpartition("-")[0]))
        )
    ingested_micros = unix_micros("ingested_at")
    batches_df = audit_df.groupBy(trunc(utc_day("ingested_at"), period)).agg(
        count("*"), F.max(ingested_micros)
    )
    for period_start, row_count, max_ingested_micros in sorted(batches_df.collect()):
        if (batch_id := f"{period_start}-{row_count}") == last_batch_id:
            log.info("batch %s was merged before", batch_id)
            continue
        in_period = col("ingested_at").between(
            start_of_day(period_start), timestamp_micros(lit(max_ingested_micros))
        )
        signal_table.add(
            build_signal_history(audit_df.filter(in_period), policy), note=batch_id
        )
        log.info("batch %s is merged", batch_id)
    return signal_table.current()
