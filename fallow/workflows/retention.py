"""Expire old partitions from a copy of the audit log while preserving each user's activity evidence."""

import logging
from collections.abc import Iterable
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from fallow.operators.candidates import find_candidates, with_evidence_impact
from fallow.operators.log_health import count_rows_by_day
from fallow.operators.signals import (
    MERGE_SIGNAL_HISTORY_SQL,
    SIGNAL_HISTORY_SCHEMA,
    get_history_floor,
    get_onboarding_times,
    extract_signal_events,
    build_signal_history,
)
from fallow.operators.skew import mark
from fallow.policy import Policy
from fallow.storage.merge import MergeTable
from fallow.storage.scratch import materialize, materialize_and_count
from fallow.storage.warehouse import Warehouse, repartition_for_write
from fallow.workflows.review import write_candidates
from fallow.workflows.signal_table import open_signal_table

log = logging.getLogger(__name__)

RETAINED_LOG = "retained_log"
EVIDENCE = "expired_evidence"


def copy_log(audit: DataFrame, output: Warehouse) -> None:
    """Sync the date-partitioned copy of the audit log that retention is applied to.

    A partition is overwritten if the source has more rows for that date than the copy, unless it has expired.
    """
    copied_counts = count_rows_by_day(
        output.declare(RETAINED_LOG, audit.schema, partition_by="event_date")
    )
    cutoff = output.first_kept_day(RETAINED_LOG) or date.min
    if changed_days := [
        day
        for day, count in count_rows_by_day(audit).items()
        if day >= cutoff and count > copied_counts.get(day, 0)
    ]:
        output.replace(
            RETAINED_LOG,
            repartition_for_write(
                audit.filter(col("event_date").isin(changed_days)), "event_date"
            ),
        )


def expire_days(
    output: Warehouse,
    policy: Policy,
    retention_days: int = 365,
    earlier_runs: Iterable[date] = (),
) -> DataFrame:
    """Save the evidence from the copy's expired partitions, drop them permanently, and return the evidence table.

    New evidence is merged with that of previous runs and fully written before any partition is dropped, so
    an interruption loses none of it. Only whole date partitions are dropped, and the others are untouched.
    No files are deleted: purging the dropped partitions' directories is left to storage lifecycle rules.

    `earlier_runs` lists as-of dates to backfill first. Each run saves its own evidence and drops its own
    partitions, but all runs share one count of the copy and one scan for each email's latest signal date.
    """
    retained = output.read(RETAINED_LOG)
    evidence = _open_evidence(output, policy)
    cutoffs = [
        policy.on(as_of).days_ago(retention_days)
        for as_of in sorted({*earlier_runs, policy.as_of})
    ]
    event_date = col("event_date")
    row_counts = retained.agg(
        F.count(event_date),
        *(count_if(event_date >= lit(cutoff)) for cutoff in cutoffs),
    ).first()
    signals = extract_signal_events(
        retained.filter(event_date >= lit(cutoffs[0])), policy
    )
    last_signal_dates = materialize(
        signals.groupBy("email").agg(F.max(event_date).alias("event_date"))
    )

    for cutoff, (count_before, count_after) in zip(cutoffs, pairwise(row_counts)):
        is_expired = event_date < lit(cutoff)
        expired_events = output.read(RETAINED_LOG).filter(is_expired)
        histories = (
            evidence.read()
            .drop("falls_to_floor")
            .unionByName(build_signal_history(expired_events, policy))
        )
        merged = output.spark.sql(MERGE_SIGNAL_HISTORY_SQL, rows=histories)
        merged = mark(
            merged, last_signal_dates.filter(~is_expired), "email", "still_in_log"
        )
        evidence.rewrite(
            evidence.steps_done,
            merged.withColumn("falls_to_floor", ~col("still_in_log")),
        )

        output.expire_before(RETAINED_LOG, cutoff)
        log.info(
            "%d rows before %s expired, %d are kept",
            count_before - count_after,
            cutoff,
            count_after,
        )
    return evidence.read()


def read_saved_onboarding(output: Warehouse, policy: Policy) -> DataFrame:
    """Return `email` and `onboarded_ts` from the evidence and signal tables, which persist beyond log retention."""
    evidence = _open_evidence(output, policy).read()
    signals = open_signal_table(output, policy).current()
    return evidence.select("email", "onboarded_ts").union(
        signals.select("email", "onboarded_ts")
    )


def review_retained_log(
    roster: DataFrame, policy: Policy, output: Warehouse
) -> DataFrame:
    """Write the candidate table from the retained log and saved evidence, and return it with the evidence's impact."""
    retained = output.read(RETAINED_LOG)
    evidence = _open_evidence(output, policy).read()
    history_floor = materialize(get_history_floor(retained))
    onboarding = materialize(get_onboarding_times(retained, policy))
    candidates = write_candidates(
        find_candidates(retained, roster, policy, history_floor, evidence, onboarding),
        policy,
        output,
    )
    impact = with_evidence_impact(
        candidates, onboarding, history_floor, evidence, policy
    )
    impact, evidence_based_count = materialize_and_count(impact, col("on_evidence"))
    log.info("%d candidates rest on saved evidence", evidence_based_count)
    return impact.drop("never_logged_in", "on_evidence")


def _open_evidence(output: Warehouse, policy: Policy) -> MergeTable:
    output.pin(EVIDENCE, policy.action_terms)
    return MergeTable(
        output, EVIDENCE, f"{SIGNAL_HISTORY_SCHEMA}, falls_to_floor boolean"
    )
