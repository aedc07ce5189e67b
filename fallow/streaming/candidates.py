"""Streaming jobs that keep the candidate list up to date and monitor candidates awaiting approval for logins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from fallow.functions.aggregates import earliest_if, compute_fingerprint, latest_if
from fallow.functions.audit import in_lookback
from fallow.functions.clock import start_of_day
from fallow.operators.candidates import (
    CANDIDATE_SCHEMA,
    is_flagged,
    compute_activity_from_signals,
)
from fallow.operators.false_positives import join_findings
from fallow.operators.signals import extract_evidence, aggregate_logins, logins
from fallow.operators.skew import skew_safe_join, apply_bloom_filter
from fallow.policy import Policy
from fallow.storage.runs import AggregateTable, UpsertTable
from fallow.storage.warehouse import Warehouse
from fallow.streaming.first_arrivals import deduplicate_across_batches
from fallow.streaming.job import StreamJob

LIVE_CANDIDATES = "live_candidates"
LIVE_SIGNALS = "live_signals"
WITHDRAWALS = "candidate_withdrawals"

_SIGNAL_SCHEMA = "email string, last_login_ts timestamp, event_date date, onboarded_ts timestamp, floor_ts timestamp"


def build_live_candidates_job(
    audit_stream: DataFrame, roster: DataFrame, policy: Policy, output: Warehouse
) -> StreamJob:
    """Build a job that keeps the candidate table consistent with the policy applied to all events read so far.

    The state is one row per email, plus a null-email row for the history floor (the earliest account event).
    Each batch upserts the signals of the emails that it updated and evaluates only those accounts. When the
    floor, roster or policy changes, all accounts are re-evaluated from the stored signals without rereading the log.
    The stream can therefore resume with a later as-of date or a different threshold, with or without new events.
    """
    output.pin(LIVE_CANDIDATES, policy.evidence_terms)
    signals_table = UpsertTable(output, LIVE_SIGNALS, _SIGNAL_SCHEMA, key="email")
    candidates_table = UpsertTable(
        output, LIVE_CANDIDATES, CANDIDATE_SCHEMA, key="email"
    )
    roster_version = compute_fingerprint(roster)

    def get_input_signature() -> str:
        return (
            f"{policy.to_json()}, roster {roster_version}, floor {signals_table.note}"
        )

    def select_candidates(accounts: DataFrame, signals_df: DataFrame) -> DataFrame:
        lookback_signals = signals_df.withColumn(
            "last_login_ts", when(in_lookback(policy), col("last_login_ts"))
        )
        floor_df = output.spark.range(1).select(
            timestamp_micros(lit(int(signals_table.note)))
        )
        return compute_activity_from_signals(
            accounts, lookback_signals, floor_df, policy.as_of
        ).filter(is_flagged(policy))

    def recompute_if_stale() -> None:
        if (
            signals_table.note is not None
            and candidates_table.note != get_input_signature()
        ):
            candidates_table.replace(
                select_candidates(roster, signals_table.current()),
                get_input_signature(),
            )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Every account event updates the history floor row, so a batch without that row is empty.
        if (
            floor_micros := batch_df.agg(unix_micros(F.min("floor_ts"))).first()[0]
        ) is None:
            return
        signals_table.upsert(batch_df, note=str(floor_micros))
        if candidates_table.note == get_input_signature():
            affected_accounts = apply_bloom_filter(roster, batch_df, "email").join(
                batch_df, "email", "left_semi"
            )
            candidates_table.upsert(
                select_candidates(affected_accounts, batch_df),
                replacing=batch_df,
                note=get_input_signature(),
            )
        recompute_if_stale()

    recompute_if_stale()
    kind = col("kind")
    signal_updates = (
        extract_evidence(audit_stream, policy)
        .groupBy("email")
        .agg(
            latest_if(kind == "login").alias("last_login_ts"),
            latest_if(kind == "login", "event_date").alias("event_date"),
            earliest_if(kind == "onboarding").alias("onboarded_ts"),
            earliest_if(kind == "history").alias("floor_ts"),
        )
    )
    return StreamJob(
        LIVE_CANDIDATES,
        output,
        signal_updates,
        "update",
        write_batch,
        candidates_table.current,
    )


def build_withdrawals_job(
    audit_stream: DataFrame,
    pending_candidates: DataFrame,
    policy: Policy,
    output: Warehouse,
) -> StreamJob:
    """Build a job that tracks pending candidates with a newly arrived login that would have kept them off the list.

    `policy` must be the policy that produced the list. Each list has its own table and checkpoint,
    named after its as-of date, and only its candidates' logins are tracked. Each batch appends
    its own login aggregates and leaves earlier withdrawals in place.
    """
    schema = """
        user_id string, email string, days_inactive int, logins bigint, first_login_ts timestamp,
        last_login_ts timestamp"""
    merge_sql = """
        SELECT user_id, email, days_inactive, sum(logins) AS logins, min(first_login_ts) AS first_login_ts,
            max(last_login_ts) AS last_login_ts
        FROM {rows} GROUP BY user_id, email, days_inactive"""
    table_name = f"{WITHDRAWALS}_{policy.as_of:%Y%m%d}"
    output.pin(table_name, policy.to_json())
    table = AggregateTable(output, table_name, schema, merge_sql)
    pending_emails = pending_candidates.select("email").distinct()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.note == str(batch_id):
            return
        candidate_logins = skew_safe_join(
            batch_df, pending_emails, "email", "left_semi"
        )
        new_logins = deduplicate_across_batches(
            candidate_logins, batch_id, f"{table_name}_seen", output
        )
        table.add(
            join_findings(pending_candidates, aggregate_logins(new_logins, "email")),
            note=str(batch_id),
        )

    recent_logins = (
        logins(audit_stream, policy)
        .filter(col("event_time") >= start_of_day(policy.active_since))
        .select("email", "event_id", "event_time")
    )
    return StreamJob(
        table_name, output, recent_logins, "append", write_batch, table.current
    )
