"""Streaming jobs. Each resumes from its last checkpoint and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from fallow.operators.candidates import get_historical_candidates
from fallow.plans.run import MID_2024, JobContext, Settings
from fallow.sources.tables import Source
from fallow.streaming import actions, alerts, candidates, delivery, sessions
from fallow.streaming.sources import ACTIVITY_COLUMNS, SIGNAL_COLUMNS


def stream_delivery_ingest(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Ingest audit files as they are delivered and return the per-file ingestion ledger."""
    ctx = JobContext(spark, source, settings)
    return ctx.follow(
        delivery.build_ingest_job(ctx.stream("audit_delivery"), ctx.output)
    )


def stream_inactive_candidates(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Update the candidate table incrementally from the audit stream instead of rescanning the log."""
    ctx = JobContext(spark, source, settings)
    events = ctx.stream("audit_log", SIGNAL_COLUMNS)
    return ctx.follow(
        candidates.build_live_candidates_job(events, ctx.roster, ctx.policy, ctx.output)
    )


def stream_candidate_withdrawals(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Withdraw last month's candidates if a login event arrives while they are pending approval."""
    ctx = JobContext(spark, source, settings)
    previous_policy = ctx.policy.at_previous_month_end()
    previous_candidates = get_historical_candidates(
        ctx.audit, ctx.table("roster_snapshots"), previous_policy
    )
    pending = ctx.output.overwrite("pending_candidates", previous_candidates)
    events = ctx.stream(
        "audit_log", ACTIVITY_COLUMNS, arrived_after=previous_policy.as_of
    )
    return ctx.follow(
        candidates.build_withdrawals_job(events, pending, previous_policy, ctx.output)
    )


def stream_action_windows(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Count account service events and failures per hour to detect new login actions early."""
    ctx = JobContext(spark, source, settings)
    return ctx.follow(
        actions.build_hourly_actions_job(
            ctx.stream("audit_log", ACTIVITY_COLUMNS), ctx.policy, ctx.output
        )
    )


def stream_activity_sessions(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Sessionize each user's successful events and count the policy's login actions per session."""
    ctx = JobContext(spark, source, settings)
    return ctx.follow(
        sessions.build_sessionization_job(
            ctx.stream("audit_log", ACTIVITY_COLUMNS), ctx.policy, ctx.output
        )
    )


def stream_dormancy_alerts(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Raise an alert when a user reaches the inactivity threshold, and close it on their next login."""
    ctx = JobContext(spark, source, settings)
    return ctx.follow(
        alerts.dormancy_alerts(
            ctx.stream("audit_log", ACTIVITY_COLUMNS), ctx.policy, ctx.output
        )
    )


def stream_unused_accounts(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Report new accounts with no login within 30 days of provisioning."""
    ctx = JobContext(spark, source, settings)
    return ctx.follow(
        alerts.unused_accounts(
            ctx.stream("audit_log", SIGNAL_COLUMNS), ctx.policy, ctx.output
        )
    )
