"""Audit log jobs: data quality checks, file ingestion, archiving and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fallow.functions.audit import actor_name, status, target_name
from fallow.operators import log_health
from fallow.plans.run import MID_2024, JobContext, Settings
from fallow.sources.tables import Source
from fallow.workflows import archive, retention, signal_table

# Retention needs a later as-of date: no data expires until a quarter after the mid-year review.
AUTUMN_2024 = Settings(MID_2024.policy.on(date(2024, 9, 30)))


def action_profile(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Profile the account service's actions to verify the policy's action names and the log's date range."""
    return log_health.action_profile(JobContext(spark, source, settings).audit)


def audit_span_check(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Check whether the log covers the inactivity threshold and the lookback window, overall and per workspace."""
    ctx = JobContext(spark, source, settings)
    return log_health.check_history_coverage(ctx.audit, ctx.policy)


def audit_quality_report(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Count data quality defects that can hide a login or onboarding event, per day and service."""
    ctx = JobContext(spark, source, settings)
    return log_health.count_defects_by_day(ctx.audit, ctx.policy)


def audit_coverage_gaps(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find date ranges in which a workspace delivered no account events."""
    ctx = JobContext(spark, source, settings)
    return log_health.find_coverage_gaps(ctx.audit, ctx.policy)


def audit_delivery_ingest(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Ingest delivered JSON lines into the event and quarantine tables, and return the flattened events."""
    ctx = JobContext(spark, source, settings)
    archive.ingest_lines(ctx.table("audit_delivery"), ctx.output)
    return ctx.output.read(archive.DELIVERED_EVENTS).select(
        "event_id",
        "event_time",
        "event_date",
        "service_name",
        "action_name",
        "workspace_id",
        actor_name().alias("actor_email"),
        target_name().alias("target_user_name"),
        status().alias("status_code"),
    )


def audit_history_backfill(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Merge the log and the delivered files into a deduplicated archive, and return its daily summary."""
    ctx = JobContext(spark, source, settings)
    return archive.backfill_archive(ctx.audit, ctx.table("audit_delivery"), ctx.output)


def audit_retention(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2024,
    retention_days: int = 365,
) -> DataFrame:
    """Apply retention to a copy of the log on the as-of date, and return the signals saved from the expired days."""
    ctx = JobContext(spark, source, settings)
    retention.copy_log(ctx.audit, ctx.output)
    saved_signals = retention.expire_days(ctx.output, ctx.policy, retention_days)
    return saved_signals.select(
        "email", "onboarded_ts", "last_login_ts", "falls_to_floor"
    )


def activity_signals_upsert(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Upsert login and onboarding times into a per-user table, batching events by arrival quarter."""
    ctx = JobContext(spark, source, settings)
    return signal_table.merge_pending_batches(ctx.audit, ctx.policy, ctx.output)
