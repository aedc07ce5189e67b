"""Data quality checks on the audit log, to review before relying on a candidate list derived from it."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    grouping,
    lead,
    lit,
    when,
)

from fallow.functions.audit import actor_name, is_account_event, status, target_name
from fallow.functions.clock import DAY, days_since, end_of_day, add_seconds, utc_day
from fallow.policy import Policy


def action_profile(audit: DataFrame) -> DataFrame:
    """Return the row count and time range of each account service action, most frequent first."""
    return _summarize_account_events(audit, by="action_name").orderBy(
        desc("events"), "action_name"
    )


def check_history_coverage(audit: DataFrame, policy: Policy) -> DataFrame:
    """Check whether the history covers the inactivity threshold and lookback window, per workspace and overall."""
    # A zero-count placeholder row keeps the overall row in the result when the log is empty.
    placeholder = audit.sparkSession.range(1).select(lit(0).alias("events"))
    is_overall = grouping("workspace_id") == 1
    spans = (
        _summarize_account_events(audit, by="workspace_id")
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup("workspace_id")
        .agg(
            when(is_overall, "all").otherwise("workspace").alias("scope"),
            F.sum("events").alias("events"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
    )
    span_days = days_since("earliest", policy.as_of)
    return spans.filter(
        (col("scope") == "all") | col("workspace_id").isNotNull()
    ).select(
        "scope",
        coalesce("workspace_id", lit("")).alias("workspace_id"),
        "events",
        "earliest",
        "latest",
        span_days.alias("span_days"),
        (span_days >= policy.inactivity_days)
        .eqNullSafe(True)
        .alias("covers_threshold"),
        (span_days >= policy.lookback_days).eqNullSafe(True).alias("covers_lookback"),
    )


def count_defects_by_day(audit: DataFrame, policy: Policy) -> DataFrame:
    """Count distinct events with defects that can hide a login or provisioning event, per day and service."""
    defects = {
        "no_actor": actor_name().isNull(),
        "no_status": status().isNull(),
        "no_workspace": col("workspace_id").isNull(),
        "no_target": col("action_name").isin(*policy.provisioning_actions)
        & target_name().isNull(),
        "misdated": col("event_date") != utc_day("event_time"),
        "late": col("ingested_at") > add_seconds("event_time", DAY),
        "future_dated": col("event_time") > col("ingested_at"),
    }
    return (
        audit.withColumns(defects)
        .groupBy("event_id", "event_date", "service_name", *defects)
        .agg(count("*").alias("copies"))
        .groupBy("event_date", "service_name")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("events"),
            *(count_if(defect).alias(defect) for defect in defects),
        )
    )


def find_coverage_gaps(audit: DataFrame, policy: Policy) -> DataFrame:
    """Return date ranges with no account events, between each workspace's first event and the as-of date."""
    covered_days = (
        audit.filter(is_account_event() & col("workspace_id").isNotNull())
        .filter(col("event_time") < end_of_day(policy.as_of))
        .select("workspace_id", utc_day("event_time").alias("day"))
        .distinct()
    )
    next_covered_day = lead("day").over(
        Window.partitionBy("workspace_id").orderBy("day")
    )
    return (
        covered_days.select(
            "workspace_id",
            date_add("day", 1).alias("gap_start"),
            coalesce(date_sub(next_covered_day, 1), lit(policy.as_of)).alias("gap_end"),
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .withColumn("in_lookback", col("gap_end") >= lit(policy.lookback_start))
        .filter(col("gap_days") > 0)
    )


def _summarize_account_events(audit: DataFrame, by: str) -> DataFrame:
    return (
        audit.filter(is_account_event())
        .groupBy(by)
        .agg(
            count("*").alias("events"),
            F.min("event_time").alias("earliest"),
            F.max("event_time").alias("latest"),
        )
    )


def count_rows_by_day(audit: DataFrame) -> dict[date, int]:
    """Count rows per `event_date`. If the log is partitioned by date, only file footers are read."""
    return dict(audit.groupBy("event_date").count().collect())
