"""Detect access that the roster-based review misses or reports too late.

Deduplicating events requires a shuffle. To keep it small, the few relevant emails are selected
first, using aggregates that duplicates cannot affect, and only their logins are counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    lit,
    lower,
    when,
    zeroifnull,
)

from fallow.functions.audit import (
    normalized_actor,
    actor_name,
    is_account_creation,
    is_person,
    succeeded,
    normalized_target,
    target_name,
)
from fallow.functions.clock import days_since, utc_day
from fallow.operators.candidates import is_flagged
from fallow.operators.signals import (
    deduplicate_events,
    get_history_floor,
    aggregate_logins,
    logins,
    get_recent_logins,
)
from fallow.operators.skew import skew_safe_join, mark, bloom_filtered_join
from fallow.policy import ACCOUNT_LEVEL_WORKSPACE, Policy
from fallow.storage.scratch import materialize


def find_logins_outside_roster(
    audit: DataFrame, export: DataFrame, policy: Policy
) -> DataFrame:
    """Return emails with a login in the lookback window but no active account, with their directory state."""
    directory_states = export.groupBy(lower("user_name").alias("email")).agg(
        when(bool_or("active"), "active")
        .when(bool_or(~col("active")), "deactivated")
        .otherwise("undecided")
        .alias("directory_state")
    )
    recent_logins = get_recent_logins(audit, policy)
    unmatched_emails = materialize(
        recent_logins.select("email")
        .distinct()
        .join(directory_states, "email", "left")
        .fillna({"directory_state": "unlisted"})
        .filter(col("directory_state") != "active")
    )
    unmatched_logins = deduplicate_events(
        bloom_filtered_join(recent_logins, unmatched_emails, "email"),
        *unmatched_emails.columns,
        "event_time"
    )
    return aggregate_logins(unmatched_logins, *unmatched_emails.columns)


def find_active_leavers(
    audit: DataFrame,
    roster: DataFrame,
    candidates: DataFrame,
    hr_records: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Return roster accounts of users whose employments have all ended, with their login count since leaving."""
    leavers = (
        hr_records.groupBy(lower("work_email").alias("email"))
        .agg(
            when(bool_and(col("end_date").isNotNull()), F.max("end_date")).alias(
                "left_on"
            )
        )
        .filter(col("left_on") < lit(policy.as_of))
    )
    leaver_logins = bloom_filtered_join(logins(audit, policy), leavers, "email")
    login_counts = (
        deduplicate_events(
            leaver_logins.filter(utc_day("event_time") > col("left_on")), "email"
        )
        .groupBy("email")
        .agg(count("*").alias("logins_since"))
    )
    accounts = skew_safe_join(
        roster, leavers.join(login_counts, "email", "left"), "email", "inner"
    )
    return mark(accounts, candidates, "user_id", "flagged").select(
        "user_id",
        "email",
        "left_on",
        datediff(lit(policy.as_of), "left_on").alias("days_since_leaving"),
        zeroifnull("logins_since").alias("logins_since"),
        "flagged",
    )


def find_dormant_service_principals(audit: DataFrame, policy: Policy) -> DataFrame:
    """Return inactive service principals (names without '@'), counting any successful call as activity."""
    calls = audit.filter(~is_person(actor_name())).select(
        normalized_actor().alias("principal"),
        when(succeeded(), col("event_time")).alias("last_success_ts"),
    )
    creations = audit.filter(
        is_account_creation(policy) & ~is_person(target_name())
    ).select(
        normalized_target().alias("principal"), col("event_time").alias("onboarded_ts")
    )
    last_activity = coalesce(
        "last_success_ts", "onboarded_ts", get_history_floor(audit).scalar()
    )
    return (
        calls.unionByName(creations, allowMissingColumns=True)
        .filter(col("principal") != "")
        .groupBy("principal")
        .agg(
            F.max("last_success_ts").alias("last_success_ts"),
            F.min("onboarded_ts").alias("onboarded_ts"),
        )
        .withColumn("effective_last_activity", last_activity)
        .withColumn(
            "days_inactive", days_since("effective_last_activity", policy.as_of)
        )
        .filter(is_flagged(policy))
    )


def find_unused_workspaces(
    audit: DataFrame, roster: DataFrame, candidates: DataFrame, policy: Policy
) -> DataFrame:
    """Return the workspaces that each unflagged account has logged in to, but not within the threshold."""
    workspace_logins = logins(audit, policy).filter(
        col("workspace_id") != ACCOUNT_LEVEL_WORKSPACE
    )
    stale_access = materialize(
        workspace_logins.groupBy("email", "workspace_id")
        .agg(days_since(F.max("event_time"), policy.as_of).alias("days_inactive"))
        .filter(is_flagged(policy))
    )
    stale_logins = deduplicate_events(
        bloom_filtered_join(workspace_logins, stale_access, "email", "workspace_id"),
        *stale_access.columns,
        "event_time"
    )
    unused_workspaces = aggregate_logins(stale_logins, *stale_access.columns)
    unflagged_accounts = roster.join(candidates, "user_id", "left_anti")
    return skew_safe_join(
        unflagged_accounts, unused_workspaces, "email", "inner"
    ).select(
        "user_id", "workspace_id", "email", "last_login_ts", "logins", "days_inactive"
    )
