"""False-positive checks: activity that the inactivity rule misses, and evidence for reviewing candidates.

Each function reads the candidate list more than once, so pass a materialized table. Events are
filtered to the candidates before deduplication, since candidates have few events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    mode,
    when,
)

from fallow.functions.aggregates import concat_distinct, sum_if
from fallow.functions.audit import (
    normalized_actor,
    actor_name,
    failed,
    in_lookback,
    is_account_action,
    is_account_event,
    is_login_attempt,
    is_person,
    status,
    succeeded,
    normalized_target,
)
from fallow.functions.clock import days_since, start_of_day
from fallow.operators.candidates import would_flag
from fallow.operators.signals import get_last_logins, logins, get_provisioning_events
from fallow.operators.skew import first_per_group, skew_safe_join, bloom_filtered_join
from fallow.policy import ACCOUNT_SERVICE, API_CALL_ACTION, REMOVAL_ACTION, Policy

CANDIDATE_COLUMNS = ("user_id", "email", "days_inactive")


def join_findings(candidates: DataFrame, findings: DataFrame) -> DataFrame:
    """Inner join candidates to findings on `email`, with the candidate columns first."""
    joined = skew_safe_join(
        candidates.select(*CANDIDATE_COLUMNS), findings, "email", "inner"
    )
    return joined.select(*CANDIDATE_COLUMNS, *findings.drop("email").columns)


def get_recent_activity(audit: DataFrame, policy: Policy) -> DataFrame:
    """Return successful events by human users in any service within the threshold, with the actor as `email`."""
    is_recent = col("event_time") >= start_of_day(policy.active_since)
    return audit.filter(succeeded() & is_person(actor_name()) & is_recent).withColumn(
        "email", normalized_actor()
    )


def find_uncounted_activity(
    audit: DataFrame, candidates: DataFrame, policy: Policy
) -> DataFrame:
    """Return candidates with recent activity that the policy does not count, with a summary of that activity."""
    action = concat_ws("/", "service_name", "action_name")
    activity = get_recent_activity(audit, policy).select(
        "email", "event_id", "event_time", action.alias("action")
    )
    findings = (
        _filter_candidate_events(candidates, activity)
        .groupBy("email")
        .agg(
            count("*").alias("events"),
            F.max("event_time").alias("last_seen_ts"),
            concat_distinct("action").alias("actions"),
        )
        .withColumn(
            "api_only", col("actions") == f"{ACCOUNT_SERVICE}/{API_CALL_ACTION}"
        )
    )
    return join_findings(candidates, findings)


def evaluate_unlisted_actions(
    audit: DataFrame, account_activity: DataFrame, policy: Policy
) -> DataFrame:
    """Compute how the candidate list would change if each unlisted account action alone counted as a login.

    All actions are evaluated in one pass, since an action can only affect accounts that have used it.
    """
    unlisted_events = audit.filter(
        is_account_event() & ~col("action_name").isin(*policy.login_actions)
    )
    last_use = (
        unlisted_events.filter(
            in_lookback(policy) & succeeded() & is_person(actor_name())
        )
        .groupBy(normalized_actor().alias("email"), "action_name")
        .agg(F.max("event_time").alias("last_use_ts"))
    )
    account_counts = account_activity.groupBy(
        "email", "last_login_ts", "effective_last_activity"
    ).agg(count("*").alias("accounts"))
    flagged_before = would_flag(policy, "effective_last_activity")
    flagged_after = would_flag(policy, greatest("last_login_ts", "last_use_ts"))
    impact = (
        last_use.join(account_counts, "email", "left")
        .groupBy("action_name")
        .agg(
            count("*").alias("users"),
            sum_if(flagged_before & ~flagged_after, "accounts").alias("cleared"),
            sum_if(flagged_after & ~flagged_before, "accounts").alias("newly_flagged"),
        )
    )
    return (
        unlisted_events.select("action_name")
        .distinct()
        .join(impact, "action_name", "left")
        .fillna(0)
    )


def find_logins_before_lookback(
    audit: DataFrame, candidates: DataFrame, policy: Policy
) -> DataFrame:
    """Return `never_logged_in` candidates with a login before the lookback window, and their overstated days."""
    last_logins = (
        get_last_logins(logins(audit, policy))
        .withColumnRenamed("last_login_ts", "true_last_login_ts")
        .withColumn(
            "true_days_inactive", days_since("true_last_login_ts", policy.as_of)
        )
    )
    mislabeled = join_findings(candidates.filter("never_logged_in"), last_logins)
    return mislabeled.withColumn(
        "overstated_days", col("days_inactive") - col("true_days_inactive")
    )


def find_reprovisioned_candidates(
    audit: DataFrame, candidates: DataFrame, policy: Policy
) -> DataFrame:
    """Return candidates successfully reprovisioned within the threshold, with the preceding removal time."""
    reprovisioned = (
        get_provisioning_events(audit, policy)
        .filter(succeeded() & (col("event_time") >= start_of_day(policy.active_since)))
        .groupBy("email")
        .agg(F.max("event_time").alias("reprovisioned_ts"))
    )
    removals = audit.filter(is_account_action(REMOVAL_ACTION) & succeeded()).select(
        normalized_target().alias("email"), "event_time"
    )
    prior_removals = (
        skew_safe_join(removals, reprovisioned, "email", "inner")
        .filter(col("event_time") < col("reprovisioned_ts"))
        .groupBy("email")
        .agg(F.max("event_time").alias("removed_ts"))
    )
    return skew_safe_join(
        candidates,
        reprovisioned.join(prior_removals, "email", "left"),
        "email",
        "inner",
    ).select(
        "user_id",
        "email",
        "onboarded_ts",
        "days_inactive",
        "removed_ts",
        "reprovisioned_ts",
        days_since("reprovisioned_ts", policy.as_of).alias("days_since_reprovisioned"),
    )


def find_locked_out_candidates(
    audit: DataFrame, candidates: DataFrame, policy: Policy
) -> DataFrame:
    """Return candidates with failed logins in the lookback window since their last successful login."""
    failed_logins = audit.filter(
        is_login_attempt(policy) & in_lookback(policy) & failed()
    ).select(
        normalized_actor().alias("email"),
        "event_id",
        "event_time",
        "source_ip_address",
        status().alias("status"),
    )
    findings = (
        bloom_filtered_join(
            failed_logins,
            candidates.select("email", "last_login_ts").distinct(),
            "email",
        )
        .filter(
            col("last_login_ts").isNull() | (col("event_time") > col("last_login_ts"))
        )
        .distinct()
        .groupBy("email")
        .agg(
            count("*").alias("failures"),
            F.min("event_time").alias("first_failure_ts"),
            F.max("event_time").alias("last_failure_ts"),
            count_distinct("source_ip_address").alias("addresses"),
            mode("status", deterministic=True).alias("top_status"),
        )
    )
    return join_findings(candidates, findings)


def get_latest_candidate_events(
    audit: DataFrame, candidates: DataFrame, events_per_candidate: int
) -> DataFrame:
    """Return the latest events of any type in which each candidate is the actor or the target."""
    role = (
        when(normalized_actor() == normalized_target(), "both")
        .when(col("email") == normalized_actor(), "actor")
        .otherwise("target")
    )
    user_events = (
        audit.withColumn(
            "email", explode(array(normalized_actor(), normalized_target()))
        )
        .filter(is_person("email"))
        .select(
            "email",
            "event_id",
            "event_time",
            "service_name",
            "action_name",
            status().alias("status_code"),
            role.alias("involved_as"),
        )
    )
    latest_first = [desc("event_time"), "event_id"]
    latest_events = first_per_group(
        _filter_candidate_events(candidates, user_events),
        "email",
        latest_first,
        events_per_candidate,
        "event_rank",
    )
    return skew_safe_join(
        candidates.select("email", "user_id"), latest_events, "email", "inner"
    ).select("user_id", "event_rank", *user_events.drop("email").columns)


def _filter_candidate_events(candidates: DataFrame, events: DataFrame) -> DataFrame:
    return bloom_filtered_join(
        events, candidates.select("email").distinct(), "email"
    ).distinct()
