"""Cohort analysis of users grouped by provisioning month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    lit,
    make_ym_interval,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from fallow.functions.aggregates import earliest_if
from fallow.functions.clock import HOUR, end_of_day, utc_month, seconds_between
from fallow.operators.signals import logins, extract_signal_events, build_signal_history
from fallow.operators.skew import bloom_filtered_join, with_running_totals
from fallow.policy import Policy
from fallow.storage.scratch import materialize


def compute_cohort_retention(audit: DataFrame, policy: Policy) -> DataFrame:
    """Return the share of each cohort that logged in, per month from the cohort month to the as-of month."""
    is_login = col("is_login")
    month = col("month")
    members = (
        extract_signal_events(
            audit.filter(col("event_time") < end_of_day(policy.as_of)), policy
        )
        .select("email", "is_login", utc_month("event_time").alias("month"))
        .groupBy("email")
        .agg(
            earliest_if(~is_login, "month").alias("cohort"),
            collect_set(when(is_login, month)).alias("months"),
        )
        .filter(col("cohort").isNotNull())
    )
    # Also count every member under a null month to get the cohort size in the same pass.
    cohort_counts = (
        members.select(
            "cohort",
            explode(array_append("months", lit(None).cast("date"))).alias("month"),
        )
        .groupBy("cohort", "month")
        .count()
        .groupBy("cohort")
        .agg(
            F.max(when(month.isNull(), col("count"))).alias("cohort_size"),
            map_from_entries(
                collect_list(when(month.isNotNull(), struct("month", "count")))
            ).alias("active"),
        )
    )
    months = sequence("cohort", lit(policy.as_of), make_ym_interval(months=lit(1)))
    active_users = zeroifnull(try_element_at("active", month))
    return cohort_counts.select(
        "*", posexplode(months).alias("months_since", "month")
    ).select(
        "cohort",
        "months_since",
        "cohort_size",
        active_users.alias("active_users"),
        (active_users / col("cohort_size")).alias("active_share"),
    )


def time_to_first_login(audit: DataFrame, policy: Policy) -> DataFrame:
    """Return the exact median, 90th percentile and maximum seconds from onboarding to first login per cohort.

    Ranks come from a running count over distinct durations, bucketed by hour, so even a large
    cohort from a bulk import is not sorted in a single task.
    """
    onboarded = materialize(
        build_signal_history(audit, policy).filter(col("onboarded_ts").isNotNull())
    )
    cohort = utc_month("onboarded_ts").alias("cohort")
    duration_counts = materialize(
        _first_logins_since_onboarding(audit, onboarded, policy)
        .groupBy(
            cohort, seconds_between("onboarded_ts", "first_login_ts").alias("wait")
        )
        .agg(count("*").alias("emails"))
    )
    ranked = with_running_totals(
        duration_counts,
        keys=["cohort"],
        position="wait",
        bucket=floor(col("wait") / HOUR),
        up_to={"as_quick": (F.sum, "emails")},
        beyond={"slower": (F.sum, "emails")},
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * col("as_quick") >= percent * (
            col("as_quick") + col("slower")
        )
        return F.min(when(reaches_percentile, col("wait")))

    quantiles = ranked.groupBy("cohort").agg(
        F.sum("emails").alias("logged_in"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
        F.max("wait").alias("max_seconds"),
    )
    cohort_sizes = onboarded.groupBy(cohort).agg(count("*").alias("onboarded"))
    return cohort_sizes.join(quantiles, "cohort", "left").fillna({"logged_in": 0})


def _first_logins_since_onboarding(
    audit: DataFrame, signal_history: DataFrame, policy: Policy
) -> DataFrame:
    """Return each email's first login at or after onboarding.

    For most emails this is their first login overall, so the log is searched only for those that
    also logged in before onboarding.
    """
    onboarded_ts = col("onboarded_ts")
    columns = ("email", "onboarded_ts")
    new_users = signal_history.filter(col("first_login_ts") >= onboarded_ts).select(
        *columns, "first_login_ts"
    )
    returning_users = signal_history.filter(
        (col("first_login_ts") < onboarded_ts) & (col("last_login_ts") >= onboarded_ts)
    )
    return new_users.unionByName(
        bloom_filtered_join(logins(audit, policy), returning_users, "email")
        .filter(col("event_time") >= onboarded_ts)
        .groupBy(*columns)
        .agg(F.min("event_time").alias("first_login_ts"))
    )
