"""Login and inactivity statistics used to choose an inactivity threshold.

Logins are deduplicated to one row per email and day before any sorting. Window partitions are
therefore bounded by the number of calendar days, even for heavily skewed emails.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    product,
    sequence,
    struct,
    try_divide,
    when,
)

from fallow.functions.aggregates import sum_if
from fallow.functions.audit import normalized_actor, failed, is_login_attempt, succeeded
from fallow.functions.clock import utc_day, utc_month
from fallow.operators.signals import get_logins_with_day, deduplicate_events, logins
from fallow.operators.skew import bloom_filtered_join
from fallow.policy import Policy
from fallow.storage.scratch import materialize


def compute_login_day_gaps(audit: DataFrame, policy: Policy) -> DataFrame:
    """Return each `email` and login `day` with the `gap` in days to its next login day, or null if there is none."""
    next_day = lead("day").over(Window.partitionBy("email").orderBy("day"))
    return (
        get_logins_with_day(audit, policy)
        .select("email", "day")
        .distinct()
        .withColumn("gap", datediff(next_day, "day"))
    )


def summarize_login_gaps(
    audit: DataFrame, policy: Policy, gap_thresholds: Sequence[int] = (30, 90)
) -> DataFrame:
    """Return each email's longest login gap, number of gaps reaching each threshold, and current open gap."""
    gap = col("gap")
    longest_then_earliest = when(gap.isNotNull(), struct(-gap, "day"))
    return (
        compute_login_day_gaps(audit, policy)
        .groupBy("email")
        .agg(
            count("*").alias("login_days"),
            F.max(gap).alias("longest_gap"),
            min_by("day", longest_then_earliest).alias("longest_gap_start"),
            *(count_if(gap >= days).alias(f"gaps_{days}") for days in gap_thresholds),
            datediff(lit(policy.as_of), F.max("day")).alias("open_gap"),
        )
    )


def compute_survival_curve(audit: DataFrame, policy: Policy) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the probability that a user has not returned N days after a login."""
    duration = coalesce("gap", datediff(lit(policy.as_of), "day"))
    # One row per duration, so the unpartitioned windows below are bounded by the number of days of history.
    duration_counts = (
        compute_login_day_gaps(audit, policy)
        .groupBy(duration.alias("days"))
        .agg(
            count("gap").alias("returned"),
            count_if(col("gap").isNull()).alias("still_open"),
        )
        .filter(col("days") > 0)
    )
    at_risk = F.sum(col("returned") + col("still_open")).over(
        Window.orderBy(desc("days"))
    )
    survival_probability = product(1 - col("returned") / col("at_risk")).over(
        Window.orderBy("days")
    )
    return duration_counts.select(
        "days", at_risk.alias("at_risk"), "returned", "still_open"
    ).withColumn("still_away", survival_probability)


def rolling_active_users(
    audit: DataFrame, policy: Policy, window_sizes: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Return the exact count of distinct active emails per rolling window, for every day since the first login.

    Each login day starts an active interval that ends when the window expires or at the next login day.
    An email's intervals never overlap, so a running sum of start and end deltas gives the distinct count.
    """
    day, email_count = col("day"), col("count")
    interval_deltas = [
        struct(
            lit(window_size).alias("window"),
            boundary_day.alias("day"),
            delta.alias("change"),
        )
        for window_size in window_sizes
        for boundary_day, delta in (
            (day, email_count),
            (date_add(day, least("gap", lit(window_size))), -email_count),
        )
    ]
    column_names = {
        window_size: f"users_{window_size}d" for window_size in window_sizes
    }
    daily_deltas = (
        compute_login_day_gaps(audit, policy)
        .groupBy("day", "gap")
        .count()
        .select(inline(array(*interval_deltas)))
        .filter(day <= lit(policy.as_of))
        .groupBy("day")
        .agg(
            *(
                sum_if(col("window") == window_size, "change").alias(name)
                for window_size, name in column_names.items()
            )
        )
    )
    # The unpartitioned window is safe: there is at most one row per calendar day from here on.
    day_window = Window.orderBy("day")
    fill_end_day = coalesce(date_sub(lead(day).over(day_window), 1), lit(policy.as_of))
    return daily_deltas.select(
        sequence(day, fill_end_day).alias("days"),
        *(F.sum(name).over(day_window).alias(name) for name in column_names.values()),
    ).select(explode("days").alias("day"), *column_names.values())


def find_logins_after_dormancy(audit: DataFrame, policy: Policy) -> DataFrame:
    """Return logins that follow a gap of at least the inactivity threshold, flagging new IP addresses.

    The first pass finds return timestamps from daily aggregates. An email has at most one return per
    threshold period, which bounds the fan-out when the second pass joins its logins to its returns.
    """
    login_events = logins(audit, policy)
    previous_login = lag("last_ts").over(Window.partitionBy("email").orderBy("day"))
    return_logins = materialize(
        login_events.groupBy("email", utc_day("event_time").alias("day"))
        .agg(
            F.min("event_time").alias("returned_ts"),
            F.max("event_time").alias("last_ts"),
        )
        .select("email", "returned_ts", previous_login.alias("previous_login_ts"))
        .withColumn(
            "silent_days",
            datediff(utc_day("returned_ts"), utc_day("previous_login_ts")),
        )
        .filter(col("silent_days") >= policy.inactivity_days)
    )

    event_time = col("event_time")
    ip_address = col("source_ip_address")
    return_event = when(
        event_time == col("returned_ts"), struct("event_id", "action_name")
    )
    is_new_address = when(
        ip_address.isNotNull(), col("first_seen") == col("returned_ts")
    )
    return (
        bloom_filtered_join(
            login_events.select(
                "email", "event_id", "action_name", event_time, ip_address
            ),
            return_logins,
            "email",
        )
        .filter(event_time <= col("returned_ts"))
        .groupBy(*return_logins.columns, ip_address)
        .agg(F.min(return_event).alias("login"), F.min(event_time).alias("first_seen"))
        .filter(col("login").isNotNull())
        .groupBy(*return_logins.columns)
        .agg(
            F.min("login").alias("login"),
            min_by(is_new_address, "login").alias("new_address"),
        )
        .select(
            "login.event_id",
            "email",
            "login.action_name",
            "returned_ts",
            "previous_login_ts",
            "silent_days",
            "new_address",
        )
    )


def summarize_login_methods(audit: DataFrame, policy: Policy) -> DataFrame:
    """Count attempts, outcomes, users and users with no other login method, per month and login action."""
    attempts = deduplicate_events(
        audit.filter(is_login_attempt(policy)),
        utc_month("event_time").alias("month"),
        normalized_actor().alias("email"),
        "action_name",
        succeeded().alias("granted"),
        failed().alias("refused"),
    )
    usage = attempts.groupBy("month", "email", "action_name").agg(
        count("*").alias("attempts"),
        count_if("granted").alias("successes"),
        count_if("refused").alias("failures"),
    )
    # Partitions of both windows have one row per login action. Counting each email only under
    # its first action gives the distinct users per month without another pass.
    successful_action = when(col("successes") > 0, col("action_name"))
    user_month_window = Window.partitionBy("month", "email")
    monthly_users = F.sum("counted_here").over(Window.partitionBy("month"))
    return (
        usage.withColumns(
            {
                "first_used": F.min(successful_action).over(user_month_window),
                "last_used": F.max(successful_action).over(user_month_window),
            }
        )
        .groupBy("month", "action_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("attempts", "successes", "failures")
            ),
            count(successful_action).alias("users"),
            count_if(
                (successful_action == col("first_used"))
                & (successful_action == col("last_used"))
            ).alias("sole_users"),
            count_if(successful_action == col("first_used")).alias("counted_here"),
        )
        .withColumn("user_share", try_divide("users", monthly_users))
        .drop("counted_here")
    )
