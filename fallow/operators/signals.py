"""Extract activity signals from the audit log: user logins, onboarding times and the start of the history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct, when

from fallow.functions.aggregates import earliest_if, latest_if
from fallow.functions.audit import (
    normalized_actor,
    in_lookback,
    is_account_action,
    is_account_event,
    is_login,
    is_provisioning,
    normalized_target,
)
from fallow.functions.clock import end_of_day, utc_day
from fallow.policy import Policy

SIGNAL_HISTORY_SCHEMA = "email string, first_login_ts timestamp, last_login_ts timestamp, onboarded_ts timestamp"

# Merges the signal histories of multiple log batches. Batches may overlap and arrive in any order.
MERGE_SIGNAL_HISTORY_SQL = """
    SELECT email, min(first_login_ts) AS first_login_ts, max(last_login_ts) AS last_login_ts,
        min(onboarded_ts) AS onboarded_ts
    FROM {rows} GROUP BY email"""


def logins(audit: DataFrame, policy: Policy) -> DataFrame:
    """Return all successful user logins, with the actor as `email`."""
    return audit.filter(is_login(policy)).withColumn("email", normalized_actor())


def get_recent_logins(audit: DataFrame, policy: Policy) -> DataFrame:
    """Return the logins whose partition date is within the lookback window."""
    return logins(audit.filter(in_lookback(policy)), policy)


def get_provisioning_events(audit: DataFrame, policy: Policy) -> DataFrame:
    """Return user provisioning events, including rejected ones, with the target as `email`."""
    return audit.filter(is_provisioning(policy)).withColumn(
        "email", normalized_target()
    )


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event, with `event_id` and the given columns.

    Rows that share an event id are assumed to be exact duplicates. The shuffle key includes the id,
    which avoids skew from high-volume actors, and only the requested columns are shuffled.
    """
    return events.select("event_id", *columns).distinct()


def get_last_logins(login_events: DataFrame) -> DataFrame:
    """Return the latest login time per email as `last_login_ts`."""
    return login_events.groupBy("email").agg(F.max("event_time").alias("last_login_ts"))


def aggregate_logins(distinct_logins: DataFrame, *keys: str) -> DataFrame:
    """Compute the `logins` count, `first_login_ts` and `last_login_ts` per key."""
    return distinct_logins.groupBy(*keys).agg(
        count("*").alias("logins"),
        F.min("event_time").alias("first_login_ts"),
        F.max("event_time").alias("last_login_ts"),
    )


def get_logins_with_day(audit: DataFrame, policy: Policy) -> DataFrame:
    """Return logins through the as-of date, with `day` derived from event time rather than the partition date."""
    before_cutoff = col("event_time") < end_of_day(policy.as_of)
    return logins(audit.filter(before_cutoff), policy).withColumn(
        "day", utc_day("event_time")
    )


def get_onboarding_times(audit: DataFrame, policy: Policy) -> DataFrame:
    """Return the earliest provisioning time per email as `onboarded_ts`, ignoring later reprovisioning."""
    return (
        get_provisioning_events(audit, policy)
        .groupBy("email")
        .agg(F.min("event_time").alias("onboarded_ts"))
    )


def get_history_floor(audit: DataFrame) -> DataFrame:
    """Return one row with `floor_ts`: the earliest account event time, where log coverage starts, or null if none."""
    return audit.filter(is_account_event()).agg(F.min("event_time").alias("floor_ts"))


def build_review_signals(
    audit: DataFrame,
    policy: Policy,
    saved_signals: DataFrame | None = None,
    onboarding: DataFrame | None = None,
) -> DataFrame:
    """Return each email's `last_login_ts` within the lookback window and its `onboarded_ts`.

    Logins and provisioning events are scanned separately, so the login scan can prune partitions outside
    the lookback window and skip the large request parameters. Both share one partial aggregation and one shuffle.
    `saved_signals` supplies additional onboarding times from dates that have expired from the log.
    Pass the log's precomputed onboarding times as `onboarding` to skip the second scan.
    """
    login_times = get_recent_logins(audit, policy).select(
        "email", col("event_time").alias("last_login_ts")
    )
    onboarded = onboarding
    if onboarded is None:
        onboarded = get_provisioning_events(audit, policy).select(
            "email", col("event_time").alias("onboarded_ts")
        )
    if saved_signals is not None:
        onboarded = onboarded.union(saved_signals.select(*onboarded.columns))
    return (
        login_times.unionByName(onboarded, allowMissingColumns=True)
        .groupBy("email")
        .agg(
            F.max("last_login_ts").alias("last_login_ts"),
            F.min("onboarded_ts").alias("onboarded_ts"),
        )
    )


def extract_evidence(audit: DataFrame, policy: Policy) -> DataFrame:
    """Explode account events into evidence rows (`event_time`, `event_date`, `kind`, `email`) in a single scan.

    `kind` is "login" (within the lookback window only), "onboarding" or "history" (with a null email).
    """

    def build_evidence(kind: str, condition: Column, email: Column) -> Column:
        return when(condition, struct(lit(kind).alias("kind"), email.alias("email")))

    evidence_array = array(
        build_evidence(
            "login", is_login(policy) & in_lookback(policy), normalized_actor()
        ),
        build_evidence("onboarding", is_provisioning(policy), normalized_target()),
        build_evidence("history", lit(True), lit(None).cast("string")),
    )
    exploded = audit.filter(is_account_event()).select(
        "event_time", "event_date", inline(evidence_array)
    )
    return exploded.filter(col("kind").isNotNull())


def extract_signal_events(audit: DataFrame, policy: Policy) -> DataFrame:
    """Extract login and provisioning events (`email`, `event_time`, `event_date`, `is_login`) in a single scan.

    An action that the policy lists as both login and provisioning can produce one row of each kind.
    """
    login = is_login(policy)
    provisioning = is_provisioning(policy)
    # Unlike the login-or-provisioning condition below, this predicate can be pushed down to Parquet.
    filtered = audit.filter(
        is_account_action(*policy.login_actions, *policy.provisioning_actions)
    )
    flags = (
        when(login & provisioning, lit([True, False]))
        .when(login, lit([True]))
        .otherwise(lit([False]))
    )
    events = filtered.filter(login | provisioning).withColumn(
        "is_login", explode(flags)
    )
    email = when(col("is_login"), normalized_actor()).otherwise(normalized_target())
    return events.select(email.alias("email"), "event_time", "event_date", "is_login")


def build_signal_history(audit: DataFrame, policy: Policy) -> DataFrame:
    """Return the first login, last login and onboarding time per email, ignoring the lookback window."""
    is_login_event = col("is_login")
    return (
        extract_signal_events(audit, policy)
        .groupBy("email")
        .agg(
            earliest_if(is_login_event).alias("first_login_ts"),
            latest_if(is_login_event).alias("last_login_ts"),
            earliest_if(~is_login_event).alias("onboarded_ts"),
        )
    )
