"""The inactivity rule and the reports derived from its output.

An account's last activity is its last login in the lookback window, falling back to its onboarding
time and then to the start of the audit history (the floor). The first non-null value is used, not
the latest. As a result, `never_logged_in` means "no login in the lookback window", and an empty log
flags no accounts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_add,
    lit,
    lower,
    sha2,
    when,
)

from fallow.functions.clock import days_since, end_of_day, start_of_day, utc_day
from fallow.operators.roster import roster_from_export
from fallow.operators.signals import (
    get_history_floor,
    get_last_logins,
    get_onboarding_times,
    get_recent_logins,
    build_review_signals,
)
from fallow.operators.skew import first_per_group, skew_safe_join, mark
from fallow.policy import TOKEN_LOGIN, Policy

CANDIDATE_SCHEMA = """
    email string, user_id string, last_login_ts timestamp, onboarded_ts timestamp, never_logged_in boolean,
    effective_last_activity timestamp, days_inactive int"""


def is_flagged(policy: Policy) -> Column:
    """Return whether `days_inactive` has reached the inactivity threshold."""
    return col("days_inactive") >= policy.inactivity_days


def would_flag(policy: Policy, *signals: Column | str) -> Column:
    """Return whether the first non-null signal is old enough to be flagged, or false if all are null."""
    is_stale = days_since(coalesce(*signals), policy.as_of) >= policy.inactivity_days
    return coalesce(is_stale, lit(False))


def activity_basis(fallback: Column | str = "floor") -> Column:
    """Return the name of the signal that determines a row's last activity."""
    return (
        when(col("last_login_ts").isNotNull(), "login")
        .when(col("onboarded_ts").isNotNull(), "onboarding")
        .otherwise(fallback)
    )


def compute_activity_from_signals(
    roster: DataFrame, signals: DataFrame, floor: DataFrame, as_of: date
) -> DataFrame:
    """Compute the last activity of every roster row from per-email signals and the single-row floor."""
    last_activity = coalesce("last_login_ts", "onboarded_ts", floor.scalar())
    return (
        roster.join(signals, "email", "left")
        .select(
            "email",
            "user_id",
            "last_login_ts",
            "onboarded_ts",
            col("last_login_ts").isNull().alias("never_logged_in"),
            last_activity.alias("effective_last_activity"),
        )
        .withColumn("days_inactive", days_since("effective_last_activity", as_of))
    )


def account_standing(
    audit: DataFrame,
    roster: DataFrame,
    policy: Policy,
    floor: DataFrame | None = None,
    evidence: DataFrame | None = None,
    onboarding: DataFrame | None = None,
) -> DataFrame:
    """Return every roster row with its last activity and days inactive.

    Passing a precomputed `floor` or `onboarding` avoids one scan of the log each.
    Saved `evidence` supplies onboarding times that are no longer in the log.
    """
    floor = get_history_floor(audit) if floor is None else floor
    return compute_activity_from_signals(
        roster,
        build_review_signals(audit, policy, evidence, onboarding),
        floor,
        policy.as_of,
    )


def find_candidates(
    audit: DataFrame,
    roster: DataFrame,
    policy: Policy,
    floor: DataFrame | None = None,
    evidence: DataFrame | None = None,
    onboarding: DataFrame | None = None,
) -> DataFrame:
    """Return roster rows that have reached the inactivity threshold, including safelisted accounts."""
    return account_standing(audit, roster, policy, floor, evidence, onboarding).filter(
        is_flagged(policy)
    )


def with_evidence_impact(
    candidates: DataFrame,
    onboarding: DataFrame,
    floor: DataFrame,
    evidence: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Add `saved_login_ts` (the last expired login), `days_without_evidence` (log only) and `on_evidence`.

    `onboarding` and `floor` must be computed from the retained log alone.
    """
    retained_onboarding = onboarding.select(
        "email", col("onboarded_ts").alias("surviving_ts")
    )
    enriched = skew_safe_join(
        candidates,
        evidence.select("email", col("last_login_ts").alias("saved_login_ts")),
        "email",
    )
    log_only_activity = coalesce("last_login_ts", "surviving_ts", floor.scalar())
    return skew_safe_join(enriched, retained_onboarding, "email").select(
        *candidates.columns,
        "saved_login_ts",
        days_since(log_only_activity, policy.as_of).alias("days_without_evidence"),
        (
            col("never_logged_in")
            & ~col("onboarded_ts").eqNullSafe(col("surviving_ts"))
        ).alias("on_evidence"),
    )


def get_historical_candidates(
    audit: DataFrame, snapshots: DataFrame, policy: Policy
) -> DataFrame:
    """Return the candidates for a past as-of date, using its snapshot and the rows ingested by end of day."""
    ingested_events = audit.filter(col("ingested_at") < end_of_day(policy.as_of))
    roster = roster_from_export(
        snapshots.filter(col("snapshot_date") == lit(policy.as_of))
    )
    return find_candidates(ingested_events, roster, policy)


def with_last_token_use(
    candidates: DataFrame, audit: DataFrame, policy: Policy
) -> DataFrame:
    """Add `last_token_ts` to identify accounts whose automation would break on deactivation."""
    token_logins = get_last_logins(
        get_recent_logins(audit, policy.counting([TOKEN_LOGIN]))
    )
    return skew_safe_join(
        candidates,
        token_logins.withColumnRenamed("last_login_ts", "last_token_ts"),
        "email",
    )


def candidates_with_hr_baseline(
    account_activity: DataFrame, hr_records: DataFrame, policy: Policy
) -> DataFrame:
    """Return the candidates, falling back to the latest HR start date when the log has no onboarding event."""
    start_dates = hr_records.groupBy(lower("work_email").alias("email")).agg(
        F.max("start_date").alias("hr_start_date")
    )
    hire_ts = start_of_day(col("hr_start_date"))
    last_activity = coalesce(
        "last_login_ts", "onboarded_ts", hire_ts, "effective_last_activity"
    )
    return (
        skew_safe_join(account_activity, start_dates, "email")
        .select(
            "email",
            "user_id",
            "last_login_ts",
            "onboarded_ts",
            "hr_start_date",
            activity_basis(when(hire_ts.isNotNull(), "hr").otherwise("floor")).alias(
                "basis"
            ),
            last_activity.alias("effective_last_activity"),
        )
        .withColumn(
            "days_inactive", days_since("effective_last_activity", policy.as_of)
        )
        .filter(is_flagged(policy))
    )


def floor_reliance(candidates: DataFrame) -> DataFrame:
    """Summarize candidates without a login by whether they have an onboarding event or fall back to the floor."""
    return (
        candidates.filter("never_logged_in")
        .groupBy(col("onboarded_ts").isNotNull().alias("has_onboarding_event"))
        .agg(
            count("*").alias("n"),
            F.min("effective_last_activity").alias("earliest"),
            F.max("effective_last_activity").alias("latest"),
        )
    )


def find_accounts_nearing_threshold(
    account_activity: DataFrame, policy: Policy, notice_days: int
) -> DataFrame:
    """Return accounts that will reach the threshold within `notice_days` unless they log in."""
    return account_activity.select(
        "user_id",
        "email",
        "never_logged_in",
        "effective_last_activity",
        date_add(utc_day("effective_last_activity"), policy.inactivity_days).alias(
            "due_date"
        ),
        (policy.inactivity_days - col("days_inactive")).alias("days_left"),
    ).filter(col("days_left").between(1, notice_days))


def spot_check_sample(
    candidates: DataFrame, as_of: date, samples_per_basis: int
) -> DataFrame:
    """Sample candidates stratified by basis, ordered by the SHA-256 of "DAY:user_id" for reproducibility."""
    strata = candidates.withColumn("basis", activity_basis())
    sort_key = sha2(concat(lit(f"{as_of}:"), col("user_id")), 256)
    sample = first_per_group(
        strata, "basis", [sort_key, "user_id"], samples_per_basis, rank="draw"
    )
    stratum_sizes = strata.groupBy("basis").agg(count("*").alias("stratum_size"))
    return sample.join(stratum_sizes, "basis").select(
        "basis", "draw", "user_id", "email", "days_inactive", "stratum_size"
    )


def compare_candidate_lists(
    previous: DataFrame, current: DataFrame, roster: DataFrame
) -> DataFrame:
    """Diff two candidate lists on `user_id` and classify the change for each account."""
    before = previous.select("user_id", "email", "days_inactive").toDF(
        "user_id", "old_email", "previous_days"
    )
    after = current.select("user_id", "email", "days_inactive").toDF(
        "user_id", "new_email", "current_days"
    )
    change = (
        when(col("previous_days").isNull(), "new")
        .when(col("current_days").isNotNull(), "still")
        .when(col("on_roster"), "cleared")
        .otherwise("left_roster")
    )
    return mark(
        before.join(after, "user_id", "full"), roster, "user_id", "on_roster"
    ).select(
        "user_id",
        coalesce("new_email", "old_email").alias("email"),
        change.alias("change"),
        "previous_days",
        "current_days",
    )
