"""Post-deactivation checks: logins while inactive, reversals, and reconciliation with the audit log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    lower,
    posexplode,
    sequence,
    struct,
    when,
)

from fallow.functions.audit import is_account_action, succeeded, normalized_target
from fallow.functions.clock import end_of_day, add_seconds, time_bucket, utc_day
from fallow.functions.scim import with_readback_state
from fallow.operators.signals import deduplicate_events, logins
from fallow.operators.skew import (
    skew_safe_join,
    bloom_filtered_join,
    stretch_of,
    with_lag,
    with_running_totals,
)
from fallow.policy import DEACTIVATION_ACTION, Policy
from fallow.storage.scratch import materialize

_CALL_ORDER = ("called_at", "call_id")


def count_reversals_by_run(calls: DataFrame) -> DataFrame:
    """Count the accounts deactivated on each run day and how many were later reactivated.

    Only confirmed requests are counted. A run's reversal rate is the policy's observed error rate.
    """
    confirmed_calls = _filter_confirmed_calls(calls).select(
        "call_id",
        "user_id",
        "called_at",
        "active",
        struct("called_at", "active").alias("change"),
    )
    was_reversed = col("next.active")
    run_day = utc_day("called_at")
    days_to_reversal = when(was_reversed, datediff(utc_day("next.called_at"), run_day))
    return (
        with_lag(
            confirmed_calls,
            "user_id",
            _CALL_ORDER,
            stretch_of("called_at"),
            "change",
            "next",
            descending=True,
        )
        .filter(~col("active"))
        .groupBy(run_day.alias("run_day"), "user_id")
        .agg(F.min(days_to_reversal).alias("days_off"))
        .groupBy("run_day")
        .agg(
            count("*").alias("deactivated"),
            count("days_off").alias("reversed"),
            (count("days_off") / count("*")).alias("reversed_share"),
            avg("days_off").alias("mean_days_off"),
        )
    )


def find_unreconciled_deactivations(
    audit: DataFrame, calls: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Return deactivations found only in the audit log or only in the calls, matching on email and time.

    An audit event with no request is `outside_process`: it bypassed the safety checks and the safelist.
    A confirmed request with no audit event is `not_audited`. `record_id` is the event ID or call ID.
    """
    requests = (
        with_readback_state(calls.filter(~col("requested_active")))
        .select(col("call_id").cast("string"), lower("email"), "called_at", "active")
        .toDF("record_id", "email", "happened_ts", "active")
    )
    raw_events = audit.filter(is_account_action(DEACTIVATION_ACTION) & succeeded())
    events = materialize(
        deduplicate_events(raw_events, normalized_target(), "event_time").toDF(
            "record_id", "email", "happened_ts"
        )
    )
    confirmed_requests = requests.filter(~col("active")).drop("active")
    unmatched_events = _anti_join_within_tolerance(events, requests, tolerance_seconds)
    unmatched_requests = _anti_join_within_tolerance(
        confirmed_requests, events, tolerance_seconds
    )
    return unmatched_events.select(lit("outside_process").alias("finding"), "*").union(
        unmatched_requests.select(lit("not_audited"), "*")
    )


def get_inactive_periods(calls: DataFrame) -> DataFrame:
    """Return one inactive period per confirmed deactivation.

    `until` is the time of the account's next call of any kind, or a far-future sentinel if there is none.
    """
    states = with_readback_state(calls).select(
        "call_id",
        "user_id",
        lower("email").alias("email"),
        "called_at",
        (~col("requested_active") & ~col("active")).alias("confirmed"),
    )
    return (
        with_lag(
            states,
            "user_id",
            _CALL_ORDER,
            stretch_of("called_at"),
            "called_at",
            "until",
            descending=True,
        )
        .filter("confirmed")
        .withColumn("until", coalesce("until", end_of_day(date(9999, 1, 1))))
        .drop("confirmed")
    )


def find_logins_while_inactive(
    audit: DataFrame, calls: DataFrame, policy: Policy
) -> DataFrame:
    """Return confirmed deactivations that have logins after the call and up to the next, with login statistics.

    Joining periods directly to logins would fan out for an email with many logins and deactivations.
    Instead, take the difference of a running login count at each period's boundaries, per workspace.
    """
    periods = materialize(get_inactive_periods(calls))
    bounds_by_email = periods.groupBy("email").agg(
        F.min("called_at").alias("since"), F.max("until").alias("until")
    )
    login_events = logins(audit, policy).select(
        "event_id", "email", "workspace_id", "event_time"
    )
    candidate_logins = bloom_filtered_join(
        login_events, bounds_by_email, "email"
    ).filter((col("event_time") > col("since")) & (col("event_time") <= col("until")))
    # Wrap the workspace ID in a struct to make the join key null-safe.
    workspace_key = struct("workspace_id").alias("place")
    candidate_logins = materialize(
        deduplicate_events(
            candidate_logins, "email", workspace_key, col("event_time").alias("at")
        )
    )

    boundaries = skew_safe_join(
        periods, candidate_logins.select("email", "place").distinct(), "email", "inner"
    ).select("*", posexplode(array("called_at", "until")).alias("end", "at"))
    boundary_counts = skew_safe_join(
        boundaries,
        _compute_running_login_counts(candidate_logins, boundaries),
        ["email", "place", "at"],
        "inner",
    )
    is_period_end = col("end") == 1
    call_cols = ("call_id", "user_id", "email", "called_at")
    return (
        boundary_counts.groupBy(*call_cols, "place")
        .agg(
            F.sum(when(is_period_end, col("so_far")).otherwise(-col("so_far"))).alias(
                "logins"
            ),
            F.min(when(~is_period_end, col("next_login"))).alias("first_login_ts"),
            F.max(when(is_period_end, col("last_login"))).alias("last_login_ts"),
        )
        .filter(col("logins") > 0)
        .groupBy(*call_cols)
        .agg(
            F.sum("logins").alias("logins"),
            count("place.workspace_id").alias("workspaces"),
            F.min("first_login_ts").alias("first_login_ts"),
            F.max("last_login_ts").alias("last_login_ts"),
        )
    )


def _filter_confirmed_calls(calls: DataFrame) -> DataFrame:
    return with_readback_state(calls).filter(col("active") == col("requested_active"))


def _anti_join_within_tolerance(
    left: DataFrame, right: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Return rows of `left` that have no row in `right` with the same email within the time tolerance.

    `right` is aggregated to one interval per email and tolerance-sized time bucket. Each interval is
    replicated to both adjacent buckets, so a left row is compared with at most three intervals.
    """
    bucket = time_bucket("happened_ts", tolerance_seconds)
    intervals = (
        right.groupBy(col("email").alias("owner"), bucket.alias("slot"))
        .agg(
            add_seconds(F.min("happened_ts"), -tolerance_seconds).alias("since"),
            add_seconds(F.max("happened_ts"), tolerance_seconds).alias("until"),
        )
        .withColumn("slot", explode(sequence(col("slot") - 1, col("slot") + 1)))
    )
    keys_match = (col("email") == col("owner")) & (bucket == col("slot"))
    return left.join(
        intervals,
        keys_match & col("happened_ts").between(col("since"), col("until")),
        "left_anti",
    )


def _compute_running_login_counts(
    login_events: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Compute the running login count (`so_far`) and the last and next login times per email and workspace.

    Returns one row for each distinct login or lookup timestamp.
    """
    key_cols = ("email", "place", "at")
    timeline = (
        login_events.select(*key_cols, col("at").alias("login_at"))
        .unionByName(lookups.select(*key_cols), allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(count("login_at").alias("logins"), F.max("login_at").alias("login_at"))
    )
    return with_running_totals(
        timeline,
        keys=["email", "place"],
        position="at",
        bucket=stretch_of("at"),
        up_to={"so_far": (F.sum, "logins"), "last_login": (F.max, "login_at")},
        beyond={"next_login": (F.min, "login_at")},
    ).drop("logins", "login_at")
