"""Backtest the inactivity review for every day of a period, at the cost of a single review.

An account's status changes only on a few days: when a login enters the lookback window, becomes
stale or leaves the window, when an onboarding appears or becomes stale, and when a snapshot changes
the roster. The backtest computes the delta that each change applies to the totals and takes a
cumulative sum by date. This avoids a cross join of accounts and days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from fallow.functions.audit import is_account_event
from fallow.functions.clock import utc_day
from fallow.operators.roster import roster_from_export, build_snapshot_calendar
from fallow.operators.signals import get_provisioning_events, get_recent_logins
from fallow.policy import Policy

# Counters that make up an email's state on a given day; each delta row adjusts them.
_COUNTERS = ("accounts", "logins", "fresh_logins", "onboardings", "stale_onboardings")


def compute_daily_totals(
    audit: DataFrame, snapshots: DataFrame, policy: Policy, start_date: date
) -> DataFrame:
    """Return the roster size and flagged counts by basis for each day from `start_date` to the as-of date.

    Each day uses the latest snapshot and the audit rows dated on or before it.
    """
    audit = audit.filter(col("event_date") <= lit(policy.as_of))
    deltas = (
        _compute_roster_deltas(snapshots)
        .unionByName(_compute_login_deltas(audit, policy, start_date))
        .unionByName(_compute_onboarding_deltas(audit, policy))
        .filter(col("day") <= lit(policy.as_of))
    )

    # Window partitions stay small: an email has at most a few deltas per day, regardless of event volume.
    running_window = (
        Window.partitionBy("email")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    states = deltas.withColumns(
        {f"{name}_after": F.sum(name).over(running_window) for name in _COUNTERS}
    )
    after = _tally({name: col(f"{name}_after") for name in _COUNTERS})
    before = _tally({name: col(f"{name}_after") - col(name) for name in _COUNTERS})
    metric_deltas = states.select(
        greatest("day", lit(start_date)).alias("as_of"),
        *((after[metric] - before[metric]).alias(metric) for metric in after),
    )

    calendar = audit.sparkSession.range((policy.as_of - start_date).days + 1).select(
        date_add(lit(start_date), col("id").cast("int")).alias("as_of")
    )
    totals = (
        metric_deltas.unionByName(calendar, allowMissingColumns=True)
        .groupBy("as_of")
        .agg(*(zeroifnull(F.sum(metric)).alias(metric) for metric in after))
        .withColumns(
            {metric: F.sum(metric).over(Window.orderBy("as_of")) for metric in after}
        )
    )
    floor_stale_from = (
        audit.filter(is_account_event()).agg(F.min(_first_stale_date(policy))).scalar()
    )
    by_floor = when(col("as_of") >= floor_stale_from, col("without_signal")).otherwise(
        0
    )
    return totals.withColumn("by_floor", by_floor).select(
        "as_of",
        "roster_size",
        (col("by_login") + col("by_onboarding") + col("by_floor")).alias("flagged"),
        "by_login",
        "by_onboarding",
        "by_floor",
    )


def _tally(state: dict[str, Column]) -> dict[str, Column]:
    """Return an email's contribution to each total, given its counters."""
    has_login = state["logins"] > 0
    conditions = {
        "roster_size": lit(True),
        "by_login": has_login & (state["fresh_logins"] == 0),
        "by_onboarding": ~has_login & (state["stale_onboardings"] > 0),
        "without_signal": ~has_login & (state["onboardings"] == 0),
    }
    return {
        metric: when(condition, state["accounts"]).otherwise(0)
        for metric, condition in conditions.items()
    }


def _compute_roster_deltas(snapshots: DataFrame) -> DataFrame:
    account_count = col("count")
    roster_counts = (
        roster_from_export(snapshots, "snapshot_date")
        .groupBy("email", "snapshot_date")
        .count()
    )
    return _explode_deltas(
        roster_counts.join(
            broadcast(build_snapshot_calendar(snapshots)), "snapshot_date"
        ),
        _delta_struct(col("snapshot_date"), accounts=account_count),
        _delta_struct(col("next_date"), accounts=-account_count),
    )


def _compute_login_deltas(
    audit: DataFrame, policy: Policy, start_date: date
) -> DataFrame:
    daily_logins = (
        get_recent_logins(audit, policy.on(start_date))
        .groupBy("email", "event_date")
        .agg(F.max("event_time").alias("event_time"))
    )
    lookback_expiry = date_add("event_date", policy.lookback_days + 1)
    return _explode_deltas(
        daily_logins,
        _delta_struct(col("event_date"), logins=1, fresh_logins=1),
        _delta_struct(
            least(_first_stale_date(policy), lookback_expiry), fresh_logins=-1
        ),
        _delta_struct(lookback_expiry, logins=-1),
    )


def _compute_onboarding_deltas(audit: DataFrame, policy: Policy) -> DataFrame:
    onboardings = (
        get_provisioning_events(audit, policy)
        .groupBy("email")
        .agg(
            F.min("event_date").alias("known_from"),
            F.min(_first_stale_date(policy)).alias("stale_from"),
        )
    )
    return _explode_deltas(
        onboardings,
        _delta_struct(col("known_from"), onboardings=1),
        _delta_struct(col("stale_from"), stale_onboardings=1),
    )


def _first_stale_date(policy: Policy) -> Column:
    """Return the first date on which an event is in the log and has reached the inactivity threshold."""
    return greatest(
        "event_date", date_add(utc_day("event_time"), policy.inactivity_days)
    )


def _delta_struct(day: Column, **changes: Column | int) -> Column:
    return struct(
        day.alias("day"),
        *(lit(changes.get(name, 0)).cast("long").alias(name) for name in _COUNTERS),
    )


def _explode_deltas(df: DataFrame, *deltas: Column) -> DataFrame:
    return df.select("email", inline(array(*deltas)))
