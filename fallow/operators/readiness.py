"""Readiness checks that must pass before accounts are deactivated, reported in a single pass/fail table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from fallow.functions.audit import is_account_event, is_login, is_person
from fallow.functions.clock import days_since, utc_day
from fallow.operators.candidates import activity_basis
from fallow.operators.false_positives import get_recent_activity
from fallow.operators.skew import mark
from fallow.policy import Policy

CHECK_SCHEMA = "check_name string, measured double, bound double, passed boolean"


class NotReadyError(RuntimeError):
    """Raised when the audit log or target list fails a readiness check, so no account should be deactivated."""


@dataclass(frozen=True)
class Tolerances:
    """Configurable thresholds for the readiness checks.

    Attributes:
        target_share: Maximum fraction of the roster that one run may deactivate.
        floor_share: Maximum fraction of targets whose inactivity is based only on the start of the audit history.
    """

    target_share: float = 0.5
    floor_share: float = 0.5


def run_readiness_checks(
    audit: DataFrame,
    roster: DataFrame,
    targets: DataFrame,
    policy: Policy,
    tolerances: Tolerances = Tolerances(),
) -> DataFrame:
    """Return one row per `check_name` with the `measured` value, its `bound` and whether it `passed`.

    The history must be at least as long as the lookback window; all other bounds are upper bounds.
    """
    day = utc_day("event_time")
    login_day = when(
        is_login(policy) & day.between(policy.lookback_start, policy.days_ago(1)), day
    )
    log_metrics = audit.filter(is_account_event()).agg(
        days_since(F.min("event_time"), policy.as_of).alias("history_days"),
        (policy.lookback_days - count_distinct(login_day)).alias("days_without_logins"),
    )

    email = col("email")
    active_emails = get_recent_activity(audit, policy).select("email")
    target_metrics = mark(targets, active_emails, "email", "was_active").agg(
        count("*").alias("targets"),
        count_if(activity_basis() == "floor").alias("on_floor"),
        count_if(~is_person(email) | (email != trim(email))).alias("unmatchable"),
        count_if("was_active").alias("were_active"),
    )
    account_count = roster.agg(count("*")).scalar()
    target_metrics = target_metrics.withColumn(
        "target_share", try_divide("targets", account_count)
    )

    log_checks = array(
        _build_check(
            "history_days", col("history_days"), policy.lookback_days, at_least=True
        ),
        _build_check("days_without_logins", col("days_without_logins"), 0),
    )
    target_checks = array(
        _build_check("target_share", col("target_share"), tolerances.target_share),
        _build_check(
            "floor_share", try_divide("on_floor", "targets"), tolerances.floor_share
        ),
        _build_check("unmatchable_targets", col("unmatchable"), 0),
        _build_check("recently_active_targets", col("were_active"), 0),
    )
    return log_metrics.select(inline(log_checks)).union(
        target_metrics.select(inline(target_checks))
    )


def require_ready(checks: DataFrame) -> None:
    """Raise `NotReadyError` listing the failed checks, if there are any."""
    if failed := checks.filter(~col("passed")).collect():
        raise NotReadyError(
            "; ".join(
                f"{row.check_name} is {row.measured:g}, its bound {row.bound:g}"
                for row in failed
            )
        )


def _build_check(
    name: str, value: Column, bound: float, at_least: bool = False
) -> Column:
    measured = zeroifnull(value).cast("double")
    return struct(
        lit(name).alias("check_name"),
        measured.alias("measured"),
        lit(float(bound)).alias("bound"),
        (measured >= bound if at_least else measured <= bound).alias("passed"),
    )
