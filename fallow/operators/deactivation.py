"""Build deactivation and reactivation requests, and verify their outcomes from the request log.

Success is determined by the account state read back after a request, never by its status code.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from fallow.functions.clock import start_of_day
from fallow.functions.scim import build_patch_payload, with_readback_state
from fallow.operators.safelist import get_safelisted_emails, exclude_safelisted
from fallow.operators.skew import skew_safe_join
from fallow.policy import Gates

DISABLE = "disable"
ENABLE = "enable"


def select_targets(
    candidates: DataFrame, safelist: DataFrame, gates: Gates = Gates()
) -> DataFrame:
    """Return the candidates to deactivate.

    Safelisted accounts are excluded first so they never count toward the single-user limit.
    """
    return _apply_single_user_limit(exclude_safelisted(candidates, safelist), gates)


def with_request_columns(
    accounts: DataFrame, active: bool, dry_run: bool = True
) -> DataFrame:
    """Add the `action` and the `payload` that would put each account in the given state."""
    action = ENABLE if active else DISABLE
    return accounts.withColumns(
        {
            "action": lit(f"would_{action}" if dry_run else action),
            "payload": lit(build_patch_payload(active)),
        }
    )


def deactivation_plan(
    candidates: DataFrame, safelist: DataFrame, gates: Gates = Gates()
) -> DataFrame:
    """Build one deactivation request per target, with `days_inactive` as the justification."""
    targets = select_targets(
        candidates.select("email", "user_id", "days_inactive"), safelist, gates
    )
    return with_request_columns(targets, active=False, dry_run=gates.dry_run)


def build_reactivation_plan(
    export: DataFrame, safelist: DataFrame, calls: DataFrame, gates: Gates = Gates()
) -> DataFrame:
    """Build one request per deactivated safelisted account, with the time of its last deactivation attempt."""
    deactivated = export.filter(~col("active")).select(
        lower("user_name").alias("email"), col("id").alias("user_id")
    )
    to_reactivate = skew_safe_join(
        deactivated, get_safelisted_emails(safelist).distinct(), "email", "left_semi"
    )
    last_calls = (
        _filter_deactivation_calls(calls)
        .groupBy("user_id")
        .agg(F.max("called_at").alias("last_disable_call_ts"))
    )
    accounts = to_reactivate.join(last_calls, "user_id", "left").select(
        "email", "user_id", "last_disable_call_ts"
    )
    return with_request_columns(
        _apply_single_user_limit(accounts, gates), active=True, dry_run=gates.dry_run
    )


def apply_plan(directory: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the plan to the directory (`user_id`, `user_name`, `active`, `changed`), ignoring dry-run requests.

    `changed` stays set on an account once any plan has changed its state, so applying a plan is
    idempotent.
    """
    desired_states = (
        plan.filter(col("action").isin(DISABLE, ENABLE))
        .groupBy("user_id")
        .agg(bool_or(col("action") == ENABLE).alias("wanted"))
    )
    new_state = coalesce("wanted", "active")
    return directory.join(desired_states, "user_id", "left").withColumns(
        {
            "active": new_state,
            "changed": col("changed") | ~new_state.eqNullSafe(col("active")),
        }
    )


def get_call_statuses(calls: DataFrame) -> DataFrame:
    """Return every request with its read-back state and verification status."""
    return _with_verification_status(
        with_readback_state(calls), wanted=col("requested_active")
    ).select(
        "call_id",
        lower("email").alias("email"),
        "user_id",
        "patch_status",
        "active",
        "status",
    )


def verify_deactivation_calls(calls: DataFrame) -> DataFrame:
    """Return the verification status of each deactivation request."""
    return get_call_statuses(_filter_deactivation_calls(calls))


def verify_plan(plan: DataFrame, directory: DataFrame) -> DataFrame:
    """Return every target with its state in the directory (`user_id`, `active`) and its verification status."""
    states = directory.select("user_id", "active")
    return _with_verification_status(
        skew_safe_join(plan.select("user_id", "email"), states, "user_id")
    )


def get_run_progress(targets: DataFrame, calls: DataFrame, run_date: date) -> DataFrame:
    """Return every target with its number of `attempts` since the run began and the latest attempt's `status`."""
    attempts = (
        with_readback_state(
            _filter_deactivation_calls(calls).filter(
                col("called_at") >= start_of_day(run_date)
            )
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("attempts"),
            max_by("active", struct("called_at", "call_id")).alias("active"),
        )
    )
    progress = skew_safe_join(
        targets, _with_verification_status(attempts).drop("active"), "user_id"
    )
    return progress.fillna({"attempts": 0, "status": "not_tried"})


def _apply_single_user_limit(accounts: DataFrame, gates: Gates) -> DataFrame:
    return (
        accounts.orderBy("email", "user_id").limit(1) if gates.single_user else accounts
    )


def _filter_deactivation_calls(calls: DataFrame) -> DataFrame:
    return calls.filter(~col("requested_active"))


def _with_verification_status(
    observed_states: DataFrame, wanted: Column | bool = False
) -> DataFrame:
    active = col("active")
    status = (
        when(active.isNull(), "unknown")
        .when(active == wanted, "confirmed")
        .when(active, "still_active")
        .otherwise("still_inactive")
    )
    return observed_states.withColumn("status", status)
