"""Validation and impact comparison of proposed policies."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    inline,
    lit,
    size,
    struct,
    when,
)

from fallow.functions.aggregates import earliest_if, latest_if, concat_distinct, sum_if
from fallow.functions.audit import in_lookback, is_account_event
from fallow.functions.clock import days_since
from fallow.operators.candidates import would_flag
from fallow.operators.roster import count_accounts_per_email
from fallow.operators.safelist import mark_safelisted
from fallow.operators.signals import (
    get_history_floor,
    get_provisioning_events,
    get_recent_logins,
)
from fallow.policy import InvalidPolicy, Policy

log = logging.getLogger(__name__)

# Each policy adds two columns to the aggregation, so policies are compared in batches of this size.
POLICIES_PER_PASS = 32

_COMPARISON_SCHEMA = """
    policy_name string, flagged bigint, never_logged_in bigint, on_floor bigint, targets bigint,
    added bigint, dropped bigint"""


def validate_policies(policies: DataFrame, audit: DataFrame) -> DataFrame:
    """Validate each policy's settings, count the log rows its actions match, and list actions not in the log."""
    action = col("action_name")
    action_counts = (
        audit.filter(is_account_event()).groupBy(action).agg(count("*").alias("rows"))
    )
    login_actions, provisioning_actions = (
        array_compact(coalesce(column, array()))
        for column in ("login_actions", "provisioning_actions")
    )
    is_valid = (
        (col("lookback_days") > col("inactivity_days"))
        & (size(login_actions) > 0)
        & (size(provisioning_actions) > 0)
    )
    return (
        policies.withColumn(
            "action_name",
            explode_outer(array_union(login_actions, provisioning_actions)),
        )
        .join(action_counts, "action_name", "left")
        .groupBy("policy_name", is_valid.eqNullSafe(True).alias("valid"))
        .agg(
            sum_if(array_contains("login_actions", action), "rows").alias("login_rows"),
            sum_if(array_contains("provisioning_actions", action), "rows").alias(
                "provisioning_rows"
            ),
            concat_distinct(when(col("rows").isNull(), action)).alias("unseen_actions"),
        )
    )


def read_policies(policies: DataFrame, as_of: date) -> dict[str, Policy]:
    """Parse the manually maintained settings table into policies by name. Invalid rows are logged and skipped."""
    valid_policies = {}
    for row in policies.collect():
        try:
            valid_policies[row.policy_name] = Policy(
                as_of,
                row.inactivity_days,
                row.lookback_days,
                row.login_actions,
                row.provisioning_actions,
            )
        except InvalidPolicy as exc:
            log.warning("policy %r is not run: %s", row.policy_name, exc)
    return valid_policies


def compare_policies(
    audit: DataFrame,
    roster: DataFrame,
    safelist: DataFrame,
    proposals: Mapping[str, Policy],
    standard: Policy,
) -> DataFrame:
    """Count the accounts each proposal would flag and deactivate, compared with `standard` on its as-of date."""
    emails = mark_safelisted(count_accounts_per_email(roster), safelist)
    proposal_items = list(proposals.items())
    batch_results = [
        _compare_in_one_pass(
            audit,
            emails,
            dict(proposal_items[start : start + POLICIES_PER_PASS]),
            standard,
        )
        for start in range(0, len(proposal_items), POLICIES_PER_PASS)
    ]
    if not batch_results:
        return audit.sparkSession.createDataFrame([], _COMPARISON_SCHEMA)
    return reduce(DataFrame.unionByName, batch_results)


def _compare_in_one_pass(
    audit: DataFrame,
    emails: DataFrame,
    proposals: Mapping[str, Policy],
    standard: Policy,
) -> DataFrame:
    signals = _signals_per_policy(audit, [standard, *proposals.values()])
    proposal_structs = [
        struct(
            lit(name).alias("policy_name"),
            lit(policy.inactivity_days).alias("threshold"),
            col(f"login_{index}").alias("login"),
            col(f"onboarding_{index}").alias("onboarding"),
        )
        for index, (name, policy) in enumerate(proposals.items(), start=1)
    ]
    days_inactive = days_since(coalesce("login", "onboarding", "floor"), standard.as_of)
    policy_flags = (
        emails.join(signals, "email", "left")
        .withColumn("floor", get_history_floor(audit).scalar())
        .withColumn(
            "by_standard", would_flag(standard, "login_0", "onboarding_0", "floor")
        )
        .select(
            "accounts",
            "safelisted",
            "floor",
            "by_standard",
            inline(array(*proposal_structs)),
        )
        .withColumn("by_proposal", (days_inactive >= col("threshold")).eqNullSafe(True))
    )
    proposal_flagged = col("by_proposal")
    standard_flagged = col("by_standard")
    metric_conditions = {
        "flagged": proposal_flagged,
        "never_logged_in": proposal_flagged & col("login").isNull(),
        "on_floor": proposal_flagged
        & col("login").isNull()
        & col("onboarding").isNull(),
        "targets": proposal_flagged & ~col("safelisted"),
        "added": proposal_flagged & ~standard_flagged,
        "dropped": ~proposal_flagged & standard_flagged,
    }
    # Name-only placeholder rows keep every proposal in the result when the roster is empty.
    placeholders = audit.sparkSession.range(1).select(
        explode(lit(list(proposals))).alias("policy_name")
    )
    return (
        policy_flags.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("policy_name")
        .agg(
            *(
                sum_if(condition, "accounts").alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )


def _signals_per_policy(audit: DataFrame, policies: list[Policy]) -> DataFrame:
    """Compute each email's `login_N` and `onboarding_N` for policy N, using shared scans that cover all policies."""

    def is_one_of(actions: tuple[str, ...], column: str) -> Column:
        return col(column).isin(*actions)

    combined_policy = replace(
        max(policies, key=lambda policy: policy.lookback_days),
        login_actions=[
            action for policy in policies for action in policy.login_actions
        ],
        provisioning_actions=[
            action for policy in policies for action in policy.provisioning_actions
        ],
    )
    common_cols = ("email", "event_time", "event_date")
    action = col("action_name")
    events = (
        get_recent_logins(audit, combined_policy)
        .select(*common_cols, action.alias("signed_in_by"))
        .unionByName(
            get_provisioning_events(audit, combined_policy).select(
                *common_cols, action.alias("added_by")
            ),
            allowMissingColumns=True,
        )
    )
    agg_exprs = []
    for index, policy in enumerate(policies):
        is_qualifying_login = is_one_of(
            policy.login_actions, "signed_in_by"
        ) & in_lookback(policy)
        agg_exprs.append(latest_if(is_qualifying_login).alias(f"login_{index}"))
        agg_exprs.append(
            earliest_if(is_one_of(policy.provisioning_actions, "added_by")).alias(
                f"onboarding_{index}"
            )
        )
    return events.groupBy("email").agg(*agg_exprs)
