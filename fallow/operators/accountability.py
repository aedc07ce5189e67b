"""Historical audits that check whether each deactivation was justified and each directory change was logged."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    inline,
    least,
    lit,
    lower,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from fallow.functions.audit import (
    normalized_actor,
    is_account_action,
    is_account_event,
    is_login,
    is_provisioning,
    succeeded,
    normalized_target,
)
from fallow.functions.clock import utc_day
from fallow.operators.safelist import mark_safelisted
from fallow.operators.skew import (
    skew_safe_join,
    mark,
    bloom_filtered_join,
    apply_bloom_filter,
    stretch_of,
    with_running_totals,
)
from fallow.policy import (
    ACCOUNT_LEVEL_WORKSPACE,
    ACTIVATION_ACTION,
    DEACTIVATION_ACTION,
    REMOVAL_ACTION,
    RENAME_ACTION,
    Policy,
)
from fallow.storage.scratch import materialize

_SIGNALS = ("login", "onboarding", "floor")


def audit_deactivations(
    audit: DataFrame, calls: DataFrame, safelist: DataFrame, policy: Policy
) -> DataFrame:
    """Return each deactivation request with the account's inactivity at request time and a verdict.

    The point-in-time view uses only events ingested by then. The hindsight view adds late-arriving events.
    """
    requests = calls.filter(~col("requested_active")).select(
        "call_id", "user_id", lower("email").alias("email"), "called_at"
    )
    subjects = array(
        *(
            _subject_key(signal, hindsight, col("email"))
            for signal in _SIGNALS
            for hindsight in (False, True)
        )
    )
    lookups = requests.filter(col("email").isNotNull()).select(
        "call_id", col("called_at").alias("at"), explode(subjects).alias("subject")
    )

    def last_activity(hindsight: bool) -> Column:
        def max_value(signal: str) -> Column:
            is_match = (col("subject.signal") == signal) & (
                col("subject.hindsight") == hindsight
            )
            return F.max(when(is_match, col("best")))

        return timestamp_micros(
            coalesce(max_value("login"), -max_value("onboarding"), -max_value("floor"))
        )

    activity_by_call = (
        skew_safe_join(
            lookups,
            _lookup_facts_as_of(lookups, _extract_facts(audit, policy)),
            ["subject", "at"],
        )
        .groupBy("call_id")
        .agg(
            last_activity(False).alias("effective_last_activity"),
            last_activity(True).alias("in_hindsight"),
        )
    )
    days_inactive, days_in_hindsight = (
        datediff(utc_day("called_at"), utc_day(ts_col))
        for ts_col in ("effective_last_activity", "in_hindsight")
    )
    verdict = (
        when(col("safelisted"), "safelisted")
        .when(days_inactive.isNull(), "unknown")
        .when(days_inactive < policy.inactivity_days, "premature")
        .when(days_in_hindsight < policy.inactivity_days, "overturned")
        .otherwise("justified")
    )
    return mark_safelisted(
        requests.join(activity_by_call, "call_id", "left"), safelist
    ).select(
        *requests.columns,
        "effective_last_activity",
        days_inactive.alias("days_inactive"),
        days_in_hindsight.alias("days_in_hindsight"),
        verdict.alias("verdict"),
    )


def trace_directory_changes(
    audit: DataFrame,
    snapshots: DataFrame,
    export: DataFrame,
    candidates: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Return each change between consecutive directory states with its earliest matching audit event, if any.

    The states are the end-of-day snapshots before the as-of date, then the export from the start of that date.
    """
    prior_snapshots = snapshots.filter(col("snapshot_date") < lit(policy.as_of))
    snapshot_dates = sorted(
        day for (day,) in prior_snapshots.select("snapshot_date").distinct().collect()
    )
    state_dates = lit([*snapshot_dates, policy.as_of])
    columns = ("id", "user_name", "active")
    states = prior_snapshots.select(
        *columns, array_position(state_dates, col("snapshot_date")).cast("int") - 1
    ).union(export.select(*columns, lit(len(snapshot_dates))))
    changes = _diff_directory_states(states.toDF(*columns, "position")).filter(
        col("period").between(1, len(snapshot_dates))
    )

    # Assign each event to the period that ends at the next directory state.
    day = utc_day("event_time")
    period = size(F.filter(state_dates, lambda state_date: state_date < day))
    events = (
        audit.filter(
            succeeded()
            & is_account_event()
            & _classify_change(policy).isNotNull()
            & (day < lit(policy.as_of))
        )
        .groupBy(
            period.alias("period"),
            _classify_change(policy).alias("change"),
            normalized_target().alias("email"),
        )
        .agg(F.min(struct("event_time", "event_id")).alias("first"))
    )
    return mark(
        skew_safe_join(changes, events, ["period", "change", "email"]),
        candidates,
        "user_id",
        "flagged",
    ).select(
        "user_id",
        state_dates[col("period")].alias("seen_on"),
        "change",
        "email",
        "first.event_id",
        "first.event_time",
        "flagged",
    )


def _subject_key(signal: str, hindsight: bool, email: Column) -> Column:
    """Build the composite join key for a fact. The floor signal is global, so its email is empty."""
    key_email = lit("") if signal == "floor" else email
    return struct(
        lit(signal).alias("signal"),
        lit(hindsight).alias("hindsight"),
        key_email.alias("email"),
    )


def _extract_facts(audit: DataFrame, policy: Policy) -> DataFrame:
    """Convert audit events into facts keyed by `subject`, valid from timestamp `at` through `last_day`.

    Lookups take the maximum `value`, so timestamps are negated for signals that need the earliest one.
    """
    micros = unix_micros("event_time")
    max_date = lit(date.max)
    signal_specs = (
        (
            "login",
            is_login(policy),
            normalized_actor(),
            micros,
            date_add("event_date", policy.lookback_days),
        ),
        ("onboarding", is_provisioning(policy), normalized_target(), -micros, max_date),
        ("floor", lit(True), lit(""), -micros, max_date),
    )
    views = ((False, col("ingested_at")), (True, least("ingested_at", "event_time")))
    fact_exprs = (
        when(
            condition,
            struct(
                _subject_key(signal, hindsight, email),
                valid_from.alias("at"),
                value.alias("value"),
                valid_to,
            ),
        )
        for signal, condition, email, value, valid_to in signal_specs
        for hindsight, valid_from in views
    )
    facts = audit.filter(is_account_event()).select(inline(array(*fact_exprs)))
    return facts.toDF("subject", "at", "value", "last_day").filter(
        col("subject").isNotNull()
    )


def _lookup_facts_as_of(lookups: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the maximum valid fact value (`best`) for each lookup's `subject` as of its timestamp `at`.

    Facts from earlier days are pre-aggregated to daily maxima, so the number of dates bounds the join fan-out.
    Same-day facts are unioned with the lookups into one timeline, but only if they exceed the day's opening value.
    """
    day = utc_day("at").alias("day")
    lookup_days = materialize(lookups.select("subject", day).distinct())
    daily_maxima = (
        apply_bloom_filter(facts, lookup_days, "subject")
        .groupBy("subject", utc_day("at").alias("known_on"), "last_day")
        .agg(F.max("value").alias("value"))
    )
    is_unexpired = col("day") <= col("last_day")
    opening_value = F.max(
        when((col("known_on") < col("day")) & is_unexpired, col("value"))
    ).alias("opening")
    opening_values = materialize(
        skew_safe_join(lookup_days, daily_maxima, "subject")
        .groupBy("subject", "day")
        .agg(opening_value)
    )

    exceeds_opening = col("opening").isNull() | (col("value") > col("opening"))
    intraday_facts = bloom_filtered_join(
        facts.select("*", day), opening_values, "subject", "day"
    ).filter(is_unexpired & exceeds_opening)
    lookups_with_opening = skew_safe_join(
        lookups.select("*", day), opening_values, ["subject", "day"]
    )
    timeline = materialize(
        intraday_facts.select("subject", "day", "at", "value")
        .union(lookups_with_opening.select("subject", "day", "at", "opening"))
        .groupBy("subject", "day", "at")
        .agg(F.max("value").alias("value"))
    )
    running_max = with_running_totals(
        timeline, ["subject", "day"], "at", stretch_of("at"), {"best": (F.max, "value")}
    )
    return running_max.select("subject", "at", "best")


def _diff_directory_states(states: DataFrame) -> DataFrame:
    """Diff consecutive states into rows of `user_id`, `period` (the later state's position), `change` and `email`."""
    state = struct(lower("user_name").alias("email"), "active")
    state_pairs = (
        states.withColumn("period", explode(array("position", col("position") + 1)))
        .groupBy(col("id").alias("user_id"), "period")
        .agg(
            F.max(when(col("position") < col("period"), state)).alias("before"),
            F.max(when(col("position") == col("period"), state)).alias("after"),
        )
    )
    before, after = col("before"), col("after")
    change_types = array(
        when(before.isNull(), "added"),
        when(after.isNull(), "removed"),
        when(before["active"] & ~after["active"], "deactivated"),
        when(~before["active"] & after["active"], "activated"),
        when(before["email"] != after["email"], "renamed"),
    )
    email = when(col("change").isin("removed", "renamed"), before["email"]).otherwise(
        after["email"]
    )
    changes = state_pairs.withColumn("change", explode(array_compact(change_types)))
    return changes.select("user_id", "period", "change", email.alias("email"))


def _classify_change(policy: Policy) -> Column:
    is_account_level = col("workspace_id") == ACCOUNT_LEVEL_WORKSPACE
    return (
        when(
            is_account_action(*policy.provisioning_actions) & is_account_level, "added"
        )
        .when(is_account_action(REMOVAL_ACTION), "removed")
        .when(is_account_action(DEACTIVATION_ACTION), "deactivated")
        .when(is_account_action(ACTIVATION_ACTION), "activated")
        .when(
            is_account_action(RENAME_ACTION)
            & col("request_params")["newUserName"].isNotNull(),
            "renamed",
        )
    )
