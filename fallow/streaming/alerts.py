"""Inactivity alerts for users who stop logging in and for new accounts that go unused."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    date_add,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from fallow.functions.audit import (
    normalized_actor,
    is_login,
    is_provisioning,
    succeeded,
    normalized_target,
)
from fallow.functions.clock import DAY, add_seconds, time_bucket, utc_day
from fallow.operators.signals import logins
from fallow.operators.skew import skew_safe_join, apply_bloom_filter
from fallow.policy import Policy
from fallow.storage.runs import UpsertTable
from fallow.storage.warehouse import Warehouse
from fallow.streaming.job import StreamJob

ALERTS = "dormancy_alerts"
SILENCES = "login_silences"
UNUSED_ACCOUNTS = "unused_accounts"
AWAITING_LOGIN = "accounts_awaiting_login"


def dormancy_alerts(
    audit_stream: DataFrame, policy: Policy, output: Warehouse
) -> StreamJob:
    """Build a job that tracks inactivity periods reaching the threshold, with the user's return date if any.

    The state is the set of login dates per email, bounded by the number of calendar days. Each batch
    replaces the rows of the emails that it updated, which covers opening, closing and retracting alerts.
    A user's ongoing inactivity period is stored in advance in `login_silences`. The `dormancy_alerts` view
    selects the periods due by the as-of date, so advancing that date can raise an alert without new events.
    """
    # Verify that the stored inactivity periods use this threshold before declaring the view.
    output.pin(
        ALERTS,
        f"{policy.action_terms} and a threshold of {policy.inactivity_days} days",
    )
    schema = "email string, last_login_day date, alert_day date, returned_day date"
    table = UpsertTable(output, SILENCES, schema, key="email")
    as_of = f"DATE '{policy.as_of}'"
    output.declare_view(
        ALERTS,
        f"""SELECT email, last_login_day, alert_day, IF(returned_day <= {as_of}, returned_day, NULL) AS returned_day
        FROM {output.qualified(SILENCES)} WHERE alert_day <= {as_of}""",
    )
    login_days = (
        logins(audit_stream, policy)
        .groupBy("email")
        .agg(collect_set(utc_day("event_time")).alias("days"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        inactivity_periods = (
            batch_df.withColumn("days", sort_array("days"))
            .select("*", posexplode("days").alias("position", "last_login_day"))
            .select(
                "email",
                "last_login_day",
                date_add("last_login_day", policy.inactivity_days).alias("alert_day"),
                get("days", col("position") + 1).alias("returned_day"),
            )
            .filter(
                col("returned_day").isNull() | (col("returned_day") > col("alert_day"))
            )
        )
        table.upsert(inactivity_periods, replacing=batch_df)

    return StreamJob(
        ALERTS, output, login_days, "update", write_batch, lambda: output.read(ALERTS)
    )


def unused_accounts(
    audit_stream: DataFrame, policy: Policy, output: Warehouse, grace_days: int = 30
) -> StreamJob:
    """Build a job that reports successful provisioning events with no login within the grace period.

    Time is split into tumbling windows as long as the grace period, and the state holds only each email's
    first and last login per window. This is sufficient because a grace period spans the end of one window
    and the start of the next, so it contains a login if and only if it contains the earlier window's last
    login or the later window's first. A provisioning event updates both windows, so their existing login
    aggregates are emitted in the same batch.

    Pending events are stored in `accounts_awaiting_login`; the `unused_accounts` view selects the overdue ones.
    Each batch shuffles and rewrites only the pending events of the emails that it updated.
    """
    output.pin(
        UNUSED_ACCOUNTS, f"{policy.action_terms} and a grace of {grace_days} days"
    )
    schema = (
        "event_id string, email string, provisioned_ts timestamp, deadline_ts timestamp"
    )
    table = UpsertTable(output, AWAITING_LOGIN, schema, key="email")
    overdue_filter = f"deadline_ts < TIMESTAMP '{policy.days_ago(-1)} 00:00:00Z'"
    output.declare_view(
        UNUSED_ACCOUNTS,
        f"SELECT * FROM {output.qualified(AWAITING_LOGIN)} WHERE {overdue_filter}",
    )
    grace_seconds = grace_days * DAY

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        login_periods = batch_df.filter(col("event_id").isNull()).drop("event_id")
        provisioned_df = batch_df.filter(col("event_id").isNotNull()).select(
            "event_id",
            "email",
            col("first_ts").alias("provisioned_ts"),
            add_seconds("first_ts", grace_seconds).alias("deadline_ts"),
        )
        existing_df = table.rows_from(
            apply_bloom_filter(table.read(), batch_df, "email").join(
                batch_df, "email", "left_semi"
            )
        )
        pending_df = existing_df.unionByName(provisioned_df).distinct()
        for boundary_col, login_col in (
            ("provisioned_ts", "last_ts"),
            ("deadline_ts", "first_ts"),
        ):
            in_grace_period = col(login_col).between(
                col("provisioned_ts"), col("deadline_ts")
            )
            joined_df = skew_safe_join(
                pending_df.withColumn(
                    "period", time_bucket(boundary_col, grace_seconds)
                ),
                login_periods,
                ["email", "period"],
            )
            pending_df = joined_df.filter(~in_grace_period.eqNullSafe(True)).select(
                *provisioned_df.columns
            )
        table.upsert(pending_df, replacing=existing_df)

    spans = _login_and_provisioning_spans(audit_stream, policy, grace_seconds)
    return StreamJob(
        UNUSED_ACCOUNTS,
        output,
        spans,
        "update",
        write_batch,
        lambda: output.read(UNUSED_ACCOUNTS),
    )


def _login_and_provisioning_spans(
    audit_stream: DataFrame, policy: Policy, period_seconds: int
) -> DataFrame:
    """Aggregate `first_ts` and `last_ts` for each email's logins per `period`, and for each provisioning `event_id`."""
    period = time_bucket("event_time", period_seconds)
    event_time = col("event_time")
    null_event_id = lit(None).cast("string")
    null_timestamp = lit(None).cast("timestamp")

    def build_update(
        email: Column, target_period: Column, event_id: Column, timestamp: Column
    ) -> Column:
        return struct(
            email.alias("email"),
            target_period.alias("period"),
            event_id.alias("event_id"),
            timestamp.alias("at"),
        )

    is_provisioned = is_provisioning(policy) & succeeded()
    updates = array(
        when(
            is_login(policy),
            build_update(normalized_actor(), period, null_event_id, event_time),
        ),
        when(
            is_provisioned,
            build_update(normalized_target(), period, col("event_id"), event_time),
        ),
        when(
            is_provisioned,
            build_update(normalized_target(), period, null_event_id, null_timestamp),
        ),
        when(
            is_provisioned,
            build_update(
                normalized_target(), period + 1, null_event_id, null_timestamp
            ),
        ),
    )
    return (
        audit_stream.filter(is_login(policy) | is_provisioned)
        .select(inline(updates))
        .filter(col("email").isNotNull())
        .groupBy("email", "period", "event_id")
        .agg(F.min("at").alias("first_ts"), F.max("at").alias("last_ts"))
    )
