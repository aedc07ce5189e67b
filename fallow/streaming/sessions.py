"""Incremental per-user sessionization that handles arbitrarily late events.

The session table grows with the audit log, so it is append-only. Each batch appends the sessions it
creates or extends, plus a tombstone (`absorbed`) for each one it merges into an earlier session. For a
given start time, a session can only grow, and tombstones are permanent. The current state is therefore
the maximum over a session's rows, which duplicate appends do not affect.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_seconds,
    when,
)

from fallow.functions.audit import (
    normalized_actor,
    actor_name,
    is_account_action,
    is_person,
    succeeded,
)
from fallow.functions.clock import add_seconds, time_bucket, utc_week
from fallow.operators.skew import apply_bloom_filter
from fallow.policy import Policy
from fallow.storage.runs import any_of
from fallow.storage.warehouse import Warehouse, repartition_for_write
from fallow.streaming.first_arrivals import (
    deduplicate_across_batches,
    get_event_time_ranges,
)
from fallow.streaming.job import StreamJob

SESSIONS = "activity_sessions"
SESSION_CHANGES = "activity_session_changes"

_CHANGE_SCHEMA = """
    email string, session_start timestamp, session_end timestamp, events bigint, logins bigint,
    absorbed boolean, batch_id bigint, week date"""
_CURRENT_SESSIONS_SQL = """
    SELECT email, session_start, max(session_end) AS session_end, max(events) AS events, max(logins) AS logins
    FROM {changes}
    GROUP BY email, session_start
    HAVING NOT bool_or(absorbed)"""


def build_sessionization_job(
    audit_stream: DataFrame, policy: Policy, output: Warehouse, gap_seconds: int = 1_800
) -> StreamJob:
    """Build the `activity_sessions` job, which groups each user's successful events at most `gap_seconds` apart."""
    output.pin(SESSIONS, f"{policy.action_terms} and a pause of {gap_seconds} seconds")
    output.declare(SESSION_CHANGES, _CHANGE_SCHEMA, partition_by="week")
    output.declare_view(
        SESSIONS,
        _CURRENT_SESSIONS_SQL.format(changes=output.qualified(SESSION_CHANGES)),
    )

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_ranges = get_event_time_ranges(batch_df)
        new_events = deduplicate_across_batches(
            batch_df, batch_id, f"{SESSIONS}_seen", output, time_ranges
        )
        padded_ranges = [
            (
                timestamp_seconds(lit(start - gap_seconds)),
                timestamp_seconds(lit(end + gap_seconds)),
            )
            for start, end in time_ranges
        ]
        if not padded_ranges:
            return
        overlaps = (
            (col("session_end") >= start) & (col("session_start") <= end)
            for start, end in padded_ranges
        )
        # A literal false for the first batch lets Spark skip scanning its emails to look up existing sessions.
        from_earlier_batch = col("batch_id") < batch_id if batch_id else lit(False)
        overlapping = (
            output.read(SESSION_CHANGES)
            .filter((col("week") >= utc_week(padded_ranges[0][0])) & from_earlier_batch)
            .filter(any_of(overlaps))
        )
        existing = output.spark.sql(
            _CURRENT_SESSIONS_SQL,
            changes=apply_bloom_filter(overlapping, new_events, "email"),
        )
        changes = _compute_session_changes(
            existing, _build_partial_sessions(new_events, gap_seconds), gap_seconds
        )
        new_rows = changes.withColumns(
            {"batch_id": lit(batch_id), "week": utc_week("session_end")}
        )
        output.append(
            SESSION_CHANGES,
            repartition_for_write(new_rows, "week").sortWithinPartitions(
                "week", "session_start"
            ),
        )

    def read_current_sessions() -> DataFrame:
        return output.spark.sql(
            _CURRENT_SESSIONS_SQL, changes=output.read(SESSION_CHANGES)
        )

    events = audit_stream.filter(succeeded() & is_person(actor_name())).select(
        "event_id",
        "event_time",
        normalized_actor().alias("email"),
        is_account_action(*policy.login_actions).alias("is_login"),
    )
    return StreamJob(
        SESSIONS, output, events, "append", store_batch, read_current_sessions
    )


def _build_partial_sessions(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate events by user and time bucket of `gap_seconds`.

    Events in the same bucket always share a session, so even a hot key produces only one row per bucket.
    """
    return (
        events.groupBy("email", time_bucket("event_time", gap_seconds).alias("slot"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("events"),
            count_if("is_login").alias("logins"),
        )
        .drop("slot")
    )


def _compute_session_changes(
    existing_sessions: DataFrame, partial_sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return new or extended sessions, plus `absorbed` tombstones for the existing sessions merged into them."""
    session_start = col("session_start")
    is_new = col("is_new")
    user_window = Window.partitionBy("email").orderBy(session_start)
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        session_start <= add_seconds(max_previous_end, gap_seconds)
    ).eqNullSafe(True)
    # Every row contributes to its merged session. An existing session whose start changes also emits a
    # tombstone for its old start.
    absorbed_flags = when(
        ~is_new & (session_start != col("joined_start")), lit([False, True])
    ).otherwise(lit([False]))
    return (
        existing_sessions.withColumn("is_new", lit(False))
        .unionByName(partial_sessions.withColumn("is_new", lit(True)))
        .withColumn("opens_at", when(~is_within_gap, session_start))
        .withColumn("joined_start", F.max("opens_at").over(user_window))
        .withColumn("absorbed", explode(absorbed_flags))
        .withColumn(
            "session_start",
            when(col("absorbed"), session_start).otherwise(col("joined_start")),
        )
        .groupBy("email", "session_start", "absorbed")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("logins").alias("logins"),
            bool_or(is_new).alias("is_new"),
        )
        .filter(is_new | col("absorbed"))
    )
