"""Detect sign-in actions missing from the policy, which would make their users appear inactive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from fallow.functions.audit import (
    normalized_actor,
    actor_name,
    is_account_action,
    is_person,
    status,
    target_name,
)
from fallow.functions.clock import seconds_between
from fallow.models.logistic import fit_logistic_regression
from fallow.operators.signals import deduplicate_events
from fallow.operators.skew import stretch_of, with_lag
from fallow.policy import Policy
from fallow.storage.scratch import materialize

# An event starts a new session if its actor was inactive for longer than this.
SESSION_GAP_SECONDS = 1_800
# Status code returned for invalid credentials.
HTTP_UNAUTHORIZED = 401

_ACTION_KEY_COLUMNS = ("service_name", "action_name")
_FEATURE_COLUMNS = ("opens_visit", "refused_credentials", "has_target")


def suggest_login_actions(
    audit: DataFrame, policy: Policy, min_similarity: float = 0.8
) -> DataFrame:
    """Score each user action's similarity (`likeness`) to the listed sign-ins and flag it as `suggested` or not.

    A classifier separates events of listed actions from the rest using behaviour only, not action
    names: a sign-in starts a session, sometimes fails authentication, and has no target user.
    This is positive-unlabelled learning. The unlabelled events include unlisted sign-ins, so
    probabilities are underestimated by a constant factor: the mean probability of the listed events
    (Elkan and Noto, KDD 2008). `likeness` is an action's mean probability divided by that factor,
    and is about 1 for a sign-in.

    Event weights sum to 1 per user and action, so an automated client that signs in every minute
    cannot dominate training.
    """
    user_action_count = F.sum("count").over(
        Window.partitionBy("email", *_ACTION_KEY_COLUMNS)
    )
    examples = materialize(
        _build_event_features(audit)
        .groupBy("email", *_ACTION_KEY_COLUMNS, *_FEATURE_COLUMNS)
        .count()
        .withColumn("vote", col("count") / user_action_count)
        .groupBy(*_ACTION_KEY_COLUMNS, *_FEATURE_COLUMNS)
        .agg(F.sum("count").alias("events"), F.sum("vote").alias("votes"))
        .withColumn("listed", is_account_action(*policy.login_actions))
    )
    scored = examples.withColumn(
        "probability",
        fit_logistic_regression(examples, _FEATURE_COLUMNS, "listed", weight="votes"),
    )

    def weighted_mean(column: str) -> Column:
        return F.sum(col(column) * col("votes")) / F.sum("votes")

    mean_listed_probability = (
        scored.filter("listed").agg(weighted_mean("probability")).scalar()
    )
    return (
        scored.groupBy(*_ACTION_KEY_COLUMNS, "listed")
        .agg(
            F.sum("events").alias("events"),
            F.round(F.sum("votes")).cast("long").alias("people"),
            *(
                weighted_mean(feature).alias(f"{feature}_share")
                for feature in _FEATURE_COLUMNS
            ),
            weighted_mean("probability").alias("likeness"),
        )
        .withColumn("likeness", try_divide("likeness", mean_listed_probability))
        .withColumn(
            "suggested",
            (~col("listed") & (col("likeness") >= min_similarity)).eqNullSafe(True),
        )
    )


def _build_event_features(audit: DataFrame) -> DataFrame:
    events = deduplicate_events(
        audit.filter(is_person(actor_name())),
        normalized_actor().alias("email"),
        "event_time",
        *_ACTION_KEY_COLUMNS,
        status().eqNullSafe(HTTP_UNAUTHORIZED).cast("int").alias("refused_credentials"),
        target_name().isNotNull().cast("int").alias("has_target"),
    )
    order_cols = ["event_time", "event_id"]
    events = with_lag(
        events,
        "email",
        order_cols,
        stretch_of("event_time"),
        "event_time",
        "previous_time",
    )
    is_same_session = (
        seconds_between("previous_time", "event_time") <= SESSION_GAP_SECONDS
    )
    return events.withColumn("opens_visit", when(is_same_session, 0).otherwise(1))
