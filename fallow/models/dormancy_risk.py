"""Predict which active users will have no logins for the full inactivity threshold."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from fallow.functions.clock import start_of_day
from fallow.models.logistic import compute_roc_auc, fit_logistic_regression
from fallow.operators.signals import get_logins_with_day
from fallow.policy import TOKEN_LOGIN, Policy
from fallow.storage.scratch import materialize

log = logging.getLogger(__name__)

TRAINING_CUTOFFS = 4
DAYS_BETWEEN_CUTOFFS = 30
RECENT_DAYS = 30


def score_dormancy_risk(
    audit: DataFrame, policy: Policy, cutoff: date | None = None
) -> DataFrame:
    """Score each email active at the cutoff with its `risk` of having no login in the next inactivity window.

    To avoid data leakage, the model trains only on earlier cutoffs whose labels were known by this
    one. The cutoff defaults to one inactivity window before the as-of date, which makes
    `went_dormant` a held-out label. With a later cutoff, such as the as-of date itself, the risk is
    a forecast and `went_dormant` only means that no login has been observed yet.
    """
    horizon = policy.inactivity_days
    cutoff = cutoff or policy.days_ago(horizon)
    train_cutoffs = [
        cutoff - timedelta(days=horizon + step * DAYS_BETWEEN_CUTOFFS)
        for step in range(TRAINING_CUTOFFS)
    ]
    features = _build_features(horizon)
    examples = materialize(
        _build_login_histories(audit, policy, [cutoff, *train_cutoffs])
    ).withColumns(features)

    is_current = col("cutoff") == lit(cutoff)
    risk = fit_logistic_regression(
        examples.filter(~is_current), list(features), "went_dormant"
    )
    scored = examples.filter(is_current).select(
        "email", "days_idle", "went_dormant", risk.alias("risk")
    )
    auc_by_score = compute_roc_auc(scored, "went_dormant", ["risk", "days_idle"])
    log.info("area under the ROC curve at %s: %s", cutoff, auc_by_score)
    return scored


def _build_login_histories(
    audit: DataFrame, policy: Policy, cutoffs: Sequence[date]
) -> DataFrame:
    """Return one row per cutoff and active email, with login statistics and a dormancy label.

    The statistics cover the inactivity window up to the cutoff; the label covers the window after it.
    """
    horizon = policy.inactivity_days
    age_days = datediff("cutoff", "day")
    is_observed = age_days >= 0
    return (
        get_logins_with_day(audit, policy)
        .filter(
            col("event_time") >= start_of_day(min(cutoffs) - timedelta(days=horizon))
        )
        .groupBy("email", "day")
        .agg(bool_or(col("action_name") == TOKEN_LOGIN).alias("used_token"))
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .filter(age_days.between(-horizon, horizon - 1))
        .groupBy("email", "cutoff")
        .agg(
            F.min(when(is_observed, age_days)).alias("days_idle"),
            F.max(age_days).alias("days_known"),
            count_if(is_observed).alias("login_days"),
            count_if(is_observed & (age_days < RECENT_DAYS)).alias("recent_days"),
            count_if(is_observed & col("used_token")).alias("token_days"),
            bool_and(is_observed).alias("went_dormant"),
        )
        .filter(col("login_days") > 0)
    )


def _build_features(horizon: int) -> dict[str, Column]:
    days_idle = col("days_idle")
    login_days = col("login_days")
    login_rate = login_days / (col("days_known") - days_idle + RECENT_DAYS)
    return {
        "idle_share": days_idle / horizon,
        "log_idle": log1p(days_idle),
        "log_login_days": F.log(login_days),
        "log_recent_days": log1p("recent_days"),
        "known_share": col("days_known") / horizon,
        "log_missed_logins": log1p(days_idle * login_rate),
        "token_day_share": col("token_days") / login_days,
    }
