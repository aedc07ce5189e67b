"""Detect accounts that behave like safelisted integrations and could break something if deactivated."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    datediff,
    hypot,
    lit,
    log10,
    pi,
    pmod,
    sha2,
    sin,
    substring,
    unix_seconds,
)

from fallow.functions.aggregates import fraction_if
from fallow.functions.clock import DAY, is_weekend, utc_day
from fallow.models.logistic import compute_roc_auc, fit_logistic_regression
from fallow.operators.safelist import get_safelisted_emails
from fallow.operators.signals import deduplicate_events, logins
from fallow.operators.skew import mark
from fallow.policy import TOKEN_LOGIN, Policy
from fallow.storage.scratch import materialize

log = logging.getLogger(__name__)

INTEGRATION_REASON = "integration"


def score_automation(
    audit: DataFrame, roster: DataFrame, safelist: DataFrame, policy: Policy
) -> DataFrame:
    """Compute `score`, the probability of being `listed` as an integration, for each roster email with logins.

    Features are based on login behaviour only. A quarter of the emails, selected by hash, are
    `held_out` from training and used for evaluation. Unlisted accounts with a high score should
    be reviewed.
    """
    features = _build_login_features()
    account_features = (
        deduplicate_events(logins(audit, policy), "email", "event_time", "action_name")
        .groupBy("email")
        .agg(*(feature.alias(name) for name, feature in features.items()))
        .join(roster.select("email").distinct(), "email", "left_semi")
    )
    integrations = get_safelisted_emails(
        safelist.filter(col("reason") == INTEGRATION_REASON)
    )
    is_held_out = substring(sha2("email", 256), 1, 1).isin("0", "1", "2", "3")
    examples = materialize(
        mark(account_features, integrations, "email", "listed").withColumn(
            "held_out", is_held_out
        )
    )

    score = fit_logistic_regression(
        examples.filter(~col("held_out")), list(features), "listed"
    )
    scored = examples.select(
        "email", "listed", "held_out", "token_share", score.alias("score")
    )
    auc_by_score = compute_roc_auc(
        scored.filter("held_out"), "listed", ["score", "token_share"]
    )
    log.info("held-out area under the ROC curve: %s", auc_by_score)
    return scored


def _build_login_features() -> dict[str, Column]:
    # Human logins cluster in working hours, whatever the time zone; automated logins occur at all hours.
    time_of_day_angle = 2 * pi() * pmod(unix_seconds("event_time"), lit(DAY)) / DAY
    active_span_days = (
        datediff(utc_day(F.max("event_time")), utc_day(F.min("event_time"))) + 1
    )
    return {
        "token_share": fraction_if(col("action_name") == TOKEN_LOGIN),
        "weekend_share": fraction_if(is_weekend(utc_day("event_time"))),
        "hour_concentration": hypot(
            avg(sin(time_of_day_angle)), avg(cos(time_of_day_angle))
        ),
        "log_logins": log10(count("*")),
        "log_daily_logins": log10(1 + count("*") / active_span_days),
    }
