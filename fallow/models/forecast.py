"""Forecast daily logins per workspace to help detect missing events or a renamed sign-in action."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from fallow.functions.aggregates import sum_if
from fallow.operators.signals import get_logins_with_day, deduplicate_events
from fallow.policy import Policy
from fallow.storage.scratch import materialize

log = logging.getLogger(__name__)

DAYS_PER_WEEK = 7
# Half-life of the exponential weights used to estimate a workspace's level.
LEVEL_HALF_LIFE_DAYS = 21
# Login count at which a workspace's weekly seasonality gets the same weight as the global seasonality.
SEASONALITY_PRIOR_LOGINS = 350


def forecast_logins(
    audit: DataFrame, policy: Policy, horizon_days: int = 28
) -> DataFrame:
    """Backtest each workspace's daily `forecast` against actual `logins` for the horizon ending on the as-of date.

    The forecast is the workspace's recent level times its weekly seasonality. `baseline` is the
    seasonal naive forecast: the count on the same weekday in the last week of training data.
    """
    cutoff = policy.days_ago(horizon_days)
    workspace_logins = get_logins_with_day(audit, policy).filter(
        col("workspace_id").isNotNull()
    )
    daily_counts = materialize(
        deduplicate_events(workspace_logins, "workspace_id", "day")
        .groupBy("workspace_id", "day")
        .agg(count("*").alias("logins"))
    )
    history = daily_counts.filter(col("day") <= lit(cutoff))
    last_week = history.filter(datediff(lit(cutoff), "day") < DAYS_PER_WEEK).select(
        "workspace_id", weekday("day").alias("weekday"), col("logins").alias("baseline")
    )
    forecast_dates = sequence(date_add(lit(cutoff), 1), lit(policy.as_of))
    forecasts = materialize(
        fit_weekday_volumes(history, cutoff)
        .join(last_week, ["workspace_id", "weekday"], "left")
        .withColumn(
            "day",
            explode(
                F.filter(forecast_dates, lambda day: weekday(day) == col("weekday"))
            ),
        )
        .join(daily_counts, ["workspace_id", "day"], "left")
        .fillna({"logins": 0, "baseline": 0})
        .select("workspace_id", "day", "logins", "baseline", "forecast")
    )
    mae_exprs = (
        avg(F.abs(col(column) - col("logins"))).alias(column)
        for column in ("forecast", "baseline")
    )
    log.info(
        "mean absolute error after %s: %s",
        cutoff,
        forecasts.agg(*mae_exprs).first().asDict(),
    )
    return forecasts


def fit_weekday_volumes(history: DataFrame, cutoff: date) -> DataFrame:
    """Compute the `forecast` for each workspace and `weekday` from daily login counts up to the cutoff.

    Missing days after a workspace's first login count as zero. Small workspaces have too few logins
    to estimate their own seasonality, so it is shrunk towards the global seasonality.
    """
    last_day = lit(cutoff)
    logins = zeroifnull("logins")
    first_day = least(F.min("day"), date_sub(last_day, DAYS_PER_WEEK - 1))
    date_spine = history.groupBy("workspace_id").agg(
        explode(sequence(first_day, last_day)).alias("day")
    )
    weight = F.pow(lit(0.5), datediff(last_day, "day") / LEVEL_HALF_LIFE_DAYS)
    weekday_stats = (
        date_spine.join(history, ["workspace_id", "day"], "left")
        .groupBy("workspace_id", weekday("day").alias("weekday"))
        .agg(
            F.sum(logins).alias("total"),
            avg(logins).alias("mean"),
            (F.sum(weight * logins) / F.sum(weight)).alias("recent_mean"),
        )
    )
    global_shares = history.agg(
        array(
            *(
                try_divide(sum_if(weekday("day") == day, "logins"), F.sum("logins"))
                for day in range(DAYS_PER_WEEK)
            )
        )
    ).scalar()

    window = Window.partitionBy("workspace_id")
    workspace_share = col("mean") / F.sum("mean").over(window)
    workspace_weight = F.sum("total").over(window) / (
        F.sum("total").over(window) + SEASONALITY_PRIOR_LOGINS
    )
    weekday_share = workspace_weight * workspace_share + (1 - workspace_weight) * col(
        "common_share"
    )
    return weekday_stats.withColumn(
        "common_share", get(global_shares, col("weekday"))
    ).select(
        "workspace_id",
        "weekday",
        (F.sum("recent_mean").over(window) * weekday_share).alias("forecast"),
    )
