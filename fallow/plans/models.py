"""Jobs that train models on the audit log. Each logs its performance against a simple heuristic baseline."""

from pyspark.sql import DataFrame, SparkSession

from fallow.models.automation import score_automation
from fallow.models.dormancy_risk import score_dormancy_risk
from fallow.models.forecast import forecast_logins
from fallow.models.segments import segment_users
from fallow.models.sign_in_actions import suggest_login_actions
from fallow.plans.run import MID_2024, JobContext, Settings
from fallow.sources.tables import Source


def dormancy_risk_model(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Return each user's dormancy risk as predicted one threshold period ago, alongside the actual outcome."""
    ctx = JobContext(spark, source, settings)
    return score_dormancy_risk(ctx.audit, ctx.policy)


def automation_account_model(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Score each account's similarity to safelisted integrations, so it can be safelisted before deactivation."""
    ctx = JobContext(spark, source, settings)
    return score_automation(ctx.audit, ctx.roster, ctx.safelist, ctx.policy)


def usage_segments(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Cluster recently active users into four segments by login pattern."""
    ctx = JobContext(spark, source, settings)
    return segment_users(ctx.audit, ctx.policy)


def login_volume_forecast(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Compare forecast and actual logins per workspace, using the last four weeks as a holdout period."""
    ctx = JobContext(spark, source, settings)
    return forecast_logins(ctx.audit, ctx.policy)


def login_action_suggestions(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Score each action's similarity to the policy's login actions, and suggest unlisted actions to add."""
    ctx = JobContext(spark, source, settings)
    return suggest_login_actions(ctx.audit, ctx.policy)
