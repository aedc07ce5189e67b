"""Policy evaluation jobs: validate, compare and backtest alternative thresholds and action lists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fallow.operators import backtest, false_positives, policies
from fallow.plans.run import MID_2024, JobContext, Settings
from fallow.sources.tables import Source


def policy_validation(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Validate each proposed policy and check whether its action names appear in the audit log."""
    ctx = JobContext(spark, source, settings)
    return policies.validate_policies(ctx.table("inactivity_policies"), ctx.audit)


def policy_comparison(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Count the accounts each valid proposal would flag and deactivate, compared with the current policy."""
    ctx = JobContext(spark, source, settings)
    proposals = policies.read_policies(
        ctx.table("inactivity_policies"), ctx.policy.as_of
    )
    return policies.compare_policies(
        ctx.audit, ctx.roster, ctx.safelist, proposals, standard=ctx.policy
    )


def unlisted_login_actions(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Report how the candidate list would change if each unlisted account action counted as a login."""
    ctx = JobContext(spark, source, settings)
    return false_positives.evaluate_unlisted_actions(
        ctx.audit, ctx.standing, ctx.policy
    )


def daily_candidate_backtest(
    spark: SparkSession,
    source: Source,
    settings: Settings = MID_2024,
    first_day: date | None = None,
) -> DataFrame:
    """Backtest daily candidate counts and their basis from `first_day`, which defaults to the start of the year."""
    ctx = JobContext(spark, source, settings)
    first_day = first_day or ctx.policy.as_of.replace(month=1, day=1)
    return backtest.compute_daily_totals(
        ctx.audit, ctx.table("roster_snapshots"), ctx.policy, first_day
    )
