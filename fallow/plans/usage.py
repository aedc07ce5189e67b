"""Login analytics jobs: login gaps, returning users, active users, cohorts and login methods."""

from pyspark.sql import DataFrame, SparkSession

from fallow.operators import cohorts, login_patterns, sketches
from fallow.plans.run import MID_2024, JobContext, Settings
from fallow.sources.tables import Source


def dormancy_spells(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Summarize login gaps per user to identify users who regularly reach the inactivity threshold."""
    ctx = JobContext(spark, source, settings)
    return login_patterns.summarize_login_gaps(ctx.audit, ctx.policy)


def dormant_account_returns(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Return logins after a gap of at least the inactivity threshold, and whether the IP address was new."""
    ctx = JobContext(spark, source, settings)
    return login_patterns.find_logins_after_dormancy(ctx.audit, ctx.policy)


def return_survival_curve(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Compute the probability that a user has not returned a given number of days after a login."""
    ctx = JobContext(spark, source, settings)
    return login_patterns.compute_survival_curve(ctx.audit, ctx.policy)


def rolling_active_users(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Compute exact active user counts for each day over trailing 1-, 7-, 30- and 90-day windows."""
    ctx = JobContext(spark, source, settings)
    return login_patterns.rolling_active_users(ctx.audit, ctx.policy)


def login_method_mix(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Summarize monthly usage, failures and single-method users for each login method."""
    ctx = JobContext(spark, source, settings)
    return login_patterns.summarize_login_methods(ctx.audit, ctx.policy)


def onboarding_cohort_retention(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Compute the share of each monthly onboarding cohort that logs in during each subsequent month."""
    ctx = JobContext(spark, source, settings)
    return cohorts.compute_cohort_retention(ctx.audit, ctx.policy)


def time_to_first_login(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Compute the time to first login for each monthly onboarding cohort."""
    ctx = JobContext(spark, source, settings)
    return cohorts.time_to_first_login(ctx.audit, ctx.policy)


def approx_active_users(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Write a sketch per workspace and month, then estimate monthly and three-month active users from them."""
    ctx = JobContext(spark, source, settings)
    monthly_sketches = ctx.output.overwrite(
        "monthly_user_sketches",
        sketches.build_monthly_user_sketches(ctx.audit, ctx.policy),
    )
    return sketches.estimate_active_users(monthly_sketches)


def approx_login_gap_quantiles(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Estimate quantiles of the time between a user's logins, per login method."""
    ctx = JobContext(spark, source, settings)
    return sketches.estimate_gap_quantiles(
        sketches.compute_login_gaps(ctx.audit, ctx.policy)
    )


def approx_heavy_actors(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find heavy-hitter actors per account action, which would mask inactivity if the action counted as activity."""
    return sketches.find_heavy_hitters(JobContext(spark, source, settings).audit)
