"""Jobs that check the candidate list for false positives before any account is deactivated."""

from pyspark.sql import DataFrame, SparkSession

from fallow.operators import false_positives, identity
from fallow.plans.run import MID_2024, JobContext, Settings
from fallow.sources.tables import Source


def candidates_with_uncounted_activity(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find candidates with recent activity that the policy does not count, such as API calls."""
    ctx = JobContext(spark, source, settings)
    return false_positives.find_uncounted_activity(
        ctx.audit, ctx.candidate_table, ctx.policy
    )


def lookback_misses(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find candidates marked as never logged in who have logins before the lookback window."""
    ctx = JobContext(spark, source, settings)
    return false_positives.find_logins_before_lookback(
        ctx.audit, ctx.candidates, ctx.policy
    )


def reprovisioned_candidates(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find candidates who were recently reprovisioned but are flagged based on an older signal."""
    ctx = JobContext(spark, source, settings)
    return false_positives.find_reprovisioned_candidates(
        ctx.audit, ctx.candidates, ctx.policy
    )


def locked_out_candidates(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find candidates with repeated failed logins, which indicate a lockout or an attack rather than inactivity."""
    ctx = JobContext(spark, source, settings)
    return false_positives.find_locked_out_candidates(
        ctx.audit, ctx.candidate_table, ctx.policy
    )


def candidate_evidence(
    spark: SparkSession,
    source: Source,
    settings: Settings = MID_2024,
    per_candidate: int = 5,
) -> DataFrame:
    """Return the latest `per_candidate` audit events in which each candidate is the actor or the target."""
    ctx = JobContext(spark, source, settings)
    return false_positives.get_latest_candidate_events(
        ctx.audit, ctx.candidate_table, per_candidate
    )


def identity_near_matches(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find candidates whose directory username is a padded or misspelt variant of an email with logins."""
    ctx = JobContext(spark, source, settings)
    return identity.find_fuzzy_matches(
        ctx.audit, ctx.candidate_table, ctx.export, ctx.policy
    )


def identity_alias_groups(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Group emails linked by rename events into a single identity."""
    return identity.build_alias_groups(JobContext(spark, source, settings).audit)


def candidates_cleared_by_alias(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find candidates who recently logged in under an alias."""
    ctx = JobContext(spark, source, settings)
    return identity.find_candidates_cleared_by_alias(
        ctx.audit, ctx.candidates, identity.build_alias_groups(ctx.audit), ctx.policy
    )
