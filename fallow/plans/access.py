"""Access review jobs covering blind spots of the candidate list, departments, groups, roles and approvers."""

from pyspark.sql import DataFrame, SparkSession

from fallow.operators import blind_spots, organisation
from fallow.plans.run import MID_2024, JobContext, Settings
from fallow.sources.tables import Source
from fallow.storage.scratch import materialize


def logins_outside_roster(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find users who log in without an active account and are therefore not covered by the review."""
    ctx = JobContext(spark, source, settings)
    return blind_spots.find_logins_outside_roster(ctx.audit, ctx.export, ctx.policy)


def leavers_still_active(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find active accounts of former employees, with their candidate status and logins since leaving."""
    ctx = JobContext(spark, source, settings)
    return blind_spots.find_active_leavers(
        ctx.audit, ctx.roster, ctx.candidates, ctx.table("hr_records"), ctx.policy
    )


def dormant_service_principals(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find service principals with no successful call for at least the inactivity threshold."""
    ctx = JobContext(spark, source, settings)
    return blind_spots.find_dormant_service_principals(ctx.audit, ctx.policy)


def workspace_dormancy(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find workspaces that an otherwise active user no longer logs in to, where access can be revoked."""
    ctx = JobContext(spark, source, settings)
    return blind_spots.find_unused_workspaces(
        ctx.audit, ctx.roster, ctx.candidates, ctx.policy
    )


def department_inactivity_rollup(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Roll up policy compliance by email domain and department, with subtotals and a grand total."""
    ctx = JobContext(spark, source, settings)
    return organisation.rollup_by_department(ctx.verdicts, ctx.table("hr_records"))


def dormant_role_holders(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Resolve the roles candidates hold through nested groups. Dormant accounts with roles carry the most risk."""
    ctx = JobContext(spark, source, settings)
    return organisation.resolve_effective_roles(
        ctx.candidates, ctx.table("account_groups"), ctx.safelist
    )


def group_dormancy(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Count each group's direct and nested members due for deactivation, and flag groups that would be left empty."""
    ctx = JobContext(spark, source, settings)
    return organisation.summarize_group_dormancy(
        ctx.verdicts, ctx.table("account_groups")
    )


def review_escalation(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find the nearest active manager in each target's reporting line who can approve the deactivation."""
    ctx = JobContext(spark, source, settings)
    return organisation.find_escalation_managers(
        materialize(ctx.verdicts), ctx.table("hr_records"), ctx.policy.as_of
    )
