"""Jobs to plan, simulate, verify and roll back deactivations. None of them sends requests to the directory."""

from pyspark.sql import DataFrame, SparkSession

from fallow.operators import accountability, aftermath, deactivation
from fallow.operators.readiness import Tolerances, run_readiness_checks, require_ready
from fallow.operators.safelist import classify_safelist_entries, exclude_safelisted
from fallow.plans.run import MID_2024, JobContext, Settings
from fallow.policy import Gates
from fallow.sources.tables import Source
from fallow.storage.scratch import materialize
from fallow.workflows.deactivation import (
    apply_plan_to_directory_copy,
    write_remaining_plan,
)
from fallow.workflows.review import READINESS, write_plan

FULL_DRY_RUN = Gates(dry_run=True, single_user=False)
LIVE_TEST = Gates(dry_run=False, single_user=True)
LIVE_RUN = Gates(dry_run=False, single_user=False)


def deactivation_targets(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Return the candidates who are not on the safelist."""
    ctx = JobContext(spark, source, settings)
    return deactivation.select_targets(
        ctx.candidates.select("email", "user_id"), ctx.safelist, FULL_DRY_RUN
    )


def deactivation_readiness(
    spark: SparkSession,
    source: Source,
    settings: Settings = MID_2024,
    target_share: float = Tolerances.target_share,
    floor_share: float = Tolerances.floor_share,
    strict: bool = False,
) -> DataFrame:
    """Check whether the log is complete enough, and the candidate list reliable enough, to deactivate accounts.

    The results are written to a table, and any failed check blocks a live dispatch from the same schema.
    With `strict`, a failed check also fails this job, which stops a scheduled run.
    """
    ctx = JobContext(spark, source, settings)
    targets = exclude_safelisted(ctx.candidates, ctx.safelist)
    checks = run_readiness_checks(
        ctx.audit,
        ctx.roster,
        targets,
        ctx.policy,
        Tolerances(target_share, floor_share),
    )
    checks = ctx.output.overwrite(READINESS, checks)
    if strict:
        require_ready(checks)
    return checks


def deactivation_plan(
    spark: SparkSession,
    source: Source,
    settings: Settings = MID_2024,
    gates: Gates = FULL_DRY_RUN,
) -> DataFrame:
    """Write the planned deactivation request for each target. Defaults to a dry run over all targets."""
    ctx = JobContext(spark, source, settings)
    return write_plan(ctx.candidate_table, ctx.safelist, ctx.output, gates).drop(
        "days_inactive"
    )


def deactivation_test_one(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Write the plan for a single-user live test, deterministically selecting the first target by email and id."""
    ctx = JobContext(spark, source, settings)
    return write_plan(ctx.candidate_table, ctx.safelist, ctx.output, LIVE_TEST).drop(
        "payload"
    )


def deactivation_apply(
    spark: SparkSession,
    source: Source,
    settings: Settings = MID_2024,
    gates: Gates = LIVE_RUN,
) -> DataFrame:
    """Simulate the full deactivation on a stored copy of the directory, and return the copy."""
    ctx = JobContext(spark, source, settings)
    plan = materialize(
        deactivation.deactivation_plan(ctx.candidates, ctx.safelist, gates)
    )
    return apply_plan_to_directory_copy(ctx.export, plan, ctx.output)


def deactivation_verify(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Verify each deactivation request using the account state read back, rather than the status code."""
    return deactivation.verify_deactivation_calls(
        JobContext(spark, source, settings).table("patch_calls")
    )


def deactivation_resume(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Write the targets not yet confirmed as deactivated by a live run started on the as-of date."""
    ctx = JobContext(spark, source, settings)
    plan = materialize(
        deactivation.deactivation_plan(ctx.candidates, ctx.safelist, FULL_DRY_RUN)
    )
    remaining = write_remaining_plan(
        plan, ctx.table("patch_calls"), ctx.policy.as_of, ctx.output
    )
    return remaining.select("email", "user_id", "attempts", "reason")


def reactivation_plan(
    spark: SparkSession,
    source: Source,
    settings: Settings = MID_2024,
    gates: Gates = FULL_DRY_RUN,
) -> DataFrame:
    """Write the planned reactivation requests for deactivated accounts on the safelist."""
    ctx = JobContext(spark, source, settings)
    plan = deactivation.build_reactivation_plan(
        ctx.export, ctx.safelist, ctx.table("patch_calls"), gates
    )
    return ctx.output.overwrite("reactivation_plan", plan)


def logins_after_deactivation(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find confirmed deactivations after which the account still logged in to any workspace."""
    ctx = JobContext(spark, source, settings)
    return aftermath.find_logins_while_inactive(
        ctx.audit, ctx.table("patch_calls"), ctx.policy
    )


def deactivation_justification(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Check whether each past deactivation request met the policy, using the log at the time and the current log."""
    ctx = JobContext(spark, source, settings)
    return accountability.audit_deactivations(
        ctx.audit, ctx.table("patch_calls"), ctx.safelist, ctx.policy
    )


def directory_change_audit(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Match each directory change to its audit event. Unmatched changes were never logged."""
    ctx = JobContext(spark, source, settings)
    snapshots = ctx.table("roster_snapshots")
    return accountability.trace_directory_changes(
        ctx.audit, snapshots, ctx.export, ctx.candidates, ctx.policy
    )


def deactivation_reversals(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Report the number of reactivated accounts and the time to reactivation for each past run."""
    return aftermath.count_reversals_by_run(
        JobContext(spark, source, settings).table("patch_calls")
    )


def deactivation_reconciliation(
    spark: SparkSession,
    source: Source,
    settings: Settings = MID_2024,
    tolerance_seconds: int = 3_600,
) -> DataFrame:
    """Find logged deactivations with no matching request, and confirmed requests missing from the audit log."""
    ctx = JobContext(spark, source, settings)
    return aftermath.find_unreconciled_deactivations(
        ctx.audit, ctx.table("patch_calls"), tolerance_seconds
    )


def safelist_review(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Classify each safelist entry as protecting a candidate, currently unneeded, or protecting no account."""
    ctx = JobContext(spark, source, settings)
    return classify_safelist_entries(ctx.safelist, ctx.export, ctx.candidates)
