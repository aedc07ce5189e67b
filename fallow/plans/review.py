"""Inactivity review jobs: inactive accounts, their activity signals, and policy variants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fallow.operators import candidates, signals
from fallow.operators.roster import roster_from_export
from fallow.operators.safelist import exclude_safelisted
from fallow.plans.run import MID_2024, JobContext, Settings
from fallow.policy import Gates
from fallow.sources.tables import Source
from fallow.workflows.archive import build_full_history
from fallow.workflows.enforcement import enforce, open_ledger
from fallow.workflows.retention import (
    copy_log,
    expire_days,
    review_retained_log,
    read_saved_onboarding,
)
from fallow.workflows.review import (
    write_candidate_history,
    run_review,
    write_candidates,
)

# The first review after the oldest days of the 2024 log have exceeded the retention period.
JULY_2024 = Settings(MID_2024.policy.on(date(2024, 7, 31)))


def inactivity_review_run(
    spark: SparkSession,
    source: Source,
    settings: Settings = MID_2024,
    gates: Gates = Gates(),
    use_evidence: bool = False,
) -> DataFrame:
    """Run the full review from the directory export and return each candidate with its basis and outcome.

    If `use_evidence` is set, also use onboarding times saved by the retention workflow or in the signal table.
    """
    ctx = JobContext(spark, source, settings)
    onboarding = read_saved_onboarding(ctx.output, ctx.policy) if use_evidence else None
    return run_review(
        ctx.audit, ctx.export, ctx.safelist, ctx.policy, ctx.output, gates, onboarding
    ).outcomes(ctx.safelist)


def inactivity_review_from_pages(
    spark: SparkSession,
    source: Source,
    settings: Settings = MID_2024,
    gates: Gates = Gates(single_user=False),
) -> DataFrame:
    """Run the full review from raw directory API pages, by default as a dry run over all targets.

    Warns about each listing whose account count differs from the total reported by the directory.
    """
    ctx = JobContext(spark, source, settings)
    pages = ctx.table("user_pages")
    return run_review(
        ctx.audit, pages, ctx.safelist, ctx.policy, ctx.output, gates
    ).outcomes(ctx.safelist)


def inactive_candidates(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Write and return the active accounts that meet or exceed the inactivity threshold."""
    ctx = JobContext(spark, source, settings)
    return write_candidates(
        candidates.find_candidates(ctx.audit, ctx.roster, ctx.policy),
        ctx.policy,
        ctx.output,
    )


def account_standing(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Return the last activity and days inactive for every active account, flagged or not."""
    return JobContext(spark, source, settings).standing


def last_login(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Return each user's latest successful login within the lookback window."""
    ctx = JobContext(spark, source, settings)
    return signals.get_last_logins(signals.get_recent_logins(ctx.audit, ctx.policy))


def onboarding_date(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Return each user's earliest provisioning event, the baseline for users with no login."""
    ctx = JobContext(spark, source, settings)
    return signals.get_onboarding_times(ctx.audit, ctx.policy)


def audit_floor(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Return the start of the account history, the fallback baseline for users absent from the audit log."""
    return signals.get_history_floor(JobContext(spark, source, settings).audit)


def floor_reliance(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Count candidates with no login by baseline: onboarding event or history floor."""
    return candidates.floor_reliance(
        JobContext(spark, source, settings).candidate_table
    )


def inactive_interactive_only(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find candidates without counting token logins as activity, and add each one's last token use.

    This what-if analysis writes to a separate table and leaves the reviewed candidates unchanged.
    """
    ctx = JobContext(spark, source, settings)
    interactive_policy = ctx.policy.interactive_only()
    flagged = candidates.find_candidates(ctx.audit, ctx.roster, interactive_policy)
    flagged = write_candidates(
        flagged, interactive_policy, ctx.output, table="interactive_only_candidates"
    )
    return candidates.with_last_token_use(flagged, ctx.audit, ctx.policy)


def inactive_with_hr_dates(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Find candidates, falling back to the HR start date when the audit log has no onboarding event."""
    ctx = JobContext(spark, source, settings)
    return candidates.candidates_with_hr_baseline(
        ctx.standing, ctx.table("hr_records"), ctx.policy
    )


def inactive_with_full_history(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Write and return candidates from the audit log plus the delivered audit files, which cover older events."""
    ctx = JobContext(spark, source, settings)
    history = build_full_history(ctx.audit, ctx.table("audit_delivery"))
    return write_candidates(
        candidates.find_candidates(history, ctx.roster, ctx.policy),
        ctx.policy,
        ctx.output,
    )


def inactivity_warnings(
    spark: SparkSession,
    source: Source,
    settings: Settings = MID_2024,
    notice_days: int = 14,
) -> DataFrame:
    """Return non-safelisted accounts that will be flagged within `notice_days` unless their owners log in."""
    ctx = JobContext(spark, source, settings)
    return exclude_safelisted(
        candidates.find_accounts_nearing_threshold(
            ctx.standing, ctx.policy, notice_days
        ),
        ctx.safelist,
    )


def spot_check_sample(
    spark: SparkSession,
    source: Source,
    settings: Settings = MID_2024,
    per_basis: int = 20,
) -> DataFrame:
    """Return a deterministic sample of candidates, stratified by basis, for manual review."""
    ctx = JobContext(spark, source, settings)
    return candidates.spot_check_sample(
        ctx.candidate_table, ctx.policy.as_of, per_basis
    )


def candidate_changes(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Return the candidates added, retained and removed since the previous month end.

    Uses last month's stored candidates if available, otherwise rebuilds them from that day's roster snapshot.
    """
    ctx = JobContext(spark, source, settings)
    previous_policy = ctx.policy.at_previous_month_end()
    previous_candidates = candidates.get_historical_candidates(
        ctx.audit, ctx.table("roster_snapshots"), previous_policy
    )
    return candidates.compare_candidate_lists(
        write_candidate_history(
            previous_candidates, previous_policy, ctx.output, replace=False
        ),
        write_candidate_history(ctx.candidates, ctx.policy, ctx.output),
        ctx.roster,
    )


def review_after_retention(
    spark: SparkSession,
    source: Source,
    settings: Settings = JULY_2024,
    retention_days: int = 365,
) -> DataFrame:
    """Apply retention to a copy of the audit log, then review using the retained events and saved evidence.

    Retention is applied as of mid-month and again as of the review date. Each candidate also
    includes its days of inactivity computed without the saved evidence.
    """
    ctx = JobContext(spark, source, settings)
    copy_log(ctx.audit, ctx.output)
    as_of = ctx.policy.as_of
    expire_days(
        ctx.output,
        ctx.policy,
        retention_days,
        earlier_runs=[min(as_of.replace(day=15), as_of)],
    )
    return review_retained_log(ctx.roster, ctx.policy, ctx.output)


def monthly_enforcement_cycle(
    spark: SparkSession,
    source: Source,
    settings: Settings = MID_2024,
    until: date = date.max,
) -> DataFrame:
    """Enforce the policy on each snapshot date and return the ledger of accounts deactivated or found active.

    Skips completed runs and defers snapshots after `until`. No requests are sent to the directory.
    """
    ctx = JobContext(spark, source, settings)
    snapshots = ctx.table("roster_snapshots")
    for day in sorted(
        day
        for (day,) in snapshots.select("snapshot_date").distinct().collect()
        if day <= until
    ):
        roster = roster_from_export(snapshots.filter(col("snapshot_date") == lit(day)))
        enforce(ctx.audit, roster, ctx.safelist, ctx.policy.on(day), ctx.output)
    return open_ledger(ctx.output).read()
