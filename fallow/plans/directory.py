"""The only jobs that call the directory service. They require `Settings.directory`; both safety gates default to on."""

from pyspark.sql import DataFrame, SparkSession

from fallow.operators.deactivation import get_call_statuses
from fallow.operators.roster import roster_from_pages
from fallow.plans.deactivation import reactivation_plan
from fallow.plans.run import JobContext, Settings
from fallow.policy import Gates
from fallow.sources.tables import Source
from fallow.workflows.dispatch import dispatch
from fallow.workflows.listing import land_pages, require_complete_listing
from fallow.workflows.review import (
    check_listing_totals,
    read_pages,
    check_stored_readiness,
    read_reviewed_candidates,
    write_plan,
    write_roster,
)


def roster_fetch(
    spark: SparkSession, source: Source, settings: Settings, fetchers: int = 8
) -> DataFrame:
    """Ingest the directory's paginated listing into the `user_pages` table, and rebuild the roster from it.

    If the listing has fewer accounts than the directory reported, the job fails and the roster is unchanged.
    """
    ctx = JobContext(spark, source, settings)
    pages = read_pages(
        land_pages(ctx.directory, ctx.output, fetchers=fetchers), ctx.output
    )
    require_complete_listing(check_listing_totals(pages, ctx.output))
    return write_roster(roster_from_pages(pages), ctx.output)


def deactivation_dispatch(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    gates: Gates = Gates(),
    senders: int = 8,
    attempt: int = 1,
    despite_no_go: bool = False,
) -> DataFrame:
    """Deactivate the last review's non-safelisted candidates, and verify each request by reading the account back.

    Candidates are read from the stored review output, so only reviewed accounts are affected. A list from
    a different date or policy is rejected. Failed readiness checks block a live run unless
    `despite_no_go` is set. Reruns skip requests that were already sent. Increase `attempt` to also
    retry requests that did not take effect.
    """
    ctx = JobContext(spark, source, settings)
    candidates = read_reviewed_candidates(ctx.output, ctx.policy)
    if not gates.dry_run and not despite_no_go:
        check_stored_readiness(ctx.output)
    plan = write_plan(candidates, ctx.safelist, ctx.output, gates)
    return get_call_statuses(
        dispatch(
            plan,
            ctx.directory,
            ctx.output,
            f"disable-{ctx.policy.as_of}",
            attempt,
            senders,
        )
    )


def reactivation_dispatch(
    spark: SparkSession,
    source: Source,
    settings: Settings,
    gates: Gates = Gates(),
    senders: int = 8,
    attempt: int = 1,
) -> DataFrame:
    """Reactivate deactivated accounts on the safelist, and verify each request by reading the account back."""
    ctx = JobContext(spark, source, settings)
    plan = reactivation_plan(spark, source, settings, gates)
    return get_call_statuses(
        dispatch(
            plan,
            ctx.directory,
            ctx.output,
            f"enable-{ctx.policy.as_of}",
            attempt,
            senders,
        )
    )
