"""Jobs that build the active account roster from the export or API pages, validate it and track its history."""

from pyspark.sql import DataFrame, SparkSession

from fallow.operators import roster
from fallow.plans.run import MID_2024, JobContext, Settings
from fallow.sources.pages import deduplicate_pages, parse_pages
from fallow.sources.tables import Source
from fallow.workflows.review import write_roster_from_export, write_roster_from_pages
from fallow.workflows.roster_sync import (
    open_roster,
    refresh_from_pages,
    review_refreshed_roster,
    sync_roster,
)


def roster_build(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Rebuild the roster table from the directory export."""
    ctx = JobContext(spark, source, settings)
    return write_roster_from_export(ctx.export, ctx.output)


def roster_from_pages(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Rebuild the roster table from the raw JSON pages of the directory listing."""
    ctx = JobContext(spark, source, settings)
    return write_roster_from_pages(ctx.table("user_pages"), ctx.output)


def roster_total_check(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Reconcile each listing's account count with the directory's reported total to detect truncation."""
    return roster.reconcile_listing_totals(
        deduplicate_pages(
            parse_pages(JobContext(spark, source, settings).table("user_pages"))
        )
    )


def roster_source_diff(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Return the differences between the rosters built from the export and from the API pages."""
    ctx = JobContext(spark, source, settings)
    pages_roster = roster.roster_from_pages(
        deduplicate_pages(parse_pages(ctx.table("user_pages")))
    )
    return roster.diff_roster_sources(ctx.roster, pages_roster)


def roster_sync(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Sync the stored roster (initialized from the latest snapshot) with the export and return the changes."""
    ctx = JobContext(spark, source, settings)
    roster_table = open_roster(
        ctx.output,
        initial=roster.roster_from_latest_snapshot(ctx.table("roster_snapshots")),
    )
    return sync_roster(roster_table, ctx.roster, ctx.output)


def guarded_roster_refresh(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Refresh the stored roster from API pages and review it, guarding against truncated listings.

    If a listing is incomplete, accounts missing from the pages stay on the roster. They are reviewed but put on hold.
    """
    ctx = JobContext(spark, source, settings)
    roster_table = open_roster(
        ctx.output,
        initial=roster.roster_from_latest_snapshot(ctx.table("roster_snapshots")),
    )
    refresh_statuses = refresh_from_pages(
        roster_table, ctx.table("user_pages"), ctx.output
    )
    return review_refreshed_roster(
        ctx.audit, roster_table, refresh_statuses, ctx.safelist, ctx.policy, ctx.output
    )


def roster_history(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Write the validity periods of each account's email and state (SCD Type 2)."""
    ctx = JobContext(spark, source, settings)
    return ctx.output.overwrite(
        "roster_history", roster.build_validity_periods(ctx.table("roster_snapshots"))
    )


def roster_identity_issues(
    spark: SparkSession, source: Source, settings: Settings = MID_2024
) -> DataFrame:
    """Return accounts with a malformed, whitespace-padded or duplicate email, and whether each is flagged."""
    ctx = JobContext(spark, source, settings)
    return roster.find_identity_issues(ctx.roster, ctx.candidates)
