"""Incrementally sync a stored roster, for deployments that need a change log."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit, when

from fallow.functions.aggregates import compute_fingerprint
from fallow.operators.candidates import find_candidates
from fallow.operators.roster import compute_refresh_statuses, compute_roster_changes
from fallow.operators.safelist import mark_safelisted
from fallow.policy import Policy
from fallow.storage.merge import MergeTable
from fallow.storage.scratch import materialize
from fallow.storage.warehouse import Warehouse
from fallow.workflows.review import (
    CANDIDATES,
    check_listing_totals,
    read_pages,
    write_candidates,
)

log = logging.getLogger(__name__)

STORED_ROSTER = "stored_roster"
CHANGE_LOG = "roster_changes"
REFRESH_STATUSES = "refresh_standings"
HELD_CANDIDATES = "held_candidates"


def open_roster(warehouse: Warehouse, initial: DataFrame) -> MergeTable:
    """Open the stored roster, seeding it with `initial` on first use. Later calls ignore `initial`."""
    roster = MergeTable(warehouse, STORED_ROSTER, "email string, user_id string")
    roster.rewrite("initial", initial)
    return roster


def sync_roster(
    roster: MergeTable, source_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Diff the stored roster against `source_df`, log and merge the changes, and return the logged changes.

    The change log is written first, partitioned by sync number. A sync that fails before the merge is
    retried with the same number, so no change is lost or logged twice.
    """
    sync_number = roster.steps_done
    diff_df = compute_roster_changes(roster.read(), source_df)
    warehouse.declare(
        CHANGE_LOG,
        diff_df.withColumn("sync", lit(sync_number)).schema,
        partition_by="sync",
    )
    warehouse.replace_partition(CHANGE_LOG, diff_df, "sync", sync_number)

    changes_df = (
        warehouse.read(CHANGE_LOG).filter(col("sync") == sync_number).drop("sync")
    )
    upserts_df = changes_df.filter(col("change") != "delete").select(
        col("new_email").alias("email"), "user_id"
    )
    roster.rewrite(
        sync_number,
        roster.read().join(changes_df, "user_id", "left_anti").unionByName(upserts_df),
    )
    return changes_df


def refresh_from_pages(
    roster: MergeTable, raw_pages_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Refresh the stored roster from the raw pages, deleting missing accounts only if every listing is complete.

    Returns each account's refresh status. The status table is written first and tagged with the pages'
    fingerprint, so a rerun returns the same rows even though the roster has changed.
    """
    fingerprint = compute_fingerprint(raw_pages_df)
    if warehouse.note(REFRESH_STATUSES) != fingerprint:
        pages_df = read_pages(raw_pages_df, warehouse)
        is_complete = (
            check_listing_totals(pages_df, warehouse)
            .agg(bool_and("complete"))
            .first()[0]
        )
        warehouse.overwrite(
            REFRESH_STATUSES,
            compute_refresh_statuses(roster.read(), pages_df, bool(is_complete)),
            note=fingerprint,
        )
    statuses_df = warehouse.declare(
        REFRESH_STATUSES,
        "user_id string, email string, standing string, fetch_complete boolean",
    )
    roster.rewrite(
        roster.steps_done,
        statuses_df.filter(col("standing").isin("listed", "unverified")),
    )
    log.info("%d accounts are on the refreshed roster", roster.read().count())
    return statuses_df


def review_refreshed_roster(
    audit_df: DataFrame,
    roster: MergeTable,
    statuses_df: DataFrame,
    safelist_df: DataFrame,
    policy: Policy,
    warehouse: Warehouse,
) -> DataFrame:
    """Review the refreshed roster and return the statuses with each candidate's `days_inactive` and `outcome`.

    Candidates not verified by the pages are written to a separate table so downstream jobs cannot target them.
    """
    candidates_df = materialize(find_candidates(audit_df, roster.read(), policy))
    is_unverified = col("standing") == "unverified"
    for table, join_type in ((HELD_CANDIDATES, "left_semi"), (CANDIDATES, "left_anti")):
        subset_df = candidates_df.join(
            statuses_df.filter(is_unverified), "user_id", join_type
        ).select(*candidates_df.columns)
        write_candidates(subset_df, policy, warehouse, table)

    marked_df = mark_safelisted(candidates_df, safelist_df).select(
        "user_id", "days_inactive", "safelisted"
    )
    non_safelisted_outcome = when(is_unverified, "held").otherwise("would_disable")
    outcome = when(col("safelisted"), "safelisted").when(
        ~col("safelisted"), non_safelisted_outcome
    )
    return (
        statuses_df.join(marked_df, "user_id", "left")
        .withColumn("outcome", outcome)
        .drop("safelisted")
    )
