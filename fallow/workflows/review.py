"""End-to-end review pipeline: roster, log profile, candidates, validation and a gated deactivation plan.

Each step overwrites its own table, and downstream steps read from that table. The log is therefore
evaluated once, and the list that reviewers inspect is exactly the list that is acted on.
"""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from fallow.operators.candidates import (
    CANDIDATE_SCHEMA,
    activity_basis,
    find_candidates,
    floor_reliance,
)
from fallow.operators.deactivation import deactivation_plan
from fallow.operators.log_health import action_profile
from fallow.operators.readiness import CHECK_SCHEMA, require_ready
from fallow.operators.roster import (
    reconcile_listing_totals,
    roster_from_export,
    roster_from_pages,
    find_unnamed_accounts,
)
from fallow.operators.safelist import mark_safelisted
from fallow.operators.skew import skew_safe_join
from fallow.policy import Gates, Policy
from fallow.sources.pages import deduplicate_pages, parse_pages, get_unreadable_pages
from fallow.storage.folder import SharedFolder
from fallow.storage.scratch import materialize
from fallow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ROSTER = "users"
UNREADABLE_PAGES = "unreadable_pages"
LISTING_TOTALS = "listing_totals"
ACTION_PROFILE = "action_profile"
CANDIDATES = "inactive_candidates"
CANDIDATE_HISTORY = "candidate_history"
FLOOR_RELIANCE = "floor_reliance"
PLAN = "deactivation_plan"
READINESS = "readiness_checks"


class PolicyMismatchError(ValueError):
    """Raised when the reviewed candidate list was built with a different policy than the current job's."""


@dataclass(frozen=True)
class ReviewResult:
    """The output tables of one review run."""

    roster: DataFrame
    action_profile: DataFrame
    candidates: DataFrame
    floor_reliance: DataFrame
    plan: DataFrame

    def outcomes(self, safelist: DataFrame) -> DataFrame:
        """Return each candidate with its activity basis and outcome: safelisted, planned action, or held by a gate."""
        # Use a struct as the join key: unlike its individual fields, it still matches when an account
        # from the listing pages has a null id.
        join_key = struct("email", "user_id").alias("account")
        planned = self.plan.select(join_key, "action").distinct()
        outcome = when(col("safelisted"), "safelisted").otherwise(
            coalesce("action", lit("held"))
        )
        return skew_safe_join(
            mark_safelisted(self.candidates, safelist).select("*", join_key),
            planned,
            "account",
        ).select(
            "email",
            "user_id",
            "effective_last_activity",
            "days_inactive",
            activity_basis().alias("basis"),
            outcome.alias("outcome"),
        )


def run_review(
    audit: DataFrame,
    directory: DataFrame,
    safelist: DataFrame,
    policy: Policy,
    output: Warehouse,
    gates: Gates = Gates(),
    saved_onboarding: DataFrame | None = None,
) -> ReviewResult:
    """Run all steps for the policy's as-of date. No requests are sent to the directory, regardless of `gates`.

    `directory` is either the export, with one row per account, or the raw pages of the user listing.
    `saved_onboarding` contains onboarding times from dates that have expired from the log.
    """
    if "body" in directory.columns:
        pages = read_pages(directory, output)
        check_listing_totals(pages, output)
        roster = write_roster(roster_from_pages(pages), output)
    else:
        roster = write_roster_from_export(directory, output)
    profile = output.overwrite(ACTION_PROFILE, action_profile(audit))
    flagged = find_candidates(
        audit, roster, policy, profile.agg(F.min("earliest")), saved_onboarding
    )
    candidates = write_candidates(flagged, policy, output)
    floor_usage = output.overwrite(FLOOR_RELIANCE, floor_reliance(candidates))
    return ReviewResult(
        roster,
        profile,
        candidates,
        floor_usage,
        write_plan(candidates, safelist, output, gates),
    )


def write_roster_from_export(export: DataFrame, output: Warehouse) -> DataFrame:
    """Rebuild the roster table from the export, and log how many accounts are excluded for having no name."""
    log.info(
        "%d active accounts are left out because they have no name",
        find_unnamed_accounts(export).count(),
    )
    return write_roster(roster_from_export(export), output)


def write_roster_from_pages(pages: DataFrame, output: Warehouse) -> DataFrame:
    """Rebuild the roster table from raw listing pages."""
    return write_roster(roster_from_pages(read_pages(pages, output)), output)


def read_pages(pages: DataFrame, output: Warehouse) -> DataFrame:
    """Parse raw pages once, write the unreadable ones to a separate table, and return the deduplicated pages."""
    parsed = materialize(parse_pages(pages))
    _, unreadable_count = output.overwrite_counting(
        UNREADABLE_PAGES, get_unreadable_pages(parsed)
    )
    log.info(
        "%d unreadable pages are listed in %s",
        unreadable_count,
        output.qualified(UNREADABLE_PAGES),
    )
    return deduplicate_pages(parsed)


def check_listing_totals(pages: DataFrame, output: Warehouse) -> DataFrame:
    """Write each listing's account count and reported total, and log a warning for every mismatch."""
    totals = output.overwrite(LISTING_TOTALS, reconcile_listing_totals(pages))
    incomplete = totals.filter(~col("complete")).select(
        "listing_id", "accounts", "reported_total"
    )
    for listing in incomplete.toLocalIterator():
        log.warning(
            "listing %d is incomplete: %d accounts were found and %s reported", *listing
        )
    return totals


def write_roster(roster: DataFrame, output: Warehouse) -> DataFrame:
    """Overwrite the roster table and log its row count."""
    stored_roster, row_count = output.overwrite_counting(ROSTER, roster)
    log.info("%d active users are on the roster", row_count)
    return stored_roster


def write_candidates(
    flagged: DataFrame, policy: Policy, output: Warehouse, table: str = CANDIDATES
) -> DataFrame:
    """Overwrite a candidate table and store the policy as its metadata. No accounts are disabled."""
    candidates, row_count = output.overwrite_counting(
        table, flagged, note=policy.to_json()
    )
    log.info("%d candidates as of %s", row_count, policy.as_of)
    return candidates


def read_reviewed_candidates(output: Warehouse, policy: Policy) -> DataFrame:
    """Read the candidate table after validating that it was built with exactly this policy.

    Raises:
        LookupError: No completed candidate list exists, or it has a different as-of date.
        PolicyMismatchError: The list was built with a different threshold, lookback window or action list.
    """
    if not (policy_json := output.note(CANDIDATES)):
        raise LookupError(
            f"{output.qualified(CANDIDATES)} does not exist; run the review and inspect its list first"
        )
    stored = json.loads(policy_json)
    expected = json.loads(policy.to_json())
    if (stored_as_of := stored["as_of"]) != expected["as_of"]:
        raise LookupError(
            f"the candidate list is as of {stored_as_of}, not {policy.as_of}; name that day or review again"
        )
    if differences := [
        f"{name} {stored[name]}, not {value}"
        for name, value in expected.items()
        if stored[name] != value
    ]:
        raise PolicyMismatchError(
            f"the candidate list was made with {' and '.join(differences)}; run the review again"
        )
    return output.declare(CANDIDATES, CANDIDATE_SCHEMA)


def check_stored_readiness(output: Warehouse) -> None:
    """Raise `NotReadyError` if the latest readiness checks stored in this schema did not all pass."""
    if output.holds(READINESS):
        require_ready(output.declare(READINESS, CHECK_SCHEMA))


def write_plan(
    candidates: DataFrame,
    safelist: DataFrame,
    output: Warehouse,
    gates: Gates = Gates(),
) -> DataFrame:
    """Overwrite the deactivation plan table with the requests allowed by `gates`."""
    plan, row_count = output.overwrite_counting(
        PLAN, deactivation_plan(candidates, safelist, gates)
    )
    log.info("%d deactivations are planned under %s", row_count, gates)
    return plan


def write_candidate_history(
    candidates: DataFrame,
    policy: Policy,
    output: Warehouse,
    table: str = CANDIDATE_HISTORY,
    replace: bool = True,
) -> DataFrame:
    """Write candidates to a history table's as-of partition and return it. Other partitions are untouched.

    If `replace` is false, an existing snapshot is kept, even an empty one, and `candidates` is not evaluated.
    """
    as_of = lit(policy.as_of)
    markers = SharedFolder(output.spark, f"{output.location}/_filed/{table}")
    history = output.declare(
        table, candidates.withColumn("as_of", as_of).schema, partition_by="as_of"
    )
    if replace or (
        not markers.holds(str(policy.as_of))
        and history.filter(col("as_of") == as_of).isEmpty()
    ):
        output.replace_partition(table, candidates, "as_of", policy.as_of)
        markers.mark(str(policy.as_of))
    return output.read(table).filter(col("as_of") == as_of)
