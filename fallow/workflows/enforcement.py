"""Monthly policy enforcement with incremental signals, per-run candidate lists and a deactivation ledger."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from fallow.functions.aggregates import earliest_if, latest_if
from fallow.functions.audit import in_lookback
from fallow.functions.clock import end_of_day
from fallow.operators.candidates import is_flagged, compute_activity_from_signals
from fallow.operators.safelist import exclude_safelisted
from fallow.operators.signals import extract_evidence
from fallow.operators.skew import mark
from fallow.policy import Policy
from fallow.storage.merge import MergeTable
from fallow.storage.warehouse import Warehouse
from fallow.workflows.review import write_candidate_history

log = logging.getLogger(__name__)

SIGNALS = "enforcement_signals"
LISTS = "enforcement_lists"
LEDGER = "enforcement_ledger"

_SIGNAL_SCHEMA = "kind string, email string, event_date date, event_time timestamp"
_LEDGER_SCHEMA = """
    user_id string, email string, disabled_on date, effective_last_activity timestamp, days_inactive int,
    cleared_on date"""


def open_ledger(output: Warehouse) -> MergeTable:
    """Open the ledger of all accounts ever targeted, with their state when first targeted and the date cleared."""
    return MergeTable(output, LEDGER, _LEDGER_SCHEMA)


def enforce(
    audit: DataFrame,
    roster: DataFrame,
    safelist: DataFrame,
    policy: Policy,
    output: Warehouse,
) -> None:
    """Run enforcement for the as-of date, reading only the audit rows ingested since the previous run.

    A completed run is skipped and an interrupted one is resumed. No requests are sent to the directory.
    """
    output.pin(SIGNALS, policy.evidence_terms)
    ledger = open_ledger(output)
    signals = MergeTable(output, SIGNALS, _SIGNAL_SCHEMA)
    if ledger.is_done(policy.as_of):
        return
    new_events = audit.filter(col("ingested_at") < end_of_day(policy.as_of))
    if high_watermark := max(map(date.fromisoformat, signals.steps()), default=None):
        if high_watermark > policy.as_of:
            raise ValueError(
                f"the signals reach {high_watermark}, so a run of {policy.as_of} would see too much"
            )
        new_events = new_events.filter(col("ingested_at") >= end_of_day(high_watermark))
    signals.rewrite(
        policy.as_of,
        _prune_evidence(
            signals.read().unionByName(extract_evidence(new_events, policy)), policy
        ),
    )

    flagged = _compute_account_status(roster, signals.read(), policy).filter(
        is_flagged(policy)
    )
    candidates = write_candidate_history(
        flagged.withColumn("policy", lit(policy.to_json())), policy, output, LISTS
    )
    ledger.rewrite(
        policy.as_of,
        _update_ledger(ledger.read(), roster, candidates, safelist, policy.as_of),
    )
    log.info("the run of %s is entered in %s", policy.as_of, output.qualified(LEDGER))


def _prune_evidence(evidence: DataFrame, policy: Policy) -> DataFrame:
    """Keep each email's earliest onboarding, the history floor, and logins that could be the latest in a future run.

    Logins expire from the lookback window by `event_date`, which may differ from the date of `event_time`. A login
    is therefore kept unless a later one has the same or a later `event_date`. This nearly always leaves one per email.
    """
    is_login = col("kind") == "login"
    daily_evidence = (
        evidence.filter(~is_login | in_lookback(policy))
        .groupBy("kind", "email", when(is_login, col("event_date")).alias("event_date"))
        .agg(coalesce(latest_if(is_login), F.min("event_time")).alias("event_time"))
    )
    date_desc_window = Window.partitionBy("kind", "email").orderBy(desc("event_date"))
    with_running_max = daily_evidence.withColumn(
        "latest", F.max("event_time").over(date_desc_window)
    )
    return with_running_max.filter(col("event_time") == col("latest"))


def _compute_account_status(
    roster: DataFrame, evidence: DataFrame, policy: Policy
) -> DataFrame:
    kind = col("kind")
    signals = evidence.groupBy("email").agg(
        latest_if(kind == "login").alias("last_login_ts"),
        earliest_if(kind == "onboarding").alias("onboarded_ts"),
    )
    history_floor = evidence.filter(kind == "history").agg(F.min("event_time"))
    return compute_activity_from_signals(roster, signals, history_floor, policy.as_of)


def _update_ledger(
    ledger: DataFrame,
    roster: DataFrame,
    candidates: DataFrame,
    safelist: DataFrame,
    as_of: date,
) -> DataFrame:
    existing_entries = mark(
        ledger,
        roster.join(candidates, "user_id", "left_anti"),
        "user_id",
        "proved_active",
    )
    cleared_on = coalesce("cleared_on", when(col("proved_active"), lit(as_of)))
    new_entries = (
        exclude_safelisted(candidates, safelist)
        .join(ledger, "user_id", "left_anti")
        .withColumn("disabled_on", lit(as_of))
    )
    return existing_entries.withColumn("cleared_on", cleared_on).unionByName(
        new_entries, allowMissingColumns=True
    )
