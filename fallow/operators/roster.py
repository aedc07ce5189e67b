"""Build, validate and track changes to the roster of active accounts (`email`, `user_id`)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    lower,
    max_by,
    posexplode,
    row_number,
    struct,
    trim,
    when,
)

from fallow.functions.audit import is_person
from fallow.operators.skew import skew_safe_join, mark


def roster_from_export(export: DataFrame, *extra_cols: str) -> DataFrame:
    """Return accounts marked active that have a non-null user name. Accounts sharing an email are all kept."""
    active_accounts = export.filter(col("active") & col("user_name").isNotNull())
    return active_accounts.select(
        lower("user_name").alias("email"), col("id").alias("user_id"), *extra_cols
    )


def find_unnamed_accounts(export: DataFrame) -> DataFrame:
    """Return active accounts excluded from the roster because their user name is null."""
    return export.filter(col("active") & col("user_name").isNull())


def roster_from_pages(deduplicated_pages: DataFrame) -> DataFrame:
    """Return the active accounts in the pages. An account listed on two pages appears twice."""
    return roster_from_export(deduplicated_pages.select(inline("accounts")))


def roster_from_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the roster for the latest snapshot date."""
    latest_date = snapshots.agg(F.max("snapshot_date")).scalar()
    return roster_from_export(snapshots.filter(col("snapshot_date") == latest_date))


def reconcile_listing_totals(deduplicated_pages: DataFrame) -> DataFrame:
    """Compare each listing's distinct account count with the total reported by the directory."""
    entries = deduplicated_pages.select(
        "listing_id", "reported_total", explode_outer("accounts").alias("entry")
    )
    return (
        entries.groupBy("listing_id")
        .agg(
            F.max("reported_total").alias("reported_total"),
            count("entry").alias("entries"),
            count_distinct("entry.id").alias("accounts"),
            count_if("entry.active").alias("active_users"),
        )
        .withColumn("complete", col("accounts").eqNullSafe(col("reported_total")))
    )


def compute_refresh_statuses(
    stored_roster: DataFrame, deduplicated_pages: DataFrame, fetch_complete: bool
) -> DataFrame:
    """Return the `email` and refresh status (`standing`) of each account in the stored or fetched roster.

    Accounts in the pages are "listed" or "not_active". Missing accounts are "removed" after a complete
    fetch and "unverified" otherwise. For duplicates, the latest fetched active entry supplies the email.
    """
    entries = deduplicated_pages.select("page_id", inline("accounts")).filter(
        col("id").isNotNull()
    )
    email_sort_key = struct(-col("page_id"), lower("user_name").alias("email"))
    fetched = entries.groupBy(col("id").alias("user_id")).agg(
        F.min(when(col("active"), email_sort_key))["email"].alias("fetched_email"),
        bool_or("active").alias("active"),
    )
    refresh_status = (
        when(col("active"), "listed")
        .when(~col("active"), "not_active")
        .otherwise("removed" if fetch_complete else "unverified")
    )
    return (
        stored_roster.join(fetched, "user_id", "full")
        .select(
            "user_id",
            coalesce("fetched_email", "email").alias("email"),
            refresh_status.alias("standing"),
        )
        .filter(col("email").isNotNull())
        .withColumn("fetch_complete", lit(fetch_complete))
    )


def diff_roster_sources(export_roster: DataFrame, pages_roster: DataFrame) -> DataFrame:
    """Return the (`user_id`, `email`) pairs whose row counts differ between the two rosters."""
    export_rows = export_roster.withColumn("exported", lit(True))
    page_rows = pages_roster.filter(col("user_id").isNotNull()).withColumn(
        "exported", lit(False)
    )
    difference = (
        when(col("page_rows") == 0, "export_only")
        .when(col("export_rows") == 0, "pages_only")
        .otherwise("repeated")
    )
    return (
        export_rows.unionByName(page_rows)
        .groupBy("user_id", "email")
        .agg(
            count_if("exported").alias("export_rows"),
            count_if(~col("exported")).alias("page_rows"),
        )
        .filter(col("export_rows") != col("page_rows"))
        .withColumn("difference", difference)
    )


def compute_roster_changes(
    stored_roster: DataFrame, desired_roster: DataFrame
) -> DataFrame:
    """Return the inserts, updates and deletes that turn the stored roster into the desired one."""
    old_email = col("old_email")
    new_email = col("new_email")
    change_type = (
        when(old_email.isNull(), "insert")
        .when(new_email.isNull(), "delete")
        .otherwise("update")
    )
    return (
        stored_roster.withColumnRenamed("email", "old_email")
        .join(desired_roster.withColumnRenamed("email", "new_email"), "user_id", "full")
        .filter(~old_email.eqNullSafe(new_email))
        .select("user_id", change_type.alias("change"), old_email, new_email)
    )


def build_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return each `snapshot_date` with its `position` and `next_date`, at most one row per calendar day."""
    dates = snapshots.agg(array_sort(collect_set("snapshot_date")).alias("dates"))
    return dates.select(
        "dates", posexplode("dates").alias("position", "snapshot_date")
    ).select(
        "snapshot_date",
        "position",
        get("dates", col("position") + 1).alias("next_date"),
    )


def build_validity_periods(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per account and run of consecutive snapshots with the same email and state.

    `valid_to` is the first snapshot date after the run. An account has at most one row per snapshot,
    which bounds the window partition size.
    """
    state_cols = ("user_id", "email", "active")
    states = snapshots.select(
        "snapshot_date",
        col("id").alias("user_id"),
        lower("user_name").alias("email"),
        "active",
    )
    # Gaps and islands: the calendar position minus the state's row number is constant within a run.
    run_id = col("position") - row_number().over(
        Window.partitionBy(*state_cols).orderBy("position")
    )
    return (
        states.join(broadcast(build_snapshot_calendar(snapshots)), "snapshot_date")
        .withColumn("run", run_id)
        .groupBy(*state_cols, "run")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            max_by("next_date", "position").alias("valid_to"),
            count("*").alias("snapshots"),
        )
        .select("user_id", "valid_from", "valid_to", "email", "active", "snapshots")
    )


def count_accounts_per_email(roster: DataFrame) -> DataFrame:
    """Return the number of `accounts` for each email."""
    return roster.groupBy("email").agg(count("*").alias("accounts"))


def find_identity_issues(roster: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per account and email issue that could cause incorrect or missed audit event matches."""
    email = col("email")
    issues = array(
        when(~is_person(email), "no_at_sign"),
        when(email != trim(email), "padded"),
        when((email != "") & (col("accounts") > 1), "shared_email"),
    )
    email_issues = count_accounts_per_email(roster).withColumn(
        "issue", explode(array_compact(issues))
    )
    affected_accounts = skew_safe_join(roster, email_issues, "email", "inner")
    return mark(affected_accounts, candidates, "user_id", "flagged").select(
        "user_id", "issue", "email", "accounts", "flagged"
    )
