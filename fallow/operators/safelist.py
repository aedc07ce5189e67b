"""Safelist of accounts that must never be deactivated. Entries match on exact email, ignoring case."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lower, trim, when

from fallow.operators.roster import count_accounts_per_email, roster_from_export
from fallow.operators.skew import mark


def get_safelisted_emails(safelist: DataFrame) -> DataFrame:
    """Return each non-null safelist `email` in lowercase, including duplicates."""
    return safelist.filter(col("email").isNotNull()).select(
        lower("email").alias("email")
    )


def exclude_safelisted(accounts: DataFrame, safelist: DataFrame) -> DataFrame:
    """Return the accounts whose email is not on the safelist."""
    non_safelisted = accounts.join(
        get_safelisted_emails(safelist).distinct(), "email", "left_anti"
    )
    return non_safelisted.select(*accounts.columns)


def mark_safelisted(accounts: DataFrame, safelist: DataFrame) -> DataFrame:
    """Add the boolean column `safelisted`."""
    return mark(accounts, get_safelisted_emails(safelist), "email", "safelisted")


def classify_safelist_entries(
    safelist: DataFrame, export: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Assign each safelisted email a `status` based on its matches in the candidates, roster and directory."""
    directory_emails = export.select(lower("user_name").alias("email")).withColumn(
        "trimmed", trim("email")
    )
    roster_counts = count_accounts_per_email(roster_from_export(export)).toDF(
        "email", "roster_accounts"
    )
    candidate_counts = count_accounts_per_email(candidates).toDF("email", "shielded")

    entries = (
        get_safelisted_emails(safelist)
        .groupBy("email")
        .agg(count("*").alias("entries"))
    )
    entries = (
        entries.join(roster_counts, "email", "left")
        .join(candidate_counts, "email", "left")
        .fillna(0)
    )
    entries = mark(entries, directory_emails, "email", "in_directory")
    entries = mark(
        entries.withColumn("trimmed", trim("email")),
        directory_emails,
        "trimmed",
        "matches_trimmed",
    )
    status = (
        when(col("shielded") > 0, "shielding")
        .when(col("roster_accounts") > 0, "not_needed")
        .when(col("in_directory"), "not_active")
        .when(col("matches_trimmed"), "padded")
        .otherwise("unknown")
    )
    return entries.select(
        "email", "entries", "roster_accounts", "shielded", status.alias("status")
    )
