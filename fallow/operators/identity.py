"""Identity resolution for users with multiple emails, caused by renames or directory typos."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    levenshtein,
    lit,
    lower,
    max_by,
    min_by,
    overlay,
    sequence,
    struct,
    trim,
    unix_micros,
    when,
    xxhash64,
)

from fallow.functions.audit import (
    is_account_action,
    is_person,
    succeeded,
    normalized_target,
)
from fallow.functions.clock import days_since, start_of_day
from fallow.operators.false_positives import join_findings
from fallow.operators.graphs import connected_components
from fallow.operators.signals import get_last_logins, get_recent_logins
from fallow.operators.skew import skew_safe_join
from fallow.policy import RENAME_ACTION, Policy
from fallow.storage.scratch import materialize


def get_email_renames(audit: DataFrame) -> DataFrame:
    """Return successful user email renames, from the old email (`source`) to the new one (`target`)."""
    return (
        audit.filter(is_account_action(RENAME_ACTION) & succeeded())
        .select(
            normalized_target().alias("source"),
            lower(col("request_params")["newUserName"]).alias("target"),
            "event_time",
            "event_id",
        )
        .filter(
            is_person("source") & is_person("target") & (col("source") != col("target"))
        )
    )


def build_alias_groups(audit: DataFrame) -> DataFrame:
    """Map each email in a rename to its alias group's minimum email, size and most recently assigned email."""
    renames = materialize(get_email_renames(audit))
    members = connected_components(renames).toDF("email", "component")
    latest_renames = renames.groupBy(col("target").alias("email")).agg(
        F.max(struct("event_time", "event_id")).alias("given")
    )
    members = materialize(members.join(latest_renames, "email", "left"))
    groups = members.groupBy("component").agg(
        F.min("email").alias("group_email"),
        count("*").alias("group_size"),
        max_by("email", "given").alias("latest_email"),
    )
    return skew_safe_join(members, groups, "component", "inner").select(
        "email", "group_email", "group_size", "latest_email"
    )


def find_candidates_cleared_by_alias(
    audit: DataFrame, candidates: DataFrame, alias_groups: DataFrame, policy: Policy
) -> DataFrame:
    """Return candidates with a login under an alias that is recent enough to count as active.

    A candidate has no such login under its own email, so the group's latest login must belong
    to an alias. This avoids a self-join of the group's members.
    """
    membership = alias_groups.select("email", "group_email")
    active_logins = get_last_logins(
        get_recent_logins(audit, policy).filter(
            col("event_time") >= start_of_day(policy.active_since)
        )
    )
    login_sort_key = struct(-unix_micros("last_login_ts"), "email")
    group_logins = (
        active_logins.join(membership, "email")
        .groupBy("group_email")
        .agg(
            min_by("email", login_sort_key).alias("alias_email"),
            F.max("last_login_ts").alias("alias_login_ts"),
        )
        .withColumn("true_days_inactive", days_since("alias_login_ts", policy.as_of))
    )
    return join_findings(
        candidates,
        skew_safe_join(membership, group_logins, "group_email", "inner").drop(
            "group_email"
        ),
    )


def find_fuzzy_matches(
    audit: DataFrame, candidates: DataFrame, export: DataFrame, policy: Policy
) -> DataFrame:
    """Match candidates with no login to login emails missing from the directory, within edit distance 1."""
    directory_emails = export.select(lower("user_name").alias("email")).distinct()
    unmatched_logins = materialize(
        get_last_logins(get_recent_logins(audit, policy))
        .join(directory_emails, "email", "left_anti")
        .select(
            trim("email").alias("right"),
            col("email").alias("logged_email"),
            "last_login_ts",
        )
    )
    unmatched_candidates = candidates.filter(
        col("never_logged_in") & is_person("email")
    ).select(trim("email").alias("left"), "user_id", "email")
    pairs = skew_safe_join(
        join_within_one_edit(
            unmatched_candidates.select("left"), unmatched_logins.select("right")
        ),
        unmatched_logins,
        "right",
        "inner",
    )
    return skew_safe_join(unmatched_candidates, pairs, "left", "inner").select(
        "user_id", "email", "logged_email", "distance", "last_login_ts"
    )


def join_within_one_edit(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return all (`left`, `right`) string pairs with an edit `distance` of 0 or 1. Strings must be non-empty.

    Two strings are within one edit if and only if they are equal after deleting the same position
    from both, or any one character from either. Each deletion variant is hashed to a join key.
    Only matching strings share a key, regardless of how many have a common domain or prefix,
    and the large shuffle carries just two hashes per row.
    """
    left_df = left_df.distinct().withColumn("left_id", xxhash64("left"))
    right_df = right_df.distinct().withColumn("right_id", xxhash64("right"))
    id_pairs = (
        _build_deletion_keys(left_df, "left", "right")
        .join(_build_deletion_keys(right_df, "right", "left"), "key")
        .select("left_id", "right_id")
        .distinct()
    )
    text_pairs = skew_safe_join(
        skew_safe_join(id_pairs, left_df, "left_id", "inner"),
        right_df,
        "right_id",
        "inner",
    )
    # Computing the distance also filters out rare false matches caused by hash collisions.
    distance = levenshtein("left", "right", threshold=1)
    return text_pairs.select("left", "right", distance.alias("distance")).filter(
        col("distance") >= 0
    )


def _build_deletion_keys(df: DataFrame, side: str, other_side: str) -> DataFrame:
    def build_join_key(edit_type: str, *parts: Column) -> Column:
        return xxhash64(lit(edit_type), *parts)

    text = col(side)
    position = col("position")
    remainder = col("remainder")
    join_keys = array(
        build_join_key("substituted", position, remainder),
        build_join_key(f"{side} is longer", remainder),
        build_join_key(f"{other_side} is longer", text),
    )
    return (
        df.withColumn("position", explode(sequence(lit(1), length(text))))
        .withColumn("remainder", overlay(text, lit(""), position, 1))
        .select(
            f"{side}_id",
            explode(F.slice(join_keys, 1, when(position == 1, 3).otherwise(2))).alias(
                "key"
            ),
        )
    )
