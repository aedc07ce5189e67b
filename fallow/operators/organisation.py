"""Dormant account breakdowns by department, reporting line, group and role."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    explode,
    grouping,
    inline,
    lit,
    lower,
    struct,
    substring_index,
    when,
)

from fallow.functions.audit import is_person
from fallow.operators.graphs import nearest_marked_ancestor, propagate_labels
from fallow.operators.nesting import aggregate_nested_groups
from fallow.operators.safelist import mark_safelisted
from fallow.operators.skew import skew_safe_join, mark
from fallow.storage.scratch import materialize

UNKNOWN = "(none)"

_COUNTS = ("accounts", "flagged", "targets")


def with_review_flags(
    roster: DataFrame, candidates: DataFrame, safelist: DataFrame
) -> DataFrame:
    """Return each roster account with `is_flagged` and `is_target` (flagged and not safelisted)."""
    accounts = mark_safelisted(
        mark(roster, candidates, "user_id", "is_flagged"), safelist
    )
    is_target = col("is_flagged") & ~col("safelisted")
    return accounts.select(
        "user_id", "email", "is_flagged", is_target.alias("is_target")
    )


def get_latest_employments(hr_records: DataFrame) -> DataFrame:
    """Return the `employee_id` and `department` of the latest employment for each `email`, by start date."""
    employment = struct(
        "start_date", "employee_id", lower("department").alias("department")
    )
    return (
        hr_records.groupBy(lower("work_email").alias("email"))
        .agg(F.max(employment).alias("latest"))
        .select("email", "latest.employee_id", "latest.department")
    )


def rollup_by_department(review_flags: DataFrame, hr_records: DataFrame) -> DataFrame:
    """Count accounts, candidates and targets by email domain and department, with subtotals and a grand total."""
    domain = when(is_person("email"), substring_index("email", "@", -1)).otherwise(
        UNKNOWN
    )
    level = (
        when(grouping("domain") == 1, "total")
        .when(grouping("department") == 1, "domain")
        .otherwise("department")
    )
    return (
        skew_safe_join(review_flags, get_latest_employments(hr_records), "email")
        .withColumn("domain", domain)
        .fillna({"department": UNKNOWN})
        .rollup("domain", "department")
        .agg(
            level.alias("level"),
            count("*").alias("accounts"),
            count_if("is_flagged").alias("flagged"),
            count_if("is_target").alias("targets"),
        )
        .select("level", "domain", "department", *_COUNTS)
        .fillna({"domain": "", "department": ""})
        .withColumn("flagged_share", col("flagged") / col("accounts"))
    )


def find_escalation_managers(
    review_flags: DataFrame, hr_records: DataFrame, as_of: date
) -> DataFrame:
    """Find each target's nearest manager who is still employed, on the roster and not flagged.

    A target's own employment records have a flagged email, so nobody is assigned their own account.
    """
    employees = hr_records.withColumn("email", lower("work_email"))
    is_employed = col("end_date").isNull() | (col("end_date") >= lit(as_of))
    hierarchy = materialize(
        mark(
            employees, review_flags.filter(~col("is_flagged")), "email", "is_active"
        ).select(
            col("employee_id").alias("node"),
            col("manager_id").alias("parent"),
            (is_employed & col("is_active")).alias("marked"),
            "email",
        )
    )
    managers = skew_safe_join(
        nearest_marked_ancestor(hierarchy).toDF("employee_id", "reviewer_id", "hops"),
        hierarchy.select("node", "email").toDF("reviewer_id", "reviewer_email"),
        "reviewer_id",
    )
    assignments = get_latest_employments(hr_records).join(
        managers, "employee_id", "left"
    )
    return skew_safe_join(
        review_flags.filter("is_target"), assignments, "email"
    ).select("user_id", "email", "employee_id", "reviewer_id", "reviewer_email", "hops")


def get_direct_members(groups: DataFrame, member_type: str) -> DataFrame:
    """Return the distinct (`group_id`, `member_id`) pairs for the given member type."""
    return (
        groups.select("group_id", inline("members"))
        .filter((col("member_type") == member_type) & col("member_id").isNotNull())
        .select("group_id", "member_id")
        .distinct()
    )


def resolve_effective_roles(
    candidates: DataFrame, groups: DataFrame, safelist: DataFrame
) -> DataFrame:
    """Return each role a candidate inherits from direct or nested groups, with the nearest granting group.

    Roles are propagated through the group graph only. Accounts are joined last, so an all-users
    group is expanded once rather than at every level.
    """
    grants = groups.select(
        col("group_id").alias("node"),
        explode(array_compact("role_names")).alias("label"),
    )
    inherited_roles = propagate_labels(
        grants, get_direct_members(groups, "Group").toDF("source", "target")
    )
    user_roles = (
        skew_safe_join(
            get_direct_members(groups, "User").toDF("node", "user_id"),
            inherited_roles,
            "node",
            "inner",
        )
        .groupBy("user_id", col("label").alias("role_name"))
        .agg(F.min(struct("hops", "origin")).alias("nearest"))
    )
    return mark_safelisted(candidates.join(user_roles, "user_id"), safelist).select(
        "user_id",
        "role_name",
        "email",
        "days_inactive",
        col("nearest.origin").alias("group_id"),
        (col("nearest.hops") + 1).alias("depth"),
        "safelisted",
    )


def summarize_group_dormancy(review_flags: DataFrame, groups: DataFrame) -> DataFrame:
    """Count direct and nested accounts, candidates and targets per group, and flag groups deactivation would empty."""
    members = review_flags.select(
        "user_id", lit(1), col("is_flagged").cast("int"), col("is_target").cast("int")
    )
    memberships = get_direct_members(groups, "User").toDF("group", "member")
    totals = aggregate_nested_groups(
        get_direct_members(groups, "Group").toDF("source", "target"),
        skew_safe_join(
            memberships, members.toDF("member", *_COUNTS), "member", "inner"
        ),
        _COUNTS,
    )
    return (
        groups.select("group_id")
        .join(totals.withColumnRenamed("group", "group_id"), "group_id", "left")
        .fillna(0)
        .withColumn(
            "emptied", (col("accounts") > 0) & (col("accounts") == col("targets"))
        )
    )
