"""Simulate a plan on a copy of the directory table, and resume interrupted runs."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from fallow.operators.deactivation import apply_plan, get_run_progress, verify_plan
from fallow.storage.merge import MergeTable
from fallow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

DIRECTORY_COPY = "directory_copy"
REMAINING_PLAN = "remaining_plan"


def apply_plan_to_directory_copy(
    export: DataFrame, plan: DataFrame, output: Warehouse
) -> DataFrame:
    """Write a copy of the export with the plan's live requests applied, and verify every target account."""
    accounts = export.select(
        col("id").alias("user_id"), "user_name", "active", lit(False).alias("changed")
    )
    directory_copy = MergeTable(output, DIRECTORY_COPY, accounts.schema)
    directory_copy.rewrite(directory_copy.steps_done, apply_plan(accounts, plan))

    results = verify_plan(plan, directory_copy.read())
    confirmed_count, target_count = results.agg(
        count_if(col("status") == "confirmed"), count("*")
    ).first()
    log.info("%d of %d targets are confirmed inactive", confirmed_count, target_count)
    return directory_copy.read()


def write_remaining_plan(
    plan: DataFrame, calls: DataFrame, run_date: date, output: Warehouse
) -> DataFrame:
    """Write the unconfirmed rows of an interrupted run's plan, each with a `reason`."""
    unconfirmed = get_run_progress(plan, calls, run_date).filter(
        col("status") != "confirmed"
    )
    remaining = output.overwrite(
        REMAINING_PLAN, unconfirmed.withColumnRenamed("status", "reason")
    )
    remaining_count = remaining.count()
    log.info(
        "%d targets are done and %d remain",
        plan.count() - remaining_count,
        remaining_count,
    )
    return remaining
