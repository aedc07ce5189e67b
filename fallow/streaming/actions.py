"""Streaming hourly aggregation of account service events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fallow.functions.audit import failed, is_account_event
from fallow.functions.clock import utc_hour
from fallow.policy import Policy
from fallow.storage.runs import AggregateTable
from fallow.storage.warehouse import Warehouse
from fallow.streaming.first_arrivals import deduplicate_across_batches
from fallow.streaming.job import StreamJob

HOURLY_ACTIONS = "hourly_actions"

_SUM_COUNTS_SQL = """
    SELECT hour_start, action_name, kind, sum(events) AS events, sum(failures) AS failures FROM {rows} GROUP BY ALL"""


def build_hourly_actions_job(
    audit_stream: DataFrame, policy: Policy, output: Warehouse
) -> StreamJob:
    """Build a job that maintains account service event and failure counts per UTC hour and action."""
    schema = "hour_start timestamp, action_name string, kind string, events bigint, failures bigint"
    output.pin(HOURLY_ACTIONS, policy.action_terms)
    table = AggregateTable(output, HOURLY_ACTIONS, schema, _SUM_COUNTS_SQL)
    action = col("action_name")
    kind = (
        when(action.isin(*policy.login_actions), "login")
        .when(action.isin(*policy.provisioning_actions), "provisioning")
        .otherwise("unlisted")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.steps_done == batch_id:
            table.add(
                deduplicate_across_batches(
                    batch_df, batch_id, f"{HOURLY_ACTIONS}_seen", output
                )
                .groupBy(utc_hour("event_time").alias("hour_start"), action)
                .agg(count("*").alias("events"), F.sum("failures").alias("failures"))
                .withColumn("kind", kind)
            )

    events = audit_stream.filter(is_account_event()).select(
        "event_id",
        "event_time",
        action,
        when(failed(), 1).otherwise(0).alias("failures"),
    )
    return StreamJob(
        HOURLY_ACTIONS, output, events, "append", write_batch, table.current
    )
