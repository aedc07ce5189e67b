"""Streaming ingestion of delivered audit files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from fallow.operators.skew import skew_safe_join
from fallow.sources.delivery import parse_lines
from fallow.storage.runs import Runs, UpsertTable, build_key_range_filter
from fallow.storage.warehouse import Warehouse
from fallow.streaming.job import StreamJob
from fallow.workflows.archive import store_parsed_lines

LEDGER = "load_ledger"
RECEIPTS = "load_receipts"

_LEDGER_SCHEMA = """
    file_name string, line_count bigint, rejected bigint, events bigint, earliest timestamp, latest timestamp"""
_RECEIPT_SCHEMA = "file_name string, event_id string, event_time timestamp"


def build_ingest_job(line_stream: DataFrame, output: Warehouse) -> StreamJob:
    """Build a job that writes to the batch load's event and quarantine tables and maintains a per-file ledger.

    A small receipt record is stored for each line, because a file can span batches and distinct event counts
    are not additive. Receipts are sorted by file name, and each batch recomputes statistics only for its own files.
    """
    ledger = UpsertTable(output, LEDGER, _LEDGER_SCHEMA, key="file_name")
    receipts = Runs.sorted_by("file_name", output, RECEIPTS, _RECEIPT_SCHEMA)

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        store_parsed_lines(parsed_df, output)
        if receipts.steps_done == batch_id:
            null_if_rejected = {
                name: when(col("reason").isNull(), col(name))
                for name in ("event_id", "event_time")
            }
            receipts.add(parsed_df.withColumns(null_if_rejected))

        batch_files = parsed_df.select("file_name").distinct()
        ledger.upsert(
            skew_safe_join(
                receipts.read().filter(
                    build_key_range_filter(batch_files, "file_name")
                ),
                batch_files,
                "file_name",
                "left_semi",
            )
            .groupBy("file_name")
            .agg(
                count("*").alias("line_count"),
                count_if(col("event_id").isNull()).alias("rejected"),
                count_distinct("event_id").alias("events"),
                F.min("event_time").alias("earliest"),
                F.max("event_time").alias("latest"),
            )
        )

    return StreamJob(
        LEDGER,
        output,
        line_stream,
        "append",
        write_batch,
        ledger.current,
        prepare=parse_lines,
    )
