"""Streaming readers for the input tables."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from fallow.functions.clock import end_of_day
from fallow.sources.delivery import read_delivered_files
from fallow.sources.tables import SCHEMAS, Source, resolve_location, with_utc_timestamps
from fallow.storage.folder import SharedFolder
from fallow.storage.warehouse import Warehouse

# Audit log columns read by the streams. Activity covers the actor and action; signals also need the target user.
ACTIVITY_COLUMNS = """
    event_id string, event_time timestamp, service_name string, action_name string,
    user_identity struct<email: string>, response struct<status_code: int>, ingested_at timestamp"""
SIGNAL_COLUMNS = f"{ACTIVITY_COLUMNS}, event_date date, workspace_id string, request_params map<string, string>"

# Process a backlog in roughly this many micro-batches, so that an interruption doesn't lose all progress.
BACKLOG_BATCHES = 3
# Upper limit on files per micro-batch, regardless of backlog size.
MAX_FILES_PER_BATCH = 10_000
# Split a single-file source into at least this many files, so that every batch is read by several tasks.
_REPLAY_FILES = 4 * BACKLOG_BATCHES


def read_stream(
    source: Source,
    table: str,
    output: Warehouse,
    schema: str | None = None,
    ingested_after: date | None = None,
) -> DataFrame:
    """Stream a table's existing and new files using `schema`, which defaults to the full table schema.

    Directories and catalog tables are streamed in place. A single file cannot be streamed directly,
    so it is split once into several files alongside the output tables, and those are replayed.
    If `ingested_after` is set, only audit rows ingested after that date are included.
    """
    spark, schema = output.spark, schema or SCHEMAS[table]
    ingestion_filter = (
        col("ingested_at") >= end_of_day(ingested_after)
        if ingested_after
        else lit(True)
    )
    source_format, location = resolve_location(source, table)
    if source_format == "parquet" and SharedFolder(spark, location).is_file():
        source_df = spark.read.schema(schema).parquet(location).filter(ingestion_filter)
        location = f"{output.location}/_replays/{table}/{'-'.join(source_df.columns)}/{ingested_after or 'all'}"
        _split_into_files(source_df, location)

    def load_source(reader: DataFrameReader | DataStreamReader) -> DataFrame:
        match source_format:
            case "table":
                return with_utc_timestamps(reader.table(location))
            case "lines":
                return read_delivered_files(reader, location)
            case "parquet":
                return reader.schema(schema).parquet(location)
        raise ValueError(f"{table} cannot be streamed from {source_format} files")

    files_per_batch = min(
        ceil(len(load_source(spark.read).inputFiles()) / BACKLOG_BATCHES),
        MAX_FILES_PER_BATCH,
    )
    stream = load_source(
        spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch or MAX_FILES_PER_BATCH
        )
    )
    return stream.filter(ingestion_filter)


def _split_into_files(df: DataFrame, path: str) -> None:
    """Write `df` as multiple files. Each task splits its own partition, avoiding a shuffle and preserving locality."""
    markers = SharedFolder(df.sparkSession, path)
    if not markers.holds("_complete"):
        df.write.option("maxRecordsPerFile", ceil(df.count() / _REPLAY_FILES)).parquet(
            path, mode="overwrite"
        )
        markers.mark("_complete")
