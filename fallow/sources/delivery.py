"""Read delivered JSON Lines audit files and parse them into the audit log schema."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    min_by,
    monotonically_increasing_id,
    struct,
    timestamp_millis,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from fallow.functions.clock import utc_day
from fallow.functions.strict_json import with_json_object

LINE_SCHEMA = """
    eventId string, timestamp bigint, serviceName string, actionName string, workspaceId bigint,
    userIdentity struct<email: string>, requestParams map<string, string>,
    response struct<statusCode: int, errorMessage: string>, sourceIPAddress string, userAgent string"""

REQUIRED_FIELDS = ("eventId", "timestamp", "serviceName", "actionName")

# The audit log columns except the ingestion timestamp, which delivered files do not include.
EVENT_COLUMNS = (
    "event_id",
    "event_time",
    "event_date",
    "service_name",
    "action_name",
    "workspace_id",
    "request_params",
    "user_identity",
    "response",
    "source_ip_address",
    "user_agent",
)

# Timestamps are stored as 64-bit microseconds, so values beyond this bound in either direction overflow.
_MAX_EPOCH_MILLIS = 2**63 // 1000


def read_delivered_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Recursively read raw lines from all files under `path`, using `spark.read` or `spark.readStream`.

    `line_id` is a hash of the file path and line text, so it is stable across runs. `block_start` is the
    offset of the file split, which a single task reads sequentially.
    """
    raw = reader.option("recursiveFileLookup", "true").text(path)
    lines = raw.select("_metadata.file_path", "value", "_metadata.file_block_start")
    return lines.toDF("file_name", "line", "block_start").select(
        xxhash64("file_name", "line").alias("line_id"), "*"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into event columns. Rejected lines get a `reason` and keep their raw text.

    `place` is the sort key: the line ID for table input, or the file name and position for file input.
    File positions are only valid if `lines` comes directly from the scan.
    """
    file_position = struct(
        "file_name", "block_start", monotonically_increasing_id().alias("row")
    )
    lines = lines.withColumn(
        "place", file_position if "block_start" in lines.columns else col("line_id")
    )
    record = col("record")
    millis = when(
        record["timestamp"].between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS),
        record["timestamp"],
    )
    reason = when(trim("line") == "", "empty line").when(
        record.isNull(), "not a well-formed event"
    )
    for field_name in REQUIRED_FIELDS:
        reason = reason.when(record[field_name].isNull(), f"no {field_name}")
    reason = reason.when(millis.isNull(), "timestamp out of range")

    return with_json_object(lines, "line", LINE_SCHEMA, into="record").select(
        "line_id",
        "file_name",
        "place",
        reason.alias("reason"),
        when(reason.isNotNull(), col("line")).alias("line"),
        record["eventId"].alias("event_id"),
        timestamp_millis(millis).alias("event_time"),
        utc_day(timestamp_millis(millis)).alias("event_date"),
        record["serviceName"].alias("service_name"),
        record["actionName"].alias("action_name"),
        record["workspaceId"].cast("string").alias("workspace_id"),
        record["requestParams"].alias("request_params"),
        record["userIdentity"].alias("user_identity"),
        record["response"]
        .cast("struct<status_code: int, error_message: string>")
        .alias("response"),
        record["sourceIPAddress"].alias("source_ip_address"),
        record["userAgent"].alias("user_agent"),
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return invalid lines with their raw text and rejection reason."""
    return parsed.filter(col("reason").isNotNull()).select(
        "line_id", "file_name", "line", "reason"
    )


def distinct_events(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid events by ID, keeping the earliest line. Partial aggregation reduces the shuffle."""
    event_struct = struct(*(column for column in EVENT_COLUMNS if column != "event_id"))
    return (
        parsed.filter(col("reason").isNull())
        .groupBy("event_id")
        .agg(min_by(event_struct, "place").alias("event"))
        .select("event_id", "event.*")
    )
