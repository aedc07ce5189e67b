"""Schemas, location resolution and readers for the input tables."""

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_diff, timestamp_micros
from pyspark.sql.types import StructType

from fallow.sources.delivery import read_delivered_files

SCHEMAS = {
    "audit_log": """
        event_id string, event_time timestamp, event_date date, service_name string, action_name string,
        workspace_id string, request_params map<string, string>, user_identity struct<email: string>,
        response struct<status_code: int, error_message: string>, source_ip_address string,
        user_agent string, ingested_at timestamp""",
    "audit_delivery": "line_id bigint, file_name string, line string",
    "user_export": "id string, user_name string, active boolean, display_name string",
    "user_pages": "page_id bigint, listing_id bigint, start_index int, body string",
    "roster_snapshots": "snapshot_date date, id string, user_name string, active boolean",
    "safelist": "email string, reason string",
    "patch_calls": """
        call_id bigint, called_at timestamp, user_id string, email string, requested_active boolean,
        patch_status int, readback string""",
    "hr_records": """
        employee_id bigint, work_email string, start_date date, end_date date, department string,
        manager_id bigint""",
    "account_groups": """
        group_id string, display_name string, role_names array<string>,
        members array<struct<member_id: string, member_type: string>>""",
    "inactivity_policies": """
        policy_name string, inactivity_days int, lookback_days int, login_actions array<string>,
        provisioning_actions array<string>""",
}

# Either a base path containing NAME.parquet for each table, or a mapping of table names to locations.
Source = str | PathLike | Mapping[str, str]


def resolve_location(source: Source, table: str) -> tuple[str, str]:
    """Return the source type and location of an input table.

    A location is a Parquet path, `table:NAME` for a catalog table, `csv:PATH` for CSV files with a header
    (such as a manually maintained safelist), or `lines:FOLDER` for delivered JSON Lines audit files.
    """
    if not isinstance(source, Mapping):
        return "parquet", f"{source}/{table}.parquet"
    if table not in source:
        raise KeyError(f"this job reads {table}, but no location is given for it")
    source_type, _, location = source[table].partition(":")
    return (
        (source_type, location)
        if source_type in ("table", "csv", "lines")
        else ("parquet", source[table])
    )


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table, selecting the declared columns that exist in the source.

    Missing columns are omitted rather than filled with nulls, so jobs that need them fail fast.
    Nulls would silently disable the safelist or make the audit log appear to contain no logins.
    """
    match resolve_location(source, table):
        case "table", name:
            df = spark.table(name)
        case "lines", folder:
            return read_delivered_files(spark.read, folder)
        case "csv", path:
            df = spark.read.csv(path, SCHEMAS[table], header=True, enforceSchema=False)
        case _, path:
            df = spark.read.parquet(path)
    source_columns = {name.lower() for name in df.columns}
    declared_columns = StructType.fromDDL(SCHEMAS[table]).names
    return with_utc_timestamps(
        df.select([name for name in declared_columns if name in source_columns])
    )


def with_utc_timestamps(df: DataFrame) -> DataFrame:
    """Interpret `timestamp_ntz` columns, as found in catalog tables, as UTC rather than the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    ntz_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns(
        {
            name: timestamp_micros(timestamp_diff("MICROSECOND", epoch, name))
            for name in ntz_columns
        }
    )
