"""Test data builders and assertion helpers. All people and addresses are synthetic."""

import json
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fallow import Policy, Warehouse
from fallow.plans.statements import build_statement
from fallow.sources.tables import SCHEMAS

POLICY = Policy(as_of=date(2024, 6, 30))

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_FLAG = pa.bool_()
_DAY = pa.date32()
_INSTANT = pa.timestamp("us", "UTC")
_TEXTS = pa.list_(pa.string())
ARROW_COLUMNS = {
    "audit_log": {
        "event_id": _TEXT,
        "event_time": _INSTANT,
        "event_date": _DAY,
        "service_name": _TEXT,
        "action_name": _TEXT,
        "workspace_id": _TEXT,
        "request_params": pa.map_(_TEXT, _TEXT),
        "user_identity": pa.struct({"email": _TEXT}),
        "response": pa.struct({"status_code": _INT, "error_message": _TEXT}),
        "source_ip_address": _TEXT,
        "user_agent": _TEXT,
        "ingested_at": _INSTANT,
    },
    "audit_delivery": {"line_id": _LONG, "file_name": _TEXT, "line": _TEXT},
    "user_export": {
        "id": _TEXT,
        "user_name": _TEXT,
        "active": _FLAG,
        "display_name": _TEXT,
    },
    "user_pages": {
        "page_id": _LONG,
        "listing_id": _LONG,
        "start_index": _INT,
        "body": _TEXT,
    },
    "roster_snapshots": {
        "snapshot_date": _DAY,
        "id": _TEXT,
        "user_name": _TEXT,
        "active": _FLAG,
    },
    "safelist": {"email": _TEXT, "reason": _TEXT},
    "patch_calls": {
        "call_id": _LONG,
        "called_at": _INSTANT,
        "user_id": _TEXT,
        "email": _TEXT,
        "requested_active": _FLAG,
        "patch_status": _INT,
        "readback": _TEXT,
    },
    "hr_records": {
        "employee_id": _LONG,
        "work_email": _TEXT,
        "start_date": _DAY,
        "end_date": _DAY,
        "department": _TEXT,
        "manager_id": _LONG,
    },
    "account_groups": {
        "group_id": _TEXT,
        "display_name": _TEXT,
        "role_names": _TEXTS,
        "members": pa.list_(pa.struct({"member_id": _TEXT, "member_type": _TEXT})),
    },
    "inactivity_policies": {
        "policy_name": _TEXT,
        "inactivity_days": _INT,
        "lookback_days": _INT,
        "login_actions": _TEXTS,
        "provisioning_actions": _TEXTS,
    },
}

_event_id_counter = count()


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_audit_event(
    occurred_at, action, actor=None, target=None, status=200, **overrides
) -> dict:
    """Build an audit log row for the accounts service; `overrides` can replace any field."""
    timestamp = parse_utc(occurred_at) if isinstance(occurred_at, str) else occurred_at
    return {
        "event_id": f"e{next(_event_id_counter):07}",
        "event_time": timestamp,
        "event_date": timestamp.date(),
        "service_name": "accounts",
        "action_name": action,
        "workspace_id": "0",
        "request_params": {"targetUserName": target} if target is not None else {},
        "user_identity": {"email": actor},
        "response": {"status_code": status, "error_message": None},
        "source_ip_address": None,
        "user_agent": None,
        "ingested_at": timestamp,
    } | overrides


def delivered(row: dict, **fields) -> str:
    """Serialize an audit row as a JSON line in the log delivery format; `fields` can override any key."""
    record = {
        "eventId": row["event_id"],
        "timestamp": int(row["event_time"].timestamp() * 1000),
        "serviceName": row["service_name"],
        "actionName": row["action_name"],
        "workspaceId": row["workspace_id"] and int(row["workspace_id"]),
        "userIdentity": row["user_identity"],
        "requestParams": row["request_params"],
        "response": row["response"] and {"statusCode": row["response"]["status_code"]},
    }
    return json.dumps(record | fields)


def create_arrow_table(table_name: str, records) -> pa.Table:
    """Create an Arrow table with an input table's schema from dicts or tuples of its leading columns."""
    columns = ARROW_COLUMNS[table_name]
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(columns, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(columns))


def create_input_df(spark, table_name: str, records=()):
    """Create a DataFrame with an input table's schema from dicts or tuples of its leading columns."""
    return spark.createDataFrame(create_arrow_table(table_name, records))


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to `folder` as Parquet; omitted tables are written empty."""
    for table_name in ARROW_COLUMNS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def rows(result, *columns) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples, with all timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    selected = table.select(list(columns)) if columns else table
    column_values = [
        (
            column.cast(_INSTANT) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in selected.columns
    ]
    return sorted(
        zip(*column_values),
        key=lambda row: [(value is not None, value) for value in row],
    )


def values(result, column: str) -> list:
    """Return a column's values in ascending order."""
    return [value for (value,) in rows(result, column)]


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result_df, job_name: str, folder: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the output of the job's SQL statement."""
    assert_same_rows(result_df.toArrow(), run_sql(folder, build_statement(job_name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order and floating-point rounding."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert actual_row == tuple(
            pytest.approx(v, abs=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


@contextmanager
def session_settings(spark, settings: dict):
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a failure of the entire job."""


@contextmanager
def stopping_after(owner: type, method: str, calls: int = 1):
    """Inject a job failure once `method` has completed `calls` calls, and assert that the block raises it."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def call_and_maybe_fail(*args, **kwargs):
        result = original_method(*args, **kwargs)
        if next(call_counter) == calls:
            raise SimulatedJobFailure("the job was stopped")
        return result

    with patch.object(owner, method, call_and_maybe_fail), pytest.raises(
        Exception, match="the job was stopped"
    ):
        yield


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse location with no tables registered in the catalog, simulating a new session."""
    return Warehouse(
        warehouse.spark, f"reopened_{next(_event_id_counter)}", warehouse.location
    )


def get_data_file_mtimes(warehouse: Warehouse, folder: str) -> dict[str, int]:
    """Return the modification time of each Parquet file under a warehouse subdirectory, keyed by path."""
    root = Path(warehouse.location.removeprefix("file:")) / folder
    return {str(path): path.stat().st_mtime_ns for path in root.rglob("*.parquet")}


def get_executed_plan(df) -> str:
    """Run the query and return its executed physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark, action) -> int:
    """Run `action` and count the rows its tasks read from files, including scratch files, using Spark's event log."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    event_log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as folder:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.io.File(folder).toURI(),
            event_log_conf,
            spark_context.hadoopConfiguration(),
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            action()
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line) for line in Path(folder, "events").read_text().splitlines()
        ]
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, _INSTANT if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
