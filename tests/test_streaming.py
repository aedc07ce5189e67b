"""Streaming job tests covering late events, late duplicates, and mid-batch interruptions."""

from dataclasses import replace
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest

from fallow import Warehouse
from fallow.config import get_input_paths
from fallow.plans import JOBS, Settings
from fallow.session import CLUSTER_SETTINGS
from fallow.storage.folder import SharedFolder
from fallow.storage.runs import Runs
from fallow.streaming.sessions import SESSION_CHANGES
from fallow.workflows.archive import DELIVERED_EVENTS, QUARANTINE
from tests.support import (
    POLICY,
    create_arrow_table,
    assert_matches_sql,
    parse_utc,
    delivered,
    make_audit_event,
    get_data_file_mtimes,
    reopen_warehouse,
    rows,
    count_rows_read,
    session_settings,
    stopping_after,
    values,
    write_tables,
)

ANN_EMAIL = "ann@x.test"


@pytest.fixture
def feed(spark, output, tmp_path):
    """Provide a function that writes events to the source directory, resumes a job, and returns its output."""
    file_ids = count()
    (tmp_path / "log").mkdir()
    accounts = [("1", ANN_EMAIL, True), ("2", "bob@x.test", True)]
    snapshots = [
        (day, *account)
        for day in (date(2024, 5, 31), date(2024, 6, 30))
        for account in accounts
    ]
    inputs = get_input_paths(
        write_tables(tmp_path, user_export=accounts, roster_snapshots=snapshots)
    )
    inputs["audit_log"] = str(tmp_path / "log")

    def write_events_and_run(job: str, *events, policy=POLICY):
        pq.write_table(
            create_arrow_table("audit_log", events),
            tmp_path / "log" / f"{next(file_ids)}.parquet",
        )
        return JOBS[job](spark, inputs, Settings(policy, reopen_warehouse(output)))

    return write_events_and_run


@pytest.mark.parametrize(
    ("job", "stop"),
    [
        ("stream_delivery_ingest", (Warehouse, "append", 4)),
        ("stream_inactive_candidates", (SharedFolder, "write", 3)),
        ("stream_candidate_withdrawals", (Runs, "add", 3)),
        ("stream_candidate_withdrawals", (Runs, "add", 4)),
        ("stream_action_windows", (Runs, "add", 3)),
        ("stream_activity_sessions", (Warehouse, "append", 2)),
        ("stream_dormancy_alerts", (Runs, "add", 2)),
        ("stream_unused_accounts", (Runs, "add", 2)),
    ],
    ids=lambda value: value if isinstance(value, str) else value[1],
)
def test_restart_during_second_batch_does_not_lose_or_duplicate_rows(
    spark, awkward_tables, output, job, stop
):
    with stopping_after(*stop):
        JOBS[job](spark, awkward_tables, Settings(POLICY, output))
    assert_matches_sql(
        JOBS[job](spark, awkward_tables, Settings(POLICY, reopen_warehouse(output))),
        job,
        awkward_tables,
    )


@pytest.mark.parametrize("in_catalog", [False, True], ids=["folder", "catalog"])
def test_streams_from_date_partitioned_log(spark, small_tables, output, in_catalog):
    audit_df = spark.read.parquet(f"{small_tables}/audit_log.parquet")
    output.declare("log", audit_df.schema, partition_by="event_date")
    output.append("log", audit_df)
    source = (
        f"table:{output.qualified('log')}" if in_catalog else f"{output.location}/log"
    )
    result_df = JOBS["stream_inactive_candidates"](
        spark, get_input_paths(small_tables) | {"audit_log": source}
    )
    assert_matches_sql(result_df, "inactive_candidates", small_tables)


def test_later_batches_update_audit_floor_and_remove_candidates(feed):
    job = "stream_inactive_candidates"
    assert feed(job, make_audit_event("2024-06-01", "logout", ANN_EMAIL)).isEmpty()
    assert rows(
        feed(job, make_audit_event("2024-03-01", "logout")), "user_id", "days_inactive"
    ) == [("1", 121), ("2", 121)]
    assert values(
        feed(job, make_audit_event("2024-04-02", "login", ANN_EMAIL)), "user_id"
    ) == ["2"]


def test_live_candidates_use_as_of_date_of_current_run(feed):
    job = "stream_inactive_candidates"
    july_policy = POLICY.on(date(2024, 7, 31))
    feed(
        job,
        make_audit_event("2024-03-01", "logout"),
        make_audit_event("2024-04-02", "login", ANN_EMAIL),
    )
    candidates_df = feed(
        job, make_audit_event("2024-07-30", "login", "bob@x.test"), policy=july_policy
    )
    assert rows(candidates_df, "user_id", "never_logged_in", "days_inactive") == [
        ("1", True, 152)
    ]


def read_emails_written_since(mtimes_before: dict, output, folder: str) -> set:
    changed_files = get_data_file_mtimes(output, folder).items() - mtimes_before.items()
    return {
        email
        for path, _ in changed_files
        for email in pq.read_table(path)["email"].to_pylist()
    }


def test_batch_writes_only_affected_accounts(feed, output):
    job = "stream_inactive_candidates"
    folder = "_runs/live_candidates"
    feed(job, make_audit_event("2024-03-01", "logout"))
    mtimes_before = get_data_file_mtimes(output, folder)
    assert values(
        feed(job, make_audit_event("2024-06-01", "login", ANN_EMAIL)), "user_id"
    ) == ["2"]
    assert read_emails_written_since(mtimes_before, output, folder) == {ANN_EMAIL, None}


def test_withdrawal_writes_are_incremental_and_idempotent(feed, output):
    job = "stream_candidate_withdrawals"
    folder = "_runs/candidate_withdrawals_20240531"
    feed(
        job,
        make_audit_event("2024-01-01", "logout"),
        *(
            make_audit_event("2024-06-10", "login", email)
            for email in (ANN_EMAIL, "bob@x.test")
        ),
    )
    mtimes_before = get_data_file_mtimes(output, folder)
    with stopping_after(Runs, "add", 2):
        feed(job, make_audit_event("2024-06-11", "login", ANN_EMAIL))
    assert read_emails_written_since(mtimes_before, output, folder) == {ANN_EMAIL}
    assert rows(feed(job), "user_id", "logins") == [("1", 2), ("2", 1)]


def test_batch_does_not_rewrite_unaffected_accounts_awaiting_login(feed, output):
    job = "stream_unused_accounts"
    folder = "_runs/accounts_awaiting_login"
    add_events = [
        make_audit_event("2024-01-01", "add", target=email)
        for email in (ANN_EMAIL, "bob@x.test")
    ]
    feed(job, *add_events, make_audit_event("2024-04-01", "add", target=ANN_EMAIL))
    mtimes_before = get_data_file_mtimes(output, folder)
    unused_df = feed(
        job,
        make_audit_event("2024-04-02", "login", ANN_EMAIL),
        make_audit_event("2024-04-02", "login", "cy@x.test"),
    )
    assert rows(unused_df, "email", "provisioned_ts") == [
        (ANN_EMAIL, parse_utc("2024-01-01")),
        ("bob@x.test", parse_utc("2024-01-01")),
    ]
    assert read_emails_written_since(mtimes_before, output, folder) == {ANN_EMAIL}


def test_new_as_of_date_or_roster_refreshes_live_candidates_without_new_events(
    spark, small_tables, output, tmp_path
):
    JOBS["stream_inactive_candidates"](spark, small_tables, Settings(POLICY, output))
    july_policy = POLICY.on(date(2024, 7, 31))
    new_export = get_input_paths(
        write_tables(tmp_path, user_export=[("9", "day89@x.test", True)])
    )["user_export"]
    for inputs in (
        small_tables,
        get_input_paths(small_tables) | {"user_export": new_export},
    ):
        candidates_df = JOBS["stream_inactive_candidates"](
            spark, inputs, Settings(july_policy, reopen_warehouse(output))
        )
        assert rows(candidates_df) == rows(
            JOBS["inactive_candidates"](spark, inputs, Settings(july_policy))
        )


def test_resuming_alerts_with_different_threshold_raises(feed):
    feed("stream_dormancy_alerts", make_audit_event("2024-01-01", "login", ANN_EMAIL))
    with pytest.raises(ValueError, match="threshold of 60 days"):
        feed("stream_dormancy_alerts", policy=replace(POLICY, inactivity_days=60))


def test_alert_is_opened_closed_and_retracted_with_cluster_state_store(spark, feed):
    job = "stream_dormancy_alerts"
    login_date = date(2024, 1, 1)
    due_date = date(2024, 3, 31)
    with session_settings(spark, CLUSTER_SETTINGS):
        assert rows(feed(job, make_audit_event("2024-01-01", "login", ANN_EMAIL))) == [
            (ANN_EMAIL, login_date, due_date, None)
        ]
        assert rows(feed(job, make_audit_event("2024-06-01", "login", ANN_EMAIL))) == [
            (ANN_EMAIL, login_date, due_date, date(2024, 6, 1))
        ]
        assert feed(job, make_audit_event("2024-03-31", "login", ANN_EMAIL)).isEmpty()


def test_future_dated_login_closes_alert_once_as_of_date_advances(feed):
    job = "stream_dormancy_alerts"
    logins = make_audit_event("2024-01-01", "login", ANN_EMAIL), make_audit_event(
        "2024-07-02", "login", ANN_EMAIL
    )
    assert values(feed(job, *logins), "returned_day") == [None]
    assert values(feed(job, policy=POLICY.on(date(2024, 7, 31))), "returned_day") == [
        date(2024, 7, 2)
    ]


def test_resuming_stream_with_different_action_lists_raises(feed):
    job = "stream_inactive_candidates"
    feed(job, make_audit_event("2024-06-01", "passkeyLogin", ANN_EMAIL))
    with pytest.raises(ValueError, match="start again in a new schema"):
        feed(job, policy=POLICY.counting([*POLICY.login_actions, "passkeyLogin"]))


def test_withdrawals_are_tracked_per_monthly_candidate_list(feed):
    job = "stream_candidate_withdrawals"
    events = (
        make_audit_event("2024-01-01", "logout"),
        make_audit_event("2024-06-10", "login", ANN_EMAIL),
        make_audit_event("2024-07-01", "login", "bob@x.test"),
    )
    assert values(feed(job, *events), "user_id") == ["1", "2"]
    assert rows(
        feed(job, policy=POLICY.on(date(2024, 7, 31))), "user_id", "days_inactive"
    ) == [("2", 181)]


def test_late_event_merges_sessions_across_week_boundary_and_late_duplicate_is_ignored(
    feed,
):
    job = "stream_activity_sessions"
    sunday_login = make_audit_event("2024-06-02 23:20", "login", ANN_EMAIL)
    monday_logout = make_audit_event("2024-06-03 00:20", "logout", ANN_EMAIL)
    assert values(feed(job, sunday_login, monday_logout), "events") == [1, 1]
    merged_df = feed(
        job,
        make_audit_event(
            "2024-06-02 23:50", "runQuery", ANN_EMAIL, service_name="warehouse"
        ),
        sunday_login,
    )
    assert rows(merged_df) == [
        (ANN_EMAIL, parse_utc("2024-06-02 23:20"), parse_utc("2024-06-03 00:20"), 3, 1)
    ]


def test_session_batch_read_amplification_is_bounded(spark, feed):
    job, batch_size = "stream_activity_sessions", 500
    first_batch, second_batch = (
        [make_audit_event(day, "login", ANN_EMAIL) for _ in range(batch_size)]
        for day in ("2024-06-02", "2024-06-04")
    )
    assert (
        batch_size
        < count_rows_read(spark, lambda: feed(job, *first_batch))
        < 7 * batch_size
    )
    assert (
        batch_size
        < count_rows_read(spark, lambda: feed(job, *second_batch))
        < 9 * batch_size
    )


def test_duplicates_and_events_without_user_or_status_do_not_rewrite_sessions(
    feed, output
):
    job = "stream_activity_sessions"
    initial_events = [
        make_audit_event(f"2024-06-03 {time}", "login", ANN_EMAIL)
        for time in ("10:00", "10:31")
    ]
    initial_sessions = rows(
        feed(job, *initial_events, make_audit_event("2024-06-03 10:15", "login"))
    )
    mtimes_before = get_data_file_mtimes(output, SESSION_CHANGES)
    assert (
        rows(
            feed(
                job,
                *initial_events,
                make_audit_event("2024-06-03 10:15", "login", ANN_EMAIL, status=None),
            )
        )
        == initial_sessions
    )
    assert (
        len(initial_sessions) == 2
        and get_data_file_mtimes(output, SESSION_CHANGES) == mtimes_before
    )

    sessions_df = feed(
        job,
        *initial_events,
        make_audit_event("2024-06-12", "logout", ANN_EMAIL, event_id=None),
    )
    assert rows(sessions_df) == [
        *initial_sessions,
        (ANN_EMAIL, parse_utc("2024-06-12"), parse_utc("2024-06-12"), 1, 0),
    ]
    assert (
        get_data_file_mtimes(output, f"{SESSION_CHANGES}/week=2024-06-03")
        == mtimes_before
    )


@pytest.mark.parametrize(
    "table", ["activity_sessions", "dormancy_alerts", "unused_accounts"]
)
def test_catalog_table_matches_job_result(spark, small_tables, output, table):
    result_df = JOBS[f"stream_{table}"](spark, small_tables, Settings(POLICY, output))
    assert rows(spark.table(output.qualified(table))) == rows(result_df) != []
    assert_matches_sql(result_df, f"stream_{table}", small_tables)


def test_login_marks_new_account_as_used_regardless_of_arrival_order(feed):
    job = "stream_unused_accounts"
    feed(job, make_audit_event("2024-01-31", "login", "early@x.test"))
    add_events = [
        make_audit_event("2024-01-01", "add", target=f"{name}@x.test")
        for name in ("early", "late", "never")
    ]
    assert values(feed(job, *add_events), "email") == ["late@x.test", "never@x.test"]
    logins = make_audit_event("2024-01-01", "login", "late@x.test"), make_audit_event(
        "2024-01-31 00:00:01", "login", "never@x.test"
    )
    assert values(feed(job, *logins, *add_events), "email") == ["never@x.test"]


def test_delivered_files_are_ingested_incrementally(spark, output, tmp_path):
    def write_and_ingest(filename: str, *lines: str):
        (tmp_path / filename).write_text("\n".join(lines))
        return JOBS["stream_delivery_ingest"](
            spark, {"audit_delivery": f"lines:{tmp_path}"}, Settings(POLICY, output)
        )

    # The truncated line is synthetic test data.
    first_event = make_audit_event("2023-01-05", "login", ANN_EMAIL)
    second_event = make_audit_event("2023-03-05", "login", ANN_EMAIL)
    write_and_ingest("a.json", delivered(first_event), '{"eventId": "cut')
    ledger_df = write_and_ingest(
        "b.json",
        delivered(first_event, timestamp=0),
        delivered(second_event),
        delivered(second_event),
    )
    assert rows(ledger_df, "line_count", "rejected", "events") == [(2, 1, 1), (3, 0, 2)]
    assert values(output.read(DELIVERED_EVENTS), "event_date") == [
        date(2023, 1, 5),
        date(2023, 3, 5),
    ]
    assert values(output.read(QUARANTINE), "line") == ['{"eventId": "cut']
