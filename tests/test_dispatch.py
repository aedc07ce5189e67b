"""Tests that directory requests sent from Spark tasks respect the safety gates and are never duplicated."""

import subprocess
import sys
from pathlib import Path

import pytest

from fallow import Gates, Warehouse
from fallow.operators.deactivation import get_call_statuses, with_request_columns
from fallow.operators.readiness import NotReadyError
from fallow.plans import JOBS, Settings
from fallow.workflows.dispatch import CALL_LOG, dispatch
from tests.fake_directory import FakeDirectory
from tests.small_site import TARGETS
from tests.support import (
    POLICY,
    reopen_warehouse,
    rows,
    stopping_after,
    values,
    write_tables,
)

OPEN_GATES = Gates(dry_run=False, single_user=False)
USER_IDS = sorted(str(number) for number in range(30))
FAILING_USER_IDS = tuple(USER_IDS[::2])


@pytest.fixture
def service(tmp_path):
    return FakeDirectory(tmp_path)


@pytest.fixture
def plan(spark):
    accounts = [(user_id, f"{user_id}@x.test") for user_id in USER_IDS] + [
        ("0", "again@x.test"),
        (None, None),
    ]
    return with_request_columns(
        spark.createDataFrame(accounts, "user_id string, email string"),
        active=False,
        dry_run=False,
    )


def test_dry_run_and_single_user_gates_apply_independently(
    spark, small_tables, output, service
):
    JOBS["inactive_candidates"](spark, small_tables, Settings(POLICY, output))
    settings = Settings(POLICY, reopen_warehouse(output), directory=service)
    run_dispatch = JOBS["deactivation_dispatch"]

    assert run_dispatch(spark, small_tables, settings).isEmpty()
    assert run_dispatch(
        spark, small_tables, settings, Gates(single_user=False)
    ).isEmpty()
    assert service.requests() == []
    run_dispatch(spark, small_tables, settings, Gates(dry_run=False))
    assert service.requests() == ["blank"]
    statuses_df = run_dispatch(spark, small_tables, settings, OPEN_GATES)
    assert service.requests() == TARGETS
    assert rows(statuses_df, "user_id", "patch_status", "status") == [
        (user_id, 200, "confirmed") for user_id in TARGETS
    ]


def test_sends_nothing_when_candidates_are_missing_or_stale(
    spark, small_tables, output, service
):
    settings = Settings(POLICY, output, directory=service)
    with pytest.raises(LookupError, match="does not exist"):
        JOBS["deactivation_dispatch"](spark, small_tables, settings, OPEN_GATES)

    JOBS["inactive_candidates"](
        spark, small_tables, Settings(POLICY.at_previous_month_end(), output)
    )
    with pytest.raises(LookupError, match="as of 2024-05-31"):
        JOBS["deactivation_dispatch"](spark, small_tables, settings, OPEN_GATES)
    assert service.requests() == []


def test_interrupted_run_resumes_without_resending(plan, output, tmp_path):
    service = FakeDirectory(tmp_path, stubborn=FAILING_USER_IDS)
    with stopping_after(Warehouse, "append"):
        dispatch(plan, service, output, "june", wave_size=10)
    assert 0 < len(service.requests()) < len(USER_IDS)

    calls_df = dispatch(plan, service, reopen_warehouse(output), "june", wave_size=10)
    assert service.requests() == values(calls_df, "user_id") == USER_IDS


def test_mid_batch_error_preserves_other_responses(plan, output, tmp_path):
    with pytest.raises(ConnectionError, match="the line broke"):
        dispatch(
            plan,
            FakeDirectory(tmp_path, stubborn=FAILING_USER_IDS, breaks_on="20"),
            output,
            "june",
            wave_size=15,
        )

    service = FakeDirectory(tmp_path, stubborn=FAILING_USER_IDS)
    calls_df = dispatch(plan, service, reopen_warehouse(output), "june", wave_size=15)
    assert service.requests() == USER_IDS
    assert rows(calls_df, "user_id", "patch_status") == [
        (user, None if user == "20" else 200) for user in USER_IDS
    ]


def test_rerun_after_mid_batch_task_crash_verifies_accounts_without_resending(
    plan, output, tmp_path
):
    crashing_service = FakeDirectory(
        tmp_path, stubborn=FAILING_USER_IDS, breaks_on="20", breaks_with=SystemExit
    )
    with pytest.raises(Exception, match="the line broke"):
        dispatch(plan, crashing_service, output, "june", senders=1)
    sent_ids = crashing_service.requests()
    assert 1 < len(sent_ids) < len(USER_IDS)

    service = FakeDirectory(tmp_path)
    output = reopen_warehouse(output)
    first_attempt_df = get_call_statuses(dispatch(plan, service, output, "june"))
    assert (
        service.requests() == sent_ids
        and values(first_attempt_df, "user_id") == USER_IDS
    )
    unconfirmed_ids = values(
        first_attempt_df.filter("status != 'confirmed'"), "user_id"
    )
    assert set(USER_IDS) - set(unconfirmed_ids) == set(sent_ids) - {
        *FAILING_USER_IDS,
        "20",
    }

    dispatch(plan, service, output, "june", attempt=2)
    assert service.requests() == sorted(sent_ids + unconfirmed_ids)


def test_retried_task_logs_every_account_without_resending(spark, tmp_path):
    command = [
        sys.executable,
        "-m",
        "tests.retried_dispatch",
        str(tmp_path),
        "20",
        *USER_IDS,
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    sent_ids = FakeDirectory(tmp_path).requests()
    assert "20" in sent_ids and 1 < len(sent_ids) == len(set(sent_ids))
    assert (
        values(spark.read.parquet(str(tmp_path / "tables" / CALL_LOG)), "user_id")
        == USER_IDS
    )


def test_failed_readiness_check_blocks_live_run_unless_overridden(
    spark, small_tables, output, service
):
    for job in ("inactive_candidates", "deactivation_readiness"):
        JOBS[job](spark, small_tables, Settings(POLICY, output))
    settings = Settings(POLICY, reopen_warehouse(output), directory=service)
    run_dispatch = JOBS["deactivation_dispatch"]
    assert run_dispatch(spark, small_tables, settings).isEmpty()
    with pytest.raises(NotReadyError, match="days_without_logins"):
        run_dispatch(spark, small_tables, settings, OPEN_GATES)
    assert service.requests() == []
    run_dispatch(spark, small_tables, settings, OPEN_GATES, despite_no_go=True)
    assert service.requests() == TARGETS


def test_applied_but_unlogged_request_is_not_resent(plan, output, service):
    service.set_state("7", "false")
    statuses_df = get_call_statuses(dispatch(plan, service, output, "june"))
    assert "7" not in service.requests()
    assert rows(statuses_df.filter("user_id = '7'"), "patch_status", "status") == [
        (None, "confirmed")
    ]


def test_next_attempt_retries_only_unconfirmed_requests(plan, output, tmp_path):
    first_attempt_df = get_call_statuses(
        dispatch(plan, FakeDirectory(tmp_path, stubborn=("7",)), output, "june")
    )
    assert rows(
        first_attempt_df.filter("status != 'confirmed'"), "user_id", "patch_status"
    ) == [("7", 200)]

    service = FakeDirectory(tmp_path)
    second_attempt_df = get_call_statuses(
        dispatch(plan, service, output, "june", attempt=2)
    )
    assert service.requests() == sorted([*USER_IDS, "7"])
    assert values(second_attempt_df.filter("user_id = '7'"), "status") == [
        "confirmed",
        "still_active",
    ]


def test_call_log_is_valid_input_for_downstream_jobs(spark, plan, output, service):
    dispatch(plan, service, output, "june")
    verified_df = JOBS["deactivation_verify"](
        spark, {"patch_calls": f"table:{output.qualified(CALL_LOG)}"}
    )
    assert rows(verified_df, "user_id", "status") == [
        (user_id, "confirmed") for user_id in USER_IDS
    ]


def test_reactivation_targets_only_disabled_safelisted_accounts(
    spark, tmp_path_factory, service
):
    export = [
        ("1", "Keep@x.test", False),
        ("2", "gone@x.test", False),
        ("3", "on@x.test", True),
    ]
    safelist = [("keep@x.test",), ("on@x.test",)]
    tables = write_tables(
        tmp_path_factory.mktemp("inputs"), user_export=export, safelist=safelist
    )
    service.set_state("1", "false")
    statuses_df = JOBS["reactivation_dispatch"](
        spark, tables, Settings(POLICY, directory=service), OPEN_GATES
    )
    assert rows(statuses_df, "user_id", "active", "status") == [
        ("1", True, "confirmed")
    ]
    assert service.requests() == ["1"]


@pytest.mark.parametrize(
    "listing",
    [
        {"listed": 0},
        {"listed": 300},
        {"listed": 257, "most_per_page": 30},
        {"listed": 350, "reported": 120},
    ],
    ids=["empty", "full pages", "short pages", "grown since the total"],
)
def test_roster_fetch_ingests_all_pages(spark, tmp_path, listing):
    roster_df = JOBS["roster_fetch"](
        spark, {}, Settings(POLICY, directory=FakeDirectory(tmp_path, **listing))
    )
    assert sorted(map(int, values(roster_df, "user_id"))) == list(
        range(1, listing["listed"] + 1)
    )


def test_missing_page_leaves_roster_unchanged(spark, output, tmp_path):
    def fetch_roster(**options):
        return JOBS["roster_fetch"](
            spark,
            {},
            Settings(POLICY, output, directory=FakeDirectory(tmp_path, **options)),
        )

    fetch_roster(listed=250)
    with pytest.raises(ConnectionError, match="200 of 300"):
        fetch_roster(listed=300, lost_page=101)
    assert output.read("users").count() == 250
