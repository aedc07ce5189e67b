"""Test pre- and post-deactivation checks against hand-computed cases. All accounts and API responses are synthetic."""

from datetime import date, timedelta

import pytest

from fallow.operators.aftermath import (
    find_logins_while_inactive,
    count_reversals_by_run,
    find_unreconciled_deactivations,
)
from fallow.operators.deactivation import verify_deactivation_calls
from fallow.operators.readiness import NotReadyError
from fallow.plans.deactivation import deactivation_readiness
from tests.support import (
    POLICY,
    parse_utc,
    make_audit_event,
    create_input_df,
    rows,
    values,
    write_tables,
)

OFF, ON = '{"active": false}', '{"active": true}'
DAILY_LOGINS = [
    make_audit_event(
        parse_utc("2024-06-29") - timedelta(days=days),
        "login",
        f"user{days % 3}@x.test",
    )
    for days in range(200)
]


def make_api_call_row(
    call_id: int,
    timestamp: str,
    user: str,
    wanted: bool = False,
    readback: str | None = OFF,
    status: int = 200,
):
    return (
        call_id,
        parse_utc(timestamp),
        user,
        f"{user}@X.test",
        wanted,
        status,
        readback,
    )


def write_site_tables(folder, log) -> str:
    export = [(str(i), f"user{i}@x.test", True) for i in range(4)]
    return write_tables(
        folder,
        audit_log=[*log, make_audit_event("2024-01-01", "add", target="user3@x.test")],
        user_export=export,
    )


def test_readiness_passes_with_complete_log_and_low_target_share(spark, tmp_path):
    checks = deactivation_readiness(
        spark, write_site_tables(tmp_path, DAILY_LOGINS), strict=True
    )
    assert dict(rows(checks, "check_name", "measured"))["target_share"] == 0.25


def test_readiness_fails_on_stale_audit_log(spark, tmp_path):
    with pytest.raises(NotReadyError) as exc_info:
        deactivation_readiness(
            spark, write_site_tables(tmp_path, DAILY_LOGINS[95:]), strict=True
        )
    assert "days_without_logins is 95" in str(
        exc_info.value
    ) and "target_share is 1," in str(exc_info.value)


def test_deactivation_status_depends_only_on_readback(spark):
    calls = [
        make_api_call_row(1, "2024-06-01", "a", readback=ON),
        make_api_call_row(2, "2024-06-01", "b", status=500),
        make_api_call_row(3, "2024-06-01", "c", readback=OFF[:-1]),
    ]
    result = verify_deactivation_calls(create_input_df(spark, "patch_calls", calls))
    assert rows(result, "call_id", "status") == [
        (1, "still_active"),
        (2, "confirmed"),
        (3, "unknown"),
    ]


def test_deactivation_interval_excludes_start_and_includes_end(spark):
    calls = create_input_df(
        spark,
        "patch_calls",
        [
            make_api_call_row(1, "2024-05-01", "a"),
            make_api_call_row(2, "2024-05-09", "a", True, ON),
        ],
    )
    log = [
        make_audit_event(day, "login", "a@x.test")
        for day in ("2024-05-01", "2024-05-09", "2024-05-10")
    ]
    log += [make_audit_event("2024-05-05", "login", "a@x.test", workspace_id=None)] * 2
    result = find_logins_while_inactive(
        create_input_df(spark, "audit_log", log), calls, POLICY
    )
    assert rows(result, "logins", "workspaces", "first_login_ts", "last_login_ts") == [
        (2, 1, parse_utc("2024-05-05"), parse_utc("2024-05-09"))
    ]


def test_only_successful_reactivations_count_as_reversals(spark):
    calls = [
        *(
            make_api_call_row(call_id, "2024-05-01", user)
            for call_id, user in enumerate("aabc")
        ),
        make_api_call_row(4, "2024-05-01", "untouched", readback=ON),
        make_api_call_row(5, "2024-05-03", "b", wanted=True),
        make_api_call_row(6, "2024-05-07", "a", wanted=True, readback=ON),
    ]
    assert rows(
        count_reversals_by_run(create_input_df(spark, "patch_calls", calls))
    ) == [(date(2024, 5, 1), 3, 1, 1 / 3, 6.0)]


def test_requests_reconcile_with_audit_events_only_within_tolerance(spark):
    calls = [
        make_api_call_row(1, "2024-05-01 23:30", "near"),
        make_api_call_row(2, "2024-05-01 23:30", "far"),
    ]
    log = [
        make_audit_event("2024-05-02 00:30:00", "deactivateUser", target="near@x.test"),
        make_audit_event("2024-05-02 00:30:01", "deactivateUser", target="far@x.test"),
        make_audit_event(
            "2024-05-02", "deactivateUser", target="refused@x.test", status=403
        ),
    ]
    unreconciled = find_unreconciled_deactivations(
        create_input_df(spark, "audit_log", log),
        create_input_df(spark, "patch_calls", calls),
        3_600,
    )
    assert values(unreconciled, "finding") == ["not_audited", "outside_process"]
    assert values(unreconciled, "email") == ["far@x.test"] * 2
