"""Job tests on synthetic tables small enough to verify by hand, covering boundary conditions and ties."""

import json
from datetime import date, timedelta

import pytest

from fallow import Warehouse
from fallow.plans import JOBS, Settings
from fallow.policy import LOGIN_ACTIONS
from tests.small_site import AUDIT, EXPORT, SAFELIST, TARGETS
from tests.support import (
    POLICY,
    parse_utc,
    delivered,
    make_audit_event,
    reopen_warehouse,
    rows,
    stopping_after,
    values,
    write_tables,
)

OFF, ON = '{"active": false}', '{"active": true}'
A, B, C, D = (f"{name}@x.test" for name in "abcd")
ACCOUNTS = [(email[0], email, True) for email in (A, B, C, D)]
MARCH, APRIL, MAY, JUNE = (
    date(2024, month + 1, 1) - timedelta(days=1) for month in range(3, 7)
)
SMALL_SITE = {"audit_log": AUDIT, "user_export": EXPORT, "safelist": SAFELIST}


@pytest.fixture
def run(spark, output, tmp_path_factory):
    """Provide a function that runs a job on the given tables. Runs within a test share one output directory."""

    def run_job(job: str, options=None, **tables):
        input_dir = write_tables(tmp_path_factory.mktemp("inputs"), **tables)
        return JOBS[job](
            spark,
            input_dir,
            Settings(POLICY, reopen_warehouse(output)),
            **options or {},
        )

    return run_job


def make_page_row(
    page_id: int, start_index: int, total_results: int, *accounts
) -> tuple:
    resources = [
        {"id": user_id, "userName": name, "active": active}
        for user_id, name, active in accounts
    ]
    return (
        page_id,
        1,
        start_index,
        json.dumps({"totalResults": total_results, "Resources": resources}),
    )


def test_backtest_counts_change_at_threshold_and_lookback_boundaries(run):
    events = [
        make_audit_event("2024-01-01", "logout"),
        make_audit_event("2024-02-01", "login", A),
        make_audit_event("2024-05-20", "add", target=B),
    ]
    snapshots = [(date(2024, 1, 31), *account) for account in ACCOUNTS[:2]]
    backtest_df = run(
        "daily_candidate_backtest", audit_log=events, roster_snapshots=snapshots
    )
    counts_by_day = {str(day): counts for day, *counts in rows(backtest_df)}
    expected = {
        "2024-01-30": [0, 0, 0, 0, 0],
        "2024-01-31": [2, 0, 0, 0, 0],
        "2024-03-30": [2, 0, 0, 0, 0],
        "2024-03-31": [2, 1, 0, 0, 1],
        "2024-04-30": [2, 1, 0, 0, 1],
        "2024-05-01": [2, 2, 1, 0, 1],
        "2024-05-11": [2, 2, 1, 0, 1],
        "2024-05-12": [2, 2, 0, 0, 2],
        "2024-05-20": [2, 1, 0, 0, 1],
    }
    assert (
        len(counts_by_day) == 182
        and {day: counts_by_day[day] for day in expected} == expected
    )


def test_policy_comparison_uses_per_policy_thresholds_and_skips_invalid_policies(run):
    login_actions = list(LOGIN_ACTIONS)
    onboarding_actions = ["add", "createUser"]
    policies = [
        ("89", 89, 100, login_actions, onboarding_actions),
        ("91", 91, 99, login_actions, onboarding_actions),
        ("plain", 90, 100, ["login", None, "login"], ["add"]),
        ("equal", 90, 90, login_actions, onboarding_actions),
    ]
    assert rows(
        run("policy_comparison", inactivity_policies=policies, **SMALL_SITE)
    ) == [
        ("89", 15, 11, 5, 14, 1, 0),
        ("91", 13, 12, 6, 12, 0, 1),
        ("plain", 16, 13, 7, 15, 2, 0),
    ]


def test_deactivation_resume_uses_latest_same_day_call_per_target(run):
    calls = [
        (1, parse_utc("2024-06-29 23:59:59"), "api", None, False, 200, OFF),
        (2, parse_utc("2024-06-30"), "app", None, False, 500, OFF),
        (4, parse_utc("2024-06-30 09:00"), "day90", None, False, 200, ON),
        (3, parse_utc("2024-06-30 09:00"), "day90", None, False, 200, OFF),
        (5, parse_utc("2024-06-30 09:00"), "robot", None, False, 200, OFF[:-1]),
        (6, parse_utc("2024-06-30 09:00"), "twin", None, True, 200, OFF),
    ]
    expected = {user_id: (0, "not_tried") for user_id in TARGETS if user_id != "app"}
    expected |= {"day90": (2, "still_active"), "robot": (1, "unknown")}
    remaining_df = run("deactivation_resume", patch_calls=calls, **SMALL_SITE)
    assert {
        user_id: tuple(rest)
        for user_id, *rest in rows(remaining_df, "user_id", "attempts", "reason")
    } == expected


def test_unlisted_login_action_can_both_add_and_remove_candidates(run):
    events = [
        make_audit_event("2023-07-02", "logout"),
        make_audit_event("2024-04-02", "passkeyLogin", A),
        make_audit_event("2024-03-22", "passkeyLogin", B),
        make_audit_event("2024-06-01", "add", target=B),
        make_audit_event("2024-03-21", "passkeyLogin", C),
        make_audit_event("2024-04-01", "Login", D),
    ]
    actions_df = run("unlisted_login_actions", audit_log=events, user_export=ACCOUNTS)
    assert rows(actions_df) == [
        ("Login", 1, 0, 0),
        ("add", 0, 0, 0),
        ("logout", 0, 0, 0),
        ("passkeyLogin", 2, 1, 1),
    ]


def test_lockout_counts_only_failures_strictly_after_last_login(run):
    duplicate_event = make_audit_event(
        "2024-05-01", "login", A, status=403, source_ip_address="10.0.0.1"
    )
    events = [
        make_audit_event("2023-07-02", "logout"),
        make_audit_event("2024-03-25", "login", A),
        make_audit_event("2024-03-25", "login", A, status=500),
        *[duplicate_event] * 3,
        make_audit_event("2024-06-01", "login", A, status=401),
        make_audit_event("2024-06-02", "login", A, status=None),
        make_audit_event("2024-03-21", "login", B, status=401),
        make_audit_event("2024-03-22", "login", C, status=429),
    ]
    assert rows(
        run("locked_out_candidates", audit_log=events, user_export=ACCOUNTS)
    ) == [
        ("a", A, 97, 2, parse_utc("2024-05-01"), parse_utc("2024-06-01"), 1, 401),
        ("c", C, 364, 1, parse_utc("2024-03-22"), parse_utc("2024-03-22"), 0, 429),
    ]


def test_delivered_history_lowers_audit_floor_ignoring_already_logged_and_rejected_events(
    run,
):
    logged_event = make_audit_event("2024-06-01", "logout", A)
    lines = [
        delivered(logged_event, actionName="login"),
        delivered(make_audit_event("2023-06-30", "add", target=B)),
        delivered(make_audit_event("2024-04-02", "login", C)),
        delivered(make_audit_event("2023-01-01", "logout")),
        delivered(make_audit_event("2020-01-01", "logout"), workspaceId="0"),
    ]
    delivery_rows = [(i, "a.json", line) for i, line in enumerate(lines)]
    candidates_df = run(
        "inactive_with_full_history",
        audit_log=[logged_event],
        audit_delivery=delivery_rows,
        user_export=ACCOUNTS[:3],
    )
    assert rows(candidates_df, "user_id", "onboarded_ts", "days_inactive") == [
        ("a", None, 546),
        ("b", parse_utc("2023-06-30"), 366),
    ]


def test_falls_back_to_latest_hr_start_date_only_when_onboarding_is_missing(run):
    events = [
        make_audit_event("2023-07-02", "logout"),
        make_audit_event("2024-01-01", "add", target=C),
    ]
    start_dates = [("A@x.test", "2020-01-01"), (A, "2024-04-01"), (B, "2024-04-02")]
    start_dates += [(C, "2024-06-01"), (f" {D}", "2024-06-01")]
    hr_records = [
        (i, email, date.fromisoformat(day))
        for i, (email, day) in enumerate(start_dates)
    ]
    candidates_df = run(
        "inactive_with_hr_dates",
        audit_log=events,
        user_export=ACCOUNTS,
        hr_records=hr_records,
    )
    assert rows(candidates_df, "email", "basis", "days_inactive") == [
        (A, "hr", 90),
        (C, "onboarding", 181),
        (D, "floor", 364),
    ]


def test_audit_span_coverage_is_inclusive_at_threshold_and_lookback_boundaries(run):
    start_by_workspace = {
        "1": "2024-04-02",
        "2": "2024-04-01 23:59:59",
        "3": "2024-03-23",
        None: "2024-03-22",
        "4": "2024-07-01",
    }
    events = [
        make_audit_event(day, "logout", workspace_id=workspace)
        for workspace, day in start_by_workspace.items()
    ]
    spans_df = run(
        "audit_span_check",
        audit_log=[
            *events,
            events[0],
            make_audit_event("2020-01-01", "login", service_name="apps"),
        ],
    )
    assert rows(spans_df.drop("earliest", "latest")) == [
        ("all", "", 6, 100, True, True),
        ("workspace", "1", 2, 89, False, False),
        ("workspace", "2", 1, 90, True, False),
        ("workspace", "3", 1, 99, True, False),
        ("workspace", "4", 1, -1, False, False),
    ]


def test_validity_period_closes_on_change_or_absence_but_ignores_email_case(run):
    snapshots = [
        (MARCH, "a", A, True),
        (APRIL, "a", A.upper(), True),
        (MAY, "a", A, None),
    ]
    snapshots += [(MARCH, "b", None, False), (MAY, "b", None, False)]
    assert rows(run("roster_history", roster_snapshots=snapshots)) == [
        ("a", MARCH, MAY, A, True, 2),
        ("a", MAY, None, A, None, 1),
        ("b", MARCH, APRIL, None, False, 1),
        ("b", MAY, None, None, False, 1),
    ]


def test_login_counts_for_exact_length_of_each_rolling_window(run):
    logins = [
        ("2024-04-01 23:59:59", A),
        ("2024-04-01", A.upper()),
        ("2024-06-30", B),
        ("2024-07-01", C),
    ]
    daily_counts = rows(
        run(
            "rolling_active_users",
            audit_log=[
                make_audit_event(event_time, "login", email)
                for event_time, email in logins
            ],
        )
    )
    assert (daily_counts[0][0], daily_counts[-1][0]) == (date(2024, 4, 1), JUNE)
    expected = (
        [(1, 1, 1, 1)]
        + [(0, 1, 1, 1)] * 6
        + [(0, 0, 1, 1)] * 23
        + [(0, 0, 0, 1)] * 60
        + [(1, 1, 1, 1)]
    )
    assert [counts[1:] for counts in daily_counts] == expected


def test_survival_curve_censors_ongoing_inactivity_periods(run):
    logins = [
        ("06-20", A),
        ("06-22", A),
        ("06-30", A),
        ("06-28", B),
        ("07-01", B),
        ("06-25", C),
    ]
    curve_df = run(
        "return_survival_curve",
        audit_log=[
            make_audit_event(f"2024-{day}", "login", email) for day, email in logins
        ],
    )
    assert rows(curve_df) == [
        (2, 4, 1, 1, pytest.approx(0.75)),
        (5, 2, 0, 1, pytest.approx(0.75)),
        (8, 1, 1, 0, 0),
    ]


def test_time_to_first_login_floors_seconds_and_uses_nearest_rank_percentiles(run):
    provisioned_ts = parse_utc("2024-01-31 23:59:59")
    emails = [f"p{i}@x.test" for i in range(12)]
    login_delays = [0, *(second + 0.9 for second in range(1, 11)), -1]
    events = [
        make_audit_event(provisioned_ts, "add", target=email) for email in emails
    ] + [make_audit_event("2024-02-01", "add", target=A)]
    events += [
        make_audit_event(provisioned_ts + timedelta(seconds=delay), "login", email)
        for email, delay in zip(emails, login_delays)
    ]
    assert rows(run("time_to_first_login", audit_log=events)) == [
        (date(2024, 1, 1), 12, 11, 5, 9, 10),
        (date(2024, 2, 1), 1, 0, None, None, None),
    ]


def test_deactivation_justification_uses_events_ingested_by_call_time(run):
    call_ts = parse_utc("2024-06-30 12:00")
    after_call_ts = parse_utc("2024-06-30 12:00:00.000001")
    events = [
        make_audit_event("2024-01-01", "logout"),
        make_audit_event("2023-12-31", "logout", ingested_at=after_call_ts),
        make_audit_event("2024-04-02", "login", A, ingested_at=call_ts),
        make_audit_event("2024-04-01", "login", B),
        make_audit_event(call_ts, "login", B, ingested_at=after_call_ts),
        make_audit_event("2024-03-21", "login", C),
        make_audit_event(after_call_ts, "login", C),
        make_audit_event("2024-03-22", "login", D),
    ]
    calls = [
        (call_id, call_ts, "id", email, False)
        for call_id, email in enumerate([A, B.upper(), C, D, None])
    ]
    verdicts_df = run(
        "deactivation_justification",
        audit_log=events,
        patch_calls=calls,
        safelist=[(D,)],
    )
    assert rows(
        verdicts_df, "call_id", "days_inactive", "days_in_hindsight", "verdict"
    ) == [
        (0, 89, 89, "premature"),
        (1, 90, 0, "overturned"),
        (2, 181, 182, "justified"),
        (3, 100, 100, "safelisted"),
        (4, None, None, "unknown"),
    ]


def test_directory_change_is_attributed_to_first_successful_event_between_snapshots(
    run,
):
    snapshots = [(MAY, *account) for account in ACCOUNTS[:3]]
    export = [("a", "z@x.test", False), ("b", B.upper(), None), ACCOUNTS[3]]
    rename_params = {"targetUserName": A, "newUserName": "z@x.test"}
    events = [
        make_audit_event(
            "2024-05-31 23:59:59", "updateUser", request_params=rename_params
        ),
        make_audit_event(
            "2024-06-01", "updateUser", request_params=rename_params, event_id="second"
        ),
        make_audit_event(
            "2024-06-01", "updateUser", request_params=rename_params, event_id="first"
        ),
        make_audit_event(
            "2024-06-29 23:59:59", "deactivateUser", target="Z@x.test", event_id="last"
        ),
        make_audit_event("2024-06-30", "delete", target=C),
        make_audit_event("2024-01-01", "add", target=D),
        make_audit_event("2024-06-10", "add", target=D, status=403),
    ]
    changes_df = run(
        "directory_change_audit",
        audit_log=events,
        roster_snapshots=snapshots,
        user_export=export,
    )
    assert rows(changes_df.drop("event_time")) == [
        ("a", JUNE, "deactivated", "z@x.test", "last", False),
        ("a", JUNE, "renamed", A, "first", False),
        ("c", JUNE, "removed", C, None, False),
        ("d", JUNE, "added", D, None, True),
    ]


def test_missing_accounts_are_held_on_incomplete_listing_and_removed_on_complete_listing(
    run, reports
):
    tables = {
        "roster_snapshots": [(MAY, *account) for account in ACCOUNTS[:3]],
        "audit_log": AUDIT,
    }
    listed_accounts = ("a", "old@x.test", True), ("b", B, False)
    incomplete_listing = [
        make_page_row(1, 1, 3, *listed_accounts),
        make_page_row(2, 101, 3, ("a", "Z@x.test", True)),
    ]
    assert rows(
        run("guarded_roster_refresh", user_pages=incomplete_listing, **tables)
    ) == [
        ("a", "z@x.test", "listed", False, 361, "would_disable"),
        ("b", B, "not_active", False, None, None),
        ("c", C, "unverified", False, 361, "held"),
    ]
    assert (
        "listing 1 is incomplete: 2 accounts were found and 3 reported" in reports.text
    )
    assert values(run("deactivation_plan"), "user_id") == ["a"]

    for _ in range(2):
        refreshed_df = run(
            "guarded_roster_refresh",
            user_pages=[make_page_row(3, 1, 2, *listed_accounts)],
            **tables,
        )
        assert rows(refreshed_df, "user_id", "standing", "outcome") == [
            ("a", "listed", "would_disable"),
            ("c", "removed", None),
        ]


def test_review_from_pages_warns_on_incomplete_listing(run, reports):
    run("inactivity_review_from_pages", user_pages=[make_page_row(1, 1, 7, *ACCOUNTS)])
    assert (
        "listing 1 is incomplete: 4 accounts were found and 7 reported" in reports.text
    )


def test_ledger_preserves_original_verdicts_across_incremental_interrupted_and_repeated_runs(
    run,
):
    events = [
        make_audit_event("2024-01-01", "logout"),
        make_audit_event("2024-03-30", "login", A, ingested_at=parse_utc("2024-04-01")),
        make_audit_event("2024-01-02", "add", target=B),
        # The later of these logins has an earlier event_date, so it falls out of the lookback window first.
        make_audit_event("2024-03-01", "login", C, event_date=date(2024, 1, 20)),
        make_audit_event("2024-01-21", "login", C),
    ]
    snapshots = [(day, *account) for day in (MARCH, APRIL) for account in ACCOUNTS]
    tables = {"roster_snapshots": snapshots, "safelist": [(D,)]}
    first_run_df = run(
        "monthly_enforcement_cycle", {"until": MARCH}, audit_log=events, **tables
    )
    assert rows(first_run_df, "user_id", "cleared_on") == [("a", None)]

    newly_ingested_events = events[1:2]
    with stopping_after(Warehouse, "replace_partition"):
        run("monthly_enforcement_cycle", audit_log=newly_ingested_events, **tables)
    for _ in range(2):
        assert rows(
            run("monthly_enforcement_cycle", audit_log=newly_ingested_events, **tables)
        ) == [
            ("a", A, MARCH, parse_utc("2024-01-01"), 90, APRIL),
            ("b", B, APRIL, parse_utc("2024-01-02"), 119, None),
            ("c", C, APRIL, parse_utc("2024-01-21"), 100, None),
        ]
