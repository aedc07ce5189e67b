"""Test that each model recovers a known pattern from a small audit log. All users are synthetic."""

from datetime import timedelta
from random import Random

import pytest

from fallow.models.automation import score_automation
from fallow.models.dormancy_risk import score_dormancy_risk
from fallow.models.forecast import forecast_logins
from fallow.models.segments import segment_users
from fallow.models.sign_in_actions import suggest_login_actions
from fallow.operators.roster import roster_from_export
from tests.support import (
    POLICY,
    parse_utc,
    make_audit_event,
    create_input_df,
    rows,
    values,
)

# The as-of date is a Sunday.
SUNDAY_NOON = parse_utc("2024-06-30 12:00")


def logins(email: str, days_ago, action: str = "login", **columns) -> list[dict]:
    return [
        make_audit_event(SUNDAY_NOON - timedelta(days=days), action, email, **columns)
        for days in days_ago
    ]


def add_duplicate_and_invalid_rows(spark, log: list[dict]):
    """Build an audit log DataFrame with added duplicates and invalid rows that must not count as user logins."""
    invalid_rows = [
        make_audit_event("2024-03-01", "login", user_identity=None),
        make_audit_event("2024-03-01", "login", "no.answer@x.test", response=None),
        make_audit_event(
            "2024-05-01", "login", "robot", workspace_id=None, request_params=None
        ),
    ]
    return create_input_df(spark, "audit_log", [*log, *log[::7], *invalid_rows])


def get_user_type(email: str) -> str:
    return email.partition(".")[0]


def test_dormancy_risk_flags_one_time_visitors_but_not_equally_idle_regulars(spark):
    regulars = [
        row
        for n in range(20)
        for row in logins(f"Regular.{n}@x.test", range(n, 360, 20))
    ]
    visitors = [
        row for n in range(90, 360, 3) for row in logins(f"visitor.{n}@x.test", [n])
    ]
    scored = rows(
        score_dormancy_risk(
            add_duplicate_and_invalid_rows(spark, regulars + visitors), POLICY
        )
    )
    predictions = {
        (get_user_type(email), went_dormant, risk > 0.5)
        for email, _, went_dormant, risk in scored
    }
    assert predictions == {("regular", False, False), ("visitor", True, True)}


def test_automation_score_separates_bots_from_humans_when_both_use_tokens(spark):
    rng, log = Random(1), []
    bots, people = (
        [f"{user_type}.{n}@x.test" for n in range(24)]
        for user_type in ("bot", "person")
    )
    for bot, person in zip(bots, people):
        log += logins(bot, (60 * rng.random() for _ in range(20)), "tokenLogin")
        log += logins(
            person,
            (7 * week + rng.randint(2, 6) + rng.random() / 8 for week in range(20)),
            "tokenLogin",
        )
    roster = roster_from_export(
        create_input_df(
            spark, "user_export", [(email, email, True) for email in bots + people]
        )
    )
    safelist = create_input_df(
        spark,
        "safelist",
        [(bot.upper(), "integration") for bot in bots] + [(None, "integration")],
    )

    holdout = score_automation(
        add_duplicate_and_invalid_rows(spark, log), roster, safelist, POLICY
    ).filter("held_out")
    predictions = {
        (get_user_type(email), score > 0.5)
        for email, score in rows(holdout, "email", "score")
    }
    assert predictions == {("bot", True), ("person", False)}


def test_four_usage_patterns_map_to_four_segments(spark):
    log = []
    for n in range(8):
        log += logins(f"daily.{n}@x.test", range(90 + n))
        log += logins(f"script.{n}@x.test", range(2, 30 + 7 * n, 7), "tokenLogin")
        log += logins(f"weekend.{n}@x.test", range(0, 30 + 7 * n, 7))
        log += logins(f"fading.{n}@x.test", [93 + n % 5])
    assignments = {
        (get_user_type(row[0]), row[-1])
        for row in rows(
            segment_users(add_duplicate_and_invalid_rows(spark, log), POLICY)
        )
    }
    assert sorted(user_type for user_type, _ in assignments) == [
        "daily",
        "fading",
        "script",
        "weekend",
    ]
    assert sorted(segment for _, segment in assignments) == [0, 1, 2, 3]


def test_forecast_captures_weekly_seasonality_and_exposes_missing_day(spark):
    missing_day_offset = 11
    weekdays = [
        days for days in range(112) if days % 7 > 1 and days != missing_day_offset
    ]
    log = [
        row
        for n in range(4)
        for row in logins(f"clerk.{n}@x.test", weekdays, workspace_id="7")
    ]
    days = rows(
        forecast_logins(add_duplicate_and_invalid_rows(spark, log), POLICY),
        "day",
        "logins",
        "forecast",
    )
    assert [forecast for _, _, forecast in days] == pytest.approx(
        [4, 4, 4, 4, 4, 0, 0] * 4
    )
    assert [day for day, actual, forecast in days if forecast - actual > 1] == [
        POLICY.days_ago(missing_day_offset)
    ]


def test_session_start_action_is_suggested_regardless_of_name_or_bot_traffic(spark):
    log = logins(
        "relay@x.test", (minutes / 1_440 for minutes in range(5_000)), "tokenLogin"
    )
    for n, login_action in enumerate(["login", "samlLogin", "login", "badgeTap"]):
        for login_event in logins(f"user.{n}@x.test", range(30), login_action):
            next_event_time = login_event["event_time"] + timedelta(minutes=5)
            log += [
                login_event,
                make_audit_event(
                    next_event_time, "viewLoginHistory", f"User.{n}@x.test"
                ),
            ]
    actions = suggest_login_actions(add_duplicate_and_invalid_rows(spark, log), POLICY)
    assert values(actions.filter("suggested"), "action_name") == ["badgeTap"]
