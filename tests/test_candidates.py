"""Test the inactivity rule against hand-computed expected results."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from fallow.operators.candidates import activity_basis, find_candidates, floor_reliance
from fallow.operators.log_health import action_profile
from fallow.operators.roster import roster_from_export
from fallow.plans import JOBS
from tests.small_site import AUDIT, EXPORT, FLAGGED
from tests.support import (
    POLICY,
    parse_utc,
    make_audit_event,
    create_input_df,
    rows,
    session_settings,
)


@pytest.fixture
def flag(spark):
    def get_candidates(audit=AUDIT, policy=POLICY):
        roster_df = roster_from_export(create_input_df(spark, "user_export", EXPORT))
        return find_candidates(
            create_input_df(spark, "audit_log", audit), roster_df, policy
        )

    return get_candidates


def verdicts(candidates_df) -> dict:
    return {
        user_id: (basis, days)
        for user_id, basis, days in rows(
            candidates_df.select("user_id", activity_basis(), "days_inactive")
        )
    }


def test_inactivity_rule_edge_cases(flag):
    assert verdicts(flag()) == FLAGGED


def test_event_order_and_duplicates_do_not_affect_results(flag):
    assert verdicts(flag(audit=AUDIT[::-1] + AUDIT)) == FLAGGED


def test_empty_audit_log_flags_no_accounts(flag):
    assert flag(audit=[]).isEmpty()


def test_short_audit_history_does_not_flag_accounts_without_events(flag):
    assert flag(
        audit=[make_audit_event("2024-04-02", "logout", "recent@x.test")]
    ).isEmpty()


def test_login_after_as_of_date_counts_as_activity(flag):
    assert "silent" not in verdicts(
        flag(audit=[*AUDIT, make_audit_event("2024-07-02", "login", "silent@x.test")])
    )


def test_lookback_window_filters_on_event_date(flag):
    mismatched_date_event = make_audit_event(
        "2024-06-29",
        "login",
        "silent@x.test",
        event_date=parse_utc("2024-03-21").date(),
    )
    assert verdicts(flag(audit=[*AUDIT, mismatched_date_event])) == FLAGGED


def test_inactivity_threshold_is_configurable(flag):
    assert FLAGGED.keys() - verdicts(
        flag(policy=replace(POLICY, inactivity_days=96))
    ).keys() == {"day90", "precedence"}


def test_action_names_are_configurable_and_treated_as_literals(flag):
    policy = POLICY.counting(
        [*POLICY.interactive_only().login_actions, "it's a') OR true --"]
    )
    flagged = verdicts(
        flag(
            [
                *AUDIT,
                make_audit_event("2024-06-01", "it's a') OR true --", "silent@x.test"),
            ],
            policy,
        )
    )
    assert flagged.keys() == FLAGGED.keys() - {"silent"} | {"token"}


def test_summarizes_floor_usage(flag):
    assert rows(floor_reliance(flag())) == [
        (False, 5, parse_utc("2023-07-05"), parse_utc("2023-07-05")),
        (True, 6, parse_utc("2023-09-01"), parse_utc("2024-02-01")),
    ]


def test_action_profile_is_sorted_by_descending_frequency(spark):
    profile = (
        action_profile(create_input_df(spark, "audit_log", AUDIT))
        .select("action_name", "events")
        .collect()
    )
    assert [tuple(row) for row in profile[:3]] == [
        ("login", 9),
        ("add", 8),
        ("createUser", 1),
    ]


def test_timestamp_ntz_in_catalog_tables_is_read_as_utc(spark, small_tables, output):
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        audit_df = create_input_df(spark, "audit_log", AUDIT)
        output.overwrite(
            "zoneless",
            audit_df.withColumn("event_time", col("event_time").cast("timestamp_ntz")),
        )
    inputs = {
        "audit_log": f"table:{output.qualified('zoneless')}",
        "user_export": f"{small_tables}/user_export.parquet",
    }
    assert rows(JOBS["account_standing"](spark, inputs)) == rows(
        JOBS["account_standing"](spark, small_tables)
    )
