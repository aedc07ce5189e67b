"""Test that Policy rejects settings that would flag active users and that safety gates are enabled by default."""

from datetime import date, datetime

import pytest

from fallow import Gates, InvalidPolicy, Policy
from fallow.policy import today
from tests.support import POLICY


def test_default_policy_date_ranges():
    assert POLICY.lookback_start == date(2024, 3, 22)
    assert POLICY.active_since == date(2024, 4, 2)
    assert POLICY.at_previous_month_end().as_of == date(2024, 5, 31)
    assert Policy().as_of == today()


@pytest.mark.parametrize(
    "settings",
    [
        {"lookback_days": 90},
        {"lookback_days": 30},
        {"inactivity_days": None},
        {"inactivity_days": "30", "lookback_days": "40"},
        {"as_of": "2024-06-30"},
        {"as_of": datetime(2024, 6, 30, 12)},
        {"login_actions": []},
        {"login_actions": [None]},
        {"login_actions": "login"},
        {"provisioning_actions": None},
    ],
    ids=str,
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(InvalidPolicy):
        Policy(**settings)


def test_duplicate_and_null_action_names_are_ignored():
    assert POLICY.counting(["login", None, "login"]) == POLICY.counting(["login"])


def test_interactive_policy_excludes_only_token_login():
    assert set(POLICY.login_actions) - set(POLICY.interactive_only().login_actions) == {
        "tokenLogin"
    }


def test_both_gates_are_enabled_by_default():
    assert Gates() == Gates(dry_run=True, single_user=True)
