"""Inactivity policy settings and safety gates for account deactivation."""

import json
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime

# Audit log identifiers for account events, logins and provisioning.
ACCOUNT_SERVICE = "accounts"
ACCOUNT_LEVEL_WORKSPACE = "0"
TOKEN_LOGIN = "tokenLogin"
LOGIN_ACTIONS = (
    "login",
    "tokenLogin",
    "samlLogin",
    "oidcBrowserLogin",
    "jwtLogin",
    "mfaLogin",
    "certLogin",
)
PROVISIONING_ACTIONS = ("add", "createUser")
API_CALL_ACTION = "oidcTokenAuthorization"
RENAME_ACTION = "updateUser"
REMOVAL_ACTION = "delete"
DEACTIVATION_ACTION = "deactivateUser"
ACTIVATION_ACTION = "activateUser"

_EARLIEST_DAY = date(1600, 1, 1)


class InvalidPolicy(ValueError):
    """Raised for invalid policy settings, which could flag active users as inactive."""


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


@dataclass(frozen=True)
class Policy:
    """The inactivity policy for a given as-of date, validated on construction.

    Attributes:
        as_of: The UTC date on which inactivity is measured. It is set once, so a run that
            spans midnight stays consistent and reproducible.
        inactivity_days: Minimum number of calendar days without activity for an account to be flagged.
        lookback_days: Number of days of the audit log to scan for logins.
        login_actions: Action names that count as a login.
        provisioning_actions: Action names that create an account.
    """

    as_of: date = field(default_factory=today)
    inactivity_days: int = 90
    lookback_days: int = 100
    login_actions: tuple[str, ...] = LOGIN_ACTIONS
    provisioning_actions: tuple[str, ...] = PROVISIONING_ACTIONS

    def __post_init__(self) -> None:
        if not isinstance(self.as_of, date) or isinstance(self.as_of, datetime):
            raise InvalidPolicy(f"the as-of day must be a date, not {self.as_of!r}")
        if not isinstance(self.inactivity_days, int) or not isinstance(
            self.lookback_days, int
        ):
            raise InvalidPolicy(
                "both the threshold and the look-back must be whole numbers of days"
            )
        if self.lookback_days <= self.inactivity_days:
            raise InvalidPolicy(
                f"a look-back of {self.lookback_days} days is not above "
                f"the threshold of {self.inactivity_days} days"
            )
        for field_name in ("login_actions", "provisioning_actions"):
            object.__setattr__(
                self,
                field_name,
                _validate_action_names(field_name, getattr(self, field_name)),
            )

    @property
    def lookback_start(self) -> date:
        """The start date of the login lookback window."""
        return self.days_ago(self.lookback_days)

    @property
    def active_since(self) -> date:
        """The earliest activity date that prevents an account from being flagged."""
        return self.days_ago(self.inactivity_days - 1)

    @property
    def action_terms(self) -> str:
        """A description of the actions used as signals. Signals computed with other actions cannot be reused."""
        return f"logins {sorted(self.login_actions)}, provisioning {sorted(self.provisioning_actions)}"

    @property
    def evidence_terms(self) -> str:
        """`action_terms` plus the lookback length, for signals limited to the lookback window."""
        return f"{self.action_terms} and a look-back of {self.lookback_days} days"

    def to_json(self) -> str:
        """Serialize to canonical JSON. Two policies serialize identically if and only if rules and dates match."""
        settings = {
            name: sorted(value) if isinstance(value, tuple) else value
            for name, value in vars(self).items()
        }
        return json.dumps(settings, default=str)

    def days_ago(self, days: int) -> date:
        """Return `as_of` minus `days`, clamped to the supported date range to allow effectively unbounded spans."""
        ordinal = self.as_of.toordinal() - days
        return date.fromordinal(
            min(max(ordinal, _EARLIEST_DAY.toordinal()), date.max.toordinal())
        )

    def on(self, as_of: date) -> "Policy":
        """Return a copy of the policy with a different as-of date."""
        return replace(self, as_of=as_of)

    def at_previous_month_end(self) -> "Policy":
        """Return a copy of the policy as of the previous month end, the date of the last monthly review."""
        return self.on(self.days_ago(self.as_of.day))

    def counting(self, login_actions: Iterable[str]) -> "Policy":
        """Return a copy of the policy with different login actions."""
        return replace(self, login_actions=tuple(login_actions))

    def interactive_only(self) -> "Policy":
        """Return a copy of the policy that does not count token logins as activity."""
        return self.counting(
            action for action in self.login_actions if action != TOKEN_LOGIN
        )


@dataclass(frozen=True)
class Gates:
    """Safety flags for every step that can modify an account. Both are enabled by default.

    Attributes:
        dry_run: Report planned changes without applying them.
        single_user: Apply changes to the first target only, as a canary.
    """

    dry_run: bool = True
    single_user: bool = True


def _validate_action_names(
    field_name: str, names: Iterable[str | None] | None
) -> tuple[str, ...]:
    if isinstance(names, str):
        raise InvalidPolicy(f"{field_name} must be a list of names, not one text")
    unique_names = tuple(
        dict.fromkeys(name for name in names or () if name is not None)
    )
    if not unique_names:
        raise InvalidPolicy(f"{field_name} names no action")
    return unique_names
