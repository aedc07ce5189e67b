"""Column expressions for audit log events: actor, target and policy predicates.

Predicates compare the raw fields rather than their lowercased values to allow Parquet predicate
pushdown. Users are matched by lowercased email, and values are never trimmed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, contains, lit, lower

from fallow.policy import ACCOUNT_LEVEL_WORKSPACE, ACCOUNT_SERVICE, Policy

HTTP_OK = 200


def actor_name() -> Column:
    """Return the raw name of the principal that performed the action."""
    return col("user_identity.email")


def target_name() -> Column:
    """Return the raw name of the target account."""
    return col("request_params")["targetUserName"]


def normalized_actor() -> Column:
    """Return the lowercased actor name used to match users."""
    return lower(actor_name())


def normalized_target() -> Column:
    """Return the lowercased target account name used to match users."""
    return lower(target_name())


def status() -> Column:
    """Return the response status code."""
    return col("response.status_code")


def succeeded() -> Column:
    """Return whether the request succeeded, or null if the status code is missing."""
    return status() == HTTP_OK


def failed() -> Column:
    """Return whether the request failed, or null if the status code is missing."""
    return status() != HTTP_OK


def is_person(name: Column | str) -> Column:
    """Return whether the name belongs to a human user. Users have email addresses; service principals have no '@'."""
    return contains(name, lit("@"))


def is_account_event() -> Column:
    """Match events from the account service. Other services reuse the same action names."""
    return col("service_name") == ACCOUNT_SERVICE


def is_account_action(*action_names: str) -> Column:
    """Match account service events with any of the given action names."""
    return is_account_event() & col("action_name").isin(*action_names)


def is_login_attempt(policy: Policy) -> Column:
    """Match login attempts by human users, regardless of outcome."""
    return is_account_action(*policy.login_actions) & is_person(actor_name())


def is_login(policy: Policy) -> Column:
    """Match successful logins by human users."""
    return is_login_attempt(policy) & succeeded()


def in_lookback(policy: Policy) -> Column:
    """Match events dated on or after the lookback start. Enables partition pruning on a date-partitioned log."""
    return col("event_date") >= lit(policy.lookback_start)


def is_account_creation(policy: Policy) -> Column:
    """Match account-level creation of a user or service principal, regardless of outcome."""
    is_account_level = col("workspace_id") == ACCOUNT_LEVEL_WORKSPACE
    return is_account_action(*policy.provisioning_actions) & is_account_level


def is_provisioning(policy: Policy) -> Column:
    """Match account-level creation of a human user, regardless of outcome."""
    return is_account_creation(policy) & is_person(target_name())
