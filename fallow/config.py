"""Site configuration: table locations, dormancy policy and directory service connection settings."""

import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

from fallow.policy import Policy
from fallow.sources.directory import DirectoryClient, ScimDirectoryClient
from fallow.sources.tables import SCHEMAS

# Maps each section name to (required keys, optional keys).
_SECTIONS = {
    "inputs": (set(), {"folder", *SCHEMAS}),
    "output": ({"schema"}, {"location"}),
    "policy": (
        set(),
        {
            "as_of",
            "inactivity_days",
            "lookback_days",
            "login_actions",
            "provisioning_actions",
        },
    ),
    "directory": (
        {"users_url", "token_url", "client_id", "client_secret_file"},
        {"scope", "attempts"},
    ),
}


class InvalidConfigError(ValueError):
    """Raised when the config file has an invalid section or an unknown or missing setting."""


@dataclass(frozen=True)
class Site:
    """Parsed site configuration.

    Attributes:
        inputs: Mapping of input table name to location.
        policy: The dormancy policy, evaluated as of today unless the file sets `as_of`.
        output: The target `schema` and its optional `location`. Empty for a trial run.
        directory: Factory for the directory service client, if one is configured.
    """

    inputs: Mapping[str, str] = field(default_factory=dict)
    policy: Policy = field(default_factory=Policy)
    output: Mapping[str, str] = field(default_factory=dict)
    directory: Callable[[], DirectoryClient] | None = None


def load_site_config(path: str | Path) -> Site:
    """Load a TOML config file. Unknown settings are rejected because ignoring them could flag the wrong users."""
    sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    for name, section in sections.items():
        _validate_section(name, section)

    inputs = dict(sections.get("inputs", {}))
    default_paths = get_input_paths(inputs.pop("folder")) if "folder" in inputs else {}
    return Site(
        inputs=default_paths | inputs,
        policy=Policy(**sections.get("policy", {})),
        output=sections.get("output", {}),
        directory=(
            partial(ScimDirectoryClient, **sections["directory"])
            if "directory" in sections
            else None
        ),
    )


def get_input_paths(base_dir: str) -> dict[str, str]:
    """Map each input table name to its NAME.parquet path under `base_dir`."""
    return {table: f"{base_dir.rstrip('/')}/{table}.parquet" for table in SCHEMAS}


def _validate_section(name: str, section: object) -> None:
    if name not in _SECTIONS or not isinstance(section, dict):
        raise InvalidConfigError(
            f"{name} is not one of the sections {', '.join(_SECTIONS)}"
        )
    required_keys, optional_keys = _SECTIONS[name]
    if unknown_keys := section.keys() - required_keys - optional_keys:
        raise InvalidConfigError(
            f"[{name}] has no setting {', '.join(sorted(unknown_keys))}"
        )
    if missing_keys := required_keys - section.keys():
        raise InvalidConfigError(f"[{name}] lacks {', '.join(sorted(missing_keys))}")
