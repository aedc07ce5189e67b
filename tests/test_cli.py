"""Tests for the CLI and the configuration file. All addresses are fictitious."""

import re
from datetime import date
from pathlib import Path

import pytest

from fallow import cli
from fallow.config import load_site_config
from fallow.plans import JOBS
from tests.small_site import FLAGGED
from tests.support import rows, values


@pytest.fixture(autouse=True)
def shared_session(request, monkeypatch):
    monkeypatch.setattr(
        cli, "build_session", lambda _cores: request.getfixturevalue("spark")
    )


@pytest.fixture
def config(tmp_path, small_tables):
    (tmp_path / "safelist.csv").write_text("email,reason\nrobot,integration\n")
    (tmp_path / "site.toml").write_text(f"""
        [inputs]
        folder = "{small_tables}"
        safelist = "csv:{tmp_path}/safelist.csv"
        [output]
        schema = "from_the_command_line"
        location = "{tmp_path}/tables"
        [policy]
        as_of = 2024-06-30
    """)
    return str(tmp_path / "site.toml")


def test_list_shows_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^### (.+)", guide, re.MULTILINE) == list(JOBS)


def test_safety_gates_stay_enabled_unless_overridden_by_flags(spark, config):
    cli.main(["run", "deactivation_plan", "--config", config])
    assert values(spark.table("from_the_command_line.deactivation_plan"), "action") == [
        "would_disable"
    ]

    cli.main(["run", "deactivation_plan", "--config", config, "--live", "--all-users"])
    planned = rows(
        spark.table("from_the_command_line.deactivation_plan"), "user_id", "action"
    )
    assert planned == [
        (user_id, "disable") for user_id in sorted(FLAGGED.keys() - {"robot"})
    ]


def test_job_accepts_options_and_exports_result(spark, small_tables, tmp_path):
    args = [
        "--tables",
        small_tables,
        "--as-of",
        "2024-06-28",
        "--export",
        str(tmp_path / "due"),
    ]
    cli.main(["run", "inactivity_warnings", *args, "--set", "notice_days=2"])
    assert rows(spark.read.parquet(str(tmp_path / "due")), "user_id", "due_date") == [
        ("day90", date(2024, 6, 30))
    ]


@pytest.mark.parametrize(
    ("text", "flags", "complaint"),
    [
        ("[policy]\ninactivity_day = 30", [], "no setting inactivity_day"),
        ("[policy]\nlookback_days = 90", [], "not above"),
        ("[polcy]", [], "not one of the sections"),
        ('[directory]\nusers_url = "https://d.invalid/Users"', [], "lacks client_id"),
        ("", [], "name the inputs"),
        ("", ["--tables", "in", "--set", "colour=1"], "no option colour"),
        ("", ["--tables", "in", "--live"], "no gates"),
        ("", ["--tables", "in", "--all"], "unrecognized"),
    ],
)
def test_invalid_config_or_flags_fail_before_job_runs(
    tmp_path, capsys, text, flags, complaint
):
    (tmp_path / "site.toml").write_text(text)
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "roster_build", "--config", str(tmp_path / "site.toml"), *flags]
        )
    assert complaint in capsys.readouterr().err


def test_example_config_is_valid():
    site = load_site_config(Path(__file__).parents[1] / "site.example.toml")
    assert site.policy.inactivity_days == 90
    assert site.directory().users_url.endswith("/Users")
