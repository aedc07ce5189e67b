"""Test building the roster from an export or API pages, and syncing it. Names and truncated bodies are synthetic."""

import json

import pytest

from fallow import Warehouse
from fallow.operators.roster import reconcile_listing_totals
from fallow.sources.pages import deduplicate_pages, parse_pages
from fallow.storage.folder import SharedFolder
from fallow.workflows.review import (
    UNREADABLE_PAGES,
    write_roster_from_export,
    write_roster_from_pages,
)
from fallow.workflows.roster_sync import CHANGE_LOG, open_roster, sync_roster
from tests.support import (
    create_input_df,
    reopen_warehouse,
    rows,
    stopping_after,
    values,
)


def make_page_json(*accounts, total=None) -> str:
    return json.dumps({"totalResults": total, "Resources": accounts}, indent=1)


def test_roster_from_export_keeps_only_active_accounts_with_user_name(
    spark, output, reports
):
    export = [
        ("1", "ÅSA@X.test ", True),
        ("2", "b@x.test", False),
        ("3", "c@x.test", None),
        ("4", None, True),
    ]
    for _ in range(2):
        roster = write_roster_from_export(
            create_input_df(spark, "user_export", export), output
        )
    assert rows(roster) == [("åsa@x.test ", "1")]
    assert (
        "1 active users" in reports.text
        and "1 active accounts are left out" in reports.text
    )


def test_roster_from_pages_treats_missing_flag_as_active_but_excludes_null_flag(
    spark, output
):
    body = make_page_json(
        {"id": "1", "userName": "Ann@X.test", "active": True},
        {"id": "2", "userName": "b@x.test", "active": False},
        {"id": "3", "userName": "c@x.test"},
        {"id": "4", "userName": "d@x.test", "active": None},
        {"id": "5"},
        {"userName": "e@x.test"},
        None,
    )
    roster = write_roster_from_pages(
        create_input_df(spark, "user_pages", [(1, 1, 1, body)]), output
    )
    assert rows(roster) == [
        ("", "5"),
        ("ann@x.test", "1"),
        ("c@x.test", "3"),
        ("e@x.test", None),
    ]


def test_roster_uses_latest_readable_fetch_and_records_unreadable_pages(spark, output):
    fetches = [
        (1, 1, 1, make_page_json({"id": "old"})),
        (2, 1, 1, make_page_json({"id": "new"})),
        (3, 1, 1, make_page_json({"id": "cut"})[:-9]),
    ]
    assert values(
        write_roster_from_pages(create_input_df(spark, "user_pages", fetches), output),
        "user_id",
    ) == ["new"]
    assert values(output.read(UNREADABLE_PAGES), "page_id") == [3]


def test_incomplete_listing_is_detected(spark):
    fetches = [
        (1, 1, 1, make_page_json({"id": "1"}, {"id": "2", "active": False}, total=2)),
        (2, 2, 1, make_page_json({"id": "3"}, {"id": "3"}, total=2)),
        (3, 2, 3, '{"status": "429"}'),
        (4, 3, 1, "{"),
    ]
    totals = reconcile_listing_totals(
        deduplicate_pages(parse_pages(create_input_df(spark, "user_pages", fetches)))
    )
    assert rows(totals, "listing_id", "accounts", "complete") == [
        (1, 2, True),
        (2, 1, False),
        (3, 0, False),
    ]


@pytest.mark.parametrize(
    "stop",
    [(Warehouse, "replace_partition"), (SharedFolder, "mark")],
    ids=["logged", "merged"],
)
def test_interrupted_sync_resumes_to_target_roster_and_logs_each_change_once(
    spark, output, stop
):
    def make_roster(*accounts):
        return spark.createDataFrame(list(accounts), "email string, user_id string")

    initial = make_roster(("a", "1"), ("b", "2"), ("c", "3"))
    target = make_roster(("a", "1"), ("bb", "2"), ("d", "4"))
    table = open_roster(output, initial)
    with stopping_after(*stop):
        sync_roster(table, target, output)

    reopened = reopen_warehouse(output)
    table = open_roster(reopened, initial)
    sync_roster(table, target, reopened)
    assert rows(table.read()) == rows(target)
    assert sync_roster(table, target, reopened).isEmpty()
    assert rows(reopened.read(CHANGE_LOG), "user_id", "change") == [
        ("2", "update"),
        ("3", "delete"),
        ("4", "insert"),
    ]
