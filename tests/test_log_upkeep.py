"""Tests for audit log ingestion, archiving, retention and aggregation. Users and truncated lines are synthetic."""

from datetime import date
from functools import partial
from unittest.mock import patch

import pytest

from fallow import Warehouse
from fallow.config import get_input_paths
from fallow.operators.signals import extract_signal_events
from fallow.operators.skew import (
    BLOOM_FILTER_WORDS,
    first_per_group,
    mark,
    mark_possible,
    sifted,
)
from fallow.plans import JOBS, Settings
from fallow.sources.tables import read_table
from fallow.storage.runs import Runs
from fallow.workflows import archive, retention, signal_table
from fallow.workflows.archive import LoadReport
from tests.support import (
    POLICY,
    parse_utc,
    delivered,
    make_audit_event,
    get_data_file_mtimes,
    create_input_df,
    reopen_warehouse,
    rows,
    count_rows_read,
    session_settings,
    stopping_after,
    values,
    write_tables,
)

AUTUMN_POLICY = POLICY.on(date(2024, 9, 30))


def test_ingest_loads_deduplicates_or_quarantines_each_line_once(
    spark, output, tmp_path
):
    login = make_audit_event("2023-01-05", "login", "A@x.test")
    add = make_audit_event("2023-01-06 23:59:59", "add", target="b@x.test")
    lines = [
        delivered(login),
        delivered(login),
        delivered(add),
        "",
        delivered(login)[:40],
        delivered(login, eventId=None),
    ]
    (tmp_path / "date=2023-02-01").mkdir()
    (tmp_path / "date=2023-02-01" / "audit.json").write_text("\n".join(lines))
    lines_df = read_table(
        spark, {"audit_delivery": f"lines:{tmp_path}"}, "audit_delivery"
    )

    assert archive.ingest_lines(lines_df, output) == LoadReport(
        kept=2, repeated=1, rejected=3
    )
    reopened = reopen_warehouse(output)
    assert archive.ingest_lines(lines_df, reopened) == LoadReport(
        kept=0, repeated=3, rejected=3
    )

    stored_df = reopened.read(archive.DELIVERED_EVENTS).select(
        "event_date", "user_identity.email", "response.status_code"
    )
    assert rows(stored_df) == [
        (date(2023, 1, 5), "A@x.test", 200),
        (date(2023, 1, 6), None, 200),
    ]
    assert get_data_file_mtimes(
        output, f"{archive.DELIVERED_EVENTS}/event_date=2023-01-06"
    )
    assert rows(reopened.read(archive.QUARANTINE), "reason", "line") == [
        ("empty line", ""),
        ("no eventId", lines[5]),
        ("not a well-formed event", lines[4]),
    ]


def test_deduplication_keeps_first_line_of_first_file(spark, output, tmp_path):
    events = [make_audit_event("2023-01-05", "login", "a@x.test") for _ in range(40)]
    for name, actions in (("b.json", ["third"] * 3), ("a.json", ["first", "second"])):
        (tmp_path / name).write_text(
            "\n".join(
                delivered(row, actionName=action)
                for action in actions
                for row in events
            )
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "12k"}):
        archive.ingest_lines(
            read_table(
                spark, {"audit_delivery": f"lines:{tmp_path}"}, "audit_delivery"
            ),
            output,
        )
    assert (
        values(output.read(archive.DELIVERED_EVENTS), "action_name") == ["first"] * 40
    )


def test_ingest_rejects_only_unrepresentable_timestamps(spark, output):
    timestamps = [-(10**14), 1_700_000_000_000_000, 2**63 - 1]
    lines = [
        (
            n,
            "a.json",
            delivered(make_audit_event("2023-01-05", "x"), timestamp=t, _seal="text"),
        )
        for n, t in enumerate(timestamps)
    ]
    reopened = reopen_warehouse(output)
    assert archive.ingest_lines(
        create_input_df(spark, "audit_delivery", lines), output
    ) == LoadReport(2, 0, 1)
    assert archive.ingest_lines(
        create_input_df(spark, "audit_delivery", lines), reopened
    ) == LoadReport(0, 2, 1)
    assert (
        values(
            reopened.read(archive.DELIVERED_EVENTS).selectExpr(
                "unix_millis(event_time) AS ms"
            ),
            "ms",
        )
        == timestamps[:2]
    )


def test_interrupted_backfill_resumes_idempotently_without_rewriting_complete_partitions(
    spark, output
):
    shared, log_only, delivery_only = (
        make_audit_event(day, "login", "a@x.test")
        for day in ("2023-07-02", "2023-07-03", "2023-01-05")
    )
    audit_df = create_input_df(spark, "audit_log", [shared, shared, log_only])
    conflicting_line = delivered(shared, actionName="other")
    lines_df = create_input_df(
        spark,
        "audit_delivery",
        [(1, "a.json", conflicting_line), (2, "a.json", delivered(delivery_only))],
    )
    with stopping_after(Warehouse, "append"):
        archive.backfill_archive(audit_df, lines_df, output)
    initial_files = get_data_file_mtimes(output, archive.ARCHIVE)

    for _ in range(2):
        reopened = reopen_warehouse(output)
        assert rows(
            archive.backfill_archive(audit_df, lines_df, reopened),
            "event_date",
            "events",
            "inserted",
            "matched",
        ) == [
            (date(2023, 1, 5), 1, 1, 0),
            (date(2023, 7, 2), 1, 0, 1),
            (date(2023, 7, 3), 1, 0, 0),
        ]
    assert values(reopened.read(archive.ARCHIVE), "action_name") == ["login"] * 3
    added_files = (
        get_data_file_mtimes(output, archive.ARCHIVE).items() ^ initial_files.items()
    )
    assert ["event_date=2023-01-05" in path for path, _ in added_files] == [True]


def test_backfill_shuffles_only_duplicate_and_overlapping_rows_by_id(spark, output):
    events = [make_audit_event("2023-07-02", "login", "a@x.test") for _ in range(200)]
    lines_df = create_input_df(
        spark,
        "audit_delivery",
        [(n, "a.json", delivered(row)) for n, row in enumerate(events[:5])],
    )
    with (
        patch.object(archive, "first_per_group", wraps=first_per_group) as dedup_spy,
        patch.object(archive, "mark", wraps=mark) as join_spy,
    ):
        report_df = archive.backfill_archive(
            create_input_df(spark, "audit_log", events + events[-3:]), lines_df, output
        )
    assert rows(report_df, "events", "inserted", "matched") == [(200, 0, 5)]
    assert (
        dedup_spy.call_args.args[0].count(),
        join_spy.call_args.args[0].count(),
    ) == (6, 5)


@pytest.mark.parametrize(
    "words", [BLOOM_FILTER_WORDS, 1], ids=["fine sieve", "crowded sieve"]
)
def test_archive_keeps_first_version_of_each_event_across_date_partitions(
    spark, output, words
):
    old, new, early = (
        [make_audit_event(day, "kept") for _ in range(30)]
        for day in ("2023-07-02", "2023-07-02", "2023-01-05")
    )
    original = make_audit_event("2023-07-10", "kept")
    duplicates = [
        make_audit_event(
            "2023-07-11",
            "other",
            event_id=original["event_id"],
            event_date=date(2023, 7, n),
        )
        for n in (5, 20)
    ]
    late_duplicate = make_audit_event(
        "2023-07-10", "other", event_id=old[0]["event_id"]
    )
    events = [
        *old,
        *new,
        *duplicates,
        original,
        late_duplicate,
        make_audit_event("2023-07-02", "other", event_id=None),
    ]
    payloads = [
        *map(delivered, early),
        *(
            delivered(row, timestamp=0, actionName="other")
            for row in (early[0], new[0])
        ),
    ]
    lines = [(n, "a.json", payload) for n, payload in enumerate(payloads)]

    with patch("fallow.storage.events.sifted", partial(sifted, words=words)):
        archive.backfill_archive(
            create_input_df(spark, "audit_log", old),
            create_input_df(spark, "audit_delivery"),
            output,
        )
        report_df = archive.backfill_archive(
            create_input_df(spark, "audit_log", events),
            create_input_df(spark, "audit_delivery", lines),
            output,
        )
    assert rows(report_df, "event_date", "events", "inserted", "matched") == [
        (date(2023, 1, 5), 30, 30, 0),
        (date(2023, 7, 2), 60, 0, 1),
        (date(2023, 7, 10), 1, 0, 0),
    ]
    expected = [(row["event_id"], "kept") for row in (*old, *new, *early, original)]
    assert rows(output.read(archive.ARCHIVE), "event_id", "action_name") == expected


def test_rows_arriving_during_backfill_are_archived_once_by_next_run(spark, output):
    existing, other_day, late = (
        make_audit_event(day, "login")
        for day in ("2023-07-02", "2023-07-03", "2023-07-02")
    )
    source_warehouse = Warehouse.trial(spark)
    lines_df = create_input_df(spark, "audit_delivery")
    audit_df = source_warehouse.overwrite(
        "log", create_input_df(spark, "audit_log", [existing, other_day])
    )
    original_append = output.append

    def append_with_concurrent_write(table, events):
        source_warehouse.append(
            "log", create_input_df(spark, "audit_log", [existing, late])
        )
        assert audit_df.count() == 4
        original_append(table, events)

    with patch.object(output, "append", append_with_concurrent_write):
        assert values(
            archive.backfill_archive(audit_df, lines_df, output), "events"
        ) == [1, 1]
    archive.backfill_archive(source_warehouse.read("log"), lines_df, output)
    assert values(output.read(archive.ARCHIVE), "event_id") == [
        row["event_id"] for row in (existing, other_day, late)
    ]


def test_initial_backfill_stays_within_scan_budget(spark, tmp_path):
    events = [make_audit_event("2023-07-02", "login", "a@x.test") for _ in range(1_000)]
    tables = write_tables(
        tmp_path,
        audit_log=[*events, events[0]],
        audit_delivery=[(1, "a.json", delivered(events[1]))],
    )
    rows_read = count_rows_read(
        spark, lambda: JOBS["audit_history_backfill"](spark, tables).collect()
    )
    assert len(events) < rows_read < 12 * len(events)


def test_archive_report_is_exact_for_edge_cases_with_saturated_bloom_filter(
    spark, output
):
    shared, log_only, delivery_only = (
        [make_audit_event("2023-07-02 12:00", "login") for _ in range(100)]
        for _ in range(3)
    )
    early = make_audit_event("2023-07-02", "login")
    null_time_event = make_audit_event("2023-07-03", "login", event_time=None)
    null_key_events = [
        make_audit_event("2023-07-04", "login", event_id=None),
        make_audit_event("2023-07-04", "login", event_date=None),
    ]
    audit_df = create_input_df(
        spark,
        "audit_log",
        [*shared, *shared, *log_only, early, null_time_event, *null_key_events],
    )
    payloads = ["", *map(delivered, [*shared, *shared, *delivery_only, early])]
    lines_df = create_input_df(
        spark,
        "audit_delivery",
        [(n, "a.json", payload) for n, payload in enumerate(payloads)],
    )
    with patch.object(archive, "mark_possible", partial(mark_possible, words=1)):
        assert rows(archive.backfill_archive(audit_df, lines_df, output)) == [
            (
                date(2023, 7, 2),
                301,
                100,
                101,
                parse_utc("2023-07-02"),
                parse_utc("2023-07-02 12:00"),
            ),
            (date(2023, 7, 3), 1, 0, 0, None, None),
        ]


@pytest.mark.parametrize("stop", ["replace", "relocate", "expire_before"])
def test_retention_preserves_evidence_when_interrupted_at_any_step(spark, output, stop):
    retained = make_audit_event("2023-10-01", "login", "stays@x.test")
    expiring = [
        make_audit_event("2023-08-01", "add", target="Fades@x.test"),
        make_audit_event("2023-09-30", "login", "fades@x.test"),
        make_audit_event("2023-09-01", "login", "stays@x.test"),
    ]

    def apply_retention(warehouse):
        retention.copy_log(
            create_input_df(spark, "audit_log", [retained, retained, *expiring]),
            warehouse,
        )
        return retention.expire_days(warehouse, AUTUMN_POLICY)

    with stopping_after(Warehouse, stop):
        apply_retention(output)
    evidence = rows(
        apply_retention(output),
        "email",
        "onboarded_ts",
        "last_login_ts",
        "falls_to_floor",
    )
    assert evidence == [
        ("fades@x.test", parse_utc("2023-08-01"), parse_utc("2023-09-30"), True),
        ("stays@x.test", None, parse_utc("2023-09-01"), False),
    ]

    retained_files = get_data_file_mtimes(
        output, f"{retention.RETAINED_LOG}/event_date=2023-10-01"
    )
    reopened = reopen_warehouse(output)
    assert (
        rows(
            apply_retention(reopened),
            "email",
            "onboarded_ts",
            "last_login_ts",
            "falls_to_floor",
        )
        == evidence
    )
    assert (
        values(reopened.read(retention.RETAINED_LOG), "event_id")
        == [retained["event_id"]] * 2
    )
    assert (
        get_data_file_mtimes(output, f"{retention.RETAINED_LOG}/event_date=2023-10-01")
        == retained_files
    )


def test_reopened_log_copy_excludes_expired_partitions_and_loads_late_and_new_rows(
    spark, output
):
    expired, retained, late, new = (
        make_audit_event(day, "logout")
        for day in ("2023-09-30", "2023-10-01", "2023-10-01", "2024-10-01")
    )
    audit_df = create_input_df(spark, "audit_log", [expired, retained])
    retention.copy_log(audit_df, output)
    retention.expire_days(output, AUTUMN_POLICY)
    reopened = reopen_warehouse(output)
    assert values(
        reopened.declare(retention.RETAINED_LOG, audit_df.schema, "event_date"),
        "event_id",
    ) == [retained["event_id"]]

    retention.copy_log(
        create_input_df(spark, "audit_log", [expired, retained, late, new]), reopened
    )
    assert values(reopened.read(retention.RETAINED_LOG), "event_id") == [
        row["event_id"] for row in (retained, late, new)
    ]


def test_stored_evidence_preserves_onboarding_timestamp_after_retention(
    spark, output, tmp_path, reports
):
    events = [
        make_audit_event("2023-07-10", "add", target="Old@x.test"),
        make_audit_event("2023-07-31", "login", "old@x.test"),
        make_audit_event("2023-08-01", "logout"),
        make_audit_event("2024-07-01", "add", target="old@x.test"),
    ]
    export = [("1", "old@x.test", True), ("2", "silent@x.test", True)]
    inputs = get_input_paths(
        write_tables(tmp_path, audit_log=events, user_export=export)
    )
    july_settings = Settings(POLICY.on(date(2024, 7, 31)), output)
    review_df = JOBS["review_after_retention"](spark, inputs, july_settings)
    assert rows(
        review_df,
        "user_id",
        "onboarded_ts",
        "days_inactive",
        "saved_login_ts",
        "days_without_evidence",
    ) == [
        ("1", parse_utc("2023-07-10"), 387, parse_utc("2023-07-31"), 30),
        ("2", None, 365, None, 365),
    ]
    assert "1 candidates rest on saved evidence" in reports.text

    inputs["audit_log"] = f"table:{output.qualified(retention.RETAINED_LOG)}"
    JOBS["inactivity_review_run"](spark, inputs, july_settings, use_evidence=True)
    assert rows(output.read("inactive_candidates"), "user_id", "onboarded_ts") == [
        ("1", parse_utc("2023-07-10")),
        ("2", None),
    ]


def test_review_after_two_expirations_stays_within_scan_budget(spark, tmp_path):
    events = [
        make_audit_event("2024-01-10", action, "a@x.test", "b@x.test")
        for action in ("login", "add")
        for _ in range(500)
    ]
    events.append(make_audit_event("2023-07-10", "add", target="a@x.test"))
    tables = write_tables(
        tmp_path, audit_log=events, user_export=[("1", "a@x.test", True)]
    )
    rows_read = count_rows_read(
        spark, lambda: JOBS["review_after_retention"](spark, tables).collect()
    )
    assert len(events) < rows_read < 7 * len(events)


def test_each_expiration_saves_evidence_and_reports_using_its_own_cutoff(
    spark, output, tmp_path, reports
):
    add_events = [
        make_audit_event("2023-07-15", "add", target=email)
        for email in ("Fades@x.test", "stays@x.test", None)
    ]
    expiring = make_audit_event("2023-07-16", "login", "fades@x.test")
    retained = make_audit_event("2023-08-01", "login", "Stays@x.test")
    null_status_login = make_audit_event(
        "2023-08-01", "login", "fades@x.test", status=None
    )
    tables = write_tables(
        tmp_path,
        audit_log=[*add_events, expiring, expiring, retained, null_status_login],
    )
    run_review = partial(JOBS["review_after_retention"], spark, tables)
    july_policy = POLICY.on(date(2024, 7, 31))

    with stopping_after(Warehouse, "relocate"):
        run_review(Settings(july_policy, output))
    assert values(output.read(retention.EVIDENCE), "falls_to_floor") == [False, False]
    reopened = reopen_warehouse(output)
    run_review(Settings(july_policy, reopened))
    assert values(
        reopened.read(retention.EVIDENCE).filter("falls_to_floor"), "email"
    ) == ["fades@x.test"]
    assert [message for message in reports.messages if "expired" in message] == [
        "3 rows before 2023-07-16 expired, 4 are kept",
        "2 rows before 2023-08-01 expired, 2 are kept",
    ]


def test_signal_events_keep_duplicates_and_allow_action_as_both_login_and_onboarding(
    spark,
):
    dual_event = make_audit_event("2024-01-10", "add", "Admin@x.test", "New@x.test")
    null_field_events = [
        make_audit_event("2024-01-10", "add", "alone@x.test", request_params=None),
        make_audit_event(
            "2024-01-10", "add", "unanswered@x.test", "added@x.test", response=None
        ),
        make_audit_event("2024-01-10", "login", user_identity=None),
    ]
    signals_df = extract_signal_events(
        create_input_df(
            spark, "audit_log", [dual_event, dual_event, *null_field_events]
        ),
        POLICY.counting(["login", "add"]),
    )
    assert values(signals_df.filter("is_login"), "email") == [
        "admin@x.test",
        "admin@x.test",
        "alone@x.test",
    ]
    assert values(signals_df.filter("NOT is_login"), "email") == [
        "added@x.test",
        "new@x.test",
        "new@x.test",
    ]


def test_signal_table_resumes_from_first_pending_batch(spark, output, reports):
    events = [
        make_audit_event("2024-02-01", "login", "a@x.test"),
        make_audit_event("2024-01-20", "add", target="a@x.test"),
        make_audit_event(
            "2023-12-24", "login", "A@x.test", ingested_at=parse_utc("2024-04-01")
        ),
    ]
    with stopping_after(Runs, "add"):
        signal_table.merge_pending_batches(
            create_input_df(spark, "audit_log", events), POLICY, output
        )
    signals_df = signal_table.merge_pending_batches(
        create_input_df(spark, "audit_log", events), POLICY, reopen_warehouse(output)
    )
    assert rows(signals_df) == [
        (
            "a@x.test",
            parse_utc("2023-12-24"),
            parse_utc("2024-02-01"),
            parse_utc("2024-01-20"),
        )
    ]
    assert reports.text.count("was merged before") == 1


def test_signal_table_merges_rows_added_to_quarter_since_last_run(spark, output):
    events = [
        make_audit_event("2024-04-02", "login", "a@x.test"),
        make_audit_event("2024-05-02", "login", "a@x.test"),
    ]
    signal_table.merge_pending_batches(
        create_input_df(spark, "audit_log", events[:1]), POLICY, output
    )
    signals_df = signal_table.merge_pending_batches(
        create_input_df(spark, "audit_log", events), POLICY, output
    )
    assert values(signals_df, "last_login_ts") == [parse_utc("2024-05-02")]


def test_signal_table_skips_completed_quarters(spark, output, reports):
    audit_df = create_input_df(
        spark,
        "audit_log",
        [
            make_audit_event(day, "login", "a@x.test")
            for day in ("2024-01-02", "2024-04-02")
        ],
    )
    signal_table.merge_pending_batches(audit_df, POLICY, output)
    reports.clear()
    signal_table.merge_pending_batches(audit_df, POLICY, output)
    assert reports.messages == ["batch 2024-04-01-1 was merged before"]
