"""End-to-end tests for the review workflow: output tables, reports, safety gates and reruns."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from fallow import Gates, Warehouse
from fallow.config import get_input_paths
from fallow.operators.candidates import CANDIDATE_SCHEMA
from fallow.plans import JOBS, Settings
from fallow.workflows.review import (
    CANDIDATE_HISTORY,
    PLAN,
    PolicyMismatchError,
    write_candidate_history,
    run_review,
)
from tests.small_site import AUDIT, EXPORT, FLAGGED, SAFELIST, TARGETS
from tests.support import (
    POLICY,
    make_audit_event,
    create_input_df,
    reopen_warehouse,
    rows,
    stopping_after,
    values,
    write_tables,
)


def run_sample_review(spark, output, gates=Gates(), safelist=SAFELIST):
    inputs = (
        create_input_df(spark, "audit_log", AUDIT),
        create_input_df(spark, "user_export", EXPORT),
        create_input_df(spark, "safelist", safelist),
    )
    return run_review(*inputs, POLICY, output, gates)


def collect_review_tables(review) -> dict:
    return {name: rows(table) for name, table in vars(review).items()}


@pytest.fixture(scope="module")
def undisturbed(spark):
    return collect_review_tables(run_sample_review(spark, Warehouse.trial(spark)))


def test_review_creates_schema_writes_tables_and_reports_row_counts(spark, reports):
    review = run_sample_review(spark, Warehouse(spark, "first_review"))
    assert {table.name for table in spark.catalog.listTables("first_review")} == {
        "users",
        "action_profile",
        "inactive_candidates",
        "floor_reliance",
        "deactivation_plan",
    }
    assert values(review.candidates, "user_id") == sorted(FLAGGED)
    assert rows(review.plan, "user_id", "action") == [("blank", "would_disable")]
    assert "18 active users" in reports.text and "14 candidates" in reports.text


def test_review_tables_match_standalone_job_results(spark, small_tables, undisturbed):
    jobs = {
        "roster": "roster_build",
        "candidates": "inactive_candidates",
        "floor_reliance": "floor_reliance",
    }
    for table, job in jobs.items():
        assert undisturbed[table] == rows(JOBS[job](spark, small_tables))


@pytest.mark.parametrize("tables_written", [1, 3, 5])
def test_rerun_after_interruption_produces_same_tables(
    spark, output, undisturbed, tables_written
):
    with stopping_after(Warehouse, "overwrite", tables_written):
        run_sample_review(spark, output)
    assert (
        collect_review_tables(run_sample_review(spark, reopen_warehouse(output)))
        == undisturbed
    )


def test_downstream_jobs_reuse_stored_candidates_until_as_of_date_changes(
    spark, small_tables, output
):
    settings = Settings(POLICY, output)
    candidate_ids = values(
        JOBS["inactive_candidates"](spark, small_tables, settings), "user_id"
    )
    assert "token" in values(
        JOBS["inactive_interactive_only"](spark, small_tables, settings), "user_id"
    )

    inputs_without_log = {"safelist": f"{small_tables}/safelist.parquet"}
    assert (
        values(
            JOBS["spot_check_sample"](spark, inputs_without_log, settings), "user_id"
        )
        == candidate_ids
    )
    assert (
        values(
            JOBS["deactivation_plan"](spark, inputs_without_log, settings), "user_id"
        )
        == TARGETS
    )
    assert (
        values(JOBS["review_escalation"](spark, small_tables, settings), "user_id")
        == TARGETS
    )

    next_day = Settings(POLICY.on(date(2024, 7, 1)), output)
    assert values(
        JOBS["spot_check_sample"](spark, small_tables, next_day), "user_id"
    ) == sorted([*FLAGGED, "day89"])


def test_candidates_from_different_policy_are_rejected(spark, small_tables, output):
    JOBS["inactive_candidates"](spark, small_tables, Settings(POLICY, output))
    for other_policy in (
        replace(POLICY, inactivity_days=99),
        replace(POLICY, lookback_days=200),
        POLICY.interactive_only(),
    ):
        for job in ("deactivation_plan", "deactivation_dispatch"):
            with pytest.raises(PolicyMismatchError, match="run the review again"):
                JOBS[job](
                    spark,
                    small_tables,
                    Settings(other_policy, reopen_warehouse(output)),
                )

    reordered = Settings(POLICY.counting(reversed(POLICY.login_actions)), output)
    assert (
        values(JOBS["deactivation_plan"](spark, small_tables, reordered), "user_id")
        == TARGETS
    )


def test_simulated_apply_and_resume_do_not_modify_stored_plan(
    spark, small_tables, output
):
    original_plan = rows(
        JOBS["deactivation_plan"](spark, small_tables, Settings(POLICY, output))
    )
    for job in ("deactivation_apply", "deactivation_resume"):
        JOBS[job](spark, small_tables, Settings(POLICY, output))
    assert rows(output.read(PLAN).drop("days_inactive")) == original_plan


def test_next_month_uses_candidate_history_with_current_export_and_safelist(
    spark, small_tables, output, tmp_path
):
    for job in ("candidate_changes", "deactivation_apply"):
        JOBS[job](spark, small_tables, Settings(POLICY, output))
    july_tables = write_tables(
        tmp_path,
        audit_log=[*AUDIT, make_audit_event("2024-07-20", "login", "day90@x.test")],
        user_export=[
            *(account for account in EXPORT if account[0] != "robot"),
            ("hired", "new@x.test", True),
        ],
        safelist=[*SAFELIST, ("app@x.test",)],
    )
    july_settings = Settings(POLICY.on(date(2024, 7, 31)), reopen_warehouse(output))

    changes = dict(
        rows(
            JOBS["candidate_changes"](spark, july_tables, july_settings),
            "user_id",
            "change",
        )
    )
    # The old login for "precedence" is now outside the lookback window, so its recent provisioning event applies.
    expected_changes = {
        "day90": "cleared",
        "precedence": "cleared",
        "robot": "left_roster",
        "day89": "new",
    }
    assert changes == dict.fromkeys(FLAGGED, "still") | expected_changes
    assert values(
        july_settings.output.read(CANDIDATE_HISTORY).filter("as_of = '2024-06-30'"),
        "user_id",
    ) == sorted(FLAGGED)

    directory = JOBS["deactivation_apply"](spark, july_tables, july_settings).filter(
        "user_id IN ('app', 'day89', 'hired', 'robot')"
    )
    assert rows(directory.drop("user_name")) == [
        ("app", True, False),
        ("day89", False, True),
        ("hired", True, False),
    ]


def test_plan_fails_when_safelist_has_no_email_column(spark, small_tables, tmp_path):
    create_input_df(spark, "safelist", SAFELIST).withColumnRenamed(
        "email", "e_mail"
    ).write.parquet(str(tmp_path / "safelist"))
    with pytest.raises(AnalysisException, match="email"):
        JOBS["deactivation_plan"](
            spark,
            get_input_paths(small_tables) | {"safelist": str(tmp_path / "safelist")},
        )


def test_safelisted_candidate_does_not_count_toward_single_user_limit(spark, output):
    plan = run_sample_review(
        spark, output, Gates(dry_run=False), safelist=[("",), ("API@x.test",)]
    ).plan
    assert rows(plan, "user_id", "action") == [("app", "disable")]


@pytest.mark.parametrize(
    ("gates", "switched_off"),
    [
        (Gates(single_user=False), []),
        (Gates(dry_run=False), ["blank"]),
        (Gates(False, False), TARGETS),
    ],
    ids=["dry run", "single user", "both open"],
)
def test_gates_control_which_accounts_simulated_apply_deactivates(
    spark, small_tables, output, reports, gates, switched_off
):
    directory = JOBS["deactivation_apply"](
        spark, small_tables, Settings(POLICY, output), gates
    )
    assert values(directory.filter("changed"), "user_id") == switched_off
    assert values(directory.filter("NOT active"), "user_id") == sorted(
        [*switched_off, "off"]
    )
    assert f"{len(switched_off)} of " in reports.text


def test_simulated_apply_is_resumable_and_idempotent(spark, small_tables, output):
    apply_job = JOBS["deactivation_apply"]
    with stopping_after(Warehouse, "relocate"):
        apply_job(spark, small_tables, Settings(POLICY, output))
    resumed = rows(
        apply_job(spark, small_tables, Settings(POLICY, reopen_warehouse(output)))
    )
    assert [user_id for user_id, _, _, changed in resumed if changed] == TARGETS
    assert (
        rows(apply_job(spark, small_tables, Settings(POLICY, reopen_warehouse(output))))
        == resumed
    )


def test_rewriting_candidate_history_overwrites_only_its_as_of_date(spark, output):
    def make_candidates(*user_ids):
        return spark.createDataFrame(
            [{"user_id": user_id} for user_id in user_ids], CANDIDATE_SCHEMA
        )

    may_policy = POLICY.at_previous_month_end()
    write_candidate_history(make_candidates("1"), may_policy, output)
    write_candidate_history(make_candidates("1", "2"), POLICY, output)
    reopened = reopen_warehouse(output)
    write_candidate_history(make_candidates("3"), POLICY, reopened)
    assert rows(reopened.read(CANDIDATE_HISTORY), "as_of", "user_id") == [
        (may_policy.as_of, "1"),
        (POLICY.as_of, "3"),
    ]
    write_candidate_history(make_candidates(), POLICY, reopened)
    assert values(reopened.read(CANDIDATE_HISTORY), "as_of") == [date(2024, 5, 31)]
