"""Evaluate the models on held-out data and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from fallow.functions.clock import end_of_day
from fallow.models.automation import score_automation
from fallow.models.dormancy_risk import score_dormancy_risk
from fallow.models.forecast import forecast_logins
from fallow.models.logistic import compute_roc_auc, fit_logistic_regression
from fallow.models.segments import FEATURES
from fallow.operators.roster import roster_from_export
from fallow.plans import JOBS, Settings, models
from fallow.plans.statements import build_statement
from fallow.sources.tables import read_table
from tests.support import POLICY, assert_same_rows, rows, run_sql, values

LOGINS_SUBQUERY = f"({build_statement('login_events')})"

# Reference SQL for the columns of each model's output that are observed rather than predicted.
REFERENCE_QUERIES = {
    "dormancy_risk_model": f"""
        SELECT email,
            CAST(DATE '2024-04-01' - max(happened_on) FILTER (happened_on <= '2024-04-01') AS INTEGER) AS days_idle,
            max(happened_on) <= '2024-04-01' AS went_dormant
        FROM {LOGINS_SUBQUERY} WHERE happened_on BETWEEN '2024-01-03' AND '2024-06-30'
        GROUP BY email HAVING days_idle IS NOT NULL""",
    "automation_account_model": f"""
        SELECT email,
            coalesce(email IN (SELECT lower(email) FROM safelist WHERE reason = 'integration'), false) AS listed,
            sha256(email) < '4' AS held_out,
            avg(CAST(action_name = 'tokenLogin' AS INTEGER)) AS token_share
        FROM {LOGINS_SUBQUERY} WHERE email IN (SELECT lower(user_name) FROM user_export WHERE active)
        GROUP BY email""",
    "usage_segments": f"""
        SELECT email,
            avg(CAST(action_name = 'tokenLogin' AS INTEGER)) AS token_share,
            avg(CAST(isodow(happened_on) > 5 AS INTEGER)) AS weekend_share,
            count(DISTINCT happened_on) / 101 AS day_share,
            (DATE '2024-06-30' - max(happened_on)) / 100 AS idle_share
        FROM {LOGINS_SUBQUERY} WHERE happened_on BETWEEN '2024-03-22' AND '2024-06-30'
        GROUP BY email""",
    "login_volume_forecast": f"""
        SELECT workspace_id, DATE '2024-06-03' + ahead AS day,
            count(*) FILTER (happened_on = DATE '2024-06-03' + ahead) AS logins,
            count(*) FILTER (happened_on = DATE '2024-05-27' + ahead % 7) AS baseline
        FROM (SELECT workspace_id, happened_on, CAST(unnest(range(28)) AS INTEGER) AS ahead FROM {LOGINS_SUBQUERY})
        WHERE workspace_id IS NOT NULL
        GROUP BY workspace_id, ahead HAVING min(happened_on) <= '2024-06-02'""",
}


def run_and_validate_job(spark, job: str, tables: str) -> pd.DataFrame:
    """Run a job, check it against its reference query, and assert its predictions are finite and non-negative."""
    result = JOBS[job](spark, tables).toArrow()
    expected = run_sql(tables, REFERENCE_QUERIES[job])
    assert_same_rows(result.select(expected.column_names), expected)
    predictions = result.to_pandas()
    assert (
        np.isfinite(predictions.iloc[:, -1]).all()
        and (predictions.iloc[:, -1] >= 0).all()
    )
    return predictions


def area_under_roc(scored: pd.DataFrame, label: str, score: str) -> float:
    margins = np.subtract.outer(
        scored[score][scored[label]].to_numpy(),
        scored[score][~scored[label]].to_numpy(),
    )
    return (np.sign(margins).mean() + 1) / 2


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_models_handle_sparse_or_empty_training_data(spark, request, job, tables):
    run_and_validate_job(spark, job, request.getfixturevalue(tables))


def test_dormancy_risk_beats_idle_days_and_is_calibrated(spark, large_sample_tables):
    scored = run_and_validate_job(spark, "dormancy_risk_model", large_sample_tables)
    assert area_under_roc(scored, "went_dormant", "risk") > area_under_roc(
        scored, "went_dormant", "days_idle"
    )
    assert scored.risk.mean() == pytest.approx(scored.went_dormant.mean(), abs=0.05)


def test_automation_scores_match_or_beat_token_share_on_held_out_accounts(
    spark, large_sample_tables
):
    holdout = run_and_validate_job(
        spark, "automation_account_model", large_sample_tables
    ).query("held_out")
    assert (
        area_under_roc(holdout, "listed", "score")
        >= area_under_roc(holdout, "listed", "token_share") - 0.01
    )


def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, large_sample_tables
):
    users = run_and_validate_job(spark, "usage_segments", large_sample_tables)
    points = users[list(FEATURES)].to_numpy()
    centroids = users.groupby("segment")[list(FEATURES)].mean()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.98
    assert (
        distances[users.index, users.segment].sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


def test_forecast_beats_last_week_baseline(spark, large_sample_tables):
    daily = run_and_validate_job(spark, "login_volume_forecast", large_sample_tables)
    assert (daily.forecast - daily.logins).abs().mean() < (
        daily.baseline - daily.logins
    ).abs().mean()


def test_login_action_removed_from_policy_is_suggested(spark, large_sample_tables):
    policy = POLICY.counting(
        action for action in POLICY.login_actions if action != "mfaLogin"
    )
    actions = models.login_action_suggestions(
        spark, large_sample_tables, Settings(policy)
    )
    suggested = set(values(actions.where("suggested"), "action_name"))
    assert {"mfaLogin", "passkeyLogin", "federatedSignIn"} == suggested - {"Login"}


def test_empty_log_produces_no_suggestions(spark, empty_tables):
    assert models.login_action_suggestions(spark, empty_tables).isEmpty()


@pytest.mark.parametrize(
    ("model", "cutoff", "columns"),
    [
        (score_dormancy_risk, date(2024, 4, 1), ["email", "risk"]),
        (forecast_logins, date(2024, 6, 2), ["workspace_id", "day", "forecast"]),
    ],
    ids=["risk", "forecast"],
)
def test_events_after_cutoff_do_not_leak_into_predictions(
    spark, sample_tables, model, cutoff, columns
):
    audit = read_table(spark, sample_tables, "audit_log")
    audit_at_cutoff = audit.where(col("event_time") < end_of_day(cutoff))
    assert_same_rows(
        *(
            model(log, POLICY).select(columns).toArrow()
            for log in (audit, audit_at_cutoff)
        )
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_tables):
    audit, export, safelist = (
        read_table(spark, sample_tables, t)
        for t in ("audit_log", "user_export", "safelist")
    )
    scored = score_automation(audit, roster_from_export(export), safelist, POLICY)
    flipped = scored.where(col("listed") != col("held_out")).select(
        "email", lit("integration").alias("reason")
    )
    rescored = score_automation(audit, roster_from_export(export), flipped, POLICY)
    assert rows(scored, "email", "score") == rows(rescored, "email", "score")


def test_logistic_regression_with_large_weights_recovers_label_proportions(spark):
    data = [
        (0, 0, False, 28_800),
        (0, 0, True, 1_200),
        (1, 0, False, 3_000),
        (1, 0, True, 12_000),
        (1, 1, False, 900),
    ]
    counts = spark.createDataFrame(data, "a int, b int, label boolean, size int")
    scored = counts.select(
        "a", "b", fit_logistic_regression(counts, ["a", "b"], "label", weight="size")
    ).distinct()
    assert [probability for *_, probability in rows(scored)] == pytest.approx(
        [0.04, 0.8, 0], abs=0.02
    )


def test_roc_auc_counts_ties_as_half(spark):
    scored = spark.createDataFrame(
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)],
        "label boolean, p double",
    )
    assert compute_roc_auc(scored, "label", ["p"]) == {"p": 0.875}
    assert compute_roc_auc(scored.where("label"), "label", ["p"]) == {"p": None}
