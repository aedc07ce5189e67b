"""Tests that approximate aggregations match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from fallow.plans import JOBS
from fallow.plans.statements import build_statement
from tests.support import rows, run_sql

LOGINS_SUBQUERY = f"({build_statement('login_events')})"
AUDIT_ROWS_SUBQUERY = f"({build_statement('audit_rows')})"


@pytest.fixture(params=["large_sample_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_active_users_are_within_tolerance(spark, tables):
    query = f"""
        WITH visits AS (
            SELECT workspace_id, CAST(date_trunc('month', happened_on) AS DATE) AS month, actor
            FROM {AUDIT_ROWS_SUBQUERY}
            WHERE of_accounts AND signs_in AND status_code = 200 AND contains(actor, '@') AND workspace_id IS NOT NULL)
        SELECT workspace_id, months.month, login_rows,
            count(DISTINCT actor) FILTER (visits.month = months.month) AS users, count(DISTINCT actor) AS users_3m
        FROM (SELECT workspace_id, month, count(*) AS login_rows FROM visits GROUP BY ALL) AS months
        JOIN visits USING (workspace_id)
        WHERE visits.month BETWEEN months.month - INTERVAL 2 MONTH AND months.month
        GROUP BY ALL"""
    estimated = rows(JOBS["approx_active_users"](spark, tables))
    exact = rows(run_sql(tables, query))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_gap_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    query = f"""
        SELECT action_name, list(gap ORDER BY gap)
        FROM (
            SELECT action_name, (epoch_us(happened_at) - lag(epoch_us(happened_at)) OVER own) // 1000000 AS gap
            FROM {LOGINS_SUBQUERY}
            WINDOW own AS (PARTITION BY email ORDER BY happened_at, event_id))
        WHERE gap IS NOT NULL
        GROUP BY ALL"""
    exact = dict(rows(run_sql(tables, query)))
    estimated = rows(JOBS["approx_login_gap_quantiles"](spark, tables))
    assert [row[:2] for row in estimated] == [
        (action, permille) for action in exact for permille in (500, 900, 990, 999)
    ]
    for action, permille, gap_count, seconds in estimated:
        min_rank = bisect_left(exact[action], seconds) + 1
        max_rank = bisect_right(exact[action], seconds)
        tolerance = gap_count / 2_000 + 1
        assert gap_count == len(exact[action]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= gap_count * permille / 1_000 <= max_rank + tolerance
        )


def test_reports_all_heavy_hitters_and_no_infrequent_actors(spark, tables):
    query = f"""
        SELECT action_name, actor, CAST(sum(count(*)) OVER (PARTITION BY action_name) AS BIGINT), count(*)
        FROM {AUDIT_ROWS_SUBQUERY}
        WHERE of_accounts AND actor IS NOT NULL
        GROUP BY action_name, actor"""
    exact = {
        (action, actor): (total, count)
        for action, actor, total, count in rows(run_sql(tables, query))
    }
    reported = rows(JOBS["approx_heavy_actors"](spark, tables))
    assert {key for key, (total, count) in exact.items() if count >= 0.02 * total} <= {
        row[:2] for row in reported
    }
    for action, actor, action_rows, actor_rows in reported:
        total, count = exact.pop((action, actor))
        assert (
            action_rows == total
            and count >= 0.01 * total
            and abs(actor_rows - count) <= total / 100
        )
