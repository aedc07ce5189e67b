"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    month,
    percentile_approx,
    year,
)

from fallow.functions.audit import normalized_actor, actor_name, is_account_event
from fallow.functions.clock import utc_month, seconds_between
from fallow.operators.signals import deduplicate_events, logins
from fallow.operators.skew import stretch_of, with_lag
from fallow.policy import Policy

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
USER_SKETCH_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000
# A frequent-items sketch with this many counters has a count error below 0.2% of the rows.
ACTOR_COUNTERS = 1_000


def build_monthly_user_sketches(audit: DataFrame, policy: Policy) -> DataFrame:
    """Count login rows and build a HyperLogLog `sketch` of their emails per workspace and month."""
    return (
        logins(audit, policy)
        .filter(col("workspace_id").isNotNull())
        .groupBy("workspace_id", utc_month("event_time").alias("month"))
        .agg(
            count("*").alias("login_rows"),
            hll_sketch_agg("email", USER_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing three-month distinct users per workspace from the sketches."""
    month_number = year("month") * 12 + month("month")
    trailing_window = (
        Window.partitionBy("workspace_id").orderBy(month_number).rangeBetween(-2, 0)
    )
    return sketches.select(
        "workspace_id",
        "month",
        "login_rows",
        hll_sketch_estimate("sketch").alias("users"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "users_3m"
        ),
    )


def compute_login_gaps(audit: DataFrame, policy: Policy) -> DataFrame:
    """Return each login's `action_name` and `gap` in seconds since the user's previous login, skipping first logins."""
    events = deduplicate_events(
        logins(audit, policy), "email", "event_time", "action_name"
    )
    order = ["event_time", "event_id"]
    return (
        with_lag(
            events,
            "email",
            order,
            stretch_of("event_time"),
            "event_time",
            "previous_time",
        )
        .filter(col("previous_time").isNotNull())
        .select(
            "action_name", seconds_between("previous_time", "event_time").alias("gap")
        )
    )


def estimate_gap_quantiles(
    gaps: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return the exact gap count and approximate gap quantiles per action. Each quantile is an observed value."""
    quantiles = percentile_approx(
        "gap", [permille / 1000 for permille in permilles], QUANTILE_ACCURACY
    )
    by_permille = map_from_arrays(lit(list(permilles)), "quantiles")
    return (
        gaps.groupBy("action_name")
        .agg(count("*").alias("gaps"), quantiles.alias("quantiles"))
        .select(
            "action_name", "gaps", explode(by_permille).alias("permille", "gap_seconds")
        )
        .select("action_name", "permille", "gaps", "gap_seconds")
    )


def find_heavy_hitters(audit: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find actors with an estimated share of at least `min_share` of an account action's rows, in a single pass.

    Only one sketch per action and task is shuffled. With the default share, every actor above
    2% is reported and none below 1%.
    """
    k = min(int(2 / min_share), ACTOR_COUNTERS)
    top_k = call_function(
        "approx_top_k", normalized_actor(), lit(k), lit(ACTOR_COUNTERS)
    )
    return (
        audit.filter(is_account_event() & actor_name().isNotNull())
        .groupBy("action_name")
        .agg(count("*").alias("action_rows"), top_k.alias("top"))
        .select(
            "action_name", "action_rows", inline("top").alias("actor", "actor_rows")
        )
        .filter(col("actor_rows") >= min_share * col("action_rows"))
        .select("action_name", "actor", "action_rows", "actor_rows")
    )
