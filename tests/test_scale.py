"""Scalability tests for large audit logs: pruned scans, no Cartesian joins, and skewed key splitting."""

import re
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, floor, lag, sha2, when

from fallow.operators.skew import (
    first_per_group,
    skew_safe_join,
    apply_bloom_filter,
    sifted,
    with_sub_bucket,
    with_lag,
    with_running_totals,
)
from fallow.plans import JOBS
from fallow.sources.delivery import parse_lines, get_rejected_lines
from fallow.sources.pages import parse_pages, get_unreadable_pages
from fallow.sources.tables import read_table
from tests.small_site import AUDIT
from tests.support import (
    get_executed_plan,
    create_input_df,
    rows,
    session_settings,
    values,
)

# Thresholds are scaled down so that a few thousand rows behave like a table too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def timeline(spark):
    rng = Random(1)
    events = [
        (rng.choice("aaabcd"), position, rng.randrange(9))
        for position in rng.sample(range(-200, 200), 150)
    ]
    return spark.createDataFrame(
        [*events, ("alone", 5, 1)], "key string, position int, amount int"
    )


def test_login_scan_prunes_partitions_and_columns(spark, small_tables, tmp_path):
    create_input_df(spark, "audit_log", AUDIT).write.partitionBy("event_date").parquet(
        str(tmp_path / "log")
    )
    inputs = {
        "audit_log": str(tmp_path / "log"),
        "user_export": f"{small_tables}/user_export.parquet",
    }
    plan = get_executed_plan(JOBS["account_standing"](spark, inputs))

    login_scan = next(
        line
        for line in plan.splitlines()
        if "FileScan" in line and "user_identity" in line
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*event_date#\d+ >= 2024-03-22", login_scan
    )
    assert (
        "EqualTo(response.status_code,200)" in login_scan
        and "In(action_name" in login_scan
    )
    assert not re.search("request_params|error_message|user_agent", login_scan)
    assert "partial_max" in plan
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)


def test_lines_and_pages_are_parsed_once_even_when_filtered(spark, awkward_tables):
    lines = parse_lines(read_table(spark, awkward_tables, "audit_delivery"))
    pages = parse_pages(read_table(spark, awkward_tables, "user_pages"))
    for result in (
        lines,
        get_rejected_lines(lines),
        pages,
        get_unreadable_pages(pages),
    ):
        assert get_executed_plan(result).count("from_json") == 1


def test_skewed_join_key_is_split_between_aggregations_on_same_key(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    events = spark.range(60_000, numPartitions=16).select(
        key, sha2(col("id").cast("string"), 256).alias("text")
    )
    totals = events.groupBy("key").count()
    with session_settings(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(
            skew_safe_join(events, totals, "key")
            .groupBy("key")
            .agg(F.max("text"), F.max("count"))
        )
    assert "skew=true" in plan


def test_skew_safe_join_matches_int_and_bigint_keys(spark):
    int_df = spark.createDataFrame([(1,), (None,)], "key int")
    bigint_df = spark.createDataFrame(
        [(1, "one"), (2**40, "large")], "key bigint, name string"
    )
    assert rows(skew_safe_join(int_df, bigint_df, "key")) == [(None, None), (1, "one")]


@pytest.mark.parametrize(
    ("words", "most_strays"),
    [(1_024, 0.07), (1, 1.0)],
    ids=["ten keys a word", "saturated"],
)
def test_bloom_filter_has_no_false_negatives(spark, words, most_strays):
    matched_ids = values(
        apply_bloom_filter(
            spark.range(110_000), spark.range(10_000), "id", words=words
        ),
        "id",
    )
    assert matched_ids[:10_000] == list(range(10_000))
    assert len(matched_ids) - 10_000 <= most_strays * 100_000


@pytest.mark.parametrize("words", [8, 1_024])
def test_bloom_filter_split_assigns_each_row_to_exactly_one_side(spark, words):
    df = spark.range(2_000)
    lookup_keys = spark.range(100)
    matched_ids, unmatched_ids = (
        values(side, "id") for side in sifted(df, lookup_keys, "id", words=words)
    )
    assert matched_ids == values(
        apply_bloom_filter(df, lookup_keys, "id", words=words), "id"
    )
    assert sorted(matched_ids + unmatched_ids) == list(range(2_000))


def test_first_per_group_applies_limit_before_shuffle(timeline):
    plan = get_executed_plan(
        first_per_group(timeline, "key", ["position"], 2, rank="rank")
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("width", [1, 25, 1_000])
def test_bucketed_windows_match_unbucketed_windows(timeline, width):
    bucket = floor(col("position") / width)
    key_window = Window.partitionBy("key").orderBy("position")
    assert rows(
        with_lag(timeline, "key", ["position"], bucket, "amount", "previous")
    ) == rows(timeline.withColumn("previous", lag("amount").over(key_window)))

    totals = {
        "up_to": {"so_far": (F.sum, "amount")},
        "beyond": {"least_to_come": (F.min, "amount")},
    }
    following_window = key_window.rowsBetween(1, Window.unboundedFollowing)
    assert rows(
        with_running_totals(timeline, ["key"], "position", bucket, **totals)
    ) == rows(
        timeline.select(
            "*",
            F.sum("amount").over(key_window),
            F.min("amount").over(following_window),
        )
    )


@pytest.mark.parametrize("descending", [False, True])
def test_hot_key_at_single_timestamp_is_split_into_small_sub_buckets(spark, descending):
    events = spark.range(30_000).selectExpr(
        "id", "nullif(id % 3, 0) AS key", "if(id % 3 = 0, 7, id % 100) AS second"
    )
    order_by = ["second", "id"]
    bucket = floor(col("second") / 10)
    sub_bucketed = with_sub_bucket(events, "key", order_by, bucket, "part")
    sizes = values(sub_bucketed.groupBy("key", bucket, "part").count(), "count")
    assert sum(sizes) == 30_000 and max(sizes) < 500

    key_window = Window.partitionBy("key").orderBy(
        *map(desc if descending else asc, order_by)
    )
    expected = events.withColumn("previous", lag("id").over(key_window))
    assert rows(
        with_lag(events, "key", order_by, bucket, "id", "previous", descending)
    ) == rows(expected)
