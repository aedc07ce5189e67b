"""Test incrementally updated tables and scratch storage shared across executors."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from fallow import Warehouse
from fallow.storage.folder import SharedFolder
from fallow.storage.merge import MergeTable
from fallow.storage.runs import (
    MAX_RANGES,
    PAGE_ROWS,
    Runs,
    UpsertTable,
    build_key_range_filter,
    get_slot_ranges,
)
from fallow.storage.scratch import materialize_and_count, new_scratch_path
from tests.support import (
    get_data_file_mtimes,
    reopen_warehouse,
    rows,
    stopping_after,
    values,
)


def double_amounts(df):
    return df.withColumn("amount", 2 * col("amount"))


@pytest.mark.parametrize(
    "stop",
    [(DataFrameWriter, "parquet"), (SharedFolder, "mark"), (Warehouse, "relocate")],
    ids=["written", "marked", "published"],
)
def test_interrupted_step_is_applied_exactly_once(spark, output, stop):
    schema = "name string, amount bigint"
    table = MergeTable(output, "totals", schema)
    table.rewrite("first", spark.createDataFrame([("a", 1)], schema))
    with stopping_after(*stop):
        table.rewrite("second", double_amounts(table.read()))
    assert rows(table.read()) in ([("a", 1)], [("a", 2)])

    for warehouse in (output, reopen_warehouse(output)):
        table = MergeTable(warehouse, "totals", schema)
        table.rewrite("second", double_amounts(table.read()))
        assert rows(table.read()) == [("a", 2)]


def test_upsert_inserts_updates_and_deletes(spark, output):
    schema = "name string, amount bigint"
    table = UpsertTable(output, "totals", schema, key="name")
    table.upsert(spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], schema))
    stale_keys = spark.createDataFrame([("b",), ("c",)], "name string")
    for warehouse in (output, reopen_warehouse(output)):
        table = UpsertTable(warehouse, "totals", schema, key="name")
        table.upsert(
            spark.createDataFrame([("b", 2), ("d", 2)], schema), replacing=stale_keys
        )
        assert rows(table.current()) == [("a", 1), ("b", 2), ("d", 2)]


def test_small_runs_are_compacted_without_rewriting_large_run(spark, output):
    runs = Runs.sorted_by("id", output, "numbers", "id bigint")
    runs.add(spark.range(1_000))
    large_run_mtimes = get_data_file_mtimes(output, "_runs/numbers")
    for i in range(1_000, 1_008):
        runs.add(spark.range(i, i + 1))
    assert (
        large_run_mtimes.items()
        <= get_data_file_mtimes(output, "_runs/numbers").items()
    )
    assert len({path.rpartition("/")[0] for path in runs.read().inputFiles()}) <= 4
    assert values(runs.read(), "id") == list(range(1_008))
    assert values(runs.read(runs.steps_done - 1), "id") == list(range(1_007))


def test_key_lookup_reads_only_matching_parquet_pages(spark, output):
    keys = spark.range(200_000).selectExpr("md5(string(id)) AS key", "id")
    runs = Runs.sorted_by("key", output, "keys", "key string")
    runs.add(keys)
    result = runs.read().filter(build_key_range_filter(keys.filter("id < 5"), "key"))
    assert len(result.collect()) == 5
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 5 * PAGE_ROWS


def test_slot_ranges_cover_every_slot_and_isolate_outlier(spark):
    slots = [-9_000, *range(0, 400, 2), 399]
    ranges = get_slot_ranges(
        spark.createDataFrame([(slot,) for slot in slots], "slot int"), col("slot")
    )
    assert len(ranges) == MAX_RANGES and ranges[0] == (-9_000, -9_000)
    assert all(any(start <= slot <= end for start, end in ranges) for slot in slots)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized, odd_count = materialize_and_count(spark.range(5), col("id") % 2 == 1)
    assert (materialized.count(), odd_count) == (5, 2)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "rows")
