"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage, protects it against executor loss and gives Spark
accurate size statistics, so it is broadcast only when it is actually small and shuffled otherwise.
"""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, when

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's shared scratch directory."""
    return f"{_shared_root(spark)}/fallow-{spark.sparkContext.applicationId}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and read them back, so they are computed only once."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass. If `condition` is given, count only matching rows."""
    observation = Observation()
    count_expr = count("*") if condition is None else count(when(condition, 1))
    materialized_df = materialize(rows.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="fallow-")
