"""Log-structured tables with incremental writes, so the cost of a step does not scale with the table size."""

import json
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import count, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from fallow.storage.folder import SharedFolder
from fallow.storage.warehouse import Warehouse, quote_identifier

# Runs are compacted until each has more than this many times the rows of all newer runs combined.
COMPACTION_GROWTH_FACTOR = 2

# Maximum number of ranges in a filter. Beyond this, adjacent ranges are merged, which only reduces data skipping.
MAX_RANGES = 64

# Row limit per Parquet page, which sets the granularity of data skipping in a sorted run.
PAGE_ROWS = 1_000


class Runs:
    """A dataset stored as a few Parquet directories (runs) of geometrically decreasing size.

    Each step writes one new run and compacts the newest runs into it if they are of similar size. Each row is
    therefore rewritten a logarithmic number of times, and small files don't accumulate. A step commits by writing
    its manifest, and only reuses a directory that the previous manifest no longer references. Requires a single writer.

    Args:
        warehouse: The warehouse under whose location the runs are stored.
        name: The directory name for the runs.
        schema: The row schema as a DDL string.
        merge: A function that combines the rows of the compacted runs and the new rows into one run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        self._spark = warehouse.spark
        self._location = f"{warehouse.location}/_runs/{name}"
        self._merge = merge
        self._columns = StructType.fromDDL(schema)
        self._manifests = SharedFolder(self._spark, f"{self._location}/steps")
        self.steps_done = len(self._manifests.names("*.json"))

    @classmethod
    def sorted_by(
        cls, key: str, warehouse: Warehouse, name: str, schema: str
    ) -> "Runs":
        """Create runs sorted by `key`, so that range filters on the key can skip non-matching pages."""
        return cls(
            warehouse,
            name,
            schema,
            lambda old_df, new_df: old_df.unionByName(new_df).orderBy(key),
        )

    @property
    def note(self) -> str | None:
        """The metadata note committed with the latest step."""
        return self._manifest(self.steps_done)["note"]

    def read(self, steps: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot after `steps` steps, which may be at most one step behind."""
        return self._scan(
            self._manifest(self.steps_done if steps is None else steps)["runs"]
        )

    def as_query(self) -> str:
        """Return a SQL query that selects the current rows."""
        paths = (
            quote_identifier(self._folder(run["slot"]))
            for run in self._manifest(self.steps_done)["runs"]
        )
        empty_query = (
            f"SELECT inline(CAST(array() AS array<{self._columns.simpleString()}>))"
        )
        return (
            " UNION ALL ".join(f"SELECT * FROM parquet.{path}" for path in paths)
            or empty_query
        )

    def add(
        self, df: DataFrame, note: str | None = None, replace: bool = False
    ) -> None:
        """Commit `df` as one step, appending to the existing rows or overwriting them if `replace` is set."""
        current_runs = self._manifest(self.steps_done)["runs"]
        retained_runs, runs_to_compact = (
            ([], []) if replace else _split_runs_for_compaction(current_runs)
        )
        slot = next(
            slot for slot in count() if all(run["slot"] != slot for run in current_runs)
        )
        conformed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._columns)
        )
        observation = Observation()
        merged_df = self._merge(self._scan(runs_to_compact), conformed_df).observe(
            observation, F.count("*").alias("rows")
        )
        merged_df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            self._folder(slot), mode="overwrite"
        )
        manifest = {
            "runs": [*retained_runs, {"slot": slot, "rows": observation.get["rows"]}],
            "note": note,
        }
        self._manifests.write(
            f"{self.steps_done + 1}.json", json.dumps(manifest).encode()
        )
        self.steps_done += 1

    def _manifest(self, steps: int) -> dict:
        return (
            json.loads(self._manifests.read(f"{steps}.json"))
            if steps
            else {"runs": [], "note": None}
        )

    def _folder(self, slot: int) -> str:
        return f"{self._location}/run-{slot}"

    def _scan(self, runs: list[dict]) -> DataFrame:
        if not runs:
            return self._spark.createDataFrame([], self._columns).limit(0)
        return self._spark.read.schema(self._columns).parquet(
            *(self._folder(run["slot"]) for run in runs)
        )


class AggregateTable(Runs):
    """A table to which each step appends partial aggregates, exposed as a view that merges them on read.

    Args:
        warehouse: The warehouse in which the view is registered.
        name: The name of the view.
        schema: The schema of the partial aggregates as a DDL string.
        merge_sql: SQL that combines the partial aggregates in `{rows}`, preserving their schema and meaning.
        view_sql: SQL that derives the view's rows from the merged aggregates in `{folded}`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        merge_sql: str,
        view_sql: str = "{folded}",
    ) -> None:
        super().__init__(
            warehouse,
            name,
            schema,
            lambda old_df, new_df: warehouse.spark.sql(merge_sql, rows=old_df).union(
                new_df
            ),
        )
        self._warehouse = warehouse
        self._name = name
        self._view = view_sql.format(folded=merge_sql)
        self._publish()

    def current(self) -> DataFrame:
        """Read the current merged contents of the table."""
        return self._warehouse.spark.table(self._warehouse.qualified(self._name))

    def rows_from(self, partial_results: DataFrame) -> DataFrame:
        """Evaluate the view for only a subset of keys. The input must include all rows from `read` for those keys."""
        return self._warehouse.spark.sql(self._view, rows=partial_results)

    def add(
        self, df: DataFrame, note: str | None = None, replace: bool = False
    ) -> None:
        super().add(df, note, replace)
        self._publish()

    def _publish(self) -> None:
        self._warehouse.declare_view(
            self._name, self._view.format(rows=f"({self.as_query()})")
        )


class UpsertTable(AggregateTable):
    """A table that keeps each key's rows from the latest step that wrote that key. Steps are idempotent."""

    def __init__(self, warehouse: Warehouse, name: str, schema: str, key: str) -> None:
        self._key = key
        latest_rows_sql = f"""
            SELECT * FROM {{rows}} AS stored
            LEFT SEMI JOIN (SELECT {quote_identifier(key)} AS _key, max(_step) AS _last FROM {{rows}} GROUP BY {quote_identifier(key)})
            ON stored.{quote_identifier(key)} <=> _key AND _step = _last"""
        view_sql = "SELECT * EXCEPT (_step, _erased) FROM ({folded}) WHERE NOT _erased"
        super().__init__(
            warehouse,
            name,
            f"{schema}, _step bigint, _erased boolean",
            latest_rows_sql,
            view_sql,
        )

    def upsert(
        self, df: DataFrame, replacing: DataFrame | None = None, note: str | None = None
    ) -> None:
        """Upsert `df` by key, and also delete the previously stored rows for the keys in `replacing`."""
        changes = self._stamped(df, erased=False)
        if replacing is not None:
            tombstones = self._stamped(replacing.select(self._key), erased=True)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.add(changes, note)

    def replace(self, df: DataFrame, note: str | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self.add(self._stamped(df, erased=False), note, replace=True)

    def _stamped(self, df: DataFrame, erased: bool) -> DataFrame:
        return df.withColumns({"_step": lit(self.steps_done), "_erased": lit(erased)})


def get_slot_ranges(df: DataFrame, slot: Column) -> list[tuple[int, int]]:
    """Return up to `MAX_RANGES` inclusive ranges covering the time slots, such as hours or days, that have rows."""
    slots = sorted(value for (value,) in df.select(slot).distinct().collect())
    widest_gaps = sorted(
        (gap for gap in pairwise(slots) if gap[1] - gap[0] > 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            *slots[:1],
            *slots[-1:],
            *(bound for gap in widest_gaps[: MAX_RANGES - 1] for bound in gap),
        ]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range predicate covering all keys in `df`. It is most selective when the keys are few or clustered."""
    partitioned_keys = (
        df.select(key)
        .distinct()
        .repartitionByRange(MAX_RANGES, key)
        .withColumn("part", spark_partition_id())
    )
    ranges = partitioned_keys.groupBy("part").agg(F.min(key), F.max(key)).collect()
    return any_of(col(key).between(min_key, max_key) for _, min_key, max_key in ranges)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, in a form that supports Parquet predicate pushdown."""
    return reduce(or_, conditions, lit(False))


def _split_runs_for_compaction(runs: list[dict]) -> tuple[list[dict], list[dict]]:
    """Split the runs into those to retain and the newest ones, if any, that are close enough in size to compact."""
    for index in range(len(runs) - 1):
        if runs[index]["rows"] <= COMPACTION_GROWTH_FACTOR * sum(
            run["rows"] for run in runs[index + 1 :]
        ):
            return runs[:index], runs[index:]
    return runs, []
