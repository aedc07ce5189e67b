"""The output schema: Parquet tables in one shared directory, registered in the session's catalog."""

from datetime import date
from functools import cached_property
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from fallow.storage.folder import SharedFolder
from fallow.storage.scratch import new_scratch_path

PartitionValue = date | int

_NOTE = "_note"


class Warehouse:
    """The output schema for jobs, created on the first write if it does not exist.

    Tables are external, so dropping a table or partition never deletes files. If a table is missing
    from the session's catalog, declaring it again restores access to its data.

    Args:
        spark: The Spark session.
        schema: The schema name, optionally qualified with a catalog.
        location: The root directory for the tables. Defaults to the schema's location.
    """

    def __init__(
        self, spark: SparkSession, schema: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.schema = ".".join(quote_identifier(part) for part in schema.split("."))
        self._requested_location = location

    @classmethod
    def trial(cls, spark: SparkSession) -> "Warehouse":
        """Create a temporary warehouse in scratch storage, for runs whose output does not need to persist."""
        return cls(
            spark, f"fallow_trial_{uuid4().hex[:12]}", new_scratch_path(spark, "tables")
        )

    @cached_property
    def location(self) -> str:
        """The root directory for the tables. The first access creates the schema if needed."""
        requested_location = self._requested_location
        location_clause = (
            f"LOCATION {_quote_literal(requested_location)}"
            if requested_location
            else ""
        )
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema} {location_clause}")
        return (
            requested_location
            or self.spark.catalog.getDatabase(self.schema).locationUri
        ).rstrip("/")

    def qualified(self, table: str) -> str:
        """Return the qualified table name, quoted for SQL."""
        return f"{self.schema}.{quote_identifier(table)}"

    def holds(self, table: str) -> bool:
        """Return whether the table exists in storage, even if it is not registered in this session's catalog."""
        return SharedFolder(self.spark, self.location).holds(table)

    def pin(self, table: str, settings: str) -> None:
        """Record the settings of an incrementally built table, and raise `ValueError` if they later change."""
        markers = SharedFolder(self.spark, f"{self.location}/_terms/{table}")
        digest = sha256(settings.encode()).hexdigest()
        if markers.holds(digest):
            return
        if markers.names("*"):
            raise ValueError(
                f"{self.qualified(table)} was not built with {settings}; start again in a new schema"
            )
        markers.mark(digest)

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table, so that writes from a streaming query's own session are visible."""
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def overwrite(
        self, table: str, df: DataFrame, note: str | None = None
    ) -> DataFrame:
        """Overwrite a derived table and return its new contents.

        The optional provenance `note` is stored with the data files, so the next overwrite removes it.
        """
        path = f"{self.location}/{table}"
        df.write.saveAsTable(
            self.qualified(table), format="parquet", mode="overwrite", path=path
        )
        if note is not None:
            SharedFolder(self.spark, path).write(_NOTE, note.encode())
        return self.read(table)

    def overwrite_counting(
        self, table: str, df: DataFrame, note: str | None = None
    ) -> tuple[DataFrame, int]:
        """Like `overwrite`, but also count the rows in the same pass."""
        observation = Observation()
        written_df = self.overwrite(
            table, df.observe(observation, count("*").alias("rows")), note
        )
        return written_df, observation.get["rows"]

    def note(self, table: str) -> str | None:
        """Return a derived table's note, or None if it has no note or the write did not complete."""
        folder = SharedFolder(self.spark, f"{self.location}/{table}")
        return folder.read(_NOTE).decode() if folder.holds(_NOTE) else None

    def declare(
        self,
        table: str,
        table_schema: StructType | str,
        partition_by: str | None = None,
        folder: str | None = None,
    ) -> DataFrame:
        """Register the table if it is not in the catalog, and return its contents. A new table is empty.

        Files are stored in `folder`, which is relative to the schema's location and defaults to the table name.
        Expired date partitions are excluded, even if their files still exist.
        """
        qualified_name = self.qualified(table)
        folder = folder or table
        path = f"{self.location}/{folder}"
        if not self.spark.catalog.tableExists(qualified_name):
            folder_existed = self.holds(folder)
            SharedFolder(self.spark, path).create()
            schema_ddl = (
                table_schema
                if isinstance(table_schema, str)
                else table_schema.toNullable().toDDL()
            )
            partition_clause = (
                f"PARTITIONED BY ({quote_identifier(partition_by)})"
                if partition_by
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({schema_ddl}) USING parquet "
                f"OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION {_quote_literal(path)}"
            )
            if partition_by and folder_existed:
                self.spark.catalog.recoverPartitions(qualified_name)
        if partition_by:
            self._drop_expired(table)
        return self.read(table)

    def declare_view(self, view: str, query: str) -> None:
        """Create or replace a view in this schema."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def relocate(self, table: str, folder: str) -> None:
        """Point a registered table at another directory under the schema's location, in a single catalog update."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET LOCATION {_quote_literal(f'{self.location}/{folder}')}"
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a registered table without modifying its existing files."""
        self._in_column_order(table, df).write.insertInto(self.qualified(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a registered table's partitions that appear in `df`, or the whole table if it is unpartitioned."""
        self._in_column_order(table, df).write.insertInto(
            self.qualified(table), overwrite=True
        )

    def replace_partition(
        self, table: str, df: DataFrame, column: str, value: PartitionValue
    ) -> None:
        """Overwrite one partition of a registered table with `df`, even if `df` is empty."""
        qualified_name = self.qualified(table)
        data_columns = [
            name for name in self.spark.table(qualified_name).columns if name != column
        ]
        statement = f"INSERT OVERWRITE {qualified_name} {_partition_spec(column, value)} SELECT * FROM {{rows}}"
        df.sparkSession.sql(statement, rows=df.select(*data_columns))

    def has_partitions(self, table: str) -> bool:
        """Return whether a registered, partitioned table has any partitions. Checks the catalog, not the files."""
        return not self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").isEmpty()

    def expire_before(self, table: str, cutoff_date: date) -> None:
        """Permanently expire the date partitions before `cutoff_date`, leaving the others unchanged."""
        self._cut_offs(table).mark(str(cutoff_date))
        self._drop_expired(table)

    def first_kept_day(self, table: str) -> date | None:
        """Return the table's retention cutoff date, or None if no cutoff has been set."""
        return max(
            map(date.fromisoformat, self._cut_offs(table).names("*")), default=None
        )

    def _cut_offs(self, table: str) -> SharedFolder:
        return SharedFolder(self.spark, f"{self.location}/_expired_before/{table}")

    def _drop_expired(self, table: str) -> None:
        if cutoff_date := self.first_kept_day(table):
            qualified_name = self.qualified(table)
            partitions = (
                partition.split("=")
                for (partition,) in self.spark.sql(
                    f"SHOW PARTITIONS {qualified_name}"
                ).collect()
            )
            if expired_specs := ", ".join(
                _partition_spec(column, day)
                for column, day in partitions
                if day < str(cutoff_date)
            ):
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} DROP IF EXISTS {expired_specs}"
                )

    def _in_column_order(self, table: str, df: DataFrame) -> DataFrame:
        return df.select(*self.spark.table(self.qualified(table)).columns)


def repartition_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files, while splitting large partitions across tasks."""
    return df.hint("rebalance", partition_by)


def quote_identifier(identifier: str) -> str:
    """Escape and backtick-quote a SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(column: str, value: PartitionValue | str) -> str:
    return f"PARTITION ({quote_identifier(column)} = {_quote_literal(str(value))})"
