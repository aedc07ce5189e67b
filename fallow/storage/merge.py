"""Atomic, idempotent updates and deletes on plain Parquet tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fallow.storage.folder import SharedFolder
from fallow.storage.warehouse import Warehouse

_DONE_SUFFIX = ".done"


class MergeTable:
    """A table with a few rows per account, updated in named steps that each commit exactly once.

    The data alternates between two directories. A step writes to the inactive directory, creates a
    commit marker and then switches the table location, so readers never see a partial write.
    Only one job may write to a table at a time.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType | str
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._markers = SharedFolder(
            warehouse.spark, f"{warehouse.location}/_steps/{name}"
        )
        self.steps_done = len(self.steps())
        self._columns = warehouse.declare(
            name, schema, folder=self._folder_after(self.steps_done)
        ).schema
        if self.steps_done:
            warehouse.relocate(name, self._folder_after(self.steps_done))

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._warehouse.read(self._name)

    def steps(self) -> list[str]:
        """List the names of the committed steps."""
        return [
            name.removesuffix(_DONE_SUFFIX)
            for name in self._markers.names(f"*{_DONE_SUFFIX}")
        ]

    def is_done(self, step: object) -> bool:
        """Return whether the step has been committed."""
        return self._markers.holds(f"{step}{_DONE_SUFFIX}")

    def rewrite(self, step: object, df: DataFrame) -> None:
        """Overwrite the table with `df` unless the step is already committed. `df` may be derived from `read`."""
        if self.is_done(step):
            return
        staging_folder = self._folder_after(self.steps_done + 1)
        conformed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._columns)
        )
        conformed_df.write.parquet(
            f"{self._warehouse.location}/{staging_folder}", mode="overwrite"
        )
        self._markers.mark(f"{step}{_DONE_SUFFIX}")
        self.steps_done += 1
        self._warehouse.relocate(self._name, staging_folder)

    def _folder_after(self, step_count: int) -> str:
        return f"{self._name}/{'odd' if step_count % 2 else 'even'}"
