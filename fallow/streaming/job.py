"""Run a streaming job continuously or until all available data is processed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fallow.storage.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch writer, and the resulting table.

    Checkpoints are stored alongside the output tables. After a restart, Spark replays the uncommitted
    batch with the same id, so every `store_batch` must be idempotent.
    `prepare` transforms each incoming batch before it is staged.
    """

    name: str
    output: Warehouse
    changes: DataFrame
    output_mode: str
    store_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "10 minutes", or with `availableNow` if none is given."""
        writer = (
            self.changes.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.output.location}/_streams/{self.name}"
            )
            .foreachBatch(self._store)
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging the batch evaluates its stateful operators exactly once. Reading it back through the main
        # session provides size statistics and adaptive query execution, which Spark disables in stateful streams.
        staging_path = f"{self.output.location}/_batches/{self.name}"
        batch_df = self.prepare(batch_df) if self.prepare else batch_df
        batch_df.write.parquet(staging_path, mode="overwrite")
        self.store_batch(
            self.output.spark.read.schema(batch_df.schema).parquet(staging_path),
            batch_id,
        )
