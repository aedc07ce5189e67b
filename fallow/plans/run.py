"""Job settings and the context that provides commonly used tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fallow.operators.candidates import account_standing, find_candidates
from fallow.operators.organisation import with_review_flags
from fallow.operators.roster import roster_from_export
from fallow.policy import Policy
from fallow.sources.directory import DirectoryClient
from fallow.sources.tables import Source, read_table
from fallow.storage.warehouse import Warehouse
from fallow.streaming.job import StreamJob
from fallow.streaming.sources import read_stream
from fallow.workflows.review import read_reviewed_candidates, write_candidates


@dataclass(frozen=True)
class Settings:
    """Runtime configuration for a job.

    Attributes:
        policy: The inactivity policy and its as-of date.
        output: The output schema. Defaults to a new schema in scratch space.
        every: Trigger interval for long-running streaming jobs, such as "10 minutes".
            By default, they stop after processing all available data.
        directory: Client factory for jobs that call the directory service.
    """

    policy: Policy
    output: Warehouse | None = None
    every: str | None = None
    directory: Callable[[], DirectoryClient] | None = None


# Default settings are pinned to the mid-2024 review so that results are reproducible.
MID_2024 = Settings(Policy(as_of=date(2024, 6, 30)))


class JobContext:
    """Provides access to a job's inputs and output schema."""

    def __init__(self, spark: SparkSession, source: Source, settings: Settings) -> None:
        self._spark = spark
        self._source = source
        self._settings = settings
        self.policy = settings.policy

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self._spark, self._source, name)

    def stream(
        self, name: str, columns: str | None = None, arrived_after: date | None = None
    ) -> DataFrame:
        """Read an input table as a stream, optionally limited to rows that arrived after a given date."""
        return read_stream(self._source, name, self.output, columns, arrived_after)

    def follow(self, job: StreamJob) -> DataFrame:
        """Start a streaming job, await termination and return its output table."""
        job.start(self._settings.every).awaitTermination()
        return job.result()

    @property
    def directory(self) -> Callable[[], DirectoryClient]:
        """The directory client factory."""
        if self._settings.directory is None:
            raise LookupError(
                "this job calls the directory service, but none is configured"
            )
        return self._settings.directory

    @cached_property
    def output(self) -> Warehouse:
        """The output schema."""
        return self._settings.output or Warehouse.trial(self._spark)

    @cached_property
    def audit(self) -> DataFrame:
        """The audit log."""
        return self.table("audit_log")

    @cached_property
    def export(self) -> DataFrame:
        """The directory export."""
        return self.table("user_export")

    @cached_property
    def safelist(self) -> DataFrame:
        """The raw safelist."""
        return self.table("safelist")

    @cached_property
    def roster(self) -> DataFrame:
        """The active accounts in the directory export."""
        return roster_from_export(self.export)

    @cached_property
    def standing(self) -> DataFrame:
        """The roster with each account's last activity."""
        return account_standing(self.audit, self.roster, self.policy)

    @cached_property
    def verdicts(self) -> DataFrame:
        """The roster with flags marking candidates and deactivation targets."""
        return with_review_flags(self.roster, self.candidates, self.safelist)

    @cached_property
    def candidates(self) -> DataFrame:
        """The as-of date's candidates for a single read: the reviewed table if present, otherwise a lazy DataFrame."""
        if self._reviewed is not None:
            return self._reviewed
        return find_candidates(self.audit, self.roster, self.policy)

    @cached_property
    def candidate_table(self) -> DataFrame:
        """The as-of date's materialized candidates: the reviewed table if present, otherwise a newly written one."""
        if self._reviewed is not None:
            return self._reviewed
        return write_candidates(self.candidates, self.policy, self.output)

    @cached_property
    def _reviewed(self) -> DataFrame | None:
        """The as-of date's reviewed candidates, if any. Later jobs reuse them without overwriting or recomputing.

        Fails the job if the stored candidates for this date were produced under a different policy.
        """
        if self._settings.output is None:
            return None
        try:
            return read_reviewed_candidates(self.output, self.policy)
        except LookupError:
            return None
