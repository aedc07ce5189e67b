"""Ready-to-run jobs. Each takes a SparkSession, the location of the input tables and optional settings."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from fallow.plans import (
    access,
    audit_log,
    deactivation,
    directory,
    doubts,
    models,
    policies,
    review,
    roster,
    streams,
    usage,
)
from fallow.plans.run import Settings

__all__ = ["JOBS", "Settings"]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        review,
        roster,
        deactivation,
        directory,
        audit_log,
        doubts,
        policies,
        access,
        usage,
        streams,
        models,
    )
    for name, member in vars(module).items()
    if isfunction(member) and member.__module__ == module.__name__
}
