"""Distribute the library to executors that don't have it installed."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

from fallow.storage.folder import SharedFolder
from fallow.storage.scratch import new_scratch_path

_ARCHIVE_NAME = "fallow-library.zip"

_shipped_contexts = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library source to shared storage and add it to the Python workers' path, once per SparkContext."""
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        buffer = BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        location = new_scratch_path(spark, "library")
        SharedFolder(spark, location).write(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{location}/{_ARCHIVE_NAME}")
        _shipped_contexts.add(spark.sparkContext)
