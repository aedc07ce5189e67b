"""Marker files and other small files on the cluster's shared file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class SharedFolder:
    """A directory accessed through the Hadoop FileSystem API, which supports both HDFS and object stores."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the location is a single file."""
        return self._files.isFile(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._path_of(self._path, name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._path_of(self._path, pattern))
        return [status.getPath().getName() for status in statuses or ()]

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def mark(self, name: str) -> None:
        """Create an empty marker file, for example to record that an operation has completed."""
        self._files.create(self._path_of(self._path, name)).close()

    def write(self, name: str, content: bytes) -> None:
        """Atomically write a small file. The name must not already exist."""
        temp_path = self._path_of(self._path, f"_{name}.draft")
        target_path = self._path_of(self._path, name)
        with closing(self._files.create(temp_path)) as stream:
            stream.write(content)
        if not self._files.rename(temp_path, target_path):
            raise OSError(f"{target_path} could not be written")

    def read(self, name: str) -> bytes:
        """Read the contents of a small file."""
        with closing(self._files.open(self._path_of(self._path, name))) as stream:
            return bytes(stream.readAllBytes())
