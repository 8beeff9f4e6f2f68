"""File and directory operations on any file system that Spark can access."""

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop connector URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(location: str) -> str:
    """Convert a Spark URI to its PyArrow equivalent."""
    scheme, colon, rest = location.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}{colon}{rest}"


def get_arrow_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI, for use inside a Python task."""
    return fs.FileSystem.from_uri(to_arrow_uri(location))


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def list_names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._hadoop.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._hadoop.listStatus(path)
        )

    def make_folder(self, folder: str) -> None:
        """Create a directory and any missing parents."""
        self._hadoop.mkdirs(self._path(folder))

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it exists."""
        self._hadoop.create(self._path(path), False).close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory."""
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def discard(self, folder: str) -> None:
        """Recursively delete a directory. Use only if the caller created it during this run."""
        self._hadoop.delete(self._path(folder), True)
