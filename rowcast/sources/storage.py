"""File operations that Spark's readers and writers lack, for any file system Spark supports."""

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system for ``folder``. Paths are relative to ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_type(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str = "") -> str:
        """Return the fully qualified URI, using Spark's default scheme if ``folder`` has none."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def n_bytes(self, path: str = "") -> int:
        return self._files.getContentSummary(self._path(path)).getLength()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def folders_with(self, file_name: str) -> list[str]:
        """Return the names of the subdirectories that contain ``file_name``."""
        statuses = self._files.globStatus(self._path(f"*/{file_name}")) or []
        return [status.getPath().getParent().getName() for status in statuses]

    def touch(self, path: str) -> None:
        self._files.create(self._path(path)).close()

    def write(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self, path: str) -> None:
        self._files.delete(self._path(path), True)

    def _path(self, path: str):
        return self._path_type(f"{self._folder}/{path}")
