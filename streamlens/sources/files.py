"""File operations on any file system accessible to the Spark session."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        jvm = spark.sparkContext._jvm
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def has_match(self, pattern: str) -> bool:
        return bool(self._system.globStatus(self._path(pattern)))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Callers must only pass directories they created in the same run."""
        self._system.delete(self._path(path), True)

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
