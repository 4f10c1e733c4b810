"""Basic file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved through the session's Hadoop configuration, the same way Spark resolves it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path including its scheme, without percent-encoding."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def last_match(self) -> str | None:
        """Expand the path as a glob and return the name of the alphabetically last match, or None."""
        matches = self._files.globStatus(self._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        tmp_path = HadoopPath(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )._path
        stream = self._files.create(tmp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(tmp_path, self._path):
            raise FileExistsError(self.qualified())
