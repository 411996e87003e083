"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a mounted disk, resolved with Spark's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. The path must not already exist."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: SharedPath) -> None:
        """Move this file to ``target``, which must not exist."""
        if not self._system.exists(target._path.getParent()):
            self._system.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def create_for_application(self) -> None:
        """Create this directory and register it for deletion when the application exits."""
        self._create_new()
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> SharedPath:
        """Create this directory for the duration of a ``with`` block."""
        self._create_new()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._path, True)

    def _create_new(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        self._system.mkdirs(self._path)
