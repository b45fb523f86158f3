"""Directory listing and metadata file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory ``name`` exists in this directory."""
        return self._system.exists(self._hadoop_path(self / name))

    def names(self, pattern: str) -> Iterator[str]:
        """Return a lazy iterator over the entry names that match a glob pattern, in reverse order."""
        statuses = self._system.globStatus(self._hadoop_path(self / pattern))
        return (
            statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it with ``create``."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically via a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory. Raise ``FileExistsError`` if the target exists."""
        target = self._hadoop_path(self / new_name)
        self._system.mkdirs(target.getParent())
        if self.has(new_name) or not self._system.rename(
            self._hadoop_path(self / name), target
        ):
            raise FileExistsError(self / new_name)
