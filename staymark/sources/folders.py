"""Small-file I/O through the Hadoop FileSystem API that Spark uses to read tables."""

from copy import copy
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsc.hadoopConfiguration()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def name(self) -> str:
        """The last component of the folder's path."""
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Self:
        """The parent folder."""
        return self._at(self.uri.rpartition("/")[0])

    def below(self, name: str) -> Self:
        """Return the subfolder ``name``."""
        return self._at(self.child(name))

    def is_empty(self) -> bool:
        """Return whether the folder is missing or has no entries."""
        path = self._hadoop_path(self.path)
        file_system = self._file_system
        return not (file_system.exists(path) and len(file_system.listStatus(path)))

    def create(self) -> Self:
        """Create the folder if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path(self.path))
        return self

    def child(self, name: str) -> str:
        """Return the full path of the entry ``name``."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry ``name`` exists."""
        return self._file_system.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_bytes(self, name: str, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the start of a file of any size."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._entry(f"{name}.{uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.child(name)} was written by another job")

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Do nothing if it has already been moved."""
        if not self.has(target):
            self._file_system.mkdirs(self._entry(target).getParent())
            if not self._file_system.rename(self._entry(source), self._entry(target)):
                raise OSError(
                    f"could not move {self.child(source)} to {self.child(target)}"
                )
        elif self.has(source):
            raise FileExistsError(f"{self.child(target)} was written by another job")

    def remove(self, name: str) -> None:
        """Recursively delete an entry that the caller created earlier in this run."""
        self._file_system.delete(self._entry(name), True)

    def _at(self, path: str) -> Self:
        folder = copy(self)
        folder.path = path
        return folder

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))
