"""Path utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema. `limit(0)` lets the optimizer prune it from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Folder:
    """A folder identified by its Hadoop URI. It does not have to exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def new_child(self, prefix: str) -> "Folder":
        """Return a uniquely named subfolder without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size of the folder's contents in bytes."""
        return self._file_system.getContentSummary(self._location).getLength()

    def store(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write a DataFrame to this folder as Parquet and read it back. Fails if the folder exists."""
        df.write.parquet(self.path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in the folder."""
        temp_file = self.new_child("_draft")
        stream = self._file_system.create(temp_file._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def child_until_exit(self, prefix: str) -> "Folder":
        """Create an empty subfolder that is deleted recursively when the application exits."""
        child = self.new_child(prefix)
        self._file_system.mkdirs(child._location)
        self._file_system.deleteOnExit(child._location)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Create an empty subfolder and delete it recursively when the context exits."""
        child = self.new_child(prefix)
        self._file_system.mkdirs(child._location)
        try:
            yield child
        finally:
            self._file_system.delete(child._location, True)

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
