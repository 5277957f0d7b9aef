"""Folder operations on the cluster's file system, using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder that may not exist yet. ``folder / name`` returns a child path."""

    path: str
    _files: Any = field(repr=False)
    _to_path: Any = field(repr=False)

    @staticmethod
    def at(spark: SparkSession, path: str) -> Folder:
        """Resolve a path or URI to a fully qualified folder."""
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(str(path))
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return Folder(fs.makeQualified(hadoop_path).toString(), fs, path_class)

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.path}/{name}", self._files, self._to_path)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._to_path(self.path))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._to_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._to_path(self.path))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._to_path(self.path)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._to_path(f"{self.path}/{name}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_new_file(self, name: str, content: bytes) -> None:
        """Write a small file atomically, failing if it already exists."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._to_path(temp_file.path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Folder) -> None:
        """Rename the folder. The target's parent must exist, and the target itself must not."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._to_path(self.path), self._to_path(target.path)):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def new_subfolder(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subfolder without creating it."""
        return ManagedFolder(
            f"{self.path}/{prefix}{uuid.uuid4().hex[:16]}", self._files, self._to_path
        )


class ManagedFolder(Folder):
    """A uniquely named folder owned by this run. The library can delete only these folders."""

    def __truediv__(self, name: str) -> ManagedFolder:
        return ManagedFolder(f"{self.path}/{name}", self._files, self._to_path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._to_path(self.path), True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. It must already exist."""
        self._files.deleteOnExit(self._to_path(self.path))


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the ``path`` and ``length`` of Parquet files under ``paths`` without reading them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .load([*paths])
    )
    return files_df.select("path", "length")
