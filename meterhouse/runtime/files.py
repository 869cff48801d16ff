"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

# Folders named and created by this process. Deletion is restricted to these.
_MANAGED_FOLDERS: set[str] = set()
_SPARK_OUTPUT_FILE_PATTERN = re.compile(
    r"part-[0-9]+-[0-9a-f-]{36}.*\.parquet|_SUCCESS"
)


class FolderSize(NamedTuple):
    """File count and total size in bytes under a path."""

    files: int
    bytes: int


class HadoopFileSystem:
    """Wrapper for any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted, non-hidden entry names, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(path))

    def size(self, path: str) -> FolderSize:
        """Return the count and total size of the files at or under the path."""
        summary = self._system.getContentSummary(self._path(path))
        return FolderSize(summary.getFileCount(), summary.getLength())

    def modified(self, path: str) -> datetime:
        """Return the last modification time of a file or folder, in UTC."""
        millis = self._system.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def claim_folder(self, parent: str) -> str:
        """Register and return a unique folder name in ``parent`` that ``remove_own`` may delete."""
        name = uuid.uuid4().hex
        _MANAGED_FOLDERS.add(f"{parent}/{name}")
        return name

    def remove_own(self, folder: str) -> bool:
        """Delete a managed folder or one of its subfolders, and return whether it was deleted.

        Only folders that this process registered with ``claim_folder`` are managed. Other folders
        and files not written by Spark are left untouched.
        """
        parts = folder.split("/")
        if not any(
            "/".join(parts[:end]) in _MANAGED_FOLDERS
            for end in range(1, len(parts) + 1)
        ):
            return False
        for entry in self._system.listStatus(self._path(folder)):
            name = entry.getPath().getName()
            if entry.isDirectory() and "=" in name:
                self.remove_own(f"{folder}/{name}")
            elif entry.isFile() and _SPARK_OUTPUT_FILE_PATTERN.fullmatch(name):
                self._system.delete(entry.getPath(), False)
        is_empty = not self._system.listStatus(self._path(folder))
        return is_empty and self._system.delete(self._path(folder), False)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file, failing if the path already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        parent = target.rpartition("/")[0]
        if not self.exists(parent):
            self._system.mkdirs(self._path(parent))
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
