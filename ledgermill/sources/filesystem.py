"""File and folder operations on any file system supported by the session's Hadoop configuration.

Deletion is intentionally unsupported: jobs move replaced data to a backup location instead.
"""

import json
import posixpath
import re
from collections.abc import Iterator
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper for the Hadoop file system of ``base_path``. All paths must be on that file system."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(base_path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme and without a trailing slash."""
        return self._fs.makeQualified(self._path(path)).toString()

    def encoded(self, path: str) -> str:
        """Return the percent-encoded absolute path, as it appears in a file URI."""
        return self._fs.makeQualified(self._path(path)).toUri().getRawPath()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path) and self._fs.getFileStatus(self._path(path)).isDirectory()
        )

    def bytes_below(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``, including subfolders."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, path: str) -> None:
        if not self.exists(path) and not self._fs.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def make_private_folder(self, path: str) -> None:
        """Create a folder with owner-only access, if the file system supports permissions."""
        owner_only = getattr(self._jvm, "org.apache.hadoop.fs.permission.FsPermission")(
            "700"
        )
        self.make_folder(path)
        self._fs.setPermission(self._path(path), owner_only)

    def _entries(self, folder: str) -> list[tuple[str, bool]]:
        if not self.exists(folder):
            return []
        statuses = self._fs.listStatus(self._path(folder))
        return sorted(
            (status.getPath().getName(), status.isDirectory()) for status in statuses
        )

    def subfolders(self, folder: str) -> list[str]:
        """Return the sorted names of immediate subfolders, or an empty list if ``folder`` does not exist."""
        return [name for name, is_folder in self._entries(folder) if is_folder]

    def partition_columns(self, folder: str) -> list[str]:
        """Infer partition columns from Hive-style ``name=value`` subfolders, outermost first."""
        first_partition = next(
            (name for name in self.subfolders(folder) if "=" in name), None
        )
        return (
            []
            if first_partition is None
            else [
                first_partition.partition("=")[0],
                *self.partition_columns(f"{folder}/{first_partition}"),
            ]
        )

    def walk(self, folder: str) -> Iterator[str]:
        """Recursively yield file paths relative to ``folder``, listing each subfolder lazily."""
        for name, is_folder in self._entries(folder):
            if is_folder:
                yield from (
                    f"{name}/{subpath}" for subpath in self.walk(f"{folder}/{name}")
                )
            else:
                yield name

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, creating the target's parents. Raise ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def swap(self, source: str, target: str, keep_at: str) -> None:
        """Rename ``source`` to ``target``, first moving any existing target to the backup path ``keep_at``."""
        if self.exists(target):
            self.move(target, keep_at)
        self.move(source, target)

    def write_json(self, path: str, value: Any) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(json.dumps(value).encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_json(self, path: str) -> Any:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
