"""File operations for storing results on any Hadoop-compatible file system.

New output is staged in ``_incoming``, and the data it replaces is backed up to ``_replaced``.
Readers ignore both directories. Output is never deleted, so a bad run can be rolled back; the
directory's owner is responsible for retention.
"""

from __future__ import annotations

import copy
import os
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

STAGING_DIR = "_incoming"
BACKUP_DIR = "_replaced"


class HadoopPath:
    """A path on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = os.fspath(path).rstrip("/") or "/"
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}".rstrip("/")
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._at()).toString()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._at())

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists under this directory."""
        return self._files.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self._files.exists(self._at()):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._at())
        )

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._at())

    def new_temporary(self, prefix: str) -> HadoopPath:
        """Create a temporary subdirectory. Only the subdirectory is deleted on application exit."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make()
        self._files.deleteOnExit(temp_dir._at())
        return temp_dir

    def drop_temporary(self) -> None:
        """Immediately delete a directory created by :meth:`new_temporary`. No-op on other paths."""
        if self._files.cancelDeleteOnExit(self._at()):
            self._files.delete(self._at(), True)

    def staging(self) -> HadoopPath:
        """Return a unique staging path for output that will be moved into this directory."""
        return (self / STAGING_DIR).new_temporary("run") / "rows"

    def publish(self, name: str, content: str | bytes = "") -> None:
        """Atomically create a small file. The file must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._at(temp_name), False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        self.move(temp_name, self, name)

    def text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move(
        self, name: str, target_dir: HadoopPath, new_name: str | None = None
    ) -> None:
        """Move an entry into ``target_dir``, failing if the destination already exists."""
        (self / name).rename(target_dir / (new_name or name))

    def rename(self, target: HadoopPath) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        target_path = target._at()
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._at(), target_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def set_aside(self, names: Iterable[str]) -> None:
        """Move entries to a backup directory under ``_replaced``, which readers ignore."""
        names = list(names)
        if names:
            backup_dir = self / f"{BACKUP_DIR}/{uuid.uuid4().hex}"
            backup_dir.make()
            for name in names:
                self.move(name, backup_dir)

    def _at(self, name: str | None = None):
        return self._to_hadoop(self.path if name is None else f"{self.path}/{name}")
