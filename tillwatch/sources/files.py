"""Hadoop FileSystem helpers for the file operations that the DataFrame API does not cover."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Maps each path created by this process to whether the process also owns everything under it.
LOCALLY_CREATED_PATHS: dict[str, bool] = {}


class Folder:
    """A directory on the cluster's file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def _at(self, rel_path: str):
        return self._new_path(f"{self.path}/{rel_path}")

    def _statuses(self, rel_path: str) -> dict:
        dir_path = self._at(rel_path)
        statuses = (
            self._system.listStatus(dir_path)
            if self._system.isDirectory(dir_path)
            else ()
        )
        return {status.getPath().getName(): status for status in statuses}

    def contains(self, other: Folder) -> bool:
        """Return whether ``other`` is this directory or one of its descendants."""
        return f"{other.path}/".startswith(f"{self.path}/")

    def exists(self, rel_path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._at(rel_path))

    def names(self, rel_path: str = "", hidden: bool = False) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist.

        Names starting with ``.`` or ``_`` are skipped unless ``hidden`` is set.
        """
        return sorted(
            name for name in self._statuses(rel_path) if hidden or name[0] not in "._"
        )

    def change_times(self, rel_path: str) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, by the file system's clock."""
        statuses = self._statuses(rel_path).items()
        return {name: status.getModificationTime() / 1000 for name, status in statuses}

    def size(self, rel_path: str) -> int:
        """Return the total size in bytes of all files under a directory, or 0 if it is missing."""
        if not self.exists(rel_path):
            return 0
        return self._system.getContentSummary(self._at(rel_path)).getLength()

    def read_bytes(self, rel_path: str) -> bytes:
        """Read a small file."""
        stream = self._system.open(self._at(rel_path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(
        self, rel_path: str, content: bytes, overwrite: bool = False
    ) -> None:
        """Write a small file."""
        stream = self._system.create(self._at(rel_path), overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target_path = self._at(target)
        if not self._system.exists(target_path.getParent()):
            self._system.mkdirs(target_path.getParent())
        if self.exists(target) or not self._system.rename(
            self._at(source), target_path
        ):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def merge(self, source: str, target: str, owned: bool) -> None:
        """Move a file or directory, merging recursively into directories that already exist.

        If ``owned`` is set, the moved paths are registered as created by this process.
        """
        if not self.exists(target):
            self.move(source, target)
            if owned:
                self._claim(target)
        else:
            for name in self.names(source, hidden=True):
                self.merge(f"{source}/{name}", f"{target}/{name}", owned)

    def _claim(self, rel_path: str) -> None:
        """Register ownership path by path, since other processes may add files to a directory."""
        LOCALLY_CREATED_PATHS[f"{self.path}/{rel_path}"] = False
        for name in self.names(rel_path, hidden=True):
            self._claim(f"{rel_path}/{name}")

    def fresh_name(self, prefix: str) -> str:
        """Return a unique relative path for the caller to create, and register it as owned."""
        rel_path = f"{prefix}{uuid.uuid4().hex}"
        LOCALLY_CREATED_PATHS[f"{self.path}/{rel_path}"] = True
        return rel_path

    def is_own(self, rel_path: str) -> bool:
        """Return whether this process created the path."""
        return f"{self.path}/{rel_path}" in LOCALLY_CREATED_PATHS

    def remove_own(self, rel_path: str) -> bool:
        """Delete what this process created under a path; return whether it was removed entirely.

        This is the only place the library deletes files, so no argument, setting or input data
        can cause pre-existing files to be deleted.
        """
        path = f"{self.path}/{rel_path}"
        children = (
            () if LOCALLY_CREATED_PATHS.get(path) else self.names(rel_path, hidden=True)
        )
        children_removed = all(
            [self.remove_own(f"{rel_path}/{name}") for name in children]
        )
        if not (children_removed and self.is_own(rel_path)):
            return False
        self._system.delete(self._at(rel_path), LOCALLY_CREATED_PATHS.pop(path))
        return True
