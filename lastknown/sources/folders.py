"""Folders and small JSON metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import SparkSession

from lastknown.session import get_shared_folder

MAX_LABEL_LENGTH = 100

# Folders that this process has created and not yet deleted, keyed by path.
_own_folders: dict[str, ManagedFolder] = {}


class Folder:
    """A path on a Hadoop file system. Supports reading and adding files, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def fresh(self, label: str) -> ManagedFolder:
        """Return a uniquely named child path owned by this process."""
        return ManagedFolder(
            self.spark, f"{self.path}/{label[:MAX_LABEL_LENGTH]}-{uuid.uuid4().hex}"
        )

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._hadoop()
        return fs.isFile(path)

    def is_local(self) -> bool:
        fs, _ = self._hadoop()
        return fs.getUri().getScheme() == "file"

    def create(self) -> None:
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding the hidden entries that Spark also ignores."""
        fs, path = self._hadoop()
        entry_names = (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def first_missing(self, name_fn: Callable[[int], str], start: int) -> int:
        """Find the first missing entry number from ``start`` by exponential search. Numbering must be contiguous."""
        step = 1
        while (self / name_fn(start + step - 1)).exists():
            start, step = start + step, step * 2
        return start + bisect_left(
            range(start, start + step - 1),
            True,
            key=lambda n: not (self / name_fn(n)).exists(),
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def file_count(self) -> int:
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getFileCount() if fs.exists(path) else 0

    def read_json(self, name: str) -> Any:
        fs, path = (self / name)._hadoop()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, document: Any) -> None:
        """Write a JSON document atomically. Raises ``FileExistsError`` if the file already exists."""
        staging_file = self.fresh("_draft")
        fs, path = staging_file._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        staging_file.publish_as(self / name)
        _own_folders.pop((self / name).path, None)

    def publish_as(self, target: Folder) -> None:
        """Atomically rename this path to ``target``, making the staged files visible to readers."""
        fs, path = self._hadoop()
        target_path = target._hadoop()[1]
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(
                f"could not publish {target.path}: is another writer at work?"
            )

    def _hadoop(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Folder):
    """A folder that this process created with ``fresh``. These are the only folders that the library ever deletes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        _own_folders[self.path] = self

    def parts(self) -> list[ManagedFolder]:
        """Return the subfolders that this process has written, as managed folders."""
        return [
            ManagedFolder(self.spark, f"{self.path}/{name}") for name in self.names()
        ]

    def publish_as(self, target: Folder) -> None:
        super().publish_as(target)
        _own_folders.pop(self.path, None)
        _own_folders[target.path] = ManagedFolder(self.spark, target.path)

    def remove(self) -> None:
        fs, path = self._hadoop()
        fs.delete(path, True)
        _own_folders.pop(self.path, None)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()


def release(unused_folders: Iterable[Folder]) -> list[str]:
    """Delete the given folders if this process created them, and return the other paths for their owner to delete."""
    removed_paths, leftover_paths = set(), []
    for folder in unused_folders:
        if managed_folder := _own_folders.get(folder.path):
            managed_folder.remove()
            removed_paths.add(PurePosixPath(managed_folder.path))
        else:
            leftover_paths.append(folder.path)
    for path in list(_own_folders) if removed_paths else ():
        if not removed_paths.isdisjoint(PurePosixPath(path).parents):
            _own_folders.pop(path, None)
    return leftover_paths


def create_work_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a new working folder for one job in the cluster's shared storage."""
    return Folder(spark, get_shared_folder(spark)).fresh(label)


class Journal:
    """An append-only version history of a JSON document. Every update is published as the next version."""

    def __init__(self, folder: Folder, initial: Any):
        self._folder = folder
        self._known = (0, initial)

    def latest(self) -> tuple[int, Any]:
        """Return the latest version and its document. Version 0 is the initial document."""
        cached_version, document = self._known
        version = self._folder.first_missing(self._name, cached_version + 1) - 1
        if version > cached_version:
            document = self._folder.read_json(self._name(version))
            self._known = (version, document)
        return version, document

    def publish(self, version: int, document: Any) -> None:
        """Commit the next version. Fails if another writer has already committed that version."""
        self._folder.publish_json(self._name(version), document)
        self._known = (version, document)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:012d}.json"
