"""File and folder operations on the Hadoop file system that Spark writes to."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, suppress
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wraps the Hadoop file system for `root`, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, including the scheme and authority that executors need."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def any_match(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return bool(self._system.globStatus(self._path(pattern)))

    def numbered(self, folder: str, prefix: str = "") -> list[int]:
        """List numeric entry names, after stripping `prefix`, as sorted integers. Empty if the folder is missing."""
        names = (name.removeprefix(prefix) for name in self.names(folder))
        return sorted(int(name) for name in names if name.isdecimal())

    def names(self, folder: str) -> list[str]:
        """List the entry names in a folder. Empty if the folder is missing."""
        entries = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return [entry.getPath().getName() for entry in entries]

    def walk(self, folder: str) -> Iterator[str]:
        """Recursively yield the path of each file under a folder."""
        file_statuses = self._system.listFiles(self._path(folder), True)
        while file_statuses.hasNext():
            yield file_statuses.next().getPath().toString()

    def size(self, folder: str) -> int:
        """Return the total size of a folder in bytes."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def publish(self, staging_path: str, target: str) -> None:
        """Atomically rename a staged file or folder to `target`."""
        source = self._path(staging_path)
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        renamed = not self.exists(target) and self._system.rename(source, destination)
        # If a concurrent writer just created the target, Hadoop moves the staged folder inside it,
        # where its underscore prefix hides it from readers.
        if renamed and (
            self.is_file(target) or not self.exists(f"{target}/{source.getName()}")
        ):
            return
        if self.exists(target):
            raise FileExistsError(f"{target} was published by another writer")
        raise OSError(f"could not publish {staging_path} as {target}")

    def supersede(self, staging_path: str, root: str, name: str) -> None:
        """Publish a staged folder as `root/name`, archiving any existing version under `root/_superseded`."""
        target = f"{root}/{name}"
        archive_folder = f"{root}/_superseded/{name}"
        if not self.exists(target):
            return self.publish(staging_path, target)
        archive_path = (
            f"{archive_folder}/{max(self.numbered(archive_folder), default=0) + 1}"
        )
        self.publish(target, archive_path)
        try:
            self.publish(staging_path, target)
        except OSError:
            self._system.rename(self._path(archive_path), self._path(target))
            raise

    def discard(self, staging_path: str) -> None:
        """Delete a `staging_folder` that the caller has just written and will not publish."""
        self._system.delete(self._path(staging_path), True)

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def write_json(self, path: str, value: Any) -> None:
        self.write_bytes(path, json.dumps(value).encode())

    def read_newest(self, folder: str) -> Any:
        """Return the latest value written to the folder by `write_next`, or None."""
        versions = self.numbered(folder)
        return self.read_json(f"{folder}/{versions[-1]}") if versions else None

    def write_next(self, folder: str, value: Any) -> None:
        """Atomically write the next version of a small JSON value, keeping earlier versions as numbered files."""
        self.write_json(f"{folder}/{max(self.numbered(folder), default=0) + 1}", value)

    def read_bytes(self, path: str) -> bytes:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file. An existing file is left unchanged."""
        staging_path = f"{path}.{uuid.uuid4().hex}"
        with closing(self._system.create(self._path(staging_path), False)) as stream:
            stream.write(content)
        with suppress(FileExistsError):
            self.publish(staging_path, path)


def staging_folder(root: str) -> str:
    """Return a unique staging path under `root` that Spark's readers ignore."""
    return f"{root}/_staged/_{uuid.uuid4().hex}"
