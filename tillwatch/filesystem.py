"""Folder operations on any Hadoop-compatible file system (HDFS, object store or local disk)."""

import re
import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession

# Folders created by the current run. Only these are ever moved or deleted.
_own_folders: set[str] = set()


def unique_path(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def has_unique_name(path: str) -> bool:
    return bool(re.search(r"-[0-9a-f]{32}$", path))


class Folder:
    """A folder path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def children(self) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        ]

    def create(self) -> None:
        self._filesystem.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        with closing(self._filesystem.open(self._path.suffix(f"/{name}"))) as file:
            return bytes(file.readAllBytes()).decode()

    def remove_if_own(self) -> None:
        """Delete the folder if the current run created it. Output of earlier runs is untouched."""
        if self.uri in _own_folders:
            self._filesystem.delete(self._path, True)
            uri_prefix = f"{self.uri}/"
            deleted_uris = [
                uri for uri in _own_folders.copy() if f"{uri}/".startswith(uri_prefix)
            ]
            _own_folders.difference_update(deleted_uris)


class UniqueFolder(Folder):
    """A new folder with a unique name."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, unique_path(prefix))
        self.create()
        _own_folders.add(self.uri)

    def write_text(self, name: str, text: str) -> None:
        with closing(
            self._filesystem.create(self._path.suffix(f"/{name}"), False)
        ) as file:
            file.write(bytearray(text.encode()))

    def rename(self, destination: Folder) -> None:
        """Rename the folder to ``destination``, which must not already exist."""
        if destination.exists() or not self._filesystem.rename(
            self._path, destination._path
        ):
            raise OSError(f"cannot rename {self.uri} to {destination.uri}")
        _own_folders.remove(self.uri)
        _own_folders.add(destination.uri)

    def remove_at_exit(self) -> None:
        self._filesystem.deleteOnExit(self._path)
