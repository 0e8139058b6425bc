"""Helpers for directories and marker files, built on Spark's configured Hadoop file systems."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import closing
from pathlib import Path

from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Location.uri` to a PyArrow file system and path, for Python workers without JVM access."""
    file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return file_system, path.rstrip("/")


class Location:
    """A file or directory on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._class("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _class(self, class_name: str) -> JavaClass:
        # Looking up the fully qualified name takes one Py4J call instead of one per package segment.
        return getattr(self._jvm, class_name)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path with special characters percent-encoded."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        if not paths:
            return []
        # There may be thousands of paths, so fetch one string, "{<path>,<path>}", to avoid Py4J calls per path.
        joined_paths = self._class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(
            name[:-1] for name in joined_paths.split(f"{paths[0].getParent()}/")[1:]
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create(self, content: str = "") -> None:
        """Atomically create a small text file. If several writers race, only one succeeds."""
        if self._files.getScheme() == "file":
            # Use a hard link, which fails if the target exists. A local rename would overwrite it.
            target = Path(self._files.makeQualified(self._path).toUri().getPath())
            target.parent.mkdir(parents=True, exist_ok=True)
            with tempfile.TemporaryDirectory(prefix=".", dir=target.parent) as temp_dir:
                temp_path = Path(temp_dir, "note")
                temp_path.write_bytes(content.encode())
                os.link(temp_path, target)
            return
        temp_path = self._class("org.apache.hadoop.fs.Path")(
            self._path.getParent(), f".{uuid.uuid4().hex}"
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content.encode())
        try:
            if self.exists() or not self._files.rename(temp_path, self._path):
                raise OSError(f"{self.qualified()} could not be created")
        except (OSError, Py4JJavaError) as error:
            self._files.delete(temp_path, False)
            raise FileExistsError(self.qualified()) if self.exists() else error

    def read_note(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()
