"""Directory listing and small metadata files on any file system that Spark supports."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Write options that make Spark emit the `_SUCCESS` marker that `Folder.finished_names` looks for.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# URIs of the directories that this process created and may later delete.
_MADE_HERE: set[str] = set()


class Folder:
    """A directory on local disk, HDFS or an object store, resolved the way Spark resolves paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def create(self) -> Folder:
        self._fs.mkdirs(self._location)
        return self

    def create_as_own(self) -> Folder:
        """Create this directory, which must not exist, and allow `remove_if_own` to delete it."""
        if self.exists():
            raise FileExistsError(self.path)
        _MADE_HERE.add(self.create().uri)
        return self

    def remove_if_own(self) -> None:
        """Delete the directory if this process owns it. Data from other runs is never deleted."""
        if self.uri in _MADE_HERE:
            self._fs.delete(self._location, True)
            _MADE_HERE.discard(self.uri)

    def files(self) -> list[Folder]:
        """List the non-hidden entries, or just this path if it is a file."""
        if self._fs.getFileStatus(self._location).isFile():
            return [self]
        return [self / name for name in self.names()]

    def parquet_layout(self) -> str:
        """Read the schema from this Parquet file's footer without running a Spark job."""
        jvm = self.spark._jvm
        hadoop_conf = self._fs.getConf()
        input_file_cls = getattr(jvm, "org.apache.parquet.hadoop.util.HadoopInputFile")
        reader_cls = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_cls.open(input_file_cls.fromPath(self._location, hadoop_conf))
        ) as reader:
            return reader.getFileMetaData().getSchema().toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries; empty if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def finished_names(self) -> list[str]:
        """Return the sorted names of the subdirectories that contain a `_SUCCESS` marker."""
        markers = self._fs.globStatus((self / "*/_SUCCESS")._location)
        return sorted(
            marker.getPath().getParent().getName() for marker in markers or ()
        )

    def size_and_time(self) -> tuple[int, int]:
        """Return this file's size in bytes and its modification time."""
        status = self._fs.getFileStatus(self._location)
        return status.getLen(), status.getModificationTime()

    def touch(self) -> None:
        """Set the modification time to now, if the file system supports it."""
        self._fs.setTimes(self._location, time.time_ns() // 1_000_000, -1)

    def move_to(self, target: Folder) -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._location, target._location):
            raise OSError(f"could not move {self} to {target}")

    def read_record(self, name: str) -> dict[str, Any]:
        stream = self._fs.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a JSON record. Records are immutable, so an existing one is left unchanged."""
        if not (self / name).exists():
            self.write_bytes(name, json.dumps(record).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small new file via a temp file and rename, so it is never seen partly written."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._location, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def scratch_until_exit(self) -> Folder:
        """Create a hidden temporary subdirectory that is deleted when the application exits."""
        folder = (self / f"_scratch-{uuid.uuid4().hex}").create()
        self._fs.deleteOnExit(folder._location)
        return folder

    @contextmanager
    def scratch(self) -> Iterator[Folder]:
        """Create a hidden temporary subdirectory that is deleted when the context exits."""
        folder = (self / f"_scratch-{uuid.uuid4().hex}").create_as_own()
        try:
            yield folder
        finally:
            folder.remove_if_own()

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._location.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )
