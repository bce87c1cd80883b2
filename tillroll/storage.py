"""File utilities for any file system that Spark supports, built on the Hadoop FileSystem API."""

import io
import re
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from posixpath import basename, dirname
from typing import TextIO
from uuid import uuid4

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def is_glob(path: str) -> bool:
    """Return whether the path contains a glob metacharacter."""
    return _GLOB_CHARACTER.search(path) is not None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in the path, since Spark readers treat every path as a glob."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def is_hidden(path: str) -> bool:
    """Return whether Spark readers skip the path as a hidden file or directory."""
    return basename(path).startswith(("_", "."))


@dataclass(frozen=True)
class FileStatus:
    """File or directory metadata, with a full path and modification time in epoch milliseconds."""

    path: str
    is_folder: bool
    size: int
    modified: int

    @property
    def name(self) -> str:
        return basename(self.path)

    @property
    def is_hidden(self) -> bool:
        return is_hidden(self.path)


class Storage:
    """Lists, reads, writes and moves files by path or URI."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and authority, as it appears in listings."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Encode a qualified path as a URI that matches Spark's ``_metadata.file_path``."""
        return self._path(path).toUri().toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def entry(self, path: str) -> FileStatus | None:
        """Return the status of the path, or None if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        return (
            _to_file_status(fs.getFileStatus(hadoop_path))
            if fs.exists(hadoop_path)
            else None
        )

    def children(self, folder: str) -> list[FileStatus]:
        """List a directory's entries sorted by name; empty if the directory does not exist."""
        fs, hadoop_path = self._resolve(folder)
        return _to_sorted_file_statuses(
            fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else None
        )

    def matches(self, pattern: str) -> list[FileStatus]:
        """List the entries that match a glob pattern, sorted by path."""
        fs, hadoop_path = self._resolve(pattern)
        return _to_sorted_file_statuses(fs.globStatus(hadoop_path))

    def total_size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        fs, hadoop_path = self._resolve(folder)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._resolve(folder)
        fs.mkdirs(hadoop_path)

    def open_text(self, path: str) -> TextIO:
        """Open a UTF-8 file, preserving line endings and decompressing based on its extension."""
        fs, hadoop_path = self._resolve(path)
        codec = self._codecs.getCodec(hadoop_path)
        raw_stream = fs.open(hadoop_path)
        stream = _JavaReader(
            raw_stream if codec is None else codec.createInputStream(raw_stream)
        )
        return io.TextIOWrapper(
            io.BufferedReader(stream), "utf-8", "replace", newline=""
        )

    def read_text(self, path: str) -> str:
        with self.open_text(path) as file:
            return file.read()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(content)

    def publish_text(self, path: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = f"{dirname(path)}/.{uuid4().hex}"
        self.write_text(temp_path, text)
        self.move(temp_path, path)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        fs, hadoop_path = self._resolve(destination)
        if fs.exists(hadoop_path):
            raise FileExistsError(destination)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"cannot move {source} to {destination}")

    @cached_property
    def _codecs(self):
        factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        return factory(self._settings)

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


class TempPath:
    """A unique temporary path in a directory. These are the only paths this module can delete."""

    def __init__(self, storage: Storage, folder: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{folder}/{self.name}"
        self._storage = storage
        self._system, self._target = storage._resolve(self.path)

    def remove(self) -> None:
        self._system.delete(self._target, True)

    def remove_part(self, partition_id: int) -> None:
        """Delete the ``part=<partition_id>`` partition directory."""
        self._system.delete(
            self._storage._resolve(f"{self.path}/part={partition_id:d}")[1], True
        )

    def remove_at_exit(self) -> None:
        """Mark the path, which must already exist, for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._target)


class _JavaReader(io.RawIOBase):
    """Wraps a Java input stream as a Python binary stream."""

    def __init__(self, stream):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        chunk = self._stream.readNBytes(len(buffer))
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


def _to_file_status(status) -> FileStatus:
    return FileStatus(
        path=status.getPath().toString(),
        is_folder=status.isDirectory(),
        size=status.getLen(),
        modified=status.getModificationTime(),
    )


def _to_sorted_file_statuses(statuses) -> list[FileStatus]:
    return sorted(map(_to_file_status, statuses or ()), key=lambda entry: entry.path)
