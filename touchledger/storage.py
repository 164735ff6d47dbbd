"""Path utilities for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import cache

from pyarrow import fs
from pyspark.sql import SparkSession

# URI schemes that Python workers can access without Hadoop's native library.
TASK_SCHEMES = ("file:", "s3:", "s3a:", "gs:")

_COPY_BUFFER_BYTES = 1 << 20
_CONCURRENT_REQUESTS = 32


def map_concurrently(func: Callable, *iterables: Iterable) -> list:
    """Like ``map``, but uses a thread pool. Intended for I/O-bound file system requests."""
    with ThreadPoolExecutor(_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, *iterables))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_arrow_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path to a PyArrow file system and path, without a Spark session."""
    scheme, host, path = re.fullmatch(
        r"(?s)(?:(\w+):)?(?://([^/]*))?(.*)", address
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = _get_remote_filesystem(
        f"{'s3' if scheme == 's3a' else scheme}://{host}"
    )
    return filesystem, root.rstrip("/") + path


@cache
def _get_remote_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address)


class Location:
    """A file or directory, accessed through the Hadoop file system for its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"
        self._native = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._store = self._native.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._store.makeQualified(self._native).getParent().toString()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, as reported by file readers."""
        return self._store.makeQualified(self._native).toString()

    @property
    def pattern(self) -> str:
        return escape_glob(self.path)

    def exists(self) -> bool:
        return self._store.exists(self._native)

    def has_matches(self) -> bool:
        """Return whether the path matches anything when interpreted as a glob."""
        return bool(self._store.globStatus(self._native))

    def is_folder(self) -> bool:
        return self._store.getFileStatus(self._native).isDirectory()

    def require(self) -> Location:
        """Return this location, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"Input not found: {self.path}")
        return self

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._store.listStatus(self._native)
        )

    def last_match(self, glob: str) -> Location | None:
        """Return the last directory entry, in name order, that matches ``glob``, if any."""
        matches = self._store.globStatus(
            Location(self.spark, f"{self.pattern}/{glob}")._native
        )
        return self / matches[-1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        self._store.mkdirs(self._native)

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._store.open(self._native)) as source:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(
                source, "UTF-8"
            )

    def last_byte(self) -> int:
        """Return the last byte of a non-empty file, decompressing it if necessary."""
        jvm = self.spark._jvm
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            hadoop_conf
        )
        codec = codec_factory.getCodec(self._native)
        io_utils = jvm.org.apache.commons.io.IOUtils
        if codec is None:
            with closing(self._store.open(self._native)) as source:
                source.seek(self._store.getFileStatus(self._native).getLen() - 1)
                return source.read()
        with closing(codec.createInputStream(self._store.open(self._native))) as source:
            size = io_utils.consume(source)
        with closing(codec.createInputStream(self._store.open(self._native))) as source:
            io_utils.skipFully(source, size - 1)
            return source.read()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file. The file must not already exist."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        with closing(self._store.create(temp_file._native, False)) as sink:
            sink.write(content)
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        self._store.mkdirs(target._native.getParent())
        if not self._store.rename(self._native, target._native):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def concatenate(self, names: Sequence[str]) -> Location:
        """Concatenate the named files in this directory, in order, and return the merged file.

        File systems with native concat support (HDFS) relink the blocks; on others, the bytes are
        streamed through a fixed-size buffer.
        """
        parts = [self / name for name in names]
        if len(parts) == 1:
            return parts[0]
        merged_file = self / f"joined-{uuid.uuid4().hex}"
        hadoop = self.spark._jvm.org.apache.hadoop
        if self._store.hasPathCapability(self._native, "fs.capability.paths.concat"):
            sources = self.spark.sparkContext._gateway.new_array(
                hadoop.fs.Path, len(parts)
            )
            for index, part in enumerate(parts):
                sources[index] = part._native
            # Start with an empty target: some file systems append to it and others overwrite it.
            self._store.create(merged_file._native, False).close()
            self._store.concat(merged_file._native, sources)
            return merged_file
        with closing(self._store.create(merged_file._native, False)) as sink:
            for part in parts:
                with closing(self._store.open(part._native)) as source:
                    hadoop.io.IOUtils.copyBytes(source, sink, _COPY_BUFFER_BYTES)
        return merged_file


class OwnedLocation(Location):
    """A file or directory created by this run. Only these locations can be deleted."""

    def remove(self) -> None:
        self._store.delete(self._native, True)
        self._store.cancelDeleteOnExit(self._native)


class NewFile(OwnedLocation):
    """A small text file, created at a path that must not already exist."""

    def __init__(self, location: Location, text: str):
        super().__init__(location.spark, location.path)
        self.write_text(text)


class NewFolder(OwnedLocation):
    """A uniquely named directory. When used as a context manager, it is deleted on exit."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._store.deleteOnExit(self._native)

    def __enter__(self) -> NewFolder:
        return self

    def __exit__(self, *_) -> None:
        self.remove()
