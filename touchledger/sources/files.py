"""Resolve input paths to files and expose source file metadata for each row."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    substr,
    unix_millis,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from touchledger.plans.literals import literal_table
from touchledger.storage import Location, escape_glob

# By default, file streams ignore files over a week older than the latest, which can skip backfills.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class InputFiles:
    """A file, all files under a folder or prefix, or the matches of a glob.

    Attributes:
        pattern: the path pattern to pass to Spark readers along with ``recursiveFileLookup``.
        folder: the absolute path of the base folder containing all the files.
    """

    pattern: str
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> InputFiles:
        """Resolve a path, treating it as a glob only if the literal path does not exist."""
        source = Location(spark, path)
        if not source.exists() and source.has_matches():
            glob_prefix = re.split(r"(?<=[*?\[{])", source.path)[0]
            return cls(source.path, Location(spark, glob_prefix).parent.qualified)
        folder = source if source.require().is_folder() else source.parent
        return cls(source.pattern, folder.qualified)

    def patterns_of(self, names: Iterable[str]) -> list[str]:
        """Convert relative file names to glob-escaped absolute paths for Spark readers."""
        return [escape_glob(f"{self.folder.rstrip('/')}/{name}") for name in names]

    def file_name(self) -> Column:
        """Return each row's source path relative to ``folder``. Requires a scan of these files."""
        return substr(file_path(), lit(len(self.folder.rstrip("/")) + 2))


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that loads all unseen files in each batch, regardless of their age."""
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE)


def file_path() -> Column:
    """Return each scanned row's decoded file path. Spark's URL-encoded form sorts incorrectly."""
    path = col("_metadata.file_path")
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return when(path.contains("%"), decoded).otherwise(path)


def split_start() -> Column:
    """Return the starting byte offset of each row's input split. Requires a file scan."""
    return col("_metadata.file_block_start")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """List the data files matched by a path, in the same format as :func:`file_path`."""
    scan = spark.read.text(InputFiles.at(spark, path).pattern, recursiveFileLookup=True)
    return sorted(unquote(uri).replace(":///", ":/", 1) for uri in scan.inputFiles())


def file_versions(spark: SparkSession, path: str) -> DataFrame:
    """Return each data file's ``file_name``, ``size`` and ``modified`` time without opening it."""
    source = InputFiles.at(spark, path)
    prefix = source.folder.rstrip("/") + "/"
    names = [[file.removeprefix(prefix)] for file in list_files(spark, path)]
    # Scans skip empty files, so their size and modification time default to 0.
    scan = spark.read.load(
        source.pattern, "binaryFile", recursiveFileLookup=True
    ).select(
        source.file_name().alias("file_name"),
        col("length").alias("size"),
        unix_millis("modificationTime").alias("modified"),
    )
    return (
        literal_table(spark, names, "file_name string")
        .join(scan, "file_name", "left")
        .fillna(0)
    )
