"""Parquet storage for jobs: plain output tables and atomically updated state tables.

Plain Parquet has no upsert, and an interrupted overwrite loses data. Jobs therefore write state to
new folders and then commit by adding a small manifest that lists the active ones::

    _commits/000000000002.json      the latest manifest describes all tables
    totals/part-<id>/...            immutable data files

A run that fails before writing its manifest has no visible effect. A running application cleans up
its own obsolete parts and commits, but never those of earlier applications. Anything the latest
commit does not reference is no longer read and may be deleted by its owner.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import call_function, col, desc, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from touchledger.plans.joins import materialize_lookup
from touchledger.plans.scratch import create_scratch_folder
from touchledger.plans.sizing import estimate_input_bytes
from touchledger.session import settings_applied
from touchledger.storage import Location, NewFile, NewFolder, OwnedLocation

# Tiered compaction fan-in: this many parts in one tier are merged into one part in the next.
# After n writes, each row has been rewritten about log(n) times and few parts remain to be read.
PARTS_PER_MERGE = 8
# Number of recent commits retained for in-flight readers.
RETAINED_COMMITS = 3
# Maximum number of keys to collect for an index lookup. Larger key sets fall back to a scan.
MAX_INDEXED_KEYS = 32_000
# Approximate cost of one key lookup, expressed in bytes scanned.
_SCANNED_BYTES_PER_KEY = 32 << 10

_KEY_HASH = "_key_hash"
# Readers skip pages using min/max statistics, so small pages act as an index.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 16,
    "parquet.page.size.row.check.min": 16,
}
_MAX_IN_LIST_SIZE = 500
# IN lists longer than this threshold are pushed down to Parquet only as a min/max range.
_LOOKUP_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_MAX_IN_LIST_SIZE)
}


@dataclass
class _TableEntry:
    """A table's metadata in a commit. Parts are listed oldest first, each sorted by ``order``.

    ``combine`` controls how rows with the same key are merged: ``None`` keeps all rows, an empty
    dict keeps the latest, and otherwise it maps each non-key column to an aggregate function.
    """

    schema: dict
    key: list[str] = field(default_factory=list)
    combine: dict[str, str] | None = None
    order: str | None = None
    parts: list[str] = field(default_factory=list)
    additions: int = 0


class TableSet:
    """A snapshot of a folder's tables at the latest commit, with small metadata in ``notes``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)
        latest_manifest = (self._folder / "_commits").last_match("*.json")
        commit = json.loads(latest_manifest.read_text()) if latest_manifest else {}
        self._commit_no: int = commit.get("number", 0)
        self._tables = {
            name: _TableEntry(**entry)
            for name, entry in commit.get("tables", {}).items()
        }
        self.notes: dict = commit.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, optionally filtered to the keys in ``matching``."""
        if name not in self:
            raise FileNotFoundError(
                f"No table '{name}' has been written to {self._folder.path}"
            )
        return self._read_parts(name, self._tables[name].parts, matching)

    def _read_parts(
        self, name: str, parts: list[str], matching: DataFrame | None
    ) -> DataFrame:
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        reader = self._spark.read.schema(
            StructType(schema.fields[:]).add(_KEY_HASH, "long")
        )
        paths = [f"{self._folder.pattern}/{name}/{part}" for part in parts]
        needs_dedup = table.combine == {} and len(paths) > 1
        part_dfs = (
            reader.parquet(path).withColumn("_part", lit(i))
            for i, path in enumerate(paths)
        )
        rows = (
            reduce(DataFrame.union, part_dfs) if needs_dedup else reader.parquet(*paths)
        )
        if matching is not None:
            rows = _filter_by_keys(
                rows, materialize_lookup(matching.select(table.key).distinct())
            )
        if needs_dedup:
            latest_first = Window.partitionBy(table.key).orderBy(desc("_part"))
            rows = rows.withColumn("_age", row_number().over(latest_first)).where(
                "_age = 1"
            )
        elif table.combine:
            agg_exprs = (
                call_function(function, col(column))
                .cast(schema[column].dataType)
                .alias(column)
                for column, function in table.combine.items()
            )
            rows = rows.groupBy(table.key).agg(*agg_exprs)
        return rows.select(schema.names)


def _filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter stored rows to the given keys, using the page index unless a scan is cheaper."""
    limit = min(
        MAX_INDEXED_KEYS,
        max(_MAX_IN_LIST_SIZE, estimate_input_bytes(rows) // _SCANNED_BYTES_PER_KEY),
    )
    hashes = keys.select(xxhash64(*keys.columns)).take(limit + 1)
    if len(hashes) <= limit:
        rows = rows.where(
            _build_hash_predicate([f"{value}L" for (value,) in sorted(hashes)])
        )
    return rows.join(keys, keys.columns, "semi")


def _build_hash_predicate(hashes: list[str]) -> str:
    """Build a balanced OR tree of short IN lists, since Parquet recurses once per list value."""
    if len(hashes) <= _MAX_IN_LIST_SIZE:
        return f"{_KEY_HASH} IN ({', '.join(hashes) or 'NULL'})"
    mid = len(hashes) // 2
    return f"({_build_hash_predicate(hashes[:mid])} OR {_build_hash_predicate(hashes[mid:])})"


class TableTransaction(TableSet):
    """A transaction on a :class:`TableSet`. Other readers see its changes only after commit."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._written: list[OwnedLocation] = []

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._tables.pop(name, None)
        self._add(name, rows)

    def append(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        order: str | None = None,
    ) -> None:
        """Append rows, indexed for lookups on a non-unique ``key`` or range scans on ``order``."""
        self._add(name, rows, key=list(key), order=_KEY_HASH if key else order)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert or replace rows by ``key``. The input must have one row per key."""
        self._add(name, rows, key=list(key), combine={}, order=_KEY_HASH)

    def accumulate(
        self, name: str, rows: DataFrame, aggregations: Mapping[str, str]
    ) -> None:
        """Merge rows into the table using ``aggregations``, grouping by all other columns."""
        key = [column for column in rows.columns if column not in aggregations]
        self._add(name, rows, key=key, combine=dict(aggregations))

    def commit(self) -> None:
        """Publish the changes to all readers. Fails if a concurrent transaction committed first."""
        self._commit_no += 1
        tables = {name: asdict(table) for name, table in self._tables.items()}
        commit = {"number": self._commit_no, "tables": tables, "notes": self.notes}
        manifest = NewFile(
            self._folder / f"_commits/{self._commit_no:012d}.json", json.dumps(commit)
        )
        written, self._written = [*self._written, manifest], []
        active_names = {
            manifest.name,
            *(part for table in tables.values() for part in table["parts"]),
        }
        _written_files[self._folder.qualified].note_commit(written, active_names)

    def discard(self) -> None:
        """Delete the uncommitted parts of an aborted transaction."""
        while self._written:
            self._written.pop().remove()

    def _add(self, name: str, rows: DataFrame, **table_options) -> None:
        table = self._tables.setdefault(
            name, _TableEntry(rows.schema.jsonValue(), **table_options)
        )
        table.parts.append(self._write_part(name, rows))
        table.additions += 1
        compaction_interval = PARTS_PER_MERGE
        while table.additions % compaction_interval == 0:
            merged = self._read_parts(
                name, table.parts[-PARTS_PER_MERGE:], matching=None
            )
            table.parts[-PARTS_PER_MERGE:] = [
                self._write_part(name, merged, in_ranges=True)
            ]
            compaction_interval *= PARTS_PER_MERGE

    def _write_part(self, name: str, rows: DataFrame, in_ranges: bool = False) -> str:
        table = self._tables[name]
        part = NewFolder(self._folder / name, "part")
        options = {}
        self._written.append(part)
        if table.order == _KEY_HASH:
            rows = rows.withColumn(_KEY_HASH, xxhash64(*table.key))
        if table.order and in_ranges:
            rows = rows.repartitionByRange(table.order, xxhash64(*rows.columns))
        if table.order:
            rows = rows.sortWithinPartitions(table.order)
            options = _SMALL_PAGE_OPTIONS
        rows.write.mode("append").options(**options).parquet(part.path)
        return part.name


class _WrittenFiles:
    """Tracks the files this application wrote to a table set and deletes them once expired."""

    def __init__(self) -> None:
        self._files: list[OwnedLocation] = []
        self._recent: deque[set[str]] = deque(maxlen=RETAINED_COMMITS)

    def note_commit(self, written: list[OwnedLocation], active_names: set[str]) -> None:
        self._recent.append(active_names)
        retained_names = set().union(*self._recent)
        files = self._files + written
        self._files = [file for file in files if file.name in retained_names]
        for file in files:
            if file.name not in retained_names:
                file.remove()


_written_files: dict[str, _WrittenFiles] = defaultdict(_WrittenFiles)


@contextmanager
def update_tables(spark: SparkSession, folder: str) -> Iterator[TableTransaction]:
    """Update a folder's tables atomically, committing on success and rolling back on error."""
    transaction = TableTransaction(spark, folder)
    try:
        with settings_applied(spark, _LOOKUP_SETTINGS):
            yield transaction
    except BaseException:
        transaction.discard()
        raise
    transaction.commit()


def save_table(
    rows: DataFrame, folder: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to the plain Parquet table ``folder/name`` and return a DataFrame that reads it.

    The table is staged and moved into place once complete. Any previous version is archived under
    ``folder/_replaced``. Without a folder, the table is written to temporary scratch space.
    """
    spark = rows.sparkSession
    base_dir = (
        Location(spark, folder) if folder else create_scratch_folder(spark, "output")
    )
    with NewFolder(base_dir, "_staging") as staging:
        staged_table = staging / name
        output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
        output_df.write.partitionBy(*partition_by).parquet(staged_table.path)
        if all(entry.startswith(("_", ".")) for entry in staged_table.names()):
            # An empty partitioned write produces no data files, so add one to preserve the schema.
            rows.limit(0).write.mode("append").parquet(staged_table.path)
        if (base_dir / name).exists():
            (base_dir / name).move_to(NewFolder(base_dir / "_replaced", name) / name)
        staged_table.move_to(base_dir / name)
    return (
        spark.read.schema(rows.schema)
        .parquet((base_dir / name).pattern)
        .select(rows.columns)
    )
