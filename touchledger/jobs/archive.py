"""A typed archive of feed files, so that downstream jobs need not reparse the whole folder.

    hits/day=2025-01-06/...     a Parquet table partitioned by day; undated hits are in day=undated
    _loads/...                  the manifest: size, time, checksum and days of every loaded file
    _replaced/...               compacted or replaced data files, left for the owner to clean up

A run writes to a staging folder, then commits the files to add and remove together with the
manifest. Files are moved only after the commit, and the next run completes any pending moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    struct,
    substring_index,
    xxhash64,
)

from touchledger.functions.commerce import MONEY_TYPE
from touchledger.functions.delimited import TAB
from touchledger.operators.attribution import ENGINE_KEYWORD_KEY, sale_totals
from touchledger.operators.hits import is_touch, parse_hits
from touchledger.plans.scratch import materialize, scratch_scope
from touchledger.rules import DEFAULT_RULES, Rules
from touchledger.sinks.tables import TableSet, update_tables
from touchledger.sources.feeds import parse_feed_lines, read_feed_lines
from touchledger.sources.files import file_path, file_versions
from touchledger.sources.tables import HIT_COLUMNS, HIT_SCHEMA
from touchledger.storage import Location, NewFolder, map_concurrently

# Data files below this size are compacted whenever their day partition gets new records.
SMALL_FILE_BYTES = 16 << 20

_FILES = "files"
_MOVES = "moves"
_SCHEMA = (
    f"file_name string, record_no bigint, {HIT_SCHEMA}, hit_time bigint, hit_date date, "
    f"domain string, keyword string, revenue {MONEY_TYPE}, day string"
)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archived records."""
    return spark.read.schema(_SCHEMA).parquet(
        Location(spark, f"{folder}/hits").require().pattern
    )


def control_totals(archive: DataFrame) -> DataFrame:
    """Compute totals per file and day for reconciling a load against its source."""
    return archive.groupBy("file_name", "day").agg(
        count("*").alias("records"),
        count_if(is_touch()).alias("touches"),
        *sale_totals(),
        F.max("record_no").alias("last_record_no"),
    )


def load_archive(
    spark: SparkSession,
    input_path: str,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    delimiter: str = TAB,
    compare_content: bool = False,
) -> list[str]:
    """Archive the feed files that are new or changed, and return their names.

    A file has changed if its size or modification time differs in any way from the manifest; its
    existing records are then replaced. Files may arrive in any order, but runs must not overlap.

    If deliveries preserve or reset modification times, use ``compare_content`` to compare checksums
    instead. Every file is then read, but still only the changed ones are parsed and stored.
    """
    source_files = file_versions(spark, input_path)
    archive = Location(spark, folder)
    (archive / "hits").make_folder()
    load_state = _apply_pending_moves(archive)
    with scratch_scope(spark):
        manifest = load_state.read(_FILES) if _FILES in load_state else None
        if manifest is not None and compare_content:
            checksummed = _with_checksums(
                source_files, read_feed_lines(spark, input_path)
            )
            source_files = checksummed.join(
                manifest, ["file_name", "checksum"], "left_anti"
            ).drop("checksum")
        elif manifest is not None:
            source_files = source_files.join(
                manifest, source_files.columns, "left_anti"
            )
        pending_files = materialize(source_files)
        file_names = sorted(
            name for (name,) in pending_files.select("file_name").collect()
        )
        if not file_names:
            return []

        lines = read_feed_lines(spark, input_path, file_names)
        records = materialize(_parse_archive_records(lines, rules, delimiter))
        days = records.groupBy("file_name").agg(collect_set("day").alias("days"))
        new_entries = materialize(
            _with_checksums(pending_files, lines).join(days, "file_name", "left")
        )
        outdated = []
        if manifest is not None:
            versions = new_entries.unionByName(
                manifest.join(pending_files, "file_name", "left_semi")
            )
            outdated = _files_to_rewrite(read_archive(spark, folder), versions)
        staging = _write_staging_files(archive, records, outdated, pending_files)
        with update_tables(spark, (archive / "_loads").path) as tables:
            tables.upsert(_FILES, new_entries, ["file_name"])
            tables.notes[_MOVES] = {"incoming": staging.name, "outdated": outdated}
    _apply_pending_moves(archive)
    staging.remove()
    return file_names


def _with_checksums(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add an order-sensitive ``checksum`` of each file's lines, or 0 for an empty file."""
    checksum = bit_xor(xxhash64("record_no", "line")).alias("checksum")
    checksums = lines.groupBy("file_name").agg(checksum)
    return files.join(checksums, "file_name", "left").fillna(0, "checksum")


def _parse_archive_records(lines: DataFrame, rules: Rules, delimiter: str) -> DataFrame:
    records = parse_feed_lines(lines, delimiter).withColumn("raw", struct(*HIT_COLUMNS))
    day = coalesce(col("hit_date").cast("string"), lit("undated")).alias("day")
    return parse_hits(records, rules).select(
        "file_name",
        "record_no",
        "raw.*",
        "hit_time",
        "hit_date",
        *ENGINE_KEYWORD_KEY,
        "revenue",
        day,
    )


def _files_to_rewrite(archived: DataFrame, versions: DataFrame) -> list[str]:
    """List the data files in affected partitions that are small or hold superseded records."""
    days = [day for (day,) in versions.select(explode("days")).distinct().collect()]
    file_lineage = archived.where(col("day").isin(days)).select(
        substring_index(file_path(), "/", -2).alias("stored"),
        (col("_metadata.file_size") < SMALL_FILE_BYTES).alias("is_small"),
        "file_name",
    )
    pending_files = versions.select("file_name", lit(True).alias("is_due"))
    to_rewrite = (
        file_lineage.distinct()
        .join(pending_files, "file_name", "left")
        .where("is_small OR is_due")
    )
    return sorted(name for (name,) in to_rewrite.select("stored").distinct().collect())


def _write_staging_files(
    archive: Location,
    records: DataFrame,
    outdated: Sequence[str],
    pending_files: DataFrame,
) -> NewFolder:
    """Write the new records, plus those retained from outdated files, to a staging folder."""
    table = archive / "hits"
    staging = NewFolder(archive, "_incoming")
    if outdated:
        reader = archive.spark.read.schema(_SCHEMA).option("basePath", table.path)
        existing = reader.parquet(*(f"{table.pattern}/{name}" for name in outdated))
        records = records.unionByName(
            existing.join(pending_files, "file_name", "left_anti")
        )
    records.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(
        staging.path
    )
    return staging


def _apply_pending_moves(archive: Location) -> TableSet:
    """Apply any file moves still pending from the latest commit, and return the load state."""
    load_state = TableSet(archive.spark, (archive / "_loads").path)
    moves = load_state.notes.get(_MOVES)
    if moves and (staging := archive / moves["incoming"]).exists():
        table = archive / "hits"
        outdated = [name for name in moves["outdated"] if (table / name).exists()]
        map_concurrently(
            lambda name: (table / name).move_to(archive / f"_replaced/{name}"), outdated
        )
        partitions = [name for name in staging.names() if name.startswith("day=")]
        staged = [
            f"{partition}/{name}"
            for partition in partitions
            for name in (staging / partition).names()
        ]
        map_concurrently(lambda name: (staging / name).move_to(table / name), staged)
    return load_state
