"""Shared helpers for reading, keying and partitioning document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from touchledger.plans.sizing import estimate_input_bytes
from touchledger.storage import Location

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_MEGABYTE = 1 << 20
_MIN_SPLIT_MEGABYTES = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(
        Location(spark, f"{data_dir}/{name}.parquet").require().pattern
    )


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("binary"), lit(b""))


def row_key() -> Column:
    """Build a document key that tolerates null or reused ids. Duplicate rows share a key."""
    # Matching the stored key's type exactly lets a join on it reuse an earlier shuffle.
    return struct("doc_id", xxhash64(text_bytes())).cast(ROW_KEY_TYPE)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small to have one split per core, since text is slow to process."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_mb = estimate_input_bytes(df) // _MEGABYTE
    if 1 <= size_mb < cores * _MIN_SPLIT_MEGABYTES:
        return df.repartition(min(cores, size_mb + 1))
    return df


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as non-null bytes."""
    return repartition_if_small(
        docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    )


def assign_fold(num_folds: int) -> Column:
    """Assign a deterministic fold in ``[0, num_folds)`` from the CRC-32 of the id as a string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
