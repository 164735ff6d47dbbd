"""Readers for the warehouse's Parquet tables: hits, search engines and rule sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from touchledger.rules import Rules
from touchledger.storage import Location

# Hit columns in feed file order. All are strings.
HIT_COLUMNS = (
    "hit_time_gmt",
    "date_time",
    "user_agent",
    "ip",
    "event_list",
    "geo_city",
    "geo_region",
    "geo_country",
    "pagename",
    "page_url",
    "product_list",
    "referrer",
)
HIT_SCHEMA = ", ".join(f"{name} string" for name in HIT_COLUMNS)
HIT_TABLE_SCHEMA = f"hit_seq bigint, received_at timestamp_ntz, {HIT_SCHEMA}"


def read_hit_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of hits, each with a unique sequence number and an arrival time."""
    return spark.read.schema(HIT_TABLE_SCHEMA).parquet(
        Location(spark, path).require().pattern
    )


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse's hit table."""
    return read_hit_table(spark, f"{data_dir}/hits.parquet")


def read_rules(spark: SparkSession, data_dir: str) -> Rules:
    """Return the default rules with the search engines listed in the warehouse."""
    reader = spark.read.schema("host string, domain string")
    return Rules.from_engine_table(reader.parquet(f"{data_dir}/search_engines.parquet"))


def read_rule_sets(spark: SparkSession, data_dir: str) -> Iterator[tuple[str, Rules]]:
    """Yield ``(name, rules)`` for each manually maintained rule set.

    Null entries are ignored. If a host is listed more than once, its last entry is used.
    """
    for row in spark.read.parquet(f"{data_dir}/rule_sets.parquet").toLocalIterator():
        entries = (
            entry for entry in row.engine_hosts if entry and None not in tuple(entry)
        )
        engines = {entry.host: entry.domain for entry in entries}
        params = tuple(name for name in row.keyword_params if name is not None)
        yield row.rule_set, Rules(
            engines, params, row.purchase_event, row.revenue_index
        )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast a final result's decimal columns to double for client compatibility."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def run_on_warehouse(
    operator: Callable[..., DataFrame], spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Run an operator that takes ``(hits, rules)`` on the warehouse tables in ``data_dir``."""
    return cast_decimals_to_double(
        operator(read_hits(spark, data_dir), read_rules(spark, data_dir), **options)
    )
