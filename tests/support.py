"""Test helpers for building small hit logs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import quote_plus

import duckdb
from pyspark.sql import DataFrame, SparkSession

from touchledger.plans.literals import literal_table
from touchledger.sources.tables import HIT_COLUMNS, HIT_TABLE_SCHEMA
from touchledger.specs import read_relations, build_statement

EPOCH = datetime(1970, 1, 1)
# Monday, 6 January 2025.
START = 1_736_121_600
TABLE_COLUMNS = ("hit_seq", "received_at", *HIT_COLUMNS)


def make_hit(at: int | None = None, ip: str | None = "192.0.2.1", **fields) -> dict:
    """Build a hit ``at`` seconds after ``START``, with a null event time if ``at`` is None."""
    return {"hit_time_gmt": None if at is None else str(START + at), "ip": ip} | fields


def search(
    keyword: str, at: int | None = None, host: str = "www.google.com", **fields
) -> dict:
    return make_hit(
        at, referrer=f"https://{host}/search?q={quote_plus(keyword)}", **fields
    )


def sale(amount, at: int | None = None, product: str = "Thing", **fields) -> dict:
    return make_hit(
        at, event_list="1", product_list=f"Goods;{product};1;{amount};", **fields
    )


def moment(at: float) -> datetime:
    """Return the timestamp ``at`` seconds after ``START``."""
    return EPOCH + timedelta(seconds=START + at)


def add_arrival_fields(hits: Iterable[dict]) -> list[dict]:
    """Default each hit's ``hit_seq`` to its position and ``received_at`` to its event time."""

    def get_default_received_at(row: dict) -> datetime:
        raw_time = row.get("hit_time_gmt") or ""
        return moment(
            int(raw_time) - START if raw_time.isdigit() and len(raw_time) <= 10 else 0
        )

    return [
        {"hit_seq": n, "received_at": get_default_received_at(row)} | row
        for n, row in enumerate(hits, 1)
    ]


def make_hits_df(spark: SparkSession, hits: Iterable[dict]) -> DataFrame:
    rows = [
        [row.get(name) for name in TABLE_COLUMNS] for row in add_arrival_fields(hits)
    ]
    return literal_table(spark, rows, HIT_TABLE_SCHEMA)


def write_log(
    path: Path, hits: Iterable[dict], columns: Sequence[str] = HIT_COLUMNS
) -> Path:
    """Write hits as a tab-separated file with a header."""
    rows = [columns, *([row.get(name) or "" for name in columns] for row in hits)]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join("\t".join(row) + "\n" for row in rows), encoding="utf-8")
    return path


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, converting decimals to floats."""
    return sort_rows(
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in df.collect()
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last because they may have rounding errors."""

    def sort_key(row: Sequence) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, value) for value in values]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], rel=1e-12
) -> None:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a warehouse directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def query_spec_relation(data_dir: str | Path, relation: str) -> list[dict]:
    """Query a relation from the SQL specification and return its rows as dicts."""
    columns, rows = run_sql(data_dir, build_statement(relation, read_relations()))
    return [dict(zip(columns, row, strict=True)) for row in rows]


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)
