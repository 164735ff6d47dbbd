"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import Any, TypeVar
from uuid import UUID, uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from touchledger.llm.arrays import lengths_to_bounds, run_start_mask, batch_slices
from touchledger.plans.shipping import ship_package

Batches = Iterable[pa.RecordBatch]
Item = TypeVar("Item")

CHUNK_BYTES = 2 << 20

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 << 20
# Values are rounded to multiples of this so floating-point sums are exact and order-independent.
_SUM_GRID = 2.0**-16
_SUM_BLOCK = 1024

_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)
# The id of the last step this worker ran, and the cache shared by that step's tasks.
_step: UUID | None = None
_worker_cache: dict[tuple, Any] = {}


def get_or_build_for_step(factory: Callable[..., Item], *args: Hashable) -> Item:
    """Return ``factory(*args)``, cached per worker until the worker runs a different step."""
    key = (factory, *args)
    if key not in _worker_cache:
        _worker_cache[key] = factory(*args)
    return _worker_cache[key]


def _switch_step(step_id: UUID) -> None:
    global _step
    if step_id != _step:
        _step = step_id
        _worker_cache.clear()
        _release_memory()


def _release_memory() -> None:
    """Release freed pages held by Arrow and malloc so reused workers do not retain peak memory."""
    pa.default_memory_pool().release_unused()
    if _trim_heap is not None:
        _trim_heap(0)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, str(_ARROW_BATCH_BYTES))


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def map_partitions(
    df: DataFrame, transform: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition's batches. It must yield the columns of ``schema``."""
    _prepare_workers(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    step_id = uuid4()

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        _switch_step(step_id)
        for cols in transform(batch for batch in batches if len(batch)):
            arrays = [
                _to_arrow_array(*pair)
                for pair in zip(cols, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Like :func:`map_partitions`, but apply ``transform`` to one chunk of texts at a time."""
    return map_partitions(
        df, lambda batches: map(transform, iter_chunks(batches)), schema
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` with one Arrow array per argument."""
    _prepare_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)
    step_id = uuid4()

    def run(*arrays):
        _switch_step(step_id)
        result = _to_arrow_array(func(*arrays), arrow_type)
        _release_memory()
        return result

    return arrow_udf(run, spark_type)


def iter_chunks(
    batches: Batches, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        for row_slice in batch_slices(
            lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy()), max_bytes
        ):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_group_start = int(np.flatnonzero(run_start_mask(rows[key].to_numpy()))[-1])
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def sum_over_partitions(
    df: DataFrame, summarize: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``summarize`` returns for each partition.

    The sum runs as a Spark aggregation, so only the total is collected to the driver.
    """

    def iter_blocks(batches: Batches) -> Iterator[Sequence]:
        vector = np.rint(summarize(batches).ravel() / _SUM_GRID) * _SUM_GRID
        starts = np.arange(0, len(vector), _SUM_BLOCK)
        yield starts, pa.LargeListArray.from_arrays(
            np.append(starts, len(vector)), vector
        )

    sum_expr = vector_to_array(Summarizer.sum(array_to_vector(col("values"))))
    partial_sums = map_partitions(df, iter_blocks, "start bigint, values array<double>")
    totals = (
        partial_sums.groupBy("start")
        .agg(sum_expr.alias("values"))
        .toArrow()
        .sort_by("start")
    )
    return (
        pc.list_flatten(totals["values"]).to_numpy() if len(totals) else np.zeros(size)
    )
