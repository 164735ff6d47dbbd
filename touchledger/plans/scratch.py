"""Intermediate tables stored in the shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from touchledger.session import settings_applied
from touchledger.storage import Location, NewFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Location(spark, folder or tempfile.gettempdir())


def create_application_folder(spark: SparkSession, purpose: str) -> NewFolder:
    """Create a shared folder that is deleted when the application exits."""
    folder = NewFolder(_shared_folder(spark), f"touchledger-{purpose}")
    folder.remove_on_exit()
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> NewFolder:
    """Create a shared folder that is deleted on scope exit, or on application exit if unscoped."""
    scope = _scope.get()
    return (
        create_application_folder(spark, purpose)
        if scope is None
        else NewFolder(scope, purpose)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Wrap work that writes its own results, such as a streaming micro-batch, so that a long-running
    application does not accumulate intermediate tables.
    """
    with NewFolder(_shared_folder(spark), "touchledger-scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back in ``spark`` or their own session.

    This truncates the lineage and freezes non-deterministic values. It uses Parquet rather than
    an RDD checkpoint so that later steps benefit from column pruning, and so that Spark plans
    joins using the actual data size.
    """
    return _copy_to(rows, create_scratch_folder(spark or rows.sparkSession, "table"))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build()`` and immediately delete its intermediate data.

    This includes each step's shuffle files, which otherwise remain until garbage collection.
    """
    folder = create_scratch_folder(spark, "table")
    with scratch_scope(spark), settings_applied(
        spark, {_SHUFFLE_CLEANUP_SETTING: "true"}
    ):
        return _copy_to(build(), folder)


class RollingTable:
    """Materialized state of an iterative algorithm. Only the latest version is retained."""

    def __init__(self) -> None:
        self._folder: NewFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may depend on the previous version, then delete that version."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, "table"
        )
        materialized = _copy_to(rows, self._folder)
        if previous_folder is not None:
            previous_folder.remove()
        return materialized


def _copy_to(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.mode("append").parquet(folder.path, compression="zstd")
    return folder.spark.read.schema(rows.schema).parquet(folder.pattern)
