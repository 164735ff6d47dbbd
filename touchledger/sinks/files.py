"""Write single, named text files instead of Spark's usual directories of part files."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from touchledger.plans.literals import literal_table
from touchledger.plans.shipping import ship_package
from touchledger.storage import (
    TASK_SCHEMES,
    Location,
    NewFolder,
    map_concurrently,
    resolve_arrow_filesystem,
)


def write_text_files(
    lines: DataFrame, targets: Mapping[str, str], line_end: str = "\n"
) -> None:
    """Write each ``line``, ordered by ``line_no``, to the qualified path ``targets[file]``.

    Lines are sorted and written in parallel, regardless of their distribution across files. The
    part files are then concatenated, and each output is moved into place only once complete. With
    multiple targets this commit step also runs on executors, except on Hadoop-only filesystems such
    as HDFS, which concatenates and renames without copying. All targets must be on the same
    filesystem, and each must have at least one line.
    """
    if not targets:
        return
    spark = lines.sparkSession
    numbered_targets = [
        (file_no, *target) for file_no, target in enumerate(targets.items())
    ]
    files = literal_table(
        spark, numbered_targets, "file_no int, file string, target string"
    )
    sorted_lines = lines.join(files, "file").orderBy("file_no", "line_no")
    with NewFolder(
        Location(spark, numbered_targets[0][-1]).parent, "_staging"
    ) as staging:
        writer = sorted_lines.select("file_no", "line").write.partitionBy("file_no")
        writer.mode("append").text(staging.path, compression="none", lineSep=line_end)
        if len(targets) > 1 and staging.qualified.startswith(TASK_SCHEMES):
            _commit_on_executors(files, staging.qualified)
        else:
            partition_dirs = (
                staging / f"file_no={file_no}" for file_no in range(len(targets))
            )
            map_concurrently(_commit_with_hadoop, partition_dirs, targets.values())


def _parts(names: Iterable[str]) -> list[str]:
    """Return part file names (``part-00012-<job id>.c003.txt``) sorted by task and file counter."""

    def parse_counters(name: str) -> tuple[int, int]:
        return int(name.split("-")[1]), int(name.split(".")[-2].removeprefix("c"))

    return sorted(
        (name for name in names if name.startswith("part-")), key=parse_counters
    )


def _commit_with_hadoop(folder: Location, target: str) -> None:
    folder.concatenate(_parts(folder.names())).move_to(Location(folder.spark, target))


def _commit_on_executors(files: DataFrame, staging: str) -> None:
    def commit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                _commit_with_arrow(
                    staging, f"file_no={file['file_no']}", file["target"]
                )
            yield batch

    ship_package(files.sparkSession)
    files.mapInArrow(commit_batches, files.schema).write.format("noop").mode(
        "append"
    ).save()


def _commit_with_arrow(staging: str, partition_name: str, target: str) -> None:
    """Commit a file idempotently. A marker distinguishes a retry from a pre-existing target."""
    (filesystem, staging), (_, target) = resolve_arrow_filesystem(
        staging
    ), resolve_arrow_filesystem(target)
    partition_dir = f"{staging}/{partition_name}"
    names = [
        entry.base_name
        for entry in filesystem.get_file_info(fs.FileSelector(partition_dir))
    ]
    if filesystem.get_file_info(target).type != fs.FileType.NotFound:
        if "_moving" in names:
            return
        raise FileExistsError(target)
    staged_path, *remaining_parts = parts = [
        f"{partition_dir}/{part}" for part in _parts(names)
    ]
    if remaining_parts:
        staged_path = f"{partition_dir}/joined-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(staged_path) as sink:
            for part in parts:
                with filesystem.open_input_stream(part) as source:
                    shutil.copyfileobj(source, sink)
    filesystem.open_output_stream(f"{partition_dir}/_moving").close()
    filesystem.create_dir(target.rpartition("/")[0])
    filesystem.move(staged_path, target)
