"""Reader for delimited files with a header row and multiline quoted fields.

Spark's ``multiLine`` option reads each file in a single task, regardless of its size. This reader
uses regular input splits and groups their lines into *chunks*. A chunk may start inside or outside
a quoted field, so it is summarized under both assumptions, and window functions over the summaries
resolve the actual quote state. Records that span chunk boundaries are then reassembled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    greatest,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from touchledger.functions.delimited import TAB, split_records
from touchledger.plans.scratch import materialize
from touchledger.plans.timeline import (
    Timeline,
    following,
    latest,
    previous,
    running_count,
    running_sum,
)
from touchledger.sources.files import InputFiles, file_path, split_start
from touchledger.storage import Location, map_concurrently

_LINES_PER_CHUNK = 64


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    delimiter: str = TAB,
    parse_header: Callable[[Column], Column] = lambda header: header,
    cr_ends_lines: bool = True,
) -> DataFrame:
    """Read the data records that follow each file's header.

    Returns the columns ``file``, ``record_no`` (1-based), ``record`` (raw text, with lines joined
    by LF) and ``header`` (``parse_header`` applied once per file to its first record). Empty lines
    between records are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    patterns = [InputFiles.at(spark, path).pattern for path in paths]
    line_sep = None if cr_ends_lines else "\n"
    lines = spark.read.text(patterns, lineSep=line_sep, recursiveFileLookup=True)
    chunks = materialize(_summarize_chunks(lines, delimiter))
    positions = materialize(_resolve_chunk_positions(chunks.drop("text")))

    fragments = _split_record_fragments(col("starts_inside"), delimiter)
    interior_fragments = F.slice(fragments, 2, greatest(col("pieces") - 2, lit(0)))
    interior_records = (
        chunks.join(positions.drop("first", "last"), ["file", "chunk"])
        .select(
            "file", "first_no", posexplode(interior_fragments).alias("offset", "record")
        )
        .select(
            "file", (col("first_no") + col("offset") + 1).alias("record_no"), "record"
        )
    )
    boundary_records = materialize(
        _merge_boundary_records(
            positions, _find_truncated_files(positions, cr_ends_lines)
        )
    )
    headers = boundary_records.where(col("record_no") == 0).select(
        "file", parse_header(col("record")).alias("header")
    )
    return interior_records.union(boundary_records.where(col("record_no") > 0)).join(
        headers, "file"
    )


def _find_truncated_files(positions: DataFrame, cr_ends_lines: bool) -> list[str]:
    """Return the files that end inside a quoted field with no trailing line terminator.

    The line reader does not report a missing terminator, so the last byte is checked directly.
    """
    files = [
        row.file for row in positions.where("stops_inside").select("file").collect()
    ]
    last_bytes = map_concurrently(
        lambda file: Location(positions.sparkSession, file).last_byte(), files
    )
    terminators = b"\r\n" if cr_ends_lines else b"\n"
    return [
        file
        for file, byte in zip(files, last_bytes, strict=True)
        if byte not in terminators
    ]


def _split_record_fragments(starts_in_quotes: Column, delimiter: str) -> Column:
    """Split a chunk into records, of which the first and last may be partial.

    An opening quote is prepended if the chunk starts inside a quoted field.
    """
    return split_records(
        concat(when(starts_in_quotes, '"').otherwise(""), "text"), delimiter
    )


def _summarize_chunks(lines: DataFrame, delimiter: str) -> DataFrame:
    """Group lines into chunks of ``text`` and summarize each for both initial quote states.

    The ``outside`` and ``inside`` summaries assume the chunk starts outside or inside quotes.
    """

    def summarize_fragments(fragments: Column) -> Column:
        last_fragment = get(fragments, size(fragments) - 1)
        return struct(
            size(fragments).alias("pieces"),
            get(fragments, 0).alias("first"),
            last_fragment.alias("last"),
            # The chunk's trailing newline is part of a record only if a quote is still open.
            coalesce(last_fragment.endswith("\n"), lit(False)).alias("ends_inside"),
        )

    line_id = monotonically_increasing_id().alias("line_id")
    sorted_lines = sort_array(collect_list(struct("line_id", "value")))["value"]
    quote_states = {"outside": False, "inside": True}
    return (
        lines.select(
            file_path().alias("file"), split_start().alias("split"), line_id, "value"
        )
        .groupBy(expr(f"line_id DIV {_LINES_PER_CHUNK}").alias("part"), "split", "file")
        .agg(concat(array_join(sorted_lines, "\n"), lit("\n")).alias("text"))
        .select("file", struct("split", "part").alias("chunk"), "text")
        .withColumn("text", make_valid_utf8("text"))
        .withColumns(
            {
                name: _split_record_fragments(lit(in_quotes), delimiter)
                for name, in_quotes in quote_states.items()
            }
        )
        .withColumns({name: summarize_fragments(col(name)) for name in quote_states})
    )


def _resolve_chunk_positions(summaries: DataFrame) -> DataFrame:
    """Resolve each chunk's initial quote state, matching summary and first record number.

    A chunk either sets the quote state regardless of its initial state (``settled``), toggles it
    (``flips``), or leaves it unchanged. The state after any chunk is therefore the last state that
    was set, toggled once for each toggling chunk since.
    """
    opens_quote = col("outside.ends_inside")
    stays_open = col("inside.ends_inside")
    has_odd_toggles = col("flips") % 2 == 1
    ends_in_quotes = coalesce("settled", lit(False)) != has_odd_toggles
    summary = when(col("starts_inside"), col("inside")).otherwise(col("outside"))
    completed_count = summary["pieces"] - ends_in_quotes.cast("int")
    resolved = (
        Timeline.of(summaries, ["file"], ["chunk"])
        .scan(
            flips=running_count(opens_quote & ~stays_open),
            followed=following(lit(True)),
        )
        .scan(
            settled=latest(
                when(opens_quote == stays_open, opens_quote != has_odd_toggles)
            )
        )
        .scan(starts_inside=previous(ends_in_quotes))
        .scan(ended=running_sum(completed_count))
    )
    return resolved.rows.select(
        "file",
        "chunk",
        "starts_inside",
        (ends_in_quotes & col("followed").isNull()).alias("stops_inside"),
        (col("ended") - completed_count).alias("first_no"),
        *(summary[name].alias(name) for name in ("pieces", "first", "last")),
    )


def _merge_boundary_records(
    positions: DataFrame, truncated_files: list[str]
) -> DataFrame:
    """Reassemble complete records from the first and last fragments of each chunk."""
    first_fragment = substr("first", when(col("starts_inside"), 2).otherwise(1))
    is_last = col("is_last")
    fragment_count = col("pieces")
    sorted_fragments = sort_array(collect_list(struct("chunk", "piece")))["piece"]
    ends_file = col("stops_inside") & ((is_last == 1) | (fragment_count == 1))
    trim_length = (ends_file & col("file").isin(truncated_files)).cast("int")
    return (
        positions.select(
            "*", posexplode(array(first_fragment, "last")).alias("is_last", "piece")
        )
        .where(is_last < fragment_count)
        .withColumn("piece", left("piece", length("piece") - trim_length))
        .groupBy(
            "file",
            (col("first_no") + is_last * (fragment_count - 1)).alias("record_no"),
        )
        .agg(array_join(sorted_fragments, "").alias("record"))
    )
