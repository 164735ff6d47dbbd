"""Window functions that preserve parallelism when the partition key is skewed.

``Window.partitionBy("ip")`` sends all of a proxy's rows to one task, and adaptive query execution
cannot split it. A :class:`Timeline` splits such hot keys into consecutive *slices* of similar size:

1. A row count per key finds the keys larger than a slice. Only their rows are materialized and
   sampled for boundaries. These use the full sort key, so even rows with one timestamp are split.
2. The window is evaluated per (key, slice).
3. Each slice of a hot key is also aggregated to one summary row. A window over the summaries
   computes the contribution of the other slices, which is added back with a broadcast join.

Results are identical to those of a regular window. Sampling affects only the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from touchledger.plans.scratch import materialize
from touchledger.plans.sizing import is_small, get_shuffle_parallelism, reads_text

MIN_SLICE_ROWS_SETTING = "spark.touchledger.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 2000

# Limits the number of slice boundaries embedded in a plan and of summary rows broadcast.
MAX_SLICES = 32_768
_SLICES_PER_TASK = 8
_SAMPLED_ROWS_PER_SLICE = 16

_SLICE = "_slice"
_IS_SLICED = "_is_cut"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice.

    Attributes:
        inside: evaluates the function within one slice.
        summary: aggregates a slice to one value, given the rows' sort key.
        outside: computes the other slices' contribution, given their summaries and a window.
        merge: combines the ``inside`` and ``outside`` values. The latter is null for unsliced keys.
        finish: converts the merged value to the final result.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    outside: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = coalesce
    finish: Callable[[Column], Column] = lambda value: value


def _frame_up_to(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return _frame_up_to(window, Window.unboundedFollowing)


def latest(value: Column) -> WindowMeasure:
    """Build a measure for the last non-null value at or before each row (forward fill)."""
    return WindowMeasure(
        inside=lambda window: F.last(value, ignorenulls=True).over(
            _frame_up_to(window, 0)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        outside=lambda last, window: F.last(last, ignorenulls=True).over(
            _frame_up_to(window, -1)
        ),
    )


def running_sum(value: Column) -> WindowMeasure:
    """Build a measure for the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        inside=lambda window: F.sum(value).over(_frame_up_to(window, 0)),
        summary=lambda sort_key: F.sum(value),
        outside=lambda subtotal, window: F.sum(subtotal).over(_frame_up_to(window, -1)),
        merge=lambda slice_sum, prior_sum: coalesce(slice_sum + prior_sum, slice_sum),
    )


def running_count(condition: Column | None = None) -> WindowMeasure:
    """Build a measure for the cumulative count of matching rows, including the current row."""
    return running_sum(lit(1) if condition is None else when(condition, 1).otherwise(0))


def _offset_measure(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    wrapped = struct(value.alias("value"))
    return WindowMeasure(
        inside=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        outside=lambda boundary_row, window: offset_fn(boundary_row).over(window),
        finish=lambda adjacent_row: adjacent_row["value"],
    )


def previous(value: Column) -> WindowMeasure:
    """Build a lag measure: the previous row's value, or null on a key's first row."""
    return _offset_measure(value, lag, max_by)


def following(value: Column) -> WindowMeasure:
    """Build a lead measure: the next row's value, or null on a key's last row."""
    return _offset_measure(value, lead, min_by)


def overall(agg_fn: Callable[[Column], Column], value: Column) -> WindowMeasure:
    """Build a measure that applies ``F.sum``, ``F.min`` or ``F.max`` over all rows of a key."""
    return WindowMeasure(
        inside=lambda window: agg_fn(value).over(_unbounded_frame(window)),
        summary=lambda sort_key: agg_fn(value),
        outside=lambda partial, window: agg_fn(partial).over(_unbounded_frame(window)),
        merge=lambda slice_agg, key_agg: coalesce(key_agg, slice_agg),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered, ready for any number of :meth:`scan` calls.

    Example::

        visits = Timeline.of(hits, ["ip"], ["hit_time", "hit_seq"])
        numbered = visits.scan(hit_no=running_count(), prev_page=previous(F.col("page"))).rows
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    is_cut: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Build a timeline partitioned by ``keys`` and sorted by ``order`` ascending, nulls first.

        Keys must not be null, and ``order`` must be unique within a key. Pass only the required
        columns. Input from text files is materialized once, since every pass over it would
        otherwise reparse entire lines.
        """
        keys, order = tuple(keys), tuple(order)
        if is_small(df):
            return cls(df, keys, order)
        df = materialize(df) if reads_text(df) else df
        hot_keys, rows_per_slice = _find_hot_keys(df, keys)
        if not hot_keys:
            return cls(df, keys, order)
        hashed = df.withColumn("_key", xxhash64(*keys))
        is_hot = expr(f"_key IN ({', '.join(f'{key}L' for key in hot_keys)})")
        skewed = materialize(hashed.where(is_hot).drop("_key"))
        sliced = _with_slices(
            skewed,
            keys,
            order,
            _sample_slice_boundaries(skewed, keys, order, rows_per_slice),
        )
        unsliced = hashed.where(~is_hot).select(*df.columns, lit(False), lit(0))
        return cls(sliced.union(unsliced), keys, order, is_cut=True)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including all columns added by scans."""
        return self._rows.drop(_SLICE, _IS_SLICED) if self.is_cut else self._rows

    def where(self, condition: Column) -> Timeline:
        """Filter the rows for subsequent scans, without another shuffle."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **measures: WindowMeasure) -> Timeline:
        """Add one column per measure.

        Chained scans share one shuffle and one sort of all rows. Each scan also makes a separate
        pass over the materialized hot-key rows to summarize their slices.
        """
        # The flag adds no groups, but lets the summaries filter out unsliced keys before a shuffle.
        partition_cols = (
            [*self._keys, _SLICE, _IS_SLICED] if self.is_cut else self._keys
        )
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = self._rows.withColumns(
            {name: m.inside(window) for name, m in measures.items()}
        )
        if self.is_cut:
            merged = {
                name: m.merge(col(name), col("_outside")[name])
                for name, m in measures.items()
            }
            df = df.join(
                broadcast(self._outside(measures)), [*self._keys, _SLICE], "left"
            )
            df = df.withColumns(merged).drop("_outside")
        results = {name: m.finish(col(name)) for name, m in measures.items()}
        return replace(self, _rows=df.withColumns(results))

    def _outside(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute cross-slice values: one row per hot-key slice, so at most two per boundary."""
        sort_key = struct(*self._order)
        summaries = (
            self._rows.where(_IS_SLICED)
            .groupBy(*self._keys, _SLICE)
            .agg(*(m.summary(sort_key).alias(name) for name, m in measures.items()))
        )
        window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        cross_slice_cols = [
            m.outside(col(name), window).alias(name) for name, m in measures.items()
        ]
        return materialize(
            summaries.select(
                *self._keys, _SLICE, struct(*cross_slice_cols).alias("_outside")
            )
        )


def _sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a global sort key from the key hash followed by the ``order`` columns."""
    return struct(xxhash64(*keys).alias("_key"), *order)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[list[int], int]:
    """Return the hashes of keys that exceed the target rows per slice, along with that target."""
    spark = df.sparkSession
    num_slices = min(get_shuffle_parallelism(spark) * _SLICES_PER_TASK, MAX_SLICES)
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    counts = df.select(xxhash64(*keys).alias("key")).rollup("key").count()
    top_counts = dict(
        counts.where(col("count") > min_rows)
        .orderBy(desc("count"))
        .take(num_slices + 1)
    )
    rows_per_slice = max(min_rows, top_counts.pop(None, 0) // num_slices + 1)
    return [
        key for key, count in top_counts.items() if count > rows_per_slice
    ], rows_per_slice


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_slice: int
) -> list[str]:
    """Sample slice boundaries and return them in sort order as JSON strings."""
    stride = min(_SAMPLED_ROWS_PER_SLICE, rows_per_slice)
    sampled = df.sample(stride / rows_per_slice, seed=0).select(
        _sort_key(keys, order).alias("place")
    )
    rank = row_number().over(Window.partitionBy("place._key").orderBy("place"))
    ranked = sampled.select("place._key", rank.alias("rank"), to_json("place"))
    boundary_rows = ranked.where(col("rank") % stride == 0).collect()
    return [boundary for _, _, boundary in sorted(boundary_rows)]


def _with_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: list[str]
) -> DataFrame:
    """Flag rows as sliced and assign each a slice ID: the number of boundaries below its sort key.

    The ID is found by binary search, unrolled so that it stays in generated code. Each search level
    is one array literal, embedded in the plan as JSON to support any ``order`` column types.
    """
    slice_id = col(_SLICE)
    df = df.withColumns(
        {_IS_SLICED: lit(True), _SLICE: lit(0), "_place": _sort_key(keys, order)}
    )
    level_type = ArrayType(df.schema["_place"].dataType)
    for bit in reversed(range(len(boundaries).bit_length())):
        level_json = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        boundary = get(from_json(lit(f"[{level_json}]"), level_type), slice_id)
        is_above = when(boundary < col("_place"), 1).otherwise(0)
        df = df.withColumn(_SLICE, slice_id * 2 + is_above)
    return df.drop("_place")
