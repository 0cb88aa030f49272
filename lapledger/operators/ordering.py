"""Skew-resistant row numbers, ranks and running totals for groups of any size.

A window partitioned by a key sends each group to one task. This module instead range-partitions
the rows into slices of about equal size, using sampled quantiles as boundaries even if they split
a group. One shuffle sends each slice to its task, windows run within a slice, and the few groups
that cross a boundary are corrected using one summary row per slice. A larger input gets more
slices, not larger ones. There is only one boundary and one summary row per task, so they can be
broadcast.

Sort order is ascending with nulls first, and a null key is treated as a regular group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.functions import ColumnOrName, as_column
from lapledger.operators.grouping import estimate_num_partitions
from lapledger.operators.joins import join_lookup

_SLICE_COLUMN = "_slice"
_FROM_END_COLUMN = "_from_end"
_SAMPLES_PER_SLICE = 32


class Fold(Protocol):
    """A window aggregate, usually over preceding rows, that can be merged across slices."""

    def within_slice(self, window: WindowSpec) -> Column:
        """Compute the window aggregate using only the rows in the current slice."""

    def of_slice(self) -> Column:
        """Compute the partial aggregate of all of a group's rows in one slice."""

    def across_slices(self, partial_agg: Column, window: WindowSpec) -> Column:
        """Merge per-slice partial aggregates into the carry-over for the current slice."""

    def combine(self, carry: Column, local: Column) -> Column:
        """Merge the carry-over, which may be null, with the local aggregate."""


@dataclass(frozen=True)
class _Reduction:
    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def within_slice(self, window: WindowSpec) -> Column:
        return self.across_slices(self.value, window)

    def of_slice(self) -> Column:
        return self.aggregate(self.value)

    def across_slices(self, partial_agg: Column, window: WindowSpec) -> Column:
        return self.aggregate(partial_agg).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


@dataclass(frozen=True)
class _GroupTotal:
    value: Column

    def within_slice(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(_unbounded_window(window))

    def of_slice(self) -> Column:
        return F.sum(self.value)

    def across_slices(self, partial_agg: Column, window: WindowSpec) -> Column:
        return F.sum(partial_agg).over(_unbounded_window(window))

    def combine(self, carry: Column, local: Column) -> Column:
        return F.coalesce(carry, local)


@dataclass(frozen=True)
class _Latest:
    value: Column
    count: int

    def within_slice(self, window: WindowSpec) -> Column:
        return F.collect_list(self.value).over(window.rowsBetween(-self.count, -1))

    def of_slice(self) -> Column:
        tail = F.when(
            F.col(_FROM_END_COLUMN) < self.count,
            F.struct(_FROM_END_COLUMN, self.value.alias("value")),
        )
        return F.sort_array(F.collect_list(tail), asc=False)["value"]

    def across_slices(self, partial_agg: Column, window: WindowSpec) -> Column:
        return F.flatten(
            F.collect_list(partial_agg).over(window.rowsBetween(-self.count, -1))
        )

    def combine(self, carry: Column, local: Column) -> Column:
        newest_first = F.reverse(F.concat(carry, local))
        return F.coalesce(F.reverse(F.slice(newest_first, 1, self.count)), local)


def sum_preceding(value: ColumnOrName) -> Fold:
    """Sum ``value`` over the preceding rows, returning 0 if there are none."""
    return _Reduction(
        as_column(value), F.sum, lambda a, b: _null_to_zero(a) + _null_to_zero(b)
    )


def group_total(value: ColumnOrName) -> Fold:
    """Sum ``value`` over all rows of the group."""
    return _GroupTotal(as_column(value))


def count_preceding(condition: Column | None = None) -> Fold:
    """Count the preceding rows, optionally only those that satisfy ``condition``."""
    return sum_preceding(F.lit(1) if condition is None else condition.cast("int"))


def min_preceding(value: ColumnOrName) -> Fold:
    """Compute the minimum non-null ``value`` over the preceding rows."""
    return _Reduction(as_column(value), F.min, F.least)


def last_n_preceding(count: int, *columns: str) -> Fold:
    """Collect the last ``count`` preceding rows at most, oldest first, as ``columns`` structs."""
    return _Latest(F.struct(*columns), count)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_stored: int | None = None,
    **folds: Fold,
) -> DataFrame:
    """Add one column per fold, aggregating the preceding rows of the same group.

    ``order_by`` must be unique within a group. The input is scanned three times, so it is
    materialized first. If it already derives row by row from a materialized table, pass its row
    count as ``n_stored`` to skip that step.
    """
    slices = _Slices(df, [*keys, *order_by], n_stored)
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    group_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    local_cols = []
    partial_aggs = []
    carry_cols = []
    output_cols = []
    for name, fold in folds.items():
        local_cols.append(fold.within_slice(slice_window).alias(name))
        partial_aggs.append(fold.of_slice().alias(name))
        carry_cols.append(
            fold.across_slices(F.col(name), group_window).alias(f"_carried_{name}")
        )
        output_cols.append(
            fold.combine(F.col(f"_carried_{name}"), F.col(name)).alias(name)
        )
    slice_keys = [*keys, _SLICE_COLUMN]
    # Spark prunes this window unless a fold needs the last rows of a slice.
    from_end = (
        F.row_number().over(
            Window.partitionBy(slice_keys).orderBy(*map(F.desc, order_by))
        )
        - 1
    )
    boundary_df = slices.at_cuts(keys).withColumn(_FROM_END_COLUMN, from_end)
    carry_df = (
        boundary_df.groupBy(slice_keys)
        .agg(*partial_aggs)
        .select(*slice_keys, *carry_cols)
    )
    joined = join_lookup(
        slices.rows.select("*", *local_cols), F.broadcast(carry_df), slice_keys, "left"
    )
    return joined.select(*df.columns, *output_cols)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group. ``order_by`` must be unique within a group."""
    counted = with_running_aggregates(
        df, keys, order_by, **{output_col: count_preceding()}
    )
    return counted.withColumn(output_col, F.col(output_col) + 1)


def with_rank_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add the counts needed to derive any kind of rank by ``value_col`` within a group.

    Adds ``n_lower`` and ``n_higher``, the number of rows with a strictly lower or higher value;
    ``n_tied``, the number with the same value, including the row itself; and ``tie_no``, its row
    number among those, ordered by ``tiebreakers``. Even a very large tie is spread across tasks.
    """
    tie_keys = [*keys, value_col]
    slices = _Slices(df, [*tie_keys, *tiebreakers])
    ranked = _with_number_and_size(
        slices.rows, slices, keys, [value_col, *tiebreakers], "_group"
    )
    ranked = _with_number_and_size(ranked, slices, tie_keys, tiebreakers, "_tie")
    n_lower = F.col("_group_no") - F.col("_tie_no")
    return ranked.select(
        *df.columns,
        n_lower.alias("n_lower"),
        (F.col("_group_size") - F.col("_tie_size") - n_lower).alias("n_higher"),
        F.col("_tie_size").alias("n_tied"),
        F.col("_tie_no").alias("tie_no"),
    )


def sort_with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort globally and prepend a 1-based row number column, using a single shuffle."""
    # Breaking ties by source partition lets a range boundary split a long run of equal rows.
    sorted_df = df.withColumn(_SLICE_COLUMN, F.spark_partition_id()).orderBy(
        *order_by, _SLICE_COLUMN
    )
    sliced = scratch.checkpoint(
        sorted_df.withColumns(
            {_SLICE_COLUMN: F.spark_partition_id(), output_col: _index_in_partition()}
        )
    )
    sizes = dict(sliced.groupBy(_SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = F.get(F.lit(list(offsets)), F.col(_SLICE_COLUMN))
    return sliced.select((offset + F.col(output_col)).alias(output_col), *df.columns)


class _Slices:
    """Materialized rows, range-partitioned into slices. Boundaries affect only load balance."""

    def __init__(
        self, df: DataFrame, order_by: Sequence[str], n_stored: int | None = None
    ):
        self._spark = df.sparkSession
        if n_stored is None:
            snapshot = scratch.snapshot(df, n=F.count("*"))
            self._scan = lambda: snapshot.rows
            self._n_rows = snapshot.figures["n"]
        else:
            self._scan, self._n_rows = lambda: df, n_stored
        self._n_slices = estimate_num_partitions(self._spark, self._n_rows)
        self._place = F.struct(*order_by)
        self._cuts = self._quantiles(self._place)

    @property
    def rows(self) -> DataFrame:
        """All rows with their slice id, repartitioned to one slice per partition."""
        return self._with_slice(self._scan()).repartitionById(
            self._n_slices, _SLICE_COLUMN
        )

    def at_cuts(self, keys: Sequence[str]) -> DataFrame:
        """Return the rows of groups that may span slices, at most one group per boundary."""
        boundaries = self._spark.range(0, 1, numPartitions=1).select(
            F.inline(self._cuts)
        )
        boundary_df = join_lookup(
            self._scan(), F.broadcast(boundaries.select(*keys)), keys, "semi"
        )
        return self._with_slice(boundary_df)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign slice ids by binary search over the boundaries.

        Each step is a separate projection, as Spark generates code for those but not for lambdas.
        """
        df = df.withColumn(_SLICE_COLUMN, F.lit(0))
        n_below = F.col(_SLICE_COLUMN)
        for power in reversed(range((self._n_slices - 1).bit_length())):
            stride = 1 << power
            is_above = F.get(self._cuts, n_below + (stride - 1)) < self._place
            df = df.withColumn(
                _SLICE_COLUMN, F.when(is_above, n_below + stride).otherwise(n_below)
            )
        return df

    def _quantiles(self, sort_key: Column) -> Column:
        """Return sampled boundaries as a sorted array literal shorter than the slice count."""
        fraction = min(1.0, _SAMPLES_PER_SLICE * self._n_slices / max(1, self._n_rows))
        sorted_keys = F.sort_array(F.collect_list(sort_key)).alias("places")
        sample = self._scan().sample(fraction, seed=0).agg(sorted_keys)
        step = F.ceil(F.size("places") / self._n_slices)
        boundaries = F.filter(
            "places", lambda _, index: (index > 0) & (index % step == 0)
        )
        (boundaries_json,) = sample.select(F.to_json(boundaries)).first()
        return F.sort_array(
            F.from_json(F.lit(boundaries_json), sample.schema["places"].dataType)
        )


def _with_number_and_size(
    df: DataFrame,
    slices: _Slices,
    keys: Sequence[str],
    order_by: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Add the row number per group as ``<prefix>_no`` and the group size as ``<prefix>_size``."""
    slice_keys = [*keys, _SLICE_COLUMN]
    slice_window = Window.partitionBy(slice_keys).orderBy(*order_by)
    full_window = _unbounded_window(slice_window)
    local_df = df.withColumns(
        {"_no": F.row_number().over(slice_window), "_n": F.count("*").over(full_window)}
    )

    group_window = Window.partitionBy(*keys)
    size = F.col("count")
    sizes = slices.at_cuts(keys).groupBy(slice_keys).count()
    other_slice_counts = sizes.select(
        *slice_keys,
        (F.sum(size).over(group_window.orderBy(_SLICE_COLUMN)) - size).alias(
            "_n_earlier"
        ),
        (F.sum(size).over(group_window) - size).alias("_n_elsewhere"),
    )
    return join_lookup(
        local_df, F.broadcast(other_slice_counts), slice_keys, "left"
    ).select(
        *df.columns,
        (F.col("_no") + _null_to_zero("_n_earlier")).alias(f"{prefix}_no"),
        (F.col("_n") + _null_to_zero("_n_elsewhere")).alias(f"{prefix}_size"),
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _index_in_partition() -> Column:
    # The lower 33 bits of this id are the 0-based row index within the partition.
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def _null_to_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))
