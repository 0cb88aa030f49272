"""Consecutive runs, interval overlaps and as-of joins over lap numbers or time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.functions import ColumnOrName, as_column, all_not_null
from lapledger.operators.grouping import estimate_num_partitions
from lapledger.operators.ordering import count_preceding, with_running_aggregates


def group_consecutive_runs(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> GroupedData:
    """Group rows into maximal runs of consecutive ``sequence_col`` values (gaps and islands).

    Values must be unique within a group, so their range bounds the window size.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(sequence_col))
    return df.withColumn("run", F.col(sequence_col).cast("bigint") - row_num).groupBy(
        *keys, "run"
    )


def sessionize_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: ColumnOrName,
    end: ColumnOrName,
    max_gap: int,
) -> DataFrame:
    """Add a per-group session id, ``chain``, linking intervals at most ``max_gap`` apart.

    Overlapping intervals also share a session. Each group is processed in a single window
    partition, so aggregate individual events into time buckets first.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = F.coalesce(as_column(start) - prev_max_end > max_gap, F.lit(True))
    flagged = intervals.withColumn("chain", is_new_session.cast("int"))
    return flagged.withColumn("chain", F.sum("chain").over(window))


def with_overlap_counts(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """For each non-empty interval ``[start, end)``, count the others in its group that overlap it.

    Adds ``n_open``, the number active at its start, and ``n_overlapping``, the number that overlap
    it at any point. No pairs are generated: both are derived from running counts of starts and
    ends, which are spread across tasks of bounded size however dense a group is.
    """
    with_ids = intervals.withColumn("_span", F.monotonically_increasing_id())
    snapshot = scratch.snapshot(with_ids, n=F.count("*"))
    # Sweep-line order at equal times: ends, then starts, then a count query per new interval.
    events = F.posexplode(F.array(end, start, start)).alias("_mark", "_at")
    is_end, is_start, is_query = (F.col("_mark") == index for index in range(3))
    running_counts = with_running_aggregates(
        snapshot.rows.select(*keys, "_span", events),
        keys,
        ["_at", "_mark", "_span"],
        n_stored=3 * snapshot.figures["n"],
        _started=count_preceding(is_start),
        _ended=count_preceding(is_end),
    )
    n_started = F.col("_started")
    n_ended = F.col("_ended")
    partial_counts = running_counts.filter(~is_start).select(
        "_span",
        F.when(is_query, n_started - n_ended).alias("n_open"),
        F.when(is_query, -n_ended).otherwise(n_started).alias("n_overlapping"),
    )
    n_partitions = estimate_num_partitions(snapshot.spark, snapshot.figures["n"])
    partial_counts, with_ids = (
        df.repartition(n_partitions, "_span") for df in (partial_counts, snapshot.rows)
    )
    overlap_aggs = (
        (F.sum(name) - 1).alias(name) for name in ("n_open", "n_overlapping")
    )
    return with_ids.join(
        partial_counts.groupBy("_span").agg(*overlap_aggs).hint("merge"), "_span"
    ).drop("_span")


def join_as_of(
    df: DataFrame, updates: DataFrame, keys: Sequence[str], day_col: str, state_col: str
) -> DataFrame:
    """As-of join: add the maximum ``state_col`` among the same key's updates from earlier days.

    ``state_col`` is typically a struct whose first field is the update time. Both sides are
    aggregated to one row per key and day before the join, so the number of days bounds the window
    size. Rows with a null key or day get a null state.
    """
    lookup_keys = df.select(*keys, day_col)
    timeline = (
        updates.select(*keys, day_col, state_col)
        .unionByName(lookup_keys, allowMissingColumns=True)
        .filter(all_not_null(*keys, day_col))
        .groupBy(*keys, day_col)
        .agg(F.max(state_col).alias(state_col))
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(day_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.join(
        timeline.withColumn(state_col, F.max(state_col).over(window)),
        [*keys, day_col],
        "left",
    )


def compute_trailing_means(
    df: DataFrame,
    key: str,
    day_col: str,
    n_days: int,
    shrink: float,
    **values: ColumnOrName,
) -> DataFrame:
    """Per key and day, average each value over the key's previous ``n_days`` active days.

    The current and later days are excluded to prevent leakage, and the number of days bounds the
    window size. Each mean includes ``shrink`` extra zeros, which shrinks short histories toward
    zero. The mean is null if there is no history.
    """
    daily_aggs = [
        F.struct(F.sum(value).alias("total"), F.count(value).alias("n")).alias(name)
        for name, value in values.items()
    ]
    trailing_window = Window.partitionBy(key).orderBy(day_col).rowsBetween(-n_days, -1)

    def compute_mean(name: str) -> Column:
        total, n = (
            F.sum(f"{name}.{field}").over(trailing_window) for field in ("total", "n")
        )
        return F.try_divide(total, n + shrink).alias(name)

    daily_totals = (
        df.filter(all_not_null(key, day_col)).groupBy(key, day_col).agg(*daily_aggs)
    )
    return daily_totals.select(key, day_col, *map(compute_mean, values))
