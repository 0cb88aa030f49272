"""Top-N, maximum and minimum rows per group. Every task reduces its rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.functions import ColumnOrName
from lapledger.operators.joins import salted_join, with_prefix


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group when sorted by ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans the filter as a group limit on both sides of the shuffle, so a hot key shuffles at
    most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def value_at_max(value: ColumnOrName, measure: ColumnOrName, tiebreaker: str) -> Column:
    """Aggregate to ``value`` at the maximum ``measure``. Null is lowest; the lowest id wins ties."""
    return F.max_by(value, F.struct(measure, F.bitwise_not(tiebreaker)))


def value_at_min(value: ColumnOrName, measure: ColumnOrName, tiebreaker: str) -> Column:
    """Aggregate to ``value`` at the minimum ``measure``. Null is lowest; the lowest id wins ties."""
    return F.min_by(value, F.struct(measure, tiebreaker))


def compute_group_bounds(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Return ``max_<measure>`` and ``min_<measure>`` per group; null if it has only nulls."""
    return df.groupBy(*keys).agg(
        F.max(measure).alias(f"max_{measure}"), F.min(measure).alias(f"min_{measure}")
    )


def join_on_bound(
    bounds: DataFrame, bound_col: str, df: DataFrame, measure: str
) -> DataFrame:
    """Join each row of ``bounds`` to the rows of ``df`` whose ``measure`` equals its ``bound_col``.

    All ties are kept, so a value shared by many groups and many rows fans out. ``bounds`` has one
    row per group, so it skips the shuffle that counts duplicates.
    """
    keyed = bounds.withColumn(measure, F.col(bound_col))
    return salted_join(keyed, df, [measure], may_repeat=(False, True))


def join_roles(keys: Sequence[str], **roles: DataFrame) -> DataFrame:
    """Join two DataFrames on ``keys``, prefixing other columns with ``<role>_``; ties fan out."""
    left, right = (with_prefix(df, f"{role}_", keep=keys) for role, df in roles.items())
    return salted_join(left, right, keys)
