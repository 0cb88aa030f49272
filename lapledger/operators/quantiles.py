"""Exact quantiles computed from value counts, so no task has to hold all of a group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators.ordering import (
    group_total,
    sum_preceding,
    with_running_aggregates,
)


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each value per group, as column ``n``."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("n"))


def build_distribution(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative and total counts for ``quantile``. High-cardinality groups span many tasks."""
    return with_running_aggregates(
        counts, keys, [value_col], n_lower=sum_preceding("n"), n_total=group_total("n")
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a distribution to a quantile, interpolating linearly between adjacent values.

    For integer values, medians and quartiles have no rounding error.
    """
    rank = (F.col("n_total") - 1) * probability
    lower = F.max(F.when(F.col("n_lower") <= F.floor(rank), F.col(value_col)))
    upper = F.max(F.when(F.col("n_lower") <= F.ceil(rank), F.col(value_col)))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def compute_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's exact median of ``value_col``."""
    distribution = build_distribution(
        count_values(df, keys, value_col), keys, value_col
    )
    return distribution.groupBy(*keys).agg(quantile(value_col, 0.5).alias(output_col))


def is_median_at_least(value: Column, threshold: Column) -> Column:
    """Return a sort-free aggregate that checks if the exact median is at least ``threshold``."""
    delta = value - threshold
    count_diff = F.count_if(delta >= 0) - F.count_if(delta < 0)
    middle_delta_sum = F.min(F.when(delta >= 0, delta)) + F.max(
        F.when(delta < 0, delta)
    )
    return F.when(count_diff == 0, middle_delta_sum >= 0).otherwise(count_diff > 0)
