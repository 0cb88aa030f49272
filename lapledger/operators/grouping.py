"""High-cardinality aggregations whose task size stays bounded as the input grows.

Spark sizes tasks by compressed bytes, and never creates more than the session's shuffle partitions.
Narrow rows take many times those bytes in a hash table, so here tasks are sized by row count.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.operators.joins import join_lookup
from lapledger.session import get_shuffle_partitions

ROWS_PER_TASK = 500_000
"""Target number of narrow rows for one task to hash or sort."""

# A key is hot once it has a quarter of a task's rows, which is about this many rows in the sample.
_HOT_KEY_SAMPLE_COUNT = 16


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for ``n_rows``, at least the session's shuffle partitions."""
    return max(get_shuffle_partitions(spark), ceil(n_rows / ROWS_PER_TASK))


def summarize_groups(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``aggregate(df)``, in which every aggregation must group by at least ``keys``.

    Small groups gain nothing from partial aggregation, so their rows are shuffled unaggregated,
    and only once. The few hot keys are partially aggregated first to avoid skewed tasks. They are
    detected by sampling, which affects only load balance. ``df`` should be cheap to read.
    """
    n_rows, hot_keys = _count_rows_and_find_hot_keys(df, keys)
    regular_df, skewed_df = (
        join_lookup(df, F.broadcast(hot_keys), keys, how) for how in ("anti", "semi")
    )
    regular_df = regular_df.repartition(
        estimate_num_partitions(df.sparkSession, n_rows), *keys
    )
    return aggregate(regular_df).unionByName(aggregate(skewed_df))


def _count_rows_and_find_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, DataFrame]:
    """Count rows and sample for hot keys in one pass. Unsampled rows count under a null key."""
    sample_fraction = min(1.0, 4 * _HOT_KEY_SAMPLE_COUNT / ROWS_PER_TASK)
    sampled = df.select(
        F.when(F.rand(seed=0) < sample_fraction, F.struct(*keys)).alias("key")
    )
    observation = Observation()
    counts = (
        sampled.groupBy("key").count().observe(observation, F.sum("count").alias("n"))
    )
    is_hot_key = F.col("key").isNotNull() & (F.col("count") >= _HOT_KEY_SAMPLE_COUNT)
    hot_keys = scratch.materialize(counts.filter(is_hot_key).select("key.*"))
    return observation.get["n"] or 0, hot_keys
