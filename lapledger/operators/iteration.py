"""Iterate a DataFrame transformation to convergence, checkpointing its state to shared storage."""

import logging
from collections.abc import Callable
from functools import cached_property
from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.functions import is_finite
from lapledger.operators.grouping import ROWS_PER_TASK
from lapledger.session import get_shuffle_partitions

_log = logging.getLogger(__name__)

CHAINED_STEPS = 6
"""Number of steps to chain into one query when each step reads the state only once."""

MANY_LINKS = 500_000
"""Edge count above which edges are shuffled and sorted once, rather than for each step's join."""

# Enough partitions to split a high-degree node, even while the cluster has only a few of its cores.
_MIN_PARTITIONS = 8

# Summation order changes large sums by about this fraction, so they cannot converge any further.
_ROUNDING_TOLERANCE = 1e-12

# Step n uses a momentum of at least 1 - patience / n, which suits a system that takes n steps.
_MOMENTUM_PATIENCE = 20


class StoredLinks:
    """Edges from ``source`` to ``target``, materialized once because every step joins them.

    Within a ``with`` block, a large edge set is also partitioned by source and cached, so that a
    step shuffles only the state. Lost cache partitions are reloaded from storage.
    """

    def __init__(self, edges: DataFrame):
        self._stored = scratch.snapshot(edges, n=F.count("*"))
        self.count: int = self._stored.figures["n"]
        self._by_source: DataFrame | None = None

    def __enter__(self) -> "StoredLinks":
        if self.count > MANY_LINKS:
            salt = F.pmod(F.xxhash64("target"), F.coalesce("n_salts", F.lit(1)))
            salted = (
                self._beside_hubs(self.rows, "source")
                .withColumn("salt", salt)
                .drop("n_salts")
            )
            partition_keys = ["source", "salt"]
            partitioned = salted.repartition(
                self._n_tasks, *partition_keys
            ).sortWithinPartitions(partition_keys)
            self._by_source = partitioned.persist()
        return self

    def __exit__(self, *_: object) -> None:
        if self._by_source is not None:
            self._by_source.unpersist()

    @property
    def rows(self) -> DataFrame:
        """The materialized edges."""
        return self._stored.rows

    def with_sources(self, state: DataFrame) -> DataFrame:
        """Join each edge to the single row of ``state`` whose ``node`` is its source."""
        if self._by_source is None:
            # Null-safe as in ``join_lookup``, so that Spark can split a high-degree node.
            return self.rows.join(state, F.expr("source <=> node"))
        salts = F.expr("explode(sequence(0L, coalesce(n_salts, 1) - 1))")
        replicated = (
            self._beside_hubs(state, "node")
            .withColumn("node_salt", salts)
            .hint("merge")
        )
        joined = self._by_source.join(
            replicated, F.expr("source = node AND salt = node_salt")
        )
        return joined.drop("salt", "node_salt", "n_salts")

    def _beside_hubs(self, df: DataFrame, node: str) -> DataFrame:
        return df.join(F.broadcast(self._hubs.toDF(node, "n_salts")), node, "left")

    @cached_property
    def _n_tasks(self) -> int:
        """The smallest task count that keeps the cores busy and the edges per task bounded.

        Each task partially aggregates its edges by target before the shuffle. More partitions make
        that aggregation less effective, which adds shuffle cost to every step.
        """
        spark = self._stored.spark
        n_cores = max(_MIN_PARTITIONS, spark.sparkContext.defaultParallelism)
        return max(
            min(n_cores, get_shuffle_partitions(spark)),
            ceil(self.count / ROWS_PER_TASK),
        )

    @cached_property
    def _hubs(self) -> DataFrame:
        """Salt counts for nodes with over a quarter of a task's edges (at most four per task)."""
        edges_per_salt = self.count / self._n_tasks / 4
        salt_counts = self.rows.groupBy("source").agg(
            F.ceil(F.count("*") / edges_per_salt).alias("n_salts")
        )
        return scratch.materialize(salt_counts.filter("n_salts > 1"))


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_unconverged: Column,
    checkpoint_interval: int = 1,
) -> DataFrame:
    """Apply ``step`` until no row of the state satisfies ``is_unconverged``.

    Checkpointing truncates the state's lineage, so a lost executor costs only the steps since the
    last checkpoint. Unconverged rows are counted during the write, and the old checkpoint is deleted.
    """
    previous_checkpoint = None
    while True:
        for _ in range(checkpoint_interval):
            state = step(state)
        checkpoint = scratch.snapshot(state, n_unsettled=F.count_if(is_unconverged))
        _log.info("%d rows are unsettled", checkpoint.figures["n_unsettled"])
        if previous_checkpoint:
            previous_checkpoint.folder.remove()
        if not checkpoint.figures["n_unsettled"]:
            return checkpoint.rows
        state = checkpoint.rows
        previous_checkpoint = checkpoint


def solve_linear(
    unknowns: DataFrame, edges: DataFrame, start: float, momentum: float = 0.0
) -> DataFrame:
    """Solve ``value[target] = constant[target] + sum(weight * value[source])`` by iteration.

    ``unknowns`` has ``node``, ``constant`` and ``tolerance``; ``edges`` has ``source``, ``target``
    and ``weight``, and must have a spectral radius below 1 to converge. Returns ``node`` and
    ``value`` once every equation's residual is within its tolerance.

    A ``momentum`` between 0 and 1 speeds up systems whose weight matrix has real eigenvalues, as
    in least-squares problems; it is raised toward 1 if convergence is slow. A step is one
    join and one partially aggregated sum.
    """
    node, estimate = F.col("node"), F.col("guess")
    # Self-loops carry each node's constant and its own estimates into the aggregation.
    self_loops = unknowns.select(
        node.alias("source"), node.alias("target"), "constant", "tolerance"
    )
    terms = StoredLinks(edges.unionByName(self_loops, allowMissingColumns=True))
    is_self_loop = F.col("constant").isNotNull()

    value = F.sum(F.coalesce("constant", F.col("weight") * estimate))
    current_estimate, previous_estimate = (
        F.max(F.when(is_self_loop, col)) for col in (estimate, F.col("last_guess"))
    )
    tolerance = F.max("tolerance") + _ROUNDING_TOLERANCE * F.abs(value)
    divergence_error = F.raise_error(
        "The links do not shrink errors, so the iteration diverged."
    )
    aggregates = [
        F.when(is_finite(value), value).otherwise(divergence_error).alias("value"),
        (F.abs(value - current_estimate) > tolerance).alias("unsettled"),
        current_estimate.alias("last_guess"),
    ]
    target_node = F.col("target").alias("node")
    step_numbers = count(1)

    def update_estimates(state: DataFrame) -> DataFrame:
        next_estimate = value
        if momentum:
            step_momentum = max(momentum, 1 - _MOMENTUM_PATIENCE / next(step_numbers))
            next_estimate = value + step_momentum * (value - previous_estimate)
        return (
            terms.with_sources(state)
            .groupBy(target_node)
            .agg(*aggregates, next_estimate.alias("guess"))
        )

    initial_state = terms.rows.filter(is_self_loop).select(
        target_node, F.lit(start).alias("guess"), F.lit(start).alias("last_guess")
    )
    with terms:
        return iterate(
            initial_state, update_estimates, F.col("unsettled"), CHAINED_STEPS
        ).select("node", "value")
