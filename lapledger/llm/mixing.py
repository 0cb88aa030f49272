"""Mix sources to target weights, in shards that are each representative of the whole mix.

Each source contributes full epochs of its documents, plus a seeded sample for the remainder of its
target. That stream is split into blocks of words, and the block count is the source's quota. A
binary tree over the output shards then splits all quotas at once: each node draws its left child's
allocation from the multivariate hypergeometric distribution. This is equivalent to a global shuffle
of the blocks and meets every quota exactly. Each shard takes its own range of a permutation of
each source's blocks, and shuffles their documents locally.

Planning uses only ids and sizes. Document text is shuffled only after planning is complete.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.corpus import wrap_documents, join_documents, save
from lapledger.llm.expressions import split_words
from lapledger.llm.tasks import rows_to_columns, map_groups
from lapledger.operators.joins import join_lookup
from lapledger.operators.ordering import (
    count_preceding,
    sum_preceding,
    with_running_aggregates,
)

# NumPy's sampler requires fewer than a billion items, so very large mixes use larger blocks.
_MAX_BLOCKS = 500_000_000

# One task expands this many levels of the tree, to at most 64 nodes.
_LEVELS_PER_TASK = 6

_ALLOCATION_SCHEMA = "first_shard bigint, end_shard bigint, source string, first_draw bigint, n_draws bigint"


class Mix:
    """A plan for mixing ``docs`` by ``source`` according to ``weights``.

    ``weights`` has ``source`` and ``weight`` columns. Null is a valid source, and sources without a
    positive weight are excluded. A budget of ``size_factor`` times the corpus word count is split
    among the sources by weight. Each source is capped at ``max_epochs`` times its own word count;
    the excess is redistributed among the rest.

    Documents are never split, so a source misses its target by at most half a document. Documents
    without words, including null texts, are never sampled. Duplicate rows are separate documents.
    The same rows and ``seed`` produce the same mix, regardless of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        size_factor: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
        block_words: int = 2048,
        shard_blocks: int = 512,
    ):
        if (
            size_factor < 0
            or seed < 0
            or min(max_epochs, block_words, shard_blocks) < 1
        ):
            raise ValueError(
                "sizes and epochs must be positive, and the seed not negative"
            )
        size = F.size(split_words("doc.text")).cast("bigint").alias("size")
        row_no = F.monotonically_increasing_id().alias("row_no")
        self._docs = docs
        self._sizes = save(
            wrap_documents(docs).select("key", "doc.source", size, row_no),
            n=F.sum("size"),
        )
        n_words = size_factor * (self._sizes.figures["n"] or 0)
        block_words = max(block_words, math.ceil(n_words / _MAX_BLOCKS))

        targets = _compute_source_targets(
            self._sizes.rows, weights, n_words, max_epochs
        )
        quota = F.ceil(F.col("target") / block_words)
        self._sources = save(targets.withColumn("quota", quota), n=F.sum("quota"))
        n_blocks = self._sources.figures["n"] or 0
        self._blocks = assign_blocks_to_shards(
            self._sources.rows, n_blocks, shard_blocks, seed
        )
        sampled = _sample_documents(
            self._sizes.rows, self._sources.rows, max_epochs, block_words, seed
        )
        self._placed = join_lookup(sampled, self._blocks, ["source", "block"])

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken``."""
        doc_usage = self._placed.groupBy("row_no").agg(
            F.sum("size").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        df = join_lookup(self._sizes.rows, self._sources.rows, ["source"]).join(
            doc_usage, "row_no", "left"
        )
        return df.select(
            *("key.doc_id", "size", "source_size", "target"),
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
            F.coalesce("shards", F.array()).alias("shards"),
        )

    def documents(self) -> DataFrame:
        """Return the mix as ``shard``, ``epoch`` and the input row ``doc``, shuffled within shards."""
        df = join_documents(
            self._docs, self._placed.select("key", "shard", "epoch", "turn")
        )
        shuffled = df.repartition("shard").sortWithinPartitions("shard", "turn")
        return shuffled.select("shard", "epoch", "doc")


def assign_blocks_to_shards(
    quotas: DataFrame, n_blocks: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each ``block`` within the ``quota`` of each ``source`` to exactly one ``shard``.

    The quotas must sum to ``n_blocks``. All shards but the last get ``shard_blocks`` blocks.
    """
    n_shards = max(1, -(-n_blocks // shard_blocks))
    quotas = quotas.filter("quota > 0")
    root = {"first_shard": 0, "end_shard": n_shards, "first_draw": 0}
    allocations = quotas.select("source", F.col("quota").alias("n_draws")).withColumns(
        {name: F.lit(value).cast("bigint") for name, value in root.items()}
    )
    split = partial(_split_node, shard_blocks, seed)
    for _ in range(0, (n_shards - 1).bit_length(), _LEVELS_PER_TASK):
        allocations = map_groups(
            [allocations], ["first_shard"], split, _ALLOCATION_SCHEMA
        )
    draw_index = F.expr("explode(sequence(first_draw, first_draw + n_draws - 1))")
    draws = allocations.select(
        "source", draw_index.alias("draw"), F.col("first_shard").alias("shard")
    )
    # Materialize the draws, or Spark estimates their size from the sources and broadcasts them.
    draws = save(draws).rows

    blocks = quotas.select(
        "source", F.expr("explode(sequence(0, quota - 1))").alias("block")
    )
    hashed = blocks.withColumn("lot", F.xxhash64(F.lit(seed), "source", "block"))
    permuted = with_running_aggregates(
        hashed, ["source"], ["lot", "block"], draw=count_preceding()
    )
    return join_lookup(permuted, draws, ["source", "draw"]).select(
        "source", "block", "shard"
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, n_words: float, max_epochs: int
) -> DataFrame:
    """Compute targets by raising the words per unit weight until uncapped sources fill the budget."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = save(join_lookup(sources, source_weights, ["source"], "left")).rows
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * rate
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        rate = max(rate, (n_words - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped
    return sources.select(
        "source", "source_size", F.least(cap, weight * rate).alias("target")
    )


def _sample_documents(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Return one row per document occurrence whose midpoint falls within its source's target.

    A seeded hash splits documents into selected and unselected sets for the final, partial epoch,
    except that a document too long for the smaller set goes to the larger. Selected documents come
    first, with the shortest on both sides of the boundary, so the cutoff is close to the target.
    """
    hashed = sizes.filter("size > 0").withColumn("lot", F.xxhash64(F.lit(seed), "key"))
    size = F.col("size")
    words_before = sum_preceding("size")
    permuted = with_running_aggregates(
        hashed, ["source"], ["lot", "row_no"], before=words_before
    )
    sample_words = F.col("target") % F.col("source_size")
    unused_words = F.col("source_size") - sample_words
    is_selected = F.when(
        size > F.least(sample_words, unused_words), sample_words > unused_words
    ).otherwise(F.col("before") + size / 2 < sample_words)
    sort_key = F.when(is_selected, -size).otherwise(size)
    keyed = (
        join_lookup(permuted, sources, ["source"])
        .withColumn("place", sort_key)
        .drop("before")
    )
    stream = with_running_aggregates(
        keyed, ["source"], ["place", "lot", "row_no"], before=words_before
    )
    occurrences = stream.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    start = F.col("epoch") * F.col("source_size") + F.col("before")
    return occurrences.filter(start + F.col("size") / 2 < F.col("target")).select(
        *("key", "row_no", "source", "size", "epoch"),
        F.call_function("div", start, F.lit(block_words)).alias("block"),
        F.xxhash64("lot", start).alias("turn"),
    )


def _split_node(shard_blocks: int, seed: int, node: pa.Table) -> list:
    """Split a node's draws among its descendants, assigning each one a range per source."""
    node = node.sort_by("source")
    sources = node["source"].to_pylist()

    def split_range(
        first: int, end: int, starts: np.ndarray, counts: np.ndarray, levels: int
    ):
        if end - first == 1 or not levels:
            for index in np.flatnonzero(counts):
                yield first, end, sources[index], starts[index], counts[index]
            return
        middle = (first + end) // 2
        rng = np.random.default_rng([seed, first, end])
        left_counts = rng.multivariate_hypergeometric(
            counts, (middle - first) * shard_blocks
        )
        yield from split_range(first, middle, starts, left_counts, levels - 1)
        yield from split_range(
            middle, end, starts + left_counts, counts - left_counts, levels - 1
        )

    shard_range = (node[name][0].as_py() for name in ("first_shard", "end_shard"))
    draws = (node[name].to_numpy() for name in ("first_draw", "n_draws"))
    return rows_to_columns(split_range(*shard_range, *draws, _LEVELS_PER_TASK))
