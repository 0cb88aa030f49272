"""Exact top-k inner product search that prunes most candidates before fully scoring them.

Vectors are sorted by descending norm and rotated onto the singular vectors of their matrix, which
concentrates their energy in the leading coordinates (after Li, Chan, Yiu and Mamoulis, 2017). By
Cauchy-Schwarz a score is at most the product of two norms, so a query stops at the first vector
too short to beat its k-th best. Before that, the partial inner product over the leading coordinates
plus the product of the residual norms prunes most candidates. The rest get exact integer scores.

Queries and vectors are compared in tiles (one query block by one vector block), in rounds that
cover growing ranges of vector blocks. After each round a query's k-th best score is its threshold,
and a query block is paired only with vector blocks that can still reach one of its thresholds.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions import ColumnOrName, as_column, is_finite
from lapledger.llm.corpus import save
from lapledger.llm.expressions import total
from lapledger.llm.tasks import (
    rows_to_columns,
    map_batches,
    map_groups,
    compress_integers,
    decompress_integers,
)
from lapledger.operators.extremes import top_n_per_group
from lapledger.operators.joins import join_lookup
from lapledger.operators.ordering import sort_with_row_number
from lapledger.scratch import Snapshot

# The leading coordinates hold this fraction of the sum of squared singular values.
_HEAD_ENERGY = 0.8

# Bounds are widened by this fraction of the product of norms, far more than any rounding error.
_ROUNDING_TOLERANCE = 1e-9

_WAVE_GROWTH = 16
_STRIP_ROWS = 128
_COMPONENTS_PER_BATCH = 1 << 20
_NO_SCORE = -np.iinfo(np.int64).max

_TILE_KEYS = ["query_block", "block"]
_BLOCKS_SCHEMA = "block bigint, n_rows bigint, longest double, ids binary, exact binary"
_MATCHES_SCHEMA = (
    "query_block bigint, slot bigint, query_id bigint, query_length double, vec_id bigint, "
    "score bigint"
)


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or not finite."""
    doubles = as_column(vector).cast("array<double>")
    return F.when(
        F.forall(doubles, is_finite), F.transform(doubles, lambda x: F.floor(x * scale))
    )


def find_top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_components: int = 1 << 19
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` vectors.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    ties go to the smaller id. Rows with a null id, vector or component are dropped. Vectors with
    fewer dimensions are zero-padded. Duplicate rows are separate queries and candidates. Fails if a
    score could overflow 64 bits. A task holds two blocks of ``block_components`` components each.
    """
    if k < 1:
        raise ValueError("k must be positive")
    snapshot = save(_filter_valid_vectors(vectors), width=F.max(F.size("vector")))
    dim = snapshot.figures["width"] or 1
    rotation = _Rotation.of(snapshot.rows, dim)
    rows_per_block = max(k + 1, block_components // dim)
    blocks, query_blocks = (
        _blocks(df, dim, rows_per_block)
        for df in (snapshot.rows, _filter_valid_vectors(queries))
    )
    n_blocks = blocks.figures["n"]

    top_k = vectors.sparkSession.createDataFrame(
        [], f"{_MATCHES_SCHEMA}, rank int"
    ).limit(0)
    block_range = range(min(1, n_blocks))
    while block_range:
        query_df = _with_score_thresholds(
            query_blocks.rows.withColumnRenamed("block", "query_block"), top_k, k
        )
        tiles = _select_candidate_tiles(query_df, blocks, block_range)
        matches = map_groups(
            tiles, _TILE_KEYS, partial(_find_tile_matches, rotation, k), _MATCHES_SCHEMA
        )
        candidates = top_k.drop("rank").union(matches)
        order_by = [F.desc("score"), "vec_id"]
        top_k = save(
            top_n_per_group(candidates, ["query_block", "slot"], order_by, k, "rank")
        ).rows
        block_range = range(
            block_range.stop, min(block_range.stop * _WAVE_GROWTH, n_blocks)
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _with_score_thresholds(
    query_blocks: DataFrame, top_k: DataFrame, k: int
) -> DataFrame:
    """Add each block's thresholds (``floors``) and the minimum norm to reach any (``least``)."""
    required_norm = (
        F.col("score")
        / F.greatest("query_length", F.lit(1))
        / (1 + _ROUNDING_TOLERANCE)
    )
    thresholds = (
        top_k.filter(F.col("rank") == k)
        .groupBy("query_block")
        .agg(
            F.collect_list(F.array("slot", "score")).alias("floors"),
            F.min(required_norm).alias("least"),
        )
    )
    min_norm = F.when(F.size("floors") == F.col("n_rows"), F.col("least")).otherwise(
        0.0
    )
    return query_blocks.join(thresholds, "query_block", "left").withColumn(
        "least", min_norm
    )


def _select_candidate_tiles(
    asking: DataFrame, blocks: Snapshot, block_range: range
) -> list[DataFrame]:
    """Return the query and vector blocks of tiles in ``block_range`` that pass the norm bound."""
    block_ids = F.explode(
        F.sequence(F.lit(block_range[0]), F.lit(block_range[-1]).cast("bigint"))
    )
    block_pairs = asking.select("query_block", "least", block_ids.alias("block"))
    with_norms = join_lookup(
        block_pairs, blocks.rows.select("block", "longest"), ["block"]
    )
    tiles = with_norms.filter("longest >= least").select(_TILE_KEYS)
    return [
        join_lookup(tiles, asking, ["query_block"]),
        join_lookup(tiles, blocks.rows, ["block"]),
    ]


@dataclass(frozen=True)
class _Rotation:
    """Right singular vectors as columns, by descending singular value, and the head dimension."""

    axes: np.ndarray
    n_head: int

    @classmethod
    def of(cls, vectors: DataFrame, dim: int) -> "_Rotation":
        """Compute the rotation by SVD of the Gram matrix, which is only ``dim`` by ``dim``."""

        def compute_partial_gram(batch: pa.RecordBatch) -> Iterator[list]:
            matrix = _to_matrix(batch["vector"], dim).astype(float)
            yield [np.arange(dim * dim), (matrix.T @ matrix).ravel()]

        partial_grams = map_batches(
            vectors.select("vector"), compute_partial_gram, "cell bigint, value double"
        )
        cells = (
            partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        )
        gram = np.zeros(dim * dim)
        gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
        axes, energies, _ = np.linalg.svd(gram.reshape(dim, dim))
        n_head = np.searchsorted(np.cumsum(energies), _HEAD_ENERGY * energies.sum()) + 1
        return cls(axes, int(n_head))


class _VectorBlock:
    """A block's vectors by descending norm. Rotating on load is cheaper than shuffling the result."""

    def __init__(self, row: dict, rotation: _Rotation):
        self.ids = decompress_integers(row["ids"], np.int64)
        self.exact = decompress_integers(row["exact"], np.int64).reshape(
            len(self.ids), -1
        )
        self.heads, tails = np.hsplit(self.exact @ rotation.axes, [rotation.n_head])
        self.residuals = np.linalg.norm(tails, axis=1)
        self.lengths = np.linalg.norm(self.exact, axis=1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return the vectors as matrix rows, zero-padded or truncated to ``dim``."""
    fixed_size = pc.list_slice(vectors, 0, dim, return_fixed_size_list=True)
    return pc.list_flatten(fixed_size).fill_null(0).to_numpy().reshape(-1, dim)


def _blocks(vectors: DataFrame, dim: int, rows_per_block: int) -> Snapshot:
    """Sort the vectors by descending norm and split them into numbered blocks."""

    def serialize_block(table: pa.Table) -> list:
        table = table.sort_by("place")
        matrix = _to_matrix(table["vector"].combine_chunks(), dim)
        max_norm = np.linalg.norm(matrix, axis=1).max()
        block_id = table["block"][0].as_py()
        ids = table["vec_id"].to_numpy()
        return rows_to_columns(
            [
                (
                    block_id,
                    len(ids),
                    max_norm,
                    compress_integers(ids),
                    compress_integers(matrix),
                )
            ]
        )

    squares = F.transform(F.col("vector").cast("array<double>"), lambda x: x * x)
    with_squared_norm = vectors.withColumn("square", total(squares, "double"))
    ranked = sort_with_row_number(
        with_squared_norm, [F.desc("square"), "vec_id"], "place"
    )
    ranked = ranked.withColumn("block", F.expr(f"(place - 1) DIV {rows_per_block}"))
    return save(
        map_groups([ranked], ["block"], serialize_block, _BLOCKS_SCHEMA), n=F.count("*")
    )


def _find_tile_matches(
    rotation: _Rotation, k: int, asking: pa.Table, block: pa.Table
) -> list:
    (query_row,), (block_row,) = asking.to_pylist(), block.to_pylist()
    queries = _VectorBlock(query_row, rotation)
    thresholds = np.full(query_row["n_rows"], _NO_SCORE)
    slot_scores = np.array(query_row["floors"] or [], np.int64).reshape(-1, 2)
    thresholds[slot_scores[:, 0]] = slot_scores[:, 1]
    scores, ids = _search_block(
        queries, _VectorBlock(block_row, rotation), thresholds, k
    )
    slots, _ = match_indices = np.nonzero(scores > _NO_SCORE)
    query_columns = [slots, queries.ids[slots], queries.lengths[slots]]
    return [
        np.full(len(slots), query_row["query_block"]),
        *query_columns,
        ids[match_indices],
        scores[match_indices],
    ]


def _search_block(
    queries: _VectorBlock, block: _VectorBlock, thresholds: np.ndarray, k: int
) -> tuple:
    """Return the scores and ids of up to ``k`` best matches per query that meet its threshold."""
    if (
        queries.lengths.max() * block.lengths.max() * (1 + _ROUNDING_TOLERANCE)
        >= 2.0**63
    ):
        raise OverflowError(
            "These vectors are too long for 64-bit scores; use a smaller scale."
        )
    scores = np.full((len(queries.ids), k), _NO_SCORE)
    ids = np.zeros_like(scores)
    for offset in range(0, len(block.ids), _STRIP_ROWS):
        strip = slice(offset, offset + _STRIP_ROWS)
        norm_bounds = queries.lengths * block.lengths[offset]
        cutoffs = (
            np.maximum(thresholds, scores[:, -1]) - _ROUNDING_TOLERANCE * norm_bounds
        )
        active = np.flatnonzero(norm_bounds >= cutoffs)
        if not len(active):
            break
        upper_bounds = queries.heads[active] @ block.heads[strip].T
        upper_bounds += np.outer(queries.residuals[active], block.residuals[strip])
        rows, columns = np.nonzero(upper_bounds >= cutoffs[active, None])
        rows, columns = active[rows], offset + columns
        exact_scores = _compute_exact_scores(queries, block, rows, columns)
        candidate_ids = block.ids[columns]
        kth_scores = scores[rows, -1]
        qualifies = (exact_scores > kth_scores) | (
            (exact_scores == kth_scores) & (candidate_ids < ids[rows, -1])
        )
        qualifies &= (exact_scores >= thresholds[rows]) & (
            queries.ids[rows] != candidate_ids
        )
        updated_rows, rows = np.unique_inverse(rows[qualifies])
        scores[updated_rows], ids[updated_rows] = _merge_top_k(
            scores[updated_rows],
            ids[updated_rows],
            rows,
            exact_scores[qualifies],
            candidate_ids[qualifies],
        )
    return scores, ids


def _compute_exact_scores(
    queries: _VectorBlock, block: _VectorBlock, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    n_batches = len(rows) * block.exact.shape[1] // _COMPONENTS_PER_BATCH + 1
    batches = zip(np.array_split(rows, n_batches), np.array_split(columns, n_batches))
    return np.concatenate(
        [np.vecdot(queries.exact[i], block.exact[j]) for i, j in batches]
    )


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> tuple:
    """Merge new candidates into the given rows of the top-k arrays, sorted by descending score."""
    n_queries, k = scores.shape
    rows = np.concatenate([np.repeat(np.arange(n_queries), k), rows])
    scores = np.append(scores, new_scores)
    ids = np.append(ids, new_ids)
    order = np.lexsort((ids, -scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return scores[top_indices], ids[top_indices]
