"""An exact similarity join for strings within edit distance 2 that avoids comparing all pairs.

Each string is split into segments. Two edits affect at most two of them, so a match contains all
the other segments unchanged, though possibly shifted. Each way of masking two segments gives a
signature. Joining on signatures yields a small set of candidate pairs, which are then verified by
Levenshtein distance.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators.joins import join_lookup, repartition_for_fanout

MAX_EDITS = 2

# More segments make signatures longer and so more selective, but also more numerous.
_DEFAULT_SEGMENTS = 3
_LARGE_BLOCK_SEGMENTS = 8

# Length changes, in characters, that two edits can cause in the first and second masked segments.
_LENGTH_DELTAS = [
    (first, second)
    for first, second in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if abs(first) + abs(second) <= MAX_EDITS
]


def find_similar_text_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    text_col: str,
    large_block_threshold: int = 2000,
) -> DataFrame:
    """Pair distinct ``text_col`` values within ``MAX_EDITS`` edits, blocking on ``keys``.

    Returns ``keys``, ``left_text``, ``right_text`` and their ``distance`` in code points, with one
    row per pair, including exact matches. Blocks with more than ``large_block_threshold`` distinct
    strings on the right use the more selective signatures, as do all strings if there are no keys.
    """
    left, right = (df.select(*keys, text_col).distinct() for df in (left, right))
    large_blocks = (
        right.groupBy(*keys).count().filter(F.col("count") > large_block_threshold)
    )

    def build_signatures(
        df: DataFrame, length_deltas: list[tuple[int, int]], alias: str
    ) -> DataFrame:
        masks = _build_segment_masks(_LARGE_BLOCK_SEGMENTS, length_deltas)
        if keys:
            df = join_lookup(df, large_blocks, keys, "left")
            default_masks = F.when(
                F.col("count").isNull(),
                _build_segment_masks(_DEFAULT_SEGMENTS, length_deltas),
            )
            masks = default_masks.otherwise(masks)
        return (
            repartition_for_fanout(df, [*keys, text_col])
            .select(*keys, text_col, F.explode(masks).alias("blanking"))
            .select(
                *keys,
                F.col(text_col).alias(alias),
                _hash_masked_text(F.col(text_col)).alias("signature"),
            )
        )

    probes = build_signatures(left, _LENGTH_DELTAS, "left_text")
    index = build_signatures(right, [(0, 0)], "right_text")
    # Force a sort-merge join: Spark would broadcast the index based on its pre-explode size.
    return (
        probes.join(index.hint("merge"), ["signature", *keys])
        .drop("signature")
        .withColumn("distance", F.levenshtein("left_text", "right_text", MAX_EDITS))
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _build_segment_masks(
    n_segments: int, length_deltas: list[tuple[int, int]]
) -> Column:
    """Build an array with a mask for every combination of segment pair and length deltas.

    For adjacent segments, only the sum of the deltas matters.
    """
    masks = {
        (
            n_segments,
            first,
            second,
            *(deltas if second > first + 1 else (0, sum(deltas))),
        )
        for first, second in combinations(range(n_segments), 2)
        for deltas in length_deltas
    }
    return F.expr(f"array({', '.join(f'array{mask}' for mask in sorted(masks))})")


def _hash_masked_text(text: Column) -> Column:
    """Hash the unmasked parts of ``text``, using the mask and deltas in column ``blanking``."""
    n_segments, first, second, first_delta, second_delta = (
        F.col("blanking")[index] for index in range(5)
    )
    total_delta = first_delta + second_delta
    match_length = F.length(text) - total_delta

    def get_offset(segment: Column) -> Column:
        return (match_length * segment / n_segments).cast("int")

    prefix = F.substr(text, F.lit(1), get_offset(first))
    middle = F.substr(
        text,
        get_offset(first + 1) + first_delta + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = F.substr(text, get_offset(second + 1) + total_delta + 1)
    return F.xxhash64(match_length, first, second, prefix, middle, suffix)
