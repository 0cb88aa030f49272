"""Bin-pack document pieces into as few training sequences as possible.

The reduction procedure of Martello and Toth (1990) first fixes sequences of up to three pieces that
dominate every other way to pack their longest piece, so that some optimal packing contains them.
Best-fit decreasing then packs the remaining pieces.

Pieces of equal length are interchangeable, so both steps need only a histogram of lengths. They
plan the whole corpus at once, at a cost that depends on the capacity rather than the corpus size.
Spark then ranks the pieces of each length and assigns them to slots by rank.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.corpus import save_in_small_batches
from lapledger.operators.ordering import with_row_number

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


class PackingPattern(NamedTuple):
    """A layout shared by ``copies`` sequences, given as ``runs`` of (length, number of pieces)."""

    copies: int
    runs: tuple[tuple[int, int], ...]


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and a contiguous ``offset`` within it.

    Existing columns with these names are replaced; others pass through. Duplicate rows are packed
    separately, and a row hash breaks ties between equal lengths, so reruns are deterministic. Rows
    with a null or non-positive length get nulls; a length above ``capacity`` raises ``ValueError``.
    """
    piece = F.struct("*").alias("piece")
    df = pieces.drop("sequence_id", "offset").select(
        piece, F.col("length").cast("bigint")
    )
    stored = save_in_small_batches(
        df.withColumn("row_no", F.monotonically_increasing_id())
    )
    non_empty = stored.rows.filter("length > 0")
    counts = dict(
        non_empty.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in counts:
        raise ValueError(
            f"{counts[capacity + 1]} pieces are longer than {capacity} tokens"
        )

    # Each length adds at most a few patterns, so the capacity bounds the number of slots.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan(counts, capacity))
    )
    hashed = non_empty.select(
        "row_no", "length", F.xxhash64(F.to_json("piece")).alias("lot")
    )
    ranked = with_row_number(hashed, ["length"], ["lot", "row_no"], "rank")
    assignments = (
        ranked.join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row_no",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return stored.rows.join(assignments, "row_no", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of each ``sequence_id``, and list its ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(pieces)
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Compute packing patterns for ``counts[length]`` pieces of each length."""
    fixed, remaining = reduce_by_dominance(counts, capacity)
    return fixed + pack_best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], Counter[int]]:
    """Extract dominating sets until none is left. Return their patterns and the remaining counts.

    Removing pieces only removes alternatives, so a set can be repeated while enough pieces remain.
    """
    remaining, fixed, prev_n_fixed = +Counter(counts), [], -1
    while len(fixed) > prev_n_fixed:
        prev_n_fixed = len(fixed)
        for length in sorted(remaining, reverse=True):
            while length in remaining and (
                dominating := _find_dominating_set(remaining, length, capacity)
            ):
                required = Counter(dominating)
                copies = min(remaining[size] // n for size, n in required.items())
                remaining -= Counter({size: n * copies for size, n in required.items()})
                fixed.append(PackingPattern(copies, tuple(required.items())))
    return fixed, remaining


def pack_best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the sequence with the least free space that fits it."""
    by_space: dict[int, list[PackingPattern]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            space = min(
                (space for space in by_space if space >= length), default=capacity
            )
            copies, runs = (
                by_space[space].pop()
                if by_space[space]
                else PackingPattern(remaining, ())
            )
            # A sequence that receives a piece stays the best fit until it has no space for another.
            per_sequence = min(space // length, remaining)
            n_filled = min(copies, remaining // per_sequence)
            by_space[space - per_sequence * length].append(
                PackingPattern(n_filled, (*runs, (length, per_sequence)))
            )
            if runs and n_filled < copies:
                by_space[space].append(PackingPattern(copies - n_filled, runs))
            if not by_space[space]:
                del by_space[space]
            remaining -= n_filled * per_sequence
    return [pattern for patterns in by_space.values() for pattern in patterns]


def _find_dominating_set(
    counts: Counter[int], length: int, capacity: int
) -> list[int] | None:
    """Return the lengths of a provably dominating set containing this piece, or ``None``."""
    space = capacity - length
    # The checks below need at most three pieces of each length.
    candidate_counts = {
        size: min(3, n - (size == length))
        for size, n in counts.items()
        if size <= space
    }
    candidates = sorted(Counter(candidate_counts).elements())
    if not candidates:
        return [length]
    longest = candidates[-1]
    if longest == space:
        return [length, longest]
    if len(candidates) >= 3 and sum(candidates[:3]) <= space:
        return None

    # At most two more pieces fit. Pair each candidate with the longest earlier one that still fits.
    partner_counts = (
        bisect_right(candidates, space - size, hi=i)
        for i, size in enumerate(candidates)
    )
    pairs = [
        (size, candidates[n - 1]) for size, n in zip(candidates, partner_counts) if n
    ]
    longer_pairs = [
        (first, second) for first, second in pairs if first + second > longest
    ]
    if not longer_pairs:
        return [length, longest]
    second = max(second for _, second in longer_pairs)
    return [length, longest, second] if longest + second <= space else None


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build the slots as an Arrow table, since a list would start extra Python workers on executors."""
    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_COLUMNS, slot)) for slot in _iter_slots(patterns)], schema
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple]:
    """Yield one slot per run of each pattern, with its rank range among pieces of that length."""
    next_rank: dict[int, int] = defaultdict(lambda: 1)
    first_sequence = 0
    for copies, runs in patterns:
        offset = 0
        for length, per_sequence in runs:
            first_rank = next_rank[length]
            next_rank[length] += copies * per_sequence
            yield length, first_rank, next_rank[
                length
            ], per_sequence, first_sequence, offset
            offset += length * per_sequence
        first_sequence += copies
