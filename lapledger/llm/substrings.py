"""Substring deduplication using prefix doubling over word windows.

A window can repeat only if both of its halves do, so the full set of windows is scanned only once,
at a short length. Each later level merges adjacent repeated windows into candidates of twice the
length, until no candidates remain. A window is identified by a 64-bit hash derived from the hashes
of its halves (its "name" in Karp, Miller and Rosenberg, 1972), so later levels never read the text.

The corpus is stored in blocks of a few megabytes. At each level, a block sends its distinct hashes
to the shards that own them and receives a flag per hash. This limits skew: even a passage that
makes up a third of the corpus reaches its shard only once per block. Each level is saved to shared
storage, bucketed by block, so joining the flags back never shuffles the blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields, replace
from functools import cached_property, partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lapledger.llm.corpus import save, save_blocks
from lapledger.llm.expressions import encode_utf8
from lapledger.llm.tasks import (
    rows_to_columns,
    from_binary_array,
    map_batches,
    map_groups,
    compress_integers,
    to_binary_array,
    find_run_starts,
    find_shard_ranges,
    split_text_blocks,
    decompress_integers,
)

# Shorter windows repeat by chance too often to prune any candidates.
_MIN_WINDOW_WORDS = 4
_NULL_ID = np.iinfo(np.int64).max

_CANDIDATES_SCHEMA = (
    "block bigint, n_windows bigint, doc_ids binary, doc_starts binary, places binary, "
    "names binary, longest binary, cuts binary"
)
_REQUESTS_SCHEMA = (
    "block bigint, shard bigint, names binary, doc_ids binary, starts binary"
)
_RESPONSES_SCHEMA = "block bigint, shard bigint, flags binary"
_ELSEWHERE, _EARLIER = np.uint8(1), np.uint8(2)
_RESULT_SCHEMA = (
    "doc_id bigint, text binary, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, longest_repeat bigint"
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 20,
    block_bytes: int = 4 << 20,
    shard_windows: int = 1 << 21,
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by word offset, so duplicate rows get
    the same result. Windows are matched against the original input. Null, empty and short texts
    have no words removed.

    Returns one row per input row with ``doc_id``, ``text`` (the remaining words joined by spaces),
    ``n_words``, ``n_removed``, ``removed`` (the removed word ranges) and ``longest_repeat`` (the
    largest of the doubled lengths at which one of the document's windows occurs twice anywhere).

    A task holds one block of ``block_bytes``, a single longer text, or ``shard_windows`` hashes.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    length = window_words
    while length % 2 == 0 and length // 2 >= _MIN_WINDOW_WORDS:
        length //= 2

    texts = docs.select(
        F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    serialized = map_batches(
        texts, partial(_serialize_blocks, block_bytes), "n_windows bigint, docs binary"
    )
    n_windows = F.sum("n_windows")
    blocks = save_blocks(
        serialized.withColumn("block", F.monotonically_increasing_id()), n=n_windows
    )

    level = blocks
    load = partial(_Windows.of_texts, length)
    while True:
        n_shards = (level.figures["n"] or 0) // shard_windows + 1
        is_target_length = length == window_words
        requests = map_batches(
            level.rows,
            partial(_build_lookup_requests, load, n_shards, is_target_length),
            _REQUESTS_SCHEMA,
        )
        responses = map_groups(
            [requests],
            ["shard"],
            partial(_resolve_lookup_requests, is_target_length),
            _RESPONSES_SCHEMA,
        )
        if level is blocks:
            # The first level has by far the largest shuffle. Materialize to free its disk early.
            responses = save(responses).rows
        double_windows = partial(_double_windows, load, length, is_target_length)
        candidates = map_groups(
            [level.buckets, responses], ["block"], double_windows, _CANDIDATES_SCHEMA
        )
        next_level = save_blocks(candidates, n=n_windows)
        if level is not blocks:
            level.folder.remove()
        level = next_level
        load = _Windows.of_row
        length = 2 * length
        if not level.figures["n"]:
            break

    inputs = [blocks.buckets, level.buckets]
    deduplicated = map_groups(
        inputs, ["block"], partial(_remove_marked_windows, window_words), _RESULT_SCHEMA
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


@dataclass(frozen=True)
class _Windows:
    """A block's candidate windows of one length, plus the results of previous levels.

    Word offsets are relative to the block, and ``doc_starts`` ends with the total word count.
    ``places`` and ``names`` hold the candidates' start offsets and hashes. ``cuts`` holds the start
    offsets of the windows to remove.
    """

    doc_ids: np.ndarray
    doc_starts: np.ndarray
    places: np.ndarray
    names: np.ndarray
    longest: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of_texts(cls, length: int, row: dict) -> "_Windows":
        docs = _deserialize_block(row)
        hashes_by_doc = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in docs["text"].to_pylist()
        ]
        sizes = np.array([len(word_hashes) for word_hashes in hashes_by_doc])
        word_hashes = np.concatenate(hashes_by_doc).view(np.int64)
        ends = np.cumsum(sizes)
        window_hashes = word_hashes
        for offset in range(1, length):
            window_hashes = _combine_hashes(window_hashes[:-1], word_hashes[offset:])
        starts = np.flatnonzero(
            np.arange(len(word_hashes)) + length <= np.repeat(ends, sizes)
        )
        doc_ids = docs["doc_id"].fill_null(_NULL_ID).to_numpy()
        return cls(
            doc_ids,
            np.append(0, ends),
            starts,
            window_hashes[starts],
            0 * sizes,
            starts[:0],
        )

    @classmethod
    def of_row(cls, row: dict) -> "_Windows":
        return cls(
            *(decompress_integers(row[field.name], np.int64) for field in fields(cls))
        )

    def packed(self) -> list[bytes]:
        return [compress_integers(getattr(self, field.name)) for field in fields(self)]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each window's document within the block."""
        return np.searchsorted(self.doc_starts, self.places, side="right") - 1

    def origins(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's document id and word offset within that document."""
        return self.doc_ids[self.owners], self.places - self.doc_starts[self.owners]


_Loader = Callable[[dict], _Windows]


def _serialize_blocks(block_bytes: int, batch: pa.RecordBatch) -> Iterator[list]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block in split_text_blocks(batch, block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as stream:
            stream.write_batch(block)
        n_words = sum(len(text.split()) for text in block["text"].to_pylist())
        yield [[n_words], [sink.getvalue().to_pybytes()]]


def _deserialize_block(row: dict) -> pa.RecordBatch:
    return pa.ipc.open_stream(row["docs"]).read_next_batch()


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # The multipliers come from the SplitMix64 generator.
    mixed = left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + right.view(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed.view(np.int64)


def _find_first_occurrences(
    names: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple:
    """Return the index of each hash's first occurrence, in hash order, and a mask of later ones."""
    order = np.lexsort((starts, doc_ids, names))
    run_starts = find_run_starts(names[order])
    first_idx = np.empty_like(order)
    first_idx[order] = np.repeat(
        order[run_starts], np.diff(run_starts, append=len(order))
    )
    return order[run_starts], (doc_ids != doc_ids[first_idx]) | (
        starts != starts[first_idx]
    )


def _build_lookup_requests(
    load: _Loader, n_shards: int, decisive: bool, blocks: pa.RecordBatch
) -> Iterator[list]:
    """Partition each block's distinct hashes into one lookup request per shard.

    At the target window length (``decisive``), include the location of each first occurrence.
    """
    for index in range(blocks.num_rows):
        (row,) = blocks.slice(index, 1).to_pylist()
        windows = load(row)
        hashes = windows.names.view(np.uint64)
        if decisive:
            locations = windows.origins()
            first_idx, _ = _find_first_occurrences(hashes, *locations)
            hashes, locations = hashes[first_idx], [
                values[first_idx] for values in locations
            ]
        else:
            hashes = np.sort(hashes)
            hashes, locations = hashes[find_run_starts(hashes)], []
        shards, boundaries = find_shard_ranges(hashes, n_shards, 64)
        location_columns = [
            to_binary_array(values, boundaries) for values in locations
        ] or [pa.nulls(len(shards))] * 2
        yield [
            np.full(len(shards), row["block"]),
            shards,
            to_binary_array(hashes, boundaries),
            *location_columns,
        ]


def _resolve_lookup_requests(decisive: bool, questions: pa.Table) -> list:
    """Flag the hashes that occur in other blocks and, if ``decisive``, those that occur earlier."""
    hashes, boundaries = from_binary_array(questions["names"], np.uint64)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    flags = (counts > 1)[inverse] * _ELSEWHERE
    if decisive:
        locations = (
            from_binary_array(questions[column], np.int64)[0]
            for column in ("doc_ids", "starts")
        )
        flags |= _find_first_occurrences(hashes, *locations)[1] * _EARLIER
    return [questions["block"], questions["shard"], to_binary_array(flags, boundaries)]


def _double_windows(
    load: _Loader, length: int, decisive: bool, block: pa.Table, answers: pa.Table
) -> list:
    """Record a block's repeated windows and merge adjacent ones into next-level candidates."""
    (row,) = block.to_pylist()
    windows = load(row)
    hashes = windows.names.view(np.uint64)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    flags, _ = from_binary_array(answers.sort_by("shard")["flags"], np.uint8)

    removal_starts = windows.cuts
    if decisive:
        _, is_later = _find_first_occurrences(hashes, *windows.origins())
        removal_starts = windows.places[is_later | (flags & _EARLIER > 0)[inverse]]
    is_repeated = ((counts > 1) | (flags > 0))[inverse]
    repeated = replace(
        windows, places=windows.places[is_repeated], names=windows.names[is_repeated]
    )
    longest_repeat = windows.longest.copy()
    longest_repeat[repeated.owners] = length

    starts = repeated.places
    hashes = repeated.names
    doc_idx = repeated.owners
    next_idx = np.searchsorted(starts, starts + length).clip(max=len(starts) - 1)
    is_adjacent = (starts[next_idx] == starts + length) & (doc_idx[next_idx] == doc_idx)
    hashes = _combine_hashes(hashes[is_adjacent], hashes[next_idx[is_adjacent]])
    doubled = replace(
        windows,
        places=starts[is_adjacent],
        names=hashes,
        longest=longest_repeat,
        cuts=removal_starts,
    )
    return rows_to_columns([(row["block"], len(hashes), *doubled.packed())])


def _remove_marked_windows(
    window_words: int, block: pa.Table, findings: pa.Table
) -> list:
    """Remove the words covered by marked windows from a block's texts."""
    docs = _deserialize_block(*block.to_pylist())
    windows = _Windows.of_row(*findings.to_pylist())
    coverage_deltas = np.zeros(windows.doc_starts[-1] + 1, np.int32)
    coverage_deltas[windows.cuts] += 1
    coverage_deltas[windows.cuts + window_words] -= 1
    keep_masks = np.split(np.cumsum(coverage_deltas) == 0, windows.doc_starts[1:])

    def build_result_row(
        doc: dict, keep_mask: np.ndarray, longest_repeat: int
    ) -> tuple:
        boundaries = np.flatnonzero(
            np.diff(keep_mask, prepend=True, append=True)
        ).tolist()
        text = b" ".join(compress(doc["text"].split(), keep_mask.tolist()))
        removed = list(zip(boundaries[::2], boundaries[1::2]))
        return (
            doc["doc_id"],
            text,
            len(keep_mask),
            len(keep_mask) - keep_mask.sum(),
            removed,
            longest_repeat,
        )

    return rows_to_columns(
        map(build_result_row, docs.to_pylist(), keep_masks, windows.longest)
    )
