"""Near-duplicate detection using SimHash and deletion-variant signatures.

To find fingerprints within Hamming distance k, the usual approach splits them into k + 1 segments,
one of which must match exactly. This module uses only k // 2 + 1 segments, one of which differs by
at most one bit. Two such segments share a variant with that bit as a wildcard, so an equi-join
finds them. Longer segments produce far fewer false positives to verify on the full fingerprints.

The algorithm is robust to skew. Exact duplicates collapse into one fingerprint, and each variant
maps to at most two segment values. Fingerprints that share a segment value are compared in bounded
tiles, and each tile emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lapledger.llm.corpus import (
    wrap_documents,
    join_documents,
    save,
    save_in_small_batches,
)
from lapledger.llm.expressions import encode_utf8
from lapledger.llm.tasks import map_rows
from lapledger.operators.graphs import connected_components
from lapledger.operators.joins import join_lookup, repartition_for_fanout, with_prefix

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected. Each connected component
    is identified by its smallest id (null if all its ids are null). Null texts and texts without
    words have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    """
    keyed = _with_canonical_keys(docs, shingle_words, max_distance)
    return keyed.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last, and ties are broken by row hash.
    """
    keyed = _with_canonical_keys(docs, shingle_words, max_distance)
    return join_documents(
        docs, keyed.filter("key = leader").select("key").distinct()
    ).select("doc.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed SimHash whose bits are those set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + i : start + i + _SHINGLE_BATCH_SIZE] for i in range(width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS).sum(0, np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_side: int = 512
) -> DataFrame:
    """Return ``source``/``target`` edges spanning distinct fingerprints within ``max_distance``."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must lie between 0 and {_BITS - 1}")
    segment_keys = ["segment", "value"]
    segments = _explode_segments(fingerprints, max_distance // 2 + 1)
    sizes = save(
        segments.groupBy(*segment_keys, "low", "high").agg(F.count("*").alias("size"))
    )
    chunk_id = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("size") / tile_side))
    chunks = save(
        join_lookup(segments, sizes.rows.select(*segment_keys, "size"), segment_keys)
        .groupBy(*segment_keys, chunk_id.alias("chunk"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    )

    exact_pairs = sizes.rows.filter("size > 1").select(
        *segment_keys, F.col("value").alias("other_value")
    )
    candidates = _find_one_bit_neighbours(sizes.rows).unionByName(exact_pairs)
    other_chunks = with_prefix(chunks.rows, "other_", keep=["segment"])
    tiles = candidates.join(chunks.rows, segment_keys).join(
        other_chunks, ["segment", "other_value"]
    )
    tiles = tiles.filter("value <> other_value OR chunk <= other_chunk")
    tiles = repartition_for_fanout(tiles, ["value", "chunk", "other_chunk"]).select(
        "members", "other_members"
    )
    return map_rows(
        tiles,
        partial(_build_spanning_forest, max_distance),
        "source bigint, target bigint",
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (the smallest key in its group)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    texts = wrap_documents(docs).select("key", encode_utf8("doc.text").alias("text"))
    hashed_docs = save_in_small_batches(
        map_rows(
            texts,
            lambda row: [(row["key"], fingerprint(row["text"], shingle_words))],
            f"key {dict(texts.dtypes)['key']}, fingerprint bigint",
        )
    )
    fingerprints = save(
        hashed_docs.rows.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    edges = save_in_small_batches(
        find_spanning_edges(fingerprints.rows.select("fingerprint"), max_distance)
    )

    # Most fingerprints have no edges, so exclude them from the graph.
    nodes = edges.rows.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    components = connected_components(nodes, edges.rows).withColumnRenamed(
        "node", "fingerprint"
    )
    grouped = fingerprints.rows.join(components, "fingerprint", "left").select(
        "fingerprint", "key", F.coalesce("component", "fingerprint").alias("component")
    )
    canonical_keys = grouped.groupBy("component").agg(F.min("key").alias("leader"))
    return join_lookup(
        hashed_docs.rows,
        join_lookup(grouped.drop("key"), canonical_keys, ["component"]),
        ["fingerprint"],
    )


def _explode_segments(fingerprints: DataFrame, n_segments: int) -> DataFrame:
    """Emit a row per fingerprint and ``segment``, with bits ``low`` to ``high`` as ``value``."""
    boundaries = [_BITS * index // n_segments for index in range(n_segments + 1)]
    segments = []
    for index, (low, end) in enumerate(pairwise(boundaries)):
        mask = int(np.uint64((1 << end) - (1 << low)).view(np.int64))
        segments.append(
            F.struct(
                F.lit(index).alias("segment"),
                F.lit(low).alias("low"),
                F.lit(end - 1).alias("high"),
                F.col("fingerprint").bitwiseAND(mask).alias("value"),
            )
        )
    return fingerprints.select("fingerprint", F.inline(F.array(*segments)))


def _find_one_bit_neighbours(values: DataFrame) -> DataFrame:
    """Pair segment values one bit apart by joining on the wildcard position and remaining bits."""
    variants = values.withColumn(
        "wildcard", F.explode(F.sequence("low", "high"))
    ).selectExpr(
        "segment", "value", "wildcard", "value & ~shiftleft(1L, wildcard) AS rest"
    )
    with_zero = variants.filter("value = rest").select("wildcard", "rest")
    with_one = variants.filter("value <> rest")
    # Force a sort-merge join: Spark would broadcast the variants based on their pre-explode size.
    pairs = with_one.join(with_zero.hint("merge"), ["wildcard", "rest"])
    return pairs.select("segment", "value", F.col("rest").alias("other_value"))


def _build_spanning_forest(max_distance: int, tile: dict) -> Iterator[tuple[int, int]]:
    """Verify a tile's pairs and connect each fingerprint to the smallest one in its component."""
    left, right = (
        np.array(tile[side], np.int64) for side in ("members", "other_members")
    )
    left_idx, right_idx = np.nonzero(
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    )
    nodes, sources = np.unique(
        np.concatenate([left[left_idx], right[right_idx]]), return_inverse=True
    )
    targets = np.roll(sources, len(left_idx))
    roots = np.arange(len(nodes))
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, sources, roots[targets])
        roots = roots[roots]
    is_non_root = nodes != nodes[roots]
    return zip(nodes[is_non_root].tolist(), nodes[roots][is_non_root].tolist())
