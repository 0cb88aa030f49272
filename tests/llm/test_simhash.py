"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from lapledger.llm import simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    make_document_rows,
    generate_prose,
    with_edge_case_rows,
    words,
)
from tests.support import assert_same_rows, collect_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    tokens = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in set_bits))


def find_close_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


@pytest.fixture(scope="module")
def rows():
    texts = [generate_prose(seed, 400) for seed in range(12)]
    near_duplicates = [
        f"{text} {suffix}" for text in texts[:6] for suffix in ("more", "and some more")
    ]
    return with_edge_case_rows(
        make_document_rows([*texts, *near_duplicates, *[texts[7].upper()] * 20])
    )


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "a b c d", generate_prose(1, 40_000)],
    ids=lambda text: str(text)[:8],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint((text or "").encode(), 3) == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_spanning_edges_preserve_connected_components(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = set()
    for centre, size in [(0, 300), (2**64 - 1, 40), *((rng.getrandbits(64), 5),) * 20]:
        for _ in range(size):
            flipped_bits = rng.sample(range(64), rng.randint(0, 4))
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = collect_rows(
        simhash.find_spanning_edges(fingerprints_df, max_distance, tile_side=16)
    )
    pairs = find_close_pairs(fingerprints, max_distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert len(edges) <= len(pairs)


def test_near_duplicate_groups_match_brute_force(spark, rows):
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in fingerprints}
    groups = find_connected_components(
        distinct_fingerprints, find_close_pairs(distinct_fingerprints, 3)
    )
    assert max(map(len, groups.values())) > 1

    def get_min_doc_id(group):
        return min(
            (
                i
                for i, fingerprint in fingerprints
                if fingerprint in group and i is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, fingerprint, get_min_doc_id(groups[fingerprint]))
        for doc_id, fingerprint in fingerprints
    ]
    assert_same_rows(
        simhash.find_near_duplicate_groups(create_df(spark, rows)), expected
    )

    deduplicated_df = simhash.drop_near_duplicates(create_df(spark, rows))
    assert deduplicated_df.columns == create_df(spark, rows).columns
    assert Counter(row[0] for row in collect_rows(deduplicated_df)) == Counter(
        map(get_min_doc_id, {*groups.values()})
    )


def test_empty_table(spark):
    assert simhash.find_near_duplicate_groups(create_df(spark, [])).count() == 0
