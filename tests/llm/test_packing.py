"""Test that tokens round-trip exactly and check bin packing against exhaustive search."""

import random
import struct
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapledger.llm import packing, tokens
from tests.llm.support import (
    create_df,
    make_document_rows,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85 ᠎ 　'.,!<|>09é×😀中",
    "  ",
    " a",
    "'s",
    "<|endoftext|>",
]


@cache
def tokenizer_pair(name="byte_bpe_50k.json"):
    tokenizer_json = tokens.get_tokenizer_path(name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), tokens.WordEncoder(tokenizer_json)


def unpack_token_ids(packed_ids):
    return [token_id for (token_id,) in struct.iter_unpack("<I", packed_ids)]


def expand_bin_patterns(patterns):
    return [
        [length for length, count in runs for _ in range(count)]
        for n_bins, runs in patterns
        for _ in range(n_bins)
    ]


@cache
def fewest_bins(lengths, capacity, rooms=()):
    if not lengths:
        return len(rooms)
    remaining_capacities = (*rooms, capacity)
    next_states = {
        tuple(sorted((*rooms[:i], remaining - lengths[0], *rooms[i + 1 :])))
        for i, remaining in enumerate(remaining_capacities)
        if remaining >= lengths[0]
    }
    return min(fewest_bins(lengths[1:], capacity, state) for state in next_states)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    ).map("".join)
)
def test_word_encoder_matches_tokenizer_ids(text):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer, encoder = tokenizer_pair(name)
        assert (
            unpack_token_ids(encoder.encode(text))
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, fixed_bin_sizes = random.Random(1), set()
    for _ in range(600):
        lengths = [
            rng.randint(rng.choice([2, 5]), 20) for _ in range(rng.randint(1, 9))
        ]
        fixed_patterns, remaining = packing.reduce_by_dominance(Counter(lengths), 24)
        bins = expand_bin_patterns(fixed_patterns)
        assert sum(map(Counter, bins), remaining) == Counter(lengths)
        assert all(sum(items) <= 24 for items in bins)
        optimal_count = fewest_bins(tuple(sorted(lengths)[::-1]), 24)
        assert (
            len(bins) + fewest_bins(tuple(sorted(remaining.elements())[::-1]), 24)
            == optimal_count
        )
        fixed_bin_sizes |= set(map(len, bins))
    assert fixed_bin_sizes == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(200):
        lengths, loads = [rng.randint(1, 30) for _ in range(rng.randint(1, 200))], []
        for length in sorted(lengths, reverse=True):
            load = max((load for load in loads if load + length <= 30), default=0)
            if load:
                loads.remove(load)
            loads.append(load + length)
        assert sorted(
            map(
                sum,
                expand_bin_patterns(
                    packing.pack_best_fit_decreasing(Counter(lengths), 30)
                ),
            )
        ) == sorted(loads)


def test_sequences_contain_every_token_exactly_once(spark, large_data_plans):
    texts = [
        *(generate_prose(n, n) for n in range(60)),
        *["same"] * 40,
        " a" * 63,
        generate_prose(1, 5000),
    ]
    rows = with_edge_case_rows(make_document_rows(texts))
    pieces_df = tokens.tokenize_documents(
        create_df(spark, rows), tokens.get_tokenizer_path(), max_tokens=64
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=64)
    sequences = {
        s.sequence_id: unpack_token_ids(s.ids)
        for s in packing.assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer_pair()[0].encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(range(len(ids), 0, -64)[::-1]):
            expected[doc_id, piece, max(0, end - 64), *ids[max(0, end - 64) : end]] += 1
    assert expected == Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            *sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in packed_df.collect()
    )
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= sum(map(len, sequences.values())) / 64 + 2


def test_edge_case_lengths_and_column_name_collisions(spark):
    pieces_df = create_df(
        spark, [(None, "old"), (0, "old"), (8, "old")], "length int, offset string"
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=8).select(
        "length", "rank", "offset"
    )
    assert_same_rows(
        packed_df, [(None, "extra", None), (0, "extra", None), (8, "extra", 0)]
    )
    with pytest.raises(ValueError, match="longer than 7"):
        packing.pack_pieces(pieces_df, capacity=7)


def test_empty_table(spark):
    pieces_df = tokens.tokenize_documents(
        create_df(spark, []), tokens.get_tokenizer_path()
    )
    assert packing.pack_pieces(pieces_df).count() == 0
