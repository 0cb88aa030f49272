"""Test block batching and memory usage for n-gram counting and scoring."""

import tracemalloc
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest

from lapledger.llm import kneser_ney, perplexity
from tests.llm.support import generate_prose

TEXTS = [generate_prose(seed, 1500).encode() for seed in range(20)]


def make_record_batch(langs, start=0):
    digests = range(start, start + len(langs))
    texts = [TEXTS[digest % len(TEXTS)] for digest in digests]
    return pa.record_batch({"lang": langs, "text": texts, "digest": digests})


@pytest.mark.parametrize(
    "work",
    [
        partial(kneser_ney._count_partition_ngrams, 5),
        partial(perplexity._build_postings, 5, 1),
    ],
)
def test_task_peak_memory_stays_below_two_ngram_blocks(work):
    batch = make_record_batch(["en"] * 1200)
    tracemalloc.start()
    try:
        n_blocks = sum(1 for _ in work(iter([batch])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_blocks == 3
    assert peak_bytes < 2 * 8 * kneser_ney._BLOCK_BYTES


def test_small_batches_are_coalesced_into_full_blocks():
    batches = (
        make_record_batch(["en", "de"] * 5, start) for start in range(0, 1200, 10)
    )
    blocks = list(kneser_ney.iter_language_blocks(batches))
    assert Counter(lang for lang, _ in blocks) == {"en": 2, "de": 2}
    actual = [
        (digest, lang)
        for lang, block in blocks
        for digest in block["digest"].to_pylist()
    ]
    assert sorted(actual) == list(enumerate(["en", "de"] * 600))


def test_buffer_memory_is_bounded_with_many_languages():
    batches = (
        make_record_batch([str(start)] * 100, start) for start in range(0, 10_000, 100)
    )
    baseline_bytes = pa.total_allocated_bytes()
    digests = []
    for _, block in kneser_ney.iter_language_blocks(batches):
        assert pa.total_allocated_bytes() - baseline_bytes < 48 << 20
        digests += block["digest"].to_pylist()
    assert sorted(digests) == list(range(10_000))
