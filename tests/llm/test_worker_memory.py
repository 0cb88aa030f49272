"""Tests for Python worker memory usage during and after a task."""

import time

import pyarrow as pa
from pyspark.sql import functions as F

from lapledger.llm import packing, tokens
from lapledger.llm.tasks import map_batches
from tests.llm.support import generate_prose
from tests.support import get_physical_plan


def test_word_cache_is_reused_across_tasks_and_cleared_when_idle():
    definition = tokens.get_tokenizer_path().read_text(encoding="utf-8")
    chunker = tokens._DocumentChunker(definition, 2048, 0)
    encoder = tokens._get_cached_encoder(definition)

    def run_task(text):
        return list(chunker(iter([pa.record_batch({"doc_id": [0], "text": [text]})])))

    chunks = run_task(generate_prose(0, 200))
    cached_words = set(encoder)
    run_task(generate_prose(1, 200))
    assert set() < cached_words < set(encoder)
    deadline = time.monotonic() + 30
    while encoder and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not encoder
    assert run_task(generate_prose(0, 200)) == chunks


def test_packing_sends_texts_to_python_in_small_batches(spark):
    texts = spark.range(0, 800, 1, 1).select(F.repeat(F.lit("a"), 10_000).alias("text"))
    schema = "length bigint, n_bytes bigint"
    batch_sizes = map_batches(
        texts, lambda batch: [[[batch.num_rows], [batch.nbytes]]], schema
    )
    n_rows, max_batch_bytes = (
        packing.pack_pieces(batch_sizes).agg(F.sum("length"), F.max("n_bytes")).first()
    )
    assert n_rows == 800
    assert max_batch_bytes < 2 << 20


def test_sequence_assignment_does_not_start_python_workers(spark):
    packed = packing.pack_pieces(spark.range(1, 9).toDF("length"), 9)
    assert "ExistingRDD" not in get_physical_plan(packed)
    assert packed.select("sequence_id").distinct().count() == 4
