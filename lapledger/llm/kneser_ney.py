"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), stored as DataFrames.

There is one model per language. Its symbols are UTF-8 bytes, so it needs no vocabulary, has no
out-of-vocabulary tokens, and supports languages without spaces. An n-gram is encoded as an integer
whose lowest byte is the last symbol. Two bytes that UTF-8 never uses mark a text's start and end.

Counts stay distributed and are joined by n-gram. An n-gram has at most 256 extensions to either
side, so none of these joins has a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.corpus import save, save_in_small_batches
from lapledger.llm.expressions import null_to_empty, encode_utf8
from lapledger.llm.tasks import map_partitions, find_run_starts, split_text_blocks

MAX_ORDER = 6
"""Longer n-grams would not fit in 64 bits together with a document index."""

_START, _END = b"\xfe", b"\xff"
_N_SYMBOLS = 256
_BLOCK_BYTES = 4 << 20
_MAX_BUFFERED_BYTES = 32 << 20
_NGRAM_KEYS = ["lang", "n", "gram"]
_CONTEXT_KEYS = ["lang", "n", "context"]


@dataclass(frozen=True)
class LanguageModel:
    """Discounted n-gram counts, with the total count and backoff weight of each context.

    ``trusted`` holds the ``lang`` and ``text`` of the training corpus.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame
    trusted: DataFrame

    def probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return the last symbol's ``probability`` per distinct ``lang`` and full-length ``gram``.

        Unigrams back off to the uniform distribution, which is also used for languages without
        training data.
        """
        orders = F.explode(F.sequence(F.lit(1), F.lit(self.order))).alias("n")
        suffixes = ngrams.select("lang", "gram").distinct().select("*", orders)
        suffixes = suffixes.withColumn("gram", _ngram_suffix(F.col("n"))).distinct()
        suffix_counts = suffixes.join(self.grams, _NGRAM_KEYS, "left").withColumn(
            "context", _ngram_context()
        )
        terms = save_in_small_batches(
            suffix_counts.join(self.contexts, _CONTEXT_KEYS, "left").select(
                *_NGRAM_KEYS,
                F.coalesce(F.col("discounted") / F.col("total"), F.lit(0.0)).alias(
                    "own"
                ),
                F.coalesce("backoff", F.lit(1.0)).alias("backoff"),
            )
        )
        interpolated = (F.col("own") + F.col("backoff") * F.col("lower")).alias(
            "probability"
        )
        level = terms.rows.filter("n = 1").withColumn("lower", F.lit(1 / _N_SYMBOLS))
        for n in range(2, self.order + 1):
            lower_order_probs = level.select("lang", "gram", interpolated).toDF(
                "lang", "suffix", "lower"
            )
            level = terms.rows.filter(F.col("n") == n).withColumn(
                "suffix", _ngram_suffix(F.lit(n - 1))
            )
            level = level.join(lower_order_probs, ["lang", "suffix"])
        return level.select("lang", "gram", interpolated)


def train_language_model(training_docs: DataFrame, order: int = 5) -> LanguageModel:
    """Train on all ``text`` per ``lang``. Nulls in either are treated as empty; duplicates are kept."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 1 and {MAX_ORDER}")
    observed = (
        count_ngrams(training_docs, order)
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    observed = save_in_small_batches(observed).rows

    # Lower orders use continuation counts: the number of distinct symbols preceding the n-gram.
    lower_orders = F.explode(F.lit(list(range(1, order))).cast("array<int>")).alias("n")
    extended = observed.select("lang", "gram", lower_orders).withColumn(
        "gram", _ngram_suffix(F.col("n") + 1)
    )
    continuations = (
        extended.distinct()
        .withColumn("gram", _ngram_suffix(F.col("n")))
        .groupBy(_NGRAM_KEYS)
        .count()
    )
    counts = save(continuations.unionByName(observed.withColumn("n", F.lit(order))))

    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    discounts = save(_estimate_discounts(counts.rows)).rows
    ngrams = counts.rows.join(discounts, ["lang", "n"]).withColumn("discount", discount)
    contexts = ngrams.groupBy("lang", "n", _ngram_context().alias("context")).agg(
        F.sum("count").alias("total"),
        (F.sum("discount") / F.sum("count")).alias("backoff"),
    )
    discounted = (F.col("count") - F.col("discount")).alias("discounted")
    ngrams = ngrams.select(*_NGRAM_KEYS, discounted)
    return LanguageModel(
        order, ngrams, save(contexts).rows, training_docs.select("lang", "text")
    )


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return partial n-gram counts (``lang``, ``gram``, ``count``) for each block of documents."""
    schema = "lang string, gram bigint, count bigint"
    return map_partitions(
        prepare_model_input(docs), partial(_count_partition_ngrams, order), schema
    )


def prepare_model_input(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``lang`` and ``text`` in the model's input format, plus any extra columns."""
    return docs.select(
        null_to_empty("lang").alias("lang"),
        encode_utf8("text").alias("text"),
        *extra_cols,
    )


def iter_language_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Group rows from ``prepare_model_input`` by language and yield ``(lang, block)`` pairs.

    Rows are buffered across batches until a block is full or the buffer limit forces a flush.
    """
    buffers: dict[str, pa.RecordBatch] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["lang"], lang))
            if lang in buffers:
                rows = pa.concat_batches([buffers[lang], rows])
            *full_blocks, buffers[lang] = split_text_blocks(rows, _BLOCK_BYTES)
            yield from ((lang, block) for block in full_blocks)
        if (
            sum(block.get_total_buffer_size() for block in buffers.values())
            > _MAX_BUFFERED_BYTES
        ):
            yield from buffers.items()
            buffers.clear()
    yield from buffers.items()


def extract_ngrams(texts: pa.Array, order: int) -> np.ndarray:
    """Return the n-grams ending at each byte and at the end marker of each text, in order."""
    padding = _START * (order - 1)
    padded = b"".join(
        [bytes(7), *(padding + text + _END for text in texts.to_pylist())]
    )
    # Sliding windows of big-endian integers: each holds a symbol and the seven before it.
    windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=1)
    sizes = pc.binary_length(texts).to_numpy() + 1
    spans = np.stack([np.full_like(sizes, len(padding)), sizes], axis=1).ravel()
    is_predicted = np.repeat(np.tile([False, True], len(sizes)), spans)
    ngrams = windows[is_predicted].byteswap(inplace=True).view("<u8")
    ngrams &= np.uint64(_N_SYMBOLS**order - 1)
    return ngrams


def _count_partition_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    def count_block(lang: str, block: pa.RecordBatch) -> list:
        ngrams = extract_ngrams(block["text"], order).view(np.int64)
        ngrams.sort()
        starts = find_run_starts(ngrams)
        return [
            pa.repeat(lang, len(starts)),
            ngrams[starts],
            np.diff(starts, append=len(ngrams)),
        ]

    return starmap(count_block, iter_language_blocks(batches))


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the ``discounts`` for counts of 1, 2 and 3+ from the counts of counts."""
    n_by_count = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    base_discount = F.try_divide(n_by_count[1], n_by_count[1] + 2 * n_by_count[2])

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * base_discount * F.try_divide(
            n_by_count[k + 1], n_by_count[k]
        )
        # An order with few n-grams can leave the estimate undefined or out of range.
        return F.when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    return counts.groupBy("lang", "n").agg(
        F.array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )


def _ngram_suffix(n_symbols: Column) -> Column:
    return F.col("gram") % F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), 8 * n_symbols
    )


def _ngram_context() -> Column:
    return F.shiftright("gram", 8)
