"""Score documents by perplexity under a language model trained on trusted text.

The corpus's distinct n-grams are joined to the model's counts, and their costs (negative log
probabilities) are sharded by n-gram hash. Each block of documents emits one set of postings per
shard: which documents contain which n-gram, and how often. Each shard joins its postings to its
costs and returns one partial sum per document. The model is never broadcast. To avoid skew from
frequent n-grams, postings are salted by ``lane`` and each shard is replicated for every salt
value, with the number of salts scaled to the load.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.llm.copies import deduplicate_texts
from lapledger.llm.corpus import save, save_in_small_batches
from lapledger.llm.expressions import null_to_empty
from lapledger.llm.kneser_ney import (
    LanguageModel,
    iter_language_blocks,
    count_ngrams,
    extract_ngrams,
    prepare_model_input,
    train_language_model,
)
from lapledger.llm.tasks import (
    MAX_BLOCK_ROWS,
    rows_to_columns,
    map_batches,
    map_groups,
    map_partitions,
    compress_integers,
    find_run_starts,
    find_shard_ranges,
    decompress_integers,
)
from lapledger.operators.joins import join_lookup

# Costs are stored as integer millionths of a bit, so sums do not depend on summation order.
_UNITS_PER_BIT = 1_000_000

# Cost per byte for a language with no trusted text.
_UNIFORM_BITS = 8.0

_DOC_BITS = np.uint64(MAX_BLOCK_ROWS.bit_length() - 1)
_SYMBOLS_PER_TASK = 1 << 25

# Broadcast up to 32 MB of trusted ids to avoid shuffling the texts.
_MAX_BROADCAST_IDS = 2_000_000

_SHARDS_SCHEMA = "lang string, shard bigint, keys binary, costs binary"
_POSTINGS_SCHEMA = (
    "lang string, shard bigint, digests binary, steps binary, sizes binary, gaps binary"
)


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose labels all have ``quality`` 1 and are not marked ``toxic``."""
    is_trusted = F.col("quality").eqNullSafe(1) & ~F.col("toxic").eqNullSafe(1)
    doc_labels = labels.groupBy("doc_id").agg(F.bool_and(is_trusted).alias("good"))
    ids = save(doc_labels.filter("good").select("doc_id"), n=F.count("*"))
    can_broadcast = ids.figures["n"] <= _MAX_BROADCAST_IDS
    return docs.join(
        F.broadcast(ids.rows) if can_broadcast else ids.rows, "doc_id", "semi"
    )


def classify_by_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    quantiles: tuple[float, float] = (0.25, 0.75),
    iqr_multiplier: float = 5.0,
    tolerance_bits: float = 256.0,
    shard_grams: int = 1 << 22,
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``perplexity``, ``bucket``, ``threshold``, ``kept``.

    Perplexity is per byte, including the end-of-text marker. The two exact ``quantiles`` of each
    language's distinct texts define the ``head``, ``middle`` and ``tail`` buckets, which rank a
    text within ``docs``.

    The threshold uses the same quantiles of the language's held-out trusted texts, so low-quality
    text in ``docs`` cannot shift it. On a log scale, it is the upper quantile plus
    ``iqr_multiplier`` times the interquantile range, so a clean corpus loses almost no rows. Each
    text is allowed an extra ``tolerance_bits`` in total, so that one unusual line does not get a
    short text rejected. Rows at or below their threshold are kept.

    Null and empty texts have null perplexity and are not kept. A null language is treated as the
    empty string. In a language with no trusted text, all texts score the same and are kept.
    Duplicates get identical results.
    """
    digest = F.xxhash64(null_to_empty("lang"), "text").alias("digest")
    n_symbols = (F.octet_length(null_to_empty("text")) + 1).alias("n_symbols")
    doc_metadata = save(
        docs.select("doc_id", "lang", digest, n_symbols),
        n_docs=F.count("*"),
        n_symbols=F.sum("n_symbols"),
    )
    texts = prepare_model_input(docs, digest).filter("length(text) > 0")
    scored = save_in_small_batches(
        _compute_bits_per_symbol(texts, model, shard_grams, **doc_metadata.figures)
    )

    # Rounded bits have low enough cardinality to compute exact quantiles with partial aggregation.
    cutoffs = scored.rows.groupBy("lang").agg(
        F.percentile("bits", list(quantiles)).alias("marks")
    )
    bounds = save_in_small_batches(
        _compute_quantile_bounds(_score_held_out_texts(model, shard_grams), quantiles)
    )
    bits, (lower, upper) = F.col("bits"), (F.col("marks")[index] for index in range(2))
    trusted_low, trusted_high = (
        F.coalesce(name, F.lit(_UNIFORM_BITS)) for name in ("low", "high")
    )
    max_bits = (
        trusted_high
        + iqr_multiplier * (trusted_high - trusted_low)
        + tolerance_bits / F.col("n_symbols")
    )
    bucket = (
        F.when(bits <= lower, "head")
        .when(bits <= upper, "middle")
        .when(bits > upper, "tail")
    )
    enriched = join_lookup(
        join_lookup(scored.rows, cutoffs, ["lang"]), bounds.rows, ["lang"], "left"
    ).drop("lang")
    return join_lookup(doc_metadata.rows, enriched, ["digest"], "left").select(
        *("doc_id", "lang"),
        F.pow(2, bits).alias("perplexity"),
        bucket.alias("bucket"),
        F.pow(2, max_bits).alias("threshold"),
        F.coalesce(bits <= max_bits, F.lit(False)).alias("kept"),
    )


def _compute_quantile_bounds(
    scores: DataFrame, quantiles: tuple[float, float]
) -> DataFrame:
    """Return the ``low`` and ``high`` quantiles of ``bits`` for each language.

    Each is moved outward by one standard error. In a small sample the two can be close by chance,
    and the threshold would amplify that error.
    """
    lang_window = Window.partitionBy("lang")
    score_counts = scores.groupBy("lang", "bits").count()
    ranked = score_counts.withColumn("n", F.sum("count").over(lang_window))
    ranked = ranked.withColumn("rank", F.sum("count").over(lang_window.orderBy("bits")))

    def compute_bound(quantile: float, direction: int) -> Column:
        n = F.col("n")
        rank = n * quantile + direction * F.sqrt(n * quantile * (1 - quantile))
        return F.min(F.when(F.col("rank") >= F.least(rank, n), F.col("bits")))

    low, high = map(compute_bound, quantiles, (-1, 1))
    return ranked.groupBy("lang").agg(low.alias("low"), high.alias("high"))


def _score_held_out_texts(model: LanguageModel, shard_grams: int) -> DataFrame:
    """Return ``lang`` and ``bits`` for each trusted text, using two-fold cross-validation.

    Texts are split into two folds by hash, and each fold is scored by a model trained on the other.
    They are deduplicated first, so duplicates neither skew the quantiles nor leak across folds.
    """
    trusted = model.trusted.withColumn("lang", null_to_empty("lang")).filter(
        "length(text) > 0"
    )
    texts = save(
        deduplicate_texts(trusted),
        n_docs=F.count("*"),
        n_symbols=F.sum(F.octet_length("text") + 1),
    )
    digest = F.xxhash64("text")

    # Prefixing the fold number makes each fold a separate language, so one run handles both.
    def with_fold_prefix(fold_offset: int) -> DataFrame:
        fold = F.pmod(digest.bitwiseXOR(fold_offset), 2).cast("string")
        return texts.rows.withColumn("lang", F.concat(fold, "lang"))

    fold_models = train_language_model(with_fold_prefix(0), model.order)
    held_out = prepare_model_input(with_fold_prefix(1), digest.alias("digest"))
    scored = _compute_bits_per_symbol(
        held_out, fold_models, shard_grams, **texts.figures
    )
    return scored.select(F.substr("lang", F.lit(2)).alias("lang"), "bits")


def _compute_bits_per_symbol(
    texts: DataFrame,
    model: LanguageModel,
    shard_grams: int,
    n_docs: int,
    n_symbols: int | None,
) -> DataFrame:
    """Return the mean ``bits`` per symbol for each ``lang`` and ``digest``, to four decimals."""
    order = model.order
    ngram_probs = model.probabilities(count_ngrams(texts, order))
    cost = F.round(-F.log2("probability") * _UNITS_PER_BIT).cast("bigint").alias("cost")
    costs = save(ngram_probs.select("lang", "gram", cost)).rows
    max_ngrams = costs.groupBy("lang").count().agg(F.max("count")).first()[0] or 0

    # Each shard adds a partial sum per document, and each salt adds a replica of the costs. A cost
    # takes a quarter of the bytes of a partial sum. Shuffle size is lowest when the totals match.
    n_tasks = (n_symbols or 0) // _SYMBOLS_PER_TASK + 1
    optimal_shards = math.isqrt(n_tasks * max_ngrams // (4 * n_docs + 1))
    n_shards = max(max_ngrams // shard_grams + 1, min(optimal_shards, n_tasks))
    n_salts = math.ceil(n_tasks / n_shards)

    schema = "lang string, shard bigint, key bigint, cost bigint"
    sharded_costs = map_batches(costs, partial(_assign_shards, order, n_shards), schema)
    shards = map_groups([sharded_costs], ["lang", "shard"], _pack_shard, _SHARDS_SCHEMA)
    shards = shards.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    postings = map_partitions(
        texts, partial(_build_postings, order, n_shards), _POSTINGS_SCHEMA
    )
    postings = postings.withColumn("lane", F.spark_partition_id() % n_salts)
    schema = "lang string, digest bigint, costs bigint, counts bigint"
    partial_sums = map_groups(
        [shards, postings], ["lang", "shard", "lane"], _compute_partial_sums, schema
    )
    return partial_sums.groupBy("lang", "digest").agg(_mean_bits().alias("bits"))


def _mean_bits() -> Column:
    total_cost = F.sum(F.col("costs").cast("decimal(20)")).cast("double")
    return F.round(total_cost / F.sum("counts") / _UNITS_PER_BIT, 4)


def _hash_ngrams_in_place(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Hash n-grams uniformly over their range, in place. The odd multiplier prevents collisions."""
    ngrams *= np.uint64(0x9E3779B97F4A7C15 >> (64 - 8 * order) | 1)
    ngrams &= np.uint64((1 << 8 * order) - 1)
    return ngrams


def _assign_shards(order: int, n_shards: int, batch: pa.RecordBatch) -> Iterator[list]:
    keys = _hash_ngrams_in_place(batch["gram"].to_numpy().astype(np.uint64), order)
    sort_indices = np.argsort(keys)
    shards, shard_offsets = find_shard_ranges(keys[sort_indices], n_shards, 8 * order)
    rows = batch.take(sort_indices)
    yield [
        rows["lang"],
        shards.repeat(np.diff(shard_offsets)),
        keys[sort_indices].view(np.int64),
        rows["cost"],
    ]


def _pack_shard(rows: pa.Table) -> list:
    rows = rows.sort_by("key")
    arrays = (compress_integers(rows[name].to_numpy()) for name in ("key", "cost"))
    return rows_to_columns(
        [(rows["lang"][0].as_py(), rows["shard"][0].as_py(), *arrays)]
    )


def _build_postings(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield digests, key deltas, occurrence counts and document gaps for each block and shard.

    Occurrences are sorted by key and document. Each is delta-encoded against the previous document
    index, modulo the number of documents present, so most gaps are 0 or small.
    """
    for lang, block in iter_language_blocks(batches):
        keys, offsets, doc_indices = _build_inverted_index(block["text"], order)
        shards, shard_offsets = find_shard_ranges(keys, n_shards, 8 * order)
        for shard, (start, end) in zip(shards, pairwise(shard_offsets)):
            key_deltas = np.diff(keys[start:end].view(np.int64), prepend=0)
            doc_mask, gaps = _delta_encode_docs(
                doc_indices[offsets[start] : offsets[end]], block.num_rows
            )
            digests = block["digest"].to_numpy()
            counts = np.diff(offsets[start : end + 1])
            arrays = (digests[doc_mask], key_deltas, counts, gaps)
            yield [[lang], [shard], *([compress_integers(values)] for values in arrays)]


def _build_inverted_index(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct keys, posting list offsets and document indices."""
    occurrences = _hash_ngrams_in_place(extract_ngrams(texts, order), order)
    occurrences <<= _DOC_BITS
    doc_lengths = pc.binary_length(texts).to_numpy() + 1
    occurrences |= np.repeat(np.arange(len(texts), dtype=np.uint16), doc_lengths)
    occurrences.sort()
    doc_indices = occurrences.astype(np.uint16)
    occurrences >>= _DOC_BITS
    run_starts = find_run_starts(occurrences)
    return occurrences[run_starts], np.append(run_starts, len(occurrences)), doc_indices


def _delta_encode_docs(
    doc_indices: np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the documents in ``doc_indices`` and their delta-encoded dense indices."""
    doc_mask = np.zeros(n_docs, bool)
    doc_mask[doc_indices] = True
    dense_indices = (np.cumsum(doc_mask) - 1).astype(np.uint16)[doc_indices]
    gaps = dense_indices.astype(np.int32)
    gaps[1:] -= dense_indices[:-1]
    gaps %= np.int32(doc_mask.sum())
    return doc_mask, gaps.astype(np.uint16)


def _compute_partial_sums(shard: pa.Table, postings: pa.Table) -> list:
    """Join postings to the shard's costs, then sum costs and counts per document."""
    if not postings.num_rows:
        return []
    keys, costs = (
        decompress_integers(shard[name][0].as_py(), np.int64)
        for name in ("keys", "costs")
    )

    def aggregate_block(index: int) -> np.ndarray:
        (row,) = postings.slice(index, 1).to_pylist()
        digests, key_deltas, counts = (
            decompress_integers(row[n], np.int64) for n in ("digests", "steps", "sizes")
        )
        doc_indices = np.cumsum(
            decompress_integers(row["gaps"], np.uint16), dtype=np.int64
        )
        doc_indices %= len(digests)
        posting_costs = np.repeat(
            costs[np.searchsorted(keys, np.cumsum(key_deltas))].astype(float), counts
        )
        return np.stack(
            [
                digests,
                np.bincount(doc_indices, posting_costs).astype(np.int64),
                np.bincount(doc_indices),
            ]
        )

    sums = np.hstack([aggregate_block(index) for index in range(postings.num_rows)])
    return [pa.repeat(shard["lang"][0], sums.shape[1]), *sums]
