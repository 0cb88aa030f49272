"""Text deduplication, so that heavily duplicated texts cannot skew corpus statistics.

Near duplicates are detected with MinHash over word shingles, using built-in expressions. Each text
has four LSH keys of two min-hashes each. An edit rarely changes all four, and boilerplate rarely
determines an entire key. Grouping uses only the hashes and generates no candidate pairs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.corpus import save
from lapledger.llm.expressions import (
    let,
    hash_shingles,
    with_columns_evaluated_once,
    split_words,
)
from lapledger.operators.joins import join_lookup

_WINDOW_WORDS = 5
_N_LSH_KEYS = 4


@dataclass(frozen=True)
class DuplicateIndex:
    """Index of exact and near duplicates, keyed by ``digest``.

    ``texts`` lists all distinct texts. ``copied`` lists the duplicated ones, with ``leads`` marking
    group representatives.
    """

    texts: DataFrame
    copied: DataFrame

    def once(self, df: DataFrame) -> DataFrame:
        """Keep one row per duplicate group. Rows with the same ``digest`` must be identical."""
        representatives = save(
            join_lookup(df, self.copied.filter("leads"), ["digest"], "semi").distinct()
        ).rows
        return join_lookup(df, self.copied, ["digest"], "anti").unionByName(
            representatives
        )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return ``lang`` and ``text`` with exact and near duplicates removed within each language.

    Among texts that share an LSH key, all but the smallest hash are dropped, regardless of order.
    """
    texts = with_digest(docs.select("lang", "text"))
    return find_duplicates(with_shingle_hashes(texts)).once(texts).drop("digest")


def with_digest(docs: DataFrame) -> DataFrame:
    """Add ``digest``, a hash of the language and text that identifies exact duplicates."""
    return docs.withColumn("digest", F.xxhash64("lang", "text"))


def with_shingle_hashes(
    docs: DataFrame, shingle_size: int = _WINDOW_WORDS
) -> DataFrame:
    """Add shingle hashes as ``windows``. A text too short for two shingles is hashed whole."""

    def compute_hashes(words: Column) -> Column:
        return F.coalesce(
            hash_shingles(words, shingle_size), F.array(F.xxhash64(words))
        )

    return with_columns_evaluated_once(
        docs, windows=let(split_words("text"), compute_hashes)
    )


def find_duplicates(df: DataFrame, *metric_cols: str) -> DuplicateIndex:
    """Build a duplicate index from the ``lang``, ``digest`` and ``windows`` columns.

    ``metric_cols`` are stored with the distinct texts and must depend only on the text.
    """
    digest = F.col("digest")
    signatures = save(_compute_lsh_keys(df, metric_cols))
    members = signatures.rows.select(digest, "count", F.explode("keys").alias("key"))
    buckets = members.groupBy("key").agg(
        F.min(digest).alias("first"), F.sum("count").alias("size")
    )
    duplicates = join_lookup(members, buckets.filter("size > 1"), ["key"]).groupBy(
        digest, "count"
    )
    duplicates = duplicates.agg(F.bool_and(digest == F.col("first")).alias("leads"))
    duplicates = save(duplicates.filter("count > 1 OR NOT leads").drop("count")).rows
    return DuplicateIndex(signatures.rows.select(digest, *metric_cols), duplicates)


def _select_signature_shingles(shingles: Column) -> Column:
    """Select the shingles used for a text's MinHash signature.

    A highly repetitive text has so few distinct shingles that a single edit would dominate its
    signature, so only its repeated shingles are used.
    """

    def filter_repeated(sorted_shingles: Column) -> Column:
        return F.filter(
            sorted_shingles, lambda shingle, i: shingle == F.get(sorted_shingles, i - 1)
        )

    is_repetitive = 2 * F.size(F.array_distinct(shingles)) < F.size(shingles)
    return F.when(
        is_repetitive, let(F.sort_array(shingles), filter_repeated)
    ).otherwise(shingles)


def _compute_lsh_keys(df: DataFrame, metric_cols: tuple[str, ...]) -> DataFrame:
    """Return one row per ``digest`` with its ``metric_cols``, row ``count`` and LSH ``keys``.

    Each key hashes the minimum and maximum shingle hash under one hash function. Unlike array
    higher-order functions, these aggregates support codegen, and partial aggregation reduces each
    text to one row before the shuffle.
    """
    group_cols = ["digest", "lang", *metric_cols]
    shingle = F.col("window")
    hashes = [
        shingle,
        *(F.xxhash64(shingle, F.lit(salt)) for salt in range(1, _N_LSH_KEYS)),
    ]
    keys = F.array(
        *(F.xxhash64("lang", F.min(hash_col), F.max(hash_col)) for hash_col in hashes)
    )
    row_count = F.count_if(F.col("place") == 0)
    df = df.select(
        *group_cols, _select_signature_shingles(F.col("windows")).alias("windows")
    )
    # Arrays are never empty, but a non-outer explode would evaluate each one twice to check.
    df = df.select(*group_cols, F.posexplode_outer("windows").alias("place", "window"))
    return (
        df.groupBy(group_cols)
        .agg(row_count.alias("count"), keys.alias("keys"))
        .drop("lang")
    )
