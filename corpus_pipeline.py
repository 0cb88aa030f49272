"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra columns of any name. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm import pii, quality_rules, queries, simhash
from lapledger.llm.corpus import read_corpus, save


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive, or outliers for their language.

    Null and empty texts count as too short. Nulls in other columns never cause a rejection, and
    duplicate rows are all kept or all dropped.
    """
    return quality_rules.drop_poor_quality(
        docs, quality_rules.fit_reference_profiles(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    Null ids sort last, a hash breaks ties, and identical rows collapse to one. All texts without
    words, including nulls, form a single group.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``.

    All rows are preserved, including duplicates, and null text stays null.
    """
    redacted = pii.redact_personal_data(docs, pii.train_span_classifier(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice produces two rows.

    Null is treated as its own source, duplicate rows count as separate documents, and texts
    without words are excluded.
    """
    return queries.build_training_mix(docs).documents().select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences.

    Duplicate rows are packed separately. Null or empty text yields only an end-of-document marker.
    """
    return queries.build_sequence_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", redact),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each output as scratch Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir)).rows
    return docs
