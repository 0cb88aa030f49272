"""Corpus operators with their production settings, applied to a directory of stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm import (
    chat,
    kneser_ney,
    licenses,
    mixing,
    packing,
    perplexity,
    pii,
    quality_rules,
    simhash,
    substrings,
    tokens,
    top_k,
)
from lapledger.llm.corpus import read_corpus
from lapledger.llm.license_rules import PLAIN_NAMES
from lapledger.llm.pii_labelers import KINDS
from lapledger.operators.ordering import sort_with_row_number

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SIZE_FACTOR = 1.5
MAX_EPOCHS = 2
PASSAGE_WORDS = 20
SEQUENCE_TOKENS = 2048
VECTOR_SCALE = 64
QUERY_EVERY = 20
N_NEIGHBOURS = 20


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_corpus(spark, source, "documents")
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments in the training mix."""
    return build_training_mix(read_corpus(spark, source, "documents")).usage()


def build_training_mix(docs: DataFrame) -> mixing.Mix:
    """Build the mix, assigning weights round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = sort_with_row_number(sources, [F.asc_nulls_last("source")], "number")
    weight = F.lit(SOURCE_WEIGHTS)[(F.col("number") - 1) % len(SOURCE_WEIGHTS)]
    return mixing.Mix(
        docs, numbered.withColumn("weight", weight), MIX_SIZE_FACTOR, MAX_EPOCHS
    )


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license labels.

    The four best-known license names are included even when a higher-priority rule matches.
    """
    scanned = licenses.scan_licenses(read_corpus(spark, source, "documents"))
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"] < len(PLAIN_NAMES)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scanned.select(
        *("doc_id", "n_words"),
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_detections["start"]).cast("bigint").alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], F.col("labels"))).alias(
            "labels"
        ),
        "score",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining text's digest."""
    docs = read_corpus(spark, source, "documents")
    return substrings.remove_repeated_passages(docs, PASSAGE_WORDS).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
        "longest_repeat",
    )


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_sequence_layout(read_corpus(spark, source, "documents"))


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokens.tokenize_documents(
        docs, tokens.get_tokenizer_path(), SEQUENCE_TOKENS
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts, distances from its language profile and filter decision."""
    docs = read_corpus(spark, source, "documents")
    return quality_rules.evaluate_quality(
        docs, quality_rules.fit_reference_profiles(docs)
    )


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Repair each conversation's roles and render it for training."""
    return chat.format_chats(read_corpus(spark, source, "conversations"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""
    docs = read_corpus(spark, source, "documents")
    detections = pii.find_personal_data(docs, pii.train_span_classifier(docs))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in KINDS
            if kind.certain
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for every 20th embedding."""
    vector = top_k.quantize("embedding", VECTOR_SCALE).alias("vector")
    vectors = read_corpus(spark, source, "embeddings").select("vec_id", vector)
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return top_k.find_top_inner_products(query_vectors, vectors, N_NEIGHBOURS)


def perplexity_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Train on trusted documents and return each document's perplexity and filter decision."""
    docs, labels = (
        read_corpus(spark, source, name) for name in ("documents", "labels")
    )
    model = kneser_ney.train_language_model(
        perplexity.filter_trusted_documents(docs, labels)
    )
    return perplexity.classify_by_perplexity(docs, model)
