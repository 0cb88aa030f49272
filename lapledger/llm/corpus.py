"""Corpus table I/O and helpers for preserving document columns through an operator."""

from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import files, scratch
from lapledger.session import temporary_settings
from lapledger.sources.tables import table_path

# Spark's minimum input split size, which leaves cores idle on small tables.
_MIN_SPLIT_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
_SINGLE_ROW_GROUP_CONF = {
    "parquet.block.row.count.limit": "1",
    "parquet.column.statistics.enabled": "false",
    "spark.sql.parquet.compression.codec": "none",
}


def read_corpus(
    spark: SparkSession, folder: str | PathLike, table_name: str
) -> DataFrame:
    """Read a corpus table, repartitioning it if it is too small to use all cores."""
    path = table_path(folder, table_name)
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = files.size_in_bytes(spark, path) < parallelism * _MIN_SPLIT_BYTES
    return df.repartition(parallelism) if is_small else df


def save(
    df: DataFrame, bucket_by: str | None = None, **metrics: Column
) -> scratch.Snapshot:
    """Materialize a DataFrame in shared scratch storage and eagerly clean up its shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        if bucket_by:
            return scratch.write_bucketed_snapshot(df, bucket_by, **metrics)
        return scratch.snapshot(df, **metrics)


def save_blocks(df: DataFrame, **metrics: Column) -> scratch.BucketedSnapshot:
    """``save`` rows that each hold a compressed ``block``, bucketed by that column.

    By default Parquet copies these rows for buffering, statistics and compression. With those
    disabled, writers and readers hold one block at a time, however many files they have open.
    """
    with temporary_settings(df.sparkSession, _SINGLE_ROW_GROUP_CONF):
        return save(df, bucket_by="block", **metrics)


def save_in_small_batches(df: DataFrame, **metrics: Column) -> scratch.Snapshot:
    """``save`` a DataFrame that sends text to Python workers, using Arrow batches of about 1 MB.

    Default batches are up to 64 MB, and each task holds several copies in off-heap memory.
    """
    with temporary_settings(df.sparkSession, _SMALL_BATCH_CONF):
        return save(df, **metrics)


def with_original_columns(
    docs: DataFrame, *working_cols: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Select ``working_cols`` and pass all input columns through under collision-free aliases.

    Also returns a mapping from each original name to the expression that restores that column.
    """
    aliases = {name: f"_original_{i}" for i, name in enumerate(docs.columns)}
    originals = {name: F.col(alias).alias(name) for name, alias in aliases.items()}
    return (
        docs.toDF(*aliases.values()).select(
            "*", *(originals[name] for name in working_cols)
        ),
        originals,
    )


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct to avoid name collisions with working columns.

    Identical rows get the same ``key``, which sorts by ``doc_id`` with nulls last.
    """
    doc, doc_id = F.col("doc"), F.col("doc.doc_id")
    digest = F.xxhash64(F.to_json(doc.dropFields("text")), doc["text"])
    key = F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), digest.alias("digest")
    )
    return docs.select(F.struct("*").alias("doc")).select("doc", key.alias("key"))


def join_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Join ``doc`` onto ``selected_keys`` by ``key``, deduplicating documents to avoid fan-out."""
    return wrap_documents(docs).dropDuplicates(["key"]).join(selected_keys, "key")
