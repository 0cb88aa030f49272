"""Intermediate tables in the cluster's shared storage.

Data that a job must compute only once is written under ``spark.checkpoint.dir``, where it survives
executor loss. A local session without that setting uses a temporary folder instead.
"""

import tempfile
import uuid
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from lapledger.files import UniqueDirectory
from lapledger.session import is_local, get_shuffle_partitions, temporary_settings

_application_folders: dict[str, UniqueDirectory] = {}


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="lapledger-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """Return a folder that every executor can access."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return f"file://{_get_local_root().name}"
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def allocate_folder(spark: SparkSession, label: str) -> UniqueDirectory:
    """Allocate a unique path under this application's folder in shared storage."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = UniqueDirectory(
            spark, get_shared_root(spark), "lapledger"
        )
    return UniqueDirectory(spark, _application_folders[app_id].path, label)


def get_or_allocate_folder(spark: SparkSession, folder: str | None, label: str) -> str:
    """Return ``folder`` if given, otherwise a new scratch folder for temporary job output."""
    return allocate_folder(spark, label).path if folder is None else str(folder)


def remove_scratch_folders(spark: SparkSession) -> None:
    """Remove this application's scratch folders. DataFrames that read from them become unusable."""
    folder = _application_folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        folder.remove()


@dataclass(frozen=True)
class Snapshot:
    """A scratch table and the metrics (``figures``) observed while writing it."""

    spark: SparkSession
    folder: UniqueDirectory
    schema: StructType
    figures: dict[str, Any]

    @property
    def rows(self) -> DataFrame:
        """A new scan of the table. With separate scans, Spark need not disambiguate self-joins."""
        return self.spark.read.schema(self.schema).parquet(self.folder.path)


def snapshot(rows: DataFrame, **figures: Column) -> Snapshot:
    """Write ``rows`` to a scratch table, computing the metrics in ``figures`` in the same pass."""
    spark = rows.sparkSession
    folder = allocate_folder(spark, "table")
    observation = Observation()
    if figures:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        )
    rows.write.parquet(folder.path)
    return Snapshot(spark, folder, rows.schema, observation.get if figures else {})


@dataclass(frozen=True)
class BucketedSnapshot(Snapshot):
    """A scratch table bucketed by a key, with one bucket per shuffle partition."""

    buckets: DataFrame
    """A scan with one task per bucket, which Spark groups by that key without a shuffle."""


def write_bucketed_snapshot(
    rows: DataFrame, key: str, **figures: Column
) -> BucketedSnapshot:
    """Write a ``snapshot`` bucketed by ``key``, without a shuffle or a sort.

    A task keeps one file open per bucket it writes to, so each task should cover few buckets.
    """
    spark = rows.sparkSession
    folder = allocate_folder(spark, "table")
    n_buckets = get_shuffle_partitions(spark)
    observation = Observation()
    if figures:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        )
    # Bucketing metadata requires a catalog table. The files and the scan survive dropping it.
    table_name = f"lapledger_{uuid.uuid4().hex}"
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": str(n_buckets + 1)}
    with temporary_settings(spark, writer_settings):
        rows.write.bucketBy(n_buckets, key).saveAsTable(
            table_name, "parquet", path=folder.path
        )
    try:
        bucketed_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
    return BucketedSnapshot(
        spark, folder, rows.schema, observation.get if figures else {}, bucketed_df
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to truncate lineage and give join planning accurate size statistics."""
    return snapshot(rows).rows


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving the partitioning and the order within each partition."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(
            allocate_folder(rows.sparkSession, "checkpoints").path
        )
    return rows.checkpoint()
