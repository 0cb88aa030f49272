"""Shared utilities for streaming jobs: sources, sinks, triggers and watermarks."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lapledger import scratch
from lapledger.functions import ColumnOrName
from lapledger.session import is_local, temporary_settings
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.tables import SCHEMAS, table_path

# Spark's watermark starts at 1970 and would drop older rows as late, so event times are shifted
# forward by whole days, which keeps every window aligned.
_EVENT_TIME_OFFSET = timedelta(days=730_000)

# Spark treats a row whose event time equals the watermark as late.
_WATERMARK_SLACK = timedelta(seconds=1)

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# A query copies the session config at startup, so only one job at a time may override it.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger settings. By default, a job processes all available input in one batch and stops."""

    files_per_batch: int | None = None
    """Maximum files per micro-batch. Jobs with a watermark need them in ``loaded_at`` order."""

    interval: str | None = None
    """Processing-time trigger interval, e.g. ``"1 minute"``. If set, the job runs until stopped."""


CATCH_UP_TRIGGER = Pace()


class StreamJob:
    """A streaming job that keeps its output tables and per-query checkpoints in one folder."""

    def __init__(self, spark: SparkSession, folder: str | None, trigger_config: Pace):
        self._spark = spark
        self._folder = scratch.get_or_allocate_folder(spark, folder, "stream")
        self._pace = trigger_config

    def feed(self, source: str | PathLike, name: str) -> DataFrame:
        """Read a table from the ``source`` folder as a stream, using its declared schema."""
        reader = self._spark.readStream.schema(SCHEMAS[name])
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        # Using a glob allows the path to be either a single file or a folder.
        return reader.parquet(table_path(source, f"{{{name}}}"))

    def table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        precedence_cols: Sequence[str] = (),
    ) -> KeyedTable:
        """Open a keyed table in the job's folder."""
        return KeyedTable(
            self._spark, f"{self._folder}/{name}", schema, keys, precedence_cols
        )

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each batch of new or updated rows to ``process_batch``, which must be idempotent."""
        self._run(
            {"updates": df.writeStream.outputMode("update").foreachBatch(process_batch)}
        )

    def keep_current(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregate's updates into the ``result`` table and return its rows."""
        target = self.table("result", df.schema, keys)
        self.for_each_batch(df, lambda batch_df, _: target.upsert(batch_df))
        return target.read()

    def accumulate(
        self,
        df: DataFrame,
        target: KeyedTable,
        key: str,
        compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply each micro-batch exactly once to ``target``, which holds all of the state.

        ``compute_changes`` takes the stored rows matching the batch on ``key``, and the batch. It
        returns the rows to upsert. The batch ID is committed with them to detect replays.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > target.progress.get("batch_id", -1):
                stored = target.read_matching(batch_df.select(key))
                target.upsert(compute_changes(stored, batch_df), batch_id=batch_id)

        self.for_each_batch(df, upsert_batch)
        return target.read()

    def append(self, **streams: DataFrame) -> dict[str, DataFrame]:
        """Append each stream exactly once to its named Parquet table and return the tables."""
        paths = {name: f"{self._folder}/{name}" for name in streams}
        self._run(
            {
                name: df.writeStream.format("parquet").option("path", paths[name])
                for name, df in streams.items()
            }
        )
        return {
            name: self._spark.read.schema(df.schema).parquet(paths[name])
            for name, df in streams.items()
        }

    def _run(self, writers: dict[str, DataStreamWriter]) -> None:
        """Run the queries concurrently until all terminate or one fails."""
        interval = self._pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        queries = []
        try:
            with _query_start_lock, temporary_settings(
                self._spark, _query_settings(self._spark)
            ):
                for name, writer in writers.items():
                    checkpoint = f"{self._folder}/checkpoints/{name}"
                    queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()


def _query_settings(spark: SparkSession) -> dict[str, str]:
    # No output here waits for a watermark, so state eviction can wait for the next non-empty batch.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    # On a cluster, state can outgrow the JVM heap, where Spark keeps it by default.
    if not is_local(spark) and not spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
        settings[STATE_STORE_PROVIDER_KEY] = ROCKSDB_PROVIDER
    # Tracking the RocksDB row count costs a lookup before every write and is only used for metrics.
    if not spark.conf.get(TRACK_STATE_ROWS_KEY, None):
        settings[TRACK_STATE_ROWS_KEY] = "false"
    return settings


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_shifted_time(timestamp: ColumnOrName) -> Column:
    """Shift a timestamp forward by the event-time offset used for watermarks."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(_EVENT_TIME_OFFSET))


def from_shifted_time(shifted_time: ColumnOrName) -> Column:
    """Convert a shifted event time back to the original timestamp."""
    return F.timestamp_micros(
        F.unix_micros(shifted_time) - to_micros(_EVENT_TIME_OFFSET)
    )


def with_shifted_watermark(
    df: DataFrame, time_col: str, output_col: str, lateness: timedelta = timedelta()
) -> DataFrame:
    """Add the shifted ``time_col`` as ``output_col`` and set a watermark on it."""
    delay = f"{to_micros(lateness + _WATERMARK_SLACK)} microseconds"
    return df.withColumn(output_col, to_shifted_time(time_col)).withWatermark(
        output_col, delay
    )


def is_on_time(lateness: timedelta) -> Column:
    """Return whether a pit-stop report was loaded at most ``lateness`` after its stop."""
    delay = F.unix_micros("loaded_at") - F.unix_micros("stopped_at")
    return (delay <= to_micros(lateness)).eqNullSafe(True)


def filter_on_time_stops(stream: DataFrame, lateness: timedelta) -> DataFrame:
    """Return on-time reports, with the shifted ``stopped_at`` as a watermarked ``clock`` column.

    One stop dated far in the future would advance an ordinary watermark past all subsequent rows.
    To avoid dropping on-time reports, a second, empty branch sets a watermark on ``loaded_at``,
    and Spark uses the minimum of the two.
    """
    stops = with_shifted_watermark(
        stream.filter(is_on_time(lateness)), "stopped_at", "clock", lateness
    )
    load_times = with_shifted_watermark(
        stream.select("loaded_at"), "loaded_at", "clock", lateness
    )
    return stops.unionByName(
        load_times.filter(F.unix_micros("clock") < 0), allowMissingColumns=True
    )
