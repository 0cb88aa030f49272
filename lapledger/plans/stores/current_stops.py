"""The latest record for each pit stop, and mean pit times updated as corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.functions import all_not_null
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY, STOP_KEY
from lapledger.plans.stores.batches import get_next_batch
from lapledger.sources.keyed_table import (
    KeyedTable,
    open_quarantine_table,
    quarantine_rows,
)
from lapledger.sources.tables import SCHEMAS, Source, read_table

# The latest record takes precedence. The other columns only break ties deterministically.
_PRECEDENCE_COLUMNS = ["loaded_at", "duration", "lap", "stopped_at"]

_MEANS_SCHEMA = "driver_id bigint, race_id bigint, n_stops bigint, avg_duration double, last_run int"


class PitStopStore:
    """A stored table with one row per stop, and a quarantine for records with null key columns."""

    def __init__(self, spark: SparkSession, folder: str):
        self.current = _open_current_stops_table(spark, folder)
        self.quarantine = open_quarantine_table(
            spark, f"{folder}/quarantine", SCHEMAS["pit_stops"]
        )

    def merge(self, pit_stops: DataFrame) -> None:
        """Merge a batch of records. Merging is idempotent and independent of batch order."""
        quarantine_rows(pit_stops.filter(~all_not_null(*STOP_KEY)), self.quarantine)
        self.current.merge(pit_stops.filter(all_not_null(*STOP_KEY)))

    def catch_up(self, pit_stops: DataFrame) -> None:
        """Ingest the records that arrived since the last run. Write nothing if there are none."""
        if batch := get_next_batch(pit_stops, self.current.progress.get("mark")):
            quarantine_rows(
                batch.rows.filter(~all_not_null(*STOP_KEY)), self.quarantine
            )
            self.current.merge(
                batch.news_for(self.current, all_not_null(*STOP_KEY)), mark=batch.mark
            )


class MeanPitTimeStore:
    """An incrementally refreshed table of mean pit times, based on each stop's latest record."""

    def __init__(self, spark: SparkSession, folder: str):
        self._current = _open_current_stops_table(spark, folder)
        self.means = KeyedTable(spark, f"{folder}/means", _MEANS_SCHEMA, ENTRY_KEY)

    def catch_up(self, pit_stops: DataFrame) -> None:
        """Recompute the means affected by new records. Write nothing if there are none.

        The records and the progress are committed last, so an interrupted run is safe to retry.
        """
        stops_table = self._current
        progress = stops_table.progress
        if batch := get_next_batch(pit_stops, progress.get("mark")):
            new_stops = batch.news_for(stops_table, all_not_null(*STOP_KEY))
            existing_stops = stops_table.read_matching(new_stops.select(ENTRY_KEY))
            latest_stops = stops_table.winners(
                existing_stops.union(new_stops.select(existing_stops.columns))
            )
            run_number = progress.get("run", 0) + 1
            extra_columns = {"n_stops": F.col("n_rows"), "last_run": F.lit(run_number)}
            self.means.upsert(
                facts.aggregate_entry_pit_times(latest_stops).withColumns(extra_columns)
            )
            stops_table.merge(new_stops, run=run_number, mark=batch.mark)


def pit_stops_upsert(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Upsert new records, including late arrivals and corrections, into the current stops table."""
    store = PitStopStore(
        spark, scratch.get_or_allocate_folder(spark, folder, "pit-stops")
    )
    store.catch_up(read_table(spark, source, "pit_stops"))
    return store.current.read()


def avg_pit_stop_incremental(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored mean pit times; corrections replace earlier records."""
    store = MeanPitTimeStore(
        spark, scratch.get_or_allocate_folder(spark, folder, "mean-pit-times")
    )
    store.catch_up(read_table(spark, source, "pit_stops"))
    return store.means.read()


def _open_current_stops_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/current", SCHEMAS["pit_stops"], STOP_KEY, _PRECEDENCE_COLUMNS
    )
