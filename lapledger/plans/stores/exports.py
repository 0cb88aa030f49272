"""Exports for downstream tools: CSV folders and a Parquet table partitioned by year."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger import scratch
from lapledger.functions import all_not_null
from lapledger.functions.dates import whole_years
from lapledger.functions.parsing import parse_clock_millis, iso_date
from lapledger.operators.joins import join_lookup
from lapledger.operators.ordering import sort_with_row_number
from lapledger.plans import facts
from lapledger.plans.facts import ENTRY_KEY, STOP_KEY
from lapledger.plans.reports.standard import avg_pit_stop
from lapledger.sources.csv_folders import read_csv, write_csv
from lapledger.sources.journal import Journal
from lapledger.sources.tables import Source, read_table, read_tables

# Spark's partition name for null values.
_NULL_YEAR_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def csv_export_round_trip(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Export the results with their drivers' free text as CSV, and read them back unchanged."""
    results, drivers = read_tables(spark, source, "results", "drivers")
    export_df = results.join(drivers, "driver_id").select(
        "result_id",
        *ENTRY_KEY,
        "position_order",
        "code",
        "forename",
        "surname",
        "notes",
    )
    return _round_trip_csv(
        export_df, scratch.get_or_allocate_folder(spark, folder, "results-export")
    )


def export_mean_pit_times(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Export only report 1 (mean pit times) as CSV, and read it back with the same schema."""
    means = avg_pit_stop(spark, source)
    return _round_trip_csv(
        means, scratch.get_or_allocate_folder(spark, folder, "means-export")
    )


def pit_stops_sorted_export(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Export all pit stops sorted by ascending duration, with a global row number."""
    seconds = (parse_clock_millis("duration") / 1000).alias("seconds")
    pit_stops = read_table(spark, source, "pit_stops").select(seconds, *STOP_KEY)
    numbered = sort_with_row_number(pit_stops, pit_stops.columns, "row_no")
    write_csv(numbered, scratch.get_or_allocate_folder(spark, folder, "sorted-stops"))
    return numbered


def _round_trip_csv(df: DataFrame, folder: str) -> DataFrame:
    write_csv(df, folder)
    return read_csv(df.sparkSession, folder, df.schema)


class EntryTable:
    """One row per result with driver, race and pit-stop facts, partitioned by year."""

    SCHEMA = (
        "result_id bigint, year int, race_id bigint, driver_id bigint, surname string, "
        "position int, age int, n_stops bigint, avg_duration double"
    )
    _INPUTS = ("results", "drivers", "races", "pit_stops")

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def catch_up(self, source: Source) -> None:
        """Rebuild only the year partitions whose inputs have changed since the last run.

        Changes are detected with a digest of each year's inputs, saved only after the partition is
        written. New rows, late arrivals and driver or race corrections are therefore never missed.
        """
        journal = Journal(self._spark, self._folder)
        old_digests = dict(journal.latest().get("digests", []))
        new_digests = dict(
            _compute_year_digests(
                *read_tables(self._spark, source, *self._INPUTS)
            ).collect()
        )
        changed_years = {
            year
            for year in old_digests | new_digests
            if old_digests.get(year) != new_digests.get(year)
        }
        if changed_years:
            self.rebuild(source, changed_years)
        if changed_years or not old_digests:
            journal.append({"digests": list(new_digests.items())})

    def rebuild(self, source: Source, years: Collection[int | None]) -> None:
        """Overwrite the partitions for ``years``, aggregating only their pit stops."""
        results, drivers, races, pit_stops = read_tables(
            self._spark, source, *self._INPUTS
        )
        in_years = F.col("year").isin([year for year in years if year is not None])
        races_with_results = (
            results.select("race_id").distinct().join(races, "race_id", "left")
        )
        races = scratch.snapshot(
            races_with_results.filter(F.coalesce(in_years, F.lit(None in years))),
            years=F.collect_set(F.array("year")),
        )
        results, pit_stops = (
            join_lookup(df, races.rows, ["race_id"], "semi")
            for df in (results, pit_stops)
        )
        entries = _build_entries(results, drivers, races.rows, pit_stops)
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        writer = entries.hint("rebalance", "year").write.partitionBy("year")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._folder
        )

        # Dynamic overwrite skips partitions that no longer have rows, so clear them explicitly.
        for year in set(years) - {year for (year,) in races.figures["years"]}:
            partition_path = (
                f"{self._folder}/year={_NULL_YEAR_PARTITION if year is None else year}"
            )
            entries.drop("year").limit(0).write.mode("overwrite").parquet(
                partition_path
            )

    def read(self) -> DataFrame:
        """Return the stored rows; filtering on ``year`` enables partition pruning."""
        schema = StructType.fromDDL(self.SCHEMA)
        return (
            self._spark.read.schema(schema).parquet(self._folder).select(schema.names)
        )


def _compute_year_digests(
    results: DataFrame, drivers: DataFrame, races: DataFrame, pit_stops: DataFrame
) -> DataFrame:
    """Hash the inputs of each year with results. Pit stops are append-only, so a count suffices."""
    entry_json = F.to_json(
        F.struct("result_id", *ENTRY_KEY, "position_order", "surname", "dob")
    )
    entries_by_race = results.join(drivers, "driver_id", "left").groupBy("race_id")
    race_json = F.to_json(F.struct("entries", "count", "race_date"))
    return (
        entries_by_race.agg(F.bit_xor(F.xxhash64(entry_json)).alias("entries"))
        .join(pit_stops.groupBy("race_id").count(), "race_id", "left")
        .join(races, "race_id", "left")
        .groupBy("year")
        .agg(F.bit_xor(F.xxhash64(race_json)))
    )


def _build_entries(
    results: DataFrame, drivers: DataFrame, races: DataFrame, pit_stops: DataFrame
) -> DataFrame:
    driver_details = drivers.select(
        "driver_id", "surname", iso_date("dob").alias("born")
    )
    pit_times = facts.aggregate_entry_pit_times(
        pit_stops.filter(all_not_null(*ENTRY_KEY))
    )
    return (
        join_lookup(results, pit_times, ENTRY_KEY, "left")
        .join(driver_details, "driver_id", "left")
        .join(races, "race_id", "left")
        .select(
            "result_id",
            "year",
            *ENTRY_KEY,
            "surname",
            facts.position().alias("position"),
            whole_years(F.datediff("race_date", "born")).alias("age"),
            F.coalesce("n_rows", F.lit(0)).alias("n_stops"),
            "avg_duration",
        )
    )


def entry_table_by_year(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Publish an analysis-ready table of race entries by year; a rerun rewrites changed years."""
    table = EntryTable(spark, scratch.get_or_allocate_folder(spark, folder, "entries"))
    table.catch_up(source)
    return table.read()
