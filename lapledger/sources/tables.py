"""The racing source tables and their schemas.

Positions, wins, times, birth dates, codes and names are raw CSV text, parsed by
``functions.parsing``. Primary keys are unique and non-null, except that ``pit_stops`` and
``lap_times`` have none and ``result_amendments`` may contain duplicates. Foreign keys may be null
or match no row.
"""

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

Source = str | PathLike | Mapping[str, DataFrame]
"""A folder containing ``<table>.parquet`` for each table, or a mapping of names to DataFrames."""

SCHEMAS = {
    "circuits": "circuit_id bigint, name string, country string, lat double, lng double",
    "constructors": "constructor_id bigint, name string, nationality string, predecessor_id bigint",
    "csv_files": "file_id bigint, dataset string, delivered_at timestamp, body string",
    "driver_standings": (
        "standing_id bigint, race_id bigint, driver_id bigint, points double, wins string, "
        "loaded_at timestamp"
    ),
    "drivers": (
        "driver_id bigint, code string, forename string, surname string, dob string, "
        "nationality string, notes string"
    ),
    "finish_statuses": "status_id bigint, label string, category string",
    "lap_times": "race_id bigint, driver_id bigint, lap int, track_position int, lap_time string",
    "pit_stops": (
        "race_id bigint, driver_id bigint, stop_no int, lap int, stopped_at timestamp, "
        "duration string, loaded_at timestamp"
    ),
    "qualifying": (
        "qualify_id bigint, race_id bigint, driver_id bigint, q1 string, q2 string, q3 string"
    ),
    "races": (
        "race_id bigint, series_id bigint, year int, round_no int, circuit_id bigint, "
        "name string, race_date date"
    ),
    "result_amendments": (
        "amendment_id bigint, result_id bigint, kind string, race_id bigint, driver_id bigint, "
        "position_order string, points double, reason string, issued_at timestamp, "
        "loaded_at timestamp"
    ),
    "results": (
        "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, grid int, "
        "position_order string, points double, laps int, status_id bigint, loaded_at timestamp"
    ),
}


def table_path(folder: str | PathLike, name: str) -> str:
    """Return a table's path, which may be one Parquet file or a folder of them."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one table from ``source``, using the declared schema to avoid schema inference."""
    if isinstance(source, Mapping):
        return source[name]
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several tables from ``source``, in the given order."""
    return [read_table(spark, source, name) for name in names]
