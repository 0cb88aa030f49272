"""Typed readers for the standard reports' five input tables, from CSV files or stored tables."""

import logging
from collections.abc import Callable, Iterator, Mapping
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger import files
from lapledger.functions.parsing import iso_date, present, whole_number
from lapledger.session import run_concurrently
from lapledger.sources.csv_folders import (
    MissingColumnError,
    count_open_quotes,
    scan_csv,
)
from lapledger.sources.tables import SCHEMAS, Source, read_table

_log = logging.getLogger(__name__)

# Only these two small datasets hold text that may contain line breaks.
_FREE_TEXT_DATASETS = ("drivers", "races")


class Field(NamedTuple):
    """A column required by the reports: its internal name, CSV header and parser."""

    name: str
    header: str
    parse: Callable[[Column], Column]


_RACE_ID = Field("race_id", "raceId", lambda raw: raw.try_cast("bigint"))
_DRIVER_ID = Field("driver_id", "driverId", lambda raw: raw.try_cast("bigint"))

FIELDS = {
    "pit_stops": (_RACE_ID, _DRIVER_ID, Field("duration", "duration", present)),
    "results": (
        _RACE_ID,
        _DRIVER_ID,
        Field("position_order", "positionOrder", whole_number),
    ),
    "drivers": (
        _DRIVER_ID,
        Field("code", "code", present),
        Field("forename", "forename", present),
        Field("surname", "surname", present),
        Field("dob", "dob", iso_date),
    ),
    "races": (
        _RACE_ID,
        Field("year", "year", lambda raw: raw.try_cast("int")),
        Field("name", "name", present),
    ),
    "driver_standings": (_RACE_ID, _DRIVER_ID, Field("wins", "wins", whole_number)),
}


def read_typed(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read and parse a table's required columns. Missing and malformed values become null."""
    typed_columns = [
        field.parse(F.col(field.name)).alias(field.name) for field in FIELDS[name]
    ]
    return read_table(spark, source, name).select(typed_columns)


def resolve_csv_path(spark: SparkSession, root: str, name: str) -> str:
    """Find a dataset under ``root``: a file or folder ``<name>.csv``, or a folder ``<name>``."""
    for path in (f"{root}/{name}.csv", f"{root}/{name}"):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"dataset {name} is not under {root}")


def scan_csv_table(
    spark: SparkSession, root: str, name: str, multiline: bool = False
) -> DataFrame:
    """Read one CSV dataset under ``root`` as string columns.

    Raises ``MissingColumnError``, naming dataset and column, if a file lacks a required column or
    the dataset has no header at all. Warns if values seem to span lines without ``multiline``.
    """
    path = resolve_csv_path(spark, root, name)
    headers = [field.header for field in FIELDS[name]]
    try:
        raw_df = scan_csv(spark, path, headers, multiline)
    except MissingColumnError as error:
        raise MissingColumnError(f"dataset {name}: {error}") from None
    if (
        name in _FREE_TEXT_DATASETS
        and not multiline
        and (n_open_quotes := count_open_quotes(spark, path))
    ):
        _log.warning(
            "dataset %s: %d lines have an open quote; use multiline",
            name,
            n_open_quotes,
        )
    return raw_df.toDF(*(field.name for field in FIELDS[name]))


def scan_csv_dataset(
    spark: SparkSession, root: str, multiline: bool = False
) -> dict[str, DataFrame]:
    """Read the five CSV datasets under ``root`` as strings, validating headers concurrently."""
    scans = run_concurrently(
        spark, lambda name: scan_csv_table(spark, root, name, multiline), FIELDS
    )
    return dict(zip(FIELDS, scans, strict=True))


class CsvTables(Mapping):
    """The CSV datasets under ``root`` as a ``Source``. Only those that a job reads must exist."""

    def __init__(self, spark: SparkSession, root: str, multiline: bool = False):
        self._scan = cache(lambda name: scan_csv_table(spark, root, name, multiline))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in FIELDS:
            raise ValueError(f"{name} is not among the CSV datasets")
        raw_df = self._scan(name)
        schema = StructType.fromDDL(SCHEMAS[name])
        return raw_df.withColumns(
            {c: F.col(c).try_cast(schema[c].dataType) for c in raw_df.columns}
        )

    def __iter__(self) -> Iterator[str]:
        return iter(FIELDS)

    def __len__(self) -> int:
        return len(FIELDS)


def load_csv_dataset(
    spark: SparkSession, root: str, multiline: bool = False
) -> dict[str, DataFrame]:
    """Load the five CSV datasets under ``root`` as typed tables. No row is dropped."""
    raw_tables = scan_csv_dataset(spark, root, multiline)
    return {name: read_typed(spark, raw_tables, name) for name in FIELDS}


def profile_dataset(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute data quality metrics for each column of a scanned dataset.

    Counts rows, missing values, values that are present but malformed, and distinct parsed
    values.
    """
    return reduce(
        DataFrame.unionByName,
        (_profile_table(name, raw_tables[name]) for name in FIELDS),
    )


def _profile_table(name: str, raw_df: DataFrame) -> DataFrame:
    def build_metrics(field: Field) -> Column:
        is_missing = present(field.name).isNull()
        parsed = field.parse(F.col(field.name))
        return F.struct(
            F.lit(name).alias("dataset"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(is_missing).alias("n_missing"),
            F.count_if(~is_missing & parsed.isNull()).alias("n_malformed"),
            F.count_distinct(parsed).alias("n_distinct"),
        )

    return raw_df.agg(F.array(*map(build_metrics, FIELDS[name])).alias("all")).select(
        F.inline("all")
    )
