"""Validation and parsing of incoming CSV files, stored one file per row in ``csv_files``."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions import all_not_null
from lapledger.functions.csv_text import (
    field_named,
    first_line,
    split_fields,
    split_lines,
    without_bom,
)
from lapledger.functions.parsing import matches, present
from lapledger.sources.dataset import FIELDS
from lapledger.sources.tables import Source, read_table

DELIVERED_ID_PATTERN = r"[0-9]{1,18}"


def csv_header_check(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each CSV header against the columns the reports require, before loading the file.

    ``verdict`` is ``unknown_dataset``, ``empty``, ``missing_columns`` (see ``missing``) or ``ok``.
    """
    required_headers = F.coalesce(
        *(
            F.when(F.col("dataset") == name, F.lit(_get_required_headers(name)))
            for name in FIELDS
        )
    )
    missing_headers = F.array_except(required_headers, F.coalesce("header", F.array()))
    status = (
        F.when(required_headers.isNull(), "unknown_dataset")
        .when(F.coalesce(without_bom("body"), F.lit("")) == "", "empty")
        .when(F.size(missing_headers) > 0, "missing_columns")
        .otherwise("ok")
    )
    n_lines = F.array_size(
        F.filter("lines", lambda line, index: (index > 0) & (line != ""))
    )
    return _with_header_and_lines(read_table(spark, source, "csv_files")).select(
        "file_id",
        "dataset",
        status.alias("verdict"),
        F.when(status == "missing_columns", F.array_join(missing_headers, ",")).alias(
            "missing"
        ),
        F.coalesce(n_lines, F.lit(0)).cast("bigint").alias("n_lines"),
    )


def csv_scan_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the driver CSV files by header name, keeping every value as a string.

    Invalid quoting skips the line, or the entire file if it occurs in the header.
    """
    records = _parse_csv_records(read_table(spark, source, "csv_files"), "drivers")
    columns = [
        F.nullif(_get_field(field.header), F.lit("")).alias(field.name)
        for field in FIELDS["drivers"]
    ]
    return records.filter(all_not_null("header", "fields")).select("file_id", *columns)


def classify_pit_stop_lines(csv_files: DataFrame) -> DataFrame:
    """Validate each pit-stop CSV line, returning its ``verdict`` and, if ``ok``, its parsed values.

    Supports both batch and streaming DataFrames.
    """

    def count_in_header(name: str) -> Column:
        return F.array_size("header") - F.array_size(F.array_remove("header", name))

    required_headers = _get_required_headers("pit_stops")
    race_id, driver_id, duration = map(_get_field, required_headers)
    is_valid_header = reduce(
        and_, (count_in_header(name).eqNullSafe(1) for name in required_headers)
    )
    status = (
        F.when(~is_valid_header, "bad_header")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.size("fields") != F.size("header"), "bad_field_count")
        .when(
            ~matches(race_id, DELIVERED_ID_PATTERN)
            | ~matches(driver_id, DELIVERED_ID_PATTERN),
            "bad_id",
        )
        .otherwise("ok")
    )
    is_valid = F.col("verdict") == "ok"
    return (
        _parse_csv_records(csv_files, "pit_stops")
        .withColumn("verdict", status)
        .select(
            "file_id",
            "line_no",
            "verdict",
            F.when(is_valid, race_id.try_cast("bigint")).alias("race_id"),
            F.when(is_valid, driver_id.try_cast("bigint")).alias("driver_id"),
            F.when(is_valid, present(duration)).alias("duration"),
            "line",
        )
    )


def _get_required_headers(dataset: str) -> list[str]:
    return [field.header for field in FIELDS[dataset]]


def _get_field(name: str) -> Column:
    return field_named("fields", "header", name)


def _with_header_and_lines(csv_files: DataFrame) -> DataFrame:
    return csv_files.withColumns(
        {"header": split_fields(first_line("body")), "lines": split_lines("body")}
    )


def _parse_csv_records(csv_files: DataFrame, dataset: str) -> DataFrame:
    """Return one row per non-empty data line, with its parsed ``fields`` and file ``header``."""
    return (
        _with_header_and_lines(csv_files.filter(F.col("dataset") == dataset))
        .select("file_id", "header", F.posexplode_outer("lines").alias("index", "line"))
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .withColumns({"line_no": F.col("index") + 1, "fields": split_fields("line")})
    )
