"""Distributed reading and writing of CSV files with headers."""

import csv
import json
import threading
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger import files
from lapledger.functions.csv_text import BYTE_ORDER_MARK
from lapledger.session import temporary_settings

# Lossless RFC 4180 options. Spark's defaults escape with a backslash, trim on write and can
# drop NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "4t",
    "spark.sql.files.openCostInBytes": "4t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}

# Serialize changes to the settings above, or one thread could restore another's temporary values.
_header_read_lock = threading.Lock()


class MissingColumnError(ValueError):
    """A required column is missing from a CSV file's header."""


def write_csv(df: DataFrame, folder: str) -> None:
    """Export ``df`` as part files, overwriting any previous export in ``folder``.

    Null is written as an empty field and an empty string as ``""``. Sort order is preserved when
    the files, up to 100,000 of them, are read in name order. Raises ``FileExistsError`` if
    ``folder`` contains anything other than an export.
    """
    spark = df.sparkSession
    n_visible = files.count_glob_matches(spark, f"{folder}/[^._]*")
    n_parts = files.count_glob_matches(spark, f"{folder}/part-*.csv")
    if n_visible != n_parts or files.is_file(spark, folder):
        raise FileExistsError(f"{folder} holds something other than a CSV export")
    df.write.mode("overwrite").options(**_CSV_OPTIONS, lineSep="\n").csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read an export written by ``write_csv``, preserving every value."""
    # An unquoted empty field is always null. A nullValue that never occurs keeps "" as a string.
    options = {
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(folder)


def scan_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read ``columns`` as strings from a CSV file or folder; empty fields become null.

    Columns are resolved against each file's own header, so files may differ in column order and
    have extra columns. Empty files are skipped, but at least one file must have a header.
    ``multiline`` lets quoted values span lines, but limits parallelism to one task per file.
    """
    paths_by_header = _group_files_by_header(spark, path, columns) or {(): [path]}
    scans = []
    for header, paths in paths_by_header.items():
        if missing_columns := [name for name in columns if name not in header]:
            raise MissingColumnError(
                f"no column {', '.join(missing_columns)} in {paths[0]}"
            )
        positional_schema = ", ".join(
            f"_{index} string" for index in range(len(header))
        )
        reader = spark.read.schema(positional_schema).options(
            **_CSV_OPTIONS, multiLine=multiline
        )
        scan = reader.csv(paths if len(paths_by_header) > 1 else path)
        scans.append(
            scan.select(
                [F.col(f"_{header.index(name)}").alias(name) for name in columns]
            )
        )
    return reduce(DataFrame.unionByName, scans)


def count_open_quotes(spark: SparkSession, path: str) -> int:
    """Count the lines with an odd number of quotes, which suggests multiline values."""
    return (
        spark.read.text(path)
        .filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
        .count()
    )


def _group_files_by_header(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> dict[tuple[str, ...], list[str]]:
    """Group the non-empty files under ``path`` by their header, reading one line of each."""
    line = F.col("value")
    has_column_name = reduce(or_, (line.contains(name) for name in columns))
    path_and_line = F.array(
        "_metadata.file_path", F.when(has_column_name, line).otherwise("")
    )
    lines = (
        spark.read.text(path)
        .filter(F.trim(line) != "")
        .select(path_and_line.alias("noted"))
    )
    if lines.isEmpty():
        return {}

    # The limit stops every task after its first line, which the observation has already captured.
    observation = Observation()
    observed = lines.observe(
        observation, F.to_json(F.collect_list("noted")).alias("lines")
    )
    with _header_read_lock, temporary_settings(spark, _ONE_TASK_PER_FILE):
        observed.limit(1).write.format("noop").mode("overwrite").save()
    first_lines = dict(reversed(json.loads(observation.get["lines"])))

    paths_by_header: dict[tuple[str, ...], list[str]] = {}
    for file_path, first_line in sorted(first_lines.items()):
        header = tuple(next(csv.reader([first_line.removeprefix(BYTE_ORDER_MARK)])))
        paths_by_header.setdefault(header, []).append(unquote(file_path))
    return paths_by_header
