"""Helpers for building test tables and comparing results with expected rows or reference SQL."""

import math
import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.sources.tables import SCHEMAS, table_path
from lapledger.sql_statements import load_statement, with_shared_ctes

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Matches joins without a join key, row-at-a-time Python UDFs and single-partition sorts or windows.
_UNSCALABLE_PLAN_PATTERN = (
    r"Cartesian|NestedLoop|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"
)

# One less than Spark's maximum number of stage attempts.
_N_LOSSES = 3

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
"""Settings that make Spark treat small tables as it would large ones."""


def make_timestamp(seconds: float = 0, hours: float = 0) -> datetime:
    """Return a timestamp at the given offset from 2020-06-01 12:00 UTC."""
    return datetime(2020, 6, 1, 12, tzinfo=UTC) + timedelta(
        seconds=seconds, hours=hours
    )


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling omitted columns with nulls."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert each row to a dict keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def run_sql(source: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB over the tables of a source folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(source, name))
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return pa.table(connection.sql(statement))


def query_rows(source: str, statement: str) -> list[tuple]:
    """Run a statement with the library's shared CTEs available and return its rows."""
    return collect_rows(run_sql(source, with_shared_ctes(statement)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving row order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(actual: DataFrame, source: str, statement: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a SQL result."""
    expected = run_sql(source, statement)
    types = {**_ARROW_TYPES, "boolean": pa.bool_()}
    actual_schema = [(name, types[dtype]) for name, dtype in actual.dtypes]
    expected_schema = [(field.name, field.type) for field in expected.schema]
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    assert_same_rows(actual, collect_rows(expected))


def assert_job_matches_sql(spark: SparkSession, job: Callable, source: str) -> None:
    """Run a job and assert that its plan can scale and its result matches its reference SQL."""
    result = job(spark, source)
    assert_plan_can_scale(result)
    assert_matches_sql(result, source, load_statement(job))


def assert_plan_can_scale(df: DataFrame) -> None:
    """Assert that the physical plan has no operators known to fail on large data."""
    assert not re.search(_UNSCALABLE_PLAN_PATTERN, get_physical_plan(df))


def assert_spread_over_tasks(df: DataFrame, n_rows: int) -> None:
    """Assert that there are ``n_rows`` rows and each partition holds less than a third of them."""
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < n_rows / 3, partition_sizes


@contextmanager
def losing_shuffle_output(spark: SparkSession, every_seconds: float) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output a few times while the block runs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(_N_LOSSES):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, with the final operator first."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | datetime)
    ]
    timestamps = [value for value in row if isinstance(value, datetime)]
    return (
        exact_values,
        timestamps,
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)],
    )


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
