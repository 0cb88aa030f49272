"""Helpers for running NumPy in Spark tasks and serializing arrays for shuffles."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lapledger
from lapledger.operators.joins import repartition_for_fanout

MAX_BLOCK_ROWS = 1 << 16
"""Maximum number of rows in a block from ``split_text_blocks``."""

# Approximate number of bytes of a batch to convert to Python objects at a time.
_CHUNK_BYTES = 1 << 20


def map_partitions(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches. It must yield output batches as columns."""
    spark_schema, arrow_schema = _prepare_arrow_udf(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(dict(zip(arrow_schema.names, columns)), arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``work`` to each Arrow batch. It must yield output batches as sequences of columns."""
    return map_partitions(
        df, lambda batches: chain.from_iterable(map(work, batches)), schema
    )


def map_rows(
    df: DataFrame, work: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``work`` to each row. It must yield zero or more output rows."""
    return map_batches(df, partial(row_by_row, work), schema)


def row_by_row(
    work: Callable[[dict], Iterable[tuple]], batch: pa.RecordBatch
) -> Iterator[list]:
    """Flat-map ``work`` over a batch's rows and yield the output in columnar chunks."""
    chunk_rows = max(1, batch.num_rows * _CHUNK_BYTES // max(1, batch.nbytes))
    for start in range(0, batch.num_rows, chunk_rows):
        results = [
            out
            for row in batch.slice(start, chunk_rows).to_pylist()
            for out in work(row)
        ]
        if results:
            yield rows_to_columns(results)


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive their tasks and would otherwise keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_groups(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    work: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Group one DataFrame, or cogroup two, by ``keys`` and apply ``work`` to each group.

    ``work`` receives one Arrow table per DataFrame and returns the output columns. The caller must
    bound the group sizes. Serialized rows take far more processing than their size suggests, so
    the partition count is fixed rather than left to adaptive query execution.
    """
    spark_schema, arrow_schema = _prepare_arrow_udf(dfs[0], schema)

    def process_group(*tables: pa.Table) -> pa.Table:
        columns = dict(zip(arrow_schema.names, work(*tables)))
        return (
            pa.table(columns, arrow_schema) if columns else arrow_schema.empty_table()
        )

    # Re-alias the columns to avoid ambiguous references when the inputs share lineage.
    aliased = (df.toDF(*df.columns) for df in dfs)
    first, *rest = (repartition_for_fanout(df, keys).groupBy(*keys) for df in aliased)
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda a, b: process_group(a, b), spark_schema
        )
    return first.applyInArrow(lambda table: process_group(table), spark_schema)


def rows_to_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Transpose rows into columns."""
    return list(zip(*rows))


def split_text_blocks(
    batch: pa.RecordBatch, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into blocks with about ``block_bytes`` of ``text`` each."""
    sizes = (
        pc.binary_length(batch["text"]).to_numpy() + block_bytes // MAX_BLOCK_ROWS + 1
    )
    starts = find_run_starts((np.cumsum(sizes) - sizes) // block_bytes)
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def find_shard_ranges(
    keys: np.ndarray, n_shards: int, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted, uniformly distributed keys.

    Returns the ids of the non-empty shards and their boundaries in ``keys``.
    """
    shards = (
        keys // np.uint64(min(-(-(1 << key_bits) // n_shards), 2**64 - 1))
    ).view(np.int64)
    starts = find_run_starts(shards)
    return shards[starts], np.append(starts, len(keys))


def to_binary_array(values: np.ndarray, boundaries: np.ndarray) -> pa.BinaryArray:
    """Slice ``values`` at ``boundaries`` into binary values, without copying or looping."""
    offsets = (boundaries * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)


def from_binary_array(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a ``to_binary_array`` column into a flat ``dtype`` array and its slice boundaries."""
    offsets = np.append(
        0, np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64)
    )
    list_array = pa.LargeListArray.from_arrays(
        [0, len(column)], column.combine_chunks()
    )
    values = np.frombuffer(pc.binary_join(list_array, b"")[0].as_buffer(), dtype)
    return values, offsets // values.itemsize


def compress_integers(values: np.ndarray) -> bytes:
    """Compress each byte plane separately, which works well for small or sorted integers."""
    planes = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T
    return b"".join(zstandard.compress(plane.tobytes(), 1) for plane in planes)


def decompress_integers(compressed: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of ``compress_integers`` into a flat ``dtype`` array."""
    raw = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(raw, np.uint8).reshape(width, len(raw) // width)
    return np.stack(planes, axis=1).view(dtype).ravel()


def _prepare_arrow_udf(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    """Parse the output schema and make the library importable on workers, even if not installed."""
    environment = df.sparkSession.sparkContext.environment
    existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    paths = dict.fromkeys([*existing_paths, str(Path(lapledger.__file__).parents[1])])
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)
