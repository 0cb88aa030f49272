"""A Parquet table with one row per key that supports batch upserts."""

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from lapledger import files
from lapledger.operators.extremes import top_per_group
from lapledger.operators.joins import join_lookup
from lapledger.sources.journal import Journal

TOMBSTONE_COLUMN = "_removed"
"""Name of an optional boolean column that makes ``upsert`` delete a row's key."""

_PART_COLUMN = "_part"
_MAX_PARTS = 12
_MAX_PUSHDOWN_VALUES = 256


class KeyedTable:
    """A merge-on-read table where each key resolves to its highest row by ``precedence_cols``.

    Nulls rank last, and ties go to the most recently merged row. If the precedence columns leave no
    ties, merges are idempotent and independent of batch order.

    A merge writes its batch as a new part and then commits that part to the journal. Its cost thus
    scales with the batch, not the table, and a failed merge leaves the table unchanged. Small parts
    are compacted as they accumulate. Files are never modified or deleted; parts that are not
    in ``folders_in_use`` are left to a retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        precedence_cols: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._winner_first = [F.desc_nulls_last(name) for name in precedence_cols]
        self._journal = Journal(spark, folder)

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata committed with the merges, with the latest value of each entry."""
        return self._journal.latest().get("progress", {})

    @property
    def folders_in_use(self) -> list[str]:
        """The part folders in the current snapshot. Others can expire once they have no readers."""
        return [f"{self._folder}/{part['name']}" for part in self._parts()]

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later merges."""
        return self._resolve([self._scan(part) for part in self._parts()])

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match a row of ``keys_df`` on all of its columns.

        These must be key columns and include the first key. Files are sorted by key, so a batch
        with few distinct values of the first key, such as ongoing races, skips nearly all data.
        """
        scans = [self._scan(part) for part in self._parts()]
        if scans:
            pushdown_filter = _build_pushdown_filter(keys_df, self._keys[0])
            keys = keys_df.distinct()
            scans = [
                join_lookup(scan.filter(pushdown_filter), keys, keys_df.columns, "semi")
                for scan in scans
            ]
        return self._resolve(scans)

    def upsert(self, df: DataFrame, **progress: Any) -> None:
        """Atomically commit ``df`` (at most one row per key) and the ``progress`` metadata."""
        parts = self._parts()
        progress = self.progress | progress
        parts.append(self._write(df))
        if len(parts) > _MAX_PARTS:
            parts = self._fold(parts, _find_compaction_start(parts))
        self._journal.append({"parts": parts, "progress": progress})

    def merge(self, df: DataFrame, **progress: Any) -> None:
        """Deduplicate a batch to the highest-precedence row per key, then upsert it."""
        self.upsert(self.winners(df), **progress)

    def winners(self, df: DataFrame) -> DataFrame:
        """Return the highest-precedence row for each key."""
        return top_per_group(df, self._keys, self._winner_first)

    def changes(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that would insert a key or replace a lower-precedence row."""
        stored = self.read_matching(df.select(self._keys)).withColumn(
            "_is_new", F.lit(False)
        )
        incoming = df.select(*self._schema.names, F.lit(True).alias("_is_new"))
        return self._overlay([incoming, stored]).filter("_is_new").drop("_is_new")

    def compact(self) -> None:
        """Rewrite the table as one part, which can be read without a shuffle."""
        entry = self._journal.latest()
        if len(entry.get("parts", [])) > 1:
            self._journal.append({**entry, "parts": self._fold(entry["parts"], 0)})

    def _parts(self) -> list[dict]:
        return self._journal.latest().get("parts", [])

    def _scan(self, part: dict) -> DataFrame:
        schema = StructType(
            [*self._schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{part['name']}")

    def _write(self, df: DataFrame) -> dict:
        name = f"part-{uuid.uuid4().hex}"
        tombstone = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in df.columns
            else F.lit(False).alias(TOMBSTONE_COLUMN)
        )
        df = df.select(*self._schema.names, tombstone).sortWithinPartitions(self._keys)
        df.write.parquet(f"{self._folder}/{name}")
        return {
            "name": name,
            "bytes": files.size_in_bytes(self._spark, f"{self._folder}/{name}"),
        }

    def _fold(self, parts: list[dict], start: int) -> list[dict]:
        """Compact ``parts[start:]`` into one part and return the updated list of parts."""
        df = self._overlay([self._scan(part) for part in parts[start:]])
        return [
            *parts[:start],
            self._write(df if start else df.filter(~F.col(TOMBSTONE_COLUMN))),
        ]

    def _resolve(self, scans: list[DataFrame]) -> DataFrame:
        if not scans:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(null_cols).limit(0)
        return (
            self._overlay(scans).filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
        )

    def _overlay(self, scans: list[DataFrame]) -> DataFrame:
        if len(scans) == 1:
            return scans[0]
        indexed_scans = (
            scan.withColumn(_PART_COLUMN, F.lit(index))
            for index, scan in enumerate(scans)
        )
        df = reduce(DataFrame.unionByName, indexed_scans)
        return top_per_group(
            df, self._keys, [*self._winner_first, F.desc(_PART_COLUMN)]
        ).drop(_PART_COLUMN)


def open_quarantine_table(spark: SparkSession, folder: str, schema: str) -> KeyedTable:
    """Open a table of distinct rejected rows, with each row's count in ``copies``."""
    return KeyedTable(
        spark, folder, f"{schema}, copies bigint", StructType.fromDDL(schema).names
    )


def quarantine_rows(df: DataFrame, quarantine: KeyedTable) -> None:
    """Upsert ``df`` into a quarantine table. This operation is idempotent."""
    quarantine.upsert(df.groupBy(df.columns).agg(F.count("*").alias("copies")))


def _build_pushdown_filter(df: DataFrame, col_name: str) -> Column:
    """Build a filter on a column's distinct values, or match all rows if there are too many."""
    values = [
        row[0] for row in df.select(col_name).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(values) > _MAX_PUSHDOWN_VALUES:
        return F.lit(True)
    in_values = F.col(col_name).isin([value for value in values if value is not None])
    return in_values | F.col(col_name).isNull() if None in values else in_values


def _find_compaction_start(parts: list[dict]) -> int:
    """Find the oldest part no larger than all later parts combined, to limit write amplification."""
    sizes = [part["bytes"] for part in parts]
    candidates = (
        index
        for index, size in enumerate(sizes[:-1])
        if size <= sum(sizes[index + 1 :])
    )
    return next(candidates, len(parts) - 2)
