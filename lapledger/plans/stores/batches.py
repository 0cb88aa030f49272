"""Watermark-based selection of the rows that have arrived since a table's last load."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class Batch:
    """The rows to ingest, and the watermark (``mark``) to save as progress after ingesting them.

    ``later`` holds the rows loaded after the previous watermark. More rows may have arrived with
    exactly that watermark's timestamp. They are indistinguishable from those already ingested, so
    in that case ``again`` holds all rows with that timestamp for reprocessing.
    """

    later: DataFrame
    again: DataFrame | None
    mark: dict[str, int]

    @property
    def rows(self) -> DataFrame:
        """All rows in the batch, some of which may already have been ingested."""
        return self.later if self.again is None else self.later.unionByName(self.again)

    def news_for(
        self, table: KeyedTable, is_valid: Column, **extra_columns: Column
    ) -> DataFrame:
        """Return valid rows with ``extra_columns``, excluding any ``table`` already ingested."""
        new_rows = self.later.filter(is_valid).withColumns(extra_columns)
        if self.again is None:
            return new_rows
        missed_rows = table.changes(
            self.again.filter(is_valid).withColumns(extra_columns)
        )
        return new_rows.select(missed_rows.columns).union(missed_rows)


def get_next_batch(df: DataFrame, watermark: dict[str, Any] | None) -> Batch | None:
    """Return the batch of new rows since ``watermark``, if any. Without one, all rows are new.

    Once a watermark exists, rows must not arrive with an earlier or null ``loaded_at``.
    """
    loaded_at = F.col("loaded_at")
    new_rows, boundary_rows = df, None
    if watermark:
        watermark_ts = F.timestamp_micros(F.lit(watermark["newest"]))
        new_rows = df.filter(loaded_at > watermark_ts)
        boundary_rows = df.filter(loaded_at == watermark_ts)
        if boundary_rows.count() == watermark["n_newest"]:
            boundary_rows = None
    pending_rows = Batch(new_rows, boundary_rows, {}).rows
    (latest_micros,) = pending_rows.select(F.unix_micros(F.max(loaded_at))).first()
    if latest_micros is None:
        return None if watermark or df.isEmpty() else Batch(df, None, {})
    n_latest = df.filter(loaded_at == F.timestamp_micros(F.lit(latest_micros))).count()
    return Batch(
        new_rows, boundary_rows, {"newest": latest_micros, "n_newest": n_latest}
    )
