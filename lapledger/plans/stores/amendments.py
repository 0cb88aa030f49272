"""Result amendments: the amended results table and the version history of each result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.functions import all_not_null
from lapledger.functions.parsing import matches
from lapledger.operators.joins import join_lookup
from lapledger.operators.ordering import (
    count_preceding,
    min_preceding,
    with_running_aggregates,
)
from lapledger.plans.stores.batches import get_next_batch
from lapledger.sources.keyed_table import (
    KeyedTable,
    open_quarantine_table,
    quarantine_rows,
)
from lapledger.sources.tables import SCHEMAS, Source, read_tables

_VERSIONED_COLUMNS = ["position_order", "points"]
_RESULT_COLUMNS = ["result_id", "race_id", "driver_id", *_VERSIONED_COLUMNS]
_PRECEDENCE_COLUMNS = ["issued_at", "amendment_id"]
_STORED_SCHEMA = (
    "result_id bigint, race_id bigint, driver_id bigint, position_order string, points double, "
    "issued_at timestamp, amendment_id bigint, deleted boolean"
)


class AmendedResults:
    """A stored results table where the last-issued amendment wins, regardless of arrival order.

    Each row records the amendment that produced it. A deleted result is kept as a tombstone, so
    that an older, late-arriving upsert cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            f"{folder}/results",
            _STORED_SCHEMA,
            ["result_id"],
            _PRECEDENCE_COLUMNS,
        )
        self.quarantine = open_quarantine_table(
            spark, f"{folder}/quarantine", SCHEMAS["result_amendments"]
        )

    def load(self, results: DataFrame) -> None:
        """Upsert the originally published results. They never override an amendment."""
        self.table.upsert(results.withColumns(_default_amendment_columns()))

    def amend(self, amendments: DataFrame) -> None:
        """Apply a batch of amendments, quarantining those that are neither upsert nor delete."""
        quarantine_rows(amendments.filter(~_is_valid_amendment()), self.quarantine)
        self.table.merge(
            amendments.filter(_is_valid_amendment()).withColumn(
                "deleted", _is_kind("delete")
            )
        )

    def catch_up(self, results: DataFrame, amendments: DataFrame) -> None:
        """Ingest any results and amendments that arrived since the last run."""
        table = self.table
        if batch := get_next_batch(results, table.progress.get("results")):
            table.upsert(
                batch.news_for(table, F.lit(True), **_default_amendment_columns()),
                results=batch.mark,
            )
        if batch := get_next_batch(amendments, table.progress.get("rulings")):
            quarantine_rows(batch.rows.filter(~_is_valid_amendment()), self.quarantine)
            new_amendments = batch.news_for(
                table, _is_valid_amendment(), deleted=_is_kind("delete")
            )
            table.merge(new_amendments, rulings=batch.mark)

    def read(self) -> DataFrame:
        """Return the non-deleted results; ``amended`` flags those that come from an amendment."""
        active_results = self.table.read().filter(~F.col("deleted"))
        return active_results.select(
            *_RESULT_COLUMNS, all_not_null("amendment_id").alias("amended")
        )


def results_merge_amendments(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Merge new amendments into the stored results as inserts, updates and deletes."""
    store = AmendedResults(
        spark, scratch.get_or_allocate_folder(spark, folder, "amended-results")
    )
    store.catch_up(*read_tables(spark, source, "results", "result_amendments"))
    return store.read()


def result_version_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return every version of each result with its validity period (SCD Type 2).

    The published row is the first version and has a null ``valid_from``. Each upsert opens a new
    version, and each amendment, including a delete, closes the previous one.
    """
    results, amendments = read_tables(spark, source, "results", "result_amendments")
    sequenced = _sequence_amendments(amendments)
    amendment_stats = sequenced.groupBy("result_id").agg(
        F.min("issued_at").alias("first_ruled_at"),
        F.count_if("is_upsert").alias("n_upserts"),
    )
    published = results.join(amendment_stats, "result_id", "left").select(
        "result_id",
        F.lit(1).alias("version"),
        *_VERSIONED_COLUMNS,
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.col("first_ruled_at").alias("valid_to"),
    )
    published_ids = results.select("result_id", F.lit(1).alias("n_published"))
    n_versions = F.coalesce("n_published", F.lit(0)) + F.col("n_upserts")
    upserts = join_lookup(
        sequenced.filter("is_upsert"),
        amendment_stats.join(published_ids, "result_id", "left"),
        ["result_id"],
    )
    amended = upserts.select(
        "result_id",
        (n_versions - F.col("n_later_upserts")).cast("int").alias("version"),
        *_VERSIONED_COLUMNS,
        F.col("issued_at").alias("valid_from"),
        "valid_to",
    )
    return published.unionByName(amended)


def _sequence_amendments(amendments: DataFrame) -> DataFrame:
    """Deduplicate valid amendments, adding the next one's time and the count of later upserts."""
    valid_amendments = (
        amendments.filter(_is_valid_amendment())
        .select(
            "result_id",
            *_VERSIONED_COLUMNS,
            *_PRECEDENCE_COLUMNS,
            _is_kind("upsert").alias("is_upsert"),
        )
        .distinct()
    )
    descending_sort_keys = {
        "age": -F.unix_micros("issued_at"),
        "tie": F.bitwise_not("amendment_id"),
    }
    return with_running_aggregates(
        valid_amendments.withColumns(descending_sort_keys),
        ["result_id"],
        list(descending_sort_keys),
        valid_to=min_preceding("issued_at"),
        n_later_upserts=count_preceding(F.col("is_upsert")),
    )


def _default_amendment_columns() -> dict[str, Column]:
    return {
        "issued_at": F.lit(None).cast("timestamp"),
        "amendment_id": F.lit(None).cast("bigint"),
        "deleted": F.lit(False),
    }


def _is_kind(pattern: str) -> Column:
    return matches("kind", f"(?i){pattern}").eqNullSafe(True)


def _is_valid_amendment() -> Column:
    return _is_kind("upsert|delete")
