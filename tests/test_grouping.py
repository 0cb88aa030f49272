"""Tests that aggregation tasks stay small with high-cardinality or skewed keys."""

from pyspark.sql import functions as F

from lapledger.operators import grouping
from lapledger.plans.quality.audits import AUDITED_TABLES, repeated_key_audit
from lapledger.session import temporary_settings
from lapledger.sources.tables import read_table
from tests.support import assert_same_rows, assert_spread_over_tasks


def test_high_cardinality_audit_uses_more_partitions_than_session_default(
    spark, empty_source
):
    tables = {name: read_table(spark, empty_source, name) for name in AUDITED_TABLES}
    tables["pit_stops"] = spark.range(1_600_000).selectExpr(
        "1L AS race_id",
        "id DIV 4 AS driver_id",
        "1 AS stop_no",
        "string(id % 2) AS duration",
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        duplicate_keys = repeated_key_audit(spark, tables).filter(
            "n_rows = 4 AND n_values = 2"
        )
        assert_spread_over_tasks(duplicate_keys, 400_000)


def test_rows_are_counted_and_sampled_in_one_pass(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    df = spark.range(1000).mapInArrow(count_rows, "id bigint")
    counts = grouping.summarize_groups(
        df, ["id"], lambda subset: subset.groupBy("id").count()
    )
    assert n_read.value == 1000
    assert_same_rows(counts, [(key, 1) for key in range(1000)])


def test_empty_input_returns_no_groups(spark):
    df = spark.range(10).filter(F.lit(False))
    counts = grouping.summarize_groups(
        df, ["id"], lambda subset: subset.groupBy("id").count()
    )
    assert_same_rows(counts, [])


def test_skewed_key_is_split_across_tasks_and_fully_aggregated(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1000)
    df = spark.range(0, 9000, numPartitions=8).selectExpr(
        "nullif(least(id, 100), 100) AS key"
    )
    counts = grouping.summarize_groups(
        df, ["key"], lambda subset: subset.groupBy("key").count()
    )
    assert_same_rows(counts, [*((key, 1) for key in range(100)), (None, 8900)])

    partition_id = F.spark_partition_id().alias("task")
    partial_counts = grouping.summarize_groups(
        df, ["key"], lambda subset: subset.groupBy("key", partition_id).count()
    )
    assert partial_counts.agg(F.max("count")).first()[0] < 3000
