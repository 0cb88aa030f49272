"""Test the shuffle behavior of the reports on synthetic driver data."""

import re

from lapledger.operators.extremes import join_on_bound
from lapledger.plans.reports import analyses
from tests.support import assert_same_rows, get_physical_plan


def count_range_shuffle_rows(df) -> int:
    """Run the query and return the number of rows written by its range-partitioning shuffle."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Exchange":
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node.metrics().apply("shuffleRecordsWritten").value()


def test_duplicate_results_and_means_are_batched_before_range_shuffle(spark):
    results = spark.range(130).selectExpr("1L AS driver_id", "3 AS position_order")
    means = [(1, None, 20.5), (1, 7, None), (1, 10**12, 22.0)]
    schema = "driver_id bigint, race_id bigint, avg_duration double"
    joined = analyses.join_positions_with_means(
        results, spark.createDataFrame(means, schema)
    )
    n_result_batches, n_mean_batches = 3, 1
    assert count_range_shuffle_rows(joined) == n_result_batches * n_mean_batches
    assert_same_rows(joined, [(1, 3, race, mean) for _, race, mean in means] * 130)


def test_join_on_bound_does_not_reshuffle_by_group_key(spark):
    bounds = spark.createDataFrame([(1, 5), (2, 5), (2, 5)], "race_id int, highest int")
    drivers = spark.createDataFrame([(8, 5), (9, 6)], "driver_id int, age int")
    joined = join_on_bound(bounds, "highest", drivers, "age").select(
        "race_id", "driver_id"
    )
    assert not re.search(r"hashpartitioning\([^)]*race_id", get_physical_plan(joined))
    assert_same_rows(joined, [(1, 8), (2, 8), (2, 8)])
