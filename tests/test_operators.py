"""Test the operators against brute-force results on random data with one hot key."""

import random
from collections import Counter
from itertools import combinations, product
from statistics import median, quantiles

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapledger.operators import graphs, ordering
from lapledger.operators.iteration import solve_linear
from lapledger.operators.joins import join_lookup, generate_group_pairs, salted_join
from lapledger.operators.quantiles import build_distribution, quantile, count_values
from lapledger.operators.similarity import find_similar_text_pairs
from lapledger.operators.timelines import compute_trailing_means, with_overlap_counts
from lapledger.session import temporary_settings
from tests.support import (
    assert_same_rows,
    assert_spread_over_tasks,
    get_physical_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("large_data_plans")


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(params=[12, 300], ids=["slices-of-one-or-two-rows", "longer-slices"])
def skewed(request, spark, rng):
    keys = [1] * 8 + [None, 2, 3, 4]
    values = [5] * 6 + [None, 1, 2, 8, 9]
    rows = [
        (rng.choice(keys), rng.choice(values), index) for index in range(request.param)
    ]
    return spark.createDataFrame(rows, "key int, value int, id int")


def test_running_aggregates_match_window_functions(skewed):
    actual = ordering.with_running_aggregates(
        skewed,
        ["key"],
        ["id"],
        total=ordering.sum_preceding("value"),
        n_fives=ordering.count_preceding(F.col("value") == 5),
        lowest=ordering.min_preceding("value"),
        latest=ordering.last_n_preceding(5, "value"),
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = skewed.select(
        "*",
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)).alias("total"),
        F.count_if(F.col("value") == 5).over(preceding_window).alias("n_fives"),
        F.min("value").over(preceding_window).alias("lowest"),
        F.collect_list(F.struct("value"))
        .over(window.rowsBetween(-5, -1))
        .alias("latest"),
    )
    assert_same_rows(actual, collect_rows(expected))


def test_rank_counts_handle_ties_across_slices(skewed):
    rows = collect_rows(skewed)

    def compute_rank_counts(key, value, row_id):
        group = [
            (other or 0, other_id)
            for other_key, other, other_id in rows
            if other_key == key
        ]
        tied_ids = [other_id for other, other_id in group if other == (value or 0)]
        n_lower = sum(other < (value or 0) for other, _ in group)
        return (
            n_lower,
            len(group) - n_lower - len(tied_ids),
            len(tied_ids),
            sorted(tied_ids).index(row_id) + 1,
        )

    actual = ordering.with_rank_counts(skewed, ["key"], "value", ["id"])
    assert_same_rows(actual, [(*row, *compute_rank_counts(*row)) for row in rows])


def test_row_number_parallelizes_large_group_with_one_data_shuffle(spark):
    df = spark.range(20_000).selectExpr(
        "1 AS key", "timestamp_micros(id * 997) AS at", "id"
    )
    numbered = ordering.with_row_number(df, ["key"], ["at"], "row_no")
    assert_spread_over_tasks(numbered.filter("row_no = id + 1"), 20_000)
    assert (
        get_physical_plan(numbered).partition("BroadcastExchange")[0].count("Exchange")
        == 1
    )


def test_global_row_number_follows_sort_order_and_splits_ties_across_partitions(spark):
    df = spark.range(0, 4000, numPartitions=8).selectExpr("greatest(id, 3000) AS value")
    numbered = ordering.sort_with_row_number(df, ["value"], "row_no")
    assert collect_rows(numbered) == [
        (index + 1, max(index, 3000)) for index in range(4000)
    ]
    assert (
        numbered.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 1000
    )


def test_quantiles_are_exact(spark, rng):
    groups = {
        key: [rng.randrange(30) for _ in range(size)]
        for key, size in enumerate([2, 5, 200])
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    counts = count_values(
        spark.createDataFrame(rows, "key int, value int"), ["key"], "value"
    )
    actual = build_distribution(counts, ["key"], "value").groupBy("key")
    expected = [
        (key, quantiles(values, method="inclusive")[0], float(median(values)))
        for key, values in groups.items()
    ]
    assert_same_rows(
        actual.agg(quantile("value", 0.25), quantile("value", 0.5)), expected
    )


def test_overlap_counts_match_brute_force(spark, rng):
    starts = [rng.randrange(-20, 20) for _ in range(120)]
    intervals = [
        (index % 2, index, start, start + rng.choice([1, 2, 7, 30]))
        for index, start in enumerate(starts)
    ]

    def count_overlaps(key, _, start, end):
        group = [(a, b) for other_key, _, a, b in intervals if other_key == key]
        n_open = sum(a <= start < b for a, b in group)
        return n_open - 1, sum(a < end and start < b for a, b in group) - 1

    df = spark.createDataFrame(intervals, "key int, id int, start bigint, end bigint")
    actual = with_overlap_counts(df, ["key"], "start", "end")
    assert_same_rows(
        actual, [(*interval, *count_overlaps(*interval)) for interval in intervals]
    )


def test_trailing_means_use_only_last_n_preceding_days_with_data(spark):
    rows = [
        (1, 1, 9.0),
        (1, 2, 1.0),
        (1, 2, 2.0),
        (1, 5, 6.0),
        (1, 6, 0.0),
        (1, None, 50.0),
    ]
    df = spark.createDataFrame(rows, "key int, day int, value double")
    actual = compute_trailing_means(df, "key", "day", n_days=2, shrink=1, mean="value")
    assert_same_rows(actual, [(1, 1, None), (1, 2, 4.5), (1, 5, 3.0), (1, 6, 2.25)])


@pytest.mark.parametrize("n_left, n_right", [(280, 280), (3, 2000), (2000, 3)])
@pytest.mark.parametrize(
    "n_values", [1, 3, 5000], ids=["all-equal", "three-kinds", "all-differ"]
)
def test_salted_join_matches_unsalted_join_and_avoids_skew(
    spark, n_left, n_right, n_values
):
    def make_skewed_df(n_rows: int, value_col: str):
        key_expr = f"nullif(greatest(id - {n_rows}, 0), 5) AS key"
        return spark.range(n_rows + 20).selectExpr(
            key_expr, f"nullif(id % {n_values}, 1) AS {value_col}"
        )

    left = make_skewed_df(n_left, "a")
    right = make_skewed_df(n_right, "b")
    salted = salted_join(left, right, ["key"], rows_per_salt=20)
    unsalted = left.join(right, "key")
    assert Counter(collect_rows(salted)) == Counter(collect_rows(unsalted))
    assert_spread_over_tasks(salted, unsalted.count())


def test_group_pairs_are_unique_and_distributed_across_tasks(spark):
    groups = {1: range(150), 2: range(2), 3: range(1), 4: range(11)}
    rows = [(key, member) for key, members in groups.items() for member in members]
    pairs = generate_group_pairs(
        spark.createDataFrame(rows, "key int, id int"), ["key"], rows_per_salt=10
    )
    expected = [(key, *pair) for key in groups for pair in combinations(groups[key], 2)]
    assert_same_rows(
        pairs.select("key", "lower.id", F.col("higher.id").alias("other")), expected
    )
    assert_spread_over_tasks(pairs, len(expected))


def test_aqe_splits_hot_key_when_joining_group_totals(spark):
    df = spark.range(0, 90_000, numPartitions=8).select(
        F.greatest("id", F.lit(60_000)).alias("key"), F.xxhash64("id").alias("payload")
    )
    skew_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, skew_settings):
        joined = join_lookup(df, df.groupBy("key").count(), ["key"])
        partition_stats = joined.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("payload")
        )
        assert max(row[1] for row in partition_stats.collect()) < 20_000


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("crowded_above", [0, 10_000])
def test_similarity_join_finds_all_pairs_within_edit_distance(
    spark, rng, crowded_above
):
    texts = {"".join(rng.choices("aö𝔄", k=rng.randrange(7))) for _ in range(100)}
    for _ in range(200):
        chars = list("koutrathor theinark")
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(2)] = rng.choices(
                "ößt", k=rng.randrange(2)
            )
        texts.add("".join(chars))
    df = spark.createDataFrame([(1, text) for text in texts], "key int, text string")
    pairs = [(1, a, b, edit_distance(a, b)) for a, b in product(texts, repeat=2)]
    actual = find_similar_text_pairs(df, df, ["key"], "text", crowded_above)
    assert_same_rows(actual, [pair for pair in pairs if pair[-1] <= 2])


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark, rng):
    ids = rng.sample(range(-500, 500), 500)
    chain = ids[:300]
    star = ids[300:490]
    isolated = ids[490:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    actual = graphs.connected_components(
        spark.createDataFrame([(node,) for node in ids], "node bigint"),
        spark.createDataFrame(edges, "source bigint, target bigint"),
    )
    components = [chain, star, *([node] for node in isolated)]
    assert_same_rows(
        actual,
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


def test_trace_to_roots_handles_long_chain_and_cycles(spark):
    chain = [(node, node - 1) for node in range(70)]
    cyclic = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 103)]
    actual = graphs.trace_to_roots(
        spark.createDataFrame(chain + cyclic, "node int, parent int")
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cyclic
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("momentum", [0.0, 0.2])
def test_linear_solver_matches_direct_solution(spark, momentum):
    weights = np.array([[0, 0.3, -0.2], [0.3, 0.1, 0], [-0.2, 0, 0]])
    constants = [1.0, -2.0, 0.0]
    edges = [
        (j, i, float(weight)) for (i, j), weight in np.ndenumerate(weights) if weight
    ]
    actual = solve_linear(
        spark.createDataFrame(
            [(node, constant, 1e-4) for node, constant in enumerate(constants)],
            "node int, constant double, tolerance double",
        ),
        spark.createDataFrame(edges, "source int, target int, weight double"),
        start=0.0,
        momentum=momentum,
    )
    expected = np.linalg.solve(np.eye(3) - weights, constants).tolist()
    assert_same_rows(actual, enumerate(expected), tolerance=1e-3)


def test_linear_solver_raises_on_divergence(spark):
    unknowns = spark.sql("SELECT 0 AS node, 1d AS constant, 1e-4 AS tolerance")
    edges = spark.sql("SELECT 0 AS source, 0 AS target, 1e100 AS weight")
    with pytest.raises(PySparkException, match="diverged"):
        solve_linear(unknowns, edges, start=1.0)


def test_nearest_origins_handle_chain_longer_than_one_iteration_batch(spark):
    origins = {0: 0, 14: 14}
    nodes = [(node, origins.get(node)) for node in (*range(15), 99)]
    edges = [(node, node + 1, 1) for node in range(14)]
    actual = graphs.find_nearest_origins(
        spark.createDataFrame(nodes, "node int, origin int"),
        graphs.symmetrize_edges(
            spark.createDataFrame(edges, "source int, target int, length int")
        ),
    )
    expected = [(node, *min((node, 0), (14 - node, 14))) for node in range(15)]
    assert_same_rows(actual, [*expected, (99, None, None)])
