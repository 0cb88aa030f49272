"""Test the iterative graph jobs against brute-force pairwise reference implementations."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from lapledger.operators import iteration
from lapledger.plans.networks import ratings, teams
from lapledger.session import temporary_settings
from tests.support import (
    assert_job_matches_sql,
    assert_same_rows,
    assert_spread_over_tasks,
    get_physical_plan,
    query_rows,
)


def get_starts_by_race(source: str) -> dict[int, list[tuple]]:
    """Return the ``(driver, position, team)`` starts with a non-null position, keyed by race."""
    starts_by_race = defaultdict(list)
    query = "SELECT * EXCLUDE (distance) FROM starts WHERE position NOT NULL"
    for race, *start in query_rows(source, query):
        starts_by_race[race].append(tuple(start))
    return starts_by_race


def test_separation_equals_a_breadth_first_search(spark, any_source):
    edges = query_rows(any_source, "FROM teammates")
    winners_query = "SELECT driver_id FROM starts WHERE position = 1 GROUP BY ALL HAVING count(*) >= 5"
    frontier = {winner: winner for (winner,) in query_rows(any_source, winners_query)}
    visited, hops = {}, 0
    while frontier:
        visited.update({driver: (hops, winner) for driver, winner in frontier.items()})
        candidates = [
            (dst, frontier[src])
            for src, dst in edges
            if src in frontier and dst not in visited
        ]
        frontier, hops = dict(sorted(candidates, reverse=True)), hops + 1

    drivers = query_rows(
        any_source, "SELECT DISTINCT driver_id FROM results WHERE driver_id NOT NULL"
    )
    expected = [(driver, *visited.get(driver, (None, None))) for (driver,) in drivers]
    assert hops > 1
    assert_same_rows(teams.teammate_separation(spark, any_source), expected)


def test_pagerank_is_within_a_thousandth_of_the_exact_solution(spark, any_source):
    races = get_starts_by_race(any_source).values()
    drivers = sorted({driver for starts in races for driver, *_ in starts})
    adjacency = np.zeros((len(drivers), len(drivers)))
    for starts in races:
        for (src, src_position, _), (dst, dst_position, _) in permutations(starts, 2):
            if dst_position == src_position - 1:
                adjacency[drivers.index(dst), drivers.index(src)] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system_matrix = np.eye(len(drivers)) - 0.85 * adjacency / adjacency.sum(axis=0)
    expected = np.linalg.solve(system_matrix, np.full(len(drivers), 0.15))

    scores = dict(ratings.driver_pagerank(spark, any_source).collect())
    assert sorted(scores) == drivers
    np.testing.assert_allclose(
        [scores[driver] for driver in drivers], expected, rtol=0.001
    )


def test_elo_matches_sequential_yearly_updates(spark, any_source):
    year_by_race = dict(
        query_rows(any_source, "SELECT race_id, year FROM races WHERE year NOT NULL")
    )
    matchups = defaultdict(list)
    for race, starts in get_starts_by_race(any_source).items():
        for (driver, position, team), (
            rival,
            rival_position,
            rival_team,
        ) in permutations(starts, 2):
            if race in year_by_race and team is not None and team == rival_team:
                score = (
                    0.5
                    if position == rival_position
                    else float(position < rival_position)
                )
                matchups[year_by_race[race]].append((driver, rival, score))

    elo, expected = defaultdict(lambda: 1500.0), []
    for year in sorted(matchups):
        prev_elo = elo.copy()
        for driver, rival, score in matchups[year]:
            elo[driver] += 16 * (
                score - 1 / (1 + 10 ** ((prev_elo[rival] - prev_elo[driver]) / 400))
            )
        counts = Counter(driver for driver, *_ in matchups[year])
        expected += [
            (driver, year, count, elo[driver]) for driver, count in counts.items()
        ]
    assert_same_rows(ratings.driver_elo_by_year(spark, any_source), expected)


def test_effects_approximate_exact_ridge_solution(spark, any_source):
    observations = []
    for starts in get_starts_by_race(any_source).values():
        for driver, position, team in starts:
            rival_positions = [other for rival, other, _ in starts if rival != driver]
            if rival_positions and team is not None:
                share_beaten = np.mean(
                    [
                        0.5 if other == position else other > position
                        for other in rival_positions
                    ]
                )
                observations.append(
                    (("driver", driver), ("constructor", team), share_beaten)
                )
    entities = sorted({entity for *pair, _ in observations for entity in pair})
    design = np.array(
        [[entity in pair for entity in entities] for *pair, _ in observations], float
    )
    targets = np.array([share_beaten for *_, share_beaten in observations])
    regularized_gram = design.T @ design + 5 * np.eye(len(entities))
    effects = np.linalg.solve(regularized_gram, design.T @ (targets - 0.5))

    expected = [
        (*entity, int(n_starts), 0.5 + effect)
        for entity, n_starts, effect in zip(
            entities, design.sum(axis=0), effects.tolist()
        )
    ]
    actual_df = ratings.driver_and_car_effects(spark, any_source)
    assert_same_rows(actual_df, expected, tolerance=0.0003)


@pytest.mark.usefixtures("large_data_plans")
def test_graph_jobs_match_reference_with_edges_partitioned_by_source(
    spark, awkward_source, monkeypatch
):
    monkeypatch.setattr(iteration, "MANY_LINKS", 0)
    assert_job_matches_sql(spark, teams.teammate_groups, awkward_source)
    test_separation_equals_a_breadth_first_search(spark, awkward_source)
    test_pagerank_is_within_a_thousandth_of_the_exact_solution(spark, awkward_source)


@pytest.mark.usefixtures("large_data_plans")
def test_edge_join_shuffles_only_node_state_and_splits_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(iteration, "MANY_LINKS", 0)
    skewed_edges_df = spark.range(9000).selectExpr(
        "greatest(id, 6000) AS source", "id AS target"
    )
    with iteration.StoredLinks(skewed_edges_df) as edges:
        joined_df = edges.with_sources(spark.range(9000).toDF("node"))
        assert_spread_over_tasks(joined_df, 9000)
        shuffle_keys = re.findall(
            r"hashpartitioning\((\w+).*ENSURE_REQUIREMENTS",
            get_physical_plan(joined_df),
        )
        assert shuffle_keys == ["node"]


@pytest.mark.usefixtures("large_data_plans")
def test_task_count_depends_on_edge_count_not_shuffle_partitions(spark, monkeypatch):
    n_tasks = spark.sparkContext.defaultParallelism + 10
    monkeypatch.setattr(iteration, "MANY_LINKS", 0)
    monkeypatch.setattr(iteration, "ROWS_PER_TASK", 100, raising=False)
    nodes_df = spark.range(100 * n_tasks).toDF("node")
    with (
        temporary_settings(spark, {"spark.sql.shuffle.partitions": str(3 * n_tasks)}),
        iteration.StoredLinks(
            nodes_df.selectExpr("node AS source", "0L AS target")
        ) as edges,
    ):
        partition_ids = (
            edges.with_sources(nodes_df).selectExpr("spark_partition_id()").collect()
        )
    assert (len(partition_ids), len(set(partition_ids))) == (100 * n_tasks, n_tasks)
