"""Tests that estimates stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapledger.plans.estimates import sampling, sketches
from lapledger.sources.tables import SCHEMAS, read_table
from tests.support import assert_same_rows, query_rows, make_records, collect_rows


def read_repartitioned_tables(spark, source: str) -> dict:
    return {name: read_table(spark, source, name).repartition(5) for name in SCHEMAS}


def test_approx_quantiles_are_observed_values_within_rank_error(spark, any_source):
    timed_stops_sql = (
        "FROM typed_stops JOIN races USING (race_id) WHERE ms NOT NULL GROUP BY ALL"
    )
    durations_by_circuit = dict(
        query_rows(any_source, f"SELECT circuit_id, list(ms / 1000) {timed_stops_sql}")
    )
    rows = collect_rows(sketches.approx_pit_time_quantiles(spark, any_source))
    assert len(rows) == len(durations_by_circuit)
    for circuit, n_stops, *estimates in rows:
        values = np.array(durations_by_circuit[circuit])
        assert n_stops == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.002) * n_stops + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * n_stops - 1


def test_approx_distinct_drivers_is_within_five_percent(spark, any_source):
    statement = """
        SELECT level, period, count(*), count(DISTINCT driver_id)
        FROM (
            SELECT driver_id, unnest(['year', 'decade', 'all']) AS level,
                unnest([year, floor(year / 10)::INT * 10, NULL]) AS period
            FROM results JOIN races USING (race_id)
            WHERE driver_id NOT NULL AND year NOT NULL
        )
        GROUP BY ALL
    """
    exact_counts = {row[:2]: row[2:] for row in query_rows(any_source, statement)}
    rows = collect_rows(sketches.approx_distinct_drivers(spark, any_source))
    assert len(rows) == len(exact_counts)
    for level, period, n_results, n_drivers in rows:
        assert n_results == exact_counts[level, period][0]
        assert n_drivers == pytest.approx(
            exact_counts[level, period][1], rel=0.05, abs=2
        )


def test_sample_includes_all_results_for_ten_percent_of_races_per_year(
    spark, any_source
):
    entries_sql = "SELECT result_id, race_id, driver_id, year FROM results JOIN races USING (race_id)"
    population = query_rows(any_source, entries_sql)
    n_races = Counter(
        year for _, year in {(race, year) for _, race, _, year in population}
    )
    n_sampled = {year: math.ceil(count / 10) for year, count in n_races.items()}

    sample = sampling.sample_results_by_year(spark, any_source)
    sampled_races = {row.race_id: row.year for row in sample.collect()}
    assert Counter(sampled_races.values()) == n_sampled
    expected = [
        (*row, n_races[row[3]] / n_sampled[row[3]])
        for row in population
        if row[1] in sampled_races
    ]
    assert_same_rows(sample, expected)
    repartitioned_result = sampling.sample_results_by_year(
        spark, read_repartitioned_tables(spark, any_source)
    )
    assert_same_rows(repartitioned_result, expected)


def test_sample_is_uniform_across_ids_and_varies_with_seed(spark, make_source):
    source = make_source(
        races=make_records("race_id year", *((race, 2000) for race in range(10_000))),
        results=make_records(
            "result_id race_id", *((race, race) for race in range(10_000))
        ),
    )
    first_sample, second_sample = (
        {
            row.race_id
            for row in sampling.sample_results_by_year(spark, source, seed).collect()
        }
        for seed in (1, 2)
    )
    assert all(
        200 < count < 300
        for count in Counter(race // 2500 for race in first_sample).values()
    )
    assert 60 < len(first_sample & second_sample) < 140


def test_bootstrap_intervals_match_standard_error_and_are_deterministic(
    spark, any_source
):
    statement = "SELECT year, list(days / 365.25) FROM yearly_entrants WHERE days >= 0 GROUP BY ALL"
    ages_by_year = dict(query_rows(any_source, statement))
    rows = collect_rows(sampling.mean_age_bootstrap(spark, any_source))
    assert len(rows) == len(ages_by_year)
    for year, n_drivers, mean, low, high in rows:
        ages = np.array(ages_by_year[year])
        assert (n_drivers, mean) == (len(ages), pytest.approx(ages.mean()))
        assert ages.min() <= low <= high <= ages.max()
        if n_drivers >= 30:
            standard_error = ages.std() / math.sqrt(n_drivers)
            assert 1.3 < (mean - low) / standard_error < 2.7
            assert 1.3 < (high - mean) / standard_error < 2.7
    repartitioned_result = sampling.mean_age_bootstrap(
        spark, read_repartitioned_tables(spark, any_source)
    )
    assert_same_rows(repartitioned_result, rows, tolerance=0)


def test_approx_distinct_drivers_is_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    results = spark.range(600_000).select(
        (F.col("id") % 3).alias("race_id"), (F.col("id") % 400_000).alias("driver_id")
    )
    races = spark.range(3).select(
        F.col("id").alias("race_id"), (F.col("id") + 1999).alias("year")
    )
    estimates = sketches.approx_distinct_drivers(
        spark, {"results": results, "races": races}
    )
    overall = estimates.filter(F.col("level") == "all").first()
    assert overall.n_drivers == pytest.approx(400_000, rel=0.05)
