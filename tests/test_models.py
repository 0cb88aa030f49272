"""Tests for ML models: accuracy on held-out years, data leakage and edge-case inputs."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapledger.plans.models.forecasts import pit_time_forecast, podium_forecast
from lapledger.plans.models.segments import driver_segments
from lapledger.sources.tables import SCHEMAS, read_table
from tests.support import assert_same_rows, query_rows, make_records, collect_rows

PIT_CASES_SQL = """
    SELECT race_id, driver_id, avg(ms) / 1000 AS seconds, year, circuit_id
    FROM typed_stops JOIN races USING (race_id)
    WHERE ms < 60000 AND driver_id NOT NULL
    GROUP BY ALL
"""


def test_podium_forecast_scores_every_holdout_row(spark, any_source):
    forecast = podium_forecast(spark, any_source)
    holdout_sql = "FROM typed_results JOIN races USING (race_id) WHERE year >= 2010"
    labels_sql = (
        f"SELECT result_id, race_id, driver_id, position BETWEEN 1 AND 3 {holdout_sql}"
    )
    assert_same_rows(forecast.drop("probability"), query_rows(any_source, labels_sql))
    assert all(0 <= row.probability <= 1 for row in forecast.collect())


def test_podium_forecast_beats_training_base_rate_on_holdout(spark, sample_source):
    training_sql = "FROM typed_results JOIN races USING (race_id) WHERE year < 2010"
    [(base_rate,)] = query_rows(
        sample_source, f"SELECT avg((position BETWEEN 1 AND 3)::INT) {training_sql}"
    )
    scored = (
        podium_forecast(spark, sample_source).select("podium", "probability").dropna()
    )
    labels, probabilities = np.array(collect_rows(scored), float).T
    assert np.mean((labels - probabilities) ** 2) <= 0.9 * np.mean(
        (labels - base_rate) ** 2
    )


def test_pit_time_forecast_scores_every_holdout_row(spark, any_source):
    forecast = pit_time_forecast(spark, any_source)
    holdout_sql = (
        f"SELECT race_id, driver_id, seconds FROM ({PIT_CASES_SQL}) WHERE year >= 2010"
    )
    assert_same_rows(
        forecast.drop("predicted_seconds"), query_rows(any_source, holdout_sql)
    )
    assert all(0 < row.predicted_seconds < 60 for row in forecast.collect())


def test_pit_time_forecast_beats_the_training_median_at_known_circuits(
    spark, sample_source
):
    training_sql = f"FROM ({PIT_CASES_SQL}) WHERE year < 2010"
    [(median,)] = query_rows(sample_source, f"SELECT median(seconds) {training_sql}")
    known_circuit_races_sql = f"SELECT race_id FROM races WHERE circuit_id IN (SELECT circuit_id {training_sql})"
    race_ids = {
        race_id for (race_id,) in query_rows(sample_source, known_circuit_races_sql)
    }
    forecast = collect_rows(pit_time_forecast(spark, sample_source))
    actual, predicted = np.array([row[2:] for row in forecast if row[0] in race_ids]).T
    assert np.mean(abs(actual - predicted)) <= 0.8 * np.mean(abs(actual - median))


@pytest.mark.parametrize(
    "job, table, outcome, prediction",
    [
        (podium_forecast, "results", "position_order", "probability"),
        (pit_time_forecast, "pit_stops", "duration", "predicted_seconds"),
    ],
)
def test_outcomes_on_or_after_race_day_do_not_leak_into_forecast(
    spark, sample_source, job, table, outcome, prediction
):
    tables = {name: read_table(spark, sample_source, name) for name in SCHEMAS}
    races_with_stops = tables["races"].join(tables["pit_stops"], "race_id", "semi")
    future_races = (
        races_with_stops.filter(F.col("race_date") >= date(2016, 1, 1))
        .orderBy("race_date")
        .collect()
    )
    is_future_race = F.col("race_id").isin([race.race_id for race in future_races])
    perturbed_outcome = F.when(
        is_future_race, F.translate(outcome, "12345", "45123")
    ).otherwise(F.col(outcome))
    perturbed_tables = {
        **tables,
        table: tables[table].withColumn(outcome, perturbed_outcome),
    }

    is_first_race = F.col("race_id") == future_races[0].race_id
    original_forecast, perturbed_forecast = (
        job(spark, source).filter(is_first_race).select("driver_id", prediction)
        for source in (tables, perturbed_tables)
    )
    assert not original_forecast.isEmpty()
    assert_same_rows(perturbed_forecast, collect_rows(original_forecast))


def test_forecasts_work_without_training_rows(spark, make_source):
    source = make_source(
        races=make_records("race_id year", (1, 2015)),
        results=make_records(
            "result_id race_id driver_id", *((n, 1, None) for n in range(6))
        ),
        pit_stops=make_records("race_id driver_id duration", (1, 1, "21")),
    )
    assert {row.probability for row in podium_forecast(spark, source).collect()} == {
        0.5
    }
    assert_same_rows(pit_time_forecast(spark, source), [(1, 1, 21.0, 25.0)])


def test_forecasts_learn_from_small_training_set(spark, make_source):
    entries = [(race, position) for race in (1, 2) for position in range(1, 7)]
    results = (
        (10 * race + position, race, position, position, str(position))
        for race, position in entries
    )
    source = make_source(
        races=make_records("race_id year", (1, 2005), (2, 2015)),
        results=make_records(
            "result_id race_id driver_id grid position_order", *results
        ),
        pit_stops=make_records(
            "race_id driver_id duration", (1, 1, "39"), (1, 2, "41"), (2, 1, "21")
        ),
    )
    probabilities = dict(
        podium_forecast(spark, source).select("driver_id", "probability").collect()
    )
    assert probabilities[1] > 0.8 and probabilities[6] < 0.2
    assert_same_rows(
        pit_time_forecast(spark, source), [(2, 1, 21.0, 40.0)], tolerance=1e-3
    )


def test_driver_segments_are_compact_and_converged(spark, any_source):
    segments = driver_segments(spark, any_source)
    careers_sql = """
        SELECT driver_id, count(*), count(*) FILTER (position BETWEEN 1 AND 3) / count(*),
            count(*) FILTER (category = 'finished') / count(*)
        FROM typed_results LEFT JOIN finish_statuses USING (status_id)
        WHERE driver_id NOT NULL
        GROUP BY ALL
    """
    assert_same_rows(segments.drop("segment"), query_rows(any_source, careers_sql))

    features = segments.select(
        "podium_rate", "finish_rate", F.log("n_results"), "segment"
    )
    rows = np.array(collect_rows(features))
    points, labels = rows[:, :3], rows[:, 3].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize("n_kinds", [1, 3, 5])
def test_up_to_five_distinct_feature_vectors_get_separate_segments(
    spark, make_source, n_kinds
):
    career_lengths = [1] * 200 + list(range(2, n_kinds + 1))
    driver_ids = [
        driver for driver, length in enumerate(career_lengths) for _ in range(length)
    ]
    source = make_source(
        results=make_records("result_id driver_id", *enumerate(driver_ids))
    )
    assert {row.segment for row in driver_segments(spark, source).collect()} == set(
        range(n_kinds)
    )
