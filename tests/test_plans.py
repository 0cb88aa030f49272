"""Test the physical plan properties that determine whether a job scales to large data."""

import re

import pyarrow.parquet as pq
import pytest

from lapledger.operators import grouping
from lapledger.plans.pit_stops.strategy import undercut_outcomes
from lapledger.plans.pit_stops.timing import pit_lane_traffic
from lapledger.plans.reports import standard
from lapledger.plans.stores.batches import get_next_batch
from lapledger.plans.views.drivers import drivers_of_highest_age
from lapledger.plans.views.results import first_and_last_finisher
from lapledger.session import temporary_settings
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    assert_spread_over_tasks,
    make_timestamp,
    get_physical_plan,
    make_records,
)

SKEWED_SIZES = [(40, 20_000), (20_000, 40)]


def test_avg_pit_stop_reads_three_columns_and_shuffles_once(spark, sample_source):
    plan = get_physical_plan(standard.avg_pit_stop(spark, sample_source))
    assert "ReadSchema: struct<race_id:bigint,driver_id:bigint,duration:string>" in plan
    assert plan.count("Exchange") == 1
    assert "partial_avg" in plan


def test_pit_stops_by_position_explodes_rows_after_sort(spark, sample_source):
    plan = get_physical_plan(standard.pit_stops_by_position(spark, sample_source))
    final_operators = re.findall(r"Generate|Exchange \w+", plan)[:2]
    assert final_operators == ["Generate", "Exchange rangepartitioning"]


def test_age_extremes_avoids_skew_on_shared_birth_date(spark, make_source):
    source = make_source(
        drivers=make_records(
            "driver_id dob", *((driver, "1990-01-01") for driver in range(3000))
        ),
        results=make_records("result_id race_id driver_id", (1, 1, 1)),
    )
    assert_spread_over_tasks(standard.age_extremes(spark, source), 3000**2)


@pytest.mark.parametrize("job", [standard.age_extremes, first_and_last_finisher])
@pytest.mark.parametrize("n_first, n_last", SKEWED_SIZES)
def test_join_of_small_and_large_tie_groups_avoids_skew(
    spark, make_source, job, n_first, n_last
):
    entrants = list(
        enumerate([("1960-01-01", "1")] * n_first + [("1990-01-01", "2")] * n_last)
    )
    entries = ((driver, 1, driver, position) for driver, (_, position) in entrants)
    source = make_source(
        drivers=make_records(
            "driver_id dob", *((driver, dob) for driver, (dob, _) in entrants)
        ),
        results=make_records("result_id race_id driver_id position_order", *entries),
    )
    assert_spread_over_tasks(job(spark, source), n_first * n_last)


@pytest.mark.usefixtures("large_data_plans")
def test_highest_age_join_avoids_skew_on_birth_date_shared_across_races(
    spark, make_source
):
    source = make_source(
        drivers=make_records(
            "driver_id dob", *((driver, "1900-01-01") for driver in range(2000))
        ),
        results=make_records(
            "result_id race_id driver_id", *((n, n, n) for n in range(2000))
        ),
    )
    assert_spread_over_tasks(drivers_of_highest_age(spark, source), 2000**2)


@pytest.mark.parametrize(
    "job", [standard.pit_stops_by_position, standard.pit_stops_with_codes]
)
@pytest.mark.parametrize("n_results, n_means", [*SKEWED_SIZES, (5000, 1000)])
def test_join_of_duplicate_results_and_means_avoids_skew(
    spark, make_source, job, n_results, n_means
):
    results = ((result_id, 1, 1, "1") for result_id in range(n_results))
    source = make_source(
        drivers=make_records("driver_id", (1,)),
        results=make_records("result_id race_id driver_id position_order", *results),
        pit_stops=make_records(
            "race_id driver_id duration", *((n, 1, "20") for n in range(n_means))
        ),
    )
    assert_spread_over_tasks(job(spark, source), n_results * n_means)


@pytest.mark.usefixtures("large_data_plans")
def test_undercut_join_avoids_skew_on_tied_positions(spark, make_source):
    stops = ((1, driver, 3 - driver % 2) for driver in range(4000))
    laps = ((1, driver, 1, 1 + driver % 2) for driver in range(4000))
    source = make_source(
        pit_stops=make_records("race_id driver_id lap", *stops),
        lap_times=make_records("race_id driver_id lap track_position", *laps),
    )
    assert_spread_over_tasks(undercut_outcomes(spark, source), 2000**2)


@pytest.mark.usefixtures("large_data_plans")
def test_pit_lane_traffic_avoids_skew_on_narrow_time_range(spark, make_source):
    stops = ((1, driver, make_timestamp(driver / 50), "20") for driver in range(5000))
    source = make_source(
        pit_stops=make_records("race_id driver_id stopped_at duration", *stops)
    )
    traffic = pit_lane_traffic(spark, source)
    assert_spread_over_tasks(traffic.filter("n_in_lane = least(driver_id, 999)"), 5000)


def test_simultaneous_stops_use_more_tasks_than_configured_shuffle_partitions(
    spark, make_source, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)
    stops = ((1, driver, make_timestamp(), "20") for driver in range(2500))
    source = make_source(
        pit_stops=make_records("race_id driver_id stopped_at duration", *stops)
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        traffic = pit_lane_traffic(spark, source)
        assert re.search(r"Exchange \w+\(\S*_slice\S* 15\)", get_physical_plan(traffic))
        assert_spread_over_tasks(
            traffic.filter("n_in_lane = 2499 AND n_overlapping = 2499"), 2500
        )


def test_pit_lane_traffic_materializes_one_row_per_visit(spark, make_source):
    duplicates = [
        (1, 1, make_timestamp(0), duration) for duration in ("20", "20", "5", None)
    ]
    unique = [
        (1, 2, make_timestamp(0), "1"),
        (1, 2, make_timestamp(19), "2"),
        (1, 3, make_timestamp(20), "1:00"),
    ]
    null_keys = [
        (None, 1, make_timestamp(), "9"),
        (1, None, make_timestamp(), "9"),
        (1, 1, None, "9"),
    ]
    invalid_durations = [(1, 4, make_timestamp(), "0"), (1, 5, make_timestamp(), "")]
    stops = make_records(
        "race_id driver_id stopped_at duration",
        *duplicates,
        *unique,
        *null_keys,
        *invalid_durations,
    )
    traffic = pit_lane_traffic(spark, make_source(pit_stops=stops))
    assert sum(pq.read_metadata(path).num_rows for path in traffic.inputFiles()) == 4
    expected = [(1, 20.0, 1, 2), (2, 1.0, 1, 1), (2, 2.0, 1, 2), (3, 60.0, 1, 1)]
    assert_same_rows(traffic.drop("race_id", "stopped_at"), expected)


def test_watermark_filter_is_pushed_down_to_file_scan(spark, sample_source):
    batch = get_next_batch(
        read_table(spark, sample_source, "pit_stops"), {"newest": 0, "n_newest": 0}
    )
    assert "GreaterThan(loaded_at" in get_physical_plan(batch.rows)


@pytest.mark.parametrize("n_keys, is_pushed", [(3, True), (1000, False)])
def test_keyed_table_pushes_down_only_small_key_sets(
    spark, tmp_path, n_keys, is_pushed
):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(10))
    assert (
        "In(id" in get_physical_plan(table.read_matching(spark.range(n_keys)))
    ) == is_pushed
