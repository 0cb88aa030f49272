"""Test the pit-stop jobs on small inputs with hand-calculated expected results."""

from lapledger.plans.pit_stops import strategy, timing
from tests.support import assert_same_rows, make_timestamp, make_records

POSITION_COLUMNS = "race_id driver_id position_order"
STOP_DURATION_COLUMNS = "race_id driver_id duration"
STOP_LAP_COLUMNS = "race_id driver_id lap"
LAP_POSITION_COLUMNS = "race_id driver_id lap track_position"


def test_pit_time_rank_ties_equal_means_and_includes_unclassified_drivers(
    spark, make_source
):
    source = make_source(
        results=make_records(
            POSITION_COLUMNS,
            (1, 1, "3"),
            (1, 1, "02"),
            (1, 2, "NC"),
            (1, 3, "1"),
            (1, 4, "4"),
        ),
        pit_stops=make_records(
            STOP_DURATION_COLUMNS,
            (1, 1, "20.1"),
            (1, 1, "20.3"),
            (1, 2, " 20.2"),
            (1, 3, "1:00"),
            (1, 4, "20,5"),
        ),
    )
    expected = [(1, 1, 2, 2, 20.2, 1), (1, 2, None, 1, 20.2, 1), (1, 3, 1, 1, 60.0, 3)]
    assert_same_rows(timing.pit_time_rank(spark, source), expected)


def test_rank_correlation_handles_ties_zero_variance_and_too_few_drivers(
    spark, make_source
):
    times_by_race = {1: ["20", "20", "19"], 2: ["20", "20", "20"], 3: ["20", "21"]}
    stops = [
        (race, n, time)
        for race, times in times_by_race.items()
        for n, time in enumerate(times, 1)
    ]
    source = make_source(
        results=make_records(
            POSITION_COLUMNS, *((race, n, str(n)) for race, n, _ in stops)
        ),
        pit_stops=make_records(STOP_DURATION_COLUMNS, *stops),
    )
    expected = [(1, 3, -(3**0.5) / 2), (2, 3, None)]
    assert_same_rows(timing.pit_time_finish_correlation(spark, source), expected)


def test_fastest_stops_compare_durations_numerically(spark, make_source):
    stops = make_records(
        f"{STOP_DURATION_COLUMNS} lap",
        *((1, 1, "21", 9), (1, 1, "21.000", 4), (1, 1, "21.0", None), (1, 1, "22", 1)),
        *((1, 2, "0:21", None), (1, 3, "21.001", 2), (1, None, "5", 1)),
    )
    fastest = timing.fastest_stops_with_ties(spark, make_source(pit_stops=stops))
    assert_same_rows(fastest, [(1, 1, 21.0, 4), (1, 2, 21.0, None)])


def test_rollup_distinguishes_null_circuit_from_subtotal(spark, make_source):
    source = make_source(
        races=make_records(
            "race_id year circuit_id", (1, 2020, 7), (2, 2020, None), (3, None, 7)
        ),
        pit_stops=make_records(
            "race_id duration", (1, "10"), (1, "20"), (2, "60"), (3, "30"), (9, "1")
        ),
    )
    expected = [
        ("year_circuit", 2020, 7, 2, 10.0, 15.0, 15.0),
        ("year_circuit", 2020, None, 1, 60.0, 60.0, 60.0),
        ("year_circuit", None, 7, 1, 30.0, 30.0, 30.0),
        ("year", 2020, None, 3, 10.0, 30.0, 20.0),
        ("year", None, None, 1, 30.0, 30.0, 30.0),
        ("all", None, None, 4, 10.0, 30.0, 25.0),
    ]
    assert_same_rows(timing.pit_time_rollup(spark, source), expected)


def test_crews_with_equal_medians_share_a_rank(spark, make_source):
    entries = (1, 1, 10), (1, 1, 99), (1, 2, 20), (1, 3, 30), (1, 4, None)
    stops = (1, 1, "20"), (1, 1, "22"), (1, 2, "21"), (1, 3, "23"), (1, 4, "1")
    source = make_source(
        races=make_records("race_id series_id year", (1, 5, 2020)),
        results=make_records("race_id driver_id constructor_id", *entries),
        pit_stops=make_records(STOP_DURATION_COLUMNS, *stops),
    )
    expected = [
        (5, 2020, 10, 2, 21.0, 1),
        (5, 2020, 20, 1, 21.0, 1),
        (5, 2020, 30, 1, 23.0, 3),
    ]
    assert_same_rows(timing.pit_crew_ranking(spark, source), expected)


def test_stop_equal_to_threshold_is_not_an_outlier(spark, make_source):
    # Both races have Q1 = 20.1 and Q3 = 20.3, so the outlier threshold is 20.9.
    inliers = [
        (race, 1, time) for race in (1, 2) for time in ("20", "20.1", "20.2", "20.3")
    ]
    source = make_source(
        pit_stops=make_records(
            STOP_DURATION_COLUMNS, *inliers, (1, 2, "20.9"), (2, None, "20.901")
        )
    )
    assert_same_rows(
        timing.slow_stop_outliers(spark, source), [(2, None, None, 20.901, 20.9)]
    )


def test_adjacent_pit_lane_visits_do_not_overlap(spark, make_source):
    visits = (
        (1, 0, "10"),
        (1, 0, "20"),
        (2, 0, "5"),
        (3, 5, "30"),
        (4, 20, "1"),
        (5, 6, "0"),
    )
    stops = (
        (1, driver, duration, make_timestamp(start))
        for driver, start, duration in visits
    )
    source = make_source(
        pit_stops=make_records(f"{STOP_DURATION_COLUMNS} stopped_at", *stops)
    )
    traffic = timing.pit_lane_traffic(spark, source).drop("race_id", "stopped_at")
    assert_same_rows(
        traffic, [(1, 20.0, 1, 2), (2, 5.0, 1, 1), (3, 30.0, 1, 2), (4, 1.0, 1, 1)]
    )


def test_stint_lengths_ignore_stops_on_lap_zero_and_last_lap(spark, make_source):
    entries = (1, 1, 8), (1, 1, 10), (1, 2, 3), (1, 3, 0), (2, 1, 10)
    source = make_source(
        results=make_records("race_id driver_id laps", *entries),
        pit_stops=make_records(
            STOP_LAP_COLUMNS, *((1, 1, lap) for lap in (0, 1, 1, 9, 10))
        ),
    )
    expected = [
        (1, 1, 1, 1, 1, 1),
        (1, 1, 2, 2, 9, 8),
        (1, 1, 3, 10, 10, 1),
        (1, 2, 1, 1, 3, 3),
    ]
    assert_same_rows(strategy.stint_lengths(spark, source), expected)


def test_strategies_count_finishers_of_races_with_recorded_stops(spark, make_source):
    entries = (
        (1, 1, "1", 1),
        (1, 1, "4", 1),
        (1, 2, "3", 1),
        (1, 3, "2", 2),
        (2, 1, "1", 1),
    )
    source = make_source(
        finish_statuses=make_records(
            "status_id category", (1, "finished"), (2, "Finished")
        ),
        races=make_records("race_id circuit_id", (1, 7), (2, 7)),
        results=make_records(f"{POSITION_COLUMNS} status_id", *entries),
        pit_stops=make_records(
            STOP_LAP_COLUMNS, (1, 1, 5), (1, 1, 5), (1, 1, 9), (2, 1, None)
        ),
    )
    expected = [(7, 2, 2, 1, 1, 2.5), (7, 0, 1, 0, 1, 3.0)]
    assert_same_rows(strategy.stop_strategy_outcomes(spark, source), expected)


def test_missing_position_is_not_filled_from_other_laps(spark, make_source):
    source = make_source(
        pit_stops=make_records(STOP_LAP_COLUMNS, (1, 1, 2), (1, 1, 4), (1, 2, 2)),
        lap_times=make_records(
            LAP_POSITION_COLUMNS, (1, 1, 1, 6), (1, 1, 3, 9), (1, 1, 3, 4), (1, 1, 6, 1)
        ),
    )
    expected = [(1, 1, 2, 6, 4, -2), (1, 1, 4, 4, None, None)]
    assert_same_rows(strategy.pit_stop_places_lost(spark, source), expected)


def test_undercut_requires_rival_stop_within_three_laps(spark, make_source):
    rival_stop_laps = {1: [13], 2: [14], 3: [10, 11], 4: [11, 12], 5: [12]}
    rival_stops = [
        (race, 1, lap) for race, laps in rival_stop_laps.items() for lap in laps
    ]
    positions_before = [
        (race, driver, 9, driver) for race in rival_stop_laps for driver in (1, 2)
    ]
    positions_after = (
        (1, 2, 14, 1),
        (1, 1, 14, 2),
        (4, 2, 12, 2),
        (4, 1, 12, 2),
        (5, 2, 13, 1),
    )
    source = make_source(
        pit_stops=make_records(
            STOP_LAP_COLUMNS, *rival_stops, *((race, 2, 10) for race in rival_stop_laps)
        ),
        lap_times=make_records(
            LAP_POSITION_COLUMNS, *positions_before, *positions_after
        ),
    )
    expected = [
        (1, 2, 10, 1, 13, True),
        (4, 2, 10, 1, 11, False),
        (5, 2, 10, 1, 12, None),
    ]
    assert_same_rows(strategy.undercut_outcomes(spark, source), expected)
