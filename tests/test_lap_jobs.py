"""Tests for lap jobs, using small inputs and hand-computed results."""

from datetime import date

from lapledger.plans.laps import pace, race_flow
from tests.support import assert_same_rows, make_records

LAP_TIME_COLUMNS = "race_id driver_id lap lap_time"
STOP_LAP_COLUMNS = "race_id driver_id lap"


def make_lap_rows(race_id: int, driver_id: int, lap_times: str) -> list[tuple]:
    return [
        (race_id, driver_id, lap, lap_time)
        for lap, lap_time in enumerate(lap_times.split(), 1)
    ]


def test_gap_to_leader_stops_at_drivers_first_unparseable_lap(spark, make_source):
    laps = make_records(
        LAP_TIME_COLUMNS,
        *make_lap_rows(1, 1, "61 junk 50"),
        (1, 1, 1, "1:00"),
        *make_lap_rows(1, 2, "62 63"),
    )
    expected = [(1, 1, 1, 60_000, 0), (1, 2, 1, 62_000, 2000), (1, 2, 2, 125_000, 0)]
    assert_same_rows(
        race_flow.gap_to_leader(spark, make_source(lap_times=laps)), expected
    )


def test_lead_spells_split_at_missing_laps_and_allow_tied_leaders(spark, make_source):
    lap_positions = (
        (1, 1, 1, 1),
        (1, 1, 2, 1),
        (1, 1, 2, 5),
        (1, 1, 4, 1),
        (1, 2, 2, 1),
        (1, 2, 3, 2),
    )
    source = make_source(
        lap_times=make_records(f"{STOP_LAP_COLUMNS} track_position", *lap_positions),
        pit_stops=make_records(STOP_LAP_COLUMNS, (1, 1, 3), (1, 1, 6), (1, 2, 2)),
    )
    expected = [(1, 1, 1, 2, 2, True), (1, 1, 4, 4, 1, False), (1, 2, 2, 2, 1, True)]
    assert_same_rows(race_flow.lead_spells(spark, source), expected)


def test_lap_exactly_twenty_percent_slower_than_median_is_under_caution(
    spark, make_source
):
    lap_times = "70.1 70.1 84.12 90 84.119 70.1 99 junk 99 70.1 70.1 70.1"
    source = make_source(
        lap_times=make_records(LAP_TIME_COLUMNS, *make_lap_rows(1, 1, lap_times)),
        pit_stops=make_records(
            STOP_LAP_COLUMNS, (1, 1, 3), (1, 1, 3), (1, 2, 4), (1, 2, 5)
        ),
    )
    expected = [(1, 3, 4, 2), (1, 7, 7, 0), (1, 9, 9, 0)]
    assert_same_rows(race_flow.caution_periods(spark, source), expected)


def test_tied_lap_time_does_not_set_a_new_record(spark, make_source):
    race_dates = {
        1: date(2001, 5, 1),
        2: date(2001, 5, 1),
        3: date(2002, 5, 1),
        4: date(2003, 5, 1),
    }
    laps = (
        (2, 1, 1, "80"),
        (1, 3, 1, "80"),
        (1, 2, 1, "1:20"),
        (3, 1, 1, "80"),
        (4, 1, 1, "79.5"),
    )
    source = make_source(
        races=make_records(
            "race_id race_date circuit_id", *((*race, 7) for race in race_dates.items())
        ),
        lap_times=make_records(LAP_TIME_COLUMNS, *laps),
    )
    expected = [
        (7, race_dates[1], 1, 2, 80_000, None),
        (7, race_dates[4], 4, 1, 79_500, 500),
    ]
    assert_same_rows(pace.circuit_lap_records(spark, source), expected)


def test_tied_qualifying_laps_resolve_to_earliest_session(spark, make_source):
    sessions = (
        (1, 1, "81", None, "80"),
        (1, 1, "junk", "1:20", None),
        (1, 2, "80.25", "", None),
    )
    source = make_source(
        qualifying=make_records(
            "race_id driver_id q1 q2 q3", *sessions, (1, 3, "\\N", None, None)
        ),
        results=make_records(
            "race_id driver_id position_order", (1, 1, "10"), (1, 1, "9")
        ),
    )
    expected = [(1, 1, 80_000, "q2", 0, 9), (1, 2, 80_250, "q1", 250, None)]
    assert_same_rows(pace.qualifying_gap_to_pole(spark, source), expected)


def test_lap_exactly_ten_percent_slower_than_best_counts_as_clean(spark, make_source):
    lap_times = "50 60 61.5 63 64.5 66 66.001 55 60 60 60 60"
    source = make_source(
        lap_times=make_records(LAP_TIME_COLUMNS, *make_lap_rows(1, 1, lap_times)),
        pit_stops=make_records(STOP_LAP_COLUMNS, (1, 1, 8)),
    )
    assert_same_rows(
        pace.tyre_wear_slopes(spark, source), [(1, 1, 1, 5, 63_000.0, 1500.0)]
    )
