"""Tests for driver, team and season jobs, using small inputs and hand-computed results."""

import math
from datetime import date

from lapledger.plans.drivers import ageing, careers
from lapledger.plans.networks import teams
from lapledger.plans.reports.corrected import most_wins_and_losses
from lapledger.plans.seasons import championships, conditions
from tests.support import assert_same_rows, make_timestamp, make_records

POSITION_COLUMNS = "race_id driver_id position_order"
ROUND_COLUMNS = "race_id series_id year round_no"
JUNE_RACES = make_records(
    "race_id race_date", *((day, date(2020, 6, day)) for day in range(1, 10))
)


def test_streak_is_broken_by_retirement_but_not_by_skipped_race(spark, make_source):
    positions = {1: "1", 2: "NC", 3: "1", 5: "01", 6: "3", 99: "1"}
    source = make_source(
        drivers=make_records("driver_id", (1,), (2,)),
        races=JUNE_RACES,
        results=make_records(
            POSITION_COLUMNS,
            *((race, 1, position) for race, position in positions.items()),
        ),
    )
    expected = [
        (1, 5, 3, 4, date(2020, 6, 1), date(2020, 6, 6), 2),
        (2, 0, 0, 0, None, None, 0),
    ]
    assert_same_rows(careers.driver_careers(spark, source), expected)


def test_driver_form_uses_previous_five_starts_including_unclassified(
    spark, make_source
):
    positions = {1: "1", 2: "NC", 3: "3", 4: "5", 5: "7", 6: "9", 9: "1"}
    results = make_records(
        POSITION_COLUMNS, *((race, 1, position) for race, position in positions.items())
    )
    form = careers.driver_form(
        spark, make_source(races=JUNE_RACES, results=results)
    ).drop("driver_id")
    expected = [
        *(
            (1, 0, 0, None, None),
            (2, 1, 1, 1.0, 1),
            (3, 2, 1, 1.0, 1),
            (4, 3, 1, 2.0, 1),
        ),
        *((5, 4, 1, 3.0, 1), (6, 5, 1, 4.0, 1), (9, 6, 1, 6.0, 3)),
    ]
    assert_same_rows(form, expected)


def test_standing_loaded_at_start_of_race_day_is_excluded_for_that_race(
    spark, make_source
):
    midnight = make_timestamp(hours=12)
    before_midnight = make_timestamp(-1e-6, hours=12)
    standings = (
        (1, 1, 5.0, "1", before_midnight),
        (2, 1, 6.0, "x", before_midnight),
        (3, 1, 9.0, "2", midnight),
    )
    source = make_source(
        races=JUNE_RACES,
        results=make_records(
            "result_id race_id driver_id", (1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 99, 1)
        ),
        driver_standings=make_records(
            "standing_id driver_id points wins loaded_at", *standings
        ),
    )
    actual = careers.standing_before_race(spark, source).drop("race_id", "driver_id")
    no_standing = (None, None, None)
    assert_same_rows(
        actual,
        [(1, *no_standing), (2, 2, 6.0, None), (3, 3, 9.0, 2), (4, *no_standing)],
    )


def test_career_survival_treats_ongoing_careers_as_censored(spark, make_source):
    years = {1: [2010], 2: [2011, 2012], 3: [2018, 2019], 4: [2010, 2019], 5: [2009]}
    source = make_source(
        races=make_records(
            "race_id year", *((year, year) for year in range(2009, 2021))
        ),
        results=make_records(
            "driver_id race_id", *((d, year) for d in years for year in years[d])
        ),
    )
    expected = [
        *((2000, 1, 1, 1, 0, 0.0), (2010, 1, 4, 1, 0, 0.75)),
        *((2010, 2, 3, 1, 1, 0.5), (2010, 10, 1, 0, 1, 0.5)),
    ]
    assert_same_rows(careers.career_survival(spark, source), expected)


def test_performance_is_grouped_by_age_in_whole_years_on_race_day(spark, make_source):
    birth_dates = (
        (1, "2000-06-01"),
        (2, "1999-06-03"),
        (3, "2000-06-02"),
        (4, "2020-06-02"),
    )
    source = make_source(
        drivers=make_records("driver_id dob", *birth_dates),
        races=JUNE_RACES,
        results=make_records(
            POSITION_COLUMNS, (1, 1, "1"), (1, 2, "4"), (1, 3, "2"), (1, 4, "3")
        ),
    )
    expected = [(2020, 20, 2, 2, 1, 0.5, 2.5), (2020, 19, 1, 1, 0, 0.0, 2.0)]
    assert_same_rows(ageing.performance_by_age(spark, source), expected)


def test_age_trend_requires_two_distinct_years(spark, make_source):
    drivers = (1, "1980-07-01", "A"), (2, "1988-07-01", None)
    source = make_source(
        drivers=make_records("driver_id dob nationality", *drivers),
        races=make_records("race_id year", (1, 2000), (2, 2004), (3, 2004)),
        results=make_records("race_id driver_id", (1, 1), (2, 1), (3, 1), (2, 2)),
    )
    expected = [
        ("all", None, 3, 0.0, 20.0),
        ("nationality", "A", 2, 1.0, 20.0),
        ("nationality", None, 1, None, None),
    ]
    assert_same_rows(ageing.age_trend(spark, source), expected)


def test_most_wins_and_losses_includes_all_races_on_the_same_day(spark, make_source):
    source = make_source(
        races=[*JUNE_RACES, {"race_id": 10, "race_date": date(2020, 6, 1)}],
        results=make_records(
            POSITION_COLUMNS,
            (1, 1, "NC"),
            (1, 2, "2"),
            (10, 2, "1"),
            (2, 1, "NC"),
            (2, 3, ""),
        ),
    )
    expected = [(1, 2, 1, 2, 1), (10, 2, 1, 2, 1), (2, 1, 0, 1, 0)]
    assert_same_rows(most_wins_and_losses(spark, source), expected)


def test_season_champions_uses_latest_standings_of_last_round(spark, make_source):
    standings = make_records(
        "standing_id race_id driver_id points wins loaded_at",
        (1, 1, 3, 99.0, "9", make_timestamp(0)),
        (2, 2, 1, 50.0, "1", make_timestamp(0)),
        (3, 2, 1, 30.0, "9", make_timestamp(5)),
        (4, 2, 2, 30.0, "10", make_timestamp(0)),
        (5, 2, 3, math.inf, "0", make_timestamp(0)),
        (6, 4, 1, None, "x", make_timestamp(0)),
    )
    races = make_records(
        ROUND_COLUMNS,
        (1, 5, 2020, 1),
        (2, 5, 2020, 2),
        (3, 5, 2020, 3),
        (4, 5, 2021, 1),
    )
    source = make_source(races=races, driver_standings=standings)
    expected = [
        (5, 2020, 2, 2, 30.0, 10, 1, 0.0),
        (5, 2021, 4, 1, 0.0, None, None, None),
    ]
    assert_same_rows(championships.season_champions(spark, source), expected)


def test_constructor_standings_carry_forward_over_skipped_rounds(spark, make_source):
    results = (
        (1, 10, "1", 9.0),
        (2, 20, "1", 9.0),
        (2, 20, "2", math.nan),
        (4, 20, "2", 6.0),
    )
    source = make_source(
        races=make_records(
            ROUND_COLUMNS, *((round_no, 5, 2020, round_no) for round_no in range(1, 5))
        ),
        results=make_records("race_id constructor_id position_order points", *results),
    )
    standings = championships.constructor_standings(spark, source).drop(
        "series_id", "year"
    )
    expected = [
        *((1, 10, 9.0, 1, 1), (2, 10, 9.0, 1, 1), (2, 20, 9.0, 1, 1)),
        *((4, 10, 9.0, 1, 2), (4, 20, 15.0, 1, 1)),
    ]
    assert_same_rows(standings, expected)


def test_travel_uses_date_order_and_skips_circuits_without_coordinates(
    spark, make_source
):
    calendar = (1, 1, 9), (2, 2, 5), (3, 3, 3), (4, 1, 1), (5, 1, 2)
    races = (
        (race, 5, 2020, circuit, date(2020, month, 1))
        for race, circuit, month in calendar
    )
    source = make_source(
        circuits=make_records(
            "circuit_id lat lng", (1, 0.0, 0.0), (2, 0.0, 90.0), (3, math.nan, 5.0)
        ),
        races=make_records(
            "race_id series_id year circuit_id race_date", *races, (6, 5, 2021, 1, None)
        ),
        drivers=make_records(
            "driver_id dob", (1, "2000-07-01"), (2, "1992-07-01"), (3, "1992-02-30")
        ),
        results=make_records("race_id driver_id", (1, 1), (2, 1), (2, 2), (2, 3)),
    )
    expected = [(5, 2020, 5, math.pi * 6371, 2, 24.0), (5, 2021, 1, 0.0, 0, None)]
    assert_same_rows(conditions.season_length_and_travel(spark, source), expected)


def test_unknown_statuses_count_as_other_causes(spark, make_source):
    source = make_source(
        finish_statuses=make_records(
            "status_id category", (1, "finished"), (2, "accident"), (3, "odd")
        ),
        races=make_records("race_id year", (1, 2020), (2, None)),
        results=make_records(
            "race_id status_id", (1, 1), (1, 2), (1, 3), (1, None), (2, 9), (3, 1)
        ),
    )
    expected = [(2020, 4, 1, 0, 1, 0, 0, 2, 0.25), (None, 1, 0, 0, 0, 0, 0, 1, 0.0)]
    assert_same_rows(conditions.retirement_causes(spark, source), expected)


def test_head_to_head_uses_lowest_constructor_id_and_groups_use_all_constructors(
    spark, make_source
):
    results = make_records(
        f"{POSITION_COLUMNS} constructor_id",
        *((1, 1, "2", 10), (1, 2, "10", 10), (1, 2, "11", 20), (1, 3, "1", 20)),
        *(
            (2, 1, "3", 10),
            (2, 2, "3", 10),
            (3, 1, "NC", 10),
            (3, 2, "1", 10),
            (3, 4, "2", None),
        ),
    )
    source = make_source(results=results)
    assert_same_rows(teams.teammate_head_to_head(spark, source), [(1, 2, 2, 1, 0)])
    expected_groups = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]
    assert_same_rows(teams.teammate_groups(spark, source), expected_groups)


def test_lineage_stops_at_unknown_predecessor_and_is_null_for_cycles(
    spark, make_source
):
    edges = (1, 99), (2, 1), (3, 2), (4, 4), (5, 4)
    source = make_source(
        constructors=make_records("constructor_id predecessor_id", *edges),
        results=make_records(
            "constructor_id position_order", (1, "1"), (3, "01"), (3, "2"), (5, "1")
        ),
    )
    expected = [
        (1, 1, 0, 2),
        (2, 1, 1, 2),
        (3, 1, 2, 2),
        *((n, None, None, None) for n in (4, 5)),
    ]
    assert_same_rows(teams.constructor_lineage(spark, source), expected)
