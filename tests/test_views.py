"""Tests for views on a small synthetic dataset with hand-calculated expected results."""

from datetime import date

import pytest

from lapledger.plans.reports import quirks
from lapledger.plans.views import drivers, results, standings
from tests.support import assert_same_rows, make_records, write_tables

ANA = (1, "Ana", " Arden")
BO = (2, "Bo", None)
CY = (3, None, "Cole")
BIRTH_DATE = date(1982, 3, 5)

# On 1 March 2022 Ana is four days from turning 40, but dividing by 365 already gives 40.
AGE_IN_DAYS = 14_606

EXPECTED = {
    drivers.driver_names: [ANA, BO, CY],
    drivers.parsed_birth_dates: [
        *(
            (1, str(BIRTH_DATE), BIRTH_DATE),
            (2, "1990-02-30", None),
            (3, str(BIRTH_DATE), BIRTH_DATE),
        )
    ],
    drivers.births_after_today: [
        (1, BIRTH_DATE, False),
        (2, None, None),
        (3, BIRTH_DATE, False),
    ],
    drivers.ages_in_days: [(*ANA, AGE_IN_DAYS), (*BO, None), (*CY, AGE_IN_DAYS)],
    drivers.ages_in_whole_years: [(*ANA, 39), (*BO, None), (*CY, 39)],
    drivers.fractional_ages: [
        (2, None, None),
        *((driver_id, AGE_IN_DAYS / 365, AGE_IN_DAYS / 365.25) for driver_id in (1, 3)),
    ],
    drivers.published_driver_ages: [
        (2, *[None] * 4),
        *((driver_id, BIRTH_DATE, AGE_IN_DAYS, 40, 39) for driver_id in (1, 3)),
    ],
    drivers.published_race_age_bounds: [
        (10, AGE_IN_DAYS, AGE_IN_DAYS),
        (11, None, None),
    ],
    drivers.drivers_of_highest_age: [
        (10, AGE_IN_DAYS, *ANA, AGE_IN_DAYS),
        (10, AGE_IN_DAYS, *CY, AGE_IN_DAYS),
    ],
    results.race_entries: [(10, 1), (10, 2), (10, 9), (10, 1), (11, 2)],
    results.plain_durations: [
        (10, 1, "20.5", 20.5),
        (10, 1, "1:02.5", None),
        (10, 2, None, None),
    ],
    results.results_by_position: [
        *((5, 11, 2, None), (1, 10, 1, 1), (3, 10, 9, 1), (4, 10, 1, 2), (2, 10, 2, 10))
    ],
    results.results_in_text_order: [
        *((1, 10, 1, 1, 1), (3, 10, 9, 1, 2), (2, 10, 2, 10, 3), (4, 10, 1, 2, 4)),
        (5, 11, 2, None, 1),
    ],
    results.winning_results: [(1, 10, 1), (3, 10, 9)],
    results.race_winners: [(1, 10, 2020, "Alpha GP", *ANA)],
    results.first_and_last_finisher: [(10, 1, 1, 2, 10), (10, 9, 1, 2, 10)],
    results.mean_position_by_year: [
        *((1, 2020, 1.5), (2, 2020, 10.0), (9, 2020, 1.0), (2, 2021, None))
    ],
    standings.standings_with_names: [
        (1, 10, *ANA, 10),
        (2, 10, *BO, 9),
        (3, 10, *CY, None),
    ],
    standings.standings_numbered: [
        *((1, 10, 1, 10, 2, 2), (2, 10, 2, 9, 1, 3), (3, 10, 3, None, 3, 1))
    ],
    standings.top_standings: [(2, 10, *BO, 9)],
    standings.top_standings_labelled: [(2, 10, *BO, 9)],
    standings.worst_standings: [(3, 10, *CY, None)],
    standings.wins_spread: [(10, 10, 2, 8)],
    quirks.age_range_by_year: [(2020, 1, 39.0, 39.0, 38.0, 38.0)],
    quirks.report_quirk_impact: [
        *(("clock_times_skipped", 2, 1), ("codes_left_missing", 3, 1)),
        ("wins_compared_as_text", 1, 1),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory: pytest.TempPathFactory) -> str:
    driver_rows = (
        (*ANA, str(BIRTH_DATE), "ARD"),
        (2, "Bo", "\\N", "1990-02-30", "BOX"),
        (*CY, str(BIRTH_DATE), ""),
    )
    race_rows = (10, 2020, "Alpha GP", date(2020, 6, 1)), (11, 2021, "", None)
    result_rows = (
        (1, 10, 1, "01"),
        (2, 10, 2, "10"),
        (3, 10, 9, "1"),
        (4, 10, 1, "2"),
        (5, 11, 2, "NC"),
    )
    standing_rows = (1, 10, 1, "10"), (2, 10, 2, "9"), (3, 10, 3, "x"), (4, 10, 9, "2")
    pit_stop_rows = (10, 1, "20.5"), (10, 1, "1:02.5"), (10, 2, "")
    return write_tables(
        tmp_path_factory.mktemp("views"),
        drivers=make_records("driver_id forename surname dob code", *driver_rows),
        races=make_records("race_id year name race_date", *race_rows),
        results=make_records(
            "result_id race_id driver_id position_order", *result_rows
        ),
        driver_standings=make_records(
            "standing_id race_id driver_id wins", *standing_rows
        ),
        pit_stops=make_records("race_id driver_id duration", *pit_stop_rows),
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_view_returns_expected_rows(spark, source, job):
    assert_same_rows(job(spark, source), EXPECTED[job])


def test_ages_accept_as_of_date_and_default_to_today(spark, source):
    bounds_df = drivers.race_age_bounds(spark, source, date(1982, 3, 1))
    assert_same_rows(bounds_df, [(10, -4, -4), (11, None, None)])
    current_age_days = (
        drivers.driver_ages(spark, source).filter("driver_id = 1").first().age_days
    )
    assert abs(current_age_days - (date.today() - BIRTH_DATE).days) <= 1
