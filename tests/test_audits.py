"""Tests for audit and history jobs, using deliberately invalid rows and hand-computed results."""

from lapledger.plans.quality import audits, deliveries
from lapledger.plans.quality.identities import duplicate_driver_records
from lapledger.plans.stores.amendments import result_version_history
from tests.support import assert_same_rows, make_timestamp, make_records

ENTRY_COLUMNS = "race_id driver_id"


def test_null_keys_are_counted_separately_from_orphan_keys(spark, make_source):
    source = make_source(
        races=make_records("race_id", (1,)),
        drivers=make_records("driver_id", (5,)),
        results=make_records(ENTRY_COLUMNS, (1, 5), (2, None), (2, 1), (3, 5)),
    )
    empty_table_rows = [
        (t, c, 0, 0, 0, 0)
        for t in ("pit_stops", "driver_standings")
        for c in ENTRY_COLUMNS.split()
    ]
    expected = [
        ("results", "race_id", 4, 0, 3, 2),
        ("results", "driver_id", 4, 1, 1, 1),
        *empty_table_rows,
    ]
    assert_same_rows(audits.orphan_key_audit(spark, source), expected)


def test_repeated_key_audit_compares_strings_and_counts_null_as_a_value(
    spark, make_source
):
    source = make_source(
        results=make_records(
            f"{ENTRY_COLUMNS} position_order", (1, 1, "1"), (1, 1, "01"), (1, 1, None)
        ),
        pit_stops=make_records(
            f"{ENTRY_COLUMNS} stop_no", (1, 1, 1), (1, 1, 1), (1, 1, 2)
        ),
        driver_standings=make_records(ENTRY_COLUMNS, (1, None), (1, None)),
    )
    expected = [("results", 1, 1, None, 3, 3), ("pit_stops", 1, 1, 1, 2, 1)]
    assert_same_rows(audits.repeated_key_audit(spark, source), expected)


def test_driver_code_clashes_are_case_insensitive_and_ignore_missing_codes(
    spark, make_source
):
    codes = (1, "ard"), (2, " ARD"), (3, "\\N"), (4, "\\N "), (5, "ARD")
    source = make_source(
        drivers=make_records("driver_id code", *codes),
        results=make_records(
            ENTRY_COLUMNS, (1, 1), (1, 2), (1, 3), (1, 4), (2, 5), (2, 5)
        ),
    )
    assert_same_rows(audits.driver_code_clashes(spark, source), [(1, "ARD", 2, 1, 2)])


def test_wins_are_counted_once_per_race_through_current_round(spark, make_source):
    rounds = (1, 5, 2020, 1), (2, 5, 2020, 2), (3, 5, 2020, 2), (4, 6, 2020, 1)
    standings = (
        (1, 1, 1, "1"),
        (2, 2, 1, "1"),
        (3, 2, 1, "02"),
        (4, 2, 2, "x"),
        (5, 4, 1, "0"),
    )
    source = make_source(
        races=make_records("race_id series_id year round_no", *rounds),
        results=make_records(
            f"{ENTRY_COLUMNS} position_order", (1, 1, "1"), (1, 1, "1"), (3, 1, "1")
        ),
        driver_standings=make_records(f"standing_id {ENTRY_COLUMNS} wins", *standings),
    )
    expected = [(2, 2, 1, 1, 2), (4, 2, 2, None, 0)]
    assert_same_rows(audits.standings_wins_audit(spark, source), expected)


def test_duplicate_drivers_match_up_to_edit_distance_two(spark, make_source):
    drivers = make_records(
        "driver_id forename surname dob",
        (1, "Ana", "Morel", "1980-03-05"),
        (2, " ANA", "morel ", "1980-03-05"),
        (3, "Ina", "Morell", "1980-03-05"),
        (4, "Ina", "Borell", "1980-03-05"),
        (5, "Ana", "Morel", "1980-03-06"),
    )
    pairs = duplicate_driver_records(spark, make_source(drivers=drivers))
    assert_same_rows(pairs, [(1, 2, 0), (1, 3, 2), (2, 3, 2), (3, 4, 1)])


def test_csv_files_are_validated_and_parsed_using_their_own_headers(spark, make_source):
    body = '\N{BYTE ORDER MARK}"dob",driverId,code\r\n\\N,07,"A,""B"""\r\n\r\n"open,8\r\n""\r\n'
    files = (1, "drivers", body), (2, "races", "name,x,year,raceId"), (3, "races", "")
    source = make_source(
        csv_files=make_records("file_id dataset body", *files, (4, "x", "a\nb"))
    )
    expected_checks = [
        (1, "drivers", "missing_columns", "forename,surname", 3),
        (2, "races", "ok", None, 0),
        (3, "races", "empty", None, 0),
        (4, "x", "unknown_dataset", None, 1),
    ]
    assert_same_rows(deliveries.csv_header_check(spark, source), expected_checks)
    expected_drivers = [
        (1, "07", 'A,"B"', None, None, "\\N"),
        (1, None, None, None, None, None),
    ]
    assert_same_rows(deliveries.csv_scan_drivers(spark, source), expected_drivers)


def test_delete_closes_current_version_without_opening_a_new_one(spark, make_source):
    amendments = make_records(
        "amendment_id result_id kind position_order issued_at",
        *(
            (4, 1, "upsert", "4", make_timestamp(30)),
            (3, 1, "Delete", None, make_timestamp(20)),
        ),
        *(
            (2, 1, "upsert", "3", make_timestamp(10)),
            *[(1, 1, "upsert", "2", make_timestamp(10))] * 2,
        ),
        *(
            (5, 1, "note", "9", make_timestamp(40)),
            (6, 2, "upsert", None, make_timestamp(50)),
        ),
    )
    source = make_source(
        results=make_records("result_id position_order", (1, "1")),
        result_amendments=amendments,
    )
    expected = [
        (1, 1, "1", None, make_timestamp(10)),
        (1, 2, "2", make_timestamp(10), make_timestamp(10)),
        (1, 3, "3", make_timestamp(10), make_timestamp(20)),
        (1, 4, "4", make_timestamp(30), None),
        (2, 1, None, make_timestamp(50), None),
    ]
    assert_same_rows(result_version_history(spark, source).drop("points"), expected)
