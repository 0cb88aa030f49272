"""Test the six reports, their corrected versions and their export on a handwritten dataset.

All drivers and races are fictional. The rows are chosen to exercise each known report quirk.
"""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lapledger.cli import main
from lapledger.functions.dates import today
from lapledger.plans.reports import analyses, corrected, standard
from lapledger.plans.reports.standard import EDITION_DATE
from lapledger.plans.views.results import results_by_position
from lapledger.sources.dataset import (
    load_csv_dataset,
    profile_dataset,
    scan_csv_dataset,
    scan_csv_table,
)
from tests.support import assert_same_rows, collect_rows

DATASET = {
    "drivers": """driverId,code,forename,surname,dob
1,ARN,Ana,Arden,1980-03-05
2,\\N,Bo,Öberg,1995-06-15
3,COL,Cy,Cole,1990-01-01
4,DUN,Di,Dunn,1980-03-05
5,,Ed,de Ruy,2000-02-29
""",
    "races": "name,url,raceId,year\nAlpha GP,-,10,2020\nBeta GP,-,11,2021\nGamma GP,-,12,2021\n",
    "results": "raceId,driverId,positionOrder\n10,1,1\n10,2,2\n10,3,10\n11,2,1\n11,3,2\n11,5,3\n",
    "pit_stops": """raceId,driverId,duration
10,1,20.000
10,1,22.000
10,2,25.500
10,2,1:02.500
10,3,16:44.718
11,2,21.000
11,3,23.000
""",
    "driver_standings": "raceId,driverId,wins\n10,1,10\n10,2,9\n10,3,0\n11,2,1\n11,3,0\n11,5,0\n",
}
ANA = (1, "Ana", "Arden")
BO = (2, "Bo", "Öberg")
CY = (3, "Cy", "Cole")
DI, ED = (4, "Di", "Dunn"), (5, "Ed", "de Ruy")
EXPECTED_MEANS = [
    (1, 10, 21.0),
    (2, 10, 25.5),
    (2, 11, 21.0),
    (3, 10, None),
    (3, 11, 23.0),
]
EXPECTED_PAIRS = [
    (driver, position, race, mean)
    for driver, race, mean in EXPECTED_MEANS
    for position in {1: [1], 2: [1, 2], 3: [2, 10]}[driver]
]
EXPECTED_REPORTS = [
    EXPECTED_MEANS,
    EXPECTED_PAIRS,
    [
        (driver, {1: "ARN", 3: "COL"}.get(driver), *rest)
        for driver, *rest in EXPECTED_PAIRS
    ],
    [(10, 42, *ANA, 26, *BO), (10, 42, *DI, 26, *BO), (11, 32, *CY, 22, *ED)],
    [(10, *BO, 9, *CY, 0), (11, *BO, 1, *CY, 0)],
    [(10, 2020, "Alpha GP", 41, 26, 15), (11, 2021, "Beta GP", 32, 26, 6)],
]
EXPECTED_CORRECTED_REPORTS = {
    corrected.avg_pit_stop_clock: [
        *((1, 10, 21.0), (2, 10, 44.0), (2, 11, 21.0), (3, 10, 1004.718), (3, 11, 23.0))
    ],
    corrected.pit_stops_same_race: [
        *((1, 1, 10, 21.0), (2, 2, 10, 44.0), (3, 10, 10, 1004.718)),
        *((2, 1, 11, 21.0), (3, 2, 11, 23.0)),
    ],
    corrected.fill_driver_codes: [
        (1, "ARN"),
        (2, "ÖBE"),
        (3, "COL"),
        (4, "DUN"),
        (5, "DER"),
    ],
    corrected.age_extremes_entrants: [(10, 40, *ANA, 25, *BO), (11, 31, *CY, 21, *ED)],
    corrected.wins_extremes_numeric: [(10, *ANA, 10, *CY, 0), (11, *BO, 1, *CY, 0)],
    corrected.mean_age_by_year: [
        (2020, 3, 31.95528177047684),
        (2021, 3, 26.292493725758614),
    ],
}


@pytest.fixture
def csv_root(tmp_path: Path) -> str:
    (tmp_path / "in put").mkdir()
    for name, text in DATASET.items():
        (tmp_path / "in put" / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(tmp_path / "in put")


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


def list_part_files(folder: str) -> list[Path]:
    return sorted(Path(folder).glob("part-*"))


def test_quoted_newline_is_logged_unless_multiline_is_enabled(spark, csv_root, caplog):
    Path(csv_root, "races.csv").write_text('raceId,year,name\n10,2020,"Alpha\nGP"\n')
    assert scan_csv_table(spark, csv_root, "races", multiline=True).count() == 1
    assert "open quote" not in caplog.text
    scan_csv_table(spark, csv_root, "races")
    assert "dataset races: 2 lines have an open quote" in caplog.text


def test_header_only_file_loads_as_an_empty_typed_table(spark, csv_root):
    Path(csv_root, "drivers.csv").write_text("driverId,code,forename,surname,dob\n")
    drivers = load_csv_dataset(spark, csv_root)["drivers"]
    assert [dtype for _, dtype in drivers.dtypes] == [
        "bigint",
        "string",
        "string",
        "string",
        "date",
    ]
    assert drivers.isEmpty()


def test_profile_distinguishes_missing_from_malformed_values(spark, csv_root):
    lines = [
        "raceId,driverId,positionOrder",
        "1,1,7",
        "1,2,07",
        "1,3,NC",
        "1,4,\\N",
        "1,x,",
        "1",
    ]
    Path(csv_root, "results.csv").write_text("\n".join(lines))
    profile = profile_dataset(scan_csv_dataset(spark, csv_root))
    assert profile.count() == 17
    assert_same_rows(
        profile.filter(F.col("dataset") == "results").drop("dataset"),
        [
            ("race_id", 6, 0, 0, 1),
            ("driver_id", 6, 1, 1, 4),
            ("position_order", 6, 3, 1, 1),
        ],
    )


@pytest.mark.parametrize(
    "job", EXPECTED_CORRECTED_REPORTS, ids=lambda job: job.__name__
)
def test_corrected_reports(spark, csv_root, job):
    assert_same_rows(
        job(spark, load_csv_dataset(spark, csv_root)), EXPECTED_CORRECTED_REPORTS[job]
    )


def test_age_reference_date_defaults_to_today(spark, csv_root):
    tables = load_csv_dataset(spark, csv_root)
    actual = analyses.find_oldest_and_youngest(tables["drivers"], tables["results"])
    expected = analyses.find_oldest_and_youngest(
        tables["drivers"], tables["results"], today(spark)
    )
    assert_same_rows(actual, collect_rows(expected))


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize(
    "job, key",
    [
        (standard.pit_stops_by_position, lambda row: [row[1] and str(row[1])]),
        (corrected.pit_stops_same_race, lambda row: [row[2], row[1], row[0]]),
        (results_by_position, lambda row: [row[3], row[1], row[2]]),
    ],
)
def test_results_are_returned_in_sort_order(spark, sample_source, job, key):
    rows = collect_rows(job(spark, sample_source))
    nulls_first_keys = [
        [(value is not None, value) for value in key(row)] for row in rows
    ]
    assert nulls_first_keys == sorted(nulls_first_keys)


def test_cli_runs_single_report_from_csv_with_as_of_date(spark, csv_root, output):
    options = ["--csv", "--as-of", "2030-07-01", "--save", output]
    assert main(["run", "age_range", csv_root, *options]) == 0
    expected = [(10, 2020, "Alpha GP", 50, 35, 15), (11, 2021, "Beta GP", 40, 35, 5)]
    assert_same_rows(spark.read.parquet(output), expected)


def test_cli_reports_table_missing_from_csv_datasets(spark, csv_root, capsys):
    assert main(["run", "gap_to_leader", csv_root, "--csv"]) == 1
    assert "lap_times is not among the CSV datasets" in capsys.readouterr().err
