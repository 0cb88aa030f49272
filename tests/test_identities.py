"""Tests for driver identity resolution. All people and misspellings here are fictional."""

import random
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq

from lapledger.plans.quality.identities import driver_identity_resolution
from lapledger.sources.tables import table_path
from tests.support import query_rows, make_records


def get_merged_groups(spark, source: str) -> list[list[int]]:
    rows = driver_identity_resolution(spark, source).orderBy("driver_id").collect()
    groups = defaultdict(list)
    for row in rows:
        groups[row.identity_id].append(row.driver_id)
    assert all(identity == members[0] for identity, members in groups.items())
    assert all(row.n_registrations == len(groups[row.identity_id]) for row in rows)
    return [members for members in groups.values() if len(members) > 1]


def test_applies_match_and_exclusion_rules(spark, make_source):
    drivers = make_records(
        "driver_id forename surname dob nationality",
        # Same person: another script and date format, a typo and wrong century, and no birth date.
        (1, "Anka", "Morelund", "1980-03-05", "Arland"),
        (2, "Анка", "Морелунд", "05/03/1980", None),
        (3, "ANKA", "Mroelund", "2080-03-05", "Arland"),
        (4, "Anka", "Mørelund ", "unknown", "Arland"),
        # Two people with the same name, and an ambiguous record that could match either.
        (10, "Bodo", "Quistel", "1950-01-02", "Arland"),
        (11, "Bodo", "Quistel", "1975-06-07", "Arland"),
        (12, "Bodo", "Quistel", None, "Arland"),
        # Twins who raced each other.
        (20, "Cyra", "Veltin", "1990-09-09", "Borvia"),
        (21, "Lyra", "Veltin", "1990-09-09", "Borvia"),
        # Identical except for nationality.
        (30, "Dag", "Holmar", "1966-02-03", "Arland"),
        (31, "Dag", "Holmar", "1966-02-03", "Borvia"),
        # The driver with no birth date raced before the other was born.
        (40, "Edda", "Pekorin", "1979-02-15", "Arland"),
        (41, "Edda", "Pekorin", "\\N", "Arland"),
        # No usable name to match on.
        (50, None, "?", "1980-03-05", "Arland"),
        (51, None, "?", "1980-03-05", "Arland"),
    )
    races = make_records("race_id year", (1, 2015), (2, 1962))
    results = make_records(
        "result_id race_id driver_id", (1, 1, 20), (2, 1, 21), (3, 2, 41), (4, 1, 4)
    )
    source = make_source(drivers=drivers, races=races, results=results)
    assert get_merged_groups(spark, source) == [[1, 2, 3, 4]]


def test_handles_name_variants_invalid_dates_and_career_gaps(spark, make_source):
    drivers = make_records(
        "driver_id forename surname dob",
        # Typo in the first letter.
        (1, "Katrin", "Morelund", "1980-03-05"),
        (2, "Catrin", "Morelund", None),
        # The year of an invalid date still disambiguates two people with the same name.
        (10, "Edda", "Pekorin", "1979-02-15"),
        (11, "Edda", "Pekorin", "1979-02-30"),
        (12, "Edda", "Pekorin", "1951-08-01"),
        # Birth dates differ only by century and a day/month swap, but debuts are 78 years apart.
        (20, "Jan", "Holm", "1910-03-05"),
        (21, "Ian", "Holt", "2010-05-03"),
        (22, "Ian", "Holt", "2010-05-03"),
        # Two different compound surnames, and one that was registered without its second part.
        (30, "Lio", "Varga-Brandt", "1985-04-04"),
        (31, "Lio", "Varga-Okonkwo", "1985-04-04"),
        (40, "Nia", "Tessel-Roux", "1970-10-11"),
        (41, "Nia", "Tessel", "1970-10-11"),
    )
    races = make_records("race_id year", (1, 1950), (2, 2028), (3, 2029))
    results = make_records(
        "result_id race_id driver_id", (1, 1, 20), (2, 2, 21), (3, 3, 22)
    )
    source = make_source(drivers=drivers, races=races, results=results)
    assert get_merged_groups(spark, source) == [[1, 2], [10, 11], [21, 22], [40, 41]]


def test_matches_injected_duplicates_with_high_recall_and_precision(
    spark, sample_source, make_source
):
    rng = random.Random(3)
    eligible_drivers_sql = """
        SELECT driver_id FROM results JOIN typed_drivers USING (driver_id)
        WHERE born NOT NULL AND len(surname) > 3 AND forename NOT NULL
    """
    eligible_ids = {
        driver_id for (driver_id,) in query_rows(sample_source, eligible_drivers_sql)
    }
    tables = {
        name: pq.read_table(table_path(sample_source, name)).to_pylist()
        for name in ("drivers", "results", "races")
    }
    drivers = [
        driver for driver in tables["drivers"] if driver["driver_id"] in eligible_ids
    ]

    def make_noisy_duplicate(driver: dict) -> dict:
        name = driver["surname"].strip()
        dob = date.fromisoformat(driver["dob"])
        name_variants = [
            name.upper(),
            name[:-1],
            name + name[-1],
            name[:-2] + name[-1] + name[-2],
        ]
        dob_variants = [
            None,
            "0000-00-00",
            f"{dob:%d/%m/%Y}",
            f"{dob.year + 100}-{dob:%m-%d}",
        ]
        changes = {
            "surname": rng.choice(name_variants),
            "dob": rng.choice(dob_variants),
        }
        return {**driver, **changes, "driver_id": driver["driver_id"] + 1_000_000}

    duplicates = [make_noisy_duplicate(driver) for driver in rng.sample(drivers, 100)]
    groups = get_merged_groups(
        spark, make_source(**{**tables, "drivers": drivers + duplicates})
    )
    true_positives = [
        group for group in groups if group == [group[0], group[0] + 1_000_000]
    ]
    assert len(true_positives) >= 0.95 * len(duplicates)
    assert len(true_positives) >= 0.98 * len(groups)
