"""Small random tables with ties, duplicates, nulls, extreme values and malformed text.

All names and corrupted values are synthetic. The tables satisfy only the constraints that the
library relies on: unique IDs and non-null load timestamps.
"""

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

INT_MAX = 2**31 - 1
RACE_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 0, -7, 5_000_000_001, 2**63 - 1]
DRIVER_IDS = [1, 1, 1, 2, 2, *range(3, 20), 0, -3, 5_000_000_002, -(2**63)]
UNKNOWN_ID = 404

NAMES = [
    *("Ana", "ana", "Anna", " Ana ", "Åna", "A\N{COMBINING RING ABOVE}na"),
    *("Жанна", "ßa", "de Ruy"),
    *(
        "",
        " ",
        "\\N",
        " \\N",
        "?",
        'Al "Ace"',
        '"',
        "Lee, Jr.",
        "back\\",
        "#1",
        "NULL",
        "𝔄na",
    ),
    *(
        "two\nlines",
        "cr\rlf\r\n",
        "\N{BYTE ORDER MARK}Bo",
        "tab\t",
        "nul\0",
        '\\"',
        '""',
    ),
]
BIRTH_DATES = [
    *(
        "1980-03-05",
        "1980-03-05",
        "1980-03-05",
        "1990-01-01",
        "1990-01-01",
        "2000-02-29",
    ),
    *(
        "2022-06-01",
        "2080-03-05",
        "1500-01-01",
        "2020-07-01",
        "1981-02-29",
        "0000-01-01",
    ),
    *(
        "1990",
        "1990-1-1",
        "05/03/1980",
        " 1980-03-05",
        "1980-03-05\n",
        "1980-03-05T00",
        "\\N",
        "",
    ),
]
WHOLE_NUMBERS = [
    *(
        "1",
        "1",
        "1",
        "01",
        "2",
        "2",
        "3",
        "3",
        "4",
        "5",
        "9",
        "10",
        "11",
        "0",
        "999999999",
    ),
    *("1234567890", "NC", "", "\\N", " 1", "1\n", "-1", "1.0", "٣"),
]
DURATIONS = [
    *(
        "21",
        "21.000",
        "21.5",
        "22.25",
        " 22.250 ",
        "23.001",
        "24.1",
        "0.1",
        "0",
        "59.999",
        "60",
    ),
    *(
        "1:00",
        "1:02.500",
        "0:21",
        "16:44.718",
        "999:9999.999",
        "+21.5",
        "-3.25",
        "21.00049",
    ),
    *(
        "12345",
        "21,5",
        "2e1",
        "NaN",
        "21.",
        ".5",
        "21\n",
        "\t21",
        "1:2:3",
        "n/a",
        "",
        "\\N",
    ),
]
LAP_TIMES = [
    *["1:30", "90.5", "1:31.000", "92", "1:39"] * 6,
    "1:48",
    "99.001",
    "2:30",
    "x",
    "0",
]
RACE_DATES = [*(date(2020, 6, day) for day in (1, 2, 2, 3)), date(1970, 1, 1)]
AMENDMENT_KINDS = ["upsert", "upsert", "UPSERT", "delete", "Delete", "note", " upsert"]
POINTS = [0.0, -0.0, 0.1, 0.2, 0.3, 0.5, 10.0, 25.0, -2.0, float("nan"), float("inf")]
HEADERS = [
    *("raceId,driverId,duration", 'duration,"driverId",x,raceId'),
    "raceId,raceId,driverId,duration",
    *("raceid,driverId,duration", 'raceId,"driverId,duration', "", "raceId,year,name"),
    *(
        "driverId,code,forename,surname,dob",
        "dob,surname,driverId,surname",
        "raceId,driverId,wins",
    ),
]
CSV_FIELDS = [
    *(
        "1",
        "2",
        "007",
        '"3"',
        "4",
        "5",
        "6",
        "1234567890123456789",
        "1x",
        " 1",
        "21.5",
        '"1,5"',
    ),
    *(
        "",
        '""',
        "\\N",
        '"\\N"',
        '"a ""b"""',
        '"open',
        'in"side',
        '"a"b',
        "Öz",
        "lone\rcr",
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def sample(values: Sequence, null_rate: float = 0.05):
        return None if rng.random() < null_rate else rng.choice(values)

    def make_entry_key() -> dict:
        return {
            "race_id": sample([*RACE_IDS, UNKNOWN_ID]),
            "driver_id": sample([*DRIVER_IDS, UNKNOWN_ID]),
        }

    def sample_timestamp() -> datetime:
        day = rng.choice(
            [(1969, 12, 31), (2010, 1, 1), (2020, 6, 2), (2021, 11, 20), (2022, 1, 1)]
        )
        seconds = rng.choice(
            [0, 0, -1e-6, 21, 21.5, 60, 120, 180.000001, 299, 300, -30, 900]
        )
        return datetime(*day, tzinfo=UTC) + timedelta(seconds=seconds)

    def make_pit_stop() -> dict:
        stopped_at = sample_timestamp()
        delay_hours = rng.choice(
            [0, 0, 0, 0.01, 1, 2, 2.0001, 72, 168, 168.0001, -72, -500]
        )
        return {
            **make_entry_key(),
            "stop_no": sample([1, 1, 2, 3]),
            "lap": sample([*range(-1, 17), INT_MAX]),
            "stopped_at": sample([stopped_at]),
            "duration": sample(DURATIONS[:7] if rng.random() < 0.5 else DURATIONS),
            "loaded_at": stopped_at + timedelta(hours=delay_hours),
        }

    def make_csv_body() -> str:
        header = rng.choice(HEADERS)
        field_counts = [header.count(",") + 1] * 5 + [0, 1, 7]
        lines = [
            ",".join(rng.choices(CSV_FIELDS, k=rng.choice(field_counts)))
            for _ in range(12)
        ]
        text = rng.choice(["\n", "\r\n"]).join(
            [header, *lines, header][: rng.choice([1, 14, 14])]
        )
        return (
            rng.choice(["", "\N{BYTE ORDER MARK}"])
            + text
            + rng.choice(["", "\n", "\r\n"])
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    return {
        "drivers": [
            {
                "driver_id": driver_id,
                "code": sample(
                    ["ANA", "ana", " ANA ", "ÖZ", "öz", "", " ", "\\N", " \\N "], 0.2
                ),
                "forename": sample(NAMES[:6] if rng.random() < 0.6 else NAMES),
                "surname": sample(NAMES[:6] if rng.random() < 0.4 else NAMES),
                "dob": sample(BIRTH_DATES[:10] if rng.random() < 0.6 else BIRTH_DATES),
                "nationality": sample(["Arland", "arland", "Borvia", ""], 0.2),
                "notes": sample(
                    ["".join(rng.choices(NAMES, k=rng.choice([1, 1, 3, 900])))]
                ),
            }
            for driver_id in sorted({*DRIVER_IDS, *range(20, 70)})
        ],
        "races": [
            {
                "race_id": race_id,
                "series_id": sample([1, 1, 1, 2]),
                "year": sample(
                    [2021, 2021, 2021, 2021, 2020, 2020, 2009, 1985, 0, -5, 10_000]
                ),
                "round_no": sample([1, 2, 2, 3, 10]),
                "circuit_id": sample([1, 1, 2, 2, 3, 4, 5, UNKNOWN_ID]),
                "name": sample(NAMES),
                "race_date": sample(RACE_DATES),
            }
            for race_id in sorted({*RACE_IDS, *range(12, 18)})
        ],
        "results": [
            {
                "result_id": result_id,
                **make_entry_key(),
                "constructor_id": sample(range(1, 14)),
                "grid": sample([0, 1, 2, 3, 20, -1]),
                "position_order": sample(WHOLE_NUMBERS),
                "points": sample(POINTS),
                "laps": sample([-1, 0, 1, 5, 12, 16, INT_MAX]),
                "status_id": sample([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, UNKNOWN_ID]),
                "loaded_at": sample_timestamp()
                + timedelta(hours=rng.choice([0, 0, 2, 72])),
            }
            for result_id in range(-2, 260)
        ],
        "driver_standings": [
            {
                "standing_id": standing_id,
                **make_entry_key(),
                "points": sample(POINTS),
                "wins": sample(
                    WHOLE_NUMBERS[:15] if rng.random() < 0.8 else WHOLE_NUMBERS
                ),
                "loaded_at": sample_timestamp(),
            }
            for standing_id in range(250)
        ],
        "pit_stops": with_duplicates([make_pit_stop() for _ in range(1100)]),
        "lap_times": with_duplicates(
            [
                {
                    **entry_key,
                    "lap": sample([lap], 0.02),
                    "track_position": sample([0, 1, 1, 1, 1, 2, 2, 3, 4]),
                    "lap_time": sample(
                        ["1:49.2", "1:51"] if lap in (13, 14) else LAP_TIMES, 0.02
                    ),
                }
                for entry_key in (make_entry_key() for _ in range(110))
                for lap in (*range(18), INT_MAX)
            ]
        ),
        "qualifying": [
            {
                "qualify_id": qualify_id,
                **make_entry_key(),
                **{q: sample(DURATIONS) for q in ("q1", "q2", "q3")},
            }
            for qualify_id in range(200)
        ],
        "constructors": [
            {
                "constructor_id": team_id,
                "predecessor_id": sample([team_id - 1] * 2 + [rng.randint(1, 30)]),
            }
            for team_id in range(1, 28)
        ],
        "result_amendments": with_duplicates(
            [
                {
                    "amendment_id": amendment_id,
                    "result_id": rng.choice([1, 1, 1, 1, 1, *range(2, 14), 900, 901]),
                    "kind": sample(AMENDMENT_KINDS),
                    **make_entry_key(),
                    "position_order": sample(WHOLE_NUMBERS),
                    "points": sample(POINTS),
                    "reason": sample(NAMES),
                    "issued_at": sample_timestamp(),
                    "loaded_at": sample_timestamp(),
                }
                for amendment_id in range(-5, 90)
            ]
        ),
        "csv_files": [
            {
                "file_id": file_id,
                "dataset": rng.choice(
                    [*["pit_stops", "drivers"] * 3, "races", "results", "tyres"]
                ),
                "delivered_at": sample_timestamp(),
                "body": sample([make_csv_body()]),
            }
            for file_id in range(150)
        ],
        "circuits": [
            {"circuit_id": circuit_id, "lat": lat, "lng": lng}
            for circuit_id, (lat, lng) in enumerate(
                [
                    (45.6, 9.3),
                    (-37.8, 144.9),
                    (None, 3.0),
                    (float("nan"), 1.0),
                    (90.0, -180.0),
                ],
                1,
            )
        ],
        "finish_statuses": [
            {"status_id": status_id, "category": category}
            for status_id, category in enumerate(
                [
                    "finished",
                    "mechanical",
                    "accident",
                    "excluded",
                    "withdrawn",
                    "Finished",
                    None,
                ],
                1,
            )
        ],
    }
