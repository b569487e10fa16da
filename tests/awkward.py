"""Small edge-case input tables with nulls, duplicates, ties, boundary values and one hot key each.

All data is synthetic, including the deliberately malformed CSV and JSON text.
"""

import json
import random
from datetime import date, datetime, timedelta

from tachbook.functions.objects import FINALIZED

NAN, INF = float("nan"), float("inf")
DELETED, ARCHIVED, UPDATED = (
    FINALIZED.replace("finalized", action)
    for action in ("deleted", "archived", "metadataUpdated")
)
FLIGHT_HEADER = "flight_id,aircraft_id,flight_date,flight_duration_hours"
AIRCRAFT_HEADER = "aircraft_id,model,initial_total_flight_hours"

# Daylight saving time starts in New York on this date, which must not affect UTC timestamps.
START = datetime(2024, 3, 10)

AIRCRAFT = [
    ("POOL", "Wide", 990.0),
    ("AB-1", "Wide", 999.5),
    ("AB-1", "Wide", 999.5),
    ("AB-1", "Narrow", NAN),
    ("ab-1", "Étoile", 1000.0),
    ("AB1 ", None, -2500.0),
    ("AB-2", "Narrow", None),
    ("AB-12", None, 10.0),
    ("AAB-3", "Unplanned", INF),
    ("IDLE", "Narrow", 0.0),
    ("IDLE", "Narrow", -0.0),
    ("Z", "\U0001f6e9", 5.0),
    ("Z", "Ａ", 5.0005),
    ("", "", 1.0),
    ("--", "Wide", 2.0),
    (None, "Wide", 3.0),
    (None, None, None),
    *((f"TIE-{i:02d}", "Narrow", 77.0) for i in range(12)),
]
CHECK_INTERVALS = [
    ("Wide", "line", 24.0),
    ("Wide", "major", 150.0),
    ("Narrow", "line", 0.3),
]

_LOGGED_IDS = (
    ["POOL"] * 9
    + ["AB-1"] * 3
    + ["ab-1", "AB1 ", "AB-2", "AB-12", "AAB-3", "Z", "", None]
)
_MISTYPED_IDS = [
    " AB-1",
    "AB-3",
    "A-1",
    "AB-123",
    "BA-1",
    "AB‑2",
    "Y",
    "é",
    "aaab3",
    "Q" * 300,
]
_EDGE_CASE_DATES = [
    None,
    "",
    "  ",
    "tbd",
    "2024-02-30",
    "2023-02-29",
    "0000-01-01",
    "2024-3-05",
    "2024-03-05\n",
    " 2024-03-05 ",
    "\t2024-03-05",
    "2024-03-05 10:15:00",
    "2024-03-05 24:00:00",
    "2024-03-05T10:15:00",
    "05/03/2024",
    "31/04/2024",
    "5/3/2024",
    "05-MAR-24",
    "29-feb-99",
    "01-dEc-75",
    "05-ANF-24",
    "２０２４-03-05",
    "1500-01-01",
    "1970-01-01",
    "2099-12-31",
    "9999-12-31",
    "2023-06-30",
    "2023-07-01",
    "2024-06-30",
    "2024-07-01",
]
_DURATIONS = [0.1, 0.2, 0.5, 2.0, 2.0, 2.0, 2.0001, 8.0, 12.0, 24.0]
_EDGE_CASE_DURATIONS = [None, 0.0, -0.0, -3.0, 24.01, 120.0]
_NUMERIC_STRINGS = [
    "1.5",
    "1.50",
    "2",
    "  3.25 ",
    "1.5E+00",
    ".5",
    "4.",
    "-0.0",
    "0",
    "+7",
    "",
    '""',
    '"2.5"',
    '"1,5"',
    "2d",
    "infinity",
    "0x10",
    "2.5 h",
    "   ",
    "1,5",
    "1.5,",
    "1.5,a remark",
]
_OBJECT_NAME_TEMPLATES = [
    "raw_data/{}/a.csv",
    "raw_data/{}/",
    "raw_data/{}",
    "raw_data//a.csv",
    "staging/{}/run-1/part-0",
    "staging/{}/run-1/part-1",
    "staging/{}/run-2/",
    "staging/{}/loose",
    "processed/{}/_SUCCESS\n",
    "processed/{}/_SUCCESS\n\n",
    "processed/{}/_SUCCESS\r",
    "processed/{}/_SUCCESS\r\n",
    "processed/{}/_SUCCESS ",
    "processed/{}/_SUCCESS.tmp",
    "processed/{}/_SUCCESS/_SUCCESS",
    "processed/{}/_success",
    "Processed/{}/_SUCCESS\n",
    "processed/{}/_ſUCCESS",
    "processed/{}/day=1/_SUCCESS",
    "processed//_SUCCESS",
    "/processed/{}/_SUCCESS",
    "",
    None,
]


def _generate_flights(rng: random.Random) -> list[tuple]:
    def generate_flight() -> tuple:
        flight_date = date(2023, 7, 1) + timedelta(
            days=rng.choice([0, 13, 14, 15, 27, 28]) + 56 * rng.randrange(7)
        )
        return (
            rng.choice([f"F{rng.randrange(400)}"] * 5 + ["SAME", "SAME", None]),
            rng.choice(_MISTYPED_IDS if rng.random() < 0.1 else _LOGGED_IDS),
            (
                rng.choice(_EDGE_CASE_DATES)
                if rng.random() < 0.2
                else flight_date.isoformat()
            ),
            rng.choice(_EDGE_CASE_DURATIONS if rng.random() < 0.15 else _DURATIONS),
        )

    rows = [generate_flight() for _ in range(900)]
    rows += [
        (f"D{i}", "AB-12", date_str, 1.0) for i, date_str in enumerate(_EDGE_CASE_DATES)
    ]
    rows += [("N", "ab-1", "2024-01-01", NAN)] * 2 + [("F1", "AB1 ", None, INF)]
    rows += [
        ("I", "Z", "2024-01-01", INF),
        ("I", "Z", "2024-01-01", -INF),
        ("V", "TIE-00", None, None),
    ]
    return rows + rng.sample(rows, 60)


def _generate_flight_files(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        keys = [
            rng.choice([f"F{rng.randrange(300, 520)}"] * 9 + [""]),
            rng.choice([*_LOGGED_IDS, "NEW"]) or "",
            rng.choice(
                [
                    "2024-03-02",
                    "2024-03-03",
                    "2024-03-12",
                    "2023-12-01",
                    "",
                    "2024-02-30",
                    " x ",
                ]
            ),
        ]
        fields = [f'"{key}"' for key in keys] if rng.random() < 0.2 else keys
        malformed = [
            "",
            "  ",
            "\t",
            ",".join(fields),
            ";".join(keys),
            FLIGHT_HEADER,
            "# 3 rows",
            "a\\,b,c,1",
        ]
        return (
            rng.choice(malformed)
            if rng.random() < 0.15
            else ",".join([*fields, rng.choice(_NUMERIC_STRINGS)])
        )

    quoted_header = '"' + FLIGHT_HEADER.replace(",", '","') + '"'
    headers = [
        FLIGHT_HEADER,
        FLIGHT_HEADER.upper(),
        "﻿" + quoted_header,
        FLIGHT_HEADER + " ",
        generate_line(),
    ]
    contents = [
        rng.choice(["\n", "\r\n"]).join(
            [rng.choice(headers), *(generate_line() for _ in range(rng.randrange(40)))]
        )
        for _ in range(14)
    ]
    contents += [contents[0]] * 3 + ["", FLIGHT_HEADER, FLIGHT_HEADER + "\r\n"]
    contents += [f"h\nC{i},Z,,1\nC{i + 1},Z,,1\n" for i in rng.sample(range(20), 20)]
    contents += [
        "h\nC3,Z,,1",
        "h\nSAME,AB-2,,1\nSAME,AB-12,,2",
        "h\nX,ab-1,,NaN\nX,ab-1,,NaN\nY,AB1 ,,-Inf",
    ]
    prefixes = [
        "raw_data/big/",
        "raw_data/big/",
        "raw_data/é/",
        "raw_data//",
        "no_folder_",
    ]
    return [
        (
            f"{rng.choice(prefixes)}{i}.csv",
            START + timedelta(hours=rng.choice([0, 2.5, 24, 48])),
            content,
        )
        for i, content in enumerate(contents)
    ]


def _generate_aircraft_files() -> list[tuple]:
    contents = [
        f'{AIRCRAFT_HEADER}\nPOOL,Wide,990.0009\nAB-1,Narrow,999.502\n\n  \n"ab-1","Étoile, cargo",1e3\n',
        f"﻿{AIRCRAFT_HEADER}\r\nAB-2,Narrow,?\r\nAB-12,Wide\r\nNEW,,NaN\r\nNEW,,4,extra\r\nZ,,5",
        f"IDLE,Narrow,0\n{AIRCRAFT_HEADER}\n2 rows exported\n",
        "",
    ]
    return [
        (f"raw_data/feed{i}/register.csv", START, content)
        for i, content in enumerate(contents)
    ]


def _generate_object_name(rng: random.Random) -> str | None:
    template = rng.choice(
        [
            rng.choice(_OBJECT_NAME_TEMPLATES),
            "raw_data/{}/b.csv",
            "processed/{}/_SUCCESS",
        ]
    )
    return template and template.format(
        rng.choice(["pool"] * 4 + ["l'été 100%s $1 {table}", "a\nb", "rare"])
    )


def _generate_object_events(rng: random.Random) -> list[tuple]:
    def generate_event(index: int) -> tuple:
        event_time = START + timedelta(
            days=rng.choice([0, 0, 1, 9]),
            minutes=30 * rng.randrange(48),
            microseconds=rng.choice([0, 0, 1]),
        )
        data = {
            "bucket": rng.choice(["fleet"] * 8 + ["other", None]),
            "name": _generate_object_name(rng),
            "generation": rng.choice([*range(12), None]),
            "size": rng.choice([0, 5, 70, None]),
        }
        event_type = rng.choice(
            [FINALIZED] * 8 + [DELETED, ARCHIVED, UPDATED, "deleted"]
        )
        has_time = rng.random() < 0.95
        has_data = rng.random() < 0.97
        return (
            f"e{index}",
            event_type,
            event_time if has_time else None,
            data if has_data else None,
        )

    def make_finalized_event(name: str, event_time: datetime) -> tuple:
        data = {"bucket": "fleet", "name": name, "generation": 1, "size": 0}
        return f"{name}@{event_time}", FINALIZED, event_time, data

    rows = [generate_event(i) for i in range(700)]
    rows += [
        make_finalized_event("raw_data/just_in_time/a", START),
        make_finalized_event(
            "processed/just_in_time/_SUCCESS", START + timedelta(hours=6)
        ),
        make_finalized_event("raw_data/just_late/a", START),
        make_finalized_event(
            "processed/just_late/_SUCCESS", START + timedelta(hours=6, microseconds=1)
        ),
        make_finalized_event(
            "raw_data/ancient/a", datetime(1969, 12, 31, 23, 59, 59, 500000)
        ),
        make_finalized_event(
            "processed/ancient/_SUCCESS", datetime(1970, 1, 1, 0, 29, 59, 600000)
        ),
    ]
    return rows + rng.sample(rows, 80) + [rows[-3]] * 30


def _generate_event_deliveries(rng: random.Random) -> list[tuple]:
    timestamps = [
        "2024-03-10T02:30:00Z",
        "2024-03-09T23:50:00Z",
        "2024-03-09T23:49:59.999999Z",
        "2024-03-10T04:30:00.125+02:00",
        "2024-03-09T18:00:00-05:30",
        "2024-03-10T00:10:00-00:30",
        "2024-03-10t00:00:00z",
        "2024-03-10T00:00:00",
        "2024-03-10",
        "2024-03-32T10:00:00Z",
        "2024-03-10T24:00:00Z",
        "soon",
        "",
        None,
    ]

    def generate_body() -> str | None:
        data = {
            "metadata": {"name": "processed/nested/_SUCCESS"},
            "bucket": rng.choice(["fleet"] * 8 + ["other", "", None]),
            "name": _generate_object_name(rng),
            "generation": rng.choice(["17", "007", "-1", " 1", "9" * 30, None]),
            "size": rng.choice(["0", "12", "1.5", ""]),
        }
        fields = [
            (
                "id",
                rng.choice([f"e{rng.randrange(150)}"] * 4 + ["hot", "hot", "", None]),
            ),
            ("type", rng.choice([FINALIZED] * 9 + [DELETED, "", None])),
            ("time", rng.choice(timestamps)),
            (
                "data",
                rng.choice(
                    [data] * 25 + [json.dumps(data), "", {}, [], [data], 7, None]
                ),
            ),
            ("Type", FINALIZED),
        ]
        rng.shuffle(fields)
        text = json.dumps(
            dict(fields[rng.random() < 0.1 :]), ensure_ascii=rng.random() < 0.5
        )
        equivalent_bodies = [
            text.replace("/", "\\/"),
            text.replace("_SUCCESS", "_\\u0053UCCESS"),
            f" {text} ",
        ]
        malformed_bodies = [
            None,
            "",
            " ",
            "ping",
            "17",
            "null",
            '"text"',
            "[]",
            f"[{text}]",
            text[:-1],
            text[:40],
            text + "x",
            text + text,
            f"{text},{text}",
            text + "]",
            text + "}",
            text.replace('"', "'"),
        ]
        return rng.choice(
            rng.choice([[text]] * 4 + [equivalent_bodies, malformed_bodies])
        )

    return [
        (
            delivery_id,
            START + timedelta(hours=rng.choice([0, 0, 2.75, 24, 72])),
            generate_body(),
        )
        for delivery_id in rng.sample(range(900), 900)
    ]


def _generate_maintenance_checks(rng: random.Random) -> list[tuple]:
    dates = [date(2023, 7, 1) + timedelta(days=14 * i) for i in range(29)] + [
        date(2024, 6, 30),
        None,
    ]
    return [
        (
            check_id,
            rng.choice([*_LOGGED_IDS, "IDLE"]),
            rng.choice(["line", "line", "major", "Line", None]),
            check_date,
        )
        for check_id, check_date in enumerate(rng.choices(dates, k=160))
    ]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "aircraft": AIRCRAFT,
        "flights": _generate_flights(rng),
        "aircraft_files": _generate_aircraft_files(),
        "flight_files": _generate_flight_files(rng),
        "object_events": _generate_object_events(rng),
        "event_deliveries": _generate_event_deliveries(rng),
        "maintenance_checks": _generate_maintenance_checks(rng),
        "check_intervals": CHECK_INTERVALS,
    }
