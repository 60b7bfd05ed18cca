"""Sample tables extended with edge cases: hot keys, ties, nulls, duplicates and boundary values.

All added names, records and corrupted bytes are synthetic.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import MONDAY, MONDAY_MS, make_log_line, make_song_file
from tests.comparing import INPUT_TABLES

NAMES = ["Hot", "Hot", "Hot", "hot", "Hot ", "", None]
# One name in both NFC and NFD form, and two that sort differently by code point than in UTF-16.
NAMES += ["Caf\u00e9", "Cafe\u0301", "\uff5e", "\U0001f3b5"]
TITLES = ["One", "One", "Two", "two", "", None]
PAGES = ["NextSong"] * 9 + [
    "Like",
    "Dislike",
    "Plans",
    "Upgrade",
    "Home",
    "nextsong",
    "",
    None,
]
LENGTHS = ["200.002", "1", "86400", "3600.0"]
LENGTHS += ["86400.1", "0.99", "1e2", "5.", "7\n", "NaN", "", None]
COORDINATES = [
    "59.5",
    "-33.5",
    "-33.6",
    " 1e1 ",
    "",
    None,
    None,
    "north",
    "NaN",
    "999999999.5",
]
INSTANTS = [0, MONDAY_MS, MONDAY_MS + 7 * 86_400_000, 1_609_459_200_000]
OFFSETS = [
    0,
    0,
    1,
    999,
    1000,
    100_001,
    900_000,
    1_800_000,
    1_800_001,
    3_600_002,
    86_400_000,
]


def _pick_boundary_string(
    rng: random.Random, default: str, max_length: int
) -> str | None:
    return rng.choice(
        [default] * 12 + [None, "", "\u00e9" * max_length, "x" * (max_length + 1)]
    )


def _generate_requests(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(700):
        rows.append(
            {
                "artist": rng.choice(NAMES),
                "song": rng.choice(TITLES),
                "length": rng.choice(LENGTHS),
                "page": rng.choice(PAGES),
                "user_id": rng.choice([7, 7, 7, 8, 9, 10, -1, 2**62, None]),
                "session_id": rng.choice([-5, -5, -5, -6, -7, -8, 2**62]),
                "ts": rng.choice(INSTANTS) + rng.choice([-1, 1]) * rng.choice(OFFSETS),
                "status": rng.choice([200, 399, 400, 499, 500, 599, 600, None]),
                "level": _pick_boundary_string(rng, rng.choice(["free", "paid"]), 10),
                "first_name": _pick_boundary_string(rng, "Ann", 50),
                "last_name": _pick_boundary_string(rng, "Example", 80),
                "gender": _pick_boundary_string(rng, rng.choice("FM"), 10),
                "location": _pick_boundary_string(rng, "Town", 100),
                "user_agent": _pick_boundary_string(rng, "App/1", 255),
            }
        )
    rows += rng.choices(rows, k=100) + [rows[0]] * 50
    rows += [{**row, "artist": rng.choice(NAMES)} for row in rows[:100]]
    return [
        {
            **row,
            "event_id": event_id,
            "log_date": MONDAY + dt.timedelta(rng.randrange(-60, 90)),
        }
        for row, event_id in zip(rows, rng.sample(range(-(10**6), 0), len(rows)))
    ]


def _generate_song_record(rng: random.Random) -> dict:
    return {
        "song_id": rng.choice(
            ["S1", "S1", "S2", "S3", "S4", "s" * 40, "s" * 41, "s" * 51]
        ),
        "artist_id": rng.choice(["A1", "A1", "A2", "A3", "a" * 50, "a" * 51]),
        "title": rng.choice([*TITLES, "t" * 501]),
        "artist_name": rng.choice(NAMES),
        "artist_location": _pick_boundary_string(
            rng, rng.choice(["Oslo", "Lima"]), 500
        ),
        "artist_latitude": rng.choice(COORDINATES),
        "artist_longitude": rng.choice(COORDINATES),
        "year": rng.choice([0, -3, 1999, 2000, 2000, None]),
        "duration": rng.choice([Decimal(200), Decimal(200), Decimal(0), None]),
    }


def _generate_updates(rng: random.Random) -> list[dict]:
    versions = [_generate_song_record(rng) for _ in range(12)]
    rows = [
        {
            **rng.choice(versions),
            "update_id": -i,
            "updated_at": dt.datetime(2020, 11, 1)
            + dt.timedelta(hours=rng.randrange(30)),
        }
        for i in range(1, 120)
    ]
    return rows + rows[:10]


def _generate_log_lines() -> list[dict]:
    files = {
        ("sound.json", "flat"): [
            make_log_line(userId=" 39 ", status=""),
            b" \t\r",
            *[make_log_line()] * 2,
        ],
        ("blank.json", "flat"): [b""],
        ("unmapped.json", "other"): [make_log_line(), b"", b"\xff"],
        ("numbers.json", "flat"): [
            make_log_line(status=2**31),
            make_log_line(status=200.0, userId="x"),
            make_log_line(userId=2**63),
            make_log_line(ts=None, sessionId=" "),
            make_log_line(artist=[1, "a"], song=True, length=200.0),
        ],
        ("shapes.json", "nested"): [
            b'{"at":5,"session":{"id":1},"user":"{\\"id\\":3}","track":[{"artist":"x"}]}',
            b'{"at":5,"session":7}',
            b'{"at":5,"session":{"id":1}} {}',
        ],
    }
    return [
        {"file_path": path, "layout": layout, "line_no": line_no, "content": content}
        for (path, layout), lines in files.items()
        for line_no, content in enumerate(lines, start=1)
    ]


def _generate_song_files() -> list[dict]:
    contents = [
        make_song_file(),
        make_song_file(title="A@B \ufffd ^1").replace(b"@", b"\xff\xe2\x82"),
        make_song_file(title="\u00e9" * 500, duration=" -2.5 ", year="2001"),
        make_song_file(title="t" * 501, artist_name="n" * 501),
        make_song_file(duration=999_999_999.5, year="x"),
        make_song_file(song_id=None, artist_id=None),
        make_song_file() + b"\n" + make_song_file(),
        b"",
        b"[]",
    ]
    return [
        {"file_path": f"odd/{i}.json", "content": content}
        for i, content in enumerate(contents)
    ]


def write_edge_case_tables(sample_dir: Path, output_dir: Path, seed: int = 1) -> None:
    """Copy the sample tables to ``output_dir`` with edge-case rows appended."""
    rng = random.Random(seed)
    edge_case_rows = {
        "activity_log": _generate_requests(rng),
        "song_catalog": [_generate_song_record(rng) for _ in range(50)] * 2,
        "catalog_updates": _generate_updates(rng),
        "log_lines": _generate_log_lines(),
        "song_files": _generate_song_files(),
    }
    for name in INPUT_TABLES:
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(edge_case_rows.get(name, []), sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
