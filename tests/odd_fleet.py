"""Synthetic fleet data with a high rate of malformed and edge-case rows."""

import math
import random

from tests.builders import (
    AIRCRAFT,
    HEADER_LINE,
    OTHER_AIRCRAFT,
    day,
    interruption_row,
    flown,
    timestamp_at,
    random_tree,
    reading,
    request_row,
)

_AIRCRAFT_IDS = [AIRCRAFT, OTHER_AIRCRAFT, "QK-TRV", "KL-MNO"] * 3 + [
    "ab-cde",
    "AB-CDE ",
    "ABCDE",
    "ÄB-ÇDÉ",
    "",
    None,
]
_NOT_FINITE = [None, None, None, math.nan, math.inf, -math.inf]
_COUNTS = ["0", "1", "2", "3", "4", "2.70"] * 3 + ["-2.70", "-0.70", None]
_LAST_MICROSECOND = 1 - 1 / 86_400_000_000
_SKEWED_DAY = 17

# Deliberately corrupted sensor lines.
_MALFORMED_LINES = [
    "",
    "  ",
    "LOST",
    "2024-02-30;egt;60",
    "14/03/2024;egt;60",
    "{};egt;ERR",
    "{};egt;57,3",
    "{};;",
    "{}",
]


def make_edge_case_tables(seed: int = 5) -> dict[str, list]:
    """Generate rows for each fleet table, with some duplicates and a third of the rows skewed to one aircraft-day."""
    rng = random.Random(seed)
    readings = [_random_reading(rng) for _ in range(3000)]
    utilization = [_random_utilization_row(rng) for _ in range(700)]
    interruptions = [_random_interruption(rng) for _ in range(250)]
    return {
        "sensor_files": _random_sensor_files(rng),
        "sensor_readings": readings + readings[::40],
        "aircraftutilization": utilization + utilization[::40],
        "operationinterruption": interruptions + interruptions[::40],
        "scoring_requests": [
            _random_request(rng, request_id) for request_id in range(-20, 300)
        ],
        "training_rows": [
            _random_training_row(rng, row_id) for row_id in range(-100, 900)
        ],
        "stored_tree": list(random_tree(seed, depth=5).nodes.values()),
    }


def _random_key(rng: random.Random) -> tuple[str | None, int | None]:
    if rng.random() < 1 / 3:
        return "QK-TRV", _SKEWED_DAY
    return rng.choice(_AIRCRAFT_IDS), (
        None if rng.random() < 0.03 else rng.randint(-40, 25)
    )


def _random_event_time(rng: random.Random, day_offset: int | None) -> float | None:
    return (
        None
        if day_offset is None
        else day_offset + rng.choice([0, 0.1, 0.5, rng.random(), _LAST_MICROSECOND])
    )


def _random_arrival_time(rng: random.Random, event_time: float | None) -> float:
    return (event_time or 0) + rng.choice([-0.01, 0, 0.1, 0.5, 0.5, 1, 1.01, 9])


def _maybe_non_finite(rng: random.Random, value: float) -> float | None:
    return rng.choice(_NOT_FINITE) if rng.random() < 0.05 else value


def _random_reading(rng: random.Random) -> tuple:
    aircraft, day_offset = _random_key(rng)
    value = rng.choice([0.0, -40.0, 999.9]) if rng.random() < 0.03 else rng.gauss(62, 8)
    event_time = _random_event_time(rng, day_offset)
    series = rng.choice(["egt", "egt", "oil", "EGT", "", "Δp", None])
    return reading(
        event_time,
        value if day_offset == _SKEWED_DAY else _maybe_non_finite(rng, value),
        aircraft,
        series,
        _random_arrival_time(rng, event_time),
    )


def _random_utilization_row(rng: random.Random) -> tuple:
    aircraft, day_offset = _random_key(rng)
    hours = _maybe_non_finite(rng, float(rng.randint(0, 12)))
    return flown(
        day_offset,
        hours,
        rng.choice(_COUNTS),
        rng.choice(_COUNTS),
        aircraft,
        _random_arrival_time(rng, day_offset),
    )


def _random_interruption(rng: random.Random) -> tuple:
    aircraft, day_offset = _random_key(rng)
    kind = rng.choice(
        ["Safety", "Delay", "AircraftOnGround"] * 2 + ["Maintenance", "delay", None]
    )
    subsystem = rng.choice(
        ["3453", "3453", "3453", "7200", "7200", "3453 ", "03453", "34/53", "", None]
    )
    event_time = _random_event_time(rng, day_offset)
    return interruption_row(
        event_time,
        kind,
        subsystem,
        aircraft,
        _random_arrival_time(rng, event_time),
        eventid=rng.randint(1, 120),
    )


def _random_request(rng: random.Random, request_id: int) -> tuple:
    aircraft, day_offset = _random_key(rng)
    malformed_date = rng.choice(
        ["", "today", "2024-02-30", "2024-3-4", "2024-03-04 ", "2024-03-04\n", "2024"]
    )
    return request_row(
        request_id,
        malformed_date if rng.random() < 0.1 else day_offset,
        aircraft,
        _random_arrival_time(rng, day_offset),
    )


def _random_training_row(rng: random.Random, row_id: int) -> tuple:
    if rng.random() < 1 / 3:
        hours, cycles, delays, mean = 5.0, 2, 0, 60.0
    else:
        hours = rng.randint(0, 24) / 2
        cycles = rng.randint(0, 5)
        delays = rng.randint(0, 2)
        mean = rng.gauss(62, 5)
    is_positive = rng.random() < (0.75 if mean > 64 and hours > 2 else 0.1)
    label = (
        "Maintenance"
        if is_positive
        else rng.choice(["NonMaintenance"] * 9 + ["maintenance", " Maintenance", None])
    )
    return (
        row_id,
        _maybe_non_finite(rng, hours),
        cycles,
        None if rng.random() < 0.02 else delays,
        _maybe_non_finite(rng, mean),
        label,
    )


def _random_sensor_files(rng: random.Random) -> list[tuple]:
    def make_content() -> str:
        days = [day(rng.randint(10, 20)) for _ in range(rng.randint(0, 40))]
        templates = [
            (rng.choice(_MALFORMED_LINES) if rng.random() < 0.2 else "{};egt;{}")
            for _ in days
        ]
        header = rng.choice(
            [HEADER_LINE] * 4
            + ["", "\n \n" + HEADER_LINE, "DATE;SERIES;VALUE\n", "value;date\n"]
        )
        text = "\n".join(
            template.format(event_date, rng.gauss(62, 8))
            for template, event_date in zip(templates, days, strict=True)
        )
        return (header + text).replace("\n", rng.choice(["\n", "\r\n"]))

    suffixes = [".csv"] * 6 + ["_csv", ".CSV", ".csv.tmp", "_copy.csv"]
    contents = [make_content() for _ in range(30)] + ["", "", HEADER_LINE, HEADER_LINE]
    return [
        (
            f"dl {index}_{rng.choice(_AIRCRAFT_IDS[:13])}{rng.choice(suffixes)}",
            text,
            timestamp_at(rng.uniform(-40, 25)),
        )
        for index, text in enumerate(contents + contents[:8] + contents[:2])
    ]
