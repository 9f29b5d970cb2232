"""Sample source rows for tests. All data is synthetic, including the malformed strings."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from itertools import count

from tilth.config import SOIL_RANGES

RANGE_RULES = [(description, lo, hi) for description, (lo, hi) in SOIL_RANGES.items()]
TEMPERATURE, PH, HUMIDITY = 1, 2, 8
SENSORS = [
    (TEMPERATURE, "Soil - Temperature"),
    (PH, "Soil - PH"),
    (HUMIDITY, "Air - Humidity"),
]


def at(time: str, day: int = 1) -> datetime:
    return datetime.fromisoformat(f"2024-01-{day:02} {time}")


TWO_TANK_TABLES = {
    "devices": [(7, "Tank A"), (8, "Tank B"), (11, "Tank X")],
    "sensors": [*SENSORS, (3, "Soil - Moisture")],
    "range_rules": RANGE_RULES,
    "devicedata": [
        (1, 7, at("14:10")),
        (2, 7, at("14:40")),
        (3, 7, at("15:05")),
        (4, 8, at("15:59:59")),
        (5, 8, at("16:00")),
        (6, 8, at("16:30")),
        (7, 11, at("16:00")),
        (8, 7, at("15:30")),
    ],
    "sensordata": [
        (1, 1, TEMPERATURE, 99.0),
        (2, 1, HUMIDITY, None),
        (3, 1, HUMIDITY, 40.0),
        (4, 1, HUMIDITY, 77.0),
        (5, 2, TEMPERATURE, 20.5),
        (6, 2, PH, 6.5),
        (7, 3, TEMPERATURE, 60.0),
        (8, 4, TEMPERATURE, -10.5),
        (9, 4, PH, 7.0),
        (10, 4, HUMIDITY, 0.35),
        (11, 5, TEMPERATURE, -10.0),
        (12, 6, PH, 15.0),
        (13, 6, HUMIDITY, 50.0),
        (14, 7, TEMPERATURE, 25.0),
        (15, 8, TEMPERATURE, math.nan),
        (16, 99, TEMPERATURE, 30.0),
        (17, 2, 42, 1.0),
    ],
}

_EDGE_CASE_DEVICES = [
    (7, "Tank 7"),
    (8, "Tank 10"),
    (9, "Tank 10"),
    (10, "../../etc"),
    (-3, "Ｔａｎｋ"),
    (2**40, '🌱 "50%", \\ ${spark.app.name}\n,"body":' + "long " * 70),
    (12, ""),
    (13, None),
    (14, "never sends"),
]
# The next snapshot swaps, reuses and changes device names, including to and from null.
# It also removes devices and registers one that was already sending data.
_NEXT_DEVICES = [
    (7, "../../etc"),
    (8, "Tank 10"),
    (9, "Tank 10/annex"),
    (10, "Tank 7"),
    (-3, None),
    (13, "Tank 7"),
]
_NEXT_DEVICES += [(12, ""), (99, "newly registered")]
_EDGE_CASE_SENSORS = [
    *enumerate(SOIL_RANGES, start=1),
    (8, "Soil - Moisture"),
    (9, "Soil - pH"),
    (-10, 'it\'s `a.b` "{s}" \\ ${spark.app.name}\t₂'),
    (11, "deviceid"),
    (12, None),
    (13, "never used"),
    (14, "ruled, first seen in the feed"),
    (15, "unruled, first seen in the feed"),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate small versions of all source tables, covering data quality edge cases.

    The data is skewed: device 7 sends over a third of the rows. Timestamps span the US spring DST transition.
    """
    rng = random.Random(11)
    rules = [
        *RANGE_RULES,
        ("ruled, first seen in the feed", 0.0, 50.0),
        ("a rule without a sensor", 0.0, 1.0),
    ]
    bounds = {description: (lo, hi) for description, lo, hi in rules}
    sensor_ranges = {
        sensor: bounds.get(description, (0, 100))
        for sensor, description in _EDGE_CASE_SENSORS
    }
    device_ids = [7] * 7 + [8, 8, 9, 10, -3, 2**40, 12, 13, 99, None]

    def sample_value(
        device: int | None, sensor: int | None, event_time: datetime | None
    ) -> float | None:
        lo, hi = sensor_ranges.get(sensor, (0, 100))
        if (device, sensor) == (7, 5) and event_time and event_time.hour < 9:
            return 44.0 if event_time.day % 2 else -999.0
        if rng.random() < 0.1:
            edge_values = [
                None,
                math.nan,
                math.inf,
                -math.inf,
                -0.0,
                lo,
                hi,
                lo - 0.25,
                hi + 0.25,
                -999.0,
                -999.0,
            ]
            return rng.choice(edge_values)
        relative_mean = 0.6 if event_time and event_time.day % 2 else 0.3
        return round((lo + (hi - lo) * rng.gauss(relative_mean, 0.02)) * 16) / 16

    def sample_sensors(
        device: int | None, sensors: list[int | None]
    ) -> list[int | None]:
        reported = [
            s for s in sensors if rng.random() < (0.97 if s in range(1, 8) else 0.15)
        ]
        duplicates = [s for s in reported if rng.random() < 0.05]
        return [s for s in reported + duplicates if not (device == 10 and s in (2, 9))]

    def sample_event_time(base_time: datetime, lookback_hours: int) -> datetime | None:
        if rng.random() < 0.02:
            return rng.choice(
                [None, datetime(2000, 1, 1), datetime(1969, 12, 31, 15, 59, 59, 500)]
            )
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, 120_000]))
        return (
            base_time
            - timedelta(minutes=10 * rng.randrange(6 * lookback_hours))
            + jitter
        )

    end = datetime(2024, 3, 10, 12)
    devicedata = [
        (3 * n, rng.choice(device_ids), sample_event_time(end, 60)) for n in range(600)
    ]
    seqs = count(-5, 2)
    sensordata = [
        (next(seqs), dataid, sensor, sample_value(device, sensor, event_time))
        for dataid, device, event_time in [
            *rng.sample(devicedata, 590),
            (None, 7, end),
            (1, 7, end),
        ]
        for sensor in sample_sensors(device, [*range(1, 10), -10, 11, 12, 77, None])
    ]

    feed, seqs = [], count()
    for n in range(200):
        device, now = rng.choice(device_ids), end + timedelta(minutes=10 * n)
        event_time = sample_event_time(now, rng.choice([1, 1, 1, 3, 70]))
        for sensor in sample_sensors(device, [*range(1, 10), 12, 14, 15, 77, None]):
            arrival_time = now + timedelta(minutes=rng.choice([0, 0, 10]))
            row = (
                next(seqs),
                device,
                sensor,
                sample_value(device, sensor, event_time),
                event_time,
                arrival_time,
            )
            feed += [row] * rng.choice([1] * 9 + [3])

    return {
        "devices": _EDGE_CASE_DEVICES,
        "sensors": _EDGE_CASE_SENSORS,
        "range_rules": rules,
        "devices_next": _NEXT_DEVICES,
        "range_rules_next": [
            ("Soil - pH", 0.0, 50.0),
            ("Soil - PH", 4.0, 8.0),
            *rules[2:],
        ],
        "devicedata": devicedata,
        "sensordata": sensordata,
        "reading_feed": rng.sample(feed, len(feed)),
        "raw_export": _make_edge_case_export(rng),
        "stored_tree": _EDGE_CASE_TREE,
        "stored_documents": [
            ("Tanks/Tank 7/LiveData", '{"raw":1}'),
            ("Tanks/gone/LiveData", "not json"),
            ("Tanks/Tank 7/HourlyData/2020-01-01T00:00:00 - 01:00:00", "[]"),
            ("TanksArchive/Tank 7/LiveData", "{}"),
            ("Tanks", "null"),
            ("", ""),
        ],
    }


def _make_edge_case_export(rng: random.Random) -> list[tuple]:
    values = [
        "7",
        " +6.5 ",
        "-1e2",
        "1E+1",
        "14",
        "14.01",
        "1e999",
        "1e-999",
        ".5",
        "5.",
        "6,5",
    ]
    values += ["7d", "0x1F", "NaN", " nan", "inf", "", " ", None, "\t7", "7\n", "７"]
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-03-09T18:30:00.5",
        " 2024-02-29 23:59:59.999999 ",
    ] * 5
    timestamps += [
        "2023-02-29 00:00:00",
        "2024-03-04 24:00:00",
        "2024-03-04 08:15:60",
        "0000-01-01 00:00:00",
    ]
    timestamps += [
        "0001-01-01 00:00:00",
        "2024-3-4 8:15:00",
        "2024-03-04",
        "2024-03-04 08:15:00Z",
        "",
        None,
    ]
    timestamps += [
        "2024-03-04 08:15:00.1234567",
        "2024-03-04 08:15:00.",
        "2024-03-04 08:15:00\n",
    ]
    keys = [("Tank 7", 7, "Soil - PH")] * 6 + [
        ("Tank 7", 7, "Soil - pH"),
        (None, 7, "x"),
        ("a", None, "x"),
    ]
    return [
        (line, *rng.choice(keys), rng.choice(values), rng.choice(timestamps))
        for line in range(600)
    ]


_HOUR_LABEL = "2024-03-09T02:00:00 - 03:00:00"
_FUTURE_HOUR_LABEL_JSON = '"2031-01-01T00:00:00 - 01:00:00"'
_MIXED_TYPE_PAYLOAD = {
    "a": 1,
    "₂": -2.5e3,
    "text": "12",
    "no": None,
    "yes": True,
    "in": {"b": 1},
    "huge": 10**20 + 1,
}
_EDGE_CASE_TREE = [
    ("Tank 7", json.dumps({_HOUR_LABEL: _MIXED_TYPE_PAYLOAD})),
    (
        "Tank 10",
        '{"2024-03-10T02:30:00":{"a":1,"a":2,"b":1,"b":""},"2024-03-10T02:30:00 - x":"{\\"a\\":1}"}',
    ),
    (
        "repeats",
        f' {{ "{_HOUR_LABEL}" : {{"a": 1}}, "{_HOUR_LABEL}": {{"b": 2}}, "junk": 1, "junk": 2 }} ',
    ),
    (
        "bad keys",
        '{"2024-02-30T00:00:00":{}," 2024-03-01T00:00:00":{},"2024-3-1T0:0:0":{},"":{"a":1}}',
    ),
    ("cut off", f'{{{_FUTURE_HOUR_LABEL_JSON}:{{"a":1}}'),
    ("trailing", f'{{{_FUTURE_HOUR_LABEL_JSON}:{{"a":1}}}}]'),
    ("two objects", f'{{{_FUTURE_HOUR_LABEL_JSON}:{{}}}},{{"end":0}}]'),
    ("single quotes", f"{{{_FUTURE_HOUR_LABEL_JSON}:{{'a':1}}}}"),
    ("array", f"[{{{_FUTURE_HOUR_LABEL_JSON}:{{}}}}]"),
    ("empty", "{}"),
    ("blank", ""),
    ("null", "null"),
    ("absent", None),
]
