"""A small landing directory of edge cases. All data is synthetic and deliberately corrupted."""

from __future__ import annotations

import json
import math
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from random import Random

from tests.builders import (
    DAILY_HEADER,
    NAN,
    make_archive_day,
    make_daily_file,
    make_daily_line,
    date_range,
    make_forecast_entry,
    forecast,
    make_geocode_response,
    july,
    noon,
    make_observation,
    write_landing,
)

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
CITY_COORDINATES = {
    "Avel": (45.0, 179.9),
    "avel": (45.0, 179.9),
    "Avel ": (45.1, -179.9),
    'Brée, "la Haute"': (45.3, -179.8),
    "Brée": (89.9, 10.0),
    "": (89.9, -170.0),
    "Ａ": (-10.0, 0.0),
    "\U0001d400": (-10.0, 0.4),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-07-01",
    "2025-07-01T12:00:00",
    "2025-7-1 12:00:00",
    " 2025-07-01 12:00:00",
    "2025-07-01 12:00:00\n",
    "2025-07-01 12:00:00.5",
    "2025-07-01 12:00:0Z",
    "2025-07-01 24:00:00",
    "2025-07-01 12:00:60",
    "2025-02-29 12:00:00",
]
RUN_DATES = [july(8), july(10), july(12), july(18)]


def write_edge_case_landing(directory: Path) -> str:
    return write_landing(
        directory,
        observations=awkward_observations(),
        archive_days=_archive_days(),
        archive_shards=edge_case_shards(),
        raw_files=edge_case_daily_files(),
        geocode_responses=edge_case_geocodes(),
        forecast_responses=awkward_forecasts(),
        known_cities=[
            {"city_id": 7, "city_name": "avel"},
            {"city_id": 3, "city_name": None},
        ],
        known_dates=[{"date_id": 40, "full_date": noon(july(1))}],
        known_conditions=[],
    )


def awkward_observations() -> list[dict]:
    rng = Random(1)

    def make_reading(city: str | None, day: date, **overrides: object) -> dict:
        temp = 17 + len(city or "") % 5 - 8 * math.cos(day.timetuple().tm_yday / 58)
        temp = round(temp + rng.gauss(0, 1) + 8 * (day.month == 6 and day.day < 5), 1)
        values = {
            "avg_temp": temp,
            "min_temp": temp - 5,
            "max_temp": temp + 5,
            "humidity": rng.randint(30, 102),
            "precipitation": rng.choice([0.0, 0.0, 0.0, 4.9, 5.0, 14.9]),
            "wind_speed": rng.choice([3.0, 5.5, 5.6, 19.9, 19.9, 20.0]),
            "visibility": rng.choice([5.0, 5.1, 10.0, 10.0, 20.0, 20.0]),
            "conditions": rng.choice(
                ["Sunny", "sunny", " Sunny", "Grey, wet", "", None]
            ),
        }
        if rng.random() < 0.1:
            corrupt_col = rng.choice(
                ["avg_temp", "max_temp", "precipitation", "visibility"]
            )
            values[corrupt_col] = rng.choice([None, NAN, -99.9, 20.0, 30.0])
        return make_observation(0, city, day, **{**values, **overrides})

    year_days = date_range(date(2024, 8, 1), 340)
    summer_days = date_range(date(2025, 6, 1), 40)
    rows = []
    for index, city in enumerate([*CITY_COORDINATES, None]):
        days = [
            *date_range(date(2020, 6, 1), 25 * (index % 2)),
            *(year_days if index < 3 else summer_days),
        ]
        rows += [make_reading(city, day) for day in days if rng.random() < 0.95]
        for run_date in RUN_DATES:
            late_day = rng.choice(year_days)
            rows += [
                make_reading(city, day, run_date=run_date)
                for day in (run_date, july(7), late_day)
            ]
        rows += [
            make_reading(city, day, run_date=july(18))
            for day in date_range(july(12), 6)
        ]
        for timestamp in (
            "2025-07-10 00:00:00",
            "2025-07-10 12:00:00",
            "2025-03-30 02:30:00",
        ):
            rows.append(
                make_reading(city, july(10), observed_at=timestamp, run_date=july(12))
            )
    rows += [
        make_reading("Avel", july(1), observed_at=text) for text in INVALID_TIMESTAMPS
    ]
    rows += [
        make_reading("avel", day, extracted_at=text)
        for day, text in zip(summer_days, INVALID_TIMESTAMPS)
    ]
    rows.append(make_reading("Undated", july(1), observed_at="soon", run_date=july(9)))
    rows += [make_observation(0, "Constant", day, avg_temp=0.1) for day in summer_days]
    rows.append({"city": "Blank", "observed_at": "2025-07-03 12:00:00"})

    # Add a hot key that holds a third of all rows, with values that repeatedly change and revert.
    for _ in range(len(rows) // 2):
        values = {"avg_temp": rng.choice([21.0, 21.0, None, NAN, 35.0])}
        run_date = rng.choice([None, *RUN_DATES])
        rows.append(make_observation(0, "Avel", july(5), run_date=run_date, **values))
    rng.shuffle(rows)
    return [{**row, "row_id": 3 * index - 50} for index, row in enumerate(rows)]


def _archive_days() -> list[dict]:
    rng, line_numbers = Random(2), count(1, 2)
    rows = [
        make_archive_day(
            next(line_numbers),
            name,
            day,
            temp=rng.choice([19.9, 20.0, 24.5, 30.0, 30.1, None, NAN]),
            humidity=rng.choice([62.5, 63.5, 0.4, None, NAN]),
            conditions=rng.choice(
                ["Rain, Grey", " Rain ,Grey", ",Grey", "Rain", "", None]
            ),
        )
        for name in [*CITY_COORDINATES, None]
        for day in [*date_range(july(17), 7), july(20), None]
    ]
    return rows + [
        make_archive_day(next(line_numbers), "Avel", july(20), temp=t / 2)
        for t in range(40)
    ]


def edge_case_shards() -> list[dict]:
    long_text = 'a ""quoted"" word, ' * 2000
    contents = {
        "plain.csv": "name,datetime,temp,precip\nAvel,2024-02-29,1.5,0\nAvel,2024-02-29,1.5,-3\n",
        "turned.csv": '﻿precip,extra,"name"\r\n\r\n1e2,x,"Brée, ""la Haute"""\r\n.5,, Avel ',
        "faults.csv": "datetime,temp,humidity\n2023-02-29,NaN,calm\n2024-1-1,inf,1e999\n,1d,\n",
        "long name+.csv": f'name,description,conditions\n"","{long_text}","Rain, Grey"\n',
        "header_only.csv": "name,temp\n",
        "empty.csv": "",
        "upper.CSV": "name\nIgnored\n",
        "old.csv.bak": "name\nIgnored\n",
    }
    return [
        {"path": f"archive/{name}", "content": text} for name, text in contents.items()
    ]


def edge_case_daily_files() -> list[dict]:
    header = DAILY_HEADER
    avel_line = make_daily_line("Avel", july(20))
    required_header = "ville,date_observation,temperature_moy,precipitation,vent_moyen"
    reversed_columns_csv = "\n".join(
        ",".join(reversed(line.split(","))) for line in (header, avel_line)
    )
    quoted_line = make_daily_line('"Brée, ""la Haute"""', july(20), "NaN")
    contents = {
        "weather_a.csv": f"{header}\n{avel_line}\n\n,,soon\n{make_daily_line('Avel', july(20), 31.0)}\n",
        "weather_B.csv": reversed_columns_csv,
        "weather_marked.csv": f'﻿{header},note\r\n{quoted_line},"a, b"\r\n',
        "weather_bare.csv": f"{required_header}\n,2025-07-19 00:00:00,warm,1\n",
        "weather_humid.csv": f"{required_header},humidite_moy\nWet,{noon(july(20))},1,1,1,62.5\n",
        "weather_.csv": f"{header}\n",
        "weather_windless.csv": "temperature_moy,ville,precipitation\n1,Avel,0\n",
        "weather_semicolons.csv": f"{header}\n{avel_line}\n".replace(",", ";"),
        "weather_long.csv": f"{header}\n{avel_line}\n{avel_line},\n",
        "weather_open.csv": f'{header}\n{avel_line}\n"Av',
        "weather_blank.csv": " \n\n",
        "weather_lost.csv": None,
        "Weather_upper.csv": f"{header}\n{avel_line}\n",
        "weather_a.csv.tmp": None,
    }
    late_csv = f"{header}\n{make_daily_line('Wet', july(20), 22.0)}\n{make_daily_line('Avel', july(22))}"
    return [
        *(make_daily_file(july(20), name, text) for name, text in contents.items()),
        make_daily_file(july(21), "weather_a.csv", ""),
        make_daily_file(july(22), "weather_a.csv", late_csv),
    ]


def edge_case_geocodes() -> list[dict]:
    invalid_payloads = [
        None,
        "[]",
        "<html>",
        '{"lat": 1, "lon": 2}',
        '[{"lat": 1, "lon": 2}',
        '[{"lat": 1, "lon": 2}] and more',
        '[{"lat": 1}, {"lat": 1, "lon": 2}]',
        '[{"lat": "1", "lon": 2}]',
    ]
    lookups = [
        ("Avel", (44.0, 179.0)),
        *CITY_COORDINATES.items(),
        ("Mixed", '[{"lat": 5, "lon": 6.5}, {"lat": "north"}, 7]'),
        *(
            (city, payload)
            for city in ("Avel", "Nowhere")
            for payload in invalid_payloads
        ),
    ]
    rows = [
        make_geocode_response(index, city, payload)
        for index, (city, payload) in enumerate(lookups)
    ]
    return rows + rows[::3]


def awkward_forecasts() -> list[dict]:
    rng = Random(3)
    avel_coords = CITY_COORDINATES["Avel"]

    def make_entries(run_date: date, num_entries: int) -> list[dict]:
        start = int(datetime(2025, 7, run_date.day, 3, tzinfo=UTC).timestamp())
        optional_fields = [
            {},
            {"rain": {"3h": 0.35}},
            {"rain": {}, "visibility": 4050},
            {"snow": {"3h": 9}},
        ]
        return [
            make_forecast_entry(
                rng.randint(1800, 3200) / 100,
                rng.randint(40, 60),
                rng.randint(0, 900) / 100,
                dt=start + 10800 * step,
                **rng.choice(optional_fields),
            )
            for step in range(num_entries)
        ]

    valid_payload = json.dumps({"list": [make_forecast_entry()]})
    edge_case_payloads = [
        [
            make_forecast_entry(0.35, 50, 0.25, rain={"3h": "1"}, visibility="far"),
            make_forecast_entry(0.35, 51, 0.25),
        ],
        [
            make_forecast_entry(),
            make_forecast_entry(weather="none", dt="noon", rain=3, visibility=True),
        ],
        [*make_entries(july(19), 24), make_forecast_entry(temp=None)],
        None,
        "",
        "null",
        "<html>",
        valid_payload[:-1],
        valid_payload + " trailing",
        valid_payload.replace('"', "'"),
        f"[{valid_payload}]",
        '{"cod": 429}',
        '{"list": {"dt": 1}}',
        [],
        [make_forecast_entry(), make_forecast_entry(temp="21.5")],
        [make_forecast_entry(), 5, None, make_forecast_entry(dt=1752894000)],
        [make_forecast_entry(wind=None)],
        [make_forecast_entry(weather=[]), make_forecast_entry()],
    ]
    api_calls = [
        (coords, run_date, make_entries(run_date, rng.choice([8, 23, 24, 24, 40])))
        for coords in [
            *CITY_COORDINATES.values(),
            (44.0, 179.0),
            (5.0, 6.5),
            (1.0, 2.0),
        ]
        for run_date in (july(18), july(19))
    ]
    api_calls += [
        (avel_coords, july(20 + min(n, 3)), payload)
        for n, payload in enumerate(edge_case_payloads)
    ]
    rows = [forecast(index, *call) for index, call in enumerate(api_calls)]
    rows.append(
        forecast(
            900,
            avel_coords,
            july(18),
            None,
            fetched_at=datetime(2025, 7, 25, 23, 59, 59),
        )
    )
    return rows + [rows[1]] * 20 + rows[-5:]
