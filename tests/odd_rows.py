"""Synthetic edge-case rows for the input tables, including intentionally malformed response bodies."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import (
    DAY,
    FETCHED_AT,
    HOUR,
    at,
    chunk_response,
    index_response,
    market_rows,
    ms,
    weather_body,
    weather_response,
    weather_rows,
)

AREA = 9001
STEADY_AREA = 9002
UNLISTED_AREA = 9003
SITE = 90011
OTHER_SITE = 90013
STEADY_SITE = 90021
UNLISTED_SITE = 90099

INVALID_JSON_BODIES = [
    None,
    "",
    "  ",
    "<html>",
    "[]",
    "null",
    "7",
    '{"series": [[1, 2]',
    "{'series': []}",
    "{} trailing",
    "{}}",
]


def edge_case_tables(sample_data: Path) -> dict[str, list]:
    """Return edge-case rows by table name, consistent with the sample data's signal catalog."""
    catalog = pq.read_table(
        sample_data / "sf0.001" / "signal_catalog.parquet"
    ).to_pylist()
    filter_ids = {entry["signal"]: entry["filter_id"] for entry in catalog}
    indexes, chunks = _market_responses(filter_ids)
    return {
        "market_areas": [(AREA, None, " it's/ä ", "Z%s"), (STEADY_AREA, "Ø", "G", "G")],
        "weather_sites": [
            (SITE, AREA, "wind_a", "twin", -1.5, 0.0),
            (OTHER_SITE, AREA, "solar_a", "twin", 0.0, 179.99),
            (STEADY_SITE, STEADY_AREA, "wind_b", "", 1.0, 1.0),
        ],
        "market_observations": _noisy_market_rows(list(filter_ids))
        + _steady_market_rows(),
        "weather_observations": _weather_rows(),
        "index_responses": indexes + indexes[:3],
        "chunk_responses": chunks + chunks[:5],
        "weather_responses": 2 * _weather_responses(),
        "ingest_runs": _runs(),
        "history_requests": _history_requests(),
        "model_runs": 2 * _model_runs(),
    }


def _noisy_market_rows(signals: list[str]) -> list:
    """Build conflicting batches with gaps, covering both DST transitions, a leap day, New Year and the daily window."""
    rng = random.Random(1)
    load_times = [
        at("2025-03-01"),
        at("2025-03-01T00:00:01.7"),
        at("2025-04-01"),
        at("2025-04-09"),
    ]
    rows = []
    for start in (
        "2018-12-31",
        "2023-10-28T12:00",
        "2024-02-28T20:00",
        "2024-03-30",
        "2025-03-29",
        "2025-04-06",
    ):
        for signal in [*signals, "solar", "HOME_PRICE ", "it's"]:
            for _ in range(3):
                values = rng.choices([None, 0.0, -2.5, 2.5, 8.0, 10.0, 1000.25], k=40)
                batch = market_rows(
                    AREA,
                    signal,
                    start,
                    values,
                    rng.choice(load_times),
                    rng.choice(["MW", "mw", "€"]),
                )
                rows += rng.sample(batch, 30)
    return rows + rows[::7] + market_rows(UNLISTED_AREA, "TIDAL", "2026-01-01", [None])


def _steady_market_rows() -> list:
    """Build constant baselines, nested spikes, zero totals, a very long negative-price run and forecast-only hours."""

    def make_rows(signal: str, start: str, values: list) -> list:
        return market_rows(STEADY_AREA, signal, start, values)

    return [
        *make_rows("HOME_PRICE", "2020-01-01", [0.1] * 60 + [0.11] + [0.1] * 5),
        *make_rows(
            "HOME_PRICE", "2020-02-01", [50.0, 51.0] * 15 + [60.0, 200.0, 5000.0, 1e6]
        ),
        *make_rows("HOME_PRICE", "2020-03-01", [5.0] * 22 + [100.0, 1e5]),
        *make_rows("HOME_PRICE", "2020-04-01", [0.0] * 72 + [0.7] * 24),
        *make_rows("HOME_PRICE", "2021-01-01", [-1.0] * 4200 + [None, -2.0, 0.0, -3.0]),
        *make_rows("SOLAR", "2020-01-01", [5.0, 0.0, None]),
        *make_rows("NATURAL_GAS", "2020-01-01", [-5.0, 0.0, None]),
        *make_rows("NATURAL_GAS", "2021-01-01", [3.0]),
        *make_rows("WIND_ONSHORE", "2022-01-01", [7.0, 7.0, 7.0]),
        *make_rows("FORECAST_WIND_ONSHORE", "2022-01-01", [6.0, 8.0, 9.0, 1.0, 1.0]),
        *make_rows("TOTAL_CONSUMPTION", "2022-01-01", [0.0, 10.0, 10.0, None]),
        *make_rows("RESIDUAL_LOAD", "2022-01-01", [1.0, 8.0, 8.25, 9.0]),
    ]


def _weather_rows() -> list:
    rng = random.Random(2)
    rows = weather_rows(STEADY_SITE, "wind_speed_100m", "2022-01-01", [1.0, 2.0, 3.0])
    rows += weather_rows(STEADY_SITE, "temperature_2m", "2022-01-01", [0.1, 0.1, 0.1])
    for site_id in (SITE, OTHER_SITE, UNLISTED_SITE):
        for variable in (
            "wind_speed_100m",
            "wind_direction_100m",
            "cloud_cover",
            "temperature_2m",
            "Cloud_Cover",
        ):
            for start in ("2024-03-30", "2025-04-06"):
                for _ in range(5):
                    values = rng.choices([None, None, -0.5, 5.0, 355.0, 725.0], k=40)
                    endpoint = rng.choice(["archive", "forecast"])
                    unit = rng.choice([None, "%", "°"])
                    loaded_at = at(start) + rng.choice([-2, 3]) * DAY
                    rows += rng.sample(
                        weather_rows(
                            site_id, variable, start, values, endpoint, loaded_at, unit
                        ),
                        30,
                    )
    return rows


def _market_responses(filter_ids: dict[str, int]) -> tuple[list, list]:
    weeks = ["2025-03-30T22:00", "2025-04-06T22:00"]
    solar_id, *other_ids = sorted(
        filter_ids.values(), key=lambda filter_id: filter_id != filter_ids["SOLAR"]
    )
    noon_ms = ms("2025-04-07T12:00")
    values = [
        1,
        "7",
        "-1.5e2",
        "+.5",
        "5.",
        "NaN",
        "Infinity",
        "1e999",
        " 7",
        "7\n",
        "1d",
        "0x10",
        "",
        True,
        [1],
        {},
    ]
    pairs = [[noon_ms + step * 3_600_000, value] for step, value in enumerate(values)]
    pairs += [
        [noon_ms],
        [noon_ms, 2.5, "extra"],
        [None, 1],
        [str(noon_ms), 1],
        [noon_ms + 0.5, 1],
        [True, 1],
        [],
        None,
        5,
        "x",
    ]
    pairs += [
        [ms("2025-04-07T23:59:59.5"), 4],
        [ms("2025-04-06T22:00"), 5],
        [ms("2025-04-07T22:00"), 6],
    ]
    edge_case_index = json.dumps(
        {"timestamps": [ms(weeks[1]), None, "17", 1.5, ms(weeks[0]), ms(weeks[1]), 0]}
    )
    quarter_hour_body = json.dumps(
        {
            "series": [
                [noon_ms + step * 900_000, step % 3 or None]
                for step in (0, 1, 1, 2, 4, 9)
            ]
        }
    )
    indexes = [
        index_response(AREA, solar_id, edge_case_index),
        index_response(AREA, 1, weeks),
    ]
    indexes += [index_response(AREA, solar_id, weeks[1:], resolution="quarter-hour")]
    indexes += [index_response(AREA, solar_id, [], resolution="year")]
    chunks = [
        chunk_response(AREA, solar_id, weeks[0], [1.25] * 168),
        chunk_response(
            AREA, solar_id, weeks[1], json.dumps({"series": pairs}, indent=1)
        ),
        chunk_response(
            AREA, solar_id, weeks[1], quarter_hour_body, resolution="quarter-hour"
        ),
        chunk_response(AREA, 1, weeks[1], [1.0]),
    ]
    # Every other signal gets either a valid first week and an edge-case second week, or a valid index that is superseded.
    edge_case_bodies = [
        *INVALID_JSON_BODIES,
        "{}",
        '{"series": 5}',
        '{"series": []}',
        [None] * 60,
        [3.5] * 60,
    ]
    for filter_id, body in zip(other_ids, edge_case_bodies):
        indexes.append(index_response(AREA, filter_id, weeks))
        chunks.append(chunk_response(AREA, filter_id, weeks[0], [2.5] * 168))
        chunks.append(
            chunk_response(
                AREA, filter_id, weeks[1], [9.0] * 30, fetched=FETCHED_AT - HOUR
            )
        )
        chunks.append(chunk_response(AREA, filter_id, weeks[1], body))
    for filter_id, body in zip(
        other_ids[len(edge_case_bodies) :],
        ["{}", '{"timestamps": {}}', *INVALID_JSON_BODIES[:5]],
    ):
        indexes += [
            index_response(AREA, filter_id, weeks),
            index_response(AREA, filter_id, body),
        ]
    for week, statuses in enumerate(
        [(429, 503, 200), (500, 429, 500, 200), (404, 200), (None,), (None, 301)]
    ):
        start = f"2019-01-{1 + 7 * week:02}"
        chunks += [
            chunk_response(AREA, solar_id, start, [1.0], status) for status in statuses
        ]
    return indexes, chunks


def _weather_responses() -> list:
    def make_body(hourly, units=()) -> str:
        return json.dumps(
            {
                "hourly": hourly,
                "hourly_units": dict(units) if isinstance(units, tuple) else units,
            }
        )

    times = [
        "2025-04-07T23:00",
        "2025-04-08T00:00",
        "2025-04-08T00:00",
        "2025-04-09T00:00",
    ]
    edge_case_hourly = {
        "time": times,
        "cloud_cover": [1, None, 2.5, 3],
        "odd key.ü": ["5", True, [1], 4],
    }
    invalid_bodies = [
        *INVALID_JSON_BODIES,
        "{}",
        make_body(edge_case_hourly, None),
        make_body(edge_case_hourly, []),
        make_body([]),
        make_body({"cloud_cover": []}),
        make_body({"time": "soon"}),
        make_body({"time": times, "cloud_cover": [1]}),
        make_body({"time": ["soon"], "cloud_cover": 1}),
        make_body({"time": times, "cloud_cover": None}),
        *(
            make_body({"time": [time]})
            for time in (
                None,
                5,
                "2025-02-30T00:00",
                "2025-04-07T24:00",
                "2025-4-7T01:00",
            )
        ),
        *(
            make_body({"time": [time]})
            for time in (
                "2025-04-07T01:00:00",
                "2025-04-07 01:00",
                "2025-04-07T01:00\n",
            )
        ),
    ]
    return [
        weather_response(
            SITE,
            "forecast",
            "2025-04-07",
            2,
            make_body(edge_case_hourly, {"cloud_cover": "W/m²"}),
            fetched=FETCHED_AT + HOUR,
        ),
        weather_response(SITE, "archive", "2025-04-01", 3, 10),
        weather_response(
            SITE, "archive", "2025-04-02", 1, make_body({"time": [], "cloud_cover": []})
        ),
        weather_response(SITE, "forecast", "2025-04-03", 3, 20),
        weather_response(
            OTHER_SITE, "forecast", "2025-04-02", 7, weather_body("2025-04-02", 7, None)
        ),
        weather_response(UNLISTED_SITE, "forecast", "2025-04-07", 2, 30),
        *(
            weather_response(OTHER_SITE, "forecast", "2025-04-07", 2, text)
            for text in invalid_bodies
        ),
    ]


def _runs() -> list:
    april = [date(2025, 4, day) for day in range(1, 12)]
    ranges = [
        (None, None),
        (april[0], None),
        (None, april[0]),
        (april[4], april[0]),
        (april[0], april[4]),
    ]
    ranges += [
        (april[0], april[10]),
        (date(2024, 2, 28), date(2024, 3, 1)),
        (date(1969, 12, 30), date(1970, 1, 2)),
    ]
    runs = [(AREA, *dates, FETCHED_AT) for dates in ranges]
    runs += [
        (AREA, april[1], april[2], at("2025-04-08") + timedelta(seconds=offset))
        for offset in (-1, 0, 0.5, 86399)
    ]
    runs += [
        (UNLISTED_AREA, april[0], april[1], FETCHED_AT),
        (STEADY_AREA, None, None, at("2024-03-01")),
    ]
    return [(9_000_000 + i, *run) for i, run in enumerate(runs)]


def _history_requests() -> list:
    day = date(2024, 3, 31)
    ranges = [
        (None, None),
        (day, None),
        (None, day),
        (day, day),
        (day, day - DAY),
        (date(1600, 1, 1), date.max),
    ]
    sources = [
        None,
        "solar",
        "sOlAr",
        " SOLAR",
        "",
        "ſolar",
        "bıomass",
        "HOME_PRICE",
        "x" * 5000,
    ]
    requests = [
        (area_id, route, *dates, source, FETCHED_AT)
        for area_id, route in [
            (AREA, "generation"),
            (AREA, "prices"),
            (UNLISTED_AREA, "prices"),
        ]
        for dates in ranges
        for source in sources
    ]
    return [(9_000_000 + i, *request) for i, request in enumerate(requests)]


def _model_runs() -> list:
    runs = [
        (AREA, "price", FETCHED_AT, "succeeded", "a", '{"mae": 1, "rmse": 2}'),
        (AREA, "price", FETCHED_AT, "succeeded", None, '{"mae": 3, "rm'),
        (AREA, "price", FETCHED_AT + DAY, "failed", "c", '{"mae": 5}'),
        (AREA, "wind", FETCHED_AT, "failed", None, None),
        (AREA, "Wind", FETCHED_AT, "Succeeded", "d", "{}"),
        (AREA, "solar", FETCHED_AT, "succeeded", "e", '{"rmse": 1e2, "mae": null}'),
        (STEADY_AREA, "solar", FETCHED_AT, "succeeded", "f", '[{"mae": 1}]'),
    ]
    return [(9_000_000 + i, *run) for i, run in enumerate(runs)]
