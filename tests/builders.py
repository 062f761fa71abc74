"""Test data builders. All cities, readings and payloads are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairdays import schemas
from fairdays.operators.scoring import clean_observations, score

LANDING_SCHEMAS = {
    "observations": schemas.OBSERVATIONS,
    "archive_days": schemas.ARCHIVE_DAYS,
    "archive_shards": schemas.ARCHIVE_SHARDS,
    "raw_files": schemas.RAW_FILES,
    "geocode_responses": schemas.GEOCODE_RESPONSES,
    "forecast_responses": schemas.FORECAST_RESPONSES,
    "known_cities": schemas.DIM_CITY,
    "known_dates": schemas.DATE_KEYS,
    "known_conditions": schemas.DIM_CONDITIONS,
}
DAILY_HEADER = ",".join(schemas.FRENCH_HEADERS[name] for name in schemas.RAW.names)
NAN = float("nan")


def july(day: int) -> date:
    return date(2025, 7, day)


def noon(day: date) -> datetime:
    return datetime.combine(day, time(12))


def date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(days=offset) for offset in range(num_days)]


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from mappings, filling missing keys with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"city string, n int"``."""
    schema = StructType.fromDDL(ddl)
    return make_dataframe(
        spark, schema, (dict(zip(schema.names, row, strict=True)) for row in rows)
    )


def write_landing(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given landing tables to ``directory`` as Parquet and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_parquet(directory / f"{name}.parquet", LANDING_SCHEMAS[name], rows)
    return str(directory)


def write_parquet(path: Path, schema: StructType, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_files(directory: Path, files: Iterable[Mapping]) -> None:
    """Write each ``path``/``content`` record as a file under ``directory``."""
    for file in files:
        path = directory / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((file["content"] or "").encode())


def list_parquet_files(directory: str) -> set[Path]:
    """List the Parquet files under ``directory``. Every write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))


def make_observation(
    row_id: int, city: str | None, day: date, **overrides: object
) -> dict:
    """Build a raw observation row that defaults to ideal weather."""
    return {
        "row_id": row_id,
        "city": city,
        "extracted_at": "2025-07-18 06:00:00",
        "observed_at": str(noon(day)),
        "avg_temp": 25.0,
        "min_temp": 20.0,
        "max_temp": 30.0,
        "humidity": 50,
        "precipitation": 0.0,
        "wind_speed": 10.0,
        "visibility": 10.0,
        "conditions": "Sunny",
        "interval_count": 24,
        **overrides,
    }


def observations(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_dataframe(spark, schemas.OBSERVATIONS, rows)


def scored(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return score(clean_observations(observations(spark, rows)))


def make_archive_day(
    line_no: int, name: str | None, day: date | None, **overrides: object
) -> dict:
    """Build an archive row that defaults to ideal weather."""
    return {
        "line_no": line_no,
        "name": name,
        "datetime": day,
        "tempmax": 30.0,
        "tempmin": 20.0,
        "temp": 25.0,
        "humidity": 50.0,
        "precip": 0.0,
        "windspeed": 10.0,
        "cloudcover": 20.0,
        "visibility": 10.0,
        "conditions": "Sunny",
        "description": "Fine all day.",
        **overrides,
    }


def make_daily_line(city: str, day: date, temp: object = 25.0) -> str:
    return f"{city},{day} 06:00:00,{noon(day)},{temp},20.0,30.0,50,0,3.0,10.0,sunny,24"


def make_daily_file(run_date: date, name: str, content: str | None) -> dict:
    return {"path": f"raw/{run_date}/{name}", "run_date": run_date, "content": content}


def make_geocode_response(response_id: int, city: str, payload: object) -> dict:
    """Build a geocode response from raw payload text or a single ``(lat, lon)`` candidate."""
    if isinstance(payload, tuple):
        payload = json.dumps([{"name": city, "lat": payload[0], "lon": payload[1]}])
    fetched_at = datetime(2025, 7, 18)
    return {
        "response_id": response_id,
        "city": city,
        "fetched_at": fetched_at,
        "payload": payload,
    }


def make_forecast_entry(
    temp: object = 25.0, humidity: object = 50, speed: object = 3.0, **overrides: object
) -> dict:
    """Build the payload entry for one forecast interval."""
    return {
        "dt": 1752883200,
        "main": {"temp": temp, "humidity": humidity},
        "wind": {"speed": speed},
        "weather": [{"description": "sunny"}],
        **overrides,
    }


def forecast(
    response_id: int,
    coords: tuple[float, float],
    run_date: date,
    payload: object,
    **overrides: object,
) -> dict:
    """Build a forecast response from raw payload text or a list of entries."""
    return {
        "response_id": response_id,
        "lat": coords[0],
        "lon": coords[1],
        "run_date": run_date,
        "fetched_at": datetime.combine(run_date, time(1, 30)),
        "payload": (
            json.dumps({"list": payload}) if isinstance(payload, list) else payload
        ),
        **overrides,
    }


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
