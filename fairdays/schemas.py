"""Schemas for all inputs and stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT, BIGINT = IntegerType(), LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def layout(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by ``columns``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Reusable field groups.
MEASURES = layout(
    avg_temp=DOUBLE,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
    humidity=INT,
    precipitation=DOUBLE,
    wind_speed=DOUBLE,
    visibility=DOUBLE,
)
CALENDAR = layout(year=INT, month=INT, day=INT, season=STRING)
FLAGS = layout(
    ideal_temp=BOOLEAN, low_wind=BOOLEAN, low_rain=BOOLEAN, good_visibility=BOOLEAN
)
COMFORT = layout(FLAGS, score=INT, recommended=BOOLEAN)
OBSERVATION = layout(
    layout(city=STRING, extracted_at=TIMESTAMP, observed_at=TIMESTAMP),
    MEASURES,
    conditions=STRING,
)
RAW = layout(OBSERVATION, interval_count=INT)
SCORED = layout(OBSERVATION, CALENDAR, COMFORT)
ARCHIVE = layout(
    name=STRING,
    datetime=DATE,
    tempmax=DOUBLE,
    tempmin=DOUBLE,
    temp=DOUBLE,
    humidity=DOUBLE,
    precip=DOUBLE,
    windspeed=DOUBLE,
    cloudcover=DOUBLE,
    visibility=DOUBLE,
    conditions=STRING,
    description=STRING,
)

# Row lineage: the daily run (null for the archive), the source file or feed, and the row's
# position in that source. Sorting by these columns gives delivery order.
LINEAGE = layout(run_date=DATE, source=STRING, row_id=BIGINT)

# Unit metadata: the factor applied to the wind speed in m/s, and the precipitation accumulation
# period in hours. Null means the feed's default units; see ``functions.units``.
UNITS = layout(wind_factor=DOUBLE, rain_hours=INT)

HISTORY_KEY = ("city", "observed_at")
FACT_KEY = ("city_id", "date_id")

# The same key columns as sort orders, date first so that rows are clustered by month.
HISTORY_ORDER = ("observed_at", "city")
FACT_ORDER = ("date_id", "city_id")

# Landing zone inputs. Observation timestamps arrive as strings.
UNPARSED = layout(
    layout(city=STRING, extracted_at=STRING, observed_at=STRING),
    MEASURES,
    conditions=STRING,
    interval_count=INT,
)
OBSERVATIONS = layout(layout(row_id=BIGINT, run_date=DATE), UNPARSED)
ARCHIVE_DAYS = layout(layout(line_no=BIGINT), ARCHIVE)
ARCHIVE_SHARDS = layout(path=STRING, content=STRING)
RAW_FILES = layout(path=STRING, run_date=DATE, content=STRING)
GEOCODE_RESPONSES = layout(
    response_id=BIGINT, city=STRING, fetched_at=TIMESTAMP, payload=STRING
)
FORECAST_RESPONSES = layout(
    response_id=BIGINT,
    lat=DOUBLE,
    lon=DOUBLE,
    run_date=DATE,
    fetched_at=TIMESTAMP,
    payload=STRING,
)

# An input is rejected if it lacks a required column. Other missing columns are filled with null.
REQUIRED_FOR_SCORING = (
    "city",
    "observed_at",
    "avg_temp",
    "precipitation",
    "wind_speed",
)
REQUIRED_IN_HISTORY = ("city", "observed_at", "avg_temp", "precipitation")
REQUIRED_IN_ARCHIVE = tuple(
    name for name in ARCHIVE.names if name not in ("cloudcover", "description")
)

# Stored tables. ``period`` is the partition column: the first day of the observation month.
STORED_RAW = layout(RAW, LINEAGE, UNITS)
STORED_SCORED = layout(SCORED, LINEAGE, UNITS)
HISTORY = layout(STORED_SCORED, period=DATE)
PLACES = layout(city=STRING, lat=DOUBLE, lon=DOUBLE, response_id=BIGINT)
LOOKUP_CHECKSUMS = layout(first_id=BIGINT, lookups=BIGINT, checksum=BIGINT)
DIM_CITY = layout(city_id=BIGINT, city_name=STRING)
DATE_KEYS = layout(date_id=BIGINT, full_date=TIMESTAMP)
DIM_DATE = layout(DATE_KEYS, CALENDAR)
DIM_CONDITIONS = layout(condition_id=BIGINT, condition_name=STRING)
FACT_IDS = layout(city_id=BIGINT, date_id=BIGINT, condition_id=BIGINT)
FACT = layout(FACT_IDS, MEASURES, COMFORT)
STORED_FACT = layout(FACT, run_date=DATE, row_id=BIGINT, load_no=INT, period=DATE)
LOAD_STATE = layout(load_no=INT, schema_version=STRING, last_processed_date=DATE)
REJECTED_FORECASTS = layout(FORECAST_RESPONSES, reason=STRING)
SKIPPED_FILES = layout(path=STRING, run_date=DATE, status=STRING, missing=STRING)
QUARANTINED_ROWS = layout(OBSERVATIONS, rules=ArrayType(STRING))

# Maps each column to the French CSV header used by the daily files and existing dashboards.
FRENCH_HEADERS = {
    "city": "ville",
    "extracted_at": "date_extraction",
    "observed_at": "date_observation",
    "avg_temp": "temperature_moy",
    "min_temp": "temp_min",
    "max_temp": "temp_max",
    "humidity": "humidite_moy",
    "precipitation": "precipitation",
    "wind_speed": "vent_moyen",
    "visibility": "visibilite_moy",
    "conditions": "conditions",
    "interval_count": "nb_intervalles",
    "year": "annee",
    "month": "mois",
    "day": "jour",
    "season": "saison",
    "ideal_temp": "temp_ideale",
    "low_wind": "peu_vent",
    "low_rain": "peu_pluie",
    "good_visibility": "bonne_visibilite",
    "score": "score_meteo",
    "recommended": "periode_recommandee",
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or fail fast if any of ``required_cols`` is missing."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{source_name} lacks required columns: {', '.join(missing_cols)}"
        )
    return df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema`` by name, filling missing ones with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_cols else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame; ``limit(0)`` lets the optimiser prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)
