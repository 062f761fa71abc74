"""Flatten, validate and aggregate landed forecasts into raw observations.

Each payload is aggregated in the task that reads it. Only the small result is shuffled, and only
after the responses have been deduplicated to one per location and run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from fairdays import schemas
from fairdays.functions.evaluation import evaluate_once
from fairdays.functions.numbers import ordered_sum, round_to_int, round_to_tenth
from fairdays.functions.times import at_noon, from_unix_seconds
from fairdays.operators.dedup import keep_last
from fairdays.operators.geocodes import COORDINATE_COLUMNS
from fairdays.operators.joins import lookup, salted_join
from fairdays.operators.payloads import parse_payload
from fairdays.schemas import DOUBLE, STRING, layout

FORECAST_SOURCE = "forecast"
INTERVAL_HOURS = 3

# The feed omits visibility in clear conditions, which it defines as this many metres.
CLEAR_VISIBILITY_M = 10000.0

_FORECAST_ENTRY_SCHEMA = layout(
    dt=DOUBLE,
    main=layout(temp=DOUBLE, humidity=DOUBLE),
    wind=layout(speed=DOUBLE),
    rain=layout(**{"3h": DOUBLE}),
    visibility=DOUBLE,
    weather=ArrayType(layout(description=STRING)),
)
FORECAST_BODY_SCHEMA = layout(list=ArrayType(_FORECAST_ENTRY_SCHEMA))


@dataclass(frozen=True)
class RollupOptions:
    """Options for aggregating a forecast into an observation.

    The defaults match the rows already in the history: 72 hours, with wind left in m/s.
    ``RollupOptions(8, 3.6)`` covers 24 hours and converts wind to km/h, as in the archive.
    """

    max_intervals: int = 24
    wind_factor: float = 1.0

    def __post_init__(self) -> None:
        if self.max_intervals < 1 or not self.wind_factor > 0:
            raise ValueError(
                "The number of intervals and the wind factor must be positive"
            )

    @property
    def rain_hours(self) -> int:
        """Number of hours the precipitation total covers when all intervals are present."""
        return INTERVAL_HOURS * self.max_intervals


DEFAULT_ROLLUP = RollupOptions()


def with_intervals(
    responses_df: DataFrame, options: RollupOptions = DEFAULT_ROLLUP
) -> DataFrame:
    """Add ``well_formed`` and ``intervals``, the requested entries flattened with defaults filled."""

    def flatten_entry(entry: Column) -> Column:
        return struct(
            entry["dt"].alias("dt"),
            entry["main"]["temp"].alias("temp"),
            entry["main"]["humidity"].alias("humidity"),
            entry["wind"]["speed"].alias("wind_speed"),
            coalesce(entry["rain"]["3h"], lit(0.0)).alias("rain"),
            (coalesce(entry["visibility"], lit(CLEAR_VISIBILITY_M)) / 1000).alias(
                "visibility"
            ),
            get(entry["weather"], 0)["description"].alias("description"),
        )

    intervals = evaluate_once(
        transform(F.slice("body.list", 1, options.max_intervals), flatten_entry)
    )
    return (
        parse_payload(responses_df, FORECAST_BODY_SCHEMA)
        .withColumn("intervals", intervals)
        .drop("body")
    )


def parse_distinct_responses(responses_df: DataFrame) -> DataFrame:
    """Apply ``with_intervals`` and deduplicate responses. Parsing first keeps the shuffle small."""
    return keep_last(with_intervals(responses_df), ["response_id"], ["fetched_at"])


def explode_intervals(parsed_df: DataFrame) -> DataFrame:
    """Explode each parsed response into one row per interval."""
    metadata_columns = ["response_id", *COORDINATE_COLUMNS, "run_date", "fetched_at"]
    return parsed_df.select(*metadata_columns, posexplode("intervals")).select(
        *metadata_columns,
        (col("pos") + 1).alias("position"),
        from_unix_seconds(col("col.dt")).alias("forecast_at"),
        "col.*",
    )


def validate_and_roll_up(
    responses_df: DataFrame,
    locations_df: DataFrame,
    options: RollupOptions = DEFAULT_ROLLUP,
    broadcast_locations: bool = False,
) -> DataFrame:
    """Add either a rejection ``reason`` or the aggregated ``weather`` to each response.

    Only rejected responses keep their payload. Set ``broadcast_locations`` only after checking that
    the locations are small enough to broadcast. Otherwise unknown locations are identified first,
    using just the responses' coordinates, to avoid shuffling payloads.
    """
    known_df = locations_df.select(*COORDINATE_COLUMNS).distinct()
    join_keys = list(COORDINATE_COLUMNS)
    if broadcast_locations:
        flags_df = broadcast(known_df.withColumn("unknown_place", lit(False)))
        joined_df = responses_df.join(flags_df, join_keys, "left").fillna(
            True, "unknown_place"
        )
    else:
        unknown_df = (
            responses_df.select(*COORDINATE_COLUMNS)
            .distinct()
            .join(known_df, join_keys, "left_anti")
        )
        flags_df = unknown_df.withColumn("unknown_place", lit(True))
        joined_df = lookup(
            responses_df,
            flags_df,
            COORDINATE_COLUMNS,
            spread_by=["response_id"],
            how="left",
        )
    validated_df = with_intervals(joined_df, options).withColumn(
        "reason", _rejection_reason()
    )
    is_valid = col("reason").isNull()
    return validated_df.withColumn("payload", when(~is_valid, col("payload"))).select(
        *schemas.REJECTED_FORECASTS.names,
        when(is_valid, _rollup(options)).alias("weather"),
    )


def get_rejected_responses(validated_df: DataFrame) -> DataFrame:
    """Return the distinct rejected responses with their payload and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").drop("weather").distinct()


def raw_observations(
    validated_df: DataFrame, locations_df: DataFrame, broadcast_locations: bool = False
) -> DataFrame:
    """Return the latest valid forecast per city and run date, across all the city's locations."""
    valid_df = validated_df.filter("reason IS NULL")
    latest_df = keep_last(valid_df, [*COORDINATE_COLUMNS, "run_date"], ["response_id"])
    if broadcast_locations:
        city_forecasts_df = latest_df.join(
            broadcast(locations_df), list(COORDINATE_COLUMNS)
        )
    else:
        city_forecasts_df = salted_join(
            locations_df, latest_df, COORDINATE_COLUMNS, spread_by=["city"]
        )
    return keep_last(city_forecasts_df, ["city", "run_date"], ["response_id"]).select(
        "city",
        col("fetched_at").alias("extracted_at"),
        at_noon(col("run_date")).alias("observed_at"),
        "weather.*",
        "run_date",
        lit(FORECAST_SOURCE).alias("source"),
        col("response_id").alias("row_id"),
    )


def _rejection_reason() -> Column:
    measures = concat("intervals.temp", "intervals.humidity", "intervals.wind_speed")
    return (
        when(col("payload").isNull(), "no_payload")
        .when(~col("well_formed"), "malformed")
        .when(get("intervals", 0).isNull(), "no_intervals")
        .when(exists(measures, lambda value: value.isNull()), "missing_measure")
        .when(get("intervals.description", 0).isNull(), "missing_label")
        .when(col("unknown_place"), "unknown_place")
    )


def _rollup(options: RollupOptions) -> Column:
    interval_count = size("intervals")

    def mean(field_name: str) -> Column:
        return ordered_sum(col(f"intervals.{field_name}")) / interval_count

    return struct(
        round_to_tenth(mean("temp")).alias("avg_temp"),
        array_min("intervals.temp").alias("min_temp"),
        array_max("intervals.temp").alias("max_temp"),
        round_to_int(mean("humidity")).alias("humidity"),
        round_to_tenth(ordered_sum(col("intervals.rain"))).alias("precipitation"),
        round_to_tenth(mean("wind_speed") * options.wind_factor).alias("wind_speed"),
        round_to_tenth(mean("visibility")).alias("visibility"),
        get("intervals.description", 0).alias("conditions"),
        interval_count.alias("interval_count"),
        lit(float(options.wind_factor)).alias("wind_factor"),
        lit(options.rain_hours).alias("rain_hours"),
    )
