"""Resolve city coordinates from landed geocoding lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, max_by, when
from pyspark.sql.types import ArrayType

from fairdays.operators.dedup import keep_last
from fairdays.operators.payloads import parse_payload
from fairdays.schemas import DOUBLE, layout

COORDINATE_COLUMNS = ("lat", "lon")
CANDIDATES_SCHEMA = ArrayType(layout(lat=DOUBLE, lon=DOUBLE))


def extract_first_candidates(lookups_df: DataFrame) -> DataFrame:
    """Extract each lookup's first candidate. Both coordinates are null if either is missing."""
    first_candidate = get("body", 0)
    has_coordinates = (
        first_candidate["lat"].isNotNull() & first_candidate["lon"].isNotNull()
    )
    return (
        parse_payload(lookups_df, CANDIDATES_SCHEMA)
        .withColumn("place", when(has_coordinates, first_candidate))
        .select("response_id", "city", "place.lat", "place.lon")
    )


def get_successful_lookups(lookups_df: DataFrame) -> DataFrame:
    """Return the successful lookups with their coordinates."""
    return extract_first_candidates(lookups_df).filter("lat IS NOT NULL")


def get_all_locations(lookups_df: DataFrame) -> DataFrame:
    """Return every location each city has resolved to. A forecast for any applies to the city."""
    return (
        get_successful_lookups(lookups_df)
        .select("city", *COORDINATE_COLUMNS)
        .distinct()
    )


def get_latest_locations(lookups_df: DataFrame) -> DataFrame:
    """Return the location from each city's latest successful lookup."""
    return keep_last(
        get_successful_lookups(lookups_df), ["city"], ["response_id"]
    ).select("city", *COORDINATE_COLUMNS)


def summarize_lookups(lookups_df: DataFrame) -> DataFrame:
    """Return each city's latest location and its counts of responses, failures and locations."""
    location_stats_df = (
        extract_first_candidates(lookups_df)
        .distinct()
        .groupBy("city", *COORDINATE_COLUMNS)
        .agg(count("*").alias("responses"), F.max("response_id").alias("latest"))
    )
    is_resolved = col("lat").isNotNull()
    return location_stats_df.groupBy("city").agg(
        *(
            max_by(name, when(is_resolved, col("latest"))).alias(name)
            for name in COORDINATE_COLUMNS
        ),
        F.sum("responses").alias("responses"),
        F.sum(when(is_resolved, 0).otherwise(col("responses"))).alias("failures"),
        count_if(is_resolved).alias("places"),
    )
