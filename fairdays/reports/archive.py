"""Profiling reports for the unprocessed archive."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    zeroifnull,
)

from fairdays import schemas
from fairdays.functions.numbers import format_percent_label
from fairdays.operators.ordering import with_global_row_number, with_running_total
from fairdays.operators.scoring import replace_nan_with_null
from fairdays.reports import profile
from fairdays.runtime import checkpoint


def summary(archive: DataFrame) -> DataFrame:
    """Return one row with the archive's size, date range and missing value counts."""
    missing_per_row = replace_nan_with_null(archive).select(
        "name", "conditions", "datetime", _count_missing_cells().alias("missing")
    )
    pre_aggregated = missing_per_row.groupBy("name", "conditions").agg(
        count("*").alias("rows"),
        F.min("datetime").alias("first_date"),
        F.max("datetime").alias("last_date"),
        F.sum("missing").alias("missing"),
        count_if(col("missing") > 0).alias("incomplete"),
    )
    return pre_aggregated.agg(
        zeroifnull(F.sum("rows")).alias("row_count"),
        lit(len(schemas.ARCHIVE)).alias("column_count"),
        count_distinct("name").alias("city_count"),
        count_distinct("conditions").alias("label_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        zeroifnull(F.sum("missing")).alias("missing_cells"),
        zeroifnull(F.sum("incomplete")).alias("incomplete_rows"),
    )


def preview(archive: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows of the archive, ordered by line number."""
    return replace_nan_with_null(archive).orderBy("line_no").limit(num_rows)


def column_types(archive: DataFrame) -> DataFrame:
    """Return the name and data type of each archive column."""
    return profile.column_types(archive.drop("line_no"))


def missing_values(archive: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    return profile.null_counts(replace_nan_with_null(archive).drop("line_no"))


def null_mask(archive: DataFrame) -> DataFrame:
    """Flag and count the null or NaN values in each row."""
    return replace_nan_with_null(archive).select(
        "line_no",
        *(isnull(name).alias(f"{name}_missing") for name in schemas.ARCHIVE.names),
        _count_missing_cells().alias("missing_count"),
    )


def city_counts(archive: DataFrame) -> DataFrame:
    """Rank cities by row count; rows beyond the distinct days come from overlapping downloads."""
    per_day = archive.filter("name IS NOT NULL").groupBy("name", "datetime").count()
    per_city = per_day.groupBy("name").agg(
        F.sum("count").alias("row_count"),
        count("datetime").alias("distinct_days"),
        F.min("datetime").alias("first_date"),
        F.max("datetime").alias("last_date"),
    )
    return with_global_row_number(per_city, [desc("row_count"), "name"])


def temperature_series(archive: DataFrame, city: str | None = None) -> DataFrame:
    """Return the temperatures of one city or all cities, numbered chronologically per city.

    Duplicate days are kept, so a city's series is unbounded in size and is numbered in chunks.
    """
    city_filter = col("name").isNotNull() if city is None else col("name") == city
    readings = replace_nan_with_null(
        archive.filter(city_filter).select("line_no", "name", "datetime", "temp")
    )
    order_by = [asc_nulls_last("datetime"), "line_no"]
    return with_running_total(readings, ["name"], order_by, lit(1), "position")


def condition_shares(archive: DataFrame) -> DataFrame:
    """Return each full (unsplit) condition label's share of labelled rows, with its legend text."""
    labelled = archive.filter("conditions IS NOT NULL")
    counts = checkpoint(
        labelled.groupBy("conditions").agg(count("*").alias("row_count"))
    )
    percent = col("row_count") / counts.agg(F.sum("row_count")).scalar() * 100
    return (
        with_global_row_number(counts, [desc("row_count"), "conditions"])
        .withColumn("percent", percent)
        .select(
            "conditions",
            "row_count",
            "percent",
            format_percent_label(col("conditions"), col("percent")).alias("legend"),
            col("position").cast("int"),
        )
    )


def _count_missing_cells() -> Column:
    return reduce(add, (isnull(name).cast("int") for name in schemas.ARCHIVE.names))
