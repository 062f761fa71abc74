"""Parse historical archive downloads and convert them to raw observations.

Downloads come in as CSV lines (``path``, ``row_no``, ``header``, ``line``), where the header
itself is line 0; see ``fairdays.sources.csv_files``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    substring_index,
    when,
)

from fairdays import schemas
from fairdays.functions.csv_text import get_fields_by_name, split_fields, cast_to_schema
from fairdays.functions.evaluation import evaluate_once
from fairdays.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, round_to_int
from fairdays.functions.times import at_noon, extraction_timestamp, try_date
from fairdays.operators.scoring import replace_nan_with_null

# Maps archive column names to raw column names, for columns that only need renaming.
ARCHIVE_COLUMN_MAPPING = {
    "name": "city",
    "temp": "avg_temp",
    "tempmin": "min_temp",
    "tempmax": "max_temp",
    "precip": "precipitation",
    "windspeed": "wind_speed",
    "line_no": "row_id",
}
HOURLY_SAMPLES = 24


def parse_archive_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into a typed archive row, matching columns by header name."""
    raw_values = get_fields_by_name(col("header"), col("fields"), schemas.ARCHIVE.names)
    aligned_df = _with_fields(lines_df.filter("row_no > 0")).withColumn(
        "texts", raw_values
    )
    return aligned_df.select(
        "path", "row_no", *cast_to_schema(col("texts"), schemas.ARCHIVE)
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each file's columns and count present and missing values."""
    cells_df = (
        _with_fields(lines_df)
        .select(
            "path",
            "row_no",
            "fields",
            posexplode("header").alias("index", "column_name"),
        )
        .withColumn("text", get("fields", "index"))
    )
    text = col("text")
    cell_type = (
        when((col("row_no") == 0) | text.isNull() | text.isin("", "NaN"), None)
        .when(text.rlike(rf"^{INTEGER_PATTERN}\z"), "bigint")
        .when(text.rlike(rf"^{DECIMAL_PATTERN}\z"), "double")
        .when(try_date(text).isNotNull(), "date")
        .otherwise("string")
    )
    value_count = count("kind")

    def all_types_in(*type_names: str) -> Column:
        return count_if(col("kind").isin(*type_names)) == value_count

    inferred_type = (
        when(value_count == 0, "empty")
        .when(all_types_in("bigint"), "bigint")
        .when(all_types_in("bigint", "double"), "double")
        .when(all_types_in("date"), "date")
        .otherwise("string")
    )
    return (
        cells_df.withColumn("kind", cell_type)
        .groupBy("path", (col("index") + 1).alias("position"), "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            value_count.alias("values_seen"),
            (F.max("row_no") - value_count).alias("missing"),
        )
    )


def conform_to_raw_schema(
    archive_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Convert the archive to the raw schema shared with the daily feed. No rows are dropped.

    Only the first of a day's comma-separated condition labels is kept.
    """
    schemas.require_columns(archive_df, schemas.REQUIRED_IN_ARCHIVE, "The archive")
    derived_columns = {
        "extracted_at": extraction_timestamp(as_of),
        "observed_at": at_noon(col("datetime")),
        "humidity": round_to_int(col("humidity")),
        "conditions": substring_index("conditions", ",", 1),
        "interval_count": lit(HOURLY_SAMPLES),
        "source": lit("archive"),
    }
    converted_df = (
        replace_nan_with_null(archive_df)
        .withColumns(derived_columns)
        .withColumnsRenamed(ARCHIVE_COLUMN_MAPPING)
    )
    return schemas.conform_to_schema(converted_df, schemas.STORED_RAW)


def _with_fields(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("fields", evaluate_once(split_fields(col("line"))))
