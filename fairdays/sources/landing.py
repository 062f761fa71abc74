"""Readers for the raw inputs that the feeds deliver to the landing directory."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, col, explode, lit
from pyspark.sql.types import StructType

from fairdays import filesystem, schemas
from fairdays.operators.archive import parse_archive_lines
from fairdays.operators.ordering import with_global_row_number
from fairdays.operators.star import CITY, CONDITIONS, DATE, Dimension
from fairdays.runtime import limit_input_split_size
from fairdays.sources import csv_files

_KNOWN_MEMBERS = {
    CITY: ("known_cities", schemas.DIM_CITY),
    DATE: ("known_dates", schemas.DATE_KEYS),
    CONDITIONS: ("known_conditions", schemas.DIM_CONDITIONS),
}


def read_parquet_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_cols: Iterable[str] | None = None,
) -> DataFrame:
    """Read Parquet with ``schema``, failing if any of ``required_cols`` (default: all) is missing.

    Without this check, an explicit schema would silently read a missing column as null.
    """
    limit_input_split_size(spark)
    schemas.require_columns(
        spark.read.parquet(path), required_cols or schema.names, path
    )
    return spark.read.schema(schema).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the combined archive: as Parquet if ``path`` ends in ``.parquet``, otherwise as CSV."""
    if path.rstrip("/").endswith(".parquet"):
        required_cols = ["line_no", *schemas.REQUIRED_IN_ARCHIVE]
        return read_parquet_with_schema(
            spark, path, schemas.ARCHIVE_DAYS, required_cols
        )

    lines_df = csv_files.read_lines(spark, path)
    known_headers = explode(array_intersect("header", lit(schemas.ARCHIVE.names)))
    found_cols = {
        row[0]
        for row in lines_df.filter("row_no = 0")
        .select(known_headers)
        .distinct()
        .collect()
    }
    archive_df = parse_archive_lines(lines_df)
    missing_cols = set(schemas.ARCHIVE.names) - found_cols
    schemas.require_columns(
        archive_df.drop(*missing_cols), schemas.REQUIRED_IN_ARCHIVE, path
    )
    return with_global_row_number(archive_df, ["path", "row_no"], "line_no").select(
        *schemas.ARCHIVE_DAYS.names
    )


@dataclass(frozen=True)
class Landing:
    """A landing directory that stores each input as ``<name>.parquet``.

    CSV downloads may instead be stored as plain files, in ``archive/*.csv`` and
    ``raw/<run date>/*``.
    """

    spark: SparkSession
    root: str

    def observations(self) -> DataFrame:
        """Read the raw observations extracted from both feeds."""
        return self._observations("observations")

    def station_observations(self) -> DataFrame:
        """Read the raw long-term archive series for additional stations."""
        return self._observations("station_observations")

    def archive(self) -> DataFrame:
        """Read the combined archive, including each row's ``line_no``."""
        has_parquet = self._has("archive_days")
        return read_archive(
            self.spark,
            self._path("archive_days") if has_parquet else f"{self.root}/archive",
        )

    def archive_lines(self) -> DataFrame:
        """Read the lines of the archive downloads that have not been combined yet."""
        if self._has("archive_shards"):
            return csv_files.unpack_lines(
                self._read("archive_shards", schemas.ARCHIVE_SHARDS)
            )
        return csv_files.read_lines(self.spark, f"{self.root}/archive")

    def daily_files(self, run_dates: Sequence[date] | None = None) -> DataFrame:
        """Read the daily CSV files for ``run_dates`` (default: all runs)."""
        if self._has("raw_files"):
            return _filter_by_run_dates(
                self._read("raw_files", schemas.RAW_FILES), run_dates
            )
        date_pattern = (
            r"\d{4}-\d\d-\d\d" if run_dates is None else "|".join(map(str, run_dates))
        )
        names = filesystem.list_names(self.spark, f"{self.root}/raw")
        run_dirs = [
            f"{self.root}/raw/{name}"
            for name in names
            if re.fullmatch(date_pattern, name)
        ]
        if not run_dirs:
            return schemas.empty_dataframe(self.spark, schemas.RAW_FILES)
        return csv_files.read_run_folders(self.spark, run_dirs)

    def geocodes(self) -> DataFrame:
        """Read the geocoding responses."""
        return self._read("geocode_responses", schemas.GEOCODE_RESPONSES)

    def forecasts(self, run_dates: Sequence[date] | None = None) -> DataFrame:
        """Read the forecast responses for ``run_dates`` (default: all runs)."""
        return _filter_by_run_dates(
            self._read("forecast_responses", schemas.FORECAST_RESPONSES), run_dates
        )

    def known_members(self, dimension: Dimension) -> DataFrame:
        """Read the surrogate keys that earlier loads assigned to a dimension's members."""
        return self._read(*_KNOWN_MEMBERS[dimension])

    def _observations(self, name: str) -> DataFrame:
        required_cols = ["row_id", *schemas.REQUIRED_FOR_SCORING]
        return read_parquet_with_schema(
            self.spark, self._path(name), schemas.OBSERVATIONS, required_cols
        )

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _has(self, name: str) -> bool:
        return filesystem.exists(self.spark, self._path(name))

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_parquet_with_schema(self.spark, self._path(name), schema)


def _filter_by_run_dates(df: DataFrame, run_dates: Sequence[date] | None) -> DataFrame:
    return df if run_dates is None else df.filter(col("run_date").isin(list(run_dates)))
