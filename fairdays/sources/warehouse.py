"""Warehouse table definitions and their paths under a single root directory."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from enum import StrEnum, auto
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fairdays import filesystem, schemas
from fairdays.operators.scoring import clean_observations, score
from fairdays.operators.star import CONDITIONS, DIMENSIONS, Dimension, join_dimensions
from fairdays.options import DailyOptions
from fairdays.runtime import limit_input_split_size, new_scratch_path
from fairdays.sources.tables import DatePartitionedTable, Table


class Feed(StrEnum):
    """Input sources for a daily run."""

    OBSERVATIONS = auto()
    FORECASTS = auto()
    FILES = auto()


@dataclass(frozen=True)
class ScoredRuns:
    """Scored daily runs. Feeds share run dates, so each feed overwrites only its own table."""

    of: Mapping[Feed, DatePartitionedTable]

    def partitions(self) -> list[date]:
        """Return the distinct run dates across all feeds, in ascending order."""
        return sorted(
            {run_date for table in self.of.values() for run_date in table.partitions()}
        )

    def read(
        self, run_dates: Sequence[date] | None = None, feeds: Iterable[Feed] = Feed
    ) -> DataFrame:
        """Read the rows for the given run dates and feeds (all by default)."""
        tables = [self.of[feed] for feed in feeds]
        dfs = (
            t.read() if run_dates is None else t.read_partitions(run_dates)
            for t in tables
        )
        return reduce(DataFrame.unionByName, dfs)


class Warehouse:
    """The tables maintained by the jobs, and the ``options`` every job uses to load them.

    If ``options`` is omitted, the last saved options are used, falling back to the defaults.
    """

    def __init__(
        self, spark: SparkSession, root: str, options: DailyOptions | None = None
    ):
        limit_input_split_size(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._options_file = f"{self.root}/options.json"
        self.options = options or DailyOptions.from_json(
            filesystem.read_text_file(spark, self._options_file)
        )

        self.places = self.table("raw/places", schemas.PLACES)
        self.lookups_read = self.table("raw/lookups_read", schemas.LOOKUP_CHECKSUMS)
        self.raw_archive = self.table("raw/archive", schemas.STORED_RAW)
        self.raw_runs = self.dated_table("raw/runs", schemas.STORED_RAW)
        self.scored_archive = self.table("scored/archive", schemas.STORED_SCORED)
        self.scored_runs = ScoredRuns(
            {
                feed: self.dated_table(f"scored/{feed}", schemas.STORED_SCORED)
                for feed in Feed
            }
        )
        self.history = self.dated_table(
            "history", schemas.HISTORY, "period", ["observed_at"]
        )

        self.dimensions = {
            dim: self.table(f"star/{dim.name}", dim.schema) for dim in DIMENSIONS
        }
        self.facts = self.dated_table(
            "star/fact_weather", schemas.STORED_FACT, "period"
        )
        self.load_state = self.table("star/load_state", schemas.LOAD_STATE)

        self.rejected_forecasts = self.dated_table(
            "quarantine/forecasts", schemas.REJECTED_FORECASTS
        )
        self.skipped_files = self.dated_table("quarantine/files", schemas.SKIPPED_FILES)
        self.quarantined_rows = self.table(
            "quarantine/observations", schemas.QUARANTINED_ROWS
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def save_options(self) -> None:
        """Persist the current options for subsequent jobs to use."""
        filesystem.write_text_file(
            self.spark, self._options_file, json.dumps(self.options.as_dict())
        )

    def scored(self, raw_df: DataFrame) -> DataFrame:
        """Clean and score raw observations using the warehouse options."""
        return score(
            clean_observations(raw_df, self.options.time_pattern), self.options.rules
        )

    def table(self, name: str, schema: StructType) -> Table:
        """Return the table ``name`` under the warehouse root."""
        return Table(self.spark, f"{self.root}/{name}", schema)

    def dated_table(
        self,
        name: str,
        schema: StructType,
        partition_col: str = "run_date",
        sort_by: Sequence[str] = (),
    ) -> DatePartitionedTable:
        """Return the date-partitioned table ``name`` under the warehouse root."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/{name}", schema, partition_col, sort_by
        )

    def save_report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Overwrite the report table ``name`` and return the stored rows."""
        table = self.table(f"reports/{name}", report_df.schema)
        table.overwrite(report_df)
        return table.read()

    def history_from(self, start_date: date) -> DataFrame:
        """Read history rows observed on or after ``start_date``, pruning earlier data.

        Filters on integer columns because Parquet row group skipping does not apply to
        TIMESTAMP_NTZ predicates.
        """
        periods = self.history.partitions(since=start_date.replace(day=1))
        predicate = f"year > {start_date.year} OR month > {start_date.month} OR day >= {start_date.day}"
        return self.history.read_partitions(periods).filter(predicate)

    def members(self, *dimensions: Dimension) -> dict[Dimension, DataFrame]:
        """Read the given dimension tables (all three by default), prepared for joining."""
        return {
            dim: self.dimensions[dim].read_for_join()
            for dim in dimensions or DIMENSIONS
        }

    def salted_dimensions(self) -> list[Dimension]:
        """Return the dimensions that need a salted join.

        Only the conditions dimension does, once it is too large to broadcast. The fact table is
        not skewed by city or date.
        """
        return [] if self.dimensions[CONDITIONS].is_small() else [CONDITIONS]

    def star(self, *dimensions: Dimension) -> DataFrame:
        """Join the fact table to the given dimensions (all three by default)."""
        return join_dimensions(
            self.facts.read(), self.members(*dimensions), self.salted_dimensions()
        )
