"""Streaming versions of the daily steps: extraction, cleaning, and history and star schema loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fairdays import schemas
from fairdays.operators import daily_files, forecasts
from fairdays.operators.scoring import with_period
from fairdays.plans.runs import RAW_KEY, resolve_city_locations
from fairdays.plans.star import refresh_facts
from fairdays.runtime import run_concurrently, staged
from fairdays.schemas import HISTORY_KEY, LINEAGE
from fairdays.sources.landing import Landing
from fairdays.sources.warehouse import Warehouse
from fairdays.streaming.base import StreamJob


class HistoryStream(StreamJob):
    """Scores raw observations and upserts them into history, keeping the highest ``row_id`` per key."""

    name = "history"
    input_schema = schemas.OBSERVATIONS

    def apply(self, batch_df: DataFrame) -> None:
        scored_df = with_period(self.warehouse.scored(batch_df))
        self.warehouse.history.upsert(
            scored_df, HISTORY_KEY, ["row_id"], batch_wins=False
        )

    def result(self) -> DataFrame:
        return self.warehouse.history.read()


class DailyFileStream(StreamJob):
    """Scores daily CSV files and upserts them into history.

    Keeps the latest row per key, ordered by run date, path and line number.
    """

    name = "daily_files"
    input_schema = schemas.RAW_FILES

    def apply(self, batch_df: DataFrame) -> None:
        warehouse = self.warehouse
        with staged(daily_files.inspect_files(batch_df)) as inspected_df:
            skipped_df = inspected_df.filter(~daily_files.is_loaded())
            scored_df = warehouse.scored(daily_files.raw_observations(inspected_df))
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.skipped_files.upsert(skipped_df, ["path"], order=[]),
                lambda: warehouse.history.upsert(
                    with_period(scored_df), HISTORY_KEY, LINEAGE.names, batch_wins=False
                ),
            )

    def result(self) -> DataFrame:
        return self.warehouse.history.read()


class ForecastStream(StreamJob):
    """Aggregates forecast responses into raw observations.

    Keeps the valid response with the highest ID per key. Each micro-batch is joined to the geocode
    responses available in ``landing`` when it is processed.
    """

    name = "forecasts"
    input_schema = schemas.FORECAST_RESPONSES

    def __init__(self, warehouse: Warehouse, landing: Landing):
        super().__init__(warehouse)
        self.landing = landing

    def apply(self, batch_df: DataFrame) -> None:
        warehouse = self.warehouse
        places_df = resolve_city_locations(self.landing.geocodes(), warehouse)
        can_broadcast = warehouse.places.is_small()
        with staged(
            forecasts.validate_and_roll_up(
                batch_df, places_df, warehouse.options.rollup, can_broadcast
            )
        ) as validated_df:
            rejected_df = forecasts.get_rejected_responses(validated_df)
            raw_df = forecasts.raw_observations(validated_df, places_df, can_broadcast)
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.rejected_forecasts.upsert(
                    rejected_df, ["response_id"], order=[]
                ),
                lambda: warehouse.raw_runs.upsert(
                    raw_df, RAW_KEY, ["row_id"], batch_wins=False
                ),
            )

    def result(self) -> DataFrame:
        return self.warehouse.raw_runs.read()


class StarStream(StreamJob):
    """Adds new dimension members and upserts facts, keeping the highest ``row_id`` per key."""

    name = "star"
    input_schema = schemas.OBSERVATIONS

    def apply(self, batch_df: DataFrame) -> None:
        refresh_facts(
            self.warehouse, self.warehouse.scored(batch_df), changes_win=False
        )

    def result(self) -> DataFrame:
        return self.warehouse.star()
