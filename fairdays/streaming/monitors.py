"""Reports that are updated incrementally with each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lead,
    month,
    row_number,
    window,
)

from fairdays import schemas
from fairdays.operators.dedup import merge_rows
from fairdays.operators.forecasts import DEFAULT_ROLLUP, with_intervals
from fairdays.operators.scoring import named, with_period
from fairdays.reports.travel import indicator_aggregates
from fairdays.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    layout,
)
from fairdays.sources.warehouse import Warehouse
from fairdays.streaming.base import StreamJob


class BestMonthsStream(StreamJob):
    """Maintains the share of recommended days per city and calendar month.

    The ``ledger`` state table stores the ``recommended`` flag per city and timestamp. Partitions
    affected by a batch are re-aggregated from it, so a correction retracts the row it replaces.
    The report sums these counts, one per city and year, without scanning other ledger partitions.
    """

    name = "best_months"
    input_schema = schemas.OBSERVATIONS

    LEDGER = layout(
        city=STRING,
        observed_at=TIMESTAMP,
        row_id=BIGINT,
        recommended=BOOLEAN,
        period=DATE,
    )
    COUNTS = layout(city=STRING, days=BIGINT, recommended_days=BIGINT, period=DATE)
    REPORT = layout(
        city=STRING, month=INT, days=BIGINT, recommended_days=BIGINT, share=DOUBLE
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.ledger = warehouse.dated_table(
            f"streams/{self.name}/ledger", self.LEDGER, "period"
        )
        self.counts = warehouse.dated_table(
            f"streams/{self.name}/counts", self.COUNTS, "period"
        )
        self.report = warehouse.table("reports/live/best_months", self.REPORT)

    def apply(self, batch_df: DataFrame) -> None:
        scored_df = with_period(named(self.warehouse.scored(batch_df)))
        affected_periods = self.ledger.upsert(
            scored_df, schemas.HISTORY_KEY, ["row_id"], batch_wins=False
        )
        months = {period.month for period in affected_periods}
        if not months:
            return
        count_cols = ("days", "recommended_days")
        ledger_df = self.ledger.read_partitions(affected_periods)
        counts_df = ledger_df.groupBy("city", "period").agg(
            *indicator_aggregates(*count_cols)
        )
        self.counts.replace_partitions(counts_df, affected_periods)

        same_month_periods = [
            period for period in self.counts.partitions() if period.month in months
        ]
        shares_df = (
            self.counts.read_partitions(same_month_periods)
            .groupBy("city", month("period").alias("month"))
            .agg(*(F.sum(name).alias(name) for name in count_cols))
            .withColumn("share", expr("recommended_days / days"))
        )
        self.report.update(
            lambda df: df.filter(~col("month").isin(months)).unionByName(shares_df)
        )

    def result(self) -> DataFrame:
        return self.report.read()


class CityStatusStream(StreamJob):
    """Maintains each city's latest observation, plus the timestamp and score of the previous one.

    Rows are never deleted, so the state only needs these two observations per city.
    """

    name = "city_status"
    input_schema = schemas.OBSERVATIONS

    LATEST = layout(
        city=STRING,
        observed_at=TIMESTAMP,
        avg_temp=DOUBLE,
        conditions=STRING,
        score=INT,
        row_id=BIGINT,
    )
    PREVIOUS = {
        "observed_at": "previous_at",
        "score": "previous_score",
        "row_id": "previous_id",
    }
    BOARD = layout(
        LATEST, previous_at=TIMESTAMP, previous_score=INT, previous_id=BIGINT
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.board = warehouse.table("reports/live/city_status", self.BOARD)

    def apply(self, batch_df: DataFrame) -> None:
        updates_df = named(self.warehouse.scored(batch_df)).select(*self.LATEST.names)
        self.board.update(lambda state_df: self._merged(state_df, updates_df))

    def result(self) -> DataFrame:
        return self.board.read().drop("row_id", "previous_id")

    def _merged(self, state_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        previous_df = state_df.filter("previous_at IS NOT NULL").select(
            "city",
            *(col(prev_name).alias(name) for name, prev_name in self.PREVIOUS.items()),
        )
        existing_df = state_df.select(*self.LATEST.names).unionByName(
            previous_df, allowMissingColumns=True
        )
        merged_df = merge_rows(
            existing_df, updates_df, schemas.HISTORY_KEY, ["row_id"], batch_wins=False
        )
        recency_window = Window.partitionBy("city").orderBy(desc("observed_at"))
        previous_cols = {
            prev_name: lead(name).over(recency_window)
            for name, prev_name in self.PREVIOUS.items()
        }
        latest_two_df = merged_df.withColumn(
            "age", row_number().over(recency_window)
        ).filter("age <= 2")
        return latest_two_df.withColumns(previous_cols).filter("age = 1")


class FetchHealthStream(StreamJob):
    """Maintains hourly counts of forecast responses, failures, incomplete forecasts and reruns.

    The ``ledger`` state table deduplicates responses. Date partitions affected by a batch are
    re-aggregated from it.
    """

    name = "fetch_health"
    input_schema = schemas.FORECAST_RESPONSES

    LEDGER = layout(
        response_id=BIGINT,
        run_date=DATE,
        fetched_at=TIMESTAMP,
        entries=INT,
        fetch_date=DATE,
    )
    COUNTS = layout(
        window_start=TIMESTAMP,
        responses=BIGINT,
        failures=BIGINT,
        short_lists=BIGINT,
        reruns=BIGINT,
        fetch_date=DATE,
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        ledger_name = f"streams/{self.name}/ledger"
        self.ledger = warehouse.dated_table(ledger_name, self.LEDGER, "fetch_date")
        self.counts = warehouse.dated_table(
            "reports/live/fetch_health", self.COUNTS, "fetch_date"
        )

    def apply(self, batch_df: DataFrame) -> None:
        responses_df = with_intervals(batch_df).selectExpr(
            "response_id",
            "run_date",
            "fetched_at",
            "coalesce(array_size(intervals), 0) AS entries",
            "CAST(fetched_at AS DATE) AS fetch_date",
        )
        affected_dates = self.ledger.upsert(responses_df, ["response_id"], order=[])
        entry_count = col("entries")
        hourly_counts_df = (
            self.ledger.read_partitions(affected_dates)
            .groupBy("fetch_date", window("fetched_at", "1 hour"))
            .agg(
                count("*").alias("responses"),
                count_if(entry_count == 0).alias("failures"),
                count_if(
                    entry_count.between(1, DEFAULT_ROLLUP.max_intervals - 1)
                ).alias("short_lists"),
                count_if(col("fetch_date") > col("run_date")).alias("reruns"),
            )
            .withColumn("window_start", col("window.start"))
        )
        self.counts.replace_partitions(hourly_counts_df, affected_dates)

    def result(self) -> DataFrame:
        return self.counts.read().drop("fetch_date")
