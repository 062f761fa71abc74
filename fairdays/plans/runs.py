"""Jobs that transform daily run inputs into raw and scored tables, partitioned by run date."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, shiftleft, shiftright

from fairdays.operators import daily_files, forecasts
from fairdays.operators.dedup import keep_last
from fairdays.operators.geocodes import COORDINATE_COLUMNS, get_successful_lookups
from fairdays.operators.validation import find_invalid_rows
from fairdays.runtime import checkpoint, run_concurrently, staged
from fairdays.schemas import LINEAGE, conform_to_schema
from fairdays.sources.warehouse import Feed, Warehouse

log = logging.getLogger(__name__)

RAW_KEY = ("run_date", "city")

# Processed geocode lookups are tracked in ranges of 2^12 consecutive ids.
_ID_RANGE_BITS = 12


@dataclass(frozen=True)
class RunReport:
    """The run dates with and without valid input, and the number of rejected files or responses."""

    succeeded: list[date]
    failed: list[date]
    set_aside: int

    @property
    def run_dates(self) -> list[date]:
        """All run dates that the job processed, whether they succeeded or failed."""
        return sorted(self.succeeded + self.failed)


def resolve_city_locations(lookups: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally update and return all distinct locations geocoded for each city.

    A state table stores a count and a checksum for each processed range of lookup ids. Only
    lookups from the first changed range onwards are parsed, so daily parsing work does not grow
    over time and lookups that arrive out of order are still picked up.
    """
    table = warehouse.places
    state_table = warehouse.lookups_read
    key_cols = ["city", *COORDINATE_COLUMNS]
    range_start = shiftleft(shiftright("response_id", _ID_RANGE_BITS), _ID_RANGE_BITS)
    range_stats = lookups.groupBy(range_start.alias("first_id")).agg(
        count("*").alias("lookups"), F.sum(F.hash("response_id")).alias("checksum")
    )
    table.recover()
    state_table.recover()
    if not table.exists():
        locations = keep_last(
            get_successful_lookups(lookups), key_cols, ["response_id"]
        )
        state_table.discard()
        run_concurrently(
            table.spark,
            lambda: table.overwrite(locations),
            lambda: state_table.overwrite(range_stats),
        )
    else:
        range_stats = checkpoint(range_stats)
        start_id = (
            range_stats.subtract(state_table.read()).agg(F.min("first_id")).first()[0]
        )
        if start_id is not None:
            recent = get_successful_lookups(
                lookups.filter(col("response_id") >= start_id)
            )
            new_locations = keep_last(recent, key_cols, ["response_id"]).join(
                table.read(), key_cols, "left_anti"
            )
            if not (new_locations := checkpoint(new_locations)).isEmpty():
                table.append(new_locations)
            state_table.overwrite(range_stats)
    return table.read().select(*key_cols)


def extract_forecasts(
    lookups: DataFrame,
    responses: DataFrame,
    warehouse: Warehouse,
    expected_dates: Sequence[date] = (),
) -> RunReport:
    """Roll up forecasts into raw observations, and quarantine the responses that yield none.

    A rerun replaces only the cities and run dates that it produces. Any of ``expected_dates``
    without landed input is reported as failed.
    """
    locations = resolve_city_locations(lookups, warehouse)
    can_broadcast = warehouse.places.is_small()
    with staged(
        forecasts.validate_and_roll_up(
            responses, locations, warehouse.options.rollup, can_broadcast
        )
    ) as validated:
        report = _build_run_report(
            validated, col("reason").isNull(), expected_dates, "forecast response"
        )
        rejected = forecasts.get_rejected_responses(validated)
        raw = forecasts.raw_observations(validated, locations, can_broadcast)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.rejected_forecasts.replace_partitions(
                rejected, report.run_dates
            ),
            lambda: warehouse.raw_runs.upsert(
                raw, RAW_KEY, ["row_id"], touched=report.succeeded
            ),
        )
    return report


def score_raw_runs(warehouse: Warehouse, run_dates: Sequence[date]) -> None:
    """Score the stored raw observations for ``run_dates`` and overwrite their scored partitions."""
    scored = warehouse.scored(warehouse.raw_runs.read_partitions(run_dates))
    warehouse.scored_runs.of[Feed.FORECASTS].replace_partitions(scored, run_dates)


def score_observations(raw: DataFrame, warehouse: Warehouse) -> None:
    """Score a mix of archive and daily rows. The archive and each run are replaced only if present."""
    scored = warehouse.scored(raw)
    input_dates = {
        row[0]
        for row in conform_to_schema(raw, LINEAGE)
        .select("run_date")
        .distinct()
        .collect()
    }
    run_dates = input_dates - {None}
    archive = scored.filter("run_date IS NULL")
    daily = scored.filter("run_date IS NOT NULL")
    table = warehouse.scored_runs.of[Feed.OBSERVATIONS]
    writes = [lambda: table.replace_partitions(daily, run_dates)]
    if None in input_dates:
        writes.append(lambda: warehouse.scored_archive.overwrite(archive))
    run_concurrently(warehouse.spark, *writes)


def clean_daily_files(
    files: DataFrame, warehouse: Warehouse, expected_dates: Sequence[date] = ()
) -> RunReport:
    """Score the valid daily files by run date, and record the reason for each skipped file.

    A run without a valid file is reported as failed and keeps its previously scored rows.
    """
    with staged(daily_files.inspect_files(files)) as inspected:
        report = _build_run_report(
            inspected, daily_files.is_loaded(), expected_dates, "daily file"
        )
        skipped = inspected.filter(~daily_files.is_loaded())
        scored = warehouse.scored(daily_files.raw_observations(inspected))
        table = warehouse.scored_runs.of[Feed.FILES]
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.skipped_files.replace_partitions(
                skipped, report.run_dates
            ),
            lambda: table.replace_partitions(scored, report.succeeded),
        )
    return report


def quarantine_invalid_rows(observations: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the quarantine table with invalid observations, keeping their original values."""
    warehouse.quarantined_rows.overwrite(find_invalid_rows(observations))


def _build_run_report(
    inputs: DataFrame, is_valid: Column, expected_dates: Sequence[date], input_type: str
) -> RunReport:
    run_counts = (
        inputs.groupBy("run_date")
        .agg(count_if(is_valid), count_if(~is_valid))
        .collect()
    )
    succeeded = {run_date for run_date, num_valid, _ in run_counts if num_valid}
    failed = {run_date for run_date, _, _ in run_counts}.union(
        expected_dates
    ) - succeeded
    report = RunReport(
        sorted(succeeded),
        sorted(failed),
        sum(num_rejected for _, _, num_rejected in run_counts),
    )
    log.info(
        "%d run date(s) done, %d %s(s) set aside",
        len(succeeded),
        report.set_aside,
        input_type,
    )
    for run_date in report.failed:
        log.error("The run of %s failed: it has no usable %s", run_date, input_type)
    return report
