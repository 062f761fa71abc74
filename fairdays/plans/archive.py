"""One-off jobs that ingest, score and backfill historical archive downloads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from fairdays import schemas
from fairdays.operators.archive import conform_to_raw_schema, parse_archive_lines
from fairdays.operators.dedup import keep_last
from fairdays.operators.joins import null_safe_join
from fairdays.operators.scoring import with_period
from fairdays.plans import history, star
from fairdays.runtime import checkpoint
from fairdays.schemas import HISTORY_KEY
from fairdays.sources.csv_exports import in_file_order, read_csv, write_csv
from fairdays.sources.warehouse import Warehouse

CONSOLIDATED_SCHEMA = schemas.layout(
    schemas.layout(path=schemas.STRING, row_no=schemas.INT), schemas.ARCHIVE
)


def consolidate_downloads(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with all downloads concatenated as CSV, and read the result back.

    File and line order is preserved, because the latest download of a day takes precedence.
    """
    write_csv(parse_archive_lines(in_file_order(lines, "path", "row_no")), output_dir)
    return read_csv(lines.sparkSession, output_dir, CONSOLIDATED_SCHEMA).drop(
        "file_name"
    )


def write_raw_archive(
    archive: DataFrame, warehouse: Warehouse, as_of: datetime | None = None
) -> None:
    """Overwrite the raw archive, using ``as_of`` as the extraction timestamp."""
    warehouse.raw_archive.overwrite(conform_to_raw_schema(archive, as_of))


def write_scored_archive(
    archive: DataFrame, warehouse: Warehouse, as_of: datetime | None = None
) -> None:
    """Overwrite the scored archive. Converts, cleans and scores in one pass, without a shuffle."""
    warehouse.scored_archive.overwrite(
        warehouse.scored(conform_to_raw_schema(archive, as_of))
    )


def backfill(
    download: DataFrame, warehouse: Warehouse, as_of: datetime | None = None
) -> history.HistorySummary:
    """Upsert a download into the existing history and star schema, rewriting only affected months.

    The last line for each key replaces an existing archive row, but never a daily row. Surrogate
    keys and the watermark are unchanged. A download that is unreadable or missing a column fails
    before anything is written.
    """
    scored = with_period(warehouse.scored(conform_to_raw_schema(download, as_of)))
    deduplicated = keep_last(scored, HISTORY_KEY, ["row_id"])
    # Archive rows have a null run date, so dated rows take precedence. Ties go to the new batch.
    months = warehouse.history.upsert(
        deduplicated, HISTORY_KEY, ["run_date"], batch_wins=False
    )
    star.reload_facts(
        warehouse, sorted({*months, *star.uneven_months(warehouse, besides=months)})
    )
    summary = history.summarise(warehouse)
    star.check_fact_count(warehouse, summary.rows)
    return summary


def preview_backfill(download: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Dry-run a backfill, labelling each key in the download as inserted, replaced or protected.

    The result is checkpointed, so it stays readable after the backfill.
    """
    keys = (
        warehouse.scored(conform_to_raw_schema(download))
        .select(*HISTORY_KEY)
        .distinct()
    )
    action_expr = "IF(run_date IS NULL, 'replaced', 'protected') AS action"
    existing = warehouse.history.read().selectExpr(*HISTORY_KEY, action_expr)
    return checkpoint(
        null_safe_join(keys, existing, HISTORY_KEY, "left").fillna(
            {"action": "inserted"}
        )
    )
