"""Jobs that load the star schema.

A load writes the dimensions, then the facts, then the watermark. Each step is idempotent and adds
only what is missing, so an interrupted load can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, grouping, lit

from fairdays.functions.times import timestamp_literal
from fairdays.operators.dedup import keep_last
from fairdays.operators.scoring import with_period
from fairdays.operators.star import (
    CITY,
    DATE,
    DIMENSIONS,
    Dimension,
    find_orphaned_ids,
    with_dimension_ids,
)
from fairdays.runtime import checkpoint, run_concurrently, staged
from fairdays.schemas import CALENDAR, FACT_KEY, HISTORY_KEY
from fairdays.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCHEMA_VERSION = "1.1"


class InconsistentStarError(RuntimeError):
    """The fact table is inconsistent with the dimensions or the history."""


@dataclass(frozen=True)
class LoadState:
    """The last completed load and its watermark (``mark``), the latest observation date it saw."""

    load_no: int = 0
    mark: date | None = None


def read_state(warehouse: Warehouse) -> LoadState:
    """Return the latest saved load state. If there is none, the next load is a full load."""
    if not warehouse.load_state.exists():
        return LoadState()
    latest = warehouse.load_state.read().orderBy(desc("load_no")).first()
    return (
        LoadState(latest.load_no, latest.last_processed_date) if latest else LoadState()
    )


def save_load_state(warehouse: Warehouse, state: LoadState) -> None:
    """Record a completed load. States are appended, so a failure cannot lose the previous one."""
    record = warehouse.spark.range(0, 1, numPartitions=1).select(
        lit(state.load_no).alias("load_no"),
        lit(SCHEMA_VERSION).alias("schema_version"),
        lit(state.mark).alias("last_processed_date"),
    )
    warehouse.load_state.append(record)


def load_star(
    warehouse: Warehouse, history: DataFrame | None = None, save_mark: bool = True
) -> LoadState:
    """Incrementally insert the missing facts for history rows after the watermark.

    The watermark is compared as midnight at the start of its date, so that day is rescanned and
    late-arriving cities are picked up. Only the new rows extend the dimensions. Existing facts are
    never updated; use ``refresh_facts`` for that. ``history`` defaults to the stored history table.
    """
    state = read_state(warehouse)
    with (
        _rows_after_watermark(state.mark, warehouse, history) as incremental_rows,
        _find_missing_facts(warehouse, incremental_rows, state.mark) as new_rows,
    ):
        [latest_date], has_new_rows = run_concurrently(
            warehouse.spark,
            incremental_rows.agg(F.max("observed_at").cast("date")).first,
            partial(extend_dimensions, warehouse, new_rows),
        )
        if latest_date is None:
            log.info("Nothing to load after %s", state.mark)
            return state
        new_state = LoadState(state.load_no + 1, latest_date)
        if has_new_rows:
            facts = _to_fact_rows(warehouse, new_rows, new_state.load_no)
            warehouse.facts.fitted_to(facts).append(facts)

    if not save_mark or (not has_new_rows and latest_date == state.mark):
        return state
    save_load_state(warehouse, new_state)
    log.info("Star load %d is complete up to %s", new_state.load_no, new_state.mark)
    return new_state


def refresh_facts(
    warehouse: Warehouse, changes: DataFrame, changes_win: bool = True
) -> list[date]:
    """Upsert scored rows of any date into the fact table, and return the rewritten months.

    If ``changes_win`` is false, a fact is only replaced by a row with a higher ``row_id``. The
    watermark is unchanged.
    """
    with _stage_fact_source(keep_last(changes, HISTORY_KEY, ["row_id"])) as rows:
        _, months, state = run_concurrently(
            warehouse.spark,
            partial(extend_dimensions, warehouse, rows),
            partial(warehouse.facts.partitions_of, rows),
            partial(read_state, warehouse),
        )
        facts = _to_fact_rows(warehouse, rows, state.load_no + 1)
        return warehouse.facts.upsert(
            facts, FACT_KEY, ["row_id"], changes_win, touched=months, distinct=True
        )


def reload_facts(warehouse: Warehouse, months: Sequence[date]) -> None:
    """Rebuild the fact partitions for ``months`` from the stored history, ignoring the watermark."""
    rows = warehouse.history.read_partitions(months)
    observation = Observation()
    observed_rows = rows.observe(observation, collect_set("period").alias("filled"))
    has_rows = extend_dimensions(warehouse, observed_rows)
    empty_months = set(months).difference(observation.get["filled"] if has_rows else ())
    # Reloaded facts have no load number, which keeps the reload idempotent.
    facts = _to_fact_rows(warehouse, rows, load_no=None)
    # Broadcast joins preserve partitioning, so the write can be planned from the history rows
    # without computing the facts.
    all_dims_broadcast = all(
        table.is_small() for table in warehouse.dimensions.values()
    )
    target = warehouse.facts.fitted_to(rows if all_dims_broadcast else facts)
    # The write already overwrites non-empty months. Listing those too would cost an extra pass.
    target.replace_partitions(facts, empty_months)


def uneven_months(warehouse: Warehouse, besides: Iterable[date] = ()) -> set[date]:
    """Return the months whose fact and history row counts differ, based on the file footers.

    The months in ``besides`` are neither read nor returned.
    """
    tables = (warehouse.history, warehouse.facts)
    excluded = set(besides)
    for table in tables:
        table.recover()
    dfs = (
        table.read_partitions(set(table.partitions()) - excluded) for table in tables
    )
    count_tasks = (df.groupBy("period").count().collect for df in dfs)
    history_counts, fact_counts = map(
        set, run_concurrently(warehouse.spark, *count_tasks)
    )
    return {month for month, _ in history_counts ^ fact_counts}


def advance_watermark(warehouse: Warehouse, latest_date: date) -> None:
    """Advance the watermark to ``latest_date``, unless it is already at or past that date."""
    state = read_state(warehouse)
    if state.mark is None or state.mark < latest_date:
        save_load_state(warehouse, LoadState(state.load_no + 1, latest_date))


def truncate_star_schema(warehouse: Warehouse) -> None:
    """Delete the load state, facts and dimensions.

    The watermark is deleted first, so the next load is a full load even if this is interrupted.
    """
    for table in (
        warehouse.load_state,
        warehouse.facts,
        *warehouse.dimensions.values(),
    ):
        table.discard()


def seed_dimension(
    warehouse: Warehouse, dimension: Dimension, seed_df: DataFrame
) -> None:
    """Initialise a dimension with the surrogate keys assigned by a legacy system."""
    table = warehouse.dimensions[dimension]
    if table.exists():
        raise InconsistentStarError(
            f"{dimension.name} exists, and its ids must never change"
        )
    table.overwrite(dimension.with_attributes(seed_df))


def extend_dimension(
    warehouse: Warehouse, dimension: Dimension, rows: DataFrame
) -> None:
    """Append the new members in ``rows`` to the dimension, skipping the write if there are none."""
    table = warehouse.dimensions[dimension]
    dim_df = table.read()
    is_initial_load = not table.exists()
    new_members = dimension.unseen(dim_df, rows)
    new_members = new_members if is_initial_load else checkpoint(new_members)
    if count := new_members.count():
        max_id = 0 if is_initial_load else dimension.greatest_id(dim_df)
        table.append(
            dimension.with_attributes(dimension.numbered(new_members, max_id, count))
        )


def extend_dimensions(warehouse: Warehouse, rows: DataFrame) -> bool:
    """Extend all three dimensions in one pass over ``rows``, and return whether it is non-empty."""
    keys = [dimension.natural_key for dimension in DIMENSIONS]
    grouping_flags = (
        (grouping(dim.natural_key) == 0).alias(dim.name) for dim in DIMENSIONS
    )
    distinct_values = checkpoint(
        rows.groupingSets([[key] for key in keys], *keys).agg(*grouping_flags)
    )
    tasks = (
        partial(extend_dimension, warehouse, d, distinct_values.filter(d.name))
        for d in DIMENSIONS
    )
    is_empty, *_ = run_concurrently(warehouse.spark, distinct_values.isEmpty, *tasks)
    return not is_empty


def check_referential_integrity(warehouse: Warehouse) -> None:
    """Raise an error if any fact has a foreign key that is missing from its dimension."""
    orphan = find_orphaned_ids(warehouse.facts.read(), warehouse.members()).first()
    if orphan:
        raise InconsistentStarError(
            f"Facts use the unknown {orphan.id_name} {orphan.id}"
        )


def check_fact_count(warehouse: Warehouse, history_count: int) -> None:
    """Raise an error unless the fact and history row counts match, as required after a full load."""
    fact_count = warehouse.facts.read().count()
    if fact_count != history_count:
        raise InconsistentStarError(
            f"There are {fact_count} facts for {history_count} history rows"
        )


def _rows_after_watermark(
    watermark: date | None, warehouse: Warehouse, history: DataFrame | None
) -> AbstractContextManager[DataFrame]:
    is_after_watermark = (
        col("observed_at") > timestamp_literal(watermark) if watermark else lit(True)
    )
    if history is not None:
        return _stage_fact_source(history.filter(is_after_watermark))
    stored_history = (
        warehouse.history_from(watermark) if watermark else warehouse.history.read()
    )
    return nullcontext(stored_history.filter(is_after_watermark))


def _stage_fact_source(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Materialise ``rows`` once, since both the dimension loads and the fact load read them."""
    return staged(
        with_period(rows).drop("extracted_at", "interval_count", *CALENDAR.names)
    )


def _to_fact_rows(
    warehouse: Warehouse, rows: DataFrame, load_no: int | None
) -> DataFrame:
    facts = with_dimension_ids(rows, warehouse.members(), warehouse.salted_dimensions())
    return facts.withColumn("load_no", lit(load_no))


def _find_missing_facts(
    warehouse: Warehouse, rows: DataFrame, watermark: date | None
) -> AbstractContextManager[DataFrame]:
    table = warehouse.facts
    table.recover()
    overlapping_months = table.partitions(
        since=watermark.replace(day=1) if watermark else date.min
    )
    if not overlapping_months:
        return nullcontext(rows)
    existing_facts = table.read_partitions(overlapping_months)
    if watermark:
        # Only facts after the watermark can conflict. Filter on their minimum date id to avoid
        # reading the rest.
        dates = warehouse.dimensions[DATE].read()
        recent_dates = dates.filter(col("full_date") > timestamp_literal(watermark))
        existing_facts = existing_facts.filter(
            col("date_id") >= recent_dates.agg(F.min("date_id")).scalar()
        )
    keyed_rows = with_dimension_ids(rows, warehouse.members(CITY, DATE))
    return staged(
        keyed_rows.join(existing_facts, list(FACT_KEY), "left_anti").drop(*FACT_KEY)
    )
