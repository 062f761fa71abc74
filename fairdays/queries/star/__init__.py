"""Queries that load the star schema: full loads, incremental loads and late-arriving data."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from fairdays.operators.scoring import clean_observations, build_history, score
from fairdays.operators.star import CITY, CONDITIONS, DATE, DIMENSIONS, Dimension
from fairdays.plans import reporting, star
from fairdays.queries.inputs import load_history, load_observations
from fairdays.runtime import run_concurrently, new_scratch_path
from fairdays.schemas import CALENDAR, COMFORT, FACT_IDS, FRENCH_HEADERS, MEASURES
from fairdays.sources.landing import Landing
from fairdays.sources.warehouse import Warehouse

# Last run date included in the initial load; later runs are left for the second load.
FIRST_LOAD_UNTIL = date(2025, 7, 10)

NATURAL_KEYS = [dimension.natural_key for dimension in DIMENSIONS]
FACT_VALUE_COLUMNS = [*MEASURES.names, *COMFORT.names]


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly observed cities to the city dimension, preserving existing surrogate keys."""
    landing = Landing(spark, data_dir)
    return _build_extended_dimension(
        landing, CITY, clean_observations(landing.observations())
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new observation times to the date dimension, assigning keys in chronological order."""
    landing = Landing(spark, data_dir)
    return _build_extended_dimension(
        landing, DATE, clean_observations(landing.observations())
    )


def dim_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the history's new labels to the conditions dimension, matching on exact text."""
    landing = Landing(spark, data_dir)
    return _build_extended_dimension(
        landing, CONDITIONS, build_history(landing.observations())
    )


def fact_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table against dimensions seeded with the known members."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    known_predicates = run_concurrently(
        spark,
        *(partial(_seed_known_members, landing, warehouse, d) for d in DIMENSIONS),
    )
    star.load_star(warehouse, build_history(landing.observations(), in_time_order=True))
    facts = warehouse.star().withColumn("all_known", reduce(and_, known_predicates))
    return facts.selectExpr(
        *FACT_IDS.names, *NATURAL_KEYS, *FACT_VALUE_COLUMNS, "all_known"
    )


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into an empty star schema, and join the facts to their dimensions."""
    facts = _build_star_from_history(
        load_history(spark, data_dir, in_time_order=True)
    ).star()
    return facts.selectExpr(
        *FACT_IDS.names, *NATURAL_KEYS, *CALENDAR.names, *FACT_VALUE_COLUMNS
    )


def load_star_incremental(
    spark: SparkSession, data_dir: str, first_load_until: date = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Run an initial load, then resume from its watermark, and report each fact's load number."""
    raw = load_observations(spark, data_dir)
    warehouse = _build_star_until(raw, first_load_until)
    star.load_star(warehouse, build_history(raw))
    return warehouse.star().selectExpr(*NATURAL_KEYS, *FACT_VALUE_COLUMNS, "load_no")


def late_data_refresh(
    spark: SparkSession, data_dir: str, first_load_until: date = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Upsert later runs into a loaded star schema, rewriting only the affected month partitions."""
    raw = load_observations(spark, data_dir)
    warehouse = _build_star_until(raw, first_load_until)
    changes = score(clean_observations(raw.filter(~_is_delivered_by(first_load_until))))
    refreshed_months = star.refresh_facts(warehouse, changes)
    facts = warehouse.star().withColumn(
        "refreshed", col("period").isin(refreshed_months)
    )
    return facts.selectExpr(*NATURAL_KEYS, *FACT_VALUE_COLUMNS, "refreshed")


def indicator_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly comfort indicators per city from the star schema, and write them."""
    warehouse = _build_star_from_history(
        load_history(spark, data_dir, in_time_order=True)
    )
    return reporting.refresh_indicators(warehouse)


def _is_delivered_by(run_date: date) -> Column:
    return isnull("run_date") | (col("run_date") <= run_date)


def _build_star_from_history(history: DataFrame) -> Warehouse:
    warehouse = Warehouse.scratch(history.sparkSession)
    star.load_star(warehouse, history)
    return warehouse


def _build_star_until(raw: DataFrame, run_date: date) -> Warehouse:
    return _build_star_from_history(
        build_history(raw.filter(_is_delivered_by(run_date)), in_time_order=True)
    )


def _seed_known_members(
    landing: Landing, warehouse: Warehouse, dimension: Dimension
) -> Column:
    """Seed the dimension with its known members, and return a predicate matching their keys."""
    known_members = landing.known_members(dimension)
    star.seed_dimension(warehouse, dimension, known_members)
    return col(dimension.id) <= dimension.greatest_id(known_members)


def _build_extended_dimension(
    landing: Landing, dimension: Dimension, df: DataFrame
) -> DataFrame:
    warehouse = Warehouse.scratch(landing.spark)
    is_known = _seed_known_members(landing, warehouse, dimension)
    star.extend_dimension(warehouse, dimension, df)
    return warehouse.dimensions[dimension].read().withColumn("is_new", ~is_known)
