"""Clean and score raw observations, and deduplicate them to one row per city and time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, expr, year

from fairdays import schemas
from fairdays.functions.comfort import DEFAULT_RULES, ComfortRules
from fairdays.functions.evaluation import evaluate_once
from fairdays.functions.numbers import nan_to_null
from fairdays.functions.times import month_start, season_of, try_timestamp
from fairdays.operators.dedup import keep_last, keep_last_in_order


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def parse(raw_df: DataFrame, time_pattern: str | None = None) -> DataFrame:
    """Cast raw observations to their declared types. NaN and invalid timestamps become null.

    Time columns may be strings or timestamps. Missing optional columns are filled with null.
    """
    schemas.require_columns(
        raw_df, schemas.REQUIRED_FOR_SCORING, "The raw observations"
    )
    timestamp_columns = {
        name: try_timestamp(col(name), time_pattern)
        for name in ("extracted_at", "observed_at")
        if (name, "string") in raw_df.dtypes
    }
    if "observed_at" in timestamp_columns:
        timestamp_columns["observed_at"] = evaluate_once(
            timestamp_columns["observed_at"]
        )
    return replace_nan_with_null(
        schemas.conform_to_schema(
            raw_df.withColumns(timestamp_columns), schemas.STORED_RAW
        )
    )


def clean_observations(raw_df: DataFrame, time_pattern: str | None = None) -> DataFrame:
    """Parse observations and drop those without ``observed_at``. Duplicates and outliers are kept."""
    return parse(raw_df, time_pattern).filter("observed_at IS NOT NULL")


def filter_by_date_ranges(
    raw_df: DataFrame, *date_ranges: tuple[date, date]
) -> DataFrame:
    """Return the raw rows that may fall within any of the inclusive date ranges.

    Valid timestamps sort lexicographically, so the filter is pushed down to the scan and other rows
    are never parsed.
    """
    observed_at = col("observed_at")
    return raw_df.filter(
        reduce(
            or_,
            (
                observed_at.between(f"{start}", f"{end} 24")
                for start, end in date_ranges
            ),
        )
    )


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Return the ``year``, ``month``, ``day`` and ``season`` columns for a timestamp."""
    month = F.month(timestamp)
    return {
        "year": year(timestamp),
        "month": month,
        "day": dayofmonth(timestamp),
        "season": season_of(month),
    }


def score(cleaned: DataFrame, rules: ComfortRules = DEFAULT_RULES) -> DataFrame:
    """Add the calendar fields, the comfort flags, the score and the recommendation."""
    return cleaned.withColumns(
        {**calendar_columns(col("observed_at")), **rules.columns()}
    )


def with_period(df: DataFrame) -> DataFrame:
    """Add ``period``, the monthly partition column of the history and fact tables."""
    return df.withColumn("period", month_start(col("observed_at")))


def build_history(
    raw_df: DataFrame, rules: ComfortRules = DEFAULT_RULES, in_time_order: bool = False
) -> DataFrame:
    """Score the most recently loaded row for each city and observation time.

    ``in_time_order`` costs two extra scans, but avoids a shuffle when the output is stored by time.
    """
    if in_time_order:
        return _last_scored(
            clean_observations(raw_df), schemas.HISTORY_ORDER, rules, keep_last_in_order
        )
    return _last_scored(clean_observations(raw_df), schemas.HISTORY_KEY, rules)


def build_daily_history(
    raw_df: DataFrame, rules: ComfortRules = DEFAULT_RULES
) -> DataFrame:
    """Score the most recently loaded row for each non-null city and ``observed_date``.

    Each city then has at most one row per calendar day, however many duplicates were delivered,
    which makes it safe to partition a window by city.
    """
    dated_df = clean_observations(raw_df).withColumn(
        "observed_date", col("observed_at").cast("date")
    )
    return _last_scored(named(dated_df), ["city", "observed_date"], rules)


def named(df: DataFrame) -> DataFrame:
    """Drop rows with a null city, which per-city reports exclude."""
    return df.filter("city IS NOT NULL")


def _last_scored(
    cleaned: DataFrame,
    key: Sequence[str],
    rules: ComfortRules,
    last_of: Callable[..., DataFrame] = keep_last,
) -> DataFrame:
    """Score the last row per key like ``score``, packing the flags into a bitmask for the shuffle.

    A report that needs only the score then shuffles no measure columns, and one that needs
    everything shuffles one derived column instead of ten.
    """
    flags = rules.flags()
    bitmask = reduce(
        add, (flag.cast("int") * 2**bit for bit, flag in enumerate(flags.values()))
    )
    latest_df = last_of(cleaned.withColumn("_flags", bitmask), key, ["row_id"])
    unpacked_flags = {
        name: expr(f"getbit(_flags, {bit}) = 1") for bit, name in enumerate(flags)
    }
    derived_columns = {
        **calendar_columns(col("observed_at")),
        **rules.verdict(unpacked_flags),
    }
    return latest_df.withColumns(derived_columns).drop("_flags")
