"""Detect and correct level shifts in a city's time series, e.g. after a feed or unit change."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    expr,
    greatest,
    lit,
    log,
    median,
    signum,
    struct,
    unix_date,
    when,
)

from fairdays.functions.units import is_daily, is_plausible_temp
from fairdays.models import step_fit
from fairdays.runtime import checkpoint
from fairdays.schemas import BOOLEAN, DATE, DOUBLE, STRING, layout

# Serialise the fitting module with the UDF so executors do not need the package installed.
cloudpickle.register_pickle_by_value(step_fit)

# A source change shifts most measures additively, whereas a unit change scales wind and rain.
SHIFT_KINDS = {
    "avg_temp": "offset",
    "min_temp": "offset",
    "max_temp": "offset",
    "humidity": "offset",
    "precipitation": "factor",
    "wind_speed": "factor",
    "visibility": "offset",
}

# Minimum pooled shift worth correcting: an offset in the measure's unit, or the log of a factor.
_MIN_POOLED_SHIFT = {
    "avg_temp": 0.5,
    "min_temp": 0.5,
    "max_temp": 0.5,
    "humidity": 3.0,
    "precipitation": 0.25,
    "wind_speed": 0.1,
    "visibility": 1.0,
}
_MIN_POOLED_CITIES = 3
_MIN_AGREEMENT = 0.75

# Wet and dry spells last for weeks, so a precipitation shift must persist for half a year.
_MIN_RAIN_SHIFT_DAYS = 180

_CHANGE_POINT_SCHEMA = layout(
    city=STRING,
    measure=STRING,
    break_date=DATE,
    size=DOUBLE,
    strength=DOUBLE,
    feed_changed=BOOLEAN,
)


def detect_series_breaks(
    days_df: DataFrame, min_days: int = 14, min_strength: float = 6.0
) -> DataFrame:
    """Return one row per city, measure and date on which a level shift starts.

    ``shift`` is the offset or factor (see ``kind``) relative to the previous segment. Adding or
    multiplying by ``adjustment`` restores the values up to ``valid_until`` to the level of the
    city's first segment. ``evidence`` is ``own``, or ``pooled`` for a feed change that is only
    significant across all cities combined. Cities with too few days to estimate the shift also
    get the pooled value.
    """
    breaks_df = _pool_feed_change_shifts(
        checkpoint(_find_candidate_change_points(days_df, min_days, min_strength)),
        min_strength,
    )
    scaled_measures = [name for name, kind in SHIFT_KINDS.items() if kind == "factor"]
    window_sql = "OVER (PARTITION BY city, measure ORDER BY break_date)"
    return breaks_df.withColumn(
        "scaled", col("measure").isin(scaled_measures)
    ).selectExpr(
        "city",
        "measure",
        "break_date",
        f"date_sub(lead(break_date) {window_sql}, 1) AS valid_until",
        "IF(scaled, 'factor', 'offset') AS kind",
        "IF(scaled, exp(size), size) AS shift",
        f"IF(scaled, exp(-sum(size) {window_sql}), -sum(size) {window_sql}) AS adjustment",
        "strength",
        "evidence",
        "feed_changed",
    )


def homogenise_yearly_means(days_df: DataFrame, breaks_df: DataFrame) -> DataFrame:
    """Return the observed and break-adjusted means per city, year and measure.

    Each day is joined to its city's breaks (bounded by the number of calendar days) before being
    unpivoted to one row per measure. This avoids shuffling seven times as many rows.
    """
    measures = {name: col(name).cast("double") for name in SHIFT_KINDS}
    segment = struct("break_date", "valid_until", "kind", "adjustment")
    city_breaks_df = breaks_df.groupBy("city").agg(
        *(
            collect_list(when(col("measure") == name, segment)).alias(f"{name}_breaks")
            for name in measures
        )
    )
    stack_args = ", ".join(f"'{name}', {name}, {name}_breaks" for name in measures)
    unpivot_sql = f"stack({len(measures)}, {stack_args}) AS (measure, value, stretches)"
    values_df = (
        _drop_implausible_values(days_df.withColumns(measures))
        .join(city_breaks_df, "city", "left")
        .selectExpr("city", "year", "observed_date", unpivot_sql)
        .where("value IS NOT NULL")
    )
    in_segment_sql = (
        "observed_date >= s.break_date AND (observed_date > s.valid_until) IS NOT TRUE"
    )
    adjusted_sql = (
        "CASE kind WHEN 'factor' THEN value * adjustment ELSE value + adjustment END"
    )
    return (
        values_df.selectExpr(
            "*", f"inline_outer(filter(stretches, s -> {in_segment_sql}))"
        )
        .groupBy("city", "year", "measure")
        .agg(
            count("*").alias("days"),
            count("adjustment").alias("adjusted_days"),
            avg("value").alias("observed_mean"),
            avg(coalesce(expr(adjusted_sql), "value")).alias("adjusted_mean"),
        )
    )


def _find_candidate_change_points(
    days_df: DataFrame, min_days: int, min_strength: float
) -> DataFrame:
    """Return each series' significant change points, plus its feed change regardless of strength.

    Cities are fitted one at a time, so group size is bounded by the number of calendar days.
    """
    columns = _CHANGE_POINT_SCHEMA.names

    def fit_city(city_pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = city_pdf.sort_values("day_no")
        city = city_pdf["city"].iat[0]
        records = [
            (city, measure, *step)
            for measure in SHIFT_KINDS
            for step in iter_change_points(
                sorted_pdf[sorted_pdf[measure].notna()], measure
            )
        ]
        return pd.DataFrame(records, columns=columns)

    def iter_change_points(series: pd.DataFrame, measure: str) -> Iterator[tuple]:
        daily_flags = series["daily"].to_numpy(float)
        dates = series["observed_date"].to_numpy()
        cutover = int(np.cumsum(np.append(0, daily_flags - 0.5)).argmin())
        # Exclude a feed with too few days for its own segment; it would distort the other's fit.
        start = cutover if cutover < min_days else 0
        end = cutover if len(daily_flags) - cutover < min_days else len(daily_flags)
        day, values = (
            series[name].to_numpy(float)[start:end] for name in ("day_no", measure)
        )

        is_rain = measure == "precipitation"
        transformed, min_duration = (
            (np.sqrt(values), _MIN_RAIN_SHIFT_DAYS) if is_rain else (values, 0)
        )
        relative_cutover = cutover - start
        steps = step_fit.detect_change_points(
            day, transformed, min_days, min_strength, relative_cutover, min_duration
        )
        sizes = [size for _, size, _ in steps]
        if is_rain and steps:
            sizes = step_fit.estimate_log_mean_ratios(
                day, values, [idx for idx, _, _ in steps]
            )

        for (idx, _, strength), size in zip(steps, sizes, strict=True):
            yield dates[start + idx], size, strength, idx == relative_cutover
        if 0 < cutover < len(daily_flags) and relative_cutover not in (
            idx for idx, _, _ in steps
        ):
            yield dates[cutover], None, 0.0, True

    derived_cols = {
        "wind_speed": log("wind_speed"),
        "day_no": unix_date("observed_date"),
    }
    return (
        _drop_implausible_values(days_df)
        .withColumns({**derived_cols, "daily": is_daily()})
        .select("city", "observed_date", "day_no", "daily", *SHIFT_KINDS)
        .groupBy("city")
        .applyInPandas(fit_city, _CHANGE_POINT_SCHEMA)
    )


def _pool_feed_change_shifts(
    candidates_df: DataFrame, min_strength: float
) -> DataFrame:
    """Replace weak or missing feed-change shifts with the estimate pooled across cities.

    Medians stop one faulty city from dominating the estimate. Besides significance, pooling
    requires agreement on the sign and a minimum effect size, because even a negligible shift
    becomes significant with enough cities.
    """
    min_shift = create_map(
        *(lit(part) for item in _MIN_POOLED_SHIFT.items() for part in item)
    )
    size = col("size")
    min_shift = min_shift[col("measure")]
    # Rounding limits the distinct values each median buffers. The result has one row per measure.
    pooled_df = (
        candidates_df.where("feed_changed AND size IS NOT NULL")
        .groupBy("measure", "feed_changed")
        .agg(
            count("*").alias("cities"),
            greatest(count_if(size > 0), count_if(size < 0)).alias("agreeing"),
            median(F.round(size, 3)).alias("pooled_size"),
            median(F.round(signum(size) * col("strength"), 2)).alias(
                "typical_strength"
            ),
        )
        .where(col("cities") >= _MIN_POOLED_CITIES)
        .where(col("agreeing") >= _MIN_AGREEMENT * col("cities"))
        .where(F.abs("pooled_size") >= min_shift)
        # The median of n independent t statistics has a variance of pi / 2n.
        .withColumn(
            "pooled_strength", expr("abs(typical_strength) * sqrt(2 * cities / pi())")
        )
    )
    is_significant = col("strength") >= min_strength
    resolved_cols = {
        name: when(is_significant, col(name)).otherwise(col(f"pooled_{name}"))
        for name in ("size", "strength")
    }
    return (
        candidates_df.join(broadcast(pooled_df), ["measure", "feed_changed"], "left")
        .withColumns(
            {
                **resolved_cols,
                "evidence": when(is_significant, "own").otherwise("pooled"),
            }
        )
        .where(col("strength") >= min_strength)
    )


def _drop_implausible_values(days_df: DataFrame) -> DataFrame:
    """Set implausible temperatures and negative values of the other measures to null."""

    def null_if_invalid(name: str) -> Column:
        value = col(name)
        return when(
            is_plausible_temp(value) if name.endswith("_temp") else value >= 0, value
        )

    return days_df.withColumns({name: null_if_invalid(name) for name in SHIFT_KINDS})
