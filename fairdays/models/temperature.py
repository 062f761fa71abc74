"""Per-city temperature models. Each is solved in closed form, without iterating."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    cos,
    count,
    covar_pop,
    dayofyear,
    expr,
    greatest,
    lit,
    sin,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from fairdays.functions.units import is_plausible_temp
from fairdays.operators.scoring import named

DAYS_PER_YEAR = 365.25


def temperature_anomalies(
    history_df: DataFrame, z_threshold: float = 3.0, min_values: int = 20
) -> DataFrame:
    """Return rows more than ``z_threshold`` standard deviations from their city's monthly mean.

    The history is deduplicated, so the calendar bounds the size of each (city, month) partition.
    """
    temp = col("avg_temp")
    window = Window.partitionBy("city", "month")
    mean_temp = avg(temp).over(window)
    has_variance = F.min(temp).over(window) < F.max(temp).over(window)
    is_scorable = has_variance & (count(temp).over(window) >= min_values)
    z_score = when(
        is_scorable, try_divide(temp - mean_temp, stddev_samp(temp).over(window))
    )
    return (
        named(history_df)
        .select(
            "city",
            "observed_at",
            temp,
            mean_temp.alias("normal_temp"),
            z_score.alias("z_score"),
        )
        .filter(F.abs("z_score") > z_threshold)
    )


def warming_trend(history_df: DataFrame) -> DataFrame:
    """Fit each city's least-squares temperature trend, with a fixed effect per calendar month.

    With these fixed effects, the slope equals the pooled within-month slope.
    """
    monthly_stats_df = (
        _filter_valid_temperatures(history_df)
        .selectExpr(
            "city",
            "month",
            "year",
            "avg_temp AS y",
            "unix_date(date(observed_at)) AS x",
        )
        .groupBy("city", "month")
        .agg(
            count("*").alias("days"),
            expr("min(year) < max(year) AS spans_years"),
            *(
                expr(f"regr_{moment}(y, x) AS {moment}")
                for moment in ("sxx", "sxy", "syy")
            ),
        )
    )
    slope = try_divide(F.sum("sxy"), F.sum("sxx"))
    rss = greatest(F.sum("syy") - slope * F.sum("sxy"), lit(0.0))
    return (
        monthly_stats_df.groupBy("city")
        .agg(
            F.sum("days").alias("days"),
            (slope * DAYS_PER_YEAR * 10).alias("trend_per_decade"),
            sqrt(rss / F.sum("days")).alias("rmse"),
            bool_or("spans_years").alias("has_trend"),
        )
        .filter("has_trend")
        .drop("has_trend")
    )


def seasonal_curve(history_df: DataFrame) -> DataFrame:
    """Fit a least-squares annual harmonic for each city with temperatures in all twelve months.

    The expected temperature on day ``d`` of the year is ``level + cos_coef * cos(w) + sin_coef *
    sin(w)``, where ``w`` is ``2 pi d / 365.25``.
    """
    angle = dayofyear("observed_at") * (math.tau / DAYS_PER_YEAR)
    terms = {"c": cos(angle), "s": sin(angle), "y": col("avg_temp")}
    covariance_pairs = ("cc", "cs", "ss", "cy", "sy", "yy")
    moments_df = (
        _filter_valid_temperatures(history_df)
        .withColumns(terms)
        .groupBy("city")
        .agg(
            count("*").alias("days"),
            expr("bit_count(bit_or(shiftleft(1, month))) AS months"),
            *(avg(name).alias(f"mean_{name}") for name in terms),
            *(covar_pop(a, b).alias(a + b) for a, b in covariance_pairs),
        )
    )
    coefficients_df = moments_df.filter("months = 12").selectExpr(
        "*",
        "(cy * ss - sy * cs) / (cc * ss - cs * cs) AS cos_coef",
        "(sy * cc - cy * cs) / (cc * ss - cs * cs) AS sin_coef",
    )
    return coefficients_df.selectExpr(
        "city",
        "days",
        "mean_y - cos_coef * mean_c - sin_coef * mean_s AS level",
        "cos_coef",
        "sin_coef",
        "hypot(cos_coef, sin_coef) AS amplitude",
        "sqrt(greatest(yy - cos_coef * cy - sin_coef * sy, 0D)) AS rmse",
    )


def _filter_valid_temperatures(history_df: DataFrame) -> DataFrame:
    return named(history_df).filter(is_plausible_temp(col("avg_temp")))
