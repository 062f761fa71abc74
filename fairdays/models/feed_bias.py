"""Correct the daily feed's temperature bias relative to the archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    rint,
    try_divide,
    var_samp,
    when,
)

from fairdays.functions.times import timestamp_literal
from fairdays.functions.units import is_plausible_temp
from fairdays.reports.feeds import join_daily_with_archive
from fairdays.runtime import checkpoint

# Errors more than this many degrees Celsius from the median indicate faulty readings, not bias.
OUTLIER_THRESHOLD = 8.0


def correct_temperature_bias(raw_df: DataFrame, train_before: date) -> DataFrame:
    """Correct daily temperatures from ``train_before`` on, using the bias fitted on earlier days.

    A city's bias is its mean error, shrunk toward the global bias: the fewer days the feeds
    overlap, the stronger the shrinkage. Cities with no overlap get the global bias.
    """
    archive_temp = col("archive_avg_temp")
    pairs_df = checkpoint(
        join_daily_with_archive(raw_df, "avg_temp")
        .filter(is_plausible_temp(col("avg_temp")))
        .select(
            "city",
            "observed_at",
            col("avg_temp").alias("daily_temp"),
            when(is_plausible_temp(archive_temp), archive_temp).alias("archive_temp"),
        )
    )
    is_training = col("observed_at") < timestamp_literal(train_before)
    errors_df = pairs_df.filter(is_training).selectExpr(
        "city", "archive_temp - daily_temp AS error"
    )
    global_bias, city_biases_df = _fit_biases(errors_df)
    corrected_temp = col("daily_temp") + coalesce("bias", lit(global_bias))
    return (
        pairs_df.filter(~is_training)
        .join(city_biases_df, "city", "left")
        .select(*pairs_df.columns, corrected_temp.alias("corrected_temp"))
    )


def _fit_biases(errors_df: DataFrame) -> tuple[float, DataFrame]:
    """Estimate the global and per-city biases with a one-way random-effects model."""
    median_error = errors_df.agg(rint(percentile_approx("error", 0.5))).scalar()
    city_stats_df = checkpoint(
        errors_df.filter(F.abs(col("error") - median_error) <= OUTLIER_THRESHOLD)
        .groupBy("city")
        .agg(
            count("*").alias("days"),
            avg("error").alias("mean"),
            var_samp("error").alias("variance"),
        )
    )
    estimates = city_stats_df.selectExpr(
        "sum(mean * days) / sum(days)",
        "avg(variance)",
        "greatest(var_samp(mean) - avg(variance) * avg(1 / days), 0D)",
    ).first()
    global_bias, within_var, between_var = (value or 0.0 for value in estimates)
    weight = try_divide(lit(between_var), between_var + within_var / col("days"))
    return global_bias, city_stats_df.select(
        "city", (global_bias + weight * (col("mean") - global_bias)).alias("bias")
    )
