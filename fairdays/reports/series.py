"""Daily time series reports per city: streaks, rolling statistics and gaps.

The functions take ``days``, with one row per city and ``observed_date`` (see
``scoring.build_daily_history``), so each city's window partition is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    expr,
    lead,
    row_number,
    unix_date,
    when,
)

from fairdays.operators.scoring import named


def city_time_window() -> WindowSpec:
    """Return a window partitioned by city and ordered by date."""
    return Window.partitionBy("city").orderBy("observed_date")


def find_streaks(days: DataFrame, min_days: int, *aggregates: Column) -> DataFrame:
    """Return one row per city and maximal streak of at least ``min_days`` consecutive dates."""
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = unix_date("observed_date") - row_number().over(city_time_window())
    return (
        days.withColumn("run", streak_id)
        .groupBy("city", "run")
        .agg(
            F.min("observed_date").alias("start_date"),
            F.max("observed_date").alias("end_date"),
            count("*").cast("int").alias("days"),
            *aggregates,
        )
        .filter(col("days") >= min_days)
        .drop("run")
    )


def recommended_streaks(days: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive recommended days."""
    return find_streaks(
        days.filter("recommended"), min_days, avg("avg_temp").alias("mean_temp")
    )


def heat_waves(days: DataFrame, percentile: int = 95, min_days: int = 3) -> DataFrame:
    """Find streaks of days whose ``max_temp`` exceeds the given percentile for the city."""
    temp_window = Window.partitionBy("city").orderBy("max_temp")
    city_window = temp_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    meets_percentile = (
        row_number().over(temp_window) * 100
        >= count("*").over(city_window) * percentile
    )
    hot_days = (
        days.filter("max_temp IS NOT NULL")
        .withColumn("candidate", when(meets_percentile, col("max_temp")))
        .withColumn("threshold", F.min("candidate").over(city_window))
        .filter("max_temp > threshold")
    )
    peak = F.max("max_temp").alias("peak_temp")
    threshold = F.max("threshold").alias("threshold")
    return find_streaks(hot_days, min_days, peak, threshold)


def best_travel_week(days: DataFrame, length: int = 7) -> DataFrame:
    """Find each city's start month and day with the best mean score for a ``length``-day stay."""
    last_date = lead("observed_date", length - 1).over(city_time_window())
    stays = days.select(
        "city",
        col("month").alias("start_month"),
        col("day").alias("start_day"),
        F.sum("score")
        .over(city_time_window().rowsBetween(0, length - 1))
        .alias("points"),
        (datediff(last_date, "observed_date") == length - 1).alias("unbroken"),
    ).filter("unbroken")
    start_scores = stays.groupBy("city", "start_month", "start_day").agg(
        count("*").alias("stays"),
        (F.sum("points") / (count("*") * length)).alias("mean_score"),
    )
    rank_window = Window.partitionBy("city").orderBy(
        desc("mean_score"), "start_month", "start_day"
    )
    return (
        start_scores.withColumn("rank", row_number().over(rank_window))
        .filter("rank = 1")
        .drop("rank")
    )


def rolling_comfort(days: DataFrame, length: int = 30) -> DataFrame:
    """Compute trailing ``length``-day means and totals; missing dates shrink the window."""
    trailing_window = (
        Window.partitionBy("city").orderBy("day_no").rangeBetween(1 - length, 0)
    )
    return days.withColumn("day_no", unix_date("observed_date")).select(
        "city",
        "observed_date",
        count("*").over(trailing_window).cast("int").alias("days"),
        avg("score").over(trailing_window).alias("mean_score"),
        avg("avg_temp").over(trailing_window).alias("mean_temp"),
        F.sum("precipitation").over(trailing_window).alias("total_precipitation"),
    )


def fill_temperature_gaps(days: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Return one row per date from each city's first to its last temperature reading.

    Gaps of up to ``max_gap_days`` are linearly interpolated; longer gaps are left null.
    """
    readings = days.filter("avg_temp IS NOT NULL").select(
        "city",
        "observed_date",
        "avg_temp",
        lead("avg_temp").over(city_time_window()).alias("next_temp"),
        datediff(lead("observed_date").over(city_time_window()), "observed_date").alias(
            "span"
        ),
    )
    step = col("step")
    span = col("span")
    temp = col("avg_temp")
    is_observed = step == 0
    is_short_gap = span <= max_gap_days + 1
    interpolated = temp + (col("next_temp") - temp) * step / span
    source = (
        when(is_observed, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return readings.withColumn(
        "step", expr("explode(sequence(0, coalesce(span, 1) - 1))")
    ).select(
        "city",
        date_add("observed_date", step).alias("observed_date"),
        when(is_observed, temp).when(is_short_gap, interpolated).alias("avg_temp"),
        source.alias("source"),
    )


def coverage_gaps(observations: DataFrame) -> DataFrame:
    """Find missing date ranges per city. Accepts any cleaned rows, including duplicates."""
    city_dates = named(observations).selectExpr(
        "city", "CAST(observed_at AS DATE) AS observed_date"
    )
    next_date = lead("observed_date").over(city_time_window())
    gaps = city_dates.distinct().select(
        "city",
        date_add("observed_date", 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, "observed_date") - 1).alias("missing_days"),
    )
    return gaps.filter("missing_days > 0")
