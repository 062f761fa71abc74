"""Travel reports: weather comfort indicators per city.

Each report takes history rows, or facts joined to their dimensions, and starts with an
aggregation that Spark can partially compute on the map side.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    struct,
    try_divide,
    try_mod,
    zeroifnull,
)

from fairdays.functions.comfort import DEFAULT_RULES, ComfortRules
from fairdays.functions.units import rain_per_day, wind_in_kmh
from fairdays.operators.ordering import with_global_row_number, top_n_per_group
from fairdays.operators.scoring import named
from fairdays.operators.statistics import most_frequent

# Minimum sample size for a city's monthly share of recommended days to be meaningful.
MIN_DAYS_FOR_SHARE = 20

# The first and latest years in the archive.
COMPARED_YEARS = (2020, 2025)

# Maps each comfort factor to its (measure column, flag column).
FACTORS = {
    "temperature": ("avg_temp", "ideal_temp"),
    "rain": ("precipitation", "low_rain"),
    "wind": ("wind_speed", "low_wind"),
    "visibility": ("visibility", "good_visibility"),
}

INDICATORS = {
    "days": "count(*)",
    "ideal_temp_days": "count_if(ideal_temp)",
    "low_rain_days": "count_if(low_rain)",
    "low_wind_days": "count_if(low_wind)",
    "calm_dry_days": "count_if(low_rain AND low_wind)",
    "recommended_days": "count_if(recommended)",
    "mean_score": "avg(score)",
}


def indicator_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions for the given ``INDICATORS``, shared by all reports."""
    return [F.expr(f"{INDICATORS[name]} AS {name}") for name in names]


def monthly_shares(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the ``share`` of recommended days per city and calendar month, across all years."""
    return (
        named(history)
        .groupBy("city", "month")
        .agg(*indicator_aggregates("days", "recommended_days"), *extra_aggs)
        .withColumn("share", F.expr("recommended_days / days"))
    )


def best_months(history: DataFrame) -> DataFrame:
    """Pivot the monthly shares into columns ``m01`` to ``m12``; months without data are null."""
    month_cols = (
        F.expr(f"max(share) FILTER (WHERE month = {m}) AS m{m:02d}")
        for m in range(1, 13)
    )
    return monthly_shares(history).groupBy("city").agg(*month_cols)


def travel_seasons(
    history: DataFrame, min_share: float = 0.5, min_days: int = 7
) -> DataFrame:
    """Find each city's travel seasons: consecutive weeks that meet ``min_share`` and ``min_days``.

    Week 1 starts on 1 January and week 52 includes the remaining days of the year. A season may
    wrap around the year end, in which case ``first_week`` is greater than ``last_week``.
    """
    qualifying_weeks_df = (
        named(history)
        .groupBy(
            "city", F.expr("int(least((dayofyear(observed_at) + 6) div 7, 52)) AS week")
        )
        .agg(*indicator_aggregates("days", "recommended_days"))
        .filter(
            (col("days") >= min_days) & (F.expr("recommended_days / days") >= min_share)
        )
    )
    week_window = Window.partitionBy("city").orderBy("week")
    gap_counts_df = qualifying_weeks_df.withColumns(
        {
            "poor_before": col("week") - row_number().over(week_window),
            "poor_in_all": 52 - count("*").over(Window.partitionBy("city")),
        }
    )
    # Gaps and islands: the modulo merges the islands on either side of New Year into one season.
    season_id = zeroifnull(try_mod("poor_before", "poor_in_all")).alias("season")
    week_sort_key = F.expr("struct(-poor_before, week)")
    return (
        gap_counts_df.groupBy("city", season_id)
        .agg(
            min_by("week", week_sort_key).alias("first_week"),
            max_by("week", week_sort_key).alias("last_week"),
            count("*").cast("int").alias("weeks"),
            (F.sum("recommended_days") / F.sum("days")).alias("share"),
        )
        .drop("season")
    )


def recommended_days(history: DataFrame) -> DataFrame:
    """Rank cities by their number of recommended days, ascending, omitting those with none."""
    recommended_df = named(history).filter("recommended")
    counts_df = recommended_df.groupBy("city").agg(
        *indicator_aggregates("recommended_days")
    )
    return with_global_row_number(counts_df, ["recommended_days", "city"])


def top_destinations(
    history: DataFrame, top_n: int = 10, min_days: int = MIN_DAYS_FOR_SHARE
) -> DataFrame:
    """Return the ``top_n`` cities by share of recommended days for each calendar month."""
    shares_df = monthly_shares(history, *indicator_aggregates("mean_score")).filter(
        col("days") >= min_days
    )
    order_by = [desc("share"), desc("mean_score"), "city"]
    return top_n_per_group(
        shares_df, ["month"], order_by, top_n, spread_by=["city"]
    ).selectExpr(
        "month", "position", "city", "days", "share AS recommended_share", "mean_score"
    )


def monthly_score(history: DataFrame) -> DataFrame:
    """Compute the mean score per city and calendar month, and rank the months within each city."""
    monthly_df = (
        named(history)
        .groupBy("city", "month")
        .agg(*indicator_aggregates("days", "mean_score"))
    )
    rank_window = Window.partitionBy("city").orderBy(desc("mean_score"))
    return monthly_df.withColumn("month_rank", rank().over(rank_window))


def monthly_indicators(history: DataFrame) -> DataFrame:
    """Compute all indicators per city, year and month."""
    return (
        named(history)
        .groupBy("city", "year", "month")
        .agg(*indicator_aggregates(*INDICATORS))
    )


def comfort_day_counts(history: DataFrame) -> DataFrame:
    """Count dry, calm, calm-dry and ideal-temperature days per city, with rates for the last two."""
    indicator_names = (
        "days",
        "low_rain_days",
        "low_wind_days",
        "calm_dry_days",
        "ideal_temp_days",
    )
    per_city_df = (
        named(history).groupBy("city").agg(*indicator_aggregates(*indicator_names))
    )
    return per_city_df.selectExpr(
        "*",
        "calm_dry_days / days AS calm_dry_rate",
        "ideal_temp_days / days AS ideal_temp_rate",
    )


def city_overview(history: DataFrame) -> DataFrame:
    """Summarise each city's date range, mean measures, mean score and most frequent condition.

    Rows are pre-aggregated by condition, so the means and the mode need only one pass.
    """
    mean_source_cols = {
        "mean_temp": "avg_temp",
        "mean_humidity": "humidity",
        "mean_precipitation": "precipitation",
        "mean_wind": "wind_speed",
        "mean_visibility": "visibility",
        "mean_score": "score",
    }
    per_condition_df = (
        named(history)
        .groupBy("city", "conditions")
        .agg(
            *indicator_aggregates("days"),
            F.min("observed_at").alias("first_observed"),
            F.max("observed_at").alias("last_observed"),
            *(F.sum(name).alias(f"{name}_sum") for name in mean_source_cols.values()),
            *(count(name).alias(f"{name}_count") for name in mean_source_cols.values()),
        )
    )
    return per_condition_df.groupBy("city").agg(
        F.sum("days").alias("days"),
        F.min("first_observed").alias("first_observed"),
        F.max("last_observed").alias("last_observed"),
        *(
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(output_name)
            for output_name, name in mean_source_cols.items()
        ),
        most_frequent("conditions", "days").alias("usual_condition"),
    )


def compare_years(history: DataFrame, year_a: int, year_b: int) -> DataFrame:
    """Compare each city's indicators between two years, by month and for the full year (month 0).

    Changes are reported as rates because either year may be incomplete.
    """
    agg_exprs = {
        "days": INDICATORS["days"],
        "ideal_days": INDICATORS["ideal_temp_days"],
        "calm_dry_days": INDICATORS["calm_dry_days"],
        "points": "sum(score)",
    }
    yearly_exprs = {
        f"{name}_{suffix}": f"{expr} FILTER (WHERE year = {year:d})"
        for name, expr in agg_exprs.items()
        for suffix, year in (("a", year_a), ("b", year_b))
    }
    filtered_df = named(history).filter(col("year").isin(year_a, year_b))
    monthly_df = filtered_df.groupBy("city", "month").agg(
        *(F.expr(expr).alias(name) for name, expr in yearly_exprs.items())
    )
    return (
        monthly_df.withColumn("month", explode(array("month", lit(0))))
        .groupBy("city", "month")
        .agg(*(F.sum(name).alias(name) for name in yearly_exprs))
        .withColumns(
            {
                "mean_score_a": try_divide("points_a", "days_a"),
                "mean_score_b": try_divide("points_b", "days_b"),
                "ideal_rate_change": _change_per_day("ideal_days"),
                "calm_dry_rate_change": _change_per_day("calm_dry_days"),
                "score_change": _change_per_day("points"),
            }
        )
        .drop("points_a", "points_b")
    )


def indicator_totals(history: DataFrame) -> DataFrame:
    """Compute an indicator cube over city, year and season; rolled-up columns are null.

    Subtotals are rolled up from the finest-grained aggregates rather than the input rows. Each
    city then has one row per subtotal, so a row count gives the number of distinct cities.
    """
    sum_aggs = [
        F.sum(name).alias(name) for name in ("days", "recommended_days", "points")
    ]
    base_agg_df = (
        named(history)
        .groupBy("city", "year", "season")
        .agg(
            *indicator_aggregates("days", "recommended_days"),
            F.sum("score").alias("points"),
        )
    )
    grouping_sets = [
        ["city", *cols] for cols in ([], ["year"], ["season"], ["year", "season"])
    ]
    per_city_df = base_agg_df.groupingSets(grouping_sets, "city", "year", "season").agg(
        *sum_aggs
    )
    return (
        per_city_df.withColumn("city", explode(array("city", lit(None))))
        .groupBy("city", "year", "season")
        .agg(
            F.sum("days").alias("days"),
            count("*").alias("cities"),
            F.sum("recommended_days").alias("recommended_days"),
            (F.sum("points") / F.sum("days")).alias("mean_score"),
        )
    )


def limiting_factors(history: DataFrame) -> DataFrame:
    """Count the days each factor failed, was null or was the only failure, per city and season."""
    failure_count = reduce(
        add, ((~col(flag)).cast("int") for _, flag in FACTORS.values())
    )
    factor_structs = (
        struct(
            lit(factor).alias("factor"),
            *indicator_aggregates("days"),
            count_if(~col(flag)).alias("failed_days"),
            count_if(isnull(measure)).alias("missing_days"),
            count_if(~col(flag) & (failure_count == 1)).alias("sole_days"),
        )
        for factor, (measure, flag) in FACTORS.items()
    )
    agg_df = (
        named(history)
        .groupBy("city", "season")
        .agg(array(*factor_structs).alias("factors"))
    )
    return agg_df.select("city", "season", inline("factors"))


def standard_scenarios(
    rules: ComfortRules = DEFAULT_RULES,
) -> dict[str, dict[str, Column]]:
    """Return comfort columns for the baseline, a 28-degree upper limit and each unit correction."""
    return {
        "base": rules.columns(),
        "max_28": replace(rules, warmest=28.0).columns(),
        "wind_kmh": rules.columns(wind_speed=wind_in_kmh()),
        "rain_per_day": rules.columns(precipitation=rain_per_day()),
    }


def score_sensitivity(
    history: DataFrame, scenarios: Mapping[str, Mapping[str, Column]] | None = None
) -> DataFrame:
    """Measure how rescoring changes the recommendations per city and scenario, in a single pass."""
    scenario_structs = (
        struct(
            lit(name).alias("scenario"),
            *indicator_aggregates("days"),
            count_if(scenario_cols["recommended"]).alias("recommended_days"),
            count_if(scenario_cols["recommended"] != col("recommended")).alias(
                "flipped_days"
            ),
            avg(scenario_cols["score"]).alias("mean_score"),
        )
        for name, scenario_cols in (scenarios or standard_scenarios()).items()
    )
    agg_df = (
        named(history).groupBy("city").agg(array(*scenario_structs).alias("outcomes"))
    )
    return agg_df.select("city", inline("outcomes"))


def _change_per_day(metric: str) -> Column:
    return try_divide(f"{metric}_b", "days_b") - try_divide(f"{metric}_a", "days_a")
