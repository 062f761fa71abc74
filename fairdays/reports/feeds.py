"""Reports comparing the daily feed and its forecasts with the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    expr,
    inline,
    lag,
    lit,
    struct,
)

from fairdays.functions.comfort import DEFAULT_RULES, SCORED_MEASURES, ComfortRules
from fairdays.functions.units import KMH_PER_MS, is_daily, rain_per_day, wind_in_kmh
from fairdays.operators.dedup import keep_last
from fairdays.operators.forecasts import (
    parse_distinct_responses,
    explode_intervals,
    with_intervals,
)
from fairdays.operators.geocodes import COORDINATE_COLUMNS
from fairdays.operators.joins import lookup, salted_join
from fairdays.operators.scoring import clean_observations, named, replace_nan_with_null
from fairdays.operators.statistics import most_frequent
from fairdays.runtime import checkpoint
from fairdays.schemas import HISTORY_KEY

COMPARED_MEASURES = (
    "avg_temp",
    "humidity",
    "precipitation",
    "wind_speed",
    "visibility",
)
INTERVALS_PER_DAY = 8


def join_daily_with_archive(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the latest daily row per key, with values from its latest archive row.

    Archive values are added as ``archive_<column>`` and are null if there is no archive row.
    """
    observations = named(clean_observations(raw)).withColumn("daily", is_daily())
    # The feeds overlap by only a few weeks, so filter out earlier years before the shuffle.
    daily_start = observations.filter("daily").agg(F.min("observed_at")).scalar()
    overlap = observations.filter(col("observed_at") >= daily_start)
    latest_per_feed = keep_last(overlap, [*HISTORY_KEY, "daily"], ["row_id"])
    feed_window = Window.partitionBy(*HISTORY_KEY).orderBy("daily")
    archive_columns = {
        f"archive_{name}": lag(name).over(feed_window) for name in columns
    }
    return latest_per_feed.withColumns(archive_columns).filter("daily").drop("daily")


def feed_agreement(raw: DataFrame) -> DataFrame:
    """Compare the daily feed with the archive on overlapping days, per city and measure."""
    measure_pairs = (
        expr(
            f"struct('{name}' AS measure, double(archive_{name}) AS a, double({name}) AS d)"
        )
        for name in COMPARED_MEASURES
    )
    return (
        join_daily_with_archive(raw, *COMPARED_MEASURES)
        .select("city", inline(array(*measure_pairs)))
        .filter("a IS NOT NULL AND d IS NOT NULL")
        .groupBy("city", "measure")
        .agg(
            count("*").alias("pairs"),
            avg("a").alias("archive_mean"),
            avg("d").alias("daily_mean"),
            expr("avg(abs(a - d))").alias("mean_abs_diff"),
        )
    )


def verdict_agreement(raw: DataFrame, rules: ComfortRules = DEFAULT_RULES) -> DataFrame:
    """Count overlapping days per city recommended by only the daily feed or only the archive.

    Daily rows are evaluated twice: as ``delivered``, and ``converted`` to the archive's units.
    """
    archive_columns = rules.columns(
        **{name: col(f"archive_{name}") for name in SCORED_MEASURES}
    )
    columns_by_units = {
        "delivered": rules.columns(),
        "converted": rules.columns(
            wind_speed=wind_in_kmh(), precipitation=rain_per_day()
        ),
    }
    recommendations = (
        struct(lit(units).alias("units"), columns["recommended"].alias("promised"))
        for units, columns in columns_by_units.items()
    )
    return (
        join_daily_with_archive(raw, "row_id", *SCORED_MEASURES)
        .filter("archive_row_id IS NOT NULL")
        .select(
            "city",
            archive_columns["recommended"].alias("measured"),
            inline(array(*recommendations)),
        )
        .groupBy("city", "units")
        .agg(
            count("*").alias("pairs"),
            expr("count_if(promised AND NOT measured) AS false_promises"),
            expr("count_if(measured AND NOT promised) AS missed_days"),
            expr("count_if(promised = measured) / count(*) AS agreement"),
        )
    )


def label_crosswalk(raw: DataFrame) -> DataFrame:
    """Count daily/archive label pairs and flag the most frequent match for each daily label."""
    pair_counts = checkpoint(
        join_daily_with_archive(raw, "conditions")
        .selectExpr("conditions AS daily_label", "archive_conditions AS archive_label")
        .dropna()
        .groupBy("daily_label", "archive_label")
        .agg(count("*").alias("pairs"))
    )
    label_stats = pair_counts.groupBy("daily_label").agg(
        F.sum("pairs").alias("total"),
        most_frequent("archive_label", "pairs").alias("best"),
    )
    return lookup(
        pair_counts, label_stats, ["daily_label"], spread_by=["archive_label"]
    ).selectExpr(
        *pair_counts.columns,
        "pairs / total AS share",
        "archive_label = best AS best_match",
    )


def forecast_calendar_days(responses: DataFrame, places: DataFrame) -> DataFrame:
    """Aggregate the latest forecast of each interval to UTC days, in the archive's units."""
    recency_order = ["response_id", "position"]
    intervals = explode_intervals(with_intervals(responses))
    valid_intervals = intervals.dropna(subset=["forecast_at", "temp", "wind_speed"])
    latest_per_place = keep_last(
        valid_intervals, [*COORDINATE_COLUMNS, "dt"], recency_order
    )
    city_forecasts = salted_join(
        places, latest_per_place, COORDINATE_COLUMNS, spread_by=["city"]
    )
    latest_per_city = keep_last(city_forecasts, ["city", "dt"], recency_order)
    return latest_per_city.groupBy(
        "city", col("forecast_at").cast("date").alias("forecast_date")
    ).agg(
        count("*").cast("int").alias("intervals"),
        avg("temp").alias("avg_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.sum("rain").alias("precipitation"),
        (avg("wind_speed") * KMH_PER_MS).alias("wind_kmh"),
    )


def forecast_error_by_lead(
    responses: DataFrame, places: DataFrame, archive: DataFrame
) -> DataFrame:
    """Compute bias and MAE of full-day mean temperature forecasts per city and lead time."""
    predictions = checkpoint(
        explode_intervals(parse_distinct_responses(responses))
        .dropna(subset=["forecast_at", "temp"])
        .withColumn("datetime", col("forecast_at").cast("date"))
        .withColumn("lead_days", datediff("datetime", col("fetched_at").cast("date")))
        .groupBy("response_id", *COORDINATE_COLUMNS, "datetime", "lead_days")
        .agg(count("*").alias("intervals"), avg("temp").alias("predicted"))
        .filter(col("intervals") == INTERVALS_PER_DAY)
    )
    # Literal bounds are pushed down to the Parquet scan, which then skips years of archive data.
    min_date, max_date = predictions.agg(F.min("datetime"), F.max("datetime")).first()
    recent_archive = archive.filter(col("datetime").between(min_date, max_date))
    actuals = checkpoint(
        replace_nan_with_null(
            keep_last(recent_archive, ["name", "datetime"], ["line_no"])
        )
        .filter("temp IS NOT NULL")
        .selectExpr("name AS city", "datetime", "temp")
        .join(places, "city")
    )
    # Co-located cities share forecasts, so errors are summed once per distinct measurement.
    measurement_key = [*COORDINATE_COLUMNS, "datetime", "temp"]
    error = col("predicted") - col("temp")
    distinct_actuals = actuals.select(*measurement_key).distinct()
    errors = (
        lookup(
            predictions,
            distinct_actuals,
            [*COORDINATE_COLUMNS, "datetime"],
            spread_by=["response_id"],
        )
        .groupBy(*measurement_key, "lead_days")
        .agg(
            count("*").alias("n"),
            F.sum(error).alias("net"),
            F.sum(F.abs(error)).alias("gross"),
        )
    )
    return (
        salted_join(actuals, errors, measurement_key, spread_by=["city"])
        .groupBy("city", "lead_days")
        .agg(
            F.sum("n").alias("predictions"),
            (F.sum("net") / F.sum("n")).alias("bias"),
            (F.sum("gross") / F.sum("n")).alias("mean_abs_error"),
        )
    )
