"""Data profiling for the history table: schema, summary statistics and distributions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from fairdays.functions.comfort import SCORED_MEASURES
from fairdays.functions.times import month_label, season_index
from fairdays.operators.ordering import top_n_per_group
from fairdays.operators.scoring import named
from fairdays.operators.statistics import (
    QUARTILES,
    describe,
    most_frequent,
    pearson_correlation,
    value_counts,
)
from fairdays.schemas import HISTORY_KEY

CORRELATION_COLUMNS = ("avg_temp", "precipitation", "wind_speed", "score")
WHISKER_IQR_MULTIPLIER = 1.5

# Measures have one decimal and often fall exactly on an IQR fence; allow for floating-point error.
_FENCE_TOLERANCE = 1e-9


def summary(history: DataFrame) -> DataFrame:
    """Return a single row with the history's size, date range and value ranges."""
    return history.agg(
        F.count("*").alias("row_count"),
        count_distinct("city").alias("city_count"),
        count_if("recommended").alias("recommended_days"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
        F.min("avg_temp").alias("min_avg_temp"),
        F.max("avg_temp").alias("max_avg_temp"),
        F.max("precipitation").alias("max_precipitation"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def preview(history: DataFrame, count: int = 5) -> DataFrame:
    """Return the earliest ``count`` rows, numbered by ``position``."""
    order = ["observed_at", asc_nulls_last("city")]
    earliest = history.orderBy(*order).limit(count)
    return earliest.select(
        row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def filter_earliest_timestamps(df: DataFrame, count: int = 5) -> DataFrame:
    """Return all rows with one of the earliest ``count`` distinct timestamps.

    A preview needs only these rows, so building the history from them avoids shuffling the rest.
    """
    timestamps = df.select("observed_at").distinct().orderBy("observed_at").limit(count)
    return df.filter(
        col("observed_at") <= timestamps.agg(F.max("observed_at")).scalar()
    )


def column_types(table: DataFrame) -> DataFrame:
    """Return the name and data type of each column."""
    values_sql = ", ".join(f"({name!r}, {dtype!r})" for name, dtype in table.dtypes)
    return table.sparkSession.sql(
        f"VALUES {values_sql} AS columns(column_name, data_type)"
    )


def null_counts(table: DataFrame) -> DataFrame:
    """Return the data type and null count of each column, computed in a single pass."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count_if(isnull(name)).alias("null_count"),
        )
        for name, dtype in table.dtypes
    )
    counts = table.agg(
        array(*column_stats).alias("columns"), F.count("*").alias("row_count")
    )
    return counts.select(inline("columns"), "row_count")


def describe_numeric(table: DataFrame) -> DataFrame:
    """Compute the exact count, mean, stddev, min, max and quartiles of each numeric column."""
    names = [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]
    numeric_df = table.select(*(col(name).cast("double") for name in names))
    counts = value_counts(
        numeric_df.unpivot([], names, "column_name", "value"), ["column_name"]
    )
    return _join_column_stats(numeric_df, describe(counts, ["column_name"])).fillna(
        {"value_count": 0}
    )


def describe_categorical(table: DataFrame) -> DataFrame:
    """Compute the count, distinct count and most frequent value of each string column."""
    names = [name for name, dtype in table.dtypes if dtype == "string"]
    counts = value_counts(
        table.unpivot([], names, "column_name", "value"), ["column_name"]
    )
    stats = counts.groupBy("column_name").agg(
        F.sum("count").alias("value_count"),
        F.count("*").alias("distinct_count"),
        most_frequent("value", "count").alias("top_value"),
        F.max("count").alias("top_count"),
    )
    all_column_stats = _join_column_stats(table.select(*names), stats)
    return all_column_stats.fillna({"value_count": 0, "distinct_count": 0})


def correlation_matrix(
    history: DataFrame, names: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Compute Pearson correlations in a single pass, using pairwise-complete observations."""
    correlations = {(a, a): when(F.min(a) < F.max(a), 1.0) for a in names}
    for a, b in combinations(names, 2):
        correlations[a, b] = correlations[b, a] = pearson_correlation(col(a), col(b))
    rows = (
        struct(lit(a).alias("variable"), *(correlations[a, b].alias(b) for b in names))
        for a in names
    )
    return history.agg(array(*rows).alias("matrix")).select(inline("matrix"))


def season_box_stats(history: DataFrame, measure: str = "avg_temp") -> DataFrame:
    """Compute box plot statistics per season: quartiles, whiskers and outlier count."""
    counts = value_counts(
        history.select("season", col(measure).alias("value")), ["season"]
    )
    quartiles = describe(counts, ["season"]).select("season", "value_count", *QUARTILES)
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = (q3 - q1) * WHISKER_IQR_MULTIPLIER + _FENCE_TOLERANCE
    is_inlier = value.between(q1 - fence_offset, q3 + fence_offset)
    return (
        counts.join(broadcast(quartiles), "season")
        .groupBy(
            "season",
            season_index(col("season")).alias("position"),
            *quartiles.columns[1:],
        )
        .agg(
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("outliers"),
        )
    )


def approximate_quartiles(history: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate quartiles per city and measure, with a rank error of about 1 / ``accuracy``."""

    def summarize_measure(measure: str) -> Column:
        quartiles = percentile_approx(measure, list(QUARTILES.values()), accuracy)
        return struct(
            lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        )

    summaries = array(*map(summarize_measure, SCORED_MEASURES)).alias("summaries")
    city_summaries = named(history).groupBy("city").agg(summaries)
    return city_summaries.select("city", inline("summaries")).filter("value_count > 0")


def monthly_climate(history: DataFrame) -> DataFrame:
    """Average temperature and precipitation by calendar month, across all cities and years."""
    return history.groupBy("month").agg(
        month_label(col("month")).alias("month_label"),
        F.count("*").alias("days"),
        avg("avg_temp").alias("mean_temp"),
        avg("precipitation").alias("mean_precipitation"),
    )


def top_conditions(history: DataFrame, count: int = 5) -> DataFrame:
    """Return the most frequent condition labels, with percentages relative to those labels only."""
    order = [desc("row_count"), "conditions"]
    labelled_rows = history.filter("conditions IS NOT NULL")
    counts = labelled_rows.groupBy("conditions").agg(F.count("*").alias("row_count"))
    top_labels = counts.orderBy(*order).limit(count)
    return top_labels.select(
        "conditions",
        row_number().over(Window.orderBy(*order)).alias("position"),
        "row_count",
        expr("100 * row_count / sum(row_count) OVER ()").alias("percent"),
    )


def wind_visibility_points(history: DataFrame) -> DataFrame:
    """Count rows per season, wind speed and visibility for a weighted scatter plot."""
    points = history.filter("wind_speed IS NOT NULL AND visibility IS NOT NULL")
    return points.groupBy("season", "wind_speed", "visibility").agg(
        F.count("*").alias("row_count")
    )


def scatter_sample(
    history: DataFrame, per_season: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample points uniformly per season, by hash so the result is independent of row order."""
    points = (
        named(history)
        .filter("wind_speed IS NOT NULL AND visibility IS NOT NULL")
        .select("season", *HISTORY_KEY, "wind_speed", "visibility")
        .withColumn("lot", xxhash64(lit(seed), *HISTORY_KEY))
    )
    sample = top_n_per_group(
        points, ["season"], ["lot", *HISTORY_KEY], per_season, HISTORY_KEY
    )
    return sample.drop("lot", "position")


def _join_column_stats(table: DataFrame, stats: DataFrame) -> DataFrame:
    names = column_types(table).select("column_name")
    return names.join(broadcast(stats), "column_name", "left")
