"""Audit reports on the raw observations that daily loads kept, merged, revised or skipped.

Unlike the history, the input is not deduplicated, so keys can be arbitrarily skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnull,
    lag,
    lead,
    max_by,
    month,
    row_number,
    struct,
    xxhash64,
    year,
    zeroifnull,
)

from fairdays.functions.comfort import DEFAULT_RULES, ComfortRules
from fairdays.operators.joins import null_safe_join, lookup
from fairdays.operators.ordering import RANGE_ID, with_range_id, split_skewed_groups
from fairdays.operators.scoring import clean_observations, named, parse
from fairdays.operators.statistics import describe
from fairdays.runtime import checkpoint, stage
from fairdays.schemas import HISTORY_KEY, MEASURES

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def cleaning_log(raw: DataFrame) -> DataFrame:
    """Return kept and dropped row counts per run, with precipitation statistics for kept rows."""
    counts = checkpoint(
        parse(raw)
        .selectExpr(
            "run_date", "observed_at IS NOT NULL AS kept", "precipitation AS value"
        )
        .groupBy("run_date", "kept", "value")
        .count()
    )
    run_counts = counts.groupBy("run_date").agg(
        expr("sum(IF(kept, count, 0))").alias("rows_kept"),
        expr("sum(IF(kept, 0, count))").alias("rows_dropped"),
    )
    stats = describe(counts.filter("kept AND value IS NOT NULL"), ["run_date"])
    return null_safe_join(run_counts, stats, ["run_date"], "left").fillna(
        {"value_count": 0}
    )


def merge_log(raw: DataFrame) -> DataFrame:
    """Return insert and update counts per daily run, with the history's resulting size and range.

    Merges are not replayed: a key counts as inserted by the first run that contains it.
    """
    key_counts = clean_observations(raw).groupBy(*HISTORY_KEY, "run_date").count()
    is_first = (
        row_number().over(Window.partitionBy(*HISTORY_KEY).orderBy("run_date")) == 1
    )
    run_stats = (
        key_counts.withColumn("is_first", is_first)
        .groupBy("run_date")
        .agg(
            F.sum("count").alias("batch_rows"),
            count_if("is_first").alias("inserted"),
            count_if(~col("is_first")).alias("replaced"),
            F.min("observed_at").alias("earliest"),
            F.max("observed_at").alias("latest"),
        )
    )
    cumulative_window = _preceding_runs_window(0)
    return run_stats.select(
        "run_date",
        "batch_rows",
        "inserted",
        "replaced",
        F.sum("inserted").over(cumulative_window).alias("history_rows"),
        F.min("earliest").over(cumulative_window).alias("first_observed"),
        F.max("latest").over(cumulative_window).alias("last_observed"),
    ).filter("run_date IS NOT NULL")


def missed_runs(raw: DataFrame) -> DataFrame:
    """Count the runs with no valid row for each daily-feed city since it first appeared.

    ``silent_runs`` counts the runs since the city last appeared, which identifies stale feeds.
    """
    # One row per run date, so the unpartitioned window and the broadcast stay small.
    runs = raw.filter("run_date IS NOT NULL").select("run_date").distinct()
    runs = runs.withColumn(
        "later", row_number().over(Window.orderBy(desc("run_date"))) - 1
    )
    city_runs = named(clean_observations(raw)).select("city", "run_date").distinct()
    return (
        city_runs.join(broadcast(runs), "run_date")
        .groupBy("city")
        .agg(
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            count("*").alias("delivered_runs"),
            (F.max("later") + 1 - count("*")).alias("missed_runs"),
            F.min("later").cast("bigint").alias("silent_runs"),
        )
    )


def rows_behind_mark(raw: DataFrame) -> DataFrame:
    """Return late-arriving rows that the incremental star schema load's watermark skips.

    Each row is classified as a correction or a new day.
    """
    observations = clean_observations(raw).selectExpr(
        "row_id", "run_date", *HISTORY_KEY, "CAST(observed_at AS DATE) AS observed_date"
    )
    # One row per run date, so this is small enough to broadcast.
    watermarks = (
        observations.groupBy("run_date")
        .agg(F.max("observed_date").alias("latest"))
        .select(
            "run_date", F.max("latest").over(_preceding_runs_window(-1)).alias("mark")
        )
    )
    late_rows = checkpoint(
        observations.filter("observed_date < run_date")
        .join(broadcast(watermarks), "run_date")
        .filter("observed_at <= CAST(mark AS TIMESTAMP_NTZ)")
    )
    matching_rows = lookup(
        observations, late_rows.select(*HISTORY_KEY).distinct(), HISTORY_KEY, ["row_id"]
    )
    first_seen = matching_rows.groupBy(*HISTORY_KEY).agg(
        bool_or(isnull("run_date")).alias("archived"),
        F.min("run_date").alias("first_run"),
    )
    return lookup(late_rows, first_seen, HISTORY_KEY, ["row_id"]).selectExpr(
        "row_id",
        "run_date",
        *HISTORY_KEY,
        "mark",
        "datediff(run_date, observed_date) AS days_late",
        "IF(archived OR first_run < run_date, 'correction', 'new_day') AS kind",
    )


def revisions(raw: DataFrame, rules: ComfortRules = DEFAULT_RULES) -> DataFrame:
    """Return the version history of each city and timestamp whose values were revised."""
    observations = clean_observations(raw).select(
        *HISTORY_KEY, "row_id", "run_date", *MEASURES.names, "conditions"
    )
    regular_rows, skewed_rows = split_skewed_groups(observations, HISTORY_KEY)
    versions = _build_versions(regular_rows)
    if skewed_rows is not None:
        versions = versions.unionByName(_build_versions_for_skewed_keys(skewed_rows))
    return versions.filter("version > 1 OR replaced_by IS NOT NULL").select(
        *HISTORY_KEY,
        col("version").cast("int"),
        "row_id",
        "run_date",
        "avg_temp",
        rules.score(rules.flags()).alias("score"),
        "replaced_by",
    )


def approximate_coverage(raw: DataFrame) -> DataFrame:
    """Estimate distinct cities and city-days per month, per year and overall.

    Only one sketch per task and month is shuffled; yearly and overall totals merge those sketches.
    """
    columns_by_metric = {"cities": ["city"], "city_days": HISTORY_KEY}
    monthly_sketches = checkpoint(
        named(clean_observations(raw))
        .groupBy(year("observed_at").alias("year"), month("observed_at").alias("month"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(xxhash64(*columns), SKETCH_PRECISION).alias(name)
                for name, columns in columns_by_metric.items()
            ),
        )
    )
    aggregates = [
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(
            _estimate_cardinality(hll_union_agg(name)).alias(name)
            for name in columns_by_metric
        ),
    ]
    periods = monthly_sketches.groupingSets(
        [["year", "month"], ["year"]], "year", "month"
    ).agg(*aggregates)
    return periods.unionByName(
        monthly_sketches.agg(*aggregates), allowMissingColumns=True
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count of an HLL sketch.

    An unmerged sketch's estimate depends on insertion order; the self-union removes that effect.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _observation_struct() -> Column:
    return struct(*HISTORY_KEY, *MEASURES.names, "conditions")


def _build_versions(observations: DataFrame) -> DataFrame:
    """Drop consecutive duplicates per key and add ``version`` and ``replaced_by``."""
    key_window = Window.partitionBy(*HISTORY_KEY).orderBy("row_id")
    return _number_changes(
        observations, key_window, lag(_observation_struct()).over(key_window)
    )


def _build_versions_for_skewed_keys(observations: DataFrame) -> DataFrame:
    """Build the same result as ``_build_versions``, splitting skewed keys into ranges.

    Changes are detected within each range, starting from the previous range's last observation.
    Version offsets and ``replaced_by`` are then resolved across ranges.
    """
    ranged_rows = with_range_id(observations, [*HISTORY_KEY, "row_id"])
    range_key = [*HISTORY_KEY, RANGE_ID]
    # One row per range, so the unpartitioned window and the broadcast stay small.
    boundaries = (
        ranged_rows.groupBy(RANGE_ID)
        .agg(
            max_by(_observation_struct(), struct(*HISTORY_KEY, "row_id")).alias("last")
        )
        .select(RANGE_ID, lag("last").over(Window.orderBy(RANGE_ID)).alias("before"))
    )
    range_window = Window.partitionBy(*range_key).orderBy("row_id")
    previous = coalesce(lag(_observation_struct()).over(range_window), "before")
    changes = _number_changes(
        ranged_rows.join(broadcast(boundaries), RANGE_ID), range_window, previous
    )
    changes = stage(changes.drop("before"))

    cross_range_window = Window.partitionBy(*HISTORY_KEY).orderBy(RANGE_ID)
    range_offsets = changes.groupBy(*range_key).agg(
        (F.sum(count("*")).over(cross_range_window) - count("*")).alias("earlier"),
        lead(F.min("row_id")).over(cross_range_window).alias("next_change"),
    )
    return lookup(changes, range_offsets, range_key, spread_by=["row_id"]).selectExpr(
        *observations.columns,
        "version + earlier AS version",
        "coalesce(replaced_by, next_change) AS replaced_by",
    )


def _number_changes(
    observations: DataFrame, window: WindowSpec, previous: Column
) -> DataFrame:
    changes = observations.withColumn(
        "repeat", _observation_struct().eqNullSafe(previous)
    ).filter("NOT repeat")
    return changes.drop("repeat").withColumns(
        {
            "version": row_number().over(window),
            "replaced_by": lead("row_id").over(window),
        }
    )


def _preceding_runs_window(offset: int) -> WindowSpec:
    """Return a cumulative window by run date, with the archive (null date) first.

    The input has one row per date, so no partitioning is needed.
    """
    return Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, offset)
