"""Forecast the probability that an upcoming day is good for a visit."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    rint,
    struct,
    when,
)

from fairdays.functions.comfort import DEFAULT_RULES, ComfortRules
from fairdays.functions.units import is_plausible_temp
from fairdays.models.training import to_weighted_examples
from fairdays.reports.series import city_time_window
from fairdays.runtime import stage

# A temperature within the margin of a limit may well cross it the next day; one at the maximum
# shortfall beyond the margin is unlikely to return to range. Both are in degrees Celsius.
_LOGIT_MARGIN = 2.0
_MAX_SHORTFALL = 10.0


def score_outlook(
    days_df: DataFrame, horizon: int = 7, top_score: int = 100
) -> DataFrame:
    """Return the probability of ``top_score`` on each upcoming day, per city and current score.

    Each city's scores are modelled as a Markov chain. Four flags give at most 16 scores, so the
    whole transition matrix fits in one row and is applied iteratively within that row.
    """
    chains_df = (
        _transition_probabilities(days_df)
        .groupBy("city", "score")
        .agg(expr("sort_array(collect_list(struct(target, chance))) AS moves"))
        .groupBy("city")
        .agg(expr("map_from_entries(collect_list(struct(score, moves))) AS chain"))
        .selectExpr(
            "*",
            f"transform_values(chain, (s, _) -> double(s = {top_score:d})) AS day_0",
        )
    )
    for day in range(1, horizon + 1):
        expectation_sql = f"aggregate(moves, 0D, (sum, m) -> sum + m.chance * day_{day - 1}[m.target])"
        probabilities = expr(
            f"transform_values(chain, (_, moves) -> {expectation_sql})"
        )
        chains_df = chains_df.withColumn(f"day_{day}", probabilities)
    probabilities_by_day = array(*(f"day_{day}" for day in range(horizon + 1)))
    return (
        chains_df.select(
            "city", posexplode(probabilities_by_day).alias("days_ahead", "chances")
        )
        .filter("days_ahead > 0")
        .select("city", explode("chances").alias("score", "chance"), "days_ahead")
        .select("city", "score", "days_ahead", "chance")
    )


def predict_next_day_probabilities(
    days_df: DataFrame, train_before: date, rules: ComfortRules = DEFAULT_RULES
) -> DataFrame:
    """Predict each day from ``train_before`` on using logistic regression on lagged features.

    The model is trained only on days before that date. Features are deliberately coarse; see
    ``to_weighted_examples``.
    """
    features = _lagged_features(rules)
    has_yesterday = (
        datediff("observed_date", lag("observed_date").over(city_time_window())) == 1
    )
    examples_df = stage(
        days_df.select(
            "city",
            col("observed_date").alias("target_date"),
            col("recommended").alias("actual"),
            has_yesterday.alias("has_yesterday"),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        ).filter("has_yesterday")
    )
    is_training = col("target_date") < train_before
    probability = _fit_logistic(examples_df.filter(is_training), list(features))
    return examples_df.filter(~is_training).select(
        "city", "target_date", "actual", probability.alias("probability")
    )


def _transition_probabilities(days_df: DataFrame) -> DataFrame:
    """Return the next-day transition probabilities from ``score`` to ``target`` for each city.

    A score with no observed transitions is treated as an absorbing state.
    """
    next_row = lead(struct("observed_date", "score")).over(city_time_window())
    is_next_day = datediff("following.observed_date", "observed_date") == 1
    return (
        days_df.withColumn("following", next_row)
        .groupBy(
            "city", "score", when(is_next_day, col("following.score")).alias("target")
        )
        .agg(count_if(is_next_day).alias("pairs"))
        .withColumn(
            "all_pairs", F.sum("pairs").over(Window.partitionBy("city", "score"))
        )
        .filter("pairs > 0 OR all_pairs = 0")
        .selectExpr(
            "city",
            "score",
            "coalesce(target, score) AS target",
            "coalesce(try_divide(pairs, all_pairs), 1D) AS chance",
        )
    )


def _lagged_features(rules: ComfortRules) -> dict[str, Column]:
    temp = when(is_plausible_temp(col("avg_temp")), col("avg_temp"))
    is_recommended = col("recommended").cast("int")
    is_settled = expr("int(low_rain AND low_wind AND good_visibility)")

    def trailing_mean(value: Column, num_rows: int | None) -> Column:
        start = Window.unboundedPreceding if num_rows is None else -num_rows
        return avg(value).over(city_time_window().rowsBetween(start, -1))

    def shortfall(degrees: Column) -> Column:
        return rint(
            least(greatest(degrees + _LOGIT_MARGIN, lit(0.0)), lit(_MAX_SHORTFALL))
        )

    weekly_temp = trailing_mean(temp, 7)
    previous_temp = coalesce(lag(temp).over(city_time_window()), weekly_temp)
    flags = ("recommended", "low_rain", "low_wind", "good_visibility")
    return {
        **{f"was_{flag}": lag(flag).over(city_time_window()) for flag in flags},
        "cold_yesterday": shortfall(rules.coolest - previous_temp),
        "hot_yesterday": shortfall(previous_temp - rules.warmest),
        "cold_week": shortfall(rules.coolest - weekly_temp),
        "hot_week": shortfall(weekly_temp - rules.warmest),
        "good_days_in_week": rint(trailing_mean(is_recommended, 7) * 7),
        "settled_tenths": rint(trailing_mean(is_settled, None) * 10),
    }


def _fit_logistic(training_df: DataFrame, features: list[str]) -> Column:
    """Return the fitted probability as a column expression, so inference needs no model object."""
    weighted_df = to_weighted_examples(
        training_df.selectExpr("double(actual) AS label", *features)
    )
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))
    assembled_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        weighted_df
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
        assembled_df
    )
    terms = (
        col(name) * float(w)
        for name, w in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-reduce(add, terms, lit(model.intercept))))
