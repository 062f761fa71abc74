"""Test models against brute-force results, injected effects and held-out data."""

from __future__ import annotations

import math
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from fairdays.models import breaks, climate_types, conditions, feed_bias, outlook
from fairdays.models.faulty_readings import score_readings
from fairdays.operators.scoring import build_daily_history
from fairdays.queries import models
from fairdays.queries.inputs import load_observations
from fairdays.queries.sql import shared_sql
from tests.builders import NAN, date_range, july, make_observation, observations, table
from tests.comparison import assert_same_rows, collect_rows, run_sql


def make_constant_profiles(spark, temps):
    schema = ", ".join(
        ["city string", *(f"{name} double" for name in climate_types.MONTH_COLUMNS)]
    )
    return table(
        spark, schema, [(str(n), *[temp] * 12) for n, temp in enumerate(temps)]
    )


@pytest.fixture
def profiles(data_dir):
    history = run_sql(data_dir, shared_sql("city_history"))
    return history.pivot_table("avg_temp", "city", "month").dropna()


def make_seasonal_rows(city, days, seed, first_id=0):
    """Generate seasonal observations for a temperate city, with autocorrelated temperatures."""
    rng, anomaly, rows = Random(seed), 0.0, []
    for index, day in enumerate(days):
        anomaly = 0.6 * anomaly + rng.gauss(0, 1.5)
        temp = 13 - 10 * math.cos(day.timetuple().tm_yday / 58.1) + anomaly
        amplitude = rng.gauss(5, 1)
        measures = {
            "avg_temp": temp,
            "min_temp": temp - amplitude + rng.gauss(0, 0.2),
            "max_temp": temp + amplitude,
            "humidity": int(rng.gauss(65, 8)),
            "wind_speed": rng.lognormvariate(2.6, 0.3),
            "visibility": rng.gauss(20, 3),
        }
        rows.append(make_observation(first_id + index, city, day, **measures))
    return rows


def test_similar_climates_approximate_exact_nearest_neighbours(
    spark, data_dir, profiles
):
    result = models.similar_climates(spark, data_dir).toPandas().sort_values("position")
    assert set(result.city) == set(profiles.index)
    for city, rows in result.groupby("city"):
        exact_distances = ((profiles.drop(city) - profiles.loc[city]) ** 2).sum(
            axis=1
        ) ** 0.5
        assert (
            list(rows.position) == [1, 2, 3, 4, 5][: len(exact_distances)]
            and rows.neighbour.is_unique
        )
        assert rows.distance.is_monotonic_increasing
        np.testing.assert_allclose(
            rows.distance, exact_distances[rows.neighbour], atol=1e-9
        )
        assert (
            rows.distance.to_numpy() <= 1.1 * np.sort(exact_distances)[:5] + 1e-9
        ).all()


@pytest.mark.parametrize("cities", [0, 1, 3])
def test_similar_climates_returns_all_pairs_for_few_cities(spark, cities):
    neighbours_df = climate_types.find_similar_climates(
        make_constant_profiles(spark, [5.0, 5.0, 9.0][:cities])
    )
    assert neighbours_df.count() == cities * (cities - 1)


def test_cluster_inertia_does_not_exceed_temperature_band_baseline(
    spark, data_dir, profiles
):
    result = (
        models.climate_clusters(spark, data_dir)
        .toPandas()
        .set_index("city")
        .sort_index()
    )
    num_clusters = min(4, len(profiles))
    assert set(result.cluster) == set(range(1, num_clusters + 1))
    offsets = profiles - profiles.groupby(result.cluster).transform("mean")
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(offsets, axis=1), atol=1e-9
    )
    np.testing.assert_allclose(result.annual_temp, profiles.mean(axis=1))

    bands = np.array_split(
        profiles.to_numpy()[np.argsort(result.annual_temp.to_numpy())], num_clusters
    )
    baseline_inertia = sum(((band - band.mean(axis=0)) ** 2).sum() for band in bands)
    assert (result.distance**2).sum() <= baseline_inertia


@pytest.mark.parametrize(
    "levels", [[], [5.0] * 6 + [9.0], [5.0] * 20 + [0.0, 11.0, 30.0]]
)
def test_few_distinct_profiles_each_get_their_own_cluster(spark, levels):
    result = climate_types.cluster_climates(
        make_constant_profiles(spark, levels)
    ).collect()
    assert {row.cluster for row in result} == set(range(1, len(set(levels)) + 1))
    assert [row.distance for row in result] == [0.0] * len(levels)


def test_score_outlook_matches_transition_matrix_powers(spark, awkward_dir):
    expected = []
    for city, days in run_sql(awkward_dir, shared_sql("days")).groupby("city"):
        scores = dict(zip(days.observed_date, days.score, strict=True))
        states = sorted(set(scores.values()))
        transitions = np.zeros((len(states), len(states)))
        for day, score in scores.items():
            if (next_score := scores.get(day + pd.Timedelta(days=1))) is not None:
                transitions[states.index(score), states.index(next_score)] += 1
        transitions += np.diag(transitions.sum(axis=1) == 0)
        transitions /= transitions.sum(axis=1, keepdims=True)
        for horizon in range(1, 8):
            probabilities = np.linalg.matrix_power(transitions, horizon) @ (
                np.array(states) == 100
            )
            expected += [
                (city, s, horizon, p)
                for s, p in zip(states, probabilities, strict=True)
            ]
    assert_same_rows(collect_rows(models.score_outlook(spark, awkward_dir)), expected)


def test_next_day_model_outperforms_base_rate(spark, sample_dir):
    days = run_sql(sample_dir, shared_sql("days")).sort_values(
        ["city", "observed_date"]
    )
    examples = days[days.groupby("city").observed_date.diff() == pd.Timedelta(days=1)]
    base_rate = examples[examples.year < 2025].recommended.mean()

    result = models.next_day_model(spark, sample_dir).toPandas()
    assert (
        len(result) == (examples.year >= 2025).sum()
        and result.probability.between(0, 1).all()
    )
    model_brier, baseline_brier = (
        ((p - result.actual) ** 2).mean() for p in (result.probability, base_rate)
    )
    assert model_brier <= 0.7 * baseline_brier


def test_next_day_model_has_no_target_leakage(spark, awkward_dir):
    def predict(raw_df):
        predictions_df = outlook.predict_next_day_probabilities(
            build_daily_history(raw_df), date(2025, 6, 20)
        )
        return collect_rows(
            predictions_df.where("target_date <= '2025-06-25'").drop("actual")
        )

    raw_df = load_observations(spark, awkward_dir)
    perturbed_df = raw_df.withColumn(
        "avg_temp", expr("IF(observed_at >= '2025-06-25', -20, avg_temp)")
    )
    before = sorted(predict(raw_df))
    after = sorted(predict(perturbed_df))
    assert before and [row[2] for row in before] == pytest.approx(
        [row[2] for row in after]
    )


def test_bias_correction_reduces_error_against_archive(spark, sample_dir):
    result = models.forecast_bias_model(spark, sample_dir).toPandas()
    assert np.isfinite(result.corrected_temp).all()
    mae = (
        result[["corrected_temp", "daily_temp"]]
        .sub(result.archive_temp, axis=0)
        .abs()
        .mean()
    )
    assert mae.corrected_temp <= 0.75 * mae.daily_temp


def test_bias_is_estimated_per_city_from_training_days_only(spark):
    rows = []
    for city, bias in (("Avel", 1.0), ("Brée", 3.0)):
        for day in date_range(july(1), 12):
            archive_temp = {july(2): -80.0, july(3): NAN, july(12): 0.0}.get(day, 20.0)
            rows.append(make_observation(len(rows), city, day, avg_temp=archive_temp))
            rows.append(
                make_observation(len(rows), city, day, avg_temp=20 + bias, run_date=day)
            )
    raw_df = observations(
        spark, [*rows, make_observation(99, "New", july(12), run_date=july(12))]
    )

    corrected_df = feed_bias.correct_temperature_bias(raw_df, july(12)).drop(
        "observed_at"
    )
    expected = [
        ("Avel", 21.0, 0.0, 20.0),
        ("Brée", 23.0, 0.0, 20.0),
        ("New", 25.0, None, 23.0),
    ]
    assert_same_rows(collect_rows(corrected_df), expected)


def test_imputed_labels_outperform_majority_class_baseline(spark, sample_dir):
    result = models.impute_conditions(spark, sample_dir).toPandas()
    labelled = result.dropna(subset="actual")
    assert result.predicted.notna().all() and labelled.observed_at.min().year == 2025
    baseline_accuracy = labelled.actual.value_counts(normalize=True).max()
    assert (labelled.actual == labelled.predicted).mean() >= baseline_accuracy + 0.3


@pytest.mark.parametrize("train_before", [date(2000, 1, 1), july(8)])
def test_models_handle_edge_cases_with_or_without_training_data(
    spark, awkward_dir, train_before
):
    raw_df = load_observations(spark, awkward_dir)
    has_training_data = train_before.year > 2000
    labels = conditions.impute_conditions(raw_df, train_before).toPandas()
    assert len(labels) and (labels.predicted.notna() == has_training_data).all()
    predictions = outlook.predict_next_day_probabilities(
        build_daily_history(raw_df), train_before
    ).toPandas()
    assert len(predictions) and predictions.probability.between(0, 1).all()
    temps = feed_bias.correct_temperature_bias(raw_df, train_before).toPandas()
    assert len(temps) and np.isfinite(temps.corrected_temp).all()
    assert has_training_data or temps.corrected_temp.equals(temps.daily_temp)


def test_only_injected_faults_are_flagged_as_suspect(spark):
    rows = make_seasonal_rows("Avel", date_range(date(2023, 1, 1), 730), seed=1)
    faults = {
        10: {"avg_temp": 28.0, "min_temp": 23.0, "max_temp": 33.0},
        200: {"avg_temp": 73.0},
        300: {"min_temp": rows[300]["max_temp"], "max_temp": rows[300]["min_temp"]},
        400: {"wind_speed": -1.0},
    }
    missing_values = {500: {"avg_temp": NAN, "humidity": None}, 600: {"city": None}}
    for index, overrides in {**faults, **missing_values}.items():
        rows[index].update(overrides)

    result = score_readings(observations(spark, rows)).collect()
    assert len(result) == len(rows)
    suspects = {row.row_id: row.oddest_signal for row in result if row.suspect}
    assert set(suspects) == set(faults)
    assert (suspects[10], suspects[400]) == ("temperature", "wind")


def test_injected_breaks_are_detected_and_corrected(spark):
    days = date_range(date(2021, 1, 1), 1200)
    rows = make_seasonal_rows("Moved", days, seed=2)
    for row in rows[500:800]:
        row["avg_temp"] += 4
    for row, day in zip(rows[1100:], days[1100:], strict=True):
        row.update(wind_speed=row["wind_speed"] / 3.6, run_date=day)
    steady_rows = make_seasonal_rows("Steady", days, seed=3, first_id=2000)
    steady_rows[100].update(avg_temp=55.0, wind_speed=0.0, visibility=NAN)
    constant_rows = [
        make_observation(4000 + n, "Constant", day) for n, day in enumerate(days[:60])
    ]
    raw_df = observations(
        spark,
        [*rows, *steady_rows, *constant_rows, make_observation(5000, "Brief", july(1))],
    )

    breaks_df = breaks.detect_series_breaks(build_daily_history(raw_df))
    detected = breaks_df.orderBy("break_date").collect()
    assert [(row.city, row.measure, row.feed_changed) for row in detected] == [
        ("Moved", "avg_temp", False),
        ("Moved", "avg_temp", False),
        ("Moved", "wind_speed", True),
    ]
    for row, break_index in zip(detected, (500, 800, 1100), strict=True):
        assert abs((row.break_date - days[break_index]).days) <= 7
    assert [row.adjustment for row in detected] == pytest.approx([-4, 0, 3.6], abs=0.6)

    yearly_means = breaks.homogenise_yearly_means(
        build_daily_history(raw_df), breaks_df
    ).toPandas()
    moved_means = yearly_means[yearly_means.city == "Moved"].set_index(
        ["measure", "year"]
    )
    temp_diff = (
        moved_means.loc["avg_temp", 2022][-2:] - moved_means.loc["avg_temp", 2021][-2:]
    )
    assert temp_diff.observed_mean > 2 and abs(temp_diff.adjusted_mean) < 0.5
    wind_ratio = (
        moved_means.loc["wind_speed", 2024][-2:]
        / moved_means.loc["wind_speed", 2021][-2:]
    )
    assert wind_ratio.observed_mean < 0.4 and wind_ratio.adjusted_mean == pytest.approx(
        1, abs=0.05
    )
    other_means = yearly_means[yearly_means.city != "Moved"]
    assert (
        other_means.adjusted_mean.equals(other_means.observed_mean)
        and not other_means.adjusted_days.any()
    )


def test_small_bias_is_detected_by_pooling_cities(spark):
    days, rows = date_range(date(2023, 1, 1), 800), []
    for city in range(20):
        series = make_seasonal_rows(f"city {city}", days, seed=city, first_id=len(rows))
        for row, day in zip(series[720:], days[720:], strict=True):
            row.update(avg_temp=row["avg_temp"] + 1, run_date=day)
        rows += series

    detected = breaks.detect_series_breaks(
        build_daily_history(observations(spark, rows))
    ).collect()
    actual = [(row.measure, row.break_date, row.evidence) for row in detected]
    assert actual == [("avg_temp", days[720], "pooled")] * 20
    assert detected[0].adjustment == pytest.approx(-1, abs=0.25)


def make_feed_switch_rows(num_cities, days, daily_feed_days):
    """Yield a break-free series with random rainfall per city, ending with daily feed rows."""
    for city in range(num_cities):
        series = make_seasonal_rows(f"city {city}", days, city, city * len(days))
        rng = Random(-city)
        for row in series:
            row["precipitation"] = rng.expovariate(0.25) if rng.random() < 0.4 else 0.0
        for row, day in zip(
            series[-daily_feed_days:], days[-daily_feed_days:], strict=True
        ):
            row["run_date"] = day
        yield series


def test_faulty_city_and_wet_spell_cause_no_false_positive_breaks(spark):
    city_series = list(make_feed_switch_rows(11, date_range(date(2023, 1, 1), 800), 80))
    for row in city_series[0][-80:]:
        row["avg_temp"] += 20
    for row in city_series[1][300:325]:
        row["precipitation"] += 15
    detected = breaks.detect_series_breaks(
        build_daily_history(observations(spark, sum(city_series, [])))
    ).collect()
    actual = [(row.city, row.measure, row.evidence) for row in detected]
    assert actual == [("city 0", "avg_temp", "own")]


def test_unit_change_is_corrected_for_city_with_only_five_daily_rows(spark):
    days = date_range(date(2023, 1, 1), 800)
    city_series = list(make_feed_switch_rows(12, days, 80))
    for row in (row for series in city_series for row in series[-80:]):
        row.update(
            wind_speed=row["wind_speed"] / 3.6, precipitation=3 * row["precipitation"]
        )
    del city_series[0][-75:]

    detected = breaks.detect_series_breaks(
        build_daily_history(observations(spark, sum(city_series, [])))
    ).toPandas()
    assert set(detected.break_date) == {days[-80]} and detected.feed_changed.all()
    assert detected.measure.value_counts().to_dict() == {
        "precipitation": 12,
        "wind_speed": 12,
    }
    short_series_breaks = detected[detected.city == "city 0"].set_index("measure")
    assert set(short_series_breaks.evidence) == {"pooled"}
    assert short_series_breaks.adjustment["wind_speed"] == pytest.approx(3.6, rel=0.05)
    assert short_series_breaks.adjustment["precipitation"] == pytest.approx(
        1 / 3, rel=0.2
    )


def test_station_breaks_have_no_pooled_evidence_or_feed_changes(spark, sample_dir):
    result = models.station_breaks(spark, sample_dir).toPandas()
    assert set(result.evidence) == {"own"} and not result.feed_changed.any()


def test_imputation_learns_high_cardinality_separable_labels(spark):
    rng = Random(0)
    days = date_range(date(2024, 12, 1), 34)
    rows = [
        make_observation(
            0, f"city {n}", day, conditions=f"label {n}", avg_temp=n - 70.0
        )
        | {"row_id": 100 * n + index, "humidity": rng.randrange(100)}
        for n in range(128)
        for index, day in enumerate(days)
    ]
    imputed_df = conditions.impute_conditions(
        observations(spark, rows), date(2025, 1, 1)
    )
    assert imputed_df.where("actual = predicted").count() == 3 * 128


def test_sentinel_temperatures_are_flagged_in_edge_case_data(spread_spark, awkward_dir):
    rows = run_sql(awkward_dir, shared_sql("scored"))
    sentinel_ids = set(rows.row_id[(rows.avg_temp == -99.9) & rows.run_date.isna()])
    suspects = models.faulty_readings_model(spread_spark, awkward_dir).toPandas()
    assert sentinel_ids and sentinel_ids <= set(suspects.row_id)
    assert suspects.row_id.is_unique and np.isfinite(suspects.anomaly_score).all()


def test_homogenised_yearly_means_apply_detected_breaks(spark, data_dir):
    days = run_sql(data_dir, shared_sql("days"))
    for measure in breaks.SHIFT_KINDS:
        values = days[measure].astype(float)
        days[measure] = values.where(
            values.between(-90, 60) if "temp" in measure else values >= 0
        )
    readings = days.melt(
        ["city", "year", "observed_date"], list(breaks.SHIFT_KINDS), "measure"
    )
    readings = (
        readings.dropna().astype({"value": float}).assign(adjusted=lambda df: df.value)
    )
    for shift in sorted(models.series_breaks(spark, data_dir).collect()):
        since_break = readings.observed_date >= pd.Timestamp(shift.break_date)
        mask = (
            since_break
            & (readings.city == shift.city)
            & (readings.measure == shift.measure)
        )
        adjust = np.multiply if shift.kind == "factor" else np.add
        readings.loc[mask, "adjusted"] = adjust(readings.value[mask], shift.adjustment)
    expected = readings.groupby(["city", "year", "measure"])[
        ["value", "adjusted"]
    ].mean()

    result_df = models.comparable_years(spark, data_dir).drop("days", "adjusted_days")
    assert_same_rows(
        collect_rows(result_df), expected.reset_index().itertuples(index=False)
    )
