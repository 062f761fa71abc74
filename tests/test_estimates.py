"""Check that sketches and samples stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from fairdays.functions.comfort import SCORED_MEASURES
from fairdays.queries import profile, quality
from fairdays.queries.inputs import load_history, load_observations
from fairdays.queries.sql import shared_sql
from fairdays.reports.loads import approximate_coverage
from fairdays.reports.profile import scatter_sample
from tests.comparison import collect_rows, run_sql


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    history_pdf = run_sql(data_dir, shared_sql("city_history"))
    unpivoted_pdf = history_pdf.melt("city", SCORED_MEASURES).dropna()
    groups = dict(list(unpivoted_pdf.groupby(["city", "variable"])))
    estimates = collect_rows(profile.approx_quartiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for city, measure, count, *quartiles in estimates:
        values = np.sort(groups[city, measure].value)
        assert count == len(values) and quartiles == sorted(quartiles)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.01 * count + 1


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    scored_pdf = run_sql(data_dir, shared_sql("scored")).dropna(subset="city")
    rows_by_period = {
        **dict(list(scored_pdf.groupby(["year", "month"]))),
        **{(year, None): group for year, group in scored_pdf.groupby("year")},
        (None, None): scored_pdf,
    }
    estimates = collect_rows(quality.approx_coverage(spark, data_dir))
    assert len(estimates) == len(rows_by_period)
    for year, month, row_count, city_count, city_day_count in estimates:
        keys = rows_by_period[year, month][["city", "observed_at"]]
        assert row_count == len(keys)
        assert city_count == pytest.approx(keys.city.nunique(), rel=0.05, abs=2)
        assert city_day_count == pytest.approx(
            len(keys.drop_duplicates()), rel=0.05, abs=2
        )


def test_sample_is_representative_and_independent_of_row_order(spark, data_dir):
    sample_df = profile.scatter_sample(spark, data_dir)
    reordered_df = scatter_sample(load_history(spark, data_dir).repartition(5))
    assert set(collect_rows(sample_df)) == set(collect_rows(reordered_df))

    sample_pdf = sample_df.toPandas()
    population_pdf = run_sql(data_dir, shared_sql("city_history"))[
        sample_df.columns
    ].dropna()
    assert len(sample_pdf.drop_duplicates().merge(population_pdf)) == len(sample_pdf)
    for season, stratum in population_pdf.groupby("season"):
        stratum_sample = sample_pdf[sample_pdf.season == season]
        assert len(stratum_sample) == min(1000, len(stratum))
        for column in ("wind_speed", "visibility", "observed_at"):
            ecdfs = [
                np.searchsorted(np.sort(pdf[column]), stratum[column], "right")
                / len(pdf)
                for pdf in (stratum_sample, stratum)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.08


def test_coverage_estimates_are_independent_of_duplicates_order_and_partitioning(
    spark, sample_dir
):
    raw_df = load_observations(spark, sample_dir)
    duplicates_first_df = raw_df.where("row_id % 3 = 0").union(raw_df).coalesce(1)
    baseline, *variants = (
        set(collect_rows(approximate_coverage(df).drop("row_count")))
        for df in (raw_df, duplicates_first_df, raw_df.repartition(7, "row_id"))
    )
    assert variants == [baseline, baseline]
