"""Edge case tests for column expressions."""

from __future__ import annotations

import csv
import io
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from fairdays.functions import csv_text, geo, numbers, times
from tests.awkward_landing import INVALID_TIMESTAMPS
from tests.builders import NAN, table


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, data_type, values):
        df = table(spark, f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return apply


def test_round_to_tenth_uses_exact_binary_value(evaluate):
    rng = Random(0)
    values = [n / 100 for n in range(-5000, 5000)] + [
        rng.uniform(-1e4, 1e4) for _ in range(999)
    ]
    assert evaluate(numbers.round_to_tenth, "double", values) == [
        round(v, 1) for v in values
    ]


def test_round_to_int_rounds_half_to_even(evaluate):
    values = [62.5, 63.5, -0.5, None, NAN, 1e30]
    assert evaluate(numbers.round_to_int, "double", values) == [
        62,
        64,
        0,
        None,
        None,
        None,
    ]


def test_try_double_parses_only_finite_decimals(evaluate):
    assert evaluate(numbers.try_double, "string", ["1", " -.5", "1e2"]) == [
        1.0,
        -0.5,
        100.0,
    ]
    assert set(
        evaluate(numbers.try_double, "string", ["NaN", "inf", "1d", "1e999", ""])
    ) == {None}


def test_percent_label_rounds_half_to_even(evaluate):
    def make_formatter(decimals):
        return lambda percent: numbers.format_percent_label(
            lit("100% grey"), percent, decimals
        )

    assert evaluate(make_formatter(1), "double", [6.25, 12.0]) == [
        "100% grey - 6.2%",
        "100% grey - 12.0%",
    ]
    assert evaluate(make_formatter(0), "double", [12.5]) == ["100% grey - 12%"]


def test_try_timestamp_returns_null_for_invalid_or_malformed_input(evaluate):
    texts = [*INVALID_TIMESTAMPS, "0000-01-01 12:00:00"]
    assert set(evaluate(times.try_timestamp, "string", texts)) == {None}


def test_try_timestamp_preserves_time_in_session_zone_dst_gap(evaluate):
    dst_gap_time = datetime(2025, 3, 30, 2, 30)
    assert evaluate(times.try_timestamp, "string", [str(dst_gap_time)]) == [
        dst_gap_time
    ]
    assert evaluate(
        lambda text: times.try_timestamp(text, "dd/MM/yyyy HH:mm"),
        "string",
        ["30/03/2025 02:30", "soon"],
    ) == [dst_gap_time, None]


def test_timestamp_literal_rejects_invalid_date(spark):
    with pytest.raises(ValueError):
        times.timestamp_literal("2025-02-30 12:00:00")


def test_from_unix_seconds_returns_utc_or_null_when_out_of_range(evaluate):
    expected = [datetime(2025, 7, 19), datetime(1969, 12, 31, 23, 59, 59, 500000), None]
    assert (
        evaluate(times.from_unix_seconds, "double", [1752883200.0, -0.5, 1e30])
        == expected
    )


def test_seasons_change_in_march_june_september_and_december(evaluate):
    expected = (
        ["Hiver"] * 2 + ["Printemps"] * 3 + ["Été"] * 3 + ["Automne"] * 3 + ["Hiver"]
    )
    assert evaluate(times.season_of, "int", range(1, 13)) == expected


def test_split_fields_round_trips_csv_writer_output(evaluate):
    rng = Random(0)
    records = [
        ["".join(rng.choices('a ,"é\\$', k=rng.randint(0, 5))) for _ in range(4)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(csv_text.split_fields, "string", lines) == records
    assert not any(evaluate(csv_text.has_open_quote, "string", lines))


def test_unclosed_quote_is_detected_only_at_field_start(evaluate):
    lines = ['"a', 'a,"b""', '"a,b","c', '5" of rain,b']
    assert evaluate(csv_text.has_open_quote, "string", lines) == [
        True,
        True,
        True,
        False,
    ]


def test_great_circle_distance_across_antimeridian(evaluate):
    def distance_to(lon):
        return geo.great_circle_km(lit(0.0), lit(179.5), lit(0.0), lon)

    assert evaluate(distance_to, "double", [-179.5]) == [
        pytest.approx(111.195, abs=1e-3)
    ]
