"""Parsing, rounding and formatting of numeric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    format_string,
    lit,
    nanvl,
    rint,
    signum,
    when,
)

INTEGER_PATTERN = r"-?\d+"
DECIMAL_PATTERN = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than every number."""
    return nanvl(value, lit(None))


def try_double(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if it is invalid."""
    number = text.try_cast("double")
    return when(
        text.rlike(rf"^\s*{DECIMAL_PATTERN}\s*\z") & (F.abs(number) < float("inf")),
        number,
    )


def round_to_int(value: Column) -> Column:
    """Round half to even and cast to int, returning null for non-finite values or on overflow."""
    return rint(value).try_cast("int")


def round_to_tenth(value: Column) -> Column:
    """Round the exact binary value to one decimal place, half to even, so 0.35 gives 0.3.

    Spark's ``round`` and ``bround`` use the decimal representation instead. Multiplying by ten can
    produce a false tie; ``rounding_error`` is the exact error of that product, and its sign shows
    which side of the tie the true value is on.
    """
    scaled = value * 10
    rounding_error = (value * 8 - scaled) + value * 2
    tie_correction = when(
        F.abs(scaled % 1) == 0.5, signum(rounding_error) / 2
    ).otherwise(0.0)
    return rint(scaled + tie_correction) / 10


def ordered_sum(values: Column) -> Column:
    """Sum an array from left to right so that the floating-point result is deterministic."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def format_percent_label(label: Column, percent: Column, decimals: int = 1) -> Column:
    """Format a legend label such as ``Grey - 12.0%``. ``decimals`` must be 0 or 1."""
    rounded = {0: rint, 1: round_to_tenth}[decimals](percent)
    return format_string(f"%s - %.{decimals}f%%", label, rounded)
