"""Row-level validation rules for raw observations."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, expr, least, when

from fairdays.functions.numbers import nan_to_null
from fairdays.functions.times import try_timestamp
from fairdays.functions.units import is_plausible_temp


def rule_violations() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a row violates it. Null counts as valid."""
    min_temp, avg_temp, max_temp = map(
        nan_to_null, ("min_temp", "avg_temp", "max_temp")
    )
    rain, wind, visibility = map(
        nan_to_null, ("precipitation", "wind_speed", "visibility")
    )
    return {
        "bad_time": try_timestamp(col("observed_at")).isNull(),
        "no_city": expr("city IS NULL OR city = ''"),
        "missing_measure": avg_temp.isNull() | rain.isNull() | wind.isNull(),
        "temp_range": reduce(
            or_, (~is_plausible_temp(temp) for temp in (min_temp, avg_temp, max_temp))
        ),
        "temp_order": (min_temp > avg_temp)
        | (avg_temp > max_temp)
        | (min_temp > max_temp),
        "humidity_range": expr("humidity NOT BETWEEN 0 AND 100"),
        "negative_measure": least(rain, wind, visibility) < 0,
    }


def find_invalid_rows(observations: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the violated rule names added as ``rules``."""
    violations = [
        when(predicate, rule) for rule, predicate in rule_violations().items()
    ]
    return observations.filter(coalesce(*violations).isNotNull()).withColumn(
        "rules", array_compact(array(*violations))
    )
