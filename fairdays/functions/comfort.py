"""Rules for scoring how comfortable a day's weather is for a visit."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql.functions import col

SCORED_MEASURES = ("avg_temp", "precipitation", "wind_speed", "visibility")


@dataclass(frozen=True)
class ComfortRules:
    """Thresholds and score weights for the four comfort checks."""

    coolest: float = 20.0
    warmest: float = 30.0
    wind_below: float = 20.0
    rain_below: float = 5.0
    visibility_above: float = 5.0
    temp_points: int = 30
    rain_points: int = 30
    wind_points: int = 20
    visibility_points: int = 20

    def flags(self, **measures: Column) -> dict[str, Column]:
        """Return the four comfort flags, each false where its measure is null.

        Measures come from the columns of the same name unless overridden with an expression,
        as in ``flags(wind_speed=col("wind_speed") * 3.6)``. NaN must be converted to null first.
        """

        def get_measure(name: str) -> Column:
            return measures[name] if name in measures else col(name)

        conditions = {
            "ideal_temp": get_measure("avg_temp").between(self.coolest, self.warmest),
            "low_wind": get_measure("wind_speed") < self.wind_below,
            "low_rain": get_measure("precipitation") < self.rain_below,
            "good_visibility": get_measure("visibility") > self.visibility_above,
        }
        return {
            name: condition.eqNullSafe(True) for name, condition in conditions.items()
        }

    def score(self, flags: Mapping[str, Column]) -> Column:
        """Sum the weights of the flags that are true."""
        weights = {
            "ideal_temp": self.temp_points,
            "low_wind": self.wind_points,
            "low_rain": self.rain_points,
            "good_visibility": self.visibility_points,
        }
        return reduce(
            add, (flags[name].cast("int") * weight for name, weight in weights.items())
        )

    def verdict(self, flags: Mapping[str, Column]) -> dict[str, Column]:
        """Return the flags plus ``score`` and ``recommended``, which is true if all flags are."""
        return {
            **flags,
            "score": self.score(flags),
            "recommended": reduce(and_, flags.values()),
        }

    def columns(self, **measures: Column) -> dict[str, Column]:
        """Return the ``verdict`` columns for a row. Accepts the same overrides as ``flags``."""
        return self.verdict(self.flags(**measures))


DEFAULT_RULES = ComfortRules()
