"""Fairdays: Spark pipelines that use weather feeds to find the best time to visit each city."""

from fairdays.functions.comfort import ComfortRules
from fairdays.options import DailyOptions
from fairdays.runtime import build_session
from fairdays.sources.landing import Landing
from fairdays.sources.warehouse import Warehouse

__all__ = ["ComfortRules", "DailyOptions", "Landing", "Warehouse", "build_session"]
