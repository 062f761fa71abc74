"""Date and time helpers. Timestamps are ``TIMESTAMP_NTZ``, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    element_at,
    expr,
    get,
    lit,
    to_timestamp_ntz,
    trunc,
    try_to_timestamp,
    when,
)

from fairdays.schemas import DATE, INT, TIMESTAMP

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Display names: meteorological seasons starting with winter, and months starting with January.
SEASONS = ("Hiver", "Printemps", "Été", "Automne")
MONTH_LABELS = (
    "Jan",
    "Fév",
    "Mar",
    "Avr",
    "Mai",
    "Juin",
    "Juil",
    "Août",
    "Sep",
    "Oct",
    "Nov",
    "Déc",
)

_DATE_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d"


def try_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Strictly parse ``text`` as ``yyyy-MM-dd HH:mm:ss`` (or ``pattern``); null if invalid."""
    if pattern:
        is_valid = try_to_timestamp(text, lit(pattern)).isNotNull()
        return when(is_valid, to_timestamp_ntz(text, lit(pattern)))
    return when(
        text.rlike(_DATE_PATTERN + r" \d\d:\d\d:\d\d\z"), text.try_cast(TIMESTAMP)
    )


def try_date(text: Column) -> Column:
    """Strictly parse ``text`` as ``yyyy-MM-dd``; null if invalid."""
    return when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast(DATE))


def timestamp_literal(value: datetime | date | str) -> Column:
    """Return a timestamp literal. Dates map to midnight; invalid strings raise ``ValueError``."""
    return to_timestamp_ntz(lit(str(datetime.fromisoformat(str(value)))))


def extraction_timestamp(as_of: datetime | None = None) -> Column:
    """Return a constant extraction timestamp for a job: ``as_of`` or now, truncated to seconds."""
    return timestamp_literal((as_of or datetime.now()).replace(microsecond=0))


def at_noon(day: Column) -> Column:
    """Return noon on a date, the timestamp that both feeds use for a daily observation."""
    return day.cast(TIMESTAMP) + expr("INTERVAL 12 HOURS")


def from_unix_seconds(seconds: Column) -> Column:
    """Convert Unix seconds to a UTC timestamp, or null if outside the years 1 to 9999."""
    epoch = datetime(1970, 1, 1)
    min_seconds, max_seconds = (
        (bound - epoch).total_seconds() for bound in (datetime.min, datetime.max)
    )
    elapsed = expr("INTERVAL 1 SECOND") * seconds
    return when(
        (seconds >= min_seconds) & (seconds < max_seconds),
        timestamp_literal(epoch) + elapsed,
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month that contains ``timestamp``."""
    return trunc(timestamp.cast(DATE), "month")


def season_of(month: Column, labels: tuple[str, ...] = SEASONS) -> Column:
    """Return the season label for a month number; winter is December to February."""
    return get(lit(list(labels)), (month % 12 / 3).cast(INT))


def season_index(season: Column, labels: tuple[str, ...] = SEASONS) -> Column:
    """Return the index of a season label, from 1 for winter to 4 for autumn."""
    return array_position(lit(list(labels)), season).cast(INT)


def month_label(month: Column) -> Column:
    """Return the short display name for a month number."""
    return element_at(lit(list(MONTH_LABELS)), month)
