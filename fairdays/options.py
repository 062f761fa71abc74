"""Configuration for how a warehouse's daily rows are computed."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields, replace
from typing import Any

from fairdays.functions.comfort import DEFAULT_RULES, ComfortRules
from fairdays.operators.forecasts import DEFAULT_ROLLUP, RollupOptions


@dataclass(frozen=True)
class DailyOptions:
    """Options for forecast rollup, comfort scoring and timestamp parsing.

    ``time_pattern`` is a Spark datetime pattern; without one, ``yyyy-MM-dd HH:mm:ss`` is required.
    """

    rollup: RollupOptions = DEFAULT_ROLLUP
    rules: ComfortRules = DEFAULT_RULES
    time_pattern: str | None = None

    def changed(self, **overrides: Any) -> DailyOptions:
        """Return a copy with ``overrides`` applied, using the same keys as ``as_dict``."""
        for section in ("rollup", "rules"):
            current = getattr(self, section)
            section_overrides = {
                f.name: overrides.pop(f.name)
                for f in fields(current)
                if f.name in overrides
            }
            overrides[section] = replace(current, **section_overrides)
        return replace(self, **overrides)

    def as_dict(self) -> dict[str, Any]:
        """Return all options as a flat dictionary."""
        return {
            **asdict(self.rollup),
            **asdict(self.rules),
            "time_pattern": self.time_pattern,
        }

    @classmethod
    def from_json(cls, text: str) -> DailyOptions:
        """Parse JSON-serialised ``as_dict`` output. An empty string returns the defaults."""
        return cls().changed(**json.loads(text or "{}"))
