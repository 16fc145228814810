"""Reporting dates and validation thresholds for a run. None of them depend on the system clock."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class ReportingPeriod:
    """An inclusive reporting date range and the as-of date for freshness checks."""

    first_day: date
    last_day: date
    as_of: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the calendar ends on {self.last_day}, before it starts on {self.first_day}"
            )

    @property
    def day_count(self) -> int:
        return (self.last_day - self.first_day).days + 1


@dataclass(frozen=True)
class GateLimits:
    """The relative tolerance for comparing values and the maximum lag, in days, for fact tables.

    The revenue fact uses the monthly limit. Others use the daily limit unless overridden in ``lag_days_by_source``.
    """

    tolerance: float = 1e-4
    daily_lag_days: int = 2
    monthly_lag_days: int = 31
    lag_days_by_source: Mapping[str, int] = field(default_factory=dict, hash=False)


DEFAULT_LIMITS = GateLimits()

# Default reporting quarter for the built-in queries.
DEFAULT_PERIOD = ReportingPeriod(
    first_day=date(2026, 1, 1), last_day=date(2026, 3, 31), as_of=date(2026, 3, 31)
)

# Hour of the day at which the daily job reads its inputs.
DAILY_RUN_HOUR = 6
