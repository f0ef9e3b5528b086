"""Run parameters of the weekly jobs.

Every window is relative to ``as_of``, the run date, so a rerun for a past date sees the same rows.
The defaults are the settings the weekly job has always used.
"""

from __future__ import annotations

import datetime as dt
import calendar
from dataclasses import dataclass, replace

DEFAULT_AS_OF = dt.date(2025, 6, 16)


@dataclass(frozen=True)
class RunConfig:
    as_of: dt.date = DEFAULT_AS_OF
    # Carrier invoice lookbacks in months; invoices on the cutoff day itself are excluded.
    fedex_months: int = 3
    ups_months: int = 3
    usps_monthly_months: int = 4
    usps_weekly_months: int = 2
    usps_measure_months: int = 4
    # Orders and sales lookback in months; the cutoff day is included.
    order_months: int = 4
    sales_months: int = 4
    # Cost report window in days; the cutoff day is excluded.
    cost_days: int = 14
    # Outlier fence factor on the interquartile range.
    iqr_k: float = 1.5
    # Box grid cell size in inches.
    bin_size: float = 2.0
    # Rows per upload file at most.
    chunk_rows: int = 5000

    def with_as_of(self, as_of: dt.date | str) -> "RunConfig":
        return replace(self, as_of=as_date(as_of))


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps to the month's last day (as SQL add_months does)."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))
