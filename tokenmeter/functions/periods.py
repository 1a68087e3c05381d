"""Daily, weekly and monthly budget periods, with their calendar bounds and cost windows.

All windows start at UTC midnight: ``1d`` today, ``7d`` on this week's Monday and ``30d``
30 days ago. As a result, ``7d`` is week-to-date and ``30d`` spans 31 dates regardless of the month.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tokenmeter.functions.utc import as_utc, start_of_day

LOOKBACK_DAYS = 30


@dataclass(frozen=True)
class Period:
    """A budget period, defined by its name and the column suffix of its cost window."""

    name: str
    window: str

    @property
    def reason(self) -> str:
        """The reason code used in decisions and warnings when this period's limit is violated."""
        return f"{self.name}_limit"

    @property
    def limit_column(self) -> str:
        """The budget column that holds this period's limit."""
        return f"{self.name}_dollar_limit"

    @property
    def cost_column(self) -> str:
        """The cost column that this period's limit applies to."""
        return f"dollar_cost_{self.window}"

    def window_start(self, as_of: datetime) -> datetime:
        """Return the start (UTC midnight) of this period's cost window at ``as_of``."""
        lookback_days = {
            DAILY: 0,
            WEEKLY: as_utc(as_of).weekday(),
            MONTHLY: LOOKBACK_DAYS,
        }
        return lookback_start(as_of, lookback_days[self])

    def start(self, day: Column) -> Column:
        """Return the start date of the calendar period containing ``day``. Weeks start Monday."""
        if self == DAILY:
            return day
        return F.trunc(day, "week" if self == WEEKLY else "month")

    def end(self, day: Column) -> Column:
        """Return the exclusive end date of the calendar period containing ``day``."""
        if self == MONTHLY:
            return F.add_months(self.start(day), 1)
        return F.date_add(self.start(day), 7 if self == WEEKLY else 1)


DAILY = Period("daily", "1d")
WEEKLY = Period("weekly", "7d")
MONTHLY = Period("monthly", "30d")

# Limits are checked in this order.
PERIODS = (DAILY, WEEKLY, MONTHLY)

LIMIT_COLUMNS = tuple(period.limit_column for period in PERIODS)
COST_COLUMNS = tuple(period.cost_column for period in PERIODS)


def period_named(name: str) -> Period:
    """Look up a period by name, raising ``ValueError`` if it is unknown."""
    periods_by_name = {period.name: period for period in PERIODS}
    if name not in periods_by_name:
        raise ValueError(
            f"unknown period {name!r}; expected one of {', '.join(periods_by_name)}"
        )
    return periods_by_name[name]


def window_column_names(*measures: str) -> list[str]:
    """Return the column names of the given measures for each of the three cost windows."""
    return [f"{measure}_{period.window}" for measure in measures for period in PERIODS]


def lookback_start(as_of: datetime, days: int = LOOKBACK_DAYS) -> datetime:
    """Return UTC midnight ``days`` days before ``as_of``."""
    return start_of_day(as_utc(as_of).date() - timedelta(days=days))


def month_start(as_of: datetime) -> datetime:
    """Return UTC midnight on the first day of the month containing ``as_of``."""
    return start_of_day(as_utc(as_of).date().replace(day=1))


def next_month_start(day: date) -> date:
    """Return the first day of the month following ``day``."""
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)
