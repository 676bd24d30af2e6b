"""UTC date and time utilities.

Dates and time buckets are derived from epoch seconds, so results do not depend on the session
time zone.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc, weekday

SECONDS_PER_DAY = 86_400
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

_DATE = "DATE '{}'"
_MIDNIGHT = "TIMESTAMP '{} 00:00:00Z'"


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates from `first` to `last`; `None` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the period starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def of_day(cls, day: date) -> Self:
        """Return a single-day period."""
        return cls(day, day)

    @classmethod
    def of_month(cls, day: date) -> Self:
        """Return the calendar month containing `day`."""
        first = day.replace(day=1)
        return cls(first, (first + 31 * DAY).replace(day=1) - DAY)

    @classmethod
    def before(cls, run_date: date, days: int | None = None) -> Self:
        """Return the last `days` complete days before `run_date`, or all of them if `None`."""
        return cls(None if days is None else run_date - days * DAY, run_date - DAY)

    @classmethod
    def around(cls, day: date, margin: int) -> Self:
        """Return the period centered on `day`, with `margin` days on either side."""
        return cls(day - margin * DAY, day + margin * DAY)

    @property
    def days(self) -> int:
        """The number of days in the period; requires both bounds."""
        if self.first is None or self.last is None:
            raise ValueError("an open period has no length")
        return (self.last - self.first).days + 1

    @property
    def spans(self) -> tuple[Self]:
        """This period as a one-element tuple, for compatibility with `DaySet.spans`."""
        return (self,)

    def has_date(self, column: str = "date") -> Column:
        """Return a predicate matching dates in the period."""
        return _in_any_period(self.spans, column, _DATE)

    def has_time(self, column: str = "time") -> Column:
        """Return a predicate matching timestamps in the period; plain comparisons allow pushdown."""
        return _in_any_period(self.spans, column, _MIDNIGHT)


ALL_TIME = Period()


@dataclass(frozen=True)
class DaySet:
    """A possibly non-contiguous set of UTC dates, with the same filter interface as `Period`."""

    spans: tuple[Period, ...]

    @classmethod
    def of(cls, days: Iterable[date]) -> Self:
        """Build a set from individual dates."""
        return cls.covering(map(Period.of_day, days))

    @classmethod
    def covering(cls, periods: Iterable[Period]) -> Self:
        """Return the union of bounded periods, merging those that overlap or are adjacent."""
        spans: list[Period] = []
        for period in sorted(periods, key=lambda p: p.first):
            if spans and period.first - spans[-1].last <= DAY:
                spans[-1] = Period(spans[-1].first, max(spans[-1].last, period.last))
            else:
                spans.append(period)
        return cls(tuple(spans))

    def has_date(self, column: str = "date") -> Column:
        """Return a predicate matching dates in the set."""
        return _in_any_period(self.spans, column, _DATE)

    def has_time(self, column: str = "time") -> Column:
        """Return a predicate matching timestamps whose UTC date is in the set."""
        return _in_any_period(self.spans, column, _MIDNIGHT)


def _in_any_period(
    periods: Iterable[Period], column: str, literal_template: str
) -> Column:
    def build_predicate(period: Period) -> str:
        conditions = ["true"]
        if period.first:
            conditions.append(f"{column} >= {literal_template.format(period.first)}")
        if period.last and period.last < date.max:
            conditions.append(
                f"{column} < {literal_template.format(period.last + DAY)}"
            )
        return " AND ".join(conditions)

    return expr(" OR ".join(["false", *map(build_predicate, periods)]))


def start_of_day_utc(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time.min, UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC; naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_date(column: str = "time") -> Column:
    """Return the UTC date of a timestamp, aliased as `date`."""
    epoch_day = f"int(floor(unix_seconds({column}) / {SECONDS_PER_DAY}))"
    return expr(f"date_from_unix_date({epoch_day}) AS date")


def second_of_day(column: str = "time") -> Column:
    """Return the number of seconds since midnight UTC."""
    return expr(f"pmod(unix_seconds({column}), {SECONDS_PER_DAY})")


def floor_time(interval: timedelta, column: str = "time") -> Column:
    """Round a timestamp down to a multiple of `interval`, which must divide a day evenly."""
    step = int(interval.total_seconds())
    if step <= 0 or SECONDS_PER_DAY % step:
        raise ValueError(f"slots of {interval} do not divide a day")
    seconds = f"unix_seconds({column})"
    return expr(f"timestamp_seconds({seconds} - pmod({seconds}, {step}))")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week, aliased as `week_start`."""
    return trunc(day, "week").alias("week_start")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as `month_start`."""
    return trunc(day, "month").alias("month_start")


def iso_weekday(day: Column | str = "date") -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return weekday(day) + 1
