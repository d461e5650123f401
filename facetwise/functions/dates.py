"""Date and time expressions for ``timestamp_ntz`` values interpreted as UTC.

Spark's ``date_trunc`` and ``date_format`` convert these values through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. This module is independent of the session time zone.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetwise.functions import ColumnOrName, as_column

# Interval length of each time unit, ordered from coarsest to finest.
UNIT_INTERVALS = {
    "YEAR": "1 YEAR",
    "QUARTER": "3 MONTH",
    "MONTH": "1 MONTH",
    "WEEK": "7 DAY",
    "DAY": "1 DAY",
    "HOUR": "1 HOUR",
    "MINUTE": "1 MINUTE",
    "SECOND": "1 SECOND",
}
SUB_DAY_UNITS = ("HOUR", "MINUTE", "SECOND")
EPOCH = date(1970, 1, 1)
SECONDS_PER_EPOCH_UNIT = {"seconds": "1", "millis": "0.001", "micros": "0.000001"}


def normalize_time_unit(name: str) -> str:
    """Validate a time unit and return its canonical uppercase name."""
    if name.upper() not in UNIT_INTERVALS:
        raise ValueError(
            f"Unknown time unit {name!r}; expected one of {', '.join(UNIT_INTERVALS)}"
        )
    return name.upper()


def can_roll_up_from(unit: str, source_unit: str) -> bool:
    """Check whether every ``unit`` period consists of whole ``source_unit`` periods."""
    units = list(UNIT_INTERVALS)
    unit = normalize_time_unit(unit)
    source_unit = normalize_time_unit(source_unit)
    return unit == source_unit or (
        units.index(unit) < units.index(source_unit) and source_unit != "WEEK"
    )


def unit_interval(unit: str) -> Column:
    """Return an interval literal of one ``unit``."""
    return F.expr(f"INTERVAL {UNIT_INTERVALS[normalize_time_unit(unit)]}")


def moment(value: date | str) -> Column:
    """Convert a date, datetime or ISO string to a ``timestamp_ntz`` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def week_start(timestamp: ColumnOrName, sunday_first: bool = False) -> Column:
    """Return the Monday (or Sunday, if ``sunday_first``) on or before a timestamp's date."""
    offset_days = int(sunday_first)
    return F.date_sub(
        F.trunc(F.date_add(day_of(timestamp), offset_days), "week"), offset_days
    )


def truncate(timestamp: ColumnOrName, unit: str) -> Column:
    """Truncate a timestamp to the start of its ``unit`` period. Weeks start on Monday."""
    timestamp = as_column(timestamp).cast("timestamp_ntz")
    unit = normalize_time_unit(unit)
    midnight = day_of(timestamp).cast("timestamp_ntz")
    if unit in SUB_DAY_UNITS:
        time_parts = [F.hour(timestamp), F.minute(timestamp), F.second(timestamp)]
        return midnight + F.make_dt_interval(
            F.lit(0), *time_parts[: SUB_DAY_UNITS.index(unit) + 1]
        )
    return (
        midnight
        if unit == "DAY"
        else F.trunc(day_of(timestamp), unit).cast("timestamp_ntz")
    )


def add_periods(timestamp: ColumnOrName, periods: int, unit: str) -> Column:
    """Add whole periods to a timestamp, clamping to the last day of the target month if needed."""
    return as_column(timestamp) + unit_interval(unit) * periods


def from_epoch(epoch_time: ColumnOrName, unit: str) -> Column:
    """Convert ``seconds``, ``millis`` or ``micros`` since the Unix epoch to a UTC timestamp."""
    return moment(EPOCH) + F.expr(
        f"INTERVAL '{SECONDS_PER_EPOCH_UNIT[unit]}' SECOND"
    ) * as_column(epoch_time)


def as_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the time-zone-aware type that watermarks require."""
    return F.timestamp_seconds(
        (as_column(timestamp) - moment(EPOCH)).cast("decimal(20,6)")
    )


def to_local_time(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC timestamp to wall-clock time in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), timestamp)


@dataclass(frozen=True)
class Period:
    """A half-open date range ``[start, end)``. Relative ranges use the caller's ``as_of``, never the system date."""

    start: date
    end: date

    @classmethod
    def day(cls, day: date) -> "Period":
        return cls(day, day + timedelta(days=1))

    @classmethod
    def days_before(cls, as_of: date, days: int) -> "Period":
        return cls(as_of - timedelta(days=days), as_of)

    @classmethod
    def months_before(cls, as_of: date, months: int) -> "Period":
        """Return the period covering the ``months`` full calendar months before the month of ``as_of``."""
        year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
        return cls(date(year, month + 1, 1), as_of.replace(day=1))

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    def widened(self, days: int) -> "Period":
        return Period(
            self.start - timedelta(days=days), self.end + timedelta(days=days)
        )

    def holds(self, timestamp: ColumnOrName) -> Column:
        """Return a predicate for timestamps in this period. Literal bounds allow predicate pushdown."""
        timestamp = as_column(timestamp)
        return (timestamp >= moment(self.start)) & (timestamp < moment(self.end))

    def sql(self, timestamp: str) -> str:
        """Return the :meth:`holds` predicate as a SQL string, for use in semantic layer filters."""
        return f"{timestamp} >= TIMESTAMP_NTZ '{self.start}' AND {timestamp} < TIMESTAMP_NTZ '{self.end}'"
