"""Calendar column expressions on wall-clock timestamps without a zone.

All of them work on ``TIMESTAMP_NTZ`` and ``DATE`` values, so the session time
zone never changes a result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# Full English weekday names, Monday first (weekday number 0 to 6).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Time-of-day buckets with right-closed hour bins: 0-4, 5-8, 9-12, 13-16, 17-20, 21-23.
DAYPART_LABELS = ["Late Night", "Early Morning", "Morning", "Noon", "Eve", "Night"]
DAYPART_COLUMNS = ["daypart_late_night", "daypart_early_morning", "daypart_morning",
                   "daypart_noon", "daypart_eve", "daypart_night"]


def ntz(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal without zone.

    ``F.lit`` of a Python datetime gives a zoned timestamp, which Spark
    compares with ``TIMESTAMP_NTZ`` columns through the session time zone; a
    cast from text keeps the wall-clock value whatever the session zone.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(TimestampNTZType())


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(col(ts))


def day_start(day) -> Column:
    """Midnight of a date as a timestamp without zone."""
    return col(day).cast(TimestampNTZType())


def hour_floor(ts) -> Column:
    """Start of the hour containing ``ts``, still without zone."""
    return F.timestamp_add("HOUR", F.hour(col(ts)), day_start(day_of(ts)))


def is_on_hour(ts) -> Column:
    """True when minutes, seconds and microseconds are all zero."""
    return col(ts) == hour_floor(ts)


def add_hours(ts, hours) -> Column:
    hours = F.lit(hours) if isinstance(hours, int) else col(hours)
    return F.timestamp_add("HOUR", hours, col(ts))


def add_days_ts(ts, days: int) -> Column:
    return F.timestamp_add("DAY", F.lit(days), col(ts))


def hours_between(start, end) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(3_600_000_000.0)


def weekday(day) -> Column:
    """Weekday number with Monday 0 and Sunday 6."""
    return F.weekday(col(day))


def weekday_name(day) -> Column:
    """Full English weekday name, independent of locale and time zone."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), weekday(day) + 1)


def week_start(day) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(col(day), weekday(day))


def month_start(ts) -> Column:
    return F.trunc(day_of(ts), "month")


def weekday_indicators(day, prefix: str = "is_") -> list[Column]:
    """Seven 0/1 columns, one per weekday, none dropped."""
    wd = weekday(day)
    return [(wd == i).cast("int").alias(f"{prefix}{name.lower()}") for i, name in enumerate(WEEKDAY_NAMES)]


def daypart_index(hour) -> Column:
    """Index into ``DAYPART_LABELS`` for right-closed 4-hour bins."""
    return F.floor(F.greatest(col(hour) - 1, F.lit(0)) / 4).cast("int")


def daypart(hour) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in DAYPART_LABELS]), daypart_index(hour) + 1)


def daypart_indicators(daypart_col) -> list[Column]:
    return [(col(daypart_col) == label).cast("int").alias(name)
            for label, name in zip(DAYPART_LABELS, DAYPART_COLUMNS)]
