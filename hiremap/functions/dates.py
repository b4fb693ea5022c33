"""Calendar expressions that do not depend on the session time zone.

Instants are turned into UTC calendar days from their epoch microseconds, so the
result is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (``2024-03-01T00:30+01:00`` -> 2024-02-29)."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week of a date."""
    return F.trunc(_col(d), "week")


def whole_days_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Whole days from one instant to another, rounded down."""
    micros = F.unix_micros(_col(end_ts)) - F.unix_micros(_col(start_ts))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
