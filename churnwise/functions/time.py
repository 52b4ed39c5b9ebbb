"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp (time-zone independent)."""
    return F.unix_micros(_col(c))


def utc_day(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    return F.date_from_unix_date(F.floor(utc_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(c: Column | str) -> Column:
    """The first day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(utc_day(c), "month")


def utc_week(c: Column | str) -> Column:
    """The Monday of the UTC week of a timestamp, as a date."""
    return F.trunc(utc_day(c), "week")


def instant_literal(instant: datetime) -> Column:
    """A Python datetime as a timestamp constant that filters can push into a scan; naive ones are taken as UTC."""
    return F.timestamp_micros(F.lit(micros_of(instant)))


def micros_of(instant: datetime) -> int:
    """Epoch microseconds of a Python datetime; naive datetimes are taken as UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    delta = instant - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def month_end_micros(month: Column | str) -> Column:
    """Epoch microseconds of 00:00 UTC on the first day after the given month."""
    nxt = F.add_months(_col(month), 1)
    return F.unix_date(nxt).cast("long") * F.lit(MICROS_PER_DAY)
