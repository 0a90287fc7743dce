"""Calendar parts of epoch-second event times, computed in UTC.

All parts are derived arithmetically from the epoch value, so they do not
depend on the session time zone and stay inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(ts: str | Column) -> Column:
    """Instant `ts` seconds after the epoch, kept to the microsecond."""
    return F.timestamp_micros(F.round(_col(ts) * 1_000_000).cast("bigint"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date (DateType) of an epoch-seconds value."""
    days = F.floor(_col(ts) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def date_key(ts: str | Column) -> Column:
    """UTC date of an epoch-seconds value as a 'yyyy-MM-dd' string."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def hour_of_day(ts: str | Column) -> Column:
    """UTC hour 0-23 of an epoch-seconds value."""
    return F.pmod(F.floor(_col(ts) / SECONDS_PER_HOUR), F.lit(24)).cast("int")


def day_of_week(ts: str | Column) -> Column:
    """UTC weekday of an epoch-seconds value, Monday 0 through Sunday 6."""
    return F.weekday(utc_date(ts)).cast("int")


def sunday_first_weekday(ts: str | Column) -> Column:
    """UTC weekday of an epoch-seconds value, Sunday 1 through Saturday 7."""
    return F.dayofweek(utc_date(ts)).cast("int")


def cyclic_pair(value: str | Column, period: float) -> tuple[Column, Column]:
    """Cosine and sine of the angle 2*pi*value/period."""
    angle = _col(value).cast("double") * F.lit(2 * math.pi / period)
    return F.cos(angle), F.sin(angle)
