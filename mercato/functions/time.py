"""UTC calendar fields of timestamps, independent of the session time zone.

Spark renders TIMESTAMP values in the session zone; reports bucket by UTC day,
hour and month, so these derive the fields from epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / _MICROS_PER_DAY).cast("int"))


def utc_hour(c) -> Column:
    """UTC hour of day, 0-23."""
    micros = F.unix_micros(_col(c))
    return F.pmod(F.floor(micros / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_month(c) -> Column:
    """UTC month as 'yyyy-MM'."""
    return F.substring(utc_date(c).cast("string"), 1, 7)


def utc_month_index(c) -> Column:
    """Months since year 0 of the UTC month (year * 12 + month - 1), for month arithmetic."""
    d = utc_date(c)
    return F.year(d) * 12 + F.month(d) - 1


def utc_text(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC, fractions of a second dropped."""
    micros = F.unix_micros(_col(c))
    secs_of_day = F.pmod(F.floor(micros / 1_000_000), F.lit(86_400))
    return F.format_string(
        "%s %02d:%02d:%02d",
        utc_date(c).cast("string"),
        (secs_of_day / 3600).cast("int"),
        ((secs_of_day % 3600) / 60).cast("int"),
        (secs_of_day % 60).cast("int"),
    )
