"""Calendar slots: weekday, 4-hour band, week start and seasonal terms."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatgrid import config


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dow(date: Column | str) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(date))


def band(hour: Column | str, band_hours: int = config.BAND_HOURS) -> Column:
    """Band of the day: floor(hour / band_hours); fractional hours allowed."""
    return F.floor(_c(hour) / F.lit(float(band_hours))).cast("int")


def week_start(date: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_c(date), "week")


def last_complete_week(max_date: Column | str) -> Column:
    """Monday of the last week that ends on or before ``max_date``."""
    return F.trunc(F.date_sub(_c(max_date), 6), "week")


def month_sin(date: Column | str) -> Column:
    return F.sin(F.lit(2 * math.pi) * F.month(_c(date)) / F.lit(12.0))


def month_cos(date: Column | str) -> Column:
    return F.cos(F.lit(2 * math.pi) * F.month(_c(date)) / F.lit(12.0))


def local_wall_time(instant: Column | str, time_zone: Column | str, session_time_zone: str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an instant in a named time zone.

    The instant is first read in the session time zone and then converted, so
    the result does not depend on how the session is configured.
    """
    tz = _c(time_zone)
    return F.convert_timezone(F.lit(session_time_zone), tz, _c(instant).cast("timestamp_ntz"))
