"""Parsing of telemetry timestamps.

Sensor readings carry their time as text in local wall-clock time with no
zone.  A reading is usable only when that text is exactly
``yyyy-MM-dd HH:mm:ss`` and names a real instant of the calendar; its day
is the date written in the text, so no time-zone conversion may ever
happen.  Everything here therefore works on the text or on
``timestamp_ntz`` values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _has_reading_shape(text: Column) -> Column:
    """Exactly 19 characters with the separators of ``yyyy-MM-dd HH:mm:ss``.

    Fixed-position checks are far cheaper per row than a regular
    expression; the cast below then rejects non-digits and impossible
    dates or times.  The last digit is checked here, as a cast would take
    ``3Z``, ``3.`` or a trailing space for seconds.
    """
    return (
        (F.length(text) == 19)
        & (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
        & (F.substring(text, 11, 1) == " ")
        & (F.substring(text, 14, 1) == ":") & (F.substring(text, 17, 1) == ":")
        & F.substring(text, 19, 1).between("0", "9")
    )


def reading_time(text: Column) -> Column:
    """The time as ``timestamp_ntz``; NULL for text that is not a valid time."""
    return F.when(_has_reading_shape(text), text.try_cast("timestamp_ntz"))


def any_reading_time(text: Column) -> Column:
    """Like :func:`reading_time`, but takes ``dd/MM/yyyy HH:mm`` as well."""
    part = lambda at, n: F.substring(text, at, n)
    slashes = (F.length(text) == 16) & (part(3, 1) == "/") & (part(6, 1) == "/")
    turned = F.concat(part(7, 4), F.lit("-"), part(4, 2), F.lit("-"), part(1, 2), part(11, 6), F.lit(":00"))
    return reading_time(F.when(slashes, turned).otherwise(text))


def wall_seconds(time: Column) -> Column:
    """Seconds of a ``timestamp_ntz`` since 1970 by its own clock, whatever the session's time zone."""
    return (F.unix_date(time.cast("date")).cast("long") * 86400
            + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time))


def is_reading_time(text: Column) -> Column:
    """True when ``text`` is a valid ``yyyy-MM-dd HH:mm:ss`` time (NULL is not)."""
    return F.coalesce(reading_time(text).isNotNull(), F.lit(False))


def reading_day(text: Column) -> Column:
    """The calendar day written in a valid reading time."""
    return reading_time(text).cast("date")


def reading_hour(text: Column) -> Column:
    """The hour of day (0-23) written in a valid reading time."""
    return F.hour(reading_time(text))


def month_start(day: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(day, "month")
