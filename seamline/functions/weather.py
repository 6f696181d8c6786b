"""Weather expressions: rain classes, request windows and request URLs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

RAINY = "rainy"
NON_RAINY = "non-rainy"

# The weather service only answers for days at most this far back.
LOOKBACK_DAYS = 93

# Daily variables requested from the weather service, in request order.
DAILY_VARIABLES = ("temperature_2m_mean", "precipitation_sum")

WEATHER_ENDPOINT = "https://weather.invalid/v1/forecast"


def classify_rain(precipitation: Column) -> Column:
    """0 mm is 'non-rainy', more is 'rainy'; negative or NULL has no class."""
    return F.when(precipitation == 0, F.lit(NON_RAINY)).when(precipitation > 0, F.lit(RAINY))


def lookback_start(start_date: Column, as_of: dt.date | str, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """The later of the configured start and the service's oldest day."""
    oldest = F.date_sub(F.lit(str(as_of)).cast("date"), lookback_days)
    return F.greatest(start_date.cast("date"), oldest)


def plain_decimal(value: Column) -> Column:
    """A double as decimal text without an exponent, shortest for ordinary coordinates."""
    text = value.cast("string")
    long_text = F.regexp_replace(value.cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains("E"), long_text).otherwise(text)


def request_url(latitude: Column, longitude: Column, timezone: Column, start: Column, end: Column,
                endpoint: str = WEATHER_ENDPOINT) -> Column:
    """The daily-weather request URL of one site and window."""
    return F.concat(
        F.lit(f"{endpoint}?latitude="), plain_decimal(latitude),
        F.lit("&longitude="), plain_decimal(longitude),
        F.lit("&daily=" + ",".join(DAILY_VARIABLES)),
        F.lit("&timezone="), F.replace(timezone, F.lit("/"), F.lit("%2F")),
        F.lit("&past_days=0&start_date="), F.date_format(start, "yyyy-MM-dd"),
        F.lit("&end_date="), F.date_format(end, "yyyy-MM-dd"),
    )
