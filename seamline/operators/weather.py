"""Weather-service responses: JSON bodies, daily series and latest values.

A successful response body is one JSON object whose ``daily`` member holds
three parallel arrays (``time``, ``temperature_2m_mean``,
``precipitation_sum``).  The arrays are parsed as text so that one bad
element (``"n/a"``) only nulls that element, not the whole array, and are
then exploded by position.  Arrays of different lengths are a broken
response and fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from seamline.functions.weather import classify_rain

DAILY_SCHEMA = "struct<time: array<string>, temperature_2m_mean: array<string>, precipitation_sum: array<string>>"

# Top-level members of a weather response body and their warehouse types.
# Nested members (daily_units, daily) are kept as JSON text.
BODY_MEMBERS = (
    ("latitude", "double"),
    ("longitude", "double"),
    ("generationtime_ms", "double"),
    ("utc_offset_seconds", "bigint"),
    ("timezone", "string"),
    ("timezone_abbreviation", "string"),
    ("elevation", "double"),
    ("daily_units", "string"),
    ("daily", "string"),
)
BODY_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in BODY_MEMBERS)

HTTP_OK = 200


def flatten_body(body: Column, schema: str | StructType = BODY_SCHEMA) -> Column:
    """The body's top-level members as a struct; objects stay JSON text.

    One JSON parse per row; members absent from the body (error bodies)
    are NULL.  Nested members are copied verbatim, so arrays keep their
    order and their null elements.
    """
    return F.from_json(body, schema)


def body_schema(responses: DataFrame) -> StructType:
    """Every top-level member of the bodies; those without a declared type are text.

    Names that differ in case alone are one member.
    """
    declared = StructType.fromDDL(BODY_SCHEMA)
    found = responses.select(F.explode(F.json_object_keys("body")).alias("name")).distinct()
    known = {f.name.lower() for f in declared}
    for name in sorted(r["name"] for r in found.collect()):
        if name.lower() not in known:
            known.add(name.lower())
            declared.add(name, StringType())
    return declared


def parse_daily(daily_json: Column) -> Column:
    """The ``daily`` member (JSON text) as a struct of text arrays."""
    return F.from_json(daily_json, DAILY_SCHEMA)


def _number(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(~F.isnan(value), value)


def explode_daily(responses: DataFrame, daily: Column, keep: tuple[str, ...]) -> DataFrame:
    """One row per position of the parallel daily arrays of each response.

    ``daily`` is the parsed struct from :func:`parse_daily`; rows where it is
    NULL give nothing.  A missing array counts as empty; unequal lengths
    raise an error.
    """
    empty = F.array().cast("array<string>")
    t = F.coalesce(daily.getField("time"), empty)
    temp = F.coalesce(daily.getField("temperature_2m_mean"), empty)
    rain = F.coalesce(daily.getField("precipitation_sum"), empty)
    checked = F.when(
        (F.size(t) != F.size(temp)) | (F.size(t) != F.size(rain)),
        F.raise_error(F.lit("weather response has daily arrays of different lengths")),
    ).otherwise(t)
    staged = responses.filter(daily.isNotNull()).select(
        *keep, temp.alias("_temp"), rain.alias("_rain"), F.posexplode(checked).alias("_pos", "_time"),
    )
    return staged.select(
        *keep,
        F.col("_time").try_cast("date").alias("date"),
        _number(F.element_at("_temp", F.col("_pos") + 1)).alias("temperature_2m_mean"),
        _number(F.element_at("_rain", F.col("_pos") + 1)).alias("precipitation_sum"),
    )


def daily_weather(responses: DataFrame) -> DataFrame:
    """Raw responses (``request_id, site_id, fetched_at, status, body``) as daily rows."""
    ok = responses.filter(F.col("status") == HTTP_OK)
    parsed = ok.select("request_id", "site_id", "fetched_at",
                       parse_daily(flatten_body(F.col("body")).getField("daily")).alias("_daily"))
    return explode_daily(parsed, F.col("_daily"), ("request_id", "site_id", "fetched_at"))


def daily_weather_from_landed(landed: DataFrame) -> DataFrame:
    """Daily rows from the landed weather table, whose ``daily`` is JSON text."""
    ok = landed.filter(F.col("status") == HTTP_OK)
    parsed = ok.select("request_id", "site_id", "fetched_at", parse_daily(F.col("daily")).alias("_daily"))
    return explode_daily(parsed, F.col("_daily"), ("request_id", "site_id", "fetched_at"))


def latest_weather(daily: DataFrame) -> DataFrame:
    """Per site and day, the row of the latest response (ties: larger id).

    ``max_by`` is an ordinary aggregate, so it combines map-side and a site
    that receives a large share of all calls does not skew a sort.
    """
    latest = daily.groupBy("site_id", "date").agg(
        F.max_by(
            F.struct("temperature_2m_mean", "precipitation_sum", "request_id"),
            F.struct("fetched_at", "request_id"),
        ).alias("_kept")
    )
    return latest.select(
        "site_id", "date",
        F.col("_kept.temperature_2m_mean").alias("temperature_2m_mean"),
        F.col("_kept.precipitation_sum").alias("precipitation_sum"),
        classify_rain(F.col("_kept.precipitation_sum")).alias("weather_impact"),
        F.col("_kept.request_id").alias("request_id"),
    )


def district_sites(sites: DataFrame) -> DataFrame:
    """The site(s) serving company totals: those with no mine."""
    return sites.filter(F.col("mine_id").isNull()).select("site_id")


def mine_sites(sites: DataFrame) -> DataFrame:
    """Site of each mine."""
    return sites.filter(F.col("mine_id").isNotNull()).select("site_id", "mine_id")
