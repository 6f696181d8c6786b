"""Weather reports: request planning, latest values, revisions, summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.functions.timeparse import month_start
from seamline.functions.weather import lookback_start, request_url
from seamline.operators.weather import HTTP_OK, district_sites, flatten_body, latest_weather


def _windows(sites: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The sites with the days that may be asked for, both ends included."""
    start = lookback_start(F.col("start_date"), as_of)
    planned = sites.select("site_id", "latitude", "longitude", "timezone",
                           start.alias("start_date"), F.col("end_date").cast("date").alias("end_date"))
    return planned.filter(F.col("start_date") <= F.col("end_date"))


def _url() -> Column:
    return request_url(F.col("latitude"), F.col("longitude"), F.col("timezone"),
                       F.col("start_date"), F.col("end_date")).alias("url")


def weather_request_plan(sites: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One request per site with a non-empty window, start clamped to the lookback."""
    return _windows(sites, as_of).select("site_id", "start_date", "end_date", _url())


def weather_gap_requests(sites: DataFrame, latest: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One request per run of days of a site's window that still lack a rain class."""
    known = latest.where("weather_impact is not null").select("site_id", F.col("date").alias("day"))
    days = _windows(sites, as_of).withColumn("day", F.explode(F.sequence("start_date", "end_date"))) \
        .drop("start_date", "end_date").join(known, ["site_id", "day"], "left_anti")
    place = F.row_number().over(Window.partitionBy("site_id").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", place)) \
        .groupBy("site_id", "latitude", "longitude", "timezone", "run") \
        .agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count(F.lit(1)).alias("days"))
    return runs.select("site_id", "start_date", "end_date", "days", _url())


def weather_revisions(daily: DataFrame) -> DataFrame:
    """Site-days whose precipitation differs between responses."""
    latest = latest_weather(daily).select("site_id", "date", F.col("precipitation_sum").alias("latest_precipitation"))
    spread = daily.groupBy("site_id", "date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("precipitation_sum").alias("min_precipitation"),
        F.max("precipitation_sum").alias("max_precipitation"),
    ).filter(F.col("min_precipitation") != F.col("max_precipitation"))
    return spread.join(latest, ["site_id", "date"], "left")


def weather_monthly_summary(latest: DataFrame) -> DataFrame:
    """Per site and month: rainy, dry and unknown days, rain total, mean temperature."""
    impact = F.col("weather_impact")
    rain = F.col("precipitation_sum")
    return latest.groupBy("site_id", month_start(F.col("date")).alias("month")).agg(
        F.count_if(impact == "rainy").alias("rainy_days"),
        F.count_if(impact == "non-rainy").alias("dry_days"),
        F.count_if(impact.isNull()).alias("unknown_days"),
        F.sum(F.when(rain >= 0, rain)).alias("total_precipitation"),
        F.avg("temperature_2m_mean").alias("mean_temperature"),
    )


def weather_fetch_failures(sites: DataFrame, responses: DataFrame) -> DataFrame:
    """Per site: calls, usable responses, failures by kind, last usable fetch."""
    status = F.col("status")
    usable = (status == HTTP_OK) & flatten_body(F.col("body")).getField("daily").startswith("{")
    usable = F.coalesce(usable, F.lit(False))
    per_site = responses.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(usable).alias("ok"),
        F.count_if((status >= 400) & (status <= 499) & (status != 429)).alias("client_errors"),
        F.count_if(status == 429).alias("rate_limited"),
        F.count_if((status >= 500) & (status <= 599)).alias("server_errors"),
        F.max(F.when(usable, F.col("fetched_at"))).alias("last_success"),
    )
    out = sites.select("site_id").join(per_site, "site_id", "left")
    return out.select(
        "site_id",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c)
          for c in ("calls", "ok", "client_errors", "rate_limited", "server_errors")],
        "last_success",
    )


def district_latest(latest: DataFrame, sites: DataFrame) -> DataFrame:
    """Latest weather of the district site (the one serving company totals)."""
    return latest.join(district_sites(sites), "site_id", "left_semi")


def days_without_weather(production_dates: DataFrame, latest: DataFrame, sites: DataFrame) -> DataFrame:
    """Production dates without a district rain class, with the cause."""
    district = district_latest(latest, sites).select("date", "precipitation_sum", F.lit(True).alias("_has"))
    joined = production_dates.select("date").distinct().join(district, "date", "left")
    rain = F.col("precipitation_sum")
    cause = (F.when(F.col("_has").isNull(), "no weather row")
             .when(rain.isNull(), "precipitation null")
             .when(rain < 0, "precipitation negative"))
    return joined.select("date", cause.alias("cause")).filter(F.col("cause").isNotNull())
