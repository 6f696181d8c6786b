"""Batch jobs over a directory of source tables.

Each job takes a Spark session and the directory holding the Parquet
source tables (``mines``, ``weather_sites``, ``production_logs``,
``equipment``, ``equipment_sensors``, ``weather_responses``) and returns
its result as a DataFrame.  Jobs that write tables do so in the session's
warehouse (see :class:`seamline.warehouse.Warehouse`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.operators import readings as rd
from seamline.operators import weather as wx
from seamline.plans import equipment as eq
from seamline.plans import conformed, metrics, production, refresh
from seamline.plans import weather as wp
from seamline.sources.tables import SourceTables
from seamline.warehouse import GOLD, SILVER, Warehouse

# The day as of which weather requests are planned.
DEFAULT_AS_OF = dt.date(2026, 3, 1)
# Seed of the reproducible production sample.
DEFAULT_SAMPLE_SEED = 42


def _src(spark: SparkSession, data_dir: str) -> SourceTables:
    return SourceTables(spark, data_dir)


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return metrics.daily_metrics(s.production_logs, s.equipment_sensors,
                                 wx.daily_weather(s.weather_responses), s.weather_sites)


def _staged_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics written once, so their random ids stay fixed for the gate."""
    wh = Warehouse(spark)
    wh.replace(refresh.CANDIDATE_TABLE, _candidates(spark, data_dir))
    return wh.table(refresh.CANDIDATE_TABLE)


# -- production ---------------------------------------------------------------
def daily_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.daily_production(_src(spark, data_dir).production_logs)


def mine_daily_production(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return production.mine_daily_production(s.production_logs, s.mines)


def shift_daily_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.shift_daily_production(_src(spark, data_dir).production_logs)


def monthly_production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.monthly_production_rollup(_src(spark, data_dir).production_logs)


def negative_tonnage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.negative_tonnage_logs(_src(spark, data_dir).production_logs)


def grade_median_by_mine_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.grade_median_by_mine_month(_src(spark, data_dir).production_logs)


def approx_grade_median_by_mine(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.approx_grade_median_by_mine(_src(spark, data_dir).production_logs)


def production_7day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.production_7day_average(production.mine_daily_totals(_src(spark, data_dir).production_logs))


def production_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.production_day_change(production.mine_daily_totals(_src(spark, data_dir).production_logs))


def sampled_daily_production(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    return production.sampled_daily_production(_src(spark, data_dir).production_logs, seed)


def production_sigma_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.production_sigma_clip(production.daily_production(_src(spark, data_dir).production_logs))


def production_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split production entries by data rules; write both tables, return the failing one."""
    s = _src(spark, data_dir)
    good, bad = production.production_log_split(s.production_logs, s.mines)
    wh = Warehouse(spark)
    wh.replace(f"{GOLD}.production_logs_quarantine", bad)
    wh.replace(f"{GOLD}.production_logs_clean", good)
    return wh.table(f"{GOLD}.production_logs_quarantine")


# -- equipment ----------------------------------------------------------------
def sensor_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.gap_fill(_src(spark, data_dir).equipment_sensors)


def silent_equipment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.silent_days(rd.counted_readings(_src(spark, data_dir).equipment_sensors))


def daily_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.daily_equipment(_src(spark, data_dir).equipment_sensors)


def equipment_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.equipment_daily_usage(_src(spark, data_dir).equipment_sensors)


def equipment_fuel_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return eq.equipment_fuel_top10(s.equipment_sensors, s.equipment)


def equipment_silent_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return eq.equipment_silent_streaks(_src(spark, data_dir).equipment_sensors)


def equipment_registry_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return eq.equipment_registry_orphans(s.equipment_sensors, s.equipment)


def maintenance_alert_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return eq.maintenance_alert_daily(_src(spark, data_dir).equipment_sensors)


def alert_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return eq.alert_rate_by_type(s.equipment_sensors, s.equipment)


def fleet_utilization_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return eq.fleet_utilization_by_type(s.equipment_sensors, s.equipment)


def hourly_fuel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return eq.hourly_fuel_profile(s.equipment_sensors, s.equipment)


def fuel_efficiency_by_mine_month(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return eq.fuel_efficiency_by_mine_month(s.production_logs, s.equipment_sensors, s.equipment)


def approx_distinct_equipment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return eq.approx_distinct_equipment_daily(_src(spark, data_dir).equipment_sensors)


def approx_fuel_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return eq.approx_fuel_percentiles(s.equipment_sensors, s.equipment)


def approx_heavy_hitter_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return eq.approx_heavy_hitter_equipment(_src(spark, data_dir).equipment_sensors)


def sensor_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return eq.sensor_dedup(_src(spark, data_dir).equipment_sensors)


def sensor_reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw readings by data rules; write both tables, return the failing one."""
    good, bad = eq.sensor_reading_split(_src(spark, data_dir).equipment_sensors)
    wh = Warehouse(spark)
    wh.replace(f"{GOLD}.equipment_sensors_quarantine", bad)
    wh.replace(f"{GOLD}.equipment_sensors_clean", good)
    return wh.table(f"{GOLD}.equipment_sensors_quarantine")


def sensor_readings_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver readings and those without a usable time; return the silver ones."""
    s = _src(spark, data_dir)
    wh = Warehouse(spark)
    wh.replace(f"{SILVER}.equipment_sensors_rejected", conformed.rejected_readings(s.equipment_sensors))
    wh.replace(f"{SILVER}.equipment_sensors", conformed.sensor_readings_conformed(s.equipment_sensors, s.equipment))
    return wh.table(f"{SILVER}.equipment_sensors")


def equipment_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return conformed.equipment_reliability(conformed.conformed_rows(s.equipment_sensors, s.equipment))


def equipment_state_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return conformed.equipment_state_daily(conformed.conformed_rows(s.equipment_sensors, s.equipment))


def equipment_idle_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    return eq.equipment_idle_fuel(_src(spark, data_dir).equipment_sensors)


def mine_fuel_per_ton_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return eq.mine_fuel_per_ton_daily(production.mine_daily_totals(s.production_logs), s.equipment_sensors, s.equipment)


# -- weather ------------------------------------------------------------------
def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.daily_weather(_src(spark, data_dir).weather_responses)


def weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.latest_weather(wx.daily_weather(_src(spark, data_dir).weather_responses))


def weather_request_plan(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return wp.weather_request_plan(_src(spark, data_dir).weather_sites, as_of)


def weather_gap_requests(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, data_dir)
    return wp.weather_gap_requests(s.weather_sites, wx.latest_weather(wx.daily_weather(s.weather_responses)), as_of)


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return wp.weather_revisions(wx.daily_weather(_src(spark, data_dir).weather_responses))


def weather_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wp.weather_monthly_summary(wx.latest_weather(wx.daily_weather(_src(spark, data_dir).weather_responses)))


def weather_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return wp.weather_fetch_failures(s.weather_sites, s.weather_responses)


def days_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    latest = wx.latest_weather(wx.daily_weather(s.weather_responses))
    return wp.days_without_weather(s.production_logs, latest, s.weather_sites)


def nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = _src(spark, data_dir).weather_responses.filter(F.col("body").isNotNull())
    landed = refresh.weather_landing(responses)
    return landed.drop("site_id", "fetched_at", "status")


# -- flagship and gate --------------------------------------------------------
def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _candidates(spark, data_dir)


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.publish_checked(Warehouse(spark), _staged_candidates(spark, data_dir)).read("quarantine")


def quality_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.publish_checked(Warehouse(spark), _staged_candidates(spark, data_dir)).read("gold")


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.quality_violations(_candidates(spark, data_dir))


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.quarantine_reason_counts(_staged_candidates(spark, data_dir))


def production_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily metrics and account for every logged ton."""
    published = refresh.publish_checked(Warehouse(spark), _staged_candidates(spark, data_dir))
    return metrics.production_reconciliation(_src(spark, data_dir).production_logs, published.read("gold"),
                                             published.read("quarantine"))


def mine_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return metrics.mine_daily_metrics(s.production_logs, s.equipment_sensors, s.equipment,
                                      wx.daily_weather(s.weather_responses), s.weather_sites)


def production_by_weather_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.production_by_weather_class(mine_daily_metrics(spark, data_dir))


def rain_production_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _src(spark, data_dir)
    return metrics.rain_production_correlation(s.production_logs, wx.daily_weather(s.weather_responses),
                                               s.weather_sites)


# -- warehouse ----------------------------------------------------------------
def _bronze_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    s = _src(spark, data_dir)
    return refresh.bronze_sources(s.equipment_sensors, s.production_logs, s.mines, s.weather_responses)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark).ingest(_bronze_sources(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.full_refresh(Warehouse(spark), _bronze_sources(spark, data_dir), _src(spark, data_dir).weather_sites)


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    from seamline.warehouse import normalize_types as normalize
    return normalize(_src(spark, data_dir).production_logs)


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    from seamline.warehouse import with_audit
    return with_audit(_src(spark, data_dir).equipment_sensors)


# -- models ---------------------------------------------------------------------
def maintenance_alert_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the alert classifier on readings before the cut-off, keep it in
    the warehouse for scoring new readings, and score every reading."""
    from seamline.plans import models

    s = _src(spark, data_dir)
    features = models.alert_features(s.equipment_sensors, s.equipment)
    model = models.train_alert_model(features)
    model.write().overwrite().save(f"{Warehouse(spark).root}/models/maintenance_alert")
    return models.score_alerts(model, features)


def equipment_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each machine's usage profile, which clustering reads many times, and group the profiles."""
    from seamline.plans import models

    wh, table = Warehouse(spark), f"{GOLD}.equipment_usage_profiles"
    wh.replace(table, models.machine_usage_profile(_src(spark, data_dir).equipment_sensors))
    return models.usage_clusters(wh.table(table))


def fuel_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from seamline.plans import models

    return models.fuel_anomaly_scores(_src(spark, data_dir).equipment_sensors)


def fuel_rate_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    from seamline.plans import models

    return models.fuel_rate_changepoints(_src(spark, data_dir).equipment_sensors)


def production_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from seamline.plans import models

    s = _src(spark, data_dir)
    weather = wx.latest_weather(wx.daily_weather(s.weather_responses)).join(wx.mine_sites(s.weather_sites), "site_id")
    return models.production_forecast(production.mine_daily_totals(s.production_logs), weather)
