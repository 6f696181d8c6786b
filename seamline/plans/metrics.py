"""The flagship daily metrics and their quality gate.

Per production date, over all mines:

* ``total_production_daily`` -- tonnage with negative entries counted as 0;
* ``average_quality_grade`` -- mean grade rounded down to 2 places;
* ``equipment_utilization`` -- percent of readings (plus one gap row per
  silent machine) that are 'active', rounded down to 1 place; 0 on a date
  without readings;
* ``fuel_efficiency`` -- whole litres of fuel per ton, rounded down to 3
  places; NULL without fuel or production;
* ``weather_impact`` -- the district site's rain class.

Every branch is reduced to one row per date before the joins, so the two
left joins only move a few hundred rows per year of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.numeric import floor_quotient
from seamline.functions.timeparse import month_start
from seamline.operators.quality import Rule, failing, passing, violations
from seamline.operators.readings import daily_equipment
from seamline.operators.weather import latest_weather, mine_sites
from seamline.plans.equipment import mine_equipment_usage
from seamline.plans.production import daily_production, mine_daily_totals
from seamline.plans.weather import district_latest

METRIC_COLUMNS = ("date", "total_production_daily", "average_quality_grade",
                  "equipment_utilization", "fuel_efficiency", "weather_impact")
GOLD_COLUMNS = ("_id", *METRIC_COLUMNS, "_created_at")
QUARANTINE_COLUMNS = ("_id", *METRIC_COLUMNS, "reasons", "_created_at")

GOLD_RULES = (
    Rule("check_total_production_daily < 0", lambda: F.col("total_production_daily") < 0),
    Rule("equipment_utilization < 0 or > 100",
         lambda: (F.col("equipment_utilization") < 0) | (F.col("equipment_utilization") > 100)),
    Rule("weather_impact is null", lambda: F.col("weather_impact").isNull()),
)


def fuel_per_ton(fuel: F.Column, production: F.Column) -> F.Column:
    """floor_3(whole fuel / production); NULL when either is NULL or production is 0.

    From 1e13 litres on, the quotient is the nearest double, or infinite like the fuel.
    """
    exact = floor_quotient(fuel.try_cast("decimal(38,2)"), production.cast("decimal(38,2)"), 3, 2)
    return F.when(production != 0, F.when(F.abs(fuel) < 1e13, exact).otherwise(fuel / production))


def daily_metrics(logs: DataFrame, sensors: DataFrame, daily_weather_rows: DataFrame,
                  sites: DataFrame) -> DataFrame:
    """Gold candidate rows: one per production date, with a random ``_id``."""
    return combined_metrics(daily_production(logs), daily_equipment(sensors), daily_weather_rows, sites)


def combined_metrics(production: DataFrame, equipment: DataFrame, daily_weather_rows: DataFrame,
                     sites: DataFrame) -> DataFrame:
    """The rows of :func:`daily_metrics` from daily production and daily equipment use."""
    weather = district_latest(latest_weather(daily_weather_rows), sites).select("date", "weather_impact")
    joined = production.join(equipment, "date", "left").join(weather, "date", "left")
    return joined.select(
        F.uuid().alias("_id"),
        "date", "total_production_daily", "average_quality_grade",
        F.coalesce(F.col("equipment_utilization"), F.lit(0.0)).alias("equipment_utilization"),
        fuel_per_ton(F.col("total_fuel_consumption"), F.col("total_production_daily")).alias("fuel_efficiency"),
        "weather_impact",
        F.current_timestamp().alias("_created_at"),
    )


def quarantine(candidates: DataFrame) -> DataFrame:
    """Candidate rows breaking a gold rule, with sorted reasons and the gate's time."""
    bad = failing(candidates.select(*GOLD_COLUMNS), GOLD_RULES)
    return bad.withColumn("_created_at", F.current_timestamp()).select(*QUARANTINE_COLUMNS)


def clean(candidates: DataFrame) -> DataFrame:
    """Candidate rows breaking no gold rule, unchanged."""
    return passing(candidates.select(*GOLD_COLUMNS), GOLD_RULES)


def quality_violations(candidates: DataFrame) -> DataFrame:
    """One row per candidate and broken gold rule."""
    return violations(candidates.select("_id", *METRIC_COLUMNS), GOLD_RULES)


def quarantine_reason_counts(candidates: DataFrame) -> DataFrame:
    """Days failing each rule, plus an 'any' row counting quarantined days."""
    v = quality_violations(candidates)
    per_reason = v.groupBy("reason").agg(F.count_distinct("date").alias("days"))
    n = quarantine(candidates).select(F.count(F.lit(1))).scalar()
    any_row = candidates.sparkSession.range(1).select(F.lit("any").alias("reason"), n.alias("days"))
    return per_reason.unionByName(any_row)


def production_reconciliation(logs: DataFrame, gold: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per month, every logged ton: published, held back in quarantine, or taken away by negative entries."""
    tons, exact = F.col("tons_extracted"), "decimal(20,2)"
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(exact)
    entries = logs.groupBy(month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(tons.isNull()).alias("missing_entries"),
        total(tons).alias("logged_tons"), total(F.when(tons < 0, tons)).alias("negative_tons"))
    days = gold.select("date", "total_production_daily", F.lit("published").alias("_part")).unionByName(
        quarantined.select("date", "total_production_daily", F.lit("quarantined").alias("_part")))
    parts = []
    for part in ("published", "quarantined"):
        own = F.col("_part") == part
        parts += [F.count_if(own).alias(f"{part}_days"),
                  total(F.when(own, F.col("total_production_daily").cast(exact))).alias(f"{part}_tons")]
    monthly = days.groupBy(month_start(F.col("date")).alias("month")).agg(*parts)
    return entries.join(monthly, "month")


def published_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Dates that differ between two versions of gold, with the metrics of both.

    Row ids and load times are no difference; two NULLs are equal.
    """
    names = METRIC_COLUMNS[1:]
    side = lambda df, prefix: df.select("date", F.struct(*names).alias(prefix))
    both = side(old, "old").join(side(new, "new"), "date", "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return both.withColumn("change", change).where("change is not null").select(
        "date", "change", *[F.col(f"{v}.{n}").alias(f"{v}_{n}") for n in names for v in ("old", "new")])


def mine_daily_metrics(logs: DataFrame, sensors: DataFrame, equipment: DataFrame,
                       daily_weather_rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Per mine and production date: production, grade, utilization, fuel per ton, rain class."""
    production = mine_daily_totals(logs)
    usage = mine_equipment_usage(sensors, equipment)
    weather = latest_weather(daily_weather_rows).join(mine_sites(sites), "site_id") \
        .select("mine_id", "date", "weather_impact")
    joined = production.join(usage, ["mine_id", "date"], "left").join(weather, ["mine_id", "date"], "left")
    return joined.select(
        "mine_id", "date", "total_production", "average_quality_grade",
        F.coalesce(F.col("equipment_utilization"), F.lit(0.0)).alias("equipment_utilization"),
        fuel_per_ton(F.col("fuel"), F.col("total_production")).alias("fuel_efficiency"),
        "weather_impact",
    )


def production_by_weather_class(mine_metrics: DataFrame) -> DataFrame:
    """Mean daily mine production on rainy, dry and unknown-weather days."""
    m = mine_metrics.filter(F.col("total_production").isNotNull())
    return m.groupBy("mine_id", F.coalesce(F.col("weather_impact"), F.lit("unknown")).alias("weather_class")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("total_production").alias("mean_production"))


def rain_production_correlation(logs: DataFrame, daily_weather_rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Per mine, Pearson correlation of site precipitation and daily production."""
    production = mine_daily_totals(logs).filter(F.col("total_production").isNotNull())
    rain = latest_weather(daily_weather_rows).join(mine_sites(sites), "site_id") \
        .filter(F.col("precipitation_sum") >= 0).select("mine_id", "date", "precipitation_sum")
    pairs = production.join(rain, ["mine_id", "date"])
    x, y = F.col("precipitation_sum"), F.col("total_production")
    agg = pairs.groupBy("mine_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.corr(x, y).alias("_r"),
        F.stddev_pop(x).alias("_sx"), F.stddev_pop(y).alias("_sy"))
    ok = (F.col("pairs") >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return agg.select("mine_id", "pairs", F.when(ok, F.col("_r")).alias("correlation"))
