"""Equipment reports: fuel, alerts, utilization by type, registry checks.

Readings are aggregated to one row per machine (and day or hour) *before*
they meet the equipment register.  The shuffle then carries partial
aggregates instead of raw readings, and the hot machine that sends a large
share of all readings is combined map-side instead of skewing a join.
The register itself is joined by exact id; AQE broadcasts it when its
measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.functions.numeric import (
    exact_sum, floor_share_percent, largest_sum_first, merged_sum, sum_floor, sum_value,
)
from seamline.functions.timeparse import month_start, reading_hour
from seamline.operators.quality import Rule, failing, passing
from seamline.operators.readings import (
    READING_COLUMNS, counted_readings, is_active, machine_day_usage, parts_for,
)
from seamline.functions.timeparse import is_reading_time, reading_time


def equipment_fuel_top10(sensors: DataFrame, equipment: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` machines of each mine by total fuel over all readings."""
    fuel = sensors.groupBy("equipment_id").agg(
        exact_sum(F.col("fuel_consumption")).alias("total_fuel"))
    ranked = fuel.filter("total_fuel.high is not null").join(
        equipment.select("equipment_id", "mine_id"), "equipment_id")
    w = Window.partitionBy("mine_id").orderBy(*largest_sum_first("total_fuel"), F.col("equipment_id").asc())
    return (ranked.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top)
            .select("mine_id", "rank", "equipment_id", sum_value("total_fuel").alias("total_fuel")))


def equipment_silent_streaks(sensors: DataFrame) -> DataFrame:
    """Per machine: reporting span, silent days and the longest silent run.

    One row per machine and reporting day (bounded by the calendar) is
    ordered per machine; the gap to the previous reporting day is a run of
    silent days.
    """
    days = counted_readings(sensors).filter(F.col("equipment_id").isNotNull()) \
        .select("equipment_id", "date").distinct()
    w = Window.partitionBy("equipment_id").orderBy("date")
    gaps = days.select(
        "equipment_id", "date",
        (F.date_diff(F.col("date"), F.lag("date").over(w)) - 1).alias("gap"),
        F.date_add(F.lag("date").over(w), 1).alias("gap_start"),
    )
    per_id = gaps.groupBy("equipment_id").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count(F.lit(1)).alias("_days"),
        F.max_by(F.struct("gap", F.col("gap_start")),
                 F.struct(F.coalesce("gap", F.lit(0)), F.unix_date("date") * F.lit(-1))).alias("_run"),
    )
    longest = F.coalesce(F.col("_run.gap"), F.lit(0)).cast("long")
    return per_id.select(
        "equipment_id", "first_day", "last_day",
        (F.date_diff("last_day", "first_day") + 1 - F.col("_days")).cast("long").alias("silent_days"),
        longest.alias("longest_streak"),
        F.when(longest > 0, F.col("_run.gap_start")).alias("streak_start"),
    )


def equipment_registry_orphans(sensors: DataFrame, equipment: DataFrame) -> DataFrame:
    """Readings from unregistered ids, and registered machines never heard from."""
    seen = sensors.filter(F.col("equipment_id").isNotNull()).groupBy("equipment_id") \
        .agg(F.count(F.lit(1)).alias("readings"))
    registered = equipment.select("equipment_id").distinct()
    unregistered = seen.join(registered, "equipment_id", "left_anti") \
        .select(F.lit("unregistered").alias("kind"), "equipment_id", "readings")
    silent = registered.join(seen, "equipment_id", "left_anti") \
        .select(F.lit("silent").alias("kind"), "equipment_id", F.lit(0).cast("long").alias("readings"))
    return unregistered.unionByName(silent)


def maintenance_alert_daily(sensors: DataFrame) -> DataFrame:
    """Per machine and day: alert count and first and last alert times."""
    alerts = sensors.filter(is_reading_time(F.col("timestamp")) & F.coalesce(F.col("maintenance_alert"), F.lit(False)))
    r = counted_readings(alerts).withColumn("_t", reading_time(F.col("timestamp")))
    return r.groupBy("equipment_id", "date").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("_t").alias("first_alert"),
        F.max("_t").alias("last_alert"),
    )


def alert_rate_by_type(sensors: DataFrame, equipment: DataFrame) -> DataFrame:
    """Share of labelled readings with a maintenance alert, per equipment type."""
    per_id = sensors.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("maintenance_alert").alias("labelled"),
        F.count_if(F.coalesce(F.col("maintenance_alert"), F.lit(False))).alias("alerts"),
    )
    typed = per_id.join(equipment.select("equipment_id", "equipment_type"), "equipment_id")
    agg = typed.groupBy("equipment_type").agg(
        F.sum("readings").alias("readings"), F.sum("labelled").alias("labelled"), F.sum("alerts").alias("alerts"))
    return agg.withColumn("alert_rate", F.try_divide(F.col("alerts").cast("double"), F.col("labelled")))


def fleet_utilization_by_type(sensors: DataFrame, equipment: DataFrame) -> DataFrame:
    """Daily utilization of each equipment type (no gap rows)."""
    usage = machine_day_usage(counted_readings(sensors))
    typed = usage.join(equipment.select("equipment_id", "equipment_type"), "equipment_id")
    agg = typed.groupBy("equipment_type", "date").agg(
        F.sum("readings").alias("readings"), F.sum("active_readings").alias("active_readings"))
    return agg.withColumn("utilization", floor_share_percent(F.col("active_readings"), F.col("readings")))


def hourly_fuel_profile(sensors: DataFrame, equipment: DataFrame) -> DataFrame:
    """Mean fuel per reading by mine and hour of day."""
    r = counted_readings(sensors).filter(F.col("fuel_consumption").isNotNull())
    per_id = r.groupBy("equipment_id", reading_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("fuel_readings"),
        exact_sum(F.col("fuel_consumption")).alias("total_fuel"),
    )
    mined = per_id.join(equipment.select("equipment_id", "mine_id"), "equipment_id")
    agg = mined.groupBy("mine_id", "hour").agg(
        F.sum("fuel_readings").alias("fuel_readings"), merged_sum("total_fuel").alias("total_fuel"))
    return agg.select(
        "mine_id", "hour", "fuel_readings",
        sum_value("total_fuel").alias("total_fuel"),
        (sum_value("total_fuel") / F.col("fuel_readings")).alias("mean_fuel"),
    )


def fuel_efficiency_by_mine_month(logs: DataFrame, sensors: DataFrame, equipment: DataFrame) -> DataFrame:
    """Litres of fuel per ton of coal for each mine and month."""
    from seamline.functions.numeric import clamp_negative

    r = counted_readings(sensors)
    per_id = r.groupBy("equipment_id", month_start(F.col("date")).alias("month")).agg(
        exact_sum(F.col("fuel_consumption")).alias("fuel"), F.count(F.lit(1)).alias("n"))
    fuel = per_id.join(equipment.select("equipment_id", "mine_id"), "equipment_id") \
        .groupBy("mine_id", "month").agg(merged_sum("fuel").alias("fuel_litres"))
    tons = logs.groupBy("mine_id", month_start(F.col("date")).alias("month")).agg(
        F.sum(clamp_negative(F.col("tons_extracted"))).alias("production_tons"))
    both = fuel.join(tons, ["mine_id", "month"], "full")
    litres = sum_value("fuel_litres")
    t = F.col("production_tons").cast("double")
    return both.select(
        "mine_id", "month", litres.alias("fuel_litres"), t.alias("production_tons"),
        F.when(t != 0, litres / t).alias("litres_per_ton"),
    )


def approx_distinct_equipment_daily(sensors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting machines per day."""
    r = counted_readings(sensors)
    return r.groupBy("date").agg(F.approx_count_distinct("equipment_id", rsd).alias("machines"))


def approx_fuel_percentiles(sensors: DataFrame, equipment: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of fuel per reading for each equipment type.

    Each reading is tagged with its type by a join with the register (the
    only per-reading join in this module; the register is small and AQE
    broadcasts it), then a quantile sketch per type is merged map-side.
    """
    fuel = sensors.select("equipment_id", F.col("fuel_consumption").alias("f")) \
        .filter(F.col("f").isNotNull() & ~F.isnan("f"))
    typed = fuel.join(equipment.select("equipment_id", "equipment_type"), "equipment_id")
    q = typed.groupBy("equipment_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("f", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("equipment_type", "readings",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_heavy_hitter_equipment(sensors: DataFrame, share: float = 0.01, slack: float = 0.9) -> DataFrame:
    """Machines sending at least ``share`` of all readings.

    Pass one runs a frequent-items sketch (bounded counters per partition)
    at ``slack * share`` support to get a candidate set of at most about
    ``1 / (slack * share)`` ids; pass two counts only those candidates
    exactly through a broadcast semi-join of that bounded set.
    """
    ids = sensors.select("equipment_id").filter(F.col("equipment_id").isNotNull())
    n = ids.select(F.count(F.lit(1))).scalar()
    candidates = ids.freqItems(["equipment_id"], support=share * slack) \
        .select(F.explode("equipment_id_freqItems").alias("equipment_id"))
    counted = ids.join(F.broadcast(candidates), "equipment_id", "left_semi") \
        .groupBy("equipment_id").agg(F.count(F.lit(1)).alias("_n"))
    with_share = counted.select("equipment_id", (F.col("_n") / n).alias("share"))
    return with_share.filter(F.col("share") >= F.lit(share * slack))


def sensor_dedup(sensors: DataFrame) -> DataFrame:
    """Distinct readings with how often each was sent (NULL = NULL, NaN = NaN)."""
    dealt = sensors.repartition(parts_for(sensors), "timestamp", "equipment_id", "status")
    return dealt.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("occurrences"))


def sensor_reading_rules() -> list[Rule]:
    fuel = F.col("fuel_consumption")
    return [
        Rule("bad timestamp", lambda: ~is_reading_time(F.col("timestamp"))),
        Rule("missing equipment", lambda: F.col("equipment_id").isNull()),
        Rule("missing status", lambda: F.col("status").isNull()),
        Rule("missing fuel", lambda: fuel.isNull() | F.isnan(fuel)),
    ]


def sensor_reading_split(sensors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable readings, failing readings with sorted ``reasons``)."""
    rules = sensor_reading_rules()
    return passing(sensors, rules), failing(sensors, rules)


def mine_equipment_usage(sensors: DataFrame, equipment: DataFrame) -> DataFrame:
    """Per mine and day: utilization with the mine's gap rows, and whole fuel.

    A mine's ids are its registered machines that sent usable readings; a
    day's gap rows are those ids minus the ones that reported that day.
    """
    usage = machine_day_usage(counted_readings(sensors))
    mined = usage.join(equipment.select("equipment_id", "mine_id"), "equipment_id")
    ids = mined.groupBy("mine_id").agg(F.count_distinct("equipment_id").alias("_ids"))
    daily = mined.groupBy("mine_id", "date").agg(
        F.sum("readings").alias("readings"), F.sum("active_readings").alias("active"),
        F.count_distinct("equipment_id").alias("reporting"), merged_sum("fuel").alias("fuel"))
    daily = daily.join(ids, "mine_id")
    rows = F.col("readings") + F.col("_ids") - F.col("reporting")
    return daily.select(
        "mine_id", "date",
        F.coalesce(floor_share_percent(F.col("active"), rows), F.lit(0.0)).alias("equipment_utilization"),
        sum_floor("fuel").alias("fuel"),
    )


def equipment_idle_fuel(sensors: DataFrame) -> DataFrame:
    """Per machine and week with idle readings: their number and fuel, beside all fuel of that week."""
    idle = F.col("status") == "idle"
    fuel = F.col("fuel_consumption")
    weekly = counted_readings(sensors).where("equipment_id is not null") \
        .groupBy("equipment_id", F.trunc("date", "week").alias("week")).agg(
            F.count_if(idle).alias("idle_readings"), exact_sum(F.when(idle, fuel)).alias("idle"), exact_sum(fuel).alias("total"))
    return weekly.where("idle_readings > 0").select(
        "equipment_id", "week", "idle_readings",
        sum_value("idle").alias("idle_fuel"), sum_value("total").alias("total_fuel"))


def mine_fuel_per_ton_daily(production: DataFrame, sensors: DataFrame, equipment: DataFrame) -> DataFrame:
    """Per mine and production date: readings, gap rows and exact fuel of the mine's machines.

    ``production`` holds ``mine_id``, ``date`` and ``total_production``.  A
    machine of the mine that reports on other days only is a gap row on every
    day on which any machine reports.
    """
    usage = machine_day_usage(counted_readings(sensors))
    observed = usage.select("date").distinct().withColumn("_observed", F.lit(True))
    mined = usage.join(equipment.select("equipment_id", "mine_id"), "equipment_id")
    machines = mined.groupBy("mine_id").agg(F.count_distinct("equipment_id").alias("_machines"))
    daily = mined.groupBy("mine_id", "date").agg(
        F.sum("readings").alias("_readings"), F.count_distinct("equipment_id").alias("_reporting"),
        merged_sum("fuel").alias("fuel"))
    joined = (production.select("mine_id", "date", "total_production").join(daily, ["mine_id", "date"], "left")
              .join(machines, "mine_id", "left").join(observed, "date", "left"))
    zero = F.lit(0).cast("long")
    gaps = F.coalesce("_machines", zero) - F.coalesce("_reporting", zero)
    return joined.select(
        "mine_id", "date", "total_production", F.coalesce("_readings", zero).alias("readings"),
        F.when(F.col("_observed"), gaps).otherwise(zero).alias("gap_rows"), sum_value("fuel").alias("fuel"),
        F.try_divide(sum_value("fuel"), "total_production").alias("fuel_per_ton"))
