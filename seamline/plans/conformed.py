"""The silver layer of equipment telemetry, and reports on it.

Raw readings carry times in two notations, equipment ids and statuses in any
case and spacing, and repeats.  Conformed readings have one form of each and
the mine and type of their machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.functions.numeric import nan_to_null
from seamline.functions.timeparse import any_reading_time, wall_seconds
from seamline.operators.readings import parts_for

DOWN_STATUSES = ("maintenance", "offline")


def _folded(text: Column) -> Column:
    return F.lower(F.trim(text))


def conformed_rows(sensors: DataFrame, equipment: DataFrame) -> DataFrame:
    """Every reading with a usable time, conformed; repeats are kept.

    The register has one row per folded id here, which lists the machines that
    share it, so one join finds the exact id as well as the smallest other one.
    """
    machines = equipment.where("equipment_id is not null").groupBy(_folded(F.col("equipment_id")).alias("_key")).agg(
        F.sort_array(F.collect_set(F.struct("equipment_id", "mine_id", "equipment_type"))).alias("_machines"))
    readings = sensors.withColumn("reading_time", any_reading_time(F.col("timestamp"))) \
        .where("reading_time is not null").withColumn("_key", _folded(F.col("equipment_id")))
    exact = F.filter("_machines", lambda m: m["equipment_id"] == F.col("equipment_id"))
    machine = F.coalesce(F.get(exact, F.lit(0)), F.get("_machines", F.lit(0)))
    return readings.join(machines, "_key", "left").withColumn("_machine", machine).select(
        "reading_time",
        F.coalesce("_machine.equipment_id", "equipment_id").alias("equipment_id"),
        "_machine.mine_id", "_machine.equipment_type",
        _folded(F.col("status")).alias("status"),
        nan_to_null(F.col("fuel_consumption")).alias("fuel_consumption"),
        "maintenance_alert")


def sensor_readings_conformed(sensors: DataFrame, equipment: DataFrame) -> DataFrame:
    """Distinct conformed readings with the number of source rows behind each."""
    rows = conformed_rows(sensors, equipment)
    dealt = rows.repartition(parts_for(sensors), "reading_time", "equipment_id", "status")
    return dealt.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("occurrences"))


def rejected_readings(sensors: DataFrame) -> DataFrame:
    """Readings without a usable time, unchanged."""
    return sensors.where(any_reading_time(F.col("timestamp")).isNull())


def equipment_state_daily(rows: DataFrame) -> DataFrame:
    """Seconds that each machine spent active, down or otherwise on every calendar day, from conformed rows.

    A machine's state holds until its next reading time; at one time down goes
    before active.  Times are compared within each day first, as in
    :func:`equipment_reliability`; the span from a day's last reading to the next
    one is then dealt over the days that it touches.
    """
    status = F.col("status")
    rank = F.when(status.isin(*DOWN_STATUSES), 2).when(status == "active", 1).otherwise(0)
    times = rows.where("equipment_id is not null and status is not null").groupBy(
        "equipment_id", F.to_date("reading_time").alias("date"), wall_seconds(F.col("reading_time")).alias("at")).agg(
            F.max(rank).alias("state"))
    steps = times.withColumn("lasts", F.lead("at").over(Window.partitionBy("equipment_id", "date").orderBy("at")) - F.col("at"))
    days = steps.groupBy("equipment_id", "date").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("state", "at").alias("state"),
        *[F.coalesce(F.sum(F.when(F.col("state") == n, F.col("lasts"))), F.lit(0)).alias(f"s{n}") for n in range(3)])
    until = F.lead("first").over(Window.partitionBy("equipment_id").orderBy("date"))
    days = days.withColumn("until", F.coalesce(until, F.col("last")))
    touched = F.sequence(F.floor(F.col("last") / 86400), F.floor(F.col("until") / 86400))
    spans = days.withColumn("day", F.explode(touched))
    lasts = F.least("until", (F.col("day") + 1) * 86400) - F.greatest("last", F.col("day") * 86400)
    # The seconds between a day's own readings are added on its first span only.
    own = F.col("day") == F.unix_date("date")
    spent = spans.select("equipment_id", F.date_from_unix_date(F.col("day").cast("int")).alias("date"), *[
        (F.when(own, F.col(f"s{n}")).otherwise(0) + F.when(F.col("state") == n, lasts).otherwise(0)).alias(f"s{n}")
        for n in range(3)])
    total = spent.groupBy("equipment_id", "date").agg(
        F.sum("s1").alias("active_seconds"), F.sum("s2").alias("down_seconds"), F.sum("s0").alias("other_seconds"))
    whole = F.col("active_seconds") + F.col("down_seconds") + F.col("other_seconds")
    return total.where(whole > 0).withColumn("utilization", F.col("active_seconds") / whole)


def equipment_reliability(rows: DataFrame) -> DataFrame:
    """Breakdowns, time down and availability of each machine, from conformed rows.

    A machine's state holds until its next reading time.  Times are compared
    within each day first; what is left to order per machine is one row a day,
    so a machine that sends a large share of all readings is dealt over its days.
    """
    down = F.max(F.col("status").isin(*DOWN_STATUSES)).alias("down")
    times = rows.where("equipment_id is not null and status is not null").groupBy(
        "equipment_id", F.to_date("reading_time").alias("day"), wall_seconds(F.col("reading_time")).alias("at")).agg(down)
    in_day = Window.partitionBy("equipment_id", "day").orderBy("at")
    steps = times.select("*", F.lag("down", 1, False).over(in_day).alias("was_down"),
                         (F.lead("at").over(in_day) - F.col("at")).alias("lasts"))
    days = steps.groupBy("equipment_id", "day").agg(
        F.min("at").alias("first"), F.max("at").alias("last"),
        F.min_by("down", "at").alias("first_down"), F.max_by("down", "at").alias("last_down"),
        F.count_if(F.col("down") & ~F.col("was_down")).alias("runs"),
        F.coalesce(F.sum(F.when(F.col("down"), F.col("lasts"))), F.lit(0)).alias("down_seconds"))
    by_day = Window.partitionBy("equipment_id").orderBy("day")
    joined = days.select("*", (F.col("first_down") & F.lag("last_down", 1, False).over(by_day)).alias("goes_on"),
                         (F.lead("first").over(by_day) - F.col("last")).alias("until_next"))
    total = joined.groupBy("equipment_id").agg(
        F.sum(F.col("runs") - F.col("goes_on").cast("long")).alias("breakdowns"),
        (F.max("last") - F.min("first")).alias("observed_seconds"),
        F.sum(F.col("down_seconds") + F.when(F.col("last_down") & F.col("until_next").isNotNull(), F.col("until_next"))
              .otherwise(0)).alias("down_seconds"))
    up = F.col("observed_seconds") - F.col("down_seconds")
    return total.select(
        "*", F.try_divide(up, "observed_seconds").alias("availability"),
        F.try_divide("down_seconds", "breakdowns").alias("mean_down_seconds"),
        F.try_divide(up, "breakdowns").alias("mean_up_seconds"))
