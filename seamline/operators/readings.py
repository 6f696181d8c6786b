"""Equipment telemetry: usable readings, silent machine-days and gap rows.

A machine that sends nothing on a day on which others report is "silent"
that day.  The daily utilization counts such a machine as one reading that
is not active (a *gap row*).  Days are the observed reading days only and
ids are every id seen in usable readings, the NULL id included; NULL never
equals anything, so the NULL id is silent on every day.

The grid of days x ids is never built.  Each id's reporting days are kept as
bitmaps of 64 days, which combine before the shuffle, so that a machine costs a
few numbers per task however much it sends.  The bitmaps of all machines together
give the observed days, and what they have more than a machine's own are its
silent days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.functions.numeric import (
    exact_sum, floor_share_percent, merged_sum, nan_to_null, sum_floor, sum_value,
)
from seamline.functions.timeparse import reading_day

READING_COLUMNS = ("timestamp", "equipment_id", "status", "fuel_consumption", "maintenance_alert")
ACTIVE = "active"
GAP_STATUS = "unknown"
GAP_TIME_SUFFIX = " 59:59:59"


def counted_readings(sensors: DataFrame) -> DataFrame:
    """Readings with a valid ``yyyy-MM-dd HH:mm:ss`` time, with their ``date``.

    Columns are kept as stored except that NaN fuel is shown as NULL.
    """
    return sensors.select(
        reading_day(F.col("timestamp")).alias("date"),
        "timestamp", "equipment_id", "status",
        nan_to_null(F.col("fuel_consumption")).alias("fuel_consumption"),
        "maintenance_alert",
    ).where("date is not null")


def is_active(status: Column) -> Column:
    """Only the exact text 'active' counts; NULL is not active."""
    return F.coalesce(status == F.lit(ACTIVE), F.lit(False))


#: Days of one bitmap.
WORD = 64


def reporting_days(readings: DataFrame) -> DataFrame:
    """Per id and span of 64 days, the days with readings as the bits of ``days``."""
    day = F.unix_date("date")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(WORD)))
    return readings.groupBy("equipment_id", F.floor(day / WORD).cast("int").alias("word")).agg(F.bit_or(bit).alias("days"))


def silent_days(readings: DataFrame) -> DataFrame:
    """(date, equipment_id) pairs on which an id sent no usable reading.

    ``readings`` are counted readings (see :func:`counted_readings`).
    """
    reported = reporting_days(readings)
    # Both uses of the bitmaps read the same shuffle, so the readings are scanned once.
    observed = reported.groupBy("word").agg(F.bit_or("days").alias("days")) \
        .select(F.sort_array(F.collect_list(F.struct("word", "days")))).scalar()
    per_id = reported.groupBy("equipment_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "days"))).alias("own"))
    own = F.when(F.col("equipment_id").isNotNull(), F.try_element_at("own", F.col("o.word")))
    missing = per_id.select("equipment_id", "own", F.explode(observed).alias("o")).select(
        "equipment_id", "o.word", F.col("o.days").bitwiseAND(F.bitwise_not(F.coalesce(own, F.lit(0).cast("long")))).alias("days"))
    bits = F.filter(F.sequence(F.lit(0), F.lit(WORD - 1)), lambda i: F.call_function("getbit", F.col("days"), i) == 1)
    dates = F.transform(bits, lambda i: F.date_from_unix_date(F.col("word") * WORD + i))
    return missing.where("days <> 0").select(F.explode(dates).alias("date"), "equipment_id")


def gap_rows(silent: DataFrame) -> DataFrame:
    """Placeholder readings for silent machine-days: status 'unknown', no fuel."""
    return silent.select(
        "date",
        F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit(GAP_TIME_SUFFIX)).alias("timestamp"),
        "equipment_id",
        F.lit(GAP_STATUS).alias("status"),
        F.lit(None).cast("double").alias("fuel_consumption"),
        F.lit(None).cast("boolean").alias("maintenance_alert"),
    )


def gap_fill(sensors: DataFrame) -> DataFrame:
    """Usable readings plus one gap row per silent machine-day."""
    readings = counted_readings(sensors)
    return readings.unionByName(gap_rows(silent_days(readings)))


#: Rows that one task groups, where nearly every row is a group of its own.
TASK_ROWS = 500_000


def parts_for(rows: DataFrame) -> int:
    """Parts into which ``rows`` are dealt before they are grouped by keys that hardly repeat.

    Such an aggregate holds all rows of a task, and a task that reads large
    files gets many millions.  Counting stored rows reads no columns.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, 1 + rows.count() // TASK_ROWS)


def machine_day_usage(readings: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys`` (default machine and day): readings, active readings,
    exact fuel (see :func:`exact_sum`) and alerts.  Partial aggregation
    happens map-side, so the shuffle carries one row per key and partition.
    """
    keys = keys or ("equipment_id", "date")
    return readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(is_active(F.col("status"))).alias("active_readings"),
        exact_sum(F.col("fuel_consumption")).alias("fuel"),
        F.count_if(F.coalesce(F.col("maintenance_alert"), F.lit(False))).alias("alerts"),
    )


def daily_equipment(sensors: DataFrame) -> DataFrame:
    """Per reading day: utilization over readings plus gap rows, and whole fuel.

    Gap rows only enlarge the denominator, so they are counted instead of
    built: a day's gap rows are all ids (NULL counting as one) minus the
    non-NULL ids that reported that day.
    """
    usage = machine_day_usage(counted_readings(sensors))
    # The totals use every column of the machine-days, so that Spark takes both from one scan.
    fleet = usage.agg(F.struct(
        (F.count_distinct("equipment_id") + F.max(F.col("equipment_id").isNull().cast("int"))).alias("ids"),
        F.sum("readings"), F.sum("active_readings"), merged_sum("fuel"))).scalar()
    return fleet_usage(day_totals(usage), fleet.getField("ids"))


def day_totals(usage: DataFrame) -> DataFrame:
    """Per date: readings, active readings, ids that report, and exact fuel, from one row per machine and day."""
    return usage.groupBy("date").agg(
        F.sum("readings").alias("readings"),
        F.sum("active_readings").alias("active"),
        F.count("equipment_id").alias("reporting_ids"),
        merged_sum("fuel").alias("fuel"),
    )


def fleet_usage(daily: DataFrame, ids: Column) -> DataFrame:
    """Utilization and whole fuel from :func:`day_totals`; ``ids`` is the number of all ids, NULL among them."""
    rows = F.col("readings") + (ids - F.col("reporting_ids"))
    return daily.select(
        "date",
        floor_share_percent(F.col("active"), rows).alias("equipment_utilization"),
        sum_floor("fuel").alias("total_fuel_consumption"),
    )


def equipment_daily_usage(sensors: DataFrame) -> DataFrame:
    """Per machine and day with usable readings: counts, active share, fuel, alerts."""
    usage = machine_day_usage(counted_readings(sensors))
    return usage.select(
        "equipment_id", "date",
        "readings", "active_readings",
        floor_share_percent(F.col("active_readings"), F.col("readings")).alias("utilization"),
        sum_value("fuel").alias("fuel"),
        "alerts",
    )
