"""Daily metrics kept up to date from deliveries, without reading earlier telemetry again.

Every delivery brings production entries, readings and weather responses.  Its
rows enter bronze under the delivery's name, so the same delivery sent again, or
taken in again after a stop, adds nothing.  Readings are reduced at once to one
row per machine and day; a delivery recomputes the totals of its own days from
those rows, and the other days keep theirs.

A machine that has never reported before counts as silent on all earlier days, so
every date is checked for a change at the end.  That costs one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.numeric import merged_sum
from seamline.operators.quality import failing, passing
from seamline.operators.readings import counted_readings, day_totals, fleet_usage, machine_day_usage
from seamline.operators.weather import daily_weather
from seamline.plans.metrics import GOLD_RULES, METRIC_COLUMNS, combined_metrics
from seamline.plans.production import daily_production
from seamline.releases import Releases
from seamline.warehouse import BRONZE, GOLD, SILVER, Warehouse

COLUMNS = ("_id", *METRIC_COLUMNS, "_created_at", "delivery")


class DeliveredMetrics:
    """The tables of one series of deliveries; ``series`` ends their names."""

    def __init__(self, wh: Warehouse, sites: DataFrame, series: str = "delivered"):
        self.wh, self.sites = wh, sites
        self.logs, self.sensors, self.responses = (
            f"{BRONZE}.{table}_{series}" for table in ("production_logs", "equipment_sensors", "weather_responses"))
        self.machine_days, self.machines = f"{SILVER}.machine_days_{series}", f"{SILVER}.machines_{series}"
        self.days = f"{SILVER}.equipment_days_{series}"
        self.releases = Releases(wh, f"{GOLD}.daily_production_metrics_{series}",
                                 {"gold": COLUMNS, "quarantine": (*COLUMNS, "reasons")})

    def take_in(self, number: int, name: str, logs: DataFrame, sensors: DataFrame, responses: DataFrame) -> DataFrame:
        """Add delivery ``name``, the ``number``-th to arrive, and return gold.

        ``delivery`` in gold and quarantine is the number of the delivery that
        last added the date or changed one of its metrics.
        """
        for table, rows in ((self.logs, logs), (self.sensors, sensors), (self.responses, responses)):
            self.wh.append_once(table, name, rows)
        self._add_usage(name)
        found = combined_metrics(daily_production(self.wh.spark.table(self.logs)), self._equipment(),
                                 daily_weather(self.wh.spark.table(self.responses)), self.sites)
        self._publish(found, number)
        return self.releases.read("gold")

    def _add_usage(self, name: str) -> None:
        """Reduce the delivery's readings to machine-days and renew the totals of their dates."""
        new = self.wh.spark.table(self.sensors).where(F.col("_batch") == name)
        usage = machine_day_usage(counted_readings(new))
        self.wh.append_once(self.machine_days, name, usage.repartitionByRange("date").sortWithinPartitions("date"))
        stored = self.wh.spark.table(self.machine_days)
        added = stored.where(F.col("_batch") == name)
        self.wh.append_once(self.machines, name, added.select("equipment_id").distinct())
        first, last = added.agg(F.min("date"), F.max("date")).first()
        if first is None:
            return
        # The range lets the scan skip other days; the join then keeps just the delivery's own.
        own = stored.where(F.col("date").between(first, last)).join(added.select("date").distinct(), "date", "left_semi")
        merged = own.groupBy("equipment_id", "date").agg(
            F.sum("readings").alias("readings"), F.sum("active_readings").alias("active_readings"),
            merged_sum("fuel").alias("fuel"))
        totals = day_totals(merged)
        if self.wh.exists(self.days):
            self.wh.merge_by_key(self.days, totals, "date")
        else:
            self.wh.publish(self.days, totals)

    def _equipment(self) -> DataFrame:
        """Utilization and fuel of every date from the stored totals."""
        machines = self.wh.spark.table(self.machines)
        ids = machines.select((F.count_distinct("equipment_id") + F.coalesce(
            F.max(F.col("equipment_id").isNull().cast("int")), F.lit(0))).alias("ids")).scalar()
        if not self.wh.exists(self.days):
            self.wh.publish(self.days, day_totals(self.wh.spark.table(self.machine_days)))
        return fleet_usage(self.wh.table(self.days), ids)

    def _publish(self, found: DataFrame, number: int) -> None:
        """Release ``found``; rows with the metrics of the current release keep its id, time and delivery."""
        metrics = F.struct(*METRIC_COLUMNS[1:])
        rows = found.select(*COLUMNS[:-1], F.lit(number).alias("delivery"), metrics.alias("_new"))
        if self.releases.current() is not None:
            parts = [self.releases.read(part).select(*COLUMNS) for part in self.releases.parts]
            old = parts[0].unionByName(parts[1]).select(
                "date", metrics.alias("_old"), F.struct("_id", "_created_at", "delivery").alias("_kept"))
            same = F.col("_old").isNotNull() & F.col("_new").eqNullSafe(F.col("_old"))
            rows = rows.join(old, "date", "left").select(
                *METRIC_COLUMNS, *[F.when(same, F.col(f"_kept.{c}")).otherwise(F.col(c)).alias(c)
                                   for c in ("_id", "_created_at", "delivery")])
        # Written once, as ids are random and both parts must see the same ones.
        staged = f"{self.releases.name}_candidates"
        self.wh.publish(staged, rows.select(*COLUMNS))
        rows = self.wh.table(staged)
        self.releases.publish({"gold": passing(rows, GOLD_RULES), "quarantine": failing(rows, GOLD_RULES)})
