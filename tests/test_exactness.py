"""Cases where a limit or a lenient parser would change results. All rows are made up for the tests."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from seamline import jobs
from seamline.functions.timeparse import is_reading_time
from seamline.functions.weather import plain_decimal
from seamline.plans import refresh
from seamline.plans.production import production_sigma_clip
from seamline.warehouse import Warehouse


def test_only_complete_reading_times_count(spark):
    texts = ["2025-01-01 10:20:30", "2025-01-01 10:20:3Z", "2025-01-01 10:20:3.", "2025-01-01 10:20:5 ",
             "2025-01-01 10:20:+5", "2025-01-01 10:20: 5", " 025-01-01 10:20:30", "+025-01-01 10:20:30", "2025-13-01 10:20:30", "2025-01-01T10:20:30", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(is_reading_time(F.col("t"))).collect()] == [True] + [False] * (len(texts) - 1)


def test_clipping_goes_on_until_nothing_is_flagged(spark):
    values = [0.0, 1.0] * 100 + [10.0 ** k for k in range(2, 132)]
    days = spark.createDataFrame([(dt.date(2025, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)],
                                 "date date, total_production_daily double")
    got = production_sigma_clip(days).agg(F.count_if("outlier"), F.max("round")).first()
    assert got[0] == 130 and got[1] > 100


def test_every_body_member_lands(spark):
    bodies = ['{"error":true,"reason":"bad","status":{"a":[1,null]}}', '{"latitude":1.5,"daily":{"time":[]}}', None, "no json"]
    rows = [(i, 1, dt.datetime(2025, 1, 1), 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id long, site_id int, fetched_at timestamp, status int, body string")
    got = {r["request_id"]: r for r in refresh.weather_landing(df).collect()}
    assert (got[0]["error"], got[0]["reason"], got[0]["body_status"]) == ("true", "bad", '{"a":[1,null]}')
    assert got[0]["status"] == 200 and got[1]["latitude"] == 1.5 and got[1]["error"] is None and len(got) == 4


def test_coordinates_have_no_exponent(spark):
    df = spark.createDataFrame([(0.0005,), (-0.00012,), (106.8,), (-3.0,), (None,)], "x double")
    assert [r[0] for r in df.select(plain_decimal(F.col("x"))).collect()] == ["0.0005", "-0.00012", "106.8", "-3.0", None]


def test_runs_that_write_one_table_do_not_disturb_each_other(spark, scratch_dir):
    def run(n: int) -> tuple[int, int]:
        wh = Warehouse(spark, scratch_dir)
        for k in range(3):
            wh.replace("layer_gold.shared_by_runs", spark.range(n * 10 + k))
        return n, wh.table("layer_gold.shared_by_runs").count(), wh.remove_replaced()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(run, range(1, 5))) == [(n, n * 10 + 2, 2) for n in range(1, 5)]
    assert spark.table("layer_gold.shared_by_runs").count() in (12, 22, 32, 42)


def _readings(spark, rows):
    return spark.createDataFrame(rows, "timestamp string, equipment_id string, status string, fuel_consumption double, "
                                       "maintenance_alert boolean")


def test_fuel_of_any_size_has_a_defined_sum(spark, data_root, tmp_path):
    """A machine that reports 1e13 litres ten thousand times, and one that reports infinity."""
    source = f"{data_root}/sf0.001"
    for table in ("mines", "weather_sites", "production_logs", "equipment", "weather_responses"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    ids = [r[0] for r in spark.read.parquet(f"{source}/equipment.parquet").orderBy("equipment_id").limit(2).collect()]
    sensors = spark.read.parquet(f"{source}/equipment_sensors.parquet")
    absurd = spark.createDataFrame([("2025-06-01 10:00:00", ids[0], "idle", 1e13, False)], sensors.schema)
    extra = absurd.crossJoin(spark.range(10_000)).drop("id")
    endless = spark.createDataFrame([("2025-07-01 10:00:00", ids[1], "idle", float("inf"), False)], sensors.schema)
    sensors.where(~F.col("equipment_id").isin(ids) | F.col("equipment_id").isNull()).unionByName(extra).unionByName(endless) \
        .write.parquet(f"{tmp_path}/equipment_sensors.parquet")
    data = str(tmp_path)
    usage = {r["equipment_id"]: r["fuel"] for r in jobs.equipment_daily_usage(spark, data).where(F.col("equipment_id").isin(ids)).collect()}
    assert usage == pytest.approx({ids[0]: 1e17, ids[1]: float("inf")}, rel=1e-15)
    days = {str(r["date"]): r["total_fuel_consumption"] for r in jobs.daily_equipment(spark, data).collect()}
    assert days["2025-06-01"] >= 1e17 * (1 - 1e-15) and days["2025-07-01"] == float("inf") and days["2025-08-01"] < 1e9
    gold = {str(r["date"]): r["fuel_efficiency"] for r in jobs.daily_metrics(spark, data).collect()}
    assert gold["2025-06-01"] > 1e13 and gold["2025-07-01"] == float("inf")
    top = jobs.equipment_fuel_top10(spark, data).orderBy(F.desc("total_fuel")).limit(2).collect()
    assert [r["equipment_id"] for r in top] == [ids[1], ids[0]]
    for job in (jobs.mine_daily_metrics, jobs.hourly_fuel_profile, jobs.fuel_efficiency_by_mine_month, jobs.equipment_idle_fuel,
                jobs.mine_fuel_per_ton_daily, jobs.approx_fuel_percentiles, jobs.fuel_anomaly_scores, jobs.fuel_rate_changepoints,
                jobs.equipment_usage_clusters, jobs.maintenance_alert_model):
        job(spark, data).write.format("noop").mode("overwrite").save()
