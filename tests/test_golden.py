"""Hand-worked daily metrics, quality rules and weather unpacking cases."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from seamline.operators import readings as rd
from seamline.operators import weather as wx
from seamline.plans import metrics
from seamline.plans.production import daily_production

LOG_SCHEMA = ("log_id bigint, date date, mine_id int, shift string, "
              "tons_extracted decimal(10,2), quality_grade decimal(3,1)")
SENSOR_SCHEMA = "timestamp string, equipment_id string, status string, fuel_consumption double, maintenance_alert boolean"
RESPONSE_SCHEMA = "request_id bigint, site_id int, fetched_at timestamp_ntz, status int, body string"


def d(day: int) -> dt.date:
    return dt.date(2024, 3, day)


@pytest.fixture()
def golden(spark):
    logs = [(1, d(1), 1, "Day", "100.00", "4.3"), (2, d(1), 1, "Night", "-50.00", "4.4"),
            (3, d(2), 1, "Day", "200.00", "5.0"), (4, d(2), 2, "Day", None, "5.1"),
            (5, d(2), 2, "Night", "100.00", "5.1"), (6, d(3), 1, "Day", "-10.00", "3.0"),
            (7, d(4), 1, "Day", "80.00", None), (8, d(5), 1, "Day", None, "4.0")]
    logs = spark.createDataFrame(
        [(i, day, m, s, Decimal(t) if t else None, Decimal(g) if g else None) for i, day, m, s, t, g in logs],
        LOG_SCHEMA)
    sensors = spark.createDataFrame([
        ("2024-03-01 08:00:00", "A", "active", 10.60, False), ("2024-03-01 09:00:00", "A", "idle", 5.30, False),
        ("2024-03-01 10:00:00", "B", "active", 4.90, False), ("2024-03-02 08:00:00", "A", "active", 100.90, False),
        ("2024-03-03 08:00:00", "A", "maintenance", 7.00, True), ("2024-03-03 09:00:00", "B", None, None, None),
        ("2024-03-05 08:00:00", "B", "active", None, False), ("2024-03-06 08:00:00", "A", "active", 1.00, False),
    ], SENSOR_SCHEMA)
    rain = {d(1): 0.0, d(2): 2.5, d(3): None, d(4): 0.1, d(6): 1.0}
    days = sorted(rain)
    body = json.dumps({"daily": {"time": [x.isoformat() for x in days],
                                 "temperature_2m_mean": [25.0] * len(days),
                                 "precipitation_sum": [rain[x] for x in days]}})
    responses = spark.createDataFrame([(1, 1, dt.datetime(2024, 3, 7), 200, body)], RESPONSE_SCHEMA)
    sites = spark.createDataFrame([(1, None)], "site_id int, mine_id int")
    return logs, sensors, responses, sites


def test_golden_daily_metrics(golden):
    logs, sensors, responses, sites = golden
    m = metrics.daily_metrics(logs, sensors, wx.daily_weather(responses), sites)
    got = {r["date"]: tuple(r)[2:7] for r in m.collect()}
    assert got == {
        d(1): (100.0, 4.35, 66.6, 0.2, "non-rainy"),
        d(2): (300.0, 5.06, 50.0, 0.333, "rainy"),
        d(3): (0.0, 3.0, 0.0, None, None),
        d(4): (80.0, None, 0.0, None, "rainy"),
        d(5): (None, 4.0, 50.0, None, None),
    }
    staged = m.cache()
    bad = {r["date"]: r["reasons"] for r in metrics.quarantine(staged).collect()}
    good = {r["date"] for r in metrics.clean(staged).collect()}
    assert bad == {d(3): ["weather_impact is null"], d(5): ["weather_impact is null"]}
    assert good == {d(1), d(2), d(4)}


def test_gap_rows(golden):
    _, sensors, _, _ = golden
    gaps = {(r["date"], r["equipment_id"]) for r in rd.silent_days(rd.counted_readings(sensors)).collect()}
    assert gaps == {(d(2), "B"), (d(5), "A"), (d(6), "B")}
    filled = rd.gap_fill(sensors).filter(F.col("status") == "unknown").collect()
    assert {r["timestamp"] for r in filled} == {"2024-03-02 59:59:59", "2024-03-05 59:59:59", "2024-03-06 59:59:59"}


def test_exact_floor_of_mean_grade(spark):
    # A true mean of 4.35 must stay 4.35; 4.9999967 must floor to 4.99.
    rows = [(i, d(1), 1, "Day", Decimal("1.00"), Decimal(g)) for i, g in enumerate(["4.3", "4.4"])]
    rows += [(10 + i, d(2), 1, "Day", Decimal("1.00"), Decimal("5.0")) for i in range(299999)]
    rows += [(900000, d(2), 1, "Day", Decimal("1.00"), Decimal("4.0"))]
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {r["date"]: r["average_quality_grade"] for r in daily_production(logs).collect()}
    assert got == {d(1): 4.35, d(2): 4.99}


def test_injected_rule_rows(spark):
    rows = [(0.0, 0.0, "rainy"), (1.0, 100.0, "non-rainy"), (None, None, "rainy"),
            (-0.01, 50.0, "rainy"), (1.0, -0.1, "rainy"), (-1.0, 100.1, None)]
    df = spark.createDataFrame(
        [(f"id{i}", d(i + 1), p, 4.0, u, 0.1, w, dt.datetime(2024, 1, 1)) for i, (p, u, w) in enumerate(rows)],
        "_id string, date date, total_production_daily double, average_quality_grade double, "
        "equipment_utilization double, fuel_efficiency double, weather_impact string, _created_at timestamp")
    reasons = {r["_id"]: r["reasons"] for r in metrics.quarantine(df).collect()}
    assert reasons == {
        "id3": ["check_total_production_daily < 0"],
        "id4": ["equipment_utilization < 0 or > 100"],
        "id5": ["check_total_production_daily < 0", "equipment_utilization < 0 or > 100", "weather_impact is null"],
    }
    assert {r["_id"] for r in metrics.clean(df).collect()} == {"id0", "id1", "id2"}
    assert metrics.quality_violations(df).count() == 5


def _responses(spark, body, status=200):
    return spark.createDataFrame([(1, 1, dt.datetime(2024, 3, 7), status, body)], RESPONSE_SCHEMA)


def test_weather_edge_cases(spark):
    empty = json.dumps({"daily": {"time": [], "temperature_2m_mean": [], "precipitation_sum": []}})
    assert wx.daily_weather(_responses(spark, empty)).count() == 0
    bad_element = '{"daily": {"time": ["2024-03-01", "2024-03-02"], "temperature_2m_mean": [1.5, null], ' \
                  '"precipitation_sum": ["n/a", -2.0]}}'
    rows = wx.daily_weather(_responses(spark, bad_element)).orderBy("date").collect()
    assert [(r["temperature_2m_mean"], r["precipitation_sum"]) for r in rows] == [(1.5, None), (None, -2.0)]
    latest = wx.latest_weather(wx.daily_weather(_responses(spark, bad_element))).orderBy("date").collect()
    assert [r["weather_impact"] for r in latest] == [None, None]
    assert wx.daily_weather(_responses(spark, '{"error": true, "reason": "x"}', 400)).count() == 0
    assert wx.daily_weather(_responses(spark, None, 500)).count() == 0
    unequal = '{"daily": {"time": ["2024-03-01"], "temperature_2m_mean": [1.0, 2.0], "precipitation_sum": [0]}}'
    with pytest.raises(Exception, match="different lengths"):
        wx.daily_weather(_responses(spark, unequal)).collect()
    missing = '{"daily": {"time": ["2024-03-01"], "temperature_2m_mean": [1.0]}}'
    with pytest.raises(Exception, match="different lengths"):
        wx.daily_weather(_responses(spark, missing)).collect()


def test_latest_prefers_later_fetch_then_larger_id(spark):
    def body(v):
        return json.dumps({"daily": {"time": ["2024-03-01"], "temperature_2m_mean": [1.0], "precipitation_sum": [v]}})
    responses = spark.createDataFrame([
        (1, 1, dt.datetime(2024, 3, 5), 200, body(1.0)),
        (2, 1, dt.datetime(2024, 3, 6), 200, body(None)),
        (3, 1, dt.datetime(2024, 3, 4), 200, body(3.0)),
    ], RESPONSE_SCHEMA)
    row = wx.latest_weather(wx.daily_weather(responses)).collect()[0]
    assert (row["request_id"], row["precipitation_sum"], row["weather_impact"]) == (2, None, None)
