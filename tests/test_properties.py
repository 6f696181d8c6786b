"""Properties checked against brute-force versions on the test tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seamline import jobs
from seamline.operators import readings as rd
from seamline.plans import equipment as eq
from seamline.plans import metrics
from seamline.plans import production as pr
from seamline.sources.tables import SourceTables


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_shortcut_equals_grid(spark, odd):
    sensors = SourceTables(spark, odd).equipment_sensors
    filled = rd.gap_fill(sensors)
    by_grid = filled.groupBy("date").agg(
        F.floor(F.count_if(F.col("status") == "active") * 1000 / F.count(F.lit(1))).alias("u"))
    shortcut = rd.daily_equipment(sensors).select("date", (F.col("equipment_utilization") * 10).alias("u"))
    a = {r["date"]: float(r["u"]) for r in by_grid.collect()}
    b = {r["date"]: round(r["u"]) for r in shortcut.collect()}
    assert a == b


def test_gap_fill_idempotent_on_non_null_ids(spark, odd):
    sensors = SourceTables(spark, odd).equipment_sensors.filter(F.col("equipment_id").isNotNull())
    once = rd.gap_fill(sensors)
    twice = rd.gap_fill(once.drop("date"))
    assert twice.count() == once.count()
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_clean_and_quarantine_partition_candidates(spark, small):
    staged = jobs._candidates(spark, small).cache()
    dates = {r["date"] for r in staged.collect()}
    clean = {r["date"] for r in metrics.clean(staged).collect()}
    bad = {r["date"] for r in metrics.quarantine(staged).collect()}
    assert clean | bad == dates and not clean & bad


def test_results_do_not_depend_on_partitioning(spark, odd):
    s = SourceTables(spark, odd)
    one = rd.daily_equipment(s.equipment_sensors.coalesce(1)).collect()
    many = rd.daily_equipment(s.equipment_sensors.repartition(13)).collect()
    assert sorted(one) == sorted(many)


def test_sigma_clip_matches_brute_force(spark, small):
    daily = pr.daily_production(SourceTables(spark, small).production_logs)
    got = {r["date"]: r["round"] for r in pr.production_sigma_clip(daily).collect()}
    pdf = daily.toPandas().dropna(subset=["total_production_daily"])
    x = pdf.set_index("date")["total_production_daily"]
    rounds, kept, k = {}, x.copy(), 0
    while True:
        k += 1
        m, s = kept.mean(), kept.std(ddof=0)
        if s == 0:
            break
        hit = kept[(kept - m).abs() > 3 * s]
        if hit.empty:
            break
        rounds.update({dd: k for dd in hit.index})
        kept = kept.drop(hit.index)
    assert {dd: r for dd, r in got.items() if r is not None} == rounds


def test_silent_streaks_match_brute_force(spark, odd):
    sensors = SourceTables(spark, odd).equipment_sensors
    got = {r["equipment_id"]: (r["silent_days"], r["longest_streak"], r["streak_start"])
           for r in eq.equipment_silent_streaks(sensors).collect()}
    days = rd.counted_readings(sensors).filter(F.col("equipment_id").isNotNull()) \
        .select("equipment_id", "date").distinct().toPandas()
    for eid, g in days.groupby("equipment_id"):
        seen = set(g["date"])
        span = pd.date_range(min(seen), max(seen)).date
        silent = [x for x in span if x not in seen]
        best, start, run, run_start = 0, None, 0, None
        for x in span:
            if x in seen:
                run = 0
            else:
                run_start = x if run == 0 else run_start
                run += 1
                if run > best:
                    best, start = run, run_start
        assert got[eid] == (len(silent), best, start)


def test_heavy_hitters_and_percentiles(spark, small):
    s = SourceTables(spark, small)
    ids = s.equipment_sensors.filter(F.col("equipment_id").isNotNull()).groupBy("equipment_id").count().toPandas()
    n = ids["count"].sum()
    exact = dict(zip(ids["equipment_id"], ids["count"] / n))
    got = {r["equipment_id"]: r["share"] for r in eq.approx_heavy_hitter_equipment(s.equipment_sensors).collect()}
    assert {k for k, v in exact.items() if v >= 0.01} <= set(got)
    assert all(exact[k] >= 0.009 and abs(got[k] - exact[k]) <= 0.001 for k in got)
    fuel = s.equipment_sensors.join(s.equipment, "equipment_id").select("equipment_type", "fuel_consumption") \
        .toPandas().dropna()
    for r in eq.approx_fuel_percentiles(s.equipment_sensors, s.equipment).collect():
        values = np.sort(fuel[fuel.equipment_type == r["equipment_type"]]["fuel_consumption"].values)
        assert r["readings"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * len(values))
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_sample_is_reproducible(spark, small):
    logs = SourceTables(spark, small).production_logs
    a = pr.sampled_daily_production(logs, 7).collect()
    b = pr.sampled_daily_production(logs.repartition(5), 7).collect()
    assert sorted(a) == sorted(b)
    kept = sum(r["sampled_entries"] for r in a)
    assert abs(kept / logs.count() - 0.1) < 0.02


def test_distinct_estimate_within_bounds(spark, small):
    sensors = SourceTables(spark, small).equipment_sensors
    exact = {r["date"]: r["n"] for r in rd.counted_readings(sensors).groupBy("date")
             .agg(F.count_distinct("equipment_id").alias("n")).collect()}
    got = {r["date"]: r["machines"] for r in eq.approx_distinct_equipment_daily(sensors).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)
