"""Releases, batches, histories and compaction. All rows are made up for the tests."""

import datetime as dt
import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from seamline import jobs, warehouse
from seamline.plans import metrics, refresh
from seamline.plans.deliveries import DeliveredMetrics
from seamline.sources.tables import SourceTables
from seamline.warehouse import BRONZE, GOLD, SILVER, Warehouse


def fresh(layer):
    return f"{layer}.t_{uuid.uuid4().hex[:8]}"


def test_a_stop_after_any_step_shows_no_mixed_tables(spark, data_root):
    s = SourceTables(spark, os.path.join(data_root, "sf0.001"))
    wh = Warehouse(spark)
    published = refresh.releases(wh, fresh(GOLD))
    sources = refresh.bronze_sources(s.equipment_sensors, s.production_logs, s.mines, s.weather_responses)
    refresh.full_refresh(wh, sources, s.weather_sites, published)
    seen = lambda: [published.read(p).select("date", "_id").orderBy("date").collect() for p in published.parts]
    before = seen()
    assert len(before[0]) + len(before[1]) == s.production_logs.select("date").distinct().count()
    steps = refresh.refresh_steps(wh, sources, s.weather_sites, published)
    for _, step in steps[:-1]:
        step()
        assert seen() == before
    steps[-1][1]()
    after = seen()
    assert after != before and [[r["date"] for r in x] for x in after] == [[r["date"] for r in x] for x in before]


def test_a_batch_counts_once(spark):
    wh, name = Warehouse(spark), fresh(BRONZE)
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id int")
    wh.append_once(name, "monday", rows(1, 1, 2))
    wh.append_once(name, "tuesday", rows(3))
    wh.append_once(name, "monday", rows(1, 1, 2))
    wh.append_once(name, "wednesday", rows())
    assert sorted(r["id"] for r in spark.table(name).collect()) == [1, 1, 2, 3]


def test_deliveries_end_like_one_refresh(spark, data_root):
    """A new machine and a late reading change days of an earlier delivery."""
    s = SourceTables(spark, os.path.join(data_root, "sf0.001"))
    sensors, logs, weather = s.equipment_sensors.cache(), s.production_logs, s.weather_responses
    some = F.coalesce(F.col("equipment_id") == "CV00-00000", F.lit(False)) | (F.rand(5) < 0.1)
    marked = sensors.withColumn("new", some).cache()
    marked.count()
    parts = [marked.where("not new").drop("new"), marked.where("new").drop("new")]
    wh = Warehouse(spark)
    state = DeliveredMetrics(wh, s.weather_sites, uuid.uuid4().hex[:8])
    state.take_in(1, "a", logs.where("log_id % 3 > 0"), parts[0], weather.where("request_id % 2 = 0"))
    for number in (2, 3):
        gold = state.take_in(number, "b", logs.where("log_id % 3 = 0"), parts[1], weather.where("request_id % 2 = 1"))
    want = jobs.daily_metrics(spark, os.path.join(data_root, "sf0.001")).select(*metrics.METRIC_COLUMNS)
    got = gold.unionByName(state.releases.read("quarantine").drop("reasons"))
    assert {r["delivery"] for r in got.collect()} <= {1, 2}
    got = got.select(*metrics.METRIC_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.table(state.sensors).count() == sensors.count()


def test_damaged_lines_are_set_aside_with_their_text(spark, scratch_dir):
    lines = ["timestamp,equipment_id,status,fuel_consumption,maintenance_alert", "t1,A,idle,1.5,true", "t2,A", 't3,A,idle,"12,5",true',
             "t4,A,idle,,", "t5,A,idle,NaN,false", "t6,A,idle,1,maybe", "t7,A,idle,1,true,more"]
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    rows = refresh.land_checked_csv(Warehouse(spark), path, fresh(BRONZE), fresh(BRONZE)).collect()
    assert sorted((r["damage"], r["line"]) for r in rows if r["damage"]) == [
        ("fields", lines[2]), ("fields", lines[7]), ("value", lines[3]), ("value", lines[6])]
    assert sorted((r["timestamp"], r["fuel_consumption"], r["maintenance_alert"]) for r in rows if not r["damage"]) == [
        ("t1", 1.5, True), ("t4", None, None), ("t5", None, False)]


def test_calls_are_repeated_within_a_limit_and_answers_kept(spark):
    def service(url, timeout, seen={}):
        seen[url] = seen.get(url, 0) + 1
        return (200, "{}") if seen[url] > int(url[-1]) else (500, None)
    requests = spark.createDataFrame([(i, f"u/{i}") for i in range(5)], "site_id int, url string")
    wh, table = Warehouse(spark), fresh(BRONZE)
    runs = [refresh.fetch_unanswered(wh, requests, service, most_calls=3, first_wait=0.001, table=table) for _ in range(2)]
    got = {r["site_id"]: tuple(r)[2:] for r in refresh.fetch_report(wh, requests, runs, table).collect()}
    assert {i: got[i] for i in range(3)} == {0: (1, 0, 200), 1: (2, 0, 200), 2: (3, 0, 200)}
    assert got[3][0] == got[4][0] == 3 and got[3][1] > 0


def test_history_and_compaction(spark):
    wh, name = Warehouse(spark), fresh(SILVER)
    state = lambda **rows: spark.createDataFrame([(k, v) for k, v in rows.items()], "id string, x int")
    day = lambda n: dt.date(2026, 1, n)
    for n, rows in ((1, state(a=1, b=None)), (2, state(a=2, b=None, c=3)), (2, state(a=2, b=None, c=3)), (4, state(b=None, c=3))):
        wh.take_snapshot(name, day(n), rows, "id")
    assert sorted(tuple(r) for r in wh.table(name).fillna(-1).collect()) == [
        ("a", 1, day(1), day(2)), ("a", 2, day(2), day(4)), ("b", -1, day(1), None), ("c", 3, day(2), None)]
    table = fresh(BRONZE)
    wh.publish(table, spark.range(3000).select((F.col("id") % 7).alias("k"), F.hash("id").alias("v")).repartition(40))
    wh.compact(table, ["k", "v"], 4)
    rows = wh.numbered_rows(table).collect()
    assert len(rows) == 3000 and {r["file_no"] for r in rows} == {1, 2, 3, 4}
    ranges = [[(r["k"], r["v"]) for r in rows if r["file_no"] == n] for n in range(1, 5)]
    assert all(x == sorted(x) for x in ranges) and all(a[-1] <= b[0] for a, b in zip(ranges, ranges[1:]))


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_compaction_sorts_in_small_parts(spark, monkeypatch, capsys, count):
    monkeypatch.setattr(warehouse, "SORTED_ROWS", 100)
    wh, name = Warehouse(spark), fresh(BRONZE)
    sent = spark.range(count).select(
        F.when(F.col("id") % 5 > 0, F.concat(F.lit("m"), F.col("id") % 7)).alias("k"), F.hash("id").alias("v"),
        F.timestamp_seconds("id").alias("at"), F.to_timestamp_ntz(F.lit("2026-01-01 02:30:00")).alias("local"),
        F.expr("cast(id as decimal(20,2))").alias("tons"), F.expr("if(id % 2 = 0, double('NaN'), id / 3)").alias("x"),
        F.array(F.struct("id")).alias("nested"))
    wh.publish(name, sent.repartition(9))
    publish = wh.publish
    monkeypatch.setattr(wh, "publish", lambda table, rows: (rows.explain(), publish(table, rows)))
    wh.compact(name, ["k", "v"], 4)
    parts = re.findall(r"rangepartitioning\(.*?, (\d+)\)", capsys.readouterr().out)
    assert parts and int(parts[0]) >= count / 100
    assert wh.table(name).dtypes == sent.dtypes
    assert wh.table(name).exceptAll(sent).count() == 0 and wh.table(name).count() == count
    files = {}
    for r in wh.numbered_rows(name).collect():
        files.setdefault(r["file_no"], []).append((r["k"] or "", r["v"]))
    assert len(files) <= 4 and all(2 * len(rows) <= count for rows in files.values() if count > 1000)
    in_order = [row for number in sorted(files) for row in files[number]]
    assert in_order == sorted(in_order)
