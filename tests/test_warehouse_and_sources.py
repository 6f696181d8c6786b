"""Warehouse write modes, type normalization, CSV, JDBC, HTTP and incremental loads."""

import datetime as dt
import json
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seamline.plans import refresh
from seamline.sources import files, incremental
from seamline.warehouse import UnsupportedColumnType, Warehouse, normalize_types, with_audit


@pytest.fixture()
def wh(spark, scratch_dir):
    return Warehouse(spark, os.path.join(scratch_dir, "warehouse"))


def _name(prefix):
    return f"layer_gold.{prefix}_{uuid.uuid4().hex[:8]}"


def test_write_modes(spark, wh):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    t = _name("modes")
    wh.create_ignore(t, a.schema)
    assert wh.table(t).count() == 0
    wh.append(t, spark.createDataFrame([("y", 2)], "v string, k int"))
    wh.create_ignore(t, spark.createDataFrame([], "other string").schema)
    assert [tuple(r) for r in wh.table(t).collect()] == [(2, "y")]
    wh.replace(t, spark.createDataFrame([(1.5,)], "z double"))
    wh.replace(t, spark.createDataFrame([(2.5,)], "z double"))
    assert [tuple(r) for r in wh.table(t).collect()] == [(2.5,)]
    wh.publish(t, wh.table(t).withColumn("z", F.col("z") * 2))
    assert [tuple(r) for r in wh.table(t).collect()] == [(5.0,)]


def test_delete_and_merge(spark, wh):
    t = _name("del")
    wh.replace(t, spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "_id string, v int"))
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "_id string")
    wh.delete_matching(t, keys)
    assert sorted(tuple(r) for r in wh.table(t).collect()) == [("b", 2), ("c", 3)]
    wh.merge_by_key(t, spark.createDataFrame([("c", 30), ("d", 4)], "_id string, v int"), "_id",
                    retract=spark.createDataFrame([("b",)], "_id string"))
    assert sorted(tuple(r) for r in wh.table(t).collect()) == [("c", 30), ("d", 4)]


def test_materialize_twice_gives_same_tables(spark, wh):
    src = _name("src")
    wh.replace(src, spark.range(5).withColumn("g", F.col("id") % 2))
    out = _name("out")
    stmts = [(out, f"SELECT g, count(*) AS n FROM {src} GROUP BY g")]
    wh.materialize(stmts)
    wh.materialize(stmts)
    assert sorted(tuple(r) for r in wh.table(out).collect()) == [(0, 3), (1, 2)]


def test_normalize_types(spark):
    df = spark.createDataFrame(
        [(1, 2, Decimal("1.50"), {"a": None}, [1, None], True)],
        "a tinyint, b int, c decimal(5,2), s struct<a: int>, l array<int>, f boolean")
    out = normalize_types(df)
    assert [f.dataType.simpleString() for f in out.schema] == ["bigint", "bigint", "decimal(5,2)", "string",
                                                                "string", "boolean"]
    row = out.collect()[0]
    assert json.loads(row["s"]) == {"a": None} and json.loads(row["l"]) == [1, None]
    with pytest.raises(UnsupportedColumnType, match="'bin'"):
        normalize_types(spark.createDataFrame([(bytearray(b"x"),)], "bin binary"))


def test_audit_columns(spark):
    df = with_audit(spark.createDataFrame([(1,), (1,), (2,)], "x int"))
    rows = df.collect()
    assert len({r["_id"] for r in rows}) == 3
    assert all(r["_created_at"] == r["_updated_at"] == rows[0]["_created_at"] for r in rows)
    assert all(uuid.UUID(r["_id"]).version == 4 for r in rows)


def test_csv_round_trip(spark, scratch_dir):
    rows = [("2025-03-01 00:00:00", " ab,c ", "Idle ", float("nan"), None),
            (None, "x", "", 1.25, True), ("t", None, "active", None, False)]
    df = spark.createDataFrame(rows, files.SENSOR_CSV_SCHEMA)
    path = os.path.join(scratch_dir, "csv")
    files.write_csv(df.coalesce(1), path)
    back = [tuple(r) for r in files.read_sensor_csv(spark, path).collect()]
    assert back == [("2025-03-01 00:00:00", " ab,c ", "Idle ", None, None),
                    (None, "x", None, 1.25, True), ("t", None, "active", None, False)]


def test_incremental_load_is_exactly_once(spark, scratch_dir):
    landing, bronze, ledger = (os.path.join(scratch_dir, n) for n in ("landing", "bronze", "ledger"))
    for i in range(3):
        spark.range(i * 10, i * 10 + 10).coalesce(1).write.mode("append").parquet(landing)
    first = incremental.list_files(spark, landing)[0]
    # A load stopped half-way: some rows of the first file reached bronze, the ledger has nothing.
    spark.read.parquet(os.path.join(landing, first)).limit(3).select(
        F.uuid().alias("_id"), "*", F.current_timestamp().alias("_created_at"),
        F.lit(first).alias(incremental.SOURCE_FILE)).write.partitionBy(incremental.SOURCE_FILE).parquet(bronze)
    assert len(incremental.load_new_files(spark, landing, bronze, ledger)) == 3
    assert incremental.load_new_files(spark, landing, bronze, ledger) == []
    ids = sorted(r["id"] for r in incremental.read_bronze(spark, bronze).collect())
    assert ids == list(range(30))


def test_large_files_are_loaded_one_by_one(spark, scratch_dir, monkeypatch):
    landing, bronze, ledger = (os.path.join(scratch_dir, n) for n in ("landing", "bronze", "ledger"))
    for rows in (10, 20, 50_000):
        spark.range(rows).coalesce(1).write.mode("append").parquet(landing)
    monkeypatch.setattr(incremental, "LARGE_FILE", 50_000)
    assert len(incremental.load_new_files(spark, landing, bronze, ledger)) == 3
    assert incremental.read_bronze(spark, bronze).count() == 50_030
    # Files that one job writes share its id in their names.
    jobs = {name.split("-", 2)[2].split(".c0")[0] for _, _, found in os.walk(bronze) for name in found if name.startswith("part-")}
    assert len(jobs) == 2


def test_weather_landing_keeps_members(spark):
    body = ('{"latitude": 1.5, "utc_offset_seconds": 25200, "daily_units": {"time": "iso8601"}, '
            '"daily": {"time": ["2024-01-01"], "temperature_2m_mean": [null], "precipitation_sum": ["n/a"]}}')
    df = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 2), 200, body), (2, 1, dt.datetime(2024, 1, 2), 400,
                                '{"error": true, "reason": "bad"}')],
                               "request_id bigint, site_id int, fetched_at timestamp_ntz, status int, body string")
    rows = {r["request_id"]: r for r in refresh.weather_landing(df).collect()}
    assert rows[1]["latitude"] == 1.5 and rows[1]["utc_offset_seconds"] == 25200 and rows[1]["elevation"] is None
    assert json.loads(rows[1]["daily"]) == json.loads(body)["daily"]
    assert rows[2]["daily"] is None and rows[2]["latitude"] is None
