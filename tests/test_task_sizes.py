"""Groupings by keys that hardly repeat: no task gets many rows. All readings are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from seamline.operators import readings
from seamline.plans import conformed, equipment

ROWS, MOST = 4000, 250


@pytest.fixture()
def sent(spark, scratch_dir, monkeypatch):
    """Readings of one machine, one an hour."""
    monkeypatch.setattr(readings, "TASK_ROWS", 100)
    at = F.expr("date_format(timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(0, cast(id as int)), 'yyyy-MM-dd HH:mm:ss')")
    spark.range(ROWS).select(
        at.alias("timestamp"), F.lit("A").alias("equipment_id"), F.lit("active").alias("status"),
        F.col("id").cast("double").alias("fuel_consumption"), F.lit(False).alias("maintenance_alert")) \
        .write.parquet(os.path.join(scratch_dir, "sent"))
    return spark.read.parquet(os.path.join(scratch_dir, "sent"))


def _sizes(rows, part=None):
    return [r["count"] for r in rows.groupBy((part if part is not None else F.spark_partition_id()).alias("part")).count().collect()]


def test_distinct_readings(sent):
    sizes = _sizes(equipment.sensor_dedup(sent))
    assert sum(sizes) == ROWS and max(sizes) < MOST


def test_conformed_readings(spark, sent):
    register = spark.createDataFrame([("A", 1, "truck")], "equipment_id string, mine_id int, equipment_type string")
    sizes = _sizes(conformed.sensor_readings_conformed(sent, register))
    assert sum(sizes) == ROWS and max(sizes) < MOST
