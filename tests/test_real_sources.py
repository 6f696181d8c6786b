"""Refreshing from files, a database and the weather service. All values are made up for the tests."""

import json
import os
import uuid

from seamline.plans import metrics
from seamline.plans.weather import weather_request_plan
from seamline.sources import files
from seamline.warehouse import Warehouse


def service(url, timeout):
    if "latitude=2.5" in url:
        return 503, None
    daily = {"time": ["2026-01-01", "2026-01-02"], "temperature_2m_mean": [20, 21], "precipitation_sum": [0, None]}
    return 200, json.dumps({"daily": daily})


def test_undeclared_columns_get_the_narrowest_type_of_all_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export")
    rows = [("1", "1", "true", " x ", "NaN", "9223372036854775807"), ("-2", "2.5e3", "FALSE", "NA", None, "1"),
            (None, "NaN", None, "3", "", "9223372036854775808")]
    files.write_csv(spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string"), path)
    wh = Warehouse(spark, os.path.join(scratch_dir, "warehouse"))
    name = f"t{uuid.uuid4().hex[:8]}"
    got = [tuple(r)[1:] for r in wh.land_undeclared({name: path}).orderBy("position").collect()]
    assert got == [("a", 1, "bigint", 2), ("b", 2, "double", 2), ("c", 3, "boolean", 2), ("d", 4, "string", 3),
                   ("e", 5, "string", 0), ("f", 6, "double", 3)]
    landed = wh.table(f"layer_bronze.csv_{name}")
    assert {r["d"] for r in landed.collect()} == {" x ", "NA", "3"}
    assert {r["a"] for r in landed.collect()} == {1, -2, None}


def test_changes_between_published_versions(spark):
    schema = "date string, " + ", ".join(f"{n} string" for n in metrics.METRIC_COLUMNS[1:])
    old = spark.createDataFrame([("a", "1", None, "1", "1", "r"), ("b", *"1111r"), ("c", *"1111r")], schema)
    new = spark.createDataFrame([("a", "1", None, "1", "1", "r"), ("b", *"1112r"), ("d", *"1111r")], schema)
    got = {r["date"]: (r["change"], r["old_fuel_efficiency"], r["new_fuel_efficiency"])
           for r in metrics.published_changes(old, new).collect()}
    assert got == {"b": ("changed", "1", "2"), "c": ("removed", "1", None), "d": ("added", None, "1")}
