"""CSV exports.

The telemetry export is read with a declared schema: no type inference
(which would need an extra pass over the data and could change types from
one file to the next) and no trimming, so text stays exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.functions.numeric import nan_to_null

SENSOR_CSV_SCHEMA = ("timestamp string, equipment_id string, status string, "
                     "fuel_consumption double, maintenance_alert boolean")

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A headered CSV file or folder read with ``schema``, text kept as stored."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def read_sensor_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sensor export; blank and NaN fuel become NULL."""
    df = read_csv(spark, path, SENSOR_CSV_SCHEMA)
    return df.withColumn("fuel_consumption", nan_to_null(F.col("fuel_consumption")))


def read_checked_sensor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the sensor export, sound or not; see :func:`read_sensor_csv`.

    ``damage`` is ``fields`` for a line with too few or too many fields and
    ``value`` for one with a field that does not fit its column.  Such a line has
    its text in ``line`` and nothing in the other columns.
    """
    options = {"columnNameOfCorruptRecord": "line"}
    rows = spark.read.options(**CSV_OPTIONS, **options).schema(f"{SENSOR_CSV_SCHEMA}, line string").csv(path)
    # A line whose fields all count as text is damaged only if their number is wrong.
    names = [x.split()[0] for x in SENSOR_CSV_SCHEMA.split(", ")]
    as_text = F.from_csv("line", F.lit(", ".join(f"{x} string" for x in names) + ", line string"), {**CSV_OPTIONS, **options})
    damage = F.when(as_text["line"].isNotNull(), "fields").when(F.col("line").isNotNull(), "value")
    kept = {x: F.when(F.col("line").isNull(), F.col(x)) for x in names}
    kept["fuel_consumption"] = nan_to_null(kept["fuel_consumption"])
    return rows.select(*[c.alias(x) for x, c in kept.items()], damage.alias("damage"), "line")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV that :func:`read_csv` reads back unchanged."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
